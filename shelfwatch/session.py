"""SparkSession settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes. UTC keeps day and hour boundaries stable; duplicate JSON keys keep
# the last value, as the producers' JSON library does.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that suit large inputs: adaptive execution coalesces small shuffle partitions and
# splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def ensure_conf(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on (idempotent)."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (needed by pandas-based operators).

    Equivalent to ``--py-files``: the package is zipped once per driver process and added to the
    session's files; nothing happens when the session already received it.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="shelfwatch-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "shelfwatch"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


def build_session(master: str = "local[*]", app_name: str = "shelfwatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the required and recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    return ensure_conf(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the cluster's ``spark.checkpoint.dir``, which a cluster must have. A session in one
    local process without it gets a fresh local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="shelfwatch-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    if root.startswith("file:"):
        root = root[len("file:"):]
        while root.startswith("//"):
            root = root[1:]
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    import uuid

    path = os.path.join(checkpoint_root(spark), "shelfwatch", job, uuid.uuid4().hex)
    return path


def file_system(spark: SparkSession, path: str):
    """The file system of ``path``, and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))
