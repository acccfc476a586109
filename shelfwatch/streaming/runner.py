"""Running streaming queries over table folders, with checkpoints and idempotent batch writes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.sources.tables import read_table_stream, table_path
from shelfwatch.session import ensure_conf, file_system, path_exists, work_dir


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a warehouse table (explicit schema, file order).

    File streams watch folders. A table stored as a single file is read by watching the data folder for that
    file's name alone.
    """
    ensure_conf(spark)
    path = table_path(spark, data_dir, name)
    fs, p = file_system(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return read_table_stream(spark, data_dir, name, max_files_per_trigger, only=f"{name}.parquet")
    return read_table_stream(spark, path, name, max_files_per_trigger)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything available, then stop."""
    query.awaitTermination()
    return query


def job_folders(spark: SparkSession, job: str, base: str | None = None) -> dict[str, str]:
    """Checkpoint and output folders for one run of a streaming job."""
    root = base or work_dir(spark, job)
    return {
        "root": root,
        "checkpoint": os.path.join(root, "checkpoint"),
        "output": os.path.join(root, "output"),
    }


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to ``path/batch=<id>``, replacing what an earlier attempt of the same
    batch wrote, so replays after a failure never duplicate rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(path, f"batch={batch_id}"))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batch outputs written by :func:`write_batch` (empty when none)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself."""
    fs, p = file_system(spark, path)
    fs.delete(p, True)


def finished_batches(spark: SparkSession, path: str, schema: str, upto: int) -> DataFrame:
    """Rows of the micro-batches up to number ``upto``, with the columns that folders are named for; ``schema`` holds those too."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch BIGINT")
    return spark.read.schema(f"{schema}, batch BIGINT").parquet(path).where(f"batch <= {upto}")
