"""Tables and intermediate results of the text operators."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.session import ship_package, work_dir


# Texts are a few KB on average and sometimes much longer, so Python workers get fewer of them at once than by Spark's default.
ROWS_AT_ONCE = 1000


def prepare(spark: SparkSession) -> None:
    """Session settings of the text operators, and their code for the workers."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder, by any path that Spark's readers open."""
    prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then start from the files: losing an executor costs no recomputation, and work that
    fed several steps is done once. The files stay until the folder is cleaned.
    """
    spark = df.sparkSession
    prepare(spark)
    path = os.path.join(work_dir(spark, name), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remainder(column, divisor: int):
    """crc32 of a value's text modulo ``divisor``: a fixed way to set rows aside."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % F.lit(divisor)


def chunk_count(documents: DataFrame, text_column: str = "text") -> int:
    """How many chunks :func:`dealt` makes of these texts."""
    size = documents.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    return int(max(1, (size / 16e3) ** 0.5, size / 64e6))


def dealt(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", chunks: int | None = None) -> DataFrame:
    """Add ``chunk``: a number for each range of ids, such that all rows of an id share a chunk and a
    smaller chunk has smaller ids (null ids come first).

    Operators let chunks exchange messages, each with each. With n bytes of text there are about
    sqrt(n / 16 KB) chunks, so the number of messages grows as the text does; chunks hold 64 MB at most
    on average.
    """
    chunks = chunks or chunk_count(documents, text_column)
    place = F.coalesce(F.col(id_column).cast("double"), F.lit(float("-inf")))
    if chunks == 1:
        return documents.withColumn("chunk", F.lit(0))
    cuts = documents.approxQuantile(id_column, [i / chunks for i in range(1, chunks)], 0.1 / chunks)
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    by_range = Bucketizer(splits=splits, inputCol="place", outputCol="chunk")
    out = by_range.transform(documents.withColumn("place", place)).drop("place")
    return out.withColumn("chunk", F.col("chunk").cast("int"))


def labelled_sample(documents: DataFrame, labels: DataFrame, trains: Column | None, id_column: str, text_column: str,
                    label_column: str, sample: int) -> tuple[pa.ChunkedArray, np.ndarray, float]:
    """At most ``sample`` labelled texts for fitting a classifier, half of each class as far as there are
    enough, in order of id; their labels; and the odds of label 1 among all labels.

    Only rows of ``labels`` count for which ``trains`` holds, with an id and a label of 0 or 1; of repeated ids the smallest label.
    """
    known = labels.where((F.lit(True) if trains is None else trains) & F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1))
    known = known.groupBy(F.col(id_column).alias("id")).agg(F.min(label_column).cast("int").alias("label"))
    ones, total = known.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    some = [known.where(F.col("label") == c).orderBy(F.xxhash64("id"), "id").limit(sample // 2) for c in (0, 1)]
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # The sample's ids are bounded by ``sample``, so they may be sent to all tasks.
    found = rows.join(F.broadcast(some[0].union(some[1])), "id").dropDuplicates(["id"]).toArrow().sort_by("id")
    return found["text"], found["label"].to_numpy(), (ones + 0.5) / (total - ones + 0.5)
