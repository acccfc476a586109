"""Tables that jobs write.

A warehouse is a folder with one Parquet table per name. Appending goes by load: each load has a name and a
folder of its own inside the table, so running a load again replaces what it wrote before and neither
loses nor doubles rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.session import path_exists, work_dir
from shelfwatch.sources.merged import MergedTable
from shelfwatch.streaming.runner import write_batch


class Warehouse:
    """The tables under ``root``; without a root, under a new folder of the session's checkpoint folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or work_dir(spark, "warehouse")

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def has(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def append(self, rows: DataFrame, table: str, load: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``rows`` as load ``load`` of a table and return them as they were written."""
        write_batch(rows, self.path(table), load, partition_by)
        return self.spark.read.schema(rows.schema).parquet(os.path.join(self.path(table), f"batch={load}")).select(rows.columns)

    def replace_partitions(self, rows: DataFrame, table: str, by: str) -> DataFrame:
        """Write ``rows`` partitioned by ``by``, replacing only the partitions they belong to; returns the whole table."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(self.path(table))
        return self.spark.read.schema(rows.schema).parquet(self.path(table)).select(rows.columns)

    def merge(self, rows: DataFrame, table: str, latest: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Merge ``rows`` into a table in which ``latest`` decides between rows of a key; returns the whole table."""
        return MergedTable(self.spark, self.path(table), rows.schema, latest).merge(rows)
