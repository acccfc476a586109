"""Small tables that a job carries from one micro-batch to the next."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.streaming.runner import child_names, delete_folder


class StateTable:
    """A table in numbered versions, one for each step of a job.

    A step starts from the version before its own and writes its own whole, so a step that is run again
    after a failure starts from the same rows. Versions that this object wrote go once they are two steps old.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema, self.written = spark, folder, schema, []

    def last(self, below: int | None = None) -> int | None:
        """The latest version, or the latest before ``below``."""
        versions = [int(n[2:]) for n in child_names(self.spark, self.folder) if n.startswith("v=") and n[2:].isdigit()]
        return max((v for v in versions if below is None or v < below), default=None)

    def read(self, below: int | None = None) -> DataFrame:
        """Rows of that version; none before the first step."""
        version = self.last(below)
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.folder, f"v={version}"))

    def write(self, rows: DataFrame, version: int) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(self.folder, f"v={version}"))
        old = [v for v in self.written if v < version - 1]
        for v in old:
            delete_folder(self.spark, os.path.join(self.folder, f"v={v}"))
        self.written = [v for v in self.written if v not in old and v != version] + [version]
