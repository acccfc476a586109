"""Tables of the latest row per key that take small merges without being rewritten."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwatch.streaming.state import StateTable


class MergedTable:
    """A table kept as runs of rows, which ``latest`` reduces to the rows that count.

    A merge adds a run. It first takes in the latest runs that together are no larger than itself, so each run is
    larger than all later ones together: n rows lie in at most log2(n) runs, and a row is rewritten about as often.
    Which runs make up the table is noted last, so a merge that failed changes nothing and can run again. Runs that were taken in
    stay on disk for readers of earlier versions.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, latest: Callable[[DataFrame], DataFrame]):
        self.spark, self.folder, self.schema, self.latest = spark, folder, schema, latest
        self.runs = StateTable(spark, os.path.join(folder, "runs"), "run STRING, rows BIGINT")

    def _rows(self, runs: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[os.path.join(self.folder, r) for r in runs])

    def read(self) -> DataFrame:
        """The table after the last merge."""
        runs = [r.run for r in self.runs.read().collect()]
        return self.latest(self._rows(runs)) if runs else self.spark.createDataFrame([], self.schema)

    def merge(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Merge ``rows`` into the table as it was before ``version`` (by default the next), and return the new table."""
        if version is None:
            last = self.runs.last()
            version = 0 if last is None else last + 1
        # There are few runs: their number grows with the logarithm of the rows.
        kept = sorted(self.runs.read(below=version).collect(), key=lambda r: -r.rows)
        new, taken = f"added-{version}", []
        rows.write.mode("overwrite").parquet(os.path.join(self.folder, new))
        size = self._rows([new]).count()
        while kept and kept[-1].rows <= size:
            taken.append(kept.pop())
            size += taken[-1].rows
        if taken:
            together = self.latest(self._rows([new, *[r.run for r in taken]]))
            new = f"merged-{version}"
            together.write.mode("overwrite").parquet(os.path.join(self.folder, new))
            size = self._rows([new]).count()
        noted = [(r.run, r.rows) for r in kept] + [(new, size)]
        self.runs.write(self.spark.createDataFrame(noted, self.runs.schema).coalesce(1), version)
        return self.read()
