"""Windows that close: counts per window, each written once and never changed.

A window stays open until no row on time can be missing any more. What is counted so far is state that each
micro-batch replaces; a closed window leaves it and goes to the output table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.streaming.runner import finished_batches, read_batches, write_batch
from shelfwatch.streaming.state import StateTable


class ClosingWindows:
    """Counts of one stream per window.

    ``count`` turns a batch of rows into counts (columns of ``schema``, with ``window_start`` and ``window_end``), ``merge`` adds counts up.
    ``time`` is when a row reached the table. A window closes when rows have been seen that came ``wait_us`` microseconds after its end.

    Rows for a closed window only come if the table isn't in order of ``time``. They still open a window that had none; if the
    window was written before, it stays as it is, and they are kept in the folder ``late``.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, count: Callable[[DataFrame], DataFrame],
                 merge: Callable[[DataFrame], DataFrame], time: Column, wait_us: int):
        self.spark, self.schema, self.count, self.merge, self.time, self.wait_us = spark, schema, count, merge, time, wait_us
        self.closed_path, self.late_path = os.path.join(root, "closed"), os.path.join(root, "late")
        self.open = StateTable(spark, os.path.join(root, "open"), schema)
        self.clock = StateTable(spark, os.path.join(root, "clock"), "seen_us BIGINT")

    def step(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Count one micro-batch; returns the counts of the windows that it closes, as they were written."""
        before = self.clock.read(below=batch_id).first()
        before = before and before.seen_us
        seen = batch.agg(F.max(F.unix_micros(self.time))).first()[0]
        seen = max((t for t in (before, seen) if t is not None), default=0)
        end = F.unix_micros("window_end")
        counts = self.count(batch).persist()
        try:
            late = counts.where(end <= (before or 0) - self.wait_us)
            merged = self.merge(self.open.read(below=batch_id).unionByName(counts.where(end > (before or 0) - self.wait_us)))
            closed = merged.where(end <= seen - self.wait_us)
            if not late.isEmpty():
                known = finished_batches(self.spark, self.closed_path, self.schema, batch_id - 1).select("window_start").distinct()
                closed = closed.unionByName(late.join(known, "window_start", "left_anti"))
                write_batch(late.join(known, "window_start", "left_semi"), self.late_path, batch_id)
            write_batch(closed, self.closed_path, batch_id)
            self.open.write(merged.where(end > seen - self.wait_us), batch_id)
            self.clock.write(self.spark.createDataFrame([(seen,)], self.clock.schema), batch_id)
        finally:
            counts.unpersist()
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.closed_path, f"batch={batch_id}"))

    def closed(self) -> DataFrame:
        """All windows that have closed."""
        return read_batches(self.spark, self.closed_path, self.schema)

    def as_they_stand(self) -> DataFrame:
        """Windows that are still open."""
        return self.open.read()
