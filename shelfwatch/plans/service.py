"""The whole service on the raw feeds: load both side by side, and run the five-minute checks on what has arrived.

Each feed has a streaming query of its own, which appends accepted rows to its table and rejects to the shared dead-letter table, and notes
up to which publication time it has come. A third query rejects messages of unknown feeds. A check at tick t is due once
all queries have come past t. The checks that are due run together, on the date partitions that they concern; their alerts are appended to
the alerts table, and the tick they have come to is noted last. So a stop at any point loses nothing and repeats nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import time
from collections.abc import Callable
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.operators.alerts import TICK_SECONDS, failure_checks, stockout_checks
from shelfwatch.operators.ingest import FEEDS, quarantine_feed_messages
from shelfwatch.session import ensure_conf
from shelfwatch.streaming import pipelines
from shelfwatch.streaming.runner import finished_batches, job_folders, read_batches, table_stream, write_batch
from shelfwatch.streaming.state import StateTable

LOG = logging.getLogger(__name__)
TICK_US = TICK_SECONDS * 1_000_000
ALERTS = "as_of TIMESTAMP, kind STRING, count BIGINT, events BIGINT"
QUERIES = (*FEEDS, "unknown")
# Messages may arrive this much out of order of their publication.
DISORDER = dt.timedelta(minutes=1)
_FAILED_ORDERS = "product_name STRING, category STRING, order_status STRING, event_time TIMESTAMP, publish_time TIMESTAMP, event_date DATE"
_LETTERS = "publish_time TIMESTAMP, publish_date DATE"


def _utc(us: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


class StockoutService:
    """One installation of the service, with its tables and progress under ``base``."""

    def __init__(self, spark: SparkSession, data_dir: str, base: str | None = None, disorder: dt.timedelta = DISORDER):
        ensure_conf(spark)
        self.spark, self.data_dir, self.folders = spark, data_dir, job_folders(spark, "stockout_service", base)
        self.disorder_us = int(disorder.total_seconds() * 1_000_000)
        root, out = self.folders["root"], self.folders["output"]
        self.tables = {name: os.path.join(out, name) for name in (*FEEDS, "dead_letters", "alerts")}
        self.come_to = {q: StateTable(spark, os.path.join(root, "come_to", q), "first_us BIGINT, last_us BIGINT, batch BIGINT") for q in QUERIES}
        # The version of these is the number of the last tick that was checked.
        self.checked = {kind: StateTable(spark, os.path.join(root, "checked", kind), "tick BIGINT") for kind in ("failed_events", "stockout")}

    def _writer(self, query: str) -> Callable[[DataFrame, int], None]:
        """Write a micro-batch to the tables, then note how far the query has come."""
        if query in FEEDS:
            load = pipelines.ingest_batch_writer(query, self.tables[query], self.tables["dead_letters"])
        else:
            def load(batch: DataFrame, batch_id: int) -> None:
                others = batch.where(~F.coalesce("feed", F.lit("")).isin(*FEEDS))
                pipelines.write_dead_letters(quarantine_feed_messages(others), query, self.tables["dead_letters"], batch_id)

        def write(batch: DataFrame, batch_id: int) -> None:
            load(batch, batch_id)
            seen = self.come_to[query].read(below=batch_id).select("first_us", "last_us").union(
                batch.agg(F.unix_micros(F.min("publish_time")), F.unix_micros(F.max("publish_time"))))
            noted = seen.agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"))
            self.come_to[query].write(noted.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id)

        return write

    def start(self, available_now: bool = True, only: tuple[str, ...] = QUERIES) -> list[StreamingQuery]:
        """Start loading. With ``available_now`` the queries end once they have caught up."""
        return [pipelines.start_ingest(table_stream(self.spark, self.data_dir, "feed_messages"), q, "", "", os.path.join(self.folders["checkpoint"], q),
                                       available_now, writer=self._writer(q)) for q in only]

    def _come_to(self) -> tuple[int, int, dict[str, int]] | None:
        """The earliest publication time, the time all queries have come past, and each one's last finished batch."""
        rows = {q: state.read().first() for q, state in self.come_to.items()}
        if any(r is None or r.last_us is None for r in rows.values()):
            return None
        return min(r.first_us for r in rows.values()), min(r.last_us for r in rows.values()), {q: r.batch for q, r in rows.items()}

    def _check(self, kind: str, first: int, last: int, batches: dict[str, int]) -> DataFrame:
        """Alerts of one kind at the ticks numbered ``first`` to ``last``."""
        start, end = _utc(first * TICK_US), _utc(last * TICK_US)
        since = F.lit((start - dt.timedelta(seconds=TICK_SECONDS)).date())
        if kind == "stockout":
            orders = finished_batches(self.spark, self.tables["orders"], _FAILED_ORDERS, batches["orders"])
            return stockout_checks(orders.where(F.col("event_date") >= since), start, end)
        letters = [finished_batches(self.spark, os.path.join(self.tables["dead_letters"], f"entity={q}"), _LETTERS, b) for q, b in batches.items()]
        return failure_checks(reduce(DataFrame.unionByName, letters).where(F.col("publish_date") >= since), start, end)

    def run_checks(self) -> None:
        """Run all checks that are due and append their alerts. A check that fails is due again next time; the other kind goes on."""
        now = self._come_to()
        if now is None:
            return
        earliest, reached, batches = now
        last = (reached - self.disorder_us) // TICK_US
        for kind, checked in self.checked.items():
            before = checked.last()
            first = earliest // TICK_US + 1 if before is None else before + 1
            if first > last:
                continue
            try:
                write_batch(self._check(kind, first, last, batches), os.path.join(self.tables["alerts"], f"of={kind}"), first)
                checked.write(self.spark.range(last, last + 1).toDF("tick"), last)
            except Exception:
                LOG.exception("checks of kind %s failed", kind)

    def alerts(self) -> DataFrame:
        """The alerts table."""
        return read_batches(self.spark, self.tables["alerts"], ALERTS)

    def alerts_to_come(self) -> DataFrame:
        """What the remaining checks would report if nothing more arrived, up to the first tick after the last message."""
        out, now = self.spark.createDataFrame([], ALERTS), self._come_to()
        if now is not None:
            earliest, reached, batches = now
            for kind, checked in self.checked.items():
                first, last = max(earliest // TICK_US, checked.last() or 0) + 1, reached // TICK_US + 1
                if first <= last:
                    out = out.unionByName(self._check(kind, first, last, batches))
        return out


def stockout_service(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Catch up with both feeds and run the checks that are due; returns all alerts, with those to come as things stand.

    A feed that fails leaves the other running. Its error is logged, and checks wait until a later run has brought it up to date.
    """
    service = StockoutService(spark, data_dir, base)
    errors = []
    for query in service.start():
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            LOG.error("loading stopped: %s", error)
            errors.append(error)
    if len(errors) == len(QUERIES):
        raise errors[0]
    service.run_checks()
    return service.alerts().unionByName(service.alerts_to_come())


def serve(spark: SparkSession, data_dir: str, base: str, running: Callable[[], bool], every_seconds: float = TICK_SECONDS) -> None:
    """Load both feeds continuously and run the checks every five minutes, as long as ``running()`` holds. A query that has failed is started again
    with the next checks."""
    service = StockoutService(spark, data_dir, base)
    queries = service.start(available_now=False)
    try:
        while running():
            time.sleep(every_seconds)
            service.run_checks()
            queries = [q for q in queries if q.isActive]
            stopped = tuple(n for n in QUERIES if f"ingest_{n}" not in {q.name for q in queries})
            if stopped:
                LOG.error("loading stopped and is started again: %s", ", ".join(stopped))
                queries += service.start(available_now=False, only=stopped)
    finally:
        for q in queries:
            q.stop()
