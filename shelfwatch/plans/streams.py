"""Runnable streaming jobs: ``job(spark, data_dir, base=None) -> DataFrame``.

Each job runs its Structured Streaming query over the table folders under ``data_dir`` until it
has caught up (``availableNow``), in a fresh folder under the session's checkpoint directory
(or ``base``), and returns the resulting table. Running the same job again with the same ``base``
resumes from its checkpoint and adds only what is new.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.timeparse import iso_event_time
from shelfwatch.operators.live import deciding_events, live_product_status as status_of_products, product_events
from shelfwatch.operators.monitoring import watcher_session_rows
from shelfwatch.session import ensure_conf
from shelfwatch.sources.merged import MergedTable
from shelfwatch.sources.tables import read_table
from shelfwatch.streaming import pipelines as P
from shelfwatch.streaming.closing import ClosingWindows
from shelfwatch.streaming.runner import (
    child_names,
    job_folders,
    read_batches,
    table_stream,
    write_batch,
)
from shelfwatch.streaming.state import StateTable

_ORDERS_OUT = (
    "message_id STRING, id STRING, order_id STRING, product_id STRING, product_name STRING, "
    "category STRING, quantity BIGINT, price DECIMAL(12,2), customer_id STRING, channel STRING, "
    "order_status STRING, timestamp STRING, event_time TIMESTAMP"
)
_INVENTORY_OUT = (
    "message_id STRING, id STRING, inventory_id STRING, product_id STRING, product_name STRING, "
    "category STRING, quantity_before BIGINT, quantity_after BIGINT, movement_type STRING, "
    "timestamp STRING, event_time TIMESTAMP"
)


def _folders(spark: SparkSession, job: str, base: str | None) -> dict[str, str]:
    ensure_conf(spark)
    return job_folders(spark, job, base)


def _run_batches(stream: DataFrame, fn, checkpoint: str, mode: str = "append", name: str | None = None):
    q = (stream.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True))
    if name:
        q = q.queryName(name)
    query = q.start()
    query.awaitTermination()
    return query


def _ingest(spark, data_dir, entity, base):
    f = _folders(spark, f"ingest_{entity}_stream", base)
    stream = table_stream(spark, data_dir, "feed_messages")
    table = os.path.join(f["output"], entity)
    letters = os.path.join(f["output"], "dead_letters")
    q = P.start_ingest(stream, entity, table, letters, os.path.join(f["checkpoint"], entity))
    q.awaitTermination()
    schema = _ORDERS_OUT if entity == "orders" else _INVENTORY_OUT
    return read_batches(spark, table, schema).select(*P.ingest_columns(entity))


def ingest_feeds(spark, data_dir, base=None, available_now=True):
    """Both feeds as one service: two queries side by side that share the dead-letter table.

    Returns the running queries; with ``available_now`` they end once they have caught up.
    """
    f = _folders(spark, "ingest_feeds", base)
    return [P.start_ingest(table_stream(spark, data_dir, "feed_messages"), entity, os.path.join(f["output"], entity),
                           os.path.join(f["output"], "dead_letters"), os.path.join(f["checkpoint"], entity), available_now)
            for entity in ("orders", "inventory")]


def ingest_orders_stream(spark, data_dir, base=None):
    return _ingest(spark, data_dir, "orders", base)


def ingest_inventory_stream(spark, data_dir, base=None):
    return _ingest(spark, data_dir, "inventory", base)


_STOCKOUT_SCHEMA = ("window_start TIMESTAMP, window_end TIMESTAMP, product_name STRING, category STRING, "
                    "failed_orders BIGINT")


def _partials(spark, data_dir, table, f, name, count, schema):
    """Catch up with ``table``, writing ``count`` of each micro-batch; all partial results so far."""
    out = os.path.join(f["output"], name)
    stream = table_stream(spark, data_dir, table)
    _run_batches(stream, lambda df, i: write_batch(count(df), out, i), os.path.join(f["checkpoint"], name))
    return read_batches(spark, out, schema)


_FAILURE_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, failed_events BIGINT, parse_failures BIGINT"


def _stockouts(spark, f):
    """A window closes once orders have been seen that were loaded the lateness limit, and the tables' disorder, after its end."""
    return ClosingWindows(spark, os.path.join(f["root"], "stockouts"), _STOCKOUT_SCHEMA, P.stockout_window_counts,
                          lambda counts: P.merge_counts(counts, "failed_orders"), F.col("loaded_at"), P.WAIT_US)


def stockout_windows(spark, data_dir, base=None):
    """Failed orders per window. Closed windows are in the table ``stockouts/closed``; the result also has those still open, as they stand."""
    f = _folders(spark, "stockout_windows", base)
    windows = _stockouts(spark, f)
    _run_batches(table_stream(spark, data_dir, "order_log"), windows.step, os.path.join(f["checkpoint"], "stockouts"))
    return windows.closed().unionByName(windows.as_they_stand())


def failure_windows(spark, data_dir, base=None):
    """Dead letters per window. A dead letter counts however late it comes, so no window closes: the state is the result, one row per window."""
    f = _folders(spark, "failure_windows", base)
    totals = StateTable(spark, f["output"], _FAILURE_SCHEMA)

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = totals.read(below=batch_id).unionByName(P.failure_window_counts(batch))
        totals.write(P.merge_counts(counts, "failed_events", "parse_failures"), batch_id)

    _run_batches(table_stream(spark, data_dir, "dead_letters"), add, f["checkpoint"])
    return totals.read()


_ALERT_SCHEMA = "as_of TIMESTAMP, kind STRING, count BIGINT, events BIGINT"


def alert_stream(spark, data_dir, base=None):
    """Alerts per five-minute window, from both tables read as streams.

    When a window closes, its alerts are appended to the table ``alerts``. The result also has those of windows still open, as they stand.
    """
    f = _folders(spark, "alert_stream", base)
    failures = ClosingWindows(spark, os.path.join(f["root"], "failures"), _FAILURE_SCHEMA, P.failure_window_counts,
                              lambda counts: P.merge_counts(counts, "failed_events", "parse_failures"), iso_event_time("timestamp"), P.WAIT_US)
    out = []
    for kind, table, windows, alerts in (("stockout", "order_log", _stockouts(spark, f), P.stockout_alerts), ("failed_events", "dead_letters", failures, P.failure_alerts)):
        path = os.path.join(f["output"], "alerts", f"of={kind}")

        def step(batch: DataFrame, batch_id: int, windows=windows, alerts=alerts, path=path) -> None:
            write_batch(alerts(windows.step(batch, batch_id)), path, batch_id)

        _run_batches(table_stream(spark, data_dir, table), step, os.path.join(f["checkpoint"], kind))
        out += [read_batches(spark, path, _ALERT_SCHEMA), alerts(windows.as_they_stand())]
    return reduce(DataFrame.unionByName, out)


def fast_movers_windows(spark, data_dir, base=None):
    f = _folders(spark, "fast_movers_windows", base)
    panes = _partials(spark, data_dir, "order_log", f, "panes", P.pane_units, "pane_start TIMESTAMP, product_id STRING, units BIGINT")
    return P.rank_fast_movers(P.sliding_units(P.merge_counts(panes, "units")))


def dedup_orders_stream(spark, data_dir, base=None):
    """First arrival of each order within 24 hours of load time; each batch writes the orders that the next one compares with."""
    f = _folders(spark, "dedup_orders_stream", base)
    out, versions = f["output"], os.path.join(f["root"], "recent")
    place = ["file_modification_time", "file_path", "row_index"]

    def dedup(batch: DataFrame, batch_id: int) -> None:
        last = _latest_version(spark, versions, below=batch_id)
        recent = spark.createDataFrame([], P.RECENT_SCHEMA) if last is None else spark.read.schema(P.RECENT_SCHEMA).parquet(os.path.join(versions, f"v={last}"))
        write_batch(P.first_arrivals(batch, recent, place), out, batch_id)
        passed = spark.read.schema(P.ORDER_STREAM_SCHEMA).parquet(os.path.join(out, f"batch={batch_id}"))
        P.still_recent(recent, passed).write.mode("overwrite").parquet(os.path.join(versions, f"v={batch_id}"))

    orders = table_stream(spark, data_dir, "order_log")
    _run_batches(orders.select("*", *[f"_metadata.{c}" for c in place]), dedup, f["checkpoint"])
    return read_batches(spark, out, P.ORDER_STREAM_SCHEMA)


def watcher_sessions(spark, data_dir, base=None):
    """Liveness sessions of watchers. A late beat can join two sessions, so beats are stored and sessions are made on reading."""
    f = _folders(spark, "watcher_sessions", base)
    beats = _partials(spark, data_dir, "listener_heartbeats", f, "beats", P.distinct_beats, "watcher STRING, feed STRING, beat_time TIMESTAMP")
    return watcher_session_rows(beats)


_CURRENT_SCHEMA = ("product_id STRING, stock BIGINT, last_movement_at TIMESTAMP, inventory_id STRING, "
                   "loaded_at TIMESTAMP, id STRING")


def current_stock_stream(spark, data_dir, base=None):
    """Current-stock table upserted per micro-batch; each batch writes a new version."""
    f = _folders(spark, "current_stock_stream", base)
    versions = f["output"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = P.latest_levels(batch)
        prev_id = _latest_version(spark, versions, below=batch_id)
        if prev_id is not None:
            prev = spark.read.schema(_CURRENT_SCHEMA).parquet(os.path.join(versions, f"v={prev_id}"))
            latest = P.merge_levels(prev, latest)
        latest.write.mode("overwrite").parquet(os.path.join(versions, f"v={batch_id}"))

    _run_batches(table_stream(spark, data_dir, "stock_movements"), upsert, f["checkpoint"])
    last = _latest_version(spark, versions)
    if last is None:
        return spark.createDataFrame([], _CURRENT_SCHEMA).select("product_id", "stock", "last_movement_at", "inventory_id")
    return spark.read.schema(_CURRENT_SCHEMA).parquet(os.path.join(versions, f"v={last}")).select(
        "product_id", "stock", "last_movement_at", "inventory_id")


_STATUS_SCHEMA = ("product_id STRING, completed_orders BIGINT, failed_orders BIGINT, units BIGINT, revenue DECIMAL(38,2), "
                  "stock BIGINT, last_movement_at TIMESTAMP")


def live_product_status(spark, data_dir, base=None):
    """One row per product, kept current while both feeds are read.

    Each micro-batch merges its changes into the stored documents and writes the product table anew from their few columns.
    """
    f = _folders(spark, "live_product_status", base)
    status = StateTable(spark, f["output"], _STATUS_SCHEMA)

    def update(batch: DataFrame, batch_id: int) -> None:
        stored = []
        for entity in ("orders", "inventory"):
            events = product_events(batch, entity)
            stored.append(MergedTable(spark, os.path.join(f["root"], entity), events.schema, deciding_events).merge(events, batch_id))
        status.write(status_of_products(*stored), batch_id)

    _run_batches(table_stream(spark, data_dir, "feed_messages"), update, f["checkpoint"])
    return status.read()


def _latest_version(spark, folder: str, below: int | None = None):
    ids = [int(n[2:]) for n in child_names(spark, folder) if n.startswith("v=") and n[2:].isdigit()]
    ids = [i for i in ids if below is None or i < below]
    return max(ids) if ids else None


def admit_requests_stream(spark, data_dir, base=None):
    """Decisions per micro-batch; each batch writes the stock levels that the next one starts from.

    Decisions are stored by the day of their request. A retry repeats the request's time, so a batch only reads earlier decisions of its own days.
    """
    f = _folders(spark, "admit_requests_stream", base)
    out, versions = f["output"], os.path.join(f["root"], "levels")
    opening = read_table(spark, data_dir, "opening_stock")
    kind = "product_id STRING, opening BIGINT"

    def admit(batch: DataFrame, batch_id: int) -> None:
        last = _latest_version(spark, versions, below=batch_id)
        if last is None:
            levels, decided = spark.createDataFrame([], kind), spark.createDataFrame([], P.ADMIT_STREAM_SCHEMA)
        else:
            levels = spark.read.schema(kind).parquet(os.path.join(versions, f"v={last}"))
            # A batch that is run again must not take its own earlier output for retries.
            earlier = spark.read.schema(f"{P.ADMIT_STREAM_SCHEMA}, batch BIGINT, day DATE").parquet(out).filter(F.col("batch") < batch_id)
            days = [r.day for r in batch.select(F.to_date("requested_at").alias("day")).distinct().collect()]
            own = F.col("day").isin([d for d in days if d])
            decided = earlier.filter(own | F.col("day").isNull() if None in days else own)
        decisions, stock = P.admit_batch(batch, opening, levels, decided)
        write_batch(decisions.withColumn("day", F.to_date("requested_at")), out, batch_id, ["day"])
        written = spark.read.schema(P.ADMIT_STREAM_SCHEMA).parquet(os.path.join(out, f"batch={batch_id}")).drop("day")
        P.levels_after(written, stock, levels).write.mode("overwrite").parquet(os.path.join(versions, f"v={batch_id}"))

    _run_batches(table_stream(spark, data_dir, "checkout_requests"), admit, f["checkpoint"])
    return read_batches(spark, out, P.ADMIT_STREAM_SCHEMA)
