"""Continuous versions of the operators, as Structured Streaming queries.

Every query keeps its progress in a checkpoint and writes each micro-batch under its batch id, so a stop at
any point followed by a restart neither loses nor duplicates rows. Lateness is a rule about
the row itself: how long after its event time it was loaded. So a producer's clock that is off makes no other row late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.timeparse import iso_event_time
from shelfwatch.operators.admission import admit_requests
from shelfwatch.operators.alerts import TICK_SECONDS
from shelfwatch.operators.ingest import TABLE_COLUMNS, classify_messages, dead_letter_rows, route
from shelfwatch.sources.tables import ORDER_COLUMNS
from shelfwatch.streaming.runner import write_batch

LATE_LIMIT = dt.timedelta(minutes=10)
# Files of parallel writers may be this much out of order.
DISORDER = dt.timedelta(minutes=10)
WAIT_US = int((LATE_LIMIT + DISORDER).total_seconds() * 1_000_000)
WINDOW = f"{TICK_SECONDS} seconds"


def on_time(df: DataFrame, limit: dt.timedelta = LATE_LIMIT) -> DataFrame:
    """Rows with a readable event time loaded at most ``limit`` after it (the lateness rule)."""
    timed = df.withColumn("event_time", iso_event_time(F.col("timestamp"))).filter(F.col("event_time").isNotNull())
    lateness = F.unix_micros("loaded_at") - F.unix_micros("event_time")
    return timed.filter(lateness <= int(limit.total_seconds() * 1_000_000))


# --- ingestion --------------------------------------------------------------------------------

def ingest_batch_writer(entity: str, table_path: str, dead_letter_path: str):
    """foreachBatch function: classify once, write accepted rows and dead letters of this batch.

    Accepted rows are partitioned by event date, dead letters by the date they were published; both keep their ``publish_time``. Dead
    letters carry the processing time. Both are written under the batch id, so a replayed batch replaces its own earlier output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_messages(batch.filter(F.col("feed") == entity), entity).persist()
        try:
            rows = route(classified, F.col("stage").isNull(), ["message_id", "publish_time", *TABLE_COLUMNS[entity]])
            write_batch(rows.withColumn("event_date", F.to_date("event_time")), table_path, batch_id, ["event_date"])
            write_dead_letters(dead_letter_rows(classified), entity, dead_letter_path, batch_id)
        finally:
            classified.unpersist()
    return write


def write_dead_letters(letters: DataFrame, entity: str, path: str, batch_id: int) -> None:
    """Add one micro-batch's rejects to the dead-letter table that all feeds share."""
    stamped = letters.withColumns({"entity": F.lit(entity), "recorded_at": F.current_timestamp(), "publish_date": F.to_date("publish_time")})
    write_batch(stamped, f"{path}/entity={entity}", batch_id, ["publish_date"])


def start_ingest(messages_stream: DataFrame, entity: str, table_path: str, dead_letter_path: str,
                 checkpoint: str, available_now: bool = True, processing_time: str | None = None, writer=None):
    """Start the ingestion query of one feed; ``writer`` replaces the usual foreachBatch function."""
    query = (messages_stream.writeStream.foreachBatch(writer or ingest_batch_writer(entity, table_path, dead_letter_path))
             .option("checkpointLocation", checkpoint).queryName(f"ingest_{entity}"))
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime=processing_time or "30 seconds")
    return query.start()


# --- windowed checks --------------------------------------------------------------------------

def stockout_window_counts(orders: DataFrame, limit: dt.timedelta = LATE_LIMIT) -> DataFrame:
    """Failed orders per five-minute window and exact (product_name, category), over one batch of rows."""
    failed = on_time(orders.filter(F.col("order_status") == "failed"), limit)
    return failed.groupBy(F.window("event_time", WINDOW), "product_name", "category").agg(F.count(F.lit(1)).alias("failed_orders")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "product_name", "category", "failed_orders")


def failure_window_counts(dead_letters: DataFrame) -> DataFrame:
    """Dead letters per five-minute window, over one batch of rows."""
    timed = dead_letters.withColumn("t", iso_event_time(F.col("timestamp"))).filter(F.col("t").isNotNull())
    return timed.groupBy(F.window("t", WINDOW)).agg(
        F.count(F.lit(1)).alias("failed_events"),
        F.count(F.when(F.col("source") == "parse", 1)).alias("parse_failures"),
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
             "failed_events", "parse_failures")


def pane_units(orders: DataFrame, limit: dt.timedelta = LATE_LIMIT) -> DataFrame:
    """Completed units per product and five-minute pane, over one batch of rows."""
    rows = on_time(orders.filter(
        (F.col("order_status") == "completed") & F.col("product_id").isNotNull() & F.col("quantity").isNotNull()), limit)
    return rows.groupBy(F.window("event_time", WINDOW).alias("pane"), "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units")).select(F.col("pane.start").alias("pane_start"), "product_id", "units")


def merge_counts(partials: DataFrame, *counts: str) -> DataFrame:
    """Add up the partial ``counts`` of all micro-batches; the other columns are the key."""
    keys = [c for c in partials.columns if c not in counts]
    return partials.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in counts]).select(*partials.columns)


def sliding_units(panes: DataFrame) -> DataFrame:
    """Units per product in hour-long windows that slide by one pane, from merged pane counts."""
    return panes.groupBy(F.window("pane_start", "1 hour", WINDOW), "product_id").agg(F.sum("units").cast("bigint").alias("units")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "product_id", "units")


def stockout_alerts(windows: DataFrame) -> DataFrame:
    """Alert rows (as_of, kind, count, events) from stockout windows: groups and failed orders."""
    return windows.groupBy(F.col("window_end").alias("as_of")).agg(
        F.count(F.lit(1)).alias("count"), F.sum("failed_orders").cast("bigint").alias("events")
    ).select("as_of", F.lit("stockout").alias("kind"), "count", "events")


def failure_alerts(windows: DataFrame) -> DataFrame:
    """Alert rows from windows of dead letters."""
    return windows.select(F.col("window_end").alias("as_of"), F.lit("failed_events").alias("kind"),
                          F.col("failed_events").alias("count"), F.col("failed_events").alias("events"))


def rank_fast_movers(window_units: DataFrame, top: int = 10) -> DataFrame:
    """Top products per window."""
    from pyspark.sql.window import Window

    w = Window.partitionBy("window_start").orderBy(F.col("units").desc(), F.col("product_id").asc())
    return window_units.filter(F.col("units") > 0).withColumn("rank", F.row_number().over(w)).filter(
        F.col("rank") <= top).select("window_start", "window_end", "rank", "product_id", "units")


# --- state kept in tables ------------------------------------------------------------------------------

ORDER_STREAM_SCHEMA = (
    "id STRING, order_id STRING, product_id STRING, product_name STRING, category STRING, "
    "quantity BIGINT, price DECIMAL(12,2), customer_id STRING, channel STRING, order_status STRING, "
    "timestamp STRING, loaded_at TIMESTAMP"
)
DAY_US = 24 * 3600 * 1_000_000


RECENT_SCHEMA = "order_id STRING, passed_us BIGINT"


def first_arrivals(orders: DataFrame, recent: DataFrame, place: list[str]) -> DataFrame:
    """Rows of one micro-batch that pass: those without an order id, and each order's row unless another row of it
    passed within 24 hours of load time, in this batch or among ``recent`` (order_id, passed_us).

    Rows are taken in order of loaded_at, then of the columns ``place``.
    """
    row = F.struct(*ORDER_COLUMNS)
    once = orders.filter(F.col("order_id").isNotNull()).groupBy("order_id", F.unix_micros("loaded_at").alias("us")).agg(
        F.min_by(row, F.struct(*place)).alias("row"))
    arrived = once.groupBy("order_id").agg(F.sort_array(F.collect_list("us")).alias("times"))
    before = recent.groupBy("order_id").agg(F.collect_list("passed_us").alias("before"))
    known = F.coalesce("before", F.array().cast("array<bigint>"))

    def passes(passed, us):
        return F.when(F.forall(passed, lambda p: F.abs(us - p) >= DAY_US), F.concat(passed, F.array(us))).otherwise(passed)

    new = arrived.join(before, "order_id", "left").select("order_id", F.explode(F.array_except(F.aggregate("times", known, passes), known)).alias("us"))
    passed = once.join(new, ["order_id", "us"]).select("row.*")
    return passed.unionByName(orders.filter(F.col("order_id").isNull()).select(*ORDER_COLUMNS))


def still_recent(recent: DataFrame, passed: DataFrame) -> DataFrame:
    """``recent`` with the rows that have ``passed``, without those over 24 hours older than the latest."""
    rows = recent.unionByName(passed.filter(F.col("order_id").isNotNull()).select("order_id", F.unix_micros("loaded_at").alias("passed_us")))
    latest = rows.agg(F.max("passed_us")).first()[0] or 0
    return rows.filter(F.col("passed_us") > latest - DAY_US)


ADMIT_STREAM_SCHEMA = (
    "request_id STRING, product_id STRING, requested_at TIMESTAMP, requested_quantity BIGINT, "
    "order_status STRING, quantity BIGINT, stock_before BIGINT, stock_after BIGINT"
)


def admit_batch(requests: DataFrame, opening_stock: DataFrame, levels: DataFrame, decided: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decisions on one micro-batch, and the stock that each product starts from.

    ``levels`` (product_id, opening) is what earlier batches left; products without a row there start from
    ``opening_stock``. Within a micro-batch requests are taken in (requested_at, request_id) order; across batches in
    arrival order. Requests whose id is in ``decided`` are retries and get no second decision, however late they arrive.
    """
    counted = opening_stock.groupBy("product_id").agg(F.max("opening").cast("bigint").alias("opening"))
    stock = levels.unionByName(counted.join(levels, "product_id", "left_anti"))
    return admit_requests(requests.join(decided.select("request_id"), "request_id", "left_anti"), stock), stock


def levels_after(decisions: DataFrame, stock: DataFrame, levels: DataFrame) -> DataFrame:
    """``levels`` after a micro-batch with these decisions, which started from ``stock``."""
    used = decisions.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.sum("quantity").alias("used"))
    left = F.greatest(F.coalesce("opening", F.lit(0)), F.lit(0)) - F.col("used")
    changed = used.join(stock, "product_id", "left").select("product_id", left.cast("bigint").alias("opening"))
    return changed.unionByName(levels.join(used, "product_id", "left_anti"))


def distinct_beats(beats: DataFrame) -> DataFrame:
    """The different beats of one batch of rows; sessions are made of these on reading."""
    return beats.filter(F.col("watcher").isNotNull() & F.col("beat_time").isNotNull()).select("watcher", "feed", "beat_time").distinct()


def latest_levels(movements: DataFrame) -> DataFrame:
    """Latest reported level per product among movements (used per micro-batch and for merging)."""
    rows = movements.filter(F.col("product_id").isNotNull() & F.col("quantity_after").isNotNull())
    if "event_time" not in rows.columns:
        rows = rows.withColumn("event_time", iso_event_time(F.col("timestamp")))
    rows = rows.filter(F.col("event_time").isNotNull())
    order = F.struct("event_time", "loaded_at", "inventory_id", "id")
    latest = rows.groupBy("product_id").agg(F.max_by(
        F.struct(F.col("quantity_after").alias("stock"), F.col("event_time").alias("last_movement_at"),
                 "inventory_id", "loaded_at", "id"), order).alias("r"))
    return latest.select("product_id", "r.stock", "r.last_movement_at", "r.inventory_id", "r.loaded_at", "r.id")


def ingest_columns(entity: str) -> list[str]:
    return ["message_id", *TABLE_COLUMNS[entity]]


def merge_levels(previous: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge two current-stock tables, keeping per product the later movement."""
    both = previous.unionByName(latest)
    order = F.struct("last_movement_at", "loaded_at", "inventory_id", "id")
    merged = both.groupBy("product_id").agg(F.max_by(F.struct(*[c for c in both.columns if c != "product_id"]), order).alias("r"))
    return merged.select("product_id", "r.*")
