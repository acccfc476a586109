"""Alert checks over the orders and dead-letter tables.

The scheduled run evaluates two checks at ``as_of``: dead letters recorded in the lookback
(feed health) and failed orders in the lookback counted per product name and category (the
stockout signal). Each yields at most one alert row. The lookback is inclusive at its start and
has no upper bound, so rows stamped after ``as_of`` also count.

Backfills replay the five-minute schedule over a period with a closed window ``[t - 5 min, t)``
per tick; each row falls in exactly one tick, so the replay is one aggregation, not a loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwatch.functions.timeparse import (
    epoch_bucket_start,
    iso_event_time,
    utc_day,
    whole_seconds_between,
)

DEFAULT_LOOKBACK = dt.timedelta(minutes=5)
TICK_SECONDS = 300

ALERT_COLUMNS = ["kind", "as_of", "subject", "body"]


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def _cutoff(as_of, lookback: dt.timedelta) -> Column:
    return _ts(as_of) - F.make_dt_interval(secs=F.lit(lookback.total_seconds()))


def with_event_time(df: DataFrame, text_col: str = "timestamp", name: str = "event_time") -> DataFrame:
    """Add the parsed ISO-8601 event time of ``text_col``."""
    return df.withColumn(name, iso_event_time(F.col(text_col)))


def written_since(df: DataFrame, since: Column, text_col: str = "timestamp") -> DataFrame:
    """Rows whose event-time text can't be before ``since``, told by its date alone.

    The text begins with the local date, which is at most one day behind the date in UTC. Comparing the text itself
    lets the Parquet reader skip the parts of a table that hold only older rows. Rows without an event time may stay.
    """
    return df.filter(F.col(text_col) >= F.date_format(since - F.expr("INTERVAL 1 DAY"), "yyyy-MM-dd"))


def recent(df: DataFrame, as_of, lookback: dt.timedelta = DEFAULT_LOOKBACK, time_col: str = "event_time") -> DataFrame:
    """Rows at or after ``as_of - lookback`` (no upper bound)."""
    return df.filter(F.col(time_col) >= _cutoff(as_of, lookback))


# --- feed health ------------------------------------------------------------------------------

def failed_event_count(dead_letters: DataFrame, as_of, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """Dead letters recorded in the lookback before ``as_of``; always exactly one row."""
    rows = recent(with_event_time(written_since(dead_letters.select("timestamp"), _cutoff(as_of, lookback))), as_of, lookback)
    return rows.agg(F.count(F.lit(1)).alias("count")).select(
        _ts(as_of).alias("as_of"),
        F.lit(int(lookback.total_seconds())).cast("bigint").alias("lookback_seconds"),
        "count",
    )


def dead_letter_alert(dead_letters: DataFrame, as_of, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """One 'failed_events' alert when any dead letter was recorded in the lookback."""
    minutes = lookback.total_seconds() / 60
    span = f"{minutes:g} minutes"
    n = F.col("count")
    return failed_event_count(dead_letters, as_of, lookback).filter(n > 0).select(
        F.lit("failed_events").alias("kind"),
        "as_of",
        n,
        F.format_string("[PIPELINE ALERT] %d failed events detected", n).alias("subject"),
        F.format_string(
            "Dead letters recorded in " + span + " before the check: %d. Their reasons and payloads are kept for replay.",
            n,
        ).alias("body"),
    )


# --- stockout signal --------------------------------------------------------------------------

def stockout_products(orders: DataFrame, as_of, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """Failed orders in the lookback, counted per exact (product_name, category)."""
    failed = orders.select("product_name", "category", "order_status", "timestamp").filter(
        F.col("order_status") == "failed"
    )
    return (
        recent(with_event_time(written_since(failed, _cutoff(as_of, lookback))), as_of, lookback)
        .groupBy("product_name", "category")
        .agg(F.count(F.lit(1)).alias("failed_orders"))
    )


def _none_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("None"))


def stockout_digest(groups: DataFrame, as_of) -> DataFrame:
    """One 'stockout' alert listing every group, lines sorted; empty when there are no groups.

    The digest holds one line per (name, category) group, so its size is bounded by the catalogue.
    """
    line = F.format_string("- %s (%s): %d failed orders", _none_if_null("product_name"),
                           _none_if_null("category"), F.col("failed_orders"))
    stamp = F.date_format(_ts(as_of), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    digest = groups.agg(
        F.count(F.lit(1)).alias("groups"),
        F.array_join(F.sort_array(F.collect_list(line)), "\n").alias("lines"),
    ).filter(F.col("groups") > 0)
    return digest.select(
        F.lit("stockout").alias("kind"),
        _ts(as_of).alias("as_of"),
        "groups",
        F.format_string("[STOCKOUT ALERT] %d product(s) out of stock", F.col("groups")).alias("subject"),
        F.concat(
            F.lit("The following products have insufficient stock and are failing orders:\n\n"),
            F.col("lines"), F.lit("\n\nTimestamp: "), stamp,
        ).alias("body"),
    )


def stockout_alert(orders: DataFrame, as_of, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """The stockout digest alert for ``as_of``."""
    return stockout_digest(stockout_products(orders, as_of, lookback), as_of)


def alert_cycle(orders: DataFrame, dead_letters: DataFrame, as_of,
                lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """Both checks at ``as_of``: zero to two alert rows (kind, as_of, subject, body)."""
    return dead_letter_alert(dead_letters, as_of, lookback).select(*ALERT_COLUMNS).unionByName(
        stockout_alert(orders, as_of, lookback).select(*ALERT_COLUMNS)
    )


# --- schedule replay --------------------------------------------------------------------------

def tick_of(ts: Column) -> Column:
    """The schedule tick t whose window [t - 5 min, t) holds ``ts``."""
    return epoch_bucket_start(ts, TICK_SECONDS) + F.expr(f"INTERVAL {TICK_SECONDS} SECONDS")


def alert_backfill(orders: DataFrame, dead_letters: DataFrame, start=None, end=None) -> DataFrame:
    """Alerts the five-minute schedule would have raised at every tick in [start, end].

    One row per (tick, kind) with a count above zero: dead letters for 'failed_events', groups of
    failed orders for 'stockout'; ``events`` holds the rows counted.
    """
    def in_range(df: DataFrame) -> DataFrame:
        cond = F.lit(True)
        if start is not None:
            cond = cond & (F.col("as_of") >= _ts(start))
        if end is not None:
            cond = cond & (F.col("as_of") <= _ts(end))
        return df.filter(cond)

    dl = in_range(
        with_event_time(dead_letters.select("timestamp"))
        .filter(F.col("event_time").isNotNull())
        .select(tick_of(F.col("event_time")).alias("as_of"))
    )
    failed_events = dl.groupBy("as_of").agg(F.count(F.lit(1)).alias("count")).select(
        "as_of", F.lit("failed_events").alias("kind"), "count", F.col("count").alias("events"))

    fo = in_range(
        with_event_time(orders.select("product_name", "category", "order_status", "timestamp")
                        .filter(F.col("order_status") == "failed"))
        .filter(F.col("event_time").isNotNull())
        .select(tick_of(F.col("event_time")).alias("as_of"), "product_name", "category")
    )
    stockout = (
        fo.groupBy("as_of", "product_name", "category").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("as_of").agg(F.count(F.lit(1)).alias("count"), F.sum("n").alias("events"))
        .select("as_of", F.lit("stockout").alias("kind"), "count", "events")
    )
    return failed_events.unionByName(stockout)


def failure_checks(dead_letters: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """The dead-letter checks at the ticks from ``first`` to ``last``: rows written (``publish_time``) in the five minutes before each."""
    due = dead_letters.select(tick_of(F.col("publish_time")).alias("as_of")).where(F.col("as_of").between(_ts(first), _ts(last)))
    return due.groupBy("as_of").agg(F.count(F.lit(1)).alias("count")).select("as_of", F.lit("failed_events").alias("kind"), "count", F.col("count").alias("events"))


def stockout_checks(orders: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """The stockout checks at the ticks from ``first`` to ``last``, each over what had been written before it.

    A failed order counts from the first tick after its ``publish_time`` to the last one within five minutes of its event time, which may be
    far in the future. So every order is a stretch of ticks. Stretches are added up by their ends; for the number of products, each
    only counts where no earlier stretch of the same product reaches. No order is copied to its ticks.
    """
    ends = orders.where(F.col("order_status") == "failed").select(
        "product_name", "category", F.greatest(tick_of(F.col("publish_time")), _ts(first)).alias("begin"), F.least(tick_of(F.col("event_time")), _ts(last)).alias("end"))
    stretches = ends.where("begin <= end").groupBy("product_name", "category", "begin", "end").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("product_name", "category").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    tick = F.expr(f"INTERVAL {TICK_SECONDS} SECONDS")
    new = F.greatest("begin", F.max("end").over(earlier) + tick)
    none = F.lit(0).cast("bigint")

    def change(at, groups, events):
        return F.struct(at.alias("at"), F.lit(groups).cast("bigint").alias("groups"), events.alias("events"))

    stretches = stretches.withColumn("new", new).select(F.inline(F.concat(
        F.array(change(F.col("begin"), 0, F.col("n")), change(F.col("end") + tick, 0, -F.col("n"))),
        F.when(F.col("new") <= F.col("end"), F.array(change(F.col("new"), 1, none), change(F.col("end") + tick, -1, none))).otherwise(F.array()))))
    # At most one row per tick from here on.
    so_far = Window.orderBy("at")
    totals = stretches.groupBy("at").agg(F.sum("groups").alias("groups"), F.sum("events").alias("events")).select(
        "at", F.sum("groups").over(so_far).alias("count"), F.sum("events").over(so_far).alias("events"), F.lead("at").over(so_far).alias("next"))
    return totals.where("count > 0").select(F.explode(F.sequence("at", F.col("next") - tick, tick)).alias("as_of"), F.lit("stockout").alias("kind"), "count", "events")


def missed_stockout_signals(orders: DataFrame, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """Failed orders loaded too late for any scheduled check to count them."""
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("event_time")
    rows = with_event_time(
        orders.select("product_name", "category", "order_status", "timestamp", "loaded_at")
        .filter(F.col("order_status") == "failed")
    ).filter(F.col("event_time").isNotNull() & (delay_us > F.lit(int(lookback.total_seconds() * 1_000_000))))
    return rows.groupBy("product_name", "category", utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("missed"),
        F.max(whole_seconds_between(F.col("loaded_at"), F.col("event_time"))).alias("max_delay_seconds"),
    )


# --- dead-letter analysis ---------------------------------------------------------------------

def dead_letter_reasons(dead_letters: DataFrame) -> DataFrame:
    """Dead letters by day, entity, stage and a stable reason code."""
    source = F.col("source")
    reason_text = F.col("failure_reason")
    stage = (
        F.when(source == "parse", "parse")
        .when(source.isin("orders", "inventory"), "extract")
        .when(source.contains("."), "insert")
        .otherwise("other")
    )
    entity = (
        F.when(stage == "extract", source)
        .when(stage == "insert", F.substring_index(source, ".", -1))
    )
    quoted_key = F.regexp_extract(reason_text, r"^'([^']*)'$", 1)
    insert_field = F.regexp_extract(reason_text, r"'location': '([^']*)'", 1)
    reason = (
        F.when(stage == "parse",
               F.when(reason_text.contains("codec can't decode"), "invalid_utf8").otherwise("invalid_json"))
        .when(stage == "extract",
              F.when(reason_text.rlike(r"^'[^']*'$"), F.concat(F.lit("missing:"), quoted_key)).otherwise("type_error"))
        .when(stage == "insert",
              F.when(reason_text.rlike(r"'location': '[^']*'"), F.concat(F.lit("field:"), insert_field))
              .otherwise("other"))
        .otherwise("other")
    )
    rows = dead_letters.select(
        utc_day(iso_event_time(F.col("timestamp"))).alias("day"),
        entity.alias("entity"), stage.alias("stage"), reason.alias("reason"), "raw_message",
    )
    return rows.groupBy("day", "entity", "stage", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("raw_message").alias("distinct_messages"),
    )


def failure_spikes(orders: DataFrame, min_failed: int = 3, sigmas: float = 3.0) -> DataFrame:
    """Product hours whose failed orders exceed the product's hourly mean by ``sigmas`` deviations.

    Hours without failures count as zero, so the mean and variance are computed from the sums over
    the failing hours and the length of the whole hour range, without materialising empty hours.
    """
    timed = with_event_time(orders.select("product_id", "order_status", "timestamp")).filter(
        F.col("event_time").isNotNull())
    hour = epoch_bucket_start(F.col("event_time"), 3600)
    bounds = timed.agg(F.min(hour).alias("lo"), F.max(hour).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        hours = 1
    else:
        hours = int((bounds["hi"] - bounds["lo"]).total_seconds() // 3600) + 1
    hourly = (
        timed.filter((F.col("order_status") == "failed") & F.col("product_id").isNotNull())
        .groupBy("product_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("failed_orders"))
    )
    # One row per failing (product, hour): at most the number of hours in the range per product.
    w = Window.partitionBy("product_id")
    n = F.lit(float(hours))
    with_mean = hourly.withColumn("mean", F.sum("failed_orders").over(w) / n)
    dev = F.col("failed_orders") - F.col("mean")
    stats = with_mean.withColumn(
        "sd",
        F.sqrt((F.sum(dev * dev).over(w) + (n - F.count(F.lit(1)).over(w)) * F.col("mean") * F.col("mean")) / n),
    )
    return stats.filter(
        (F.col("failed_orders") >= min_failed) & (F.col("failed_orders") > F.col("mean") + sigmas * F.col("sd"))
    ).select("product_id", "hour", "failed_orders", "mean", "sd")


def _iso(col: str) -> str:
    from shelfwatch.functions.timeparse import duckdb_iso_event_time

    return duckdb_iso_event_time(col)


# Reference SQL (DuckDB, tables as views) with the default as_of: the latest failed order.
STOCKOUT_PRODUCTS_SQL = f"""
WITH t AS (SELECT *, {_iso('timestamp')} AS et FROM order_log),
     a AS (SELECT max(et) AS as_of FROM t WHERE order_status = 'failed')
SELECT product_name, category, count(*) AS failed_orders
FROM t, a
WHERE order_status = 'failed' AND et >= a.as_of - INTERVAL 5 MINUTE
GROUP BY product_name, category
"""

FAILED_EVENT_COUNT_SQL = f"""
WITH a AS (SELECT max({_iso('timestamp')}) AS as_of FROM order_log WHERE order_status = 'failed')
SELECT a.as_of, CAST(300 AS BIGINT) AS lookback_seconds,
       (SELECT count(*) FROM dead_letters WHERE {_iso('timestamp')} >= a.as_of - INTERVAL 5 MINUTE) AS count
FROM a
"""
