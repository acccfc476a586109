"""Removing redeliveries and stale versions.

At-least-once delivery repeats documents and the producers re-send later versions under the same
business key. The clean views keep one row per key: the latest loaded, with deterministic tie
breaks, plus the number of raw copies. Nearly every key is unique, so aggregating before the shuffle would sort
all rows and remove few. Rows are therefore dealt out by key first and sorted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.sources.tables import MOVEMENT_COLUMNS, ORDER_COLUMNS


def _latest_version(df: DataFrame, key: str, columns: list[str], *per: str) -> DataFrame:
    """One row per non-null ``key`` (and ``per``): greatest loaded_at, then id, then the other columns as text."""
    rest = [c for c in columns if c not in (key, "loaded_at", "id")]
    order = F.struct(
        F.col("loaded_at").alias("o0"), F.col("id").alias("o1"),
        *[F.col(c).cast("string").alias(f"o{i + 2}") for i, c in enumerate(rest)],
    )
    row = F.struct(*[F.col(c) for c in columns])
    latest = (
        df.filter(F.col(key).isNotNull())
        .repartition(key)
        .groupBy(key, *per)
        .agg(F.max_by(row, order).alias("_row"), F.count(F.lit(1)).alias("copies"))
    )
    # The key itself, not its copy in the row, tells Spark that the rows are still dealt out by it.
    return latest.select(*[key if c == key else F.col(f"_row.{c}").alias(c) for c in columns], *per, "copies")


def daily_order_versions(order_log: DataFrame) -> DataFrame:
    """The version of each order that was the latest at the end of each day on which rows of it were loaded (``known_on``)."""
    return _latest_version(order_log.withColumn("known_on", F.to_date("loaded_at")), "order_id", ORDER_COLUMNS, "known_on").drop("copies")


def dedup_orders(order_log: DataFrame) -> DataFrame:
    """One row per order_id (latest loaded version) with the number of raw copies."""
    return _latest_version(order_log, "order_id", ORDER_COLUMNS)


def dedup_movements(stock_movements: DataFrame) -> DataFrame:
    """One row per inventory_id (latest loaded version) with the number of raw copies."""
    return _latest_version(stock_movements, "inventory_id", MOVEMENT_COLUMNS)


def dedup_feed_deliveries(messages: DataFrame) -> DataFrame:
    """One row per (feed, message_id) with its payload and number of deliveries."""
    return messages.groupBy("feed", "message_id").agg(
        F.any_value("publish_time").alias("publish_time"),
        F.any_value("value").alias("value"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def payload_digest(value: Column) -> Column:
    """A fixed-size key for payload bytes (SHA-256 plus length), so payloads are never shuffled."""
    return F.concat(F.sha2(value, 256), F.lit(":"), F.length(value).cast("string"))


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Per feed and publish day: deliveries, distinct messages, redelivered and republished ids."""
    per_message = messages.groupBy("feed", "message_id").agg(
        F.any_value("publish_time").alias("publish_time"),
        F.any_value(payload_digest(F.col("value"))).alias("digest"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    shared = (
        per_message.groupBy("feed", "digest").agg(F.count(F.lit(1)).alias("ids"))
        .filter(F.col("ids") > 1).select("feed", "digest")
        .withColumn("republished", F.lit(True))
    )
    flagged = per_message.join(shared, ["feed", "digest"], "left")
    return flagged.groupBy("feed", F.to_date("publish_time").alias("day")).agg(
        F.sum("deliveries").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_messages"),
        F.count(F.when(F.col("deliveries") > 1, 1)).alias("redelivered"),
        F.count(F.when(F.col("republished"), 1)).alias("republished"),
    )


# Reference SQL (DuckDB): latest loaded version per order id with its number of copies.
DEDUP_ORDERS_SQL = """
SELECT id, order_id, product_id, product_name, category, quantity, price, customer_id, channel,
       order_status, timestamp, timezone('UTC', loaded_at) AS loaded_at, copies
FROM (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS copies,
         row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, id DESC,
           product_id::VARCHAR DESC NULLS LAST, product_name::VARCHAR DESC NULLS LAST,
           category::VARCHAR DESC NULLS LAST, quantity::VARCHAR DESC NULLS LAST,
           price::VARCHAR DESC NULLS LAST, customer_id::VARCHAR DESC NULLS LAST,
           channel::VARCHAR DESC NULLS LAST, order_status::VARCHAR DESC NULLS LAST,
           timestamp::VARCHAR DESC NULLS LAST) AS rn
  FROM order_log WHERE order_id IS NOT NULL)
WHERE rn = 1
"""

DEDUP_FEED_DELIVERIES_SQL = """
SELECT feed, message_id, timezone('UTC', min(publish_time)) AS publish_time, any_value(value) AS value,
       count(*) AS deliveries
FROM feed_messages GROUP BY feed, message_id
"""
