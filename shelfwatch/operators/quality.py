"""Data-quality checks on the warehouse tables: event-time text, lateness, unknown products and
catalogue drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.keys import collapsed
from shelfwatch.functions.timeparse import iso_event_time, iso_shape, utc_day, whole_seconds_between

LATE_AFTER_SECONDS = 600


def _both_tables(order_log: DataFrame, stock_movements: DataFrame, *cols: str) -> DataFrame:
    return order_log.select(F.lit("order_log").alias("table_name"), *cols).unionByName(
        stock_movements.select(F.lit("stock_movements").alias("table_name"), *cols))


def timestamp_shapes(df: DataFrame) -> DataFrame:
    """Adds ``shape`` and ``event_time`` for the ``timestamp`` text of each row."""
    return df.withColumn("shape", iso_shape(F.col("timestamp"))).withColumn(
        "event_time", iso_event_time(F.col("timestamp")))


def timestamp_audit(order_log: DataFrame, stock_movements: DataFrame) -> DataFrame:
    """Rows per table and timestamp shape, with the range of readable event times."""
    rows = timestamp_shapes(_both_tables(order_log, stock_movements, "timestamp"))
    return rows.groupBy("table_name", "shape").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
    )


def invalid_time_rows(table: DataFrame) -> DataFrame:
    """Rows whose timestamp text is present but unreadable (for the quarantine table)."""
    return timestamp_shapes(table).filter(F.col("shape") == "invalid").drop("event_time")


def late_arrivals(order_log: DataFrame, stock_movements: DataFrame) -> DataFrame:
    """Per table and load day: rows, rows over ten minutes late, rows ahead of their load time."""
    rows = _both_tables(order_log, stock_movements, "timestamp", "loaded_at").withColumn(
        "event_time", iso_event_time(F.col("timestamp"))).filter(F.col("event_time").isNotNull())
    lateness_us = F.unix_micros("loaded_at") - F.unix_micros("event_time")
    return rows.groupBy("table_name", utc_day("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lateness_us > LATE_AFTER_SECONDS * 1_000_000, 1)).alias("late_rows"),
        F.count(F.when(lateness_us < 0, 1)).alias("ahead_rows"),
        F.max(whole_seconds_between(F.col("loaded_at"), F.col("event_time"))).alias("max_lateness_seconds"),
    )


def orphan_product_orders(order_log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Order rows whose product id is null or unknown to the catalogue, per product id."""
    known = catalogue.select("product_id").distinct()
    orphans = order_log.select("product_id", "order_id", "loaded_at").join(known, "product_id", "left_anti")
    return orphans.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("order_id").alias("orders"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


def catalogue_drift(order_log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Order rows whose copied name, category or price differ from the catalogue."""
    cat = catalogue.select(
        "product_id", F.col("product_name").alias("c_name"), F.col("category").alias("c_cat"),
        F.col("price").alias("c_price"))
    rows = order_log.select("product_id", "product_name", "category", "price").join(cat, "product_id")

    def compared(field: str, theirs: str) -> Column:
        o, e = F.col(field), F.col(theirs)
        cosmetic = F.lit(False) if field == "price" else collapsed(o) == collapsed(e)
        return F.struct(F.lit(field).alias("field"), e.cast("string").alias("expected"), o.cast("string").alias("observed"),
                        (o != e).alias("differs"), cosmetic.alias("cosmetic"))

    fields = F.array(compared("product_name", "c_name"), compared("category", "c_cat"), compared("price", "c_price"))
    drifts = rows.select("product_id", F.inline(F.filter(fields, lambda f: f["differs"])))
    return drifts.groupBy("product_id", "field", "observed").agg(
        F.any_value("expected").alias("expected"),
        F.count(F.lit(1)).alias("rows"),
        F.bool_or("cosmetic").alias("cosmetic"),
    ).select("product_id", "field", "expected", "observed", "rows", "cosmetic")


# Reference SQL (DuckDB): order rows whose product id is null or unknown to the catalogue.
ORPHAN_PRODUCT_ORDERS_SQL = """
SELECT o.product_id, count(*) AS rows, count(DISTINCT o.order_id) AS orders,
       timezone('UTC', min(o.loaded_at)) AS first_loaded, timezone('UTC', max(o.loaded_at)) AS last_loaded
FROM order_log o
WHERE o.product_id IS NULL OR o.product_id NOT IN (SELECT product_id FROM catalogue)
GROUP BY o.product_id
"""
