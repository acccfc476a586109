"""What stockouts lead to: whether customers came back, and how soon anyone noticed.

Both questions look for the nearest event in a sequence, so they are scans over time, not joins of
all events with each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.keys import folded
from shelfwatch.functions.timeparse import iso_event_time, whole_seconds_between
from shelfwatch.operators.alerts import TICK_SECONDS, tick_of
from shelfwatch.operators.common import nearest_in_sequence, time_bucket
from shelfwatch.operators.dedup import dedup_orders
from shelfwatch.operators.stock import stockout_episodes

DAY = dt.timedelta(days=1)


def stockout_recovery(order_log: DataFrame, catalogue: DataFrame, window: dt.timedelta = DAY) -> DataFrame:
    """Per product, what customers did within ``window`` after a failed order.

    They bought the product (``recovered``), else something of its catalogue category (``substituted``), or neither (``lost``).
    """
    orders = dedup_orders(order_log).select("customer_id", "product_id", folded("order_status").alias("status"), iso_event_time("timestamp").alias("at")).where(
        "customer_id IS NOT NULL AND product_id IS NOT NULL AND at IS NOT NULL AND status IN ('failed', 'completed')")
    orders = orders.select("customer_id", "product_id", "at", (F.col("status") == "failed").alias("failed"))

    def bought_soon(rows: DataFrame, what: str, name: str) -> DataFrame:
        bought = F.when(~F.col("failed"), F.col("at"))
        # Purchases at the very time of a failed order come before it, so they don't count.
        found = nearest_in_sequence(rows, ["customer_id", what], ["at", "failed"], time_bucket(F.col("at")), bought, "next", "after")
        soon = F.unix_micros("next") - F.unix_micros("at") <= int(window.total_seconds() * 1_000_000)
        return found.withColumn(name, F.coalesce(soon, F.lit(False))).drop("next")

    same = bought_soon(orders, "product_id", "recovered").join(catalogue.select("product_id", "category"), "product_id", "left")
    # Without a category, nothing but the product itself can stand in for it.
    alike = F.coalesce(F.concat(F.lit("c:"), "category"), F.concat(F.lit("p:"), "product_id"))
    # From here on, it doesn't matter which product of a category was bought. The filter keeps all rows: it tells Spark that the key is never null.
    wanted = F.when(F.col("failed"), F.col("product_id"))
    rows = same.select("customer_id", "at", "failed", "recovered", wanted.alias("product_id"), alike.alias("alike")).where("alike IS NOT NULL")
    failed = bought_soon(rows, "alike", "substituted").where("failed")

    def n(condition: str):
        return F.count(F.when(F.expr(condition), 1))

    return failed.groupBy("product_id").agg(F.count("*").alias("failed_orders"), n("recovered").alias("recovered"),
                                            n("NOT recovered AND substituted").alias("substituted"), n("NOT recovered AND NOT substituted").alias("lost"))


def stockout_detection_delay(stock_movements: DataFrame, order_log: DataFrame) -> DataFrame:
    """For each stretch at zero stock, when the first order failed and when a five-minute check could first report it.

    A check sees a failed order that was loaded before it and is dated at most five minutes earlier. Open stretches have no end.
    """
    starts = stockout_episodes(stock_movements).select("product_id", F.col("started_at").alias("at"), "start_inventory_id",
                                                       F.coalesce("ended_at", F.lit("9999-12-31").cast("timestamp")).alias("until"))
    seen = tick_of(F.col("loaded_at"))
    in_time = F.unix_micros(seen) - F.unix_micros("at") <= TICK_SECONDS * 1_000_000
    failed = order_log.where((F.col("order_status") == "failed") & F.col("product_id").isNotNull()).select(
        "product_id", iso_event_time("timestamp").alias("at"), "loaded_at").where("at IS NOT NULL").select("product_id", "at", F.when(in_time, seen).alias("seen"))
    points = starts.unionByName(failed, allowMissingColumns=True)
    # A product's stretches don't overlap, so an order can only lie in the last one that began before it, or at the same time.
    is_order = F.col("start_inventory_id").isNull()
    stretch = F.when(~is_order, F.struct("start_inventory_id", "until"))
    placed = nearest_in_sequence(points, "product_id", ["at", is_order, "until"], time_bucket(F.col("at")), stretch, "last").where(~is_order | (F.col("at") < F.col("last.until")))
    order_at = F.when(is_order, F.col("at"))
    # Each stretch is counted with its orders, so those without any stay.
    return placed.groupBy(F.coalesce("start_inventory_id", "last.start_inventory_id").alias("start_inventory_id"), "product_id").agg(
        F.min(F.when(~is_order, F.col("at"))).alias("started_at"), F.count(order_at).alias("failed_orders"), F.min(order_at).alias("first_failed_at"),
        F.min("seen").alias("alerted_at")).withColumn("delay_seconds", whole_seconds_between("alerted_at", "started_at"))
