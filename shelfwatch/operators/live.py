"""One live row per product, from the documents of both feeds as they stand after their latest change.

What is kept of a feed are the events that can still decide: those of each document's latest cluster time. An event
that is published again later, in any batch, still counts as first published, so neither copies nor the
order of arrival change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwatch.functions.keys import folded
from shelfwatch.functions.timeparse import iso_event_time
from shelfwatch.operators.changes import change_events

_EVENT = ["doc_key", "cluster_time", "op", "cs", "ci", "publish_time", "message_id", "product_id"]


def deciding_events(events: DataFrame) -> DataFrame:
    """The events of each document's latest cluster time, each once as it was first published."""
    key = ["doc_key", "cluster_time", "op"]
    rest = [c for c in events.columns if c not in key]
    once = events.groupBy(*key).agg(F.min_by(F.struct(*rest), F.struct("publish_time", "message_id")).alias("e")).select(*key, "e.*")
    latest = Window.partitionBy("doc_key").orderBy(F.desc("cs"), F.desc("ci"))
    return once.withColumn("_place", F.rank().over(latest)).filter("_place = 1").select(*events.columns)


def product_events(messages: DataFrame, entity: str) -> DataFrame:
    """The deciding events among messages of one feed, with what the product table needs of their documents."""
    events = change_events(messages, entity).filter((F.col("op") == "delete") | F.col("valid"))
    if entity == "orders":
        return deciding_events(events.select(*_EVENT, "quantity", "price", folded("order_status").alias("status")))
    return deciding_events(events.select(*_EVENT, "quantity_after", iso_event_time("timestamp").alias("event_time"), "inventory_id", "id"))


def _present(events: DataFrame) -> DataFrame:
    """The documents that aren't deleted and name a product."""
    last = events.groupBy("doc_key").agg(F.max_by(F.struct(*[c for c in events.columns if c != "doc_key"]), F.struct("cs", "ci", "publish_time", "message_id")).alias("e"))
    return last.select("e.*").filter((F.col("op") != "delete") & F.col("product_id").isNotNull())


def live_product_status(order_events: DataFrame, movement_events: DataFrame) -> DataFrame:
    """Orders, sales and latest stock per product, from the deciding events of both feeds."""
    done, units = F.col("status") == "completed", F.coalesce("quantity", F.lit(0))
    sold = _present(order_events).groupBy("product_id").agg(
        F.count(F.when(done, 1)).alias("completed_orders"), F.count(F.when(F.col("status") == "failed", 1)).alias("failed_orders"),
        F.sum(F.when(done, units)).alias("units"), F.sum(F.when(done, units * F.col("price"))).alias("revenue"))
    known = F.col("quantity_after").isNotNull() & F.col("event_time").isNotNull()
    left = _present(movement_events).groupBy("product_id").agg(
        F.max_by(F.struct("quantity_after", "event_time"), F.when(known, F.struct("event_time", "inventory_id", "id"))).alias("last"))
    counts = {"completed_orders": "bigint", "failed_orders": "bigint", "units": "bigint", "revenue": "decimal(38,2)"}
    return sold.join(left, "product_id", "full").select(
        "product_id", *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in counts.items()],
        F.col("last.quantity_after").alias("stock"), F.col("last.event_time").alias("last_movement_at"))
