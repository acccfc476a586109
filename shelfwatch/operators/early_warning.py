"""An early stockout warning: the chance that a product's orders fail in the next hour.

Orders are counted per product and hour. From then on every product has one row an hour, however busy it is, and what came before an hour
is a difference of running sums. A logistic regression learns from the hours before a cutoff and scores those from it on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwatch.functions.keys import folded
from shelfwatch.functions.timeparse import iso_event_time
from shelfwatch.operators.dedup import dedup_orders

TEST_HOURS = 72
# Hours before the cutoff that the model learns from.
TRAINING_HOURS = 28 * 24
# How far back features look, in hours.
SPANS = (1, 3, 6, 24, 72, 168)
HOUR_US = 3600 * 1_000_000
FEATURES = [*[f"failed_{k}" for k in SPANS], *[f"orders_{k}" for k in SPANS], "day_sin", "day_cos"]


def last_hour(order_log: DataFrame) -> int | None:
    """The hour of the latest event time, as hours since 1970."""
    latest = order_log.agg(F.max(F.unix_micros(iso_event_time("timestamp")))).first()[0]
    return None if latest is None else latest // HOUR_US


def hour_number(at: dt.datetime) -> int:
    return int(at.replace(tzinfo=at.tzinfo or dt.timezone.utc).timestamp() // 3600)


def product_hours(order_log: DataFrame, cutoff: int, last: int, training_hours: int = TRAINING_HOURS) -> DataFrame:
    """One row per product and hour up to ``last``: the ``label`` (whether orders failed in that hour), ``baseline`` (orders
    that failed in the 24 hours before it) and the features, which only know earlier hours."""
    first = cutoff - training_hours - max(SPANS)
    orders = dedup_orders(order_log).where("product_id IS NOT NULL").select(
        "product_id", F.floor(F.unix_micros(iso_event_time("timestamp")) / HOUR_US).alias("hour"), (folded("order_status") == "failed").alias("failed")).where("hour IS NOT NULL")
    counts = orders.groupBy("product_id", "hour").agg(F.count("*").alias("orders"), F.count(F.when(F.col("failed"), 1)).alias("failed"))
    grid = counts.select("product_id").distinct().select("product_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("hour"))
    hours = grid.join(counts.where(F.col("hour") >= first), ["product_id", "hour"], "left").fillna(0, ["orders", "failed"])
    order = Window.partitionBy("product_id").orderBy("hour")
    so_far = {f"{c}_before": F.coalesce(F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) for c in ("failed", "orders")}
    hours = hours.withColumns(so_far)
    spans = {f"{c}_{k}": F.col(f"{c}_before") - F.coalesce(F.lag(f"{c}_before", k).over(order), F.lit(0)) for c in ("failed", "orders") for k in SPANS}
    angle = F.col("hour") % 24 * (2 * 3.141592653589793 / 24)
    hours = hours.withColumns({**spans, "day_sin": F.sin(angle), "day_cos": F.cos(angle)}).where(F.col("hour") >= cutoff - training_hours)
    return hours.select("product_id", "hour", (F.col("failed") > 0).cast("int").alias("label"), F.col("failed_24").alias("baseline"),
                        *[F.log1p(c).alias(c) for c in spans], "day_sin", "day_cos")


def fit_warning(hours: DataFrame) -> PipelineModel:
    """Fit the classifier to rows of :func:`product_hours`."""
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(maxIter=40, regParam=1e-4)]
    return Pipeline(stages=steps).fit(hours)


def warnings(model: PipelineModel, hours: DataFrame) -> DataFrame:
    """The probability of a failed order for each product and hour."""
    scored = model.transform(hours).withColumn("probability", vector_to_array("probability")[1])
    return scored.select("product_id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "probability")
