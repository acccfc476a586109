"""How many customers want each category, from stored summaries of single days.

A day's summary holds a count and two mergeable sketches: one of the different customers, one of the requests' values. A trailing week
is the merger of its days' summaries, so requests are read once, on the day they are summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.timeparse import utc_day

DAYS = 7
# Distinct customers within about 1 %, quantiles within about 0.2 % of all ranks.
HLL_BITS, KLL_SIZE = 14, 2000


def summarise_days(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per category and day of request: ``requests``, and sketches of ``customers`` and ``values`` (quantity times price)."""
    prices = catalogue.where("category IS NOT NULL AND price IS NOT NULL").select("product_id", "category", "price")
    once = requests.where("requested_quantity >= 1").select("request_id", "product_id", "customer_id", "requested_quantity", utc_day("requested_at").alias("day"))
    once = once.dropDuplicates(["request_id"]).join(prices, "product_id")
    return once.groupBy("category", "day").agg(
        F.count("*").alias("requests"), F.hll_sketch_agg("customer_id", HLL_BITS).alias("customers"),
        F.kll_sketch_agg_double((F.col("requested_quantity") * F.col("price")).cast("double"), KLL_SIZE).alias("values"))


def trailing_reach(summaries: DataFrame, days: int = DAYS) -> DataFrame:
    """Requests, customers and typical values per category over the ``days`` ending with each day, up to the last day that has a summary."""
    last = F.lit(summaries.agg(F.max("day")).first()[0]).cast("date")
    ends = F.sequence("day", F.least(F.date_add("day", days - 1), last), F.expr("INTERVAL 1 DAY"))
    spread = summaries.select("category", F.explode(ends).alias("day"), "requests", "customers", "values")
    merged = spread.groupBy("category", "day").agg(
        F.sum("requests").alias("requests"), F.hll_union_agg("customers").alias("customers"), F.kll_merge_agg_double("values").alias("values"))
    at = [F.kll_sketch_get_quantile_double("values", F.lit(q)) for q in (0.5, 0.95)]
    return merged.select("category", "day", "requests", F.hll_sketch_estimate("customers").alias("customers"), at[0].alias("median_value"), at[1].alias("p95_value"))
