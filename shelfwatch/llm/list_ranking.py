"""Ranking a linked list that is spread over a cluster: how many items come before each item."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.tables import stored

# A list of at most so many items is followed from end to end in one task.
SHORT = 1 << 16
_STATE = ["id", "next", "prev", "steps"]


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Steps from each item to the end of the list, its own included."""
    items = {}
    for batch in batches:
        items.update(zip(batch["id"].to_pylist(), zip(batch["prev"].to_pylist(), batch["next"].to_pylist(), batch["steps"].to_pylist())))
    at, left, ids, ranks = next((i for i, (_, after, _) in items.items() if after is None), None), 0, [], []
    while at is not None:
        before, _, steps = items[at]
        left += steps
        ids.append(at)
        ranks.append(left)
        at = before
    yield pa.record_batch({"id": pa.array(ids, pa.int64()), "rank": pa.array(ranks, pa.int64())})


def positions(links: DataFrame, short: int = SHORT) -> DataFrame:
    """``position`` (from 0) of each ``id`` of one linked list given as rows of ``id`` and ``next`` (null at the end).

    In each round the items go that have a smaller random number than both of their neighbours: a third of all. They are never
    neighbours themselves, so each tells the item before it where the list goes on, and how far that is. When
    the list is short it is followed directly; then the rounds are undone, the last first, and each item that went
    takes its rank from the item after it. All rounds together move about three times the list.
    """
    one = F.lit(1).cast("long")
    none = F.lit(None).cast("long")
    both = links.select("id", "next", none.alias("prev"), one.alias("steps")).union(
        links.where("next IS NOT NULL").select(F.col("next").alias("id"), none, F.col("id"), F.lit(0).cast("long")))
    state = both.groupBy("id").agg(F.max("next").alias("next"), F.max("prev").alias("prev"), F.sum("steps").alias("steps"))
    gone = []
    while True:
        draw = [F.xxhash64(c, F.lit(len(gone))) for c in ("id", "prev", "next")]
        goes = F.col("prev").isNotNull() & F.col("next").isNotNull() & (draw[0] < draw[1]) & (draw[0] < draw[2])
        state = stored(state.select(*_STATE, goes.alias("goes")), "list")
        left = state.count()
        total = left if not gone else total
        if left <= short:
            break
        gone.append(state.where("goes").select(F.col("id").alias("item"), F.col("next").alias("id"), F.col("steps").alias("more")))
        stays = F.array(F.struct("id", "next", "prev", "steps", none.alias("new_next"), none.alias("new_prev")))
        tells = F.array(F.struct(F.col("prev").alias("id"), none.alias("next"), none.alias("prev"), F.col("steps"), F.col("next").alias("new_next"), none.alias("new_prev")),
                        F.struct(F.col("next").alias("id"), none.alias("next"), none.alias("prev"), F.lit(0).cast("long").alias("steps"), none.alias("new_next"), F.col("prev").alias("new_prev")))
        state = state.select(F.inline(F.when(F.col("goes"), tells).otherwise(stays))).groupBy("id").agg(
            F.coalesce(F.max("new_next"), F.max("next")).alias("next"), F.coalesce(F.max("new_prev"), F.max("prev")).alias("prev"),
            F.sum("steps").alias("steps"))
    ranks = state.repartition(1).mapInArrow(_follow, "id long, rank long")
    for i, items in enumerate(reversed(gone)):
        known = F.struct("id", "rank")
        found = F.struct(F.col("item").alias("id"), (F.col("rank") + F.col("more")).alias("rank"))
        ranks = ranks.join(items, "id", "left").select(F.inline(F.when(F.col("item").isNull(), F.array(known)).otherwise(F.array(known, found))))
        if i % 4 == 3:  # shorter plans
            ranks = stored(ranks, "ranks")
    return ranks.select("id", (F.lit(total) - F.col("rank")).alias("position"))
