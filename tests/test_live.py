"""The live product table over batches and restarts, and tables that take small merges."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import changes
from shelfwatch.plans import streams
from shelfwatch.sources.merged import MergedTable
from shelfwatch.sources.tables import read_table


def _status(messages):
    """Product rows by a loop over all documents as they stand in the end."""
    out = defaultdict(lambda: [0, 0, 0, Decimal(0), None, None])
    for r in changes.apply_order_changes(messages).collect():
        if r.product_id is not None:
            own, status = out[r.product_id], (r.order_status or "").strip().lower()
            own[1] += status == "failed"
            if status == "completed":
                own[0] += 1
                own[2] += r.quantity or 0
                own[3] += (r.quantity or 0) * (r.price or 0)
    moved = defaultdict(list)
    for r in changes.apply_inventory_changes(messages).collect():
        if r.product_id is not None:
            moved[r.product_id] += [r] if r.quantity_after is not None and r.event_time else []
    for product, rows in moved.items():
        own = out[product]
        if rows:
            last = max(rows, key=lambda r: (r.event_time, r.inventory_id is not None, r.inventory_id or "", r.id is not None, r.id or ""))
            own[4:] = last.quantity_after, last.event_time
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_live_product_status_over_batches_and_restarts(spark, data_root, tmp_path, sf):
    """Messages arrive in random order over three runs; the last run also repeats a part of the first."""
    messages = read_table(spark, f"{data_root}/{sf}", "feed_messages")
    part = F.pmod(F.hash("message_id", "publish_time"), F.lit(3))
    table, base = f"{tmp_path}/feed_messages.parquet", f"{tmp_path}/base"
    for run in range(3):
        new = messages.filter(part == run)
        if run == 2:
            new = new.unionByName(messages.filter((part == 0) & (F.hash("message_id") % 2 == 0)))
        new.coalesce(1).write.mode("append").parquet(table)
        got = streams.live_product_status(spark, str(tmp_path), base)
    wanted = _status(messages)
    assert wanted and {r.product_id: tuple(r)[1:] for r in got.collect()} == wanted


def test_an_event_published_again_later_does_not_win(spark, tmp_path):
    """Made-up events of one time: the update was published after the insert, whose copy comes last and in another batch."""
    from shelfwatch.operators.live import _present, deciding_events

    def event(op, published, product):
        return ("d", "Timestamp(1, 1)", op, 1, 1, published, "m", product)

    kind = "doc_key STRING, cluster_time STRING, op STRING, cs INT, ci INT, publish_time INT, message_id STRING, product_id STRING"
    table = MergedTable(spark, str(tmp_path), spark.createDataFrame([], kind).schema, deciding_events)
    table.merge(spark.createDataFrame([event("insert", 1, "old"), event("update", 2, "new")], kind))
    state = table.merge(spark.createDataFrame([event("insert", 3, "old")], kind))
    assert [r.product_id for r in _present(state).collect()] == ["new"]


def test_small_merges_leave_large_runs_alone(spark, tmp_path):
    def latest(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    table = MergedTable(spark, str(tmp_path), spark.range(1).selectExpr("id AS k", "id AS v").schema, latest)
    assert table.read().count() == 0
    table.merge(spark.range(1000).selectExpr("id AS k", "0L AS v"))
    for step in range(1, 12):
        state = table.merge(spark.range(step, step + 5).selectExpr("id AS k", f"{step}L AS v"))
    runs = {r.run: r.rows for r in table.runs.read().collect()}
    assert runs["added-0"] == 1000 and len(runs) <= 5
    wanted = {k: max((s for s in range(1, 12) if s <= k < s + 5), default=0) for k in range(1000)}
    assert {r.k: r.v for r in state.collect()} == wanted
    # The last merge again, as after a failure, changes nothing.
    again = table.merge(spark.range(11, 16).selectExpr("id AS k", "11L AS v"), version=11)
    assert {r.k: r.v for r in again.collect()} == wanted
