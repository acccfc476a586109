"""Stock accounting, admission and deduplication against brute-force references."""

import datetime as dt
import random

import pandas as pd
import pytest

from tests import oracles
from shelfwatch.operators import dedup
from shelfwatch.sources.tables import read_table


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_dedup_orders_matches_reference(spark, data_root, sf):
    path = f"{data_root}/{sf}"
    expected = oracles.latest_version(oracles.load(path, "order_log"), "order_id")
    got = dedup.dedup_orders(read_table(spark, path, "order_log")).collect()
    assert len(got) == len(expected)
    for r in got:
        row, copies = expected[r.order_id]
        assert r.id == row["id"] and r.copies == copies and r.channel == row["channel"]
        assert r.order_status == row["order_status"] and oracles.naive(row["loaded_at"]) == r.loaded_at


def test_dedup_is_idempotent(spark, small_dir):
    once = dedup.dedup_orders(read_table(spark, small_dir, "order_log")).drop("copies")
    twice = dedup.dedup_orders(once)
    assert twice.filter("copies != 1").count() == 0
    assert twice.drop("copies").exceptAll(once).count() == 0


def _timed_movements(path, dedup_first=True):
    mv = oracles.load(path, "stock_movements")
    if dedup_first:
        mv = pd.DataFrame([v[0] for v in oracles.latest_version(mv, "inventory_id").values()])
    mv["event_time"] = mv["timestamp"].map(oracles.iso)
    return mv[mv["product_id"].notna() & mv["event_time"].notna()]
