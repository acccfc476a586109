"""Forecast, early warning and trailing reach: exact parts against plain loops, estimates against what they have to reach."""

import datetime as dt
import os
import tempfile
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from shelfwatch.plans import jobs
from shelfwatch.sources.tables import SCHEMAS
from tests import oracles

DAY, HOUR = dt.timedelta(days=1), dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def orders(data_root):
    """Latest versions of the orders as (product, time, status, quantity), and the latest time of all rows."""
    log = oracles.load(os.path.join(data_root, "sf0.01"), "order_log")
    rows = [r for r, _ in oracles.latest_version(log, "order_id").values()]
    rows = [(r["product_id"], oracles.iso(r["timestamp"]), (r["order_status"] or "").strip().lower(), r["quantity"]) for r in rows]
    return [r for r in rows if isinstance(r[0], str) and r[1]], max(filter(None, map(oracles.iso, log["timestamp"])))


def test_forecast_errs_less_than_the_mean_of_the_last_week(spark, small_dir, orders):
    rows, latest = orders
    first = dt.datetime(latest.year, latest.month, latest.day) - 7 * DAY
    units = defaultdict(lambda: defaultdict(int))
    for product, at, status, n in rows:
        if status == "completed":
            units[product][(at.date() - first.date()).days] += 0 if pd.isna(n) else int(n)
    expected = {(p, first.date() + d * DAY): (sum(own[k] for k in range(-7, 0)) / 7, own[d]) for p, own in units.items() if min(own) < 0 for d in range(7)}
    baseline = {(r.product_id, r.day): (r.forecast_units, r.actual_units) for r in jobs.demand_forecast_baseline(spark, small_dir).collect()}
    assert baseline == {k: (pytest.approx(f), a) for k, (f, a) in expected.items()}
    fitted = {(r.product_id, r.day): r.forecast_units for r in jobs.demand_forecast(spark, small_dir).collect()}
    assert fitted.keys() == baseline.keys() and min(fitted.values()) >= 0
    assert sum(abs(fitted[k] - a) for k, (_, a) in expected.items()) < sum(abs(f - a) for f, a in expected.values())


def _auc(labels, scores):
    ranks, ones = pd.Series(scores).rank().to_numpy(), np.asarray(labels) == 1
    return (ranks[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())


def test_early_warning_beats_counting_failures(spark, small_dir, orders):
    rows, latest = orders
    last = latest.replace(minute=0, second=0, microsecond=0)
    failed = defaultdict(lambda: defaultdict(int))
    for product, at, status, _ in rows:
        failed[product][at.replace(minute=0, second=0, microsecond=0)] += status == "failed"
    expected = {}
    for product, own in failed.items():
        for h in range(73):
            hour = last - (72 - h) * HOUR
            expected[product, hour] = (int(own.get(hour, 0) > 0), sum(own.get(hour - k * HOUR, 0) for k in range(1, 25)))
    labels = {(r.product_id, r.hour): (r.label, r.baseline_score) for r in jobs.stockout_classifier_labels(spark, small_dir).collect()}
    assert labels == expected
    scores = {(r.product_id, r.hour): r.probability for r in jobs.stockout_classifier(spark, small_dir).collect()}
    assert scores.keys() == expected.keys() and all(0 <= p <= 1 for p in scores.values())
    keys = sorted(expected)
    truth = [expected[k][0] for k in keys]
    assert _auc(truth, [scores[k] for k in keys]) > _auc(truth, [expected[k][1] for k in keys])


def test_models_without_orders(spark):
    root = tempfile.mkdtemp(prefix="empty-")
    spark.createDataFrame([], SCHEMAS["order_log"]).write.parquet(os.path.join(root, "order_log.parquet"))
    for job in (jobs.demand_forecast, jobs.demand_forecast_baseline, jobs.stockout_classifier, jobs.stockout_classifier_labels):
        assert job(spark, root).count() == 0


def test_reach_adds_days_without_reading_earlier_requests(spark, small_dir):
    requests = oracles.load(small_dir, "checkout_requests").drop_duplicates("request_id")
    named = oracles.load(small_dir, "catalogue").dropna(subset=["category", "price"])
    rows = requests[requests.requested_quantity >= 1].merge(named[["product_id", "category", "price"]], on="product_id")
    rows["day"], rows["value"] = rows.requested_at.map(oracles.naive).map(lambda t: t.date()), (rows.requested_quantity * rows.price.astype(float)).round(2)
    warehouse, part = tempfile.mkdtemp(prefix="reach-"), tempfile.mkdtemp(prefix="reach-data-")
    table = spark.read.parquet(os.path.join(small_dir, "checkout_requests.parquet"))
    middle = sorted(rows.day.unique())[12]
    spark.read.parquet(os.path.join(small_dir, "catalogue.parquet")).write.parquet(os.path.join(part, "catalogue.parquet"))
    # First the days up to noon of one day, then only what came since that day.
    table.where(f"requested_at < '{middle} 12:00:00'").write.parquet(os.path.join(part, "checkout_requests.parquet"))
    jobs.demand_reach(spark, part, warehouse).count()
    table.where(f"requested_at >= '{middle}'").write.mode("overwrite").parquet(os.path.join(part, "checkout_requests.parquet"))
    got = {(r.category, r.day): r for r in jobs.demand_reach(spark, part, warehouse).collect()}
    expected = set()
    for category, own in rows.groupby("category"):
        for day in (rows.day.min() + k * DAY for k in range((rows.day.max() - rows.day.min()).days + 1)):
            week = own[(own.day > day - 7 * DAY) & (own.day <= day)]
            if len(week):
                expected.add((category, day))
                r, people, values = got[category, day], week.customer_id.nunique(), np.sort(week.value)
                assert r.requests == len(week) and abs(r.customers - people) <= max(2, 0.05 * people)
                for q, found in ((0.5, r.median_value), (0.95, r.p95_value)):
                    low, high = max(1, np.ceil((q - 0.01) * len(week))), min(len(week), np.ceil((q + 0.01) * len(week)))
                    assert values[int(low) - 1] <= found <= values[int(high) - 1]
    assert got.keys() == expected
