"""Results of the batch jobs against plain loops over the tables, and what their plans must not do."""

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import pandas as pd
import pytest
from shelfwatch.operators.alerts import stockout_products
from shelfwatch.plans import jobs
from shelfwatch.sources.tables import SCHEMAS, read_table
from tests import oracles

FIVE, DAY, ZERO = dt.timedelta(minutes=5), dt.timedelta(days=1), dt.datetime(1970, 1, 1)


def text(v):
    return v if isinstance(v, str) else None


def number(v):
    return None if pd.isna(v) else int(v)


def folded(v):
    return v.strip().lower() if isinstance(v, str) else None


def got(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def rows(expected):
    return sorted(expected, key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(request, data_root):
    """The tables as lists of rows with readable times (``at``); orders and movements also as their latest versions."""
    folder = os.path.join(data_root, request.param)

    def timed(records):
        out = [{**r, "at": oracles.iso(r.get("timestamp")), "loaded_at": oracles.naive(r.get("loaded_at"))} for r in records]
        return [r for r in out if r["at"]]

    log, movements = oracles.load(folder, "order_log"), oracles.load(folder, "stock_movements")
    return SimpleNamespace(
        folder=folder, log=timed(log.to_dict("records")), moved=timed(movements.to_dict("records")), letters=timed(oracles.load(folder, "dead_letters").to_dict("records")),
        orders=timed(r for r, _ in oracles.latest_version(log, "order_id").values()), movements=timed(r for r, _ in oracles.latest_version(movements, "inventory_id").values()))


def failed(t):
    return [r for r in t.log if r["order_status"] == "failed"]


def test_alert_backfill(spark, t):
    tick = lambda at: ZERO + ((at - ZERO) // FIVE + 1) * FIVE
    letters, groups = Counter(tick(r["at"]) for r in t.letters), defaultdict(Counter)
    for r in failed(t):
        groups[tick(r["at"])][text(r["product_name"]), text(r["category"])] += 1
    expected = [(k, "failed_events", n, n) for k, n in letters.items()] + [(k, "stockout", len(g), sum(g.values())) for k, g in groups.items()]
    assert got(jobs.alert_backfill(spark, t.folder)) == rows(expected)


def test_alerts_and_their_texts(spark, t):
    as_of = max(r["at"] for r in failed(t))
    for lookback in (FIVE, DAY):
        groups = Counter((text(r["product_name"]), text(r["category"])) for r in failed(t) if r["at"] >= as_of - lookback)
        lines = sorted(f"- {name} ({category}): {n} failed orders" for (name, category), n in groups.items())
        alert = jobs.stockout_alert(spark, t.folder, lookback=lookback).collect()
        body = ["The following products have insufficient stock and are failing orders:", "", *lines, "", f"Timestamp: {as_of.isoformat(timespec='microseconds')}+00:00"]
        assert [tuple(r) for r in alert] == [("stockout", as_of, len(groups), f"[STOCKOUT ALERT] {len(groups)} product(s) out of stock", "\n".join(body))]
        n = sum(r["at"] >= as_of - lookback for r in t.letters)
        alert = jobs.dead_letter_alert(spark, t.folder, lookback=lookback).collect()
        assert [tuple(r)[:4] for r in alert] == [("failed_events", as_of, n, f"[PIPELINE ALERT] {n} failed events detected")] * (n > 0)


def test_missed_signals_and_late_arrivals(spark, t):
    late = defaultdict(list)
    for r in failed(t):
        if r["loaded_at"] - r["at"] > FIVE:
            late[text(r["product_name"]), text(r["category"]), r["at"].date()].append(r["loaded_at"] - r["at"])
    assert got(jobs.missed_stockout_signals(spark, t.folder)) == rows((*k, len(v), int(max(v).total_seconds())) for k, v in late.items())
    days = defaultdict(list)
    for name, table in (("order_log", t.log), ("stock_movements", t.moved)):
        for r in table:
            days[name, r["loaded_at"].date()].append(r["loaded_at"] - r["at"])
    expected = [(*k, len(v), sum(x > 2 * FIVE for x in v), sum(x < 0 * FIVE for x in v), int(max(v).total_seconds())) for k, v in days.items()]
    assert got(jobs.late_arrivals(spark, t.folder)) == rows(expected)


def test_failed_orders_by_day(spark, t):
    products, customers = defaultdict(Counter), defaultdict(list)
    for r in t.orders:
        if r["order_status"] == "failed" and text(r["product_id"]):
            products[r["at"].date()][r["product_id"]] += 1
        if folded(r["order_status"]) == "failed" and text(r["customer_id"]) is not None:
            customers[r["customer_id"], r["at"].date()].append(text(r["product_id"]))
    ranked = [(day, i + 1, p, n) for day, c in products.items() for i, (p, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:5])]
    assert got(jobs.top_failed_products(spark, t.folder)) == rows(ranked)
    assert got(jobs.customer_repeat_failures(spark, t.folder)) == rows((*k, len(v), len({*v} - {None})) for k, v in customers.items() if len(v) >= 3)


def _last_levels(table, before):
    last = {}
    for r in table:
        if r["at"] <= before and text(r["product_id"]) and number(r["quantity_after"]) is not None:
            key = (r["at"], r["loaded_at"], r["inventory_id"] or "", r["id"])
            last[r["product_id"]] = max(last.get(r["product_id"], (key, 0)), (key, number(r["quantity_after"])))
    return {p: level for p, (_, level) in last.items()}


def test_stock_risk_and_reconciliation(spark, t):
    as_of = max(r["at"] for r in t.log)
    sold = Counter()
    for r in t.orders:
        if folded(r["order_status"]) == "completed" and as_of - DAY < r["at"] <= as_of:
            sold[r["product_id"]] += number(r["quantity"]) or 0
    risk = [(None if not sold[p] else max(level, 0) / (sold[p] / 24), p, level) for p, level in _last_levels(t.moved, as_of).items()]
    risk = sorted(risk, key=lambda r: (r[0] is None, r[0] or 0, r[1]))[:20]
    found = [tuple(r) for r in jobs.stockout_risk(spark, t.folder).orderBy("rank").collect()]
    assert found == [(i + 1, p, level, sold[p], None if hours is None else pytest.approx(hours)) for i, (hours, p, level) in enumerate(risk)]

    both = defaultdict(lambda: [0, 0])
    for r in t.orders:
        if folded(r["order_status"]) == "completed" and text(r["product_id"]):
            both[r["product_id"], r["at"].date()][0] += number(r["quantity"]) or 0
    for r in t.movements:
        before, after = number(r["quantity_before"]), number(r["quantity_after"])
        if folded(r["movement_type"]) == "reduction" and text(r["product_id"]) and None not in (before, after):
            both[r["product_id"], r["at"].date()][1] += before - after
    assert got(jobs.stock_reconciliation(spark, t.folder)) == rows((*k, a, b, a - b) for k, (a, b) in both.items())


def test_backlog_age(spark, t):
    messages, acks = oracles.load(t.folder, "feed_messages"), oracles.load(t.folder, "message_acks")
    published = {(r.feed, r.message_id): oracles.naive(r.publish_time) for r in messages.itertuples()}
    acked = [(r.feed, r.message_id, oracles.naive(r.ack_time)) for r in acks.itertuples()]
    for as_of in (max(published.values()), dt.datetime(2026, 3, 9, 12)):
        done = {(f, m) for f, m, at in acked if at <= as_of}
        expected = []
        for feed in {f for f, _ in published}:
            left = [at for k, at in published.items() if k[0] == feed and at <= as_of and k not in done]
            age = as_of - min(left) if left else None
            expected.append((feed, len(left), min(left, default=None), age and int(age.total_seconds()), bool(left) and int(age.total_seconds()) > 300))
        assert got(jobs.backlog_age(spark, t.folder, as_of)) == rows(expected)


def test_requests_get_their_catalogue_row(spark, t):
    known = {r.product_id: (r.product_name, text(r.category), r.price) for r in oracles.load(t.folder, "catalogue").itertuples()}
    requests = read_table(spark, t.folder, "checkout_requests").collect()
    expected = [(*r, *known.get(r.product_id, (None,) * 3), r.product_id in known) for r in requests]
    assert got(jobs.enrich_requests(spark, t.folder)) == rows(expected)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_alert_checks_push_a_bound_on_the_time_text_to_the_scan(spark, small_dir):
    as_of = dt.datetime(2026, 3, 14, 10, 30)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    for job in (jobs.stockout_products, jobs.failed_event_count):
        assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(timestamp,2026-03-13\)", _plan(job(spark, small_dir, as_of)))


def test_old_offsets_stay_within_the_bound(spark):
    """Made-up orders of one moment, written in the zones farthest from UTC."""
    day = dt.datetime(2026, 3, 14, 1, 0)
    stamps = [(day + dt.timedelta(hours=h)).isoformat() + f"{'+' if h >= 0 else '-'}{abs(h):02d}:00" for h in (-18, -12, 0, 14, 18)]
    log = [(str(i), None, None, "n", "c", 0, None, None, None, "failed", s, day) for i, s in enumerate(stamps)]
    assert stockout_products(spark.createDataFrame(log, SCHEMAS["order_log"]), day).first().failed_orders == 5
