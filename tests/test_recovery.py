"""Order versions, what customers do after failed orders, and how soon stockouts are noticed, against plain loops."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from shelfwatch.operators import changes, recovery
from shelfwatch.sources.tables import SCHEMAS, read_table
from tests import oracles
from tests.plans import shuffles

HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_order_history_matches_a_replay_of_all_events(spark, data_root, sf):
    messages = read_table(spark, os.path.join(data_root, sf), "feed_messages")
    events = sorted(changes.change_events(messages, "orders").collect(), key=lambda r: (r.cs, r.ci, r.publish_time, r.message_id))
    open_, versions, done = {}, Counter(), []
    for e in events:
        if e.op != "delete" and not e.valid:
            continue
        at = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(e.cs))
        if e.doc_key in open_:
            done.append((*open_.pop(e.doc_key), at))
        if e.op != "delete":
            versions[e.doc_key] += 1
            open_[e.doc_key] = (e.doc_key, versions[e.doc_key], e.op, e.order_id, e.quantity, at)
    done += [(*v, None) for v in open_.values()]
    cols = ["document_id", "version", "operation", "order_id", "quantity", "valid_from", "valid_to"]
    history = changes.order_history(messages.unionByName(messages))
    assert sorted((tuple(r) for r in history.select(cols).collect()), key=repr) == sorted(done, key=repr)
    current = changes.apply_order_changes(messages)
    assert history.where("valid_to IS NULL").count() == current.count()


def _recovery(orders, category, window):
    out = defaultdict(Counter)
    bought = defaultdict(list)
    for o in orders:
        if o[4] == "completed":
            bought[o[1]].append(o)
    for _, customer, product, at, status in orders:
        if status == "failed":
            later = [b for b in bought[customer] if dt.timedelta(0) < b[3] - at <= window]
            same = any(b[2] == product for b in later)
            kind = category.get(product)
            similar = kind is not None and any(category.get(b[2]) == kind for b in later)
            out[product]["recovered" if same else "substituted" if similar else "lost"] += 1
    return {p: (sum(c.values()), c["recovered"], c["substituted"], c["lost"]) for p, c in out.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_recovery_matches_all_pairs_of_orders(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    latest = oracles.latest_version(oracles.load(folder, "order_log"), "order_id")
    orders = [(k, r["customer_id"], r["product_id"], oracles.iso(r["timestamp"]), (r["order_status"] or "").strip().lower()) for k, (r, _) in latest.items()]
    orders = [o for o in orders if all(isinstance(x, str) for x in o[1:3]) and o[3] and o[4] in ("failed", "completed")]
    category = {r.product_id: r.category for r in oracles.load(folder, "catalogue").itertuples() if isinstance(r.category, str)}
    for window in (recovery.DAY, 200 * HOUR):
        got = recovery.stockout_recovery(read_table(spark, folder, "order_log"), read_table(spark, folder, "catalogue"), window)
        assert {r.product_id: tuple(r)[1:] for r in got.collect()} == _recovery(orders, category, window)


def _log(spark, rows):
    """Made-up orders: (customer, product, time, status, load time)."""
    day = dt.datetime(2026, 3, 1)
    full = [(str(i), f"o{i}", p, "n", "c", 1, Decimal("1.00"), c, "web", s, (day + at).isoformat(), day + (at if ld is None else ld)) for i, (c, p, at, s, ld) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["order_log"])


def test_recovery_at_the_ends_of_the_window(spark):
    us, none = dt.timedelta(microseconds=1), None
    log = _log(spark, [("a", "p", HOUR, "failed", none), ("a", "p", 25 * HOUR, "completed", none), ("b", "p", HOUR, "failed", none), ("b", "p", 25 * HOUR + us, "completed", none),
                       ("c", "p", HOUR, "failed", none), ("c", "p", HOUR, "completed", none), ("d", "p", HOUR, "failed", none), ("d", "q", HOUR + us, "completed", none),
                       ("e", "x", HOUR, "failed", none), ("e", "y", 2 * HOUR, "completed", none)])
    catalogue = spark.createDataFrame([("p", "n", "k", None), ("q", "n", "k", None), ("x", "n", None, None)], SCHEMAS["catalogue"])
    got = {r.product_id: tuple(r)[1:] for r in recovery.stockout_recovery(log, catalogue).collect()}
    assert got == {"p": (4, 1, 1, 2), "x": (1, 0, 0, 1)}


def test_recovery_with_missing_values_and_repeated_rows(spark):
    none, half = None, HOUR / 2
    log = _log(spark, [("a", "x", HOUR, "failed", none), ("a", "x", 2 * HOUR, "completed", none), ("b", "x", HOUR, "failed", none), ("b", "z", 2 * HOUR, "completed", none),
                       (none, "p", HOUR, "failed", none), ("c", none, HOUR, "failed", none), ("d", "p", HOUR, "failed", none), (none, "p", half + HOUR, "completed", none),
                       ("d", none, half + HOUR, "completed", none), ("e", "p", HOUR, "failed", none), ("e", "q", half + HOUR, "completed", none), ("e", "p", 3 * HOUR, none, none)])
    catalogue = spark.createDataFrame([("p", "n", "k", None), ("q", "n", "k", None), ("x", "n", None, None), ("z", "n", None, None)], SCHEMAS["catalogue"])
    for rows in (log, log.unionByName(log)):
        got = {r.product_id: tuple(r)[1:] for r in recovery.stockout_recovery(rows, catalogue).collect()}
        assert got == {"x": (2, 1, 0, 1), "p": (2, 0, 1, 1)}
    assert recovery.stockout_recovery(log.limit(0), catalogue).collect() == []


def _delays(episodes, failed):
    tick, zero = dt.timedelta(minutes=5), dt.datetime(1970, 1, 1)
    for e in episodes:
        own = [(at, loaded) for p, at, loaded in failed if p == e.product_id and e.started_at <= at and (e.ended_at is None or at < e.ended_at)]
        seen = [t for at, loaded in own for t in [zero + ((loaded - zero) // tick + 1) * tick] if at >= t - tick]
        alerted = min(seen, default=None)
        delay = None if alerted is None else int((alerted - e.started_at) / dt.timedelta(seconds=1))
        yield e.start_inventory_id, e.product_id, e.started_at, len(own), min((a for a, _ in own), default=None), alerted, delay


def test_detection_delay_follows_each_stretch_once(spark, tmp_path):
    """Made-up movements: two stretches that begin together, the first over at once, an open one, and rows that don't count. All rows come twice."""
    day, none, minute = dt.datetime(2026, 3, 1), None, dt.timedelta(minutes=1)
    levels = [("p", 5, 0 * HOUR), ("p", 0, HOUR), ("p", 4, HOUR), ("p", 0, HOUR), ("p", -1, 2 * HOUR), ("p", 3, 3 * HOUR), ("p", 6, 4 * HOUR), ("q", 0, HOUR), (none, 0, HOUR), ("p", none, 2 * HOUR)]
    moves = [(str(i), f"i{i}", p, "n", "c", none, level, "reduction", (day + at).isoformat(), day + at + i * minute) for i, (p, level, at) in enumerate(levels)]
    spark.createDataFrame(moves * 2, SCHEMAS["stock_movements"]).write.parquet(f"{tmp_path}/stock_movements.parquet")
    log = _log(spark, [("a", "p", HOUR, "failed", 5 * HOUR), ("a", "p", 2 * HOUR, "failed", none), ("a", "p", 3 * HOUR, "failed", none), (none, none, HOUR, "failed", none), ("a", "r", HOUR, "failed", none)])
    log.unionByName(log).write.parquet(f"{tmp_path}/order_log.parquet")
    found = recovery.stockout_detection_delay(*(read_table(spark, str(tmp_path), n) for n in ("stock_movements", "order_log")))
    one, seen = day + HOUR, day + 2 * HOUR + 5 * minute
    assert sorted(map(tuple, found.collect())) == [("i1", "p", one, 0, none, none, none), ("i3", "p", one, 4, one, seen, 3900), ("i7", "q", one, 0, none, none, none)]
    # Movements by id, then rows and summaries of three searches, and the counts.
    assert shuffles(found) == (8, 3)
