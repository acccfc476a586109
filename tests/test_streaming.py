"""Streaming jobs against their batch definitions, including a restart from the checkpoint."""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tests import oracles
from shelfwatch.plans import streams
from shelfwatch.sources.tables import read_table
from shelfwatch.streaming import pipelines


def _bag(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def _orders(rows):
    # made-up orders: (event time, load time, status, name)
    names = ["id", "order_id", "product_id", "product_name", "category", "quantity", "price", "customer_id", "channel", "order_status", "timestamp", "loaded_at"]
    make = [("d", "o", "P", n, "c", 2, Decimal("1.00"), "u", "web", s, e.isoformat(), ld) for e, ld, s, n in rows]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.decimal128(12, 2)] + [pa.string()] * 4 + [pa.timestamp("us", "UTC")]
    return pa.table({n: pa.array(c, k) for n, c, k in zip(names, zip(*make), kinds)})


def _letters(times):
    text = pa.string()
    return pa.table({"source": pa.array(["parse"] * len(times), text), "raw_message": pa.array(["x"] * len(times), text),
                     "failure_reason": pa.array(["y"] * len(times), text), "timestamp": pa.array([t.isoformat() for t in times], text)})


def test_windowed_streams_equal_batch_over_files_and_restarts(spark):
    """Several files, an idle restart, new data, a clock two hours ahead and a dead letter three days old."""
    t = dt.datetime(2026, 3, 14, 10, 1, tzinfo=dt.timezone.utc)
    minute = dt.timedelta(minutes=1)
    orders = [[(t, t, "failed", "a"), (t + 120 * minute, t, "failed", "b"), (t, t + minute, "completed", "a")],
              [(t + minute, t + 2 * minute, "failed", "a"), (t, t + 20 * minute, "failed", "late")],
              [(t + 2 * minute, t + 3 * minute, "failed", "a"), (t + 7 * minute, t + 8 * minute, "completed", "a")]]
    letters = [[t, t], [t + minute], [t - dt.timedelta(days=3), t + minute]]
    root = tempfile.mkdtemp(prefix="windows-")
    jobs = [streams.stockout_windows, streams.failure_windows, streams.alert_stream, streams.fast_movers_windows]
    bases = [tempfile.mkdtemp(prefix="windows-base-") for _ in jobs]
    for name in ("order_log", "dead_letters"):
        os.makedirs(os.path.join(root, name))
    for i, (o, d) in enumerate(zip(orders, letters)):
        pq.write_table(_orders(o), os.path.join(root, "order_log", f"part-{i}.parquet"))
        pq.write_table(_letters(d), os.path.join(root, "dead_letters", f"part-{i}.parquet"))
        if i:
            for _ in range(2):
                got = [job(spark, root, base=base) for job, base in zip(jobs, bases)]
    start = dt.datetime(2026, 3, 14, 10, 0)
    assert _bag(got[0], ["window_start", "product_name", "failed_orders"]) == [(start, "a", 3), (start + 120 * minute, "b", 1)]
    assert _bag(got[1], ["window_start", "failed_events", "parse_failures"]) == [(start - dt.timedelta(days=3), 1, 1), (start, 4, 4)]
    assert _bag(got[2], ["as_of", "kind", "count", "events"]) == sorted([
        (start + 5 * minute, "stockout", 1, 3), (start + 125 * minute, "stockout", 1, 1),
        (start + 5 * minute, "failed_events", 4, 4), (start + 5 * minute - dt.timedelta(days=3), "failed_events", 1, 1)], key=repr)
    units = {r.window_start: r.units for r in got[3].collect()}
    assert units == {start + k * 5 * minute: (2 if k <= -11 or k == 1 else 4) for k in range(-11, 2)}


def test_stockout_windows_equal_batch(spark, small_dir):
    got = streams.stockout_windows(spark, small_dir)
    expected = pipelines.stockout_window_counts(read_table(spark, small_dir, "order_log"))
    cols = ["window_start", "product_name", "category", "failed_orders"]
    assert _bag(got, cols) == _bag(expected, cols)


def test_dedup_orders_stream_rule(spark, data_root):
    # several files so the stream runs in several micro-batches
    table = pq.read_table(os.path.join(data_root, "sf0.001", "order_log.parquet"))
    root = tempfile.mkdtemp(prefix="dedup-stream-")
    folder = os.path.join(root, "order_log")
    os.makedirs(folder)
    n = table.num_rows
    for i, start in enumerate(range(0, n, 300)):
        pq.write_table(table.slice(start, 300), os.path.join(folder, f"part-{i:05d}.parquet"))
    got = streams.dedup_orders_stream(spark, root)
    rows = table.to_pandas()
    passed = {}
    expected = 0
    for r in rows.sort_values("loaded_at", kind="mergesort").itertuples():
        if r.order_id is None:
            expected += 1
            continue
        t = oracles.naive(r.loaded_at)
        last = passed.get(r.order_id)
        if last is None or t - last >= dt.timedelta(hours=24):
            passed[r.order_id] = t
            expected += 1
    assert got.count() == expected


def test_dedup_orders_stream_with_ties_between_batches(spark):
    """One file per batch; new orders share the load time of the batch before, or come a little late."""
    t = dt.datetime(2026, 3, 14, 10, 0, tzinfo=dt.timezone.utc)
    hour = dt.timedelta(hours=1)
    files = [[("a", t, "1"), ("b", t + hour, "2"), ("b", t + hour, "1")],
             [("c", t + hour, "3"), ("b", t + hour, "4"), ("d", t, "5"), ("a", t + 2 * hour, "6"), (None, t, "7")],
             [("a", t + 24 * hour, "8"), ("b", t + 24 * hour, "9"), ("b", t + 25 * hour, "10")]]
    root, base = tempfile.mkdtemp(prefix="dedup-ties-"), tempfile.mkdtemp(prefix="dedup-ties-base-")
    os.makedirs(os.path.join(root, "order_log"))
    for i, rows in enumerate(files):
        table = _orders([(at, at, "completed", "n") for _, at, _ in rows])
        for column, values in (("order_id", [r[0] for r in rows]), ("id", [r[2] for r in rows])):
            table = table.set_column(table.column_names.index(column), column, pa.array(values, pa.string()))
        pq.write_table(table, os.path.join(root, "order_log", f"part-{i}.parquet"))
        got = streams.dedup_orders_stream(spark, root, base=base).collect()
    assert sorted(int(r.id) for r in got) == [1, 2, 3, 5, 7, 8, 10]


def test_admission_stream_keeps_order_over_frames_and_batches(spark):
    """One busy product, shuffled within each batch, with retries in the next batch."""
    rng = random.Random(4)
    t = pd.Timestamp("2026-03-14", tz="UTC")
    rows = [(f"r{i:03d}", "P", rng.choice([None, 0, 1, 2, 3, 9]), t + pd.Timedelta(minutes=i // 2)) for i in range(300)]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.timestamp("us", "UTC")]
    names = ["request_id", "product_id", "requested_quantity", "requested_at"]
    root, base = tempfile.mkdtemp(prefix="admit-"), tempfile.mkdtemp(prefix="admit-base-")
    os.makedirs(os.path.join(root, "checkout_requests"))
    pq.write_table(pa.table({"product_id": ["P"], "opening": [350], "counted_at": pa.array([t], kinds[3])}), os.path.join(root, "opening_stock.parquet"))
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        for i, part in enumerate([rows[:200], rows[150:]]):
            part = rng.sample(part, len(part))
            table = pa.table({n: pa.array(c, k) for n, c, k in zip(names, zip(*part), kinds)})
            table = table.append_column("customer_id", pa.nulls(len(part), pa.string())).append_column("channel", pa.nulls(len(part), pa.string()))
            pq.write_table(table, os.path.join(root, "checkout_requests", f"part-{i}.parquet"))
            got = streams.admit_requests_stream(spark, root, base=base).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    expected = oracles.admit(pd.DataFrame(rows, columns=names), pd.DataFrame({"product_id": ["P"], "opening": [350]}))
    assert len(got) == 300
    assert {r.request_id: (r.product_id, r.order_status, r.quantity, r.stock_before, r.stock_after) for r in got} == expected


def test_windows_close_once_and_leave_the_state(spark):
    """One file per run. The first window closes with the third file; rows that come later still don't change it."""
    t = dt.datetime(2026, 3, 14, 10, 1, tzinfo=dt.timezone.utc)
    minute = dt.timedelta(minutes=1)
    orders = [[(t, t, "failed", "a"), (t, t + minute, "failed", "a")],
              [(t + minute, t + 11 * minute, "failed", "b"), (t + 2 * minute, t + 13 * minute, "failed", "late")],
              [(t + 40 * minute, t + 41 * minute, "failed", "a")],
              [(t, t + minute, "failed", "a"), (t - 60 * minute, t - 59 * minute, "failed", "a")],
              [(t + 41 * minute, t + 42 * minute, "failed", "a")]]
    letters = [[t], [t + minute], [t + 40 * minute], [t, t - 60 * minute], [t + 41 * minute]]
    root = tempfile.mkdtemp(prefix="closing-")
    jobs = [streams.stockout_windows, streams.alert_stream]
    bases = [tempfile.mkdtemp(prefix="closing-base-") for _ in jobs]
    for name in ("order_log", "dead_letters"):
        os.makedirs(os.path.join(root, name))
    closed, alerts = [], []
    for i, (o, d) in enumerate(zip(orders, letters)):
        pq.write_table(_orders(o), os.path.join(root, "order_log", f"part-{i}.parquet"))
        pq.write_table(_letters(d), os.path.join(root, "dead_letters", f"part-{i}.parquet"))
        got = [job(spark, root, base=base) for job, base in zip(jobs, bases)]
        read = lambda base, path: spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(base, path))
        closed.append(_bag(read(bases[0], "stockouts/closed"), ["window_start", "product_name", "failed_orders"]))
        alerts.append(_bag(read(bases[1], "output/alerts"), ["as_of", "kind", "count", "events"]))
    start, before = dt.datetime(2026, 3, 14, 10, 0), dt.datetime(2026, 3, 14, 9, 0)
    first, end = [(start, "a", 2), (start, "b", 1)], 5 * minute
    later = sorted([*first, (before, "a", 1)], key=repr)
    assert closed == [[], [], first, later, later]
    assert alerts[2] == [(start + end, "failed_events", 2, 2), (start + end, "stockout", 2, 3)]
    assert alerts[3] == alerts[4] == sorted([*alerts[2], (before + end, "failed_events", 1, 1), (before + end, "stockout", 1, 1)], key=repr)
    assert _bag(read(bases[0], "stockouts/late"), ["window_start", "product_name", "failed_orders"]) == [(start, "a", 1)]
    open_ = _bag(got[0], ["window_start", "product_name", "failed_orders"])
    assert open_ == sorted([*closed[4], (start + 40 * minute, "a", 2)], key=repr)
    assert (start + 45 * minute, "stockout", 1, 2) in _bag(got[1], ["as_of", "kind", "count", "events"])
