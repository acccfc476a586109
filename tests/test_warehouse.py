"""Tables written by the jobs, read back; running a job again neither loses nor doubles rows."""

import datetime as dt
import os
import shutil
import tempfile

import pytest

from shelfwatch.operators import changes
from shelfwatch.plans import jobs, streams
from shelfwatch.sources.tables import read_table


@pytest.fixture
def warehouse():
    return tempfile.mkdtemp(prefix="warehouse-")


def bag(df, *cols):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=repr)


def test_changes_merge_into_stored_state(spark, small_dir, warehouse):
    messages = read_table(spark, small_dir, "feed_messages")
    first = bag(jobs.apply_order_changes(spark, small_dir, warehouse))
    assert first == bag(changes.apply_order_changes(messages))
    assert bag(jobs.apply_order_changes(spark, small_dir, warehouse)) == first


def test_change_filters_do_not_parse_json(spark, small_dir):
    events = changes.change_events(read_table(spark, small_dir, "feed_messages"), "orders")
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert not any("parse_json" in line for line in plan.lower().splitlines() if line.strip(" :+-").startswith("filter"))


def test_one_failing_check_leaves_the_other_alert(spark, small_dir, warehouse):
    broken = tempfile.mkdtemp(prefix="broken-")
    shutil.copy(os.path.join(small_dir, "order_log.parquet"), broken)
    as_of = jobs.latest_failed_order_time(jobs.Tables(spark, small_dir))
    whole = bag(jobs.alert_cycle(spark, small_dir, as_of, dt.timedelta(days=3), warehouse))
    part = jobs.alert_cycle(spark, broken, as_of, dt.timedelta(days=3), warehouse)
    assert [r.kind for r in part.collect()] == ["stockout"]
    stored = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(warehouse, "alerts"))
    assert len(whole) == 2 and bag(stored) == whole


def test_admission_writes_orders_and_movements(spark, small_dir, warehouse):
    decided = jobs.admit_requests(spark, small_dir, warehouse)
    movements = spark.read.parquet(os.path.join(warehouse, "admitted_movements", "batch=full"))
    assert bag(movements) == bag(jobs.request_ledger(spark, small_dir).select(movements.columns))
    assert movements.count() == decided.where("order_status = 'completed'").count()


def test_other_jobs_write_what_they_return(spark, small_dir, warehouse):
    assert jobs.product_daily_summary(spark, small_dir, warehouse).count() == jobs.product_daily_summary(spark, small_dir, warehouse).count() > 0
    replayed = jobs.replay_dead_letters(spark, small_dir, warehouse)
    assert spark.read.parquet(os.path.join(warehouse, "orders", "batch=replay-full")).count() == replayed.count()
    jobs.timestamp_audit(spark, small_dir, warehouse)
    invalid = spark.read.parquet(os.path.join(warehouse, "invalid_times", "table=order_log", "batch=full"))
    assert invalid.count() > 0 and {r.shape for r in invalid.collect()} == {"invalid"}
    low = jobs.low_stock_alert(spark, small_dir, threshold=10**6, warehouse=warehouse)
    alerts = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(warehouse, "alerts"))
    assert [r.subject for r in alerts.collect()] == [f"[LOW STOCK] {low.count()} product(s)"]


def test_both_feeds_run_as_one_service(spark, small_dir, warehouse):
    for query in streams.ingest_feeds(spark, small_dir, warehouse):
        query.awaitTermination()
    output = spark.read.option("recursiveFileLookup", "true")
    got = sum(output.parquet(os.path.join(warehouse, "output", t)).count() for t in ("orders", "inventory", "dead_letters"))
    assert got == read_table(spark, small_dir, "feed_messages").count()
