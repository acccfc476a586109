"""Runnable batch jobs: ``job(spark, data_dir, **params) -> DataFrame``.

Each job reads the warehouse tables it needs from ``data_dir`` and applies one operator. Where an
operator takes a point in time and none is given, the job derives it from the data (for example,
the latest failed order), because historical tables make the wall clock meaningless.

Jobs that load or derive tables also write them: ``warehouse`` is the folder of written tables (a new one under the
checkpoint folder if not given) and ``load`` names the run. Running a load again replaces its rows.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.timeparse import iso_event_time
from shelfwatch.operators import admission, alerts, changes, dedup, early_warning, forecast, ingest, losses, monitoring, quality, reach, recovery, sales, stock
from shelfwatch.session import ensure_conf
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.warehouse import Warehouse

LOG = logging.getLogger(__name__)


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    ensure_conf(spark)
    return Tables(spark, data_dir)


def _max_time(df: DataFrame, col) -> dt.datetime | None:
    return df.agg(F.max(col).alias("m")).first()["m"]


def latest_failed_order_time(t: Tables) -> dt.datetime | None:
    """Event time of the latest order with status 'failed' (the default alert time)."""
    failed = t.order_log.filter(F.col("order_status") == "failed")
    return _max_time(failed, iso_event_time(F.col("timestamp")))


def latest_movement_time(t: Tables) -> dt.datetime | None:
    return _max_time(t.stock_movements, iso_event_time(F.col("timestamp")))


def latest_order_time(t: Tables) -> dt.datetime | None:
    return _max_time(t.order_log, iso_event_time(F.col("timestamp")))


def latest_publish_time(t: Tables) -> dt.datetime | None:
    return _max_time(t.feed_messages, F.col("publish_time"))


# --- ingestion --------------------------------------------------------------------------------

def _load_feed(spark, data_dir, entity, warehouse, load):
    """Append a feed's accepted rows to its table, by event date, and its rejects to the shared dead letters."""
    store = Warehouse(spark, warehouse)
    classified = ingest.classify_messages(_tables(spark, data_dir).feed_messages.filter(F.col("feed") == entity), entity).persist()
    try:
        rows = ingest.accepted_rows(classified, entity)
        loaded = store.append(_dated(rows), entity, load, ["event_date"])
        _store_dead_letters(store, ingest.dead_letter_rows(classified), entity, load)
    finally:
        classified.unpersist()
    return loaded.select(rows.columns)


def _dated(rows: DataFrame) -> DataFrame:
    return rows.withColumn("event_date", F.to_date("event_time"))


def _store_dead_letters(store: Warehouse, letters: DataFrame, entity: str, load: str) -> DataFrame:
    """Each feed has its own folder in the dead-letter table, so loads of the two feeds don't meet."""
    stamped = letters.withColumn("entity", F.lit(entity)).withColumn("recorded_at", F.current_timestamp())
    return store.append(stamped, f"dead_letters/entity={entity}", load)


def ingest_orders(spark, data_dir, warehouse=None, load="full"):
    return _load_feed(spark, data_dir, "orders", warehouse, load)


def ingest_inventory(spark, data_dir, warehouse=None, load="full"):
    return _load_feed(spark, data_dir, "inventory", warehouse, load)


def quarantine_feed_messages(spark, data_dir, warehouse=None, load="full"):
    """Store the rejects of both feeds, and of messages from unknown feeds, in the dead-letter table."""
    store = Warehouse(spark, warehouse)
    letters = ingest.quarantine_feed_messages(_tables(spark, data_dir).feed_messages).persist()
    feed, out = F.coalesce("feed", F.lit("")), []
    try:
        for entity, own in (("orders", feed == "orders"), ("inventory", feed == "inventory"), ("unknown", ~feed.isin("orders", "inventory"))):
            out.append(_store_dead_letters(store, letters.filter(own), entity, load).select(letters.columns))
    finally:
        letters.unpersist()
    return out[0].unionByName(out[1]).unionByName(out[2])


def load_reconciliation(spark, data_dir):
    return ingest.load_reconciliation(_tables(spark, data_dir).feed_messages)


def replay_dead_letters(spark, data_dir, warehouse=None, load="full"):
    t = _tables(spark, data_dir)
    rows = changes.replay_dead_letters(t.dead_letters, t.order_log)
    return Warehouse(spark, warehouse).append(_dated(rows), "orders", f"replay-{load}", ["event_date"]).select(rows.columns)


def _merge_changes(spark, data_dir, entity, warehouse):
    versions = changes.current_versions(changes.change_events(_tables(spark, data_dir).feed_messages, entity), entity)
    state = Warehouse(spark, warehouse).merge(versions, f"current_{entity}", changes.latest_versions)
    return changes.present_documents(state, entity)


def apply_order_changes(spark, data_dir, warehouse=None):
    return _merge_changes(spark, data_dir, "orders", warehouse)


def apply_inventory_changes(spark, data_dir, warehouse=None):
    return _merge_changes(spark, data_dir, "inventory", warehouse)


def order_history(spark, data_dir, warehouse=None, load="full"):
    return Warehouse(spark, warehouse).append(changes.order_history(_tables(spark, data_dir).feed_messages), "order_history", load)


def feed_field_profile(spark, data_dir):
    return ingest.feed_field_profile(_tables(spark, data_dir).feed_messages)


def encode_change_messages(spark, data_dir):
    return changes.encode_change_messages(_tables(spark, data_dir).order_log)


# --- alerts -----------------------------------------------------------------------------------

def failed_event_count(spark, data_dir, as_of=None, lookback=alerts.DEFAULT_LOOKBACK):
    t = _tables(spark, data_dir)
    as_of = as_of or latest_failed_order_time(t)
    return alerts.failed_event_count(t.dead_letters, as_of, lookback)


def dead_letter_alert(spark, data_dir, as_of=None, lookback=alerts.DEFAULT_LOOKBACK):
    t = _tables(spark, data_dir)
    as_of = as_of or latest_failed_order_time(t)
    return alerts.dead_letter_alert(t.dead_letters, as_of, lookback)


def stockout_products(spark, data_dir, as_of=None, lookback=alerts.DEFAULT_LOOKBACK):
    t = _tables(spark, data_dir)
    as_of = as_of or latest_failed_order_time(t)
    return alerts.stockout_products(t.order_log, as_of, lookback)


def stockout_alert(spark, data_dir, as_of=None, lookback=alerts.DEFAULT_LOOKBACK):
    t = _tables(spark, data_dir)
    as_of = as_of or latest_failed_order_time(t)
    return alerts.stockout_alert(t.order_log, as_of, lookback)


def alert_cycle(spark, data_dir, as_of=None, lookback=alerts.DEFAULT_LOOKBACK, warehouse=None):
    """The scheduled check: append the alerts due at ``as_of`` to the alerts table.

    Each check runs on its own. If one fails, its error is logged and the other's alert still goes out;
    only if both fail does the run fail.
    """
    t, store = _tables(spark, data_dir), Warehouse(spark, warehouse)
    as_of = as_of or latest_failed_order_time(t)
    load = str(as_of).replace(" ", "T").replace(":", "")
    checks = {"failed_events": lambda: alerts.dead_letter_alert(t.dead_letters, as_of, lookback),
              "stockout": lambda: alerts.stockout_alert(t.order_log, as_of, lookback)}
    written, errors = [], []
    for kind, check in checks.items():
        try:
            written.append(store.append(check().select(*alerts.ALERT_COLUMNS), "alerts", f"{load}-{kind}"))
        except Exception as error:
            LOG.exception("alert check %s failed", kind)
            errors.append(error)
    if not written:
        raise errors[0]
    return written[0] if len(written) == 1 else written[0].unionByName(written[1])


def alert_backfill(spark, data_dir, start=None, end=None):
    t = _tables(spark, data_dir)
    return alerts.alert_backfill(t.order_log, t.dead_letters, start, end)


def missed_stockout_signals(spark, data_dir, lookback=alerts.DEFAULT_LOOKBACK):
    return alerts.missed_stockout_signals(_tables(spark, data_dir).order_log, lookback)


def dead_letter_reasons(spark, data_dir):
    return alerts.dead_letter_reasons(_tables(spark, data_dir).dead_letters)


def failure_spikes(spark, data_dir):
    return alerts.failure_spikes(_tables(spark, data_dir).order_log)


# --- dedup and sales --------------------------------------------------------------------------

def dedup_orders(spark, data_dir, warehouse=None, load="full"):
    return Warehouse(spark, warehouse).append(dedup.dedup_orders(_tables(spark, data_dir).order_log), "orders_deduplicated", load)


def dedup_movements(spark, data_dir):
    return dedup.dedup_movements(_tables(spark, data_dir).stock_movements)


def dedup_feed_deliveries(spark, data_dir):
    return dedup.dedup_feed_deliveries(_tables(spark, data_dir).feed_messages)


def redelivery_report(spark, data_dir):
    return dedup.redelivery_report(_tables(spark, data_dir).feed_messages)


def daily_channel_sales(spark, data_dir):
    return sales.daily_channel_sales(_tables(spark, data_dir).order_log)


def category_sales_rollup(spark, data_dir):
    t = _tables(spark, data_dir)
    return sales.category_sales_rollup(t.order_log, t.catalogue)


def order_status_cube(spark, data_dir):
    t = _tables(spark, data_dir)
    return sales.order_status_cube(t.order_log, t.catalogue)


def top_failed_products(spark, data_dir, n: int = 5):
    return sales.top_failed_products(_tables(spark, data_dir).order_log, n)


def failure_rate_by_product(spark, data_dir):
    return sales.failure_rate_by_product(_tables(spark, data_dir).order_log)


def customer_repeat_failures(spark, data_dir):
    return sales.customer_repeat_failures(_tables(spark, data_dir).order_log)


def distinct_customers_approx(spark, data_dir):
    return sales.distinct_customers_approx(_tables(spark, data_dir).order_log)


def sales_restatements(spark, data_dir):
    return sales.sales_restatements(_tables(spark, data_dir).order_log)


def substitute_products(spark, data_dir, n: int = 5):
    t = _tables(spark, data_dir)
    return sales.substitute_products(t.order_log, t.catalogue, n)


def product_daily_summary(spark, data_dir, warehouse=None):
    """Written by day; running a day again replaces that day alone."""
    t = _tables(spark, data_dir)
    rows = sales.product_daily_summary(t.order_log, t.stock_movements, t.catalogue)
    return Warehouse(spark, warehouse).replace_partitions(rows, "product_days", "day")


# --- quality ----------------------------------------------------------------------------------

def timestamp_audit(spark, data_dir, warehouse=None, load="full"):
    """Also stores the rows with unreadable times, by table."""
    t, store = _tables(spark, data_dir), Warehouse(spark, warehouse)
    for name in ("order_log", "stock_movements"):
        store.append(quality.invalid_time_rows(getattr(t, name)), f"invalid_times/table={name}", load)
    return quality.timestamp_audit(t.order_log, t.stock_movements)


def late_arrivals(spark, data_dir):
    t = _tables(spark, data_dir)
    return quality.late_arrivals(t.order_log, t.stock_movements)


def orphan_product_orders(spark, data_dir):
    t = _tables(spark, data_dir)
    return quality.orphan_product_orders(t.order_log, t.catalogue)


def catalogue_drift(spark, data_dir):
    t = _tables(spark, data_dir)
    return quality.catalogue_drift(t.order_log, t.catalogue)


# --- stock ------------------------------------------------------------------------------------

def current_stock(spark, data_dir, as_of=None):
    t = _tables(spark, data_dir)
    return stock.current_stock(t.stock_movements, as_of)


def low_stock_alert(spark, data_dir, as_of=None, threshold: int = 3, warehouse=None):
    """Products low on stock; if there are any, one alert goes to the alerts table."""
    t, store = _tables(spark, data_dir), Warehouse(spark, warehouse)
    as_of = as_of or latest_movement_time(t)
    load = str(as_of).replace(" ", "T").replace(":", "")
    rows = store.append(stock.low_stock_alert(t.stock_movements, t.catalogue, as_of, threshold), "low_stock", load)
    alert = rows.agg(F.count("*").alias("n"), F.max("as_of").alias("as_of")).filter("n > 0").select(
        F.lit("low_stock").alias("kind"), "as_of", F.format_string("[LOW STOCK] %d product(s)", "n").alias("subject"),
        F.lit(f"Products with at most {threshold} units left are in the table low_stock.").alias("body"))
    store.append(alert, "alerts", f"{load}-low_stock")
    return rows


def ledger_gaps(spark, data_dir):
    return stock.ledger_gaps(_tables(spark, data_dir).stock_movements)


def stock_reconciliation(spark, data_dir):
    t = _tables(spark, data_dir)
    return stock.stock_reconciliation(t.order_log, t.stock_movements)


def stockout_risk(spark, data_dir, as_of=None, k: int = 20):
    t = _tables(spark, data_dir)
    return stock.stockout_risk(t.order_log, t.stock_movements, as_of or latest_order_time(t), k)


def stockout_episodes(spark, data_dir):
    return stock.stockout_episodes(_tables(spark, data_dir).stock_movements)


def daily_closing_stock(spark, data_dir):
    t = _tables(spark, data_dir)
    return stock.daily_closing_stock(t.stock_movements, t.catalogue)


def failed_order_stock_check(spark, data_dir):
    t = _tables(spark, data_dir)
    return stock.failed_order_stock_check(t.order_log, t.stock_movements)


def restock_summary(spark, data_dir):
    return stock.restock_summary(_tables(spark, data_dir).stock_movements)


def stockout_recovery(spark, data_dir, window=recovery.DAY):
    t = _tables(spark, data_dir)
    return recovery.stockout_recovery(t.order_log, t.catalogue, window)


def stockout_detection_delay(spark, data_dir):
    t = _tables(spark, data_dir)
    return recovery.stockout_detection_delay(t.stock_movements, t.order_log)


# --- admission --------------------------------------------------------------------------------

def enrich_requests(spark, data_dir):
    t = _tables(spark, data_dir)
    return admission.enrich_requests(t.checkout_requests, t.catalogue)


def admit_requests(spark, data_dir, warehouse=None, load="full"):
    """Decide requests; store every decision as an order and a movement for each completed one."""
    t, store = _tables(spark, data_dir), Warehouse(spark, warehouse)
    decided = store.append(admission.admit_with_chunks(t.checkout_requests, t.opening_stock), "admitted_orders", load)
    store.append(admission.completed_movements(decided), "admitted_movements", load)
    return decided.select(*admission.ADMIT_COLUMNS)


def request_ledger(spark, data_dir):
    t = _tables(spark, data_dir)
    return admission.request_ledger(t.checkout_requests, t.opening_stock)


def lost_revenue(spark, data_dir):
    t = _tables(spark, data_dir)
    return losses.lost_revenue(admission.admit_requests(t.checkout_requests, t.opening_stock), t.catalogue)


def stock_scenarios(spark, data_dir, percents=losses.PERCENTS):
    t = _tables(spark, data_dir)
    return losses.stock_scenarios(t.checkout_requests, t.opening_stock, t.catalogue, percents)


# --- monitoring -------------------------------------------------------------------------------

def heartbeat_gaps(spark, data_dir):
    return monitoring.heartbeat_gaps(_tables(spark, data_dir).listener_heartbeats)


def outage_losses(spark, data_dir, max_gap=monitoring.DEFAULT_MAX_GAP):
    t = _tables(spark, data_dir)
    return losses.outage_losses(t.listener_heartbeats, t.stock_movements, max_gap)


def feed_liveness(spark, data_dir, as_of=None):
    t = _tables(spark, data_dir)
    return monitoring.feed_liveness(t.listener_heartbeats, t.feed_messages, as_of or latest_publish_time(t))


def backlog_age(spark, data_dir, as_of=None):
    t = _tables(spark, data_dir)
    return monitoring.backlog_age(t.feed_messages, t.message_acks, as_of or latest_publish_time(t))


def backlog_timeline(spark, data_dir):
    t = _tables(spark, data_dir)
    return monitoring.backlog_timeline(t.feed_messages, t.message_acks)


def ack_latency_quantiles(spark, data_dir):
    t = _tables(spark, data_dir)
    return monitoring.ack_latency_quantiles(t.feed_messages, t.message_acks)


def unacked_messages(spark, data_dir):
    t = _tables(spark, data_dir)
    return monitoring.unacked_messages(t.feed_messages, t.message_acks)


def capture_lag(spark, data_dir):
    return monitoring.capture_lag(_tables(spark, data_dir).feed_messages)


def feed_health_report(spark, data_dir):
    t = _tables(spark, data_dir)
    return monitoring.feed_health_report(t.feed_messages, t.message_acks, t.listener_heartbeats)


# --- forecasting ------------------------------------------------------------------------------

def demand_forecast(spark, data_dir, cutoff=None, warehouse=None):
    """The fitted model is stored as the table demand_model."""
    t = _tables(spark, data_dir)
    return forecast.demand_forecast(t.order_log, cutoff, Warehouse(spark, warehouse).path("demand_model"))


def demand_forecast_baseline(spark, data_dir, cutoff=None):
    return forecast.demand_forecast_baseline(_tables(spark, data_dir).order_log, cutoff)


def _product_hours(t: Tables, cutoff, training_hours=early_warning.TRAINING_HOURS):
    """Rows of the early warning with the hour that separates training from scoring."""
    last = early_warning.last_hour(t.order_log) or 0
    cutoff = last - early_warning.TEST_HOURS if cutoff is None else early_warning.hour_number(cutoff)
    return early_warning.product_hours(t.order_log, cutoff, last, training_hours), cutoff


def stockout_classifier(spark, data_dir, cutoff=None, warehouse=None, load="full"):
    """Scores from ``cutoff`` (by default 72 hours before the last hour) on. The hourly counts and the fitted model are stored."""
    store = Warehouse(spark, warehouse)
    hours, cutoff = _product_hours(_tables(spark, data_dir), cutoff)
    hours = store.append(hours, "product_hours", load)
    training = hours.where(F.col("hour") < cutoff)
    if training.isEmpty():
        return spark.createDataFrame([], "product_id STRING, hour TIMESTAMP, probability DOUBLE")
    model = early_warning.fit_warning(training)
    model.write().overwrite().save(store.path("stockout_model"))
    return early_warning.warnings(model, hours.where(F.col("hour") >= cutoff))


def stockout_classifier_labels(spark, data_dir, cutoff=None):
    """What the scored hours turned out to be, and the score that the classifier has to beat."""
    hours, cutoff = _product_hours(_tables(spark, data_dir), cutoff, training_hours=0)
    return hours.select("product_id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "label", F.col("baseline").alias("baseline_score"))


def demand_reach(spark, data_dir, warehouse=None):
    """Each run summarises the days since the last stored one, and that day again, as it may have been incomplete."""
    t, store = _tables(spark, data_dir), Warehouse(spark, warehouse)
    requests = t.checkout_requests
    if store.has("demand_days"):
        last = spark.read.parquet(store.path("demand_days")).agg(F.max("day")).first()[0]
        if last is not None:
            requests = requests.where(F.col("requested_at") >= F.lit(last).cast("timestamp"))
    return reach.trailing_reach(store.replace_partitions(reach.summarise_days(requests, t.catalogue), "demand_days", "day"))
