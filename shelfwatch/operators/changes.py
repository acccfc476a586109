"""Change events: applying them to current-state tables, encoding rows back into events, and
replaying dead letters.

A change event carries ``operationType``, ``documentKey._id``, ``clusterTime`` written as
``Timestamp(S, I)`` and, for inserts, updates and replaces, the ``fullDocument``. The current state
of a document is decided by its last event in (S, I), publish time, message id order; events
repeated by redelivery or double publishing count once.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from pyspark.sql.window import Window

from shelfwatch.functions.jsondoc import (
    FIELDS_BY_ENTITY,
    ORDER_FIELDS,
    document_view,
    object_fields,
    strict_json,
    view_checks,
)
from shelfwatch.functions.timeparse import iso_event_time
from shelfwatch.operators.ingest import TABLE_COLUMNS, event_outcome, route, stage_event
from shelfwatch.session import ship_package

OPERATIONS = ("insert", "update", "replace", "delete")
CLUSTER_TIME = r"^Timestamp\((\d+), (\d+)\)\z"

# Namespace written into re-encoded order events.
ORDER_NAMESPACE = {"db": "storefront", "coll": "orders"}


def change_events(messages: DataFrame, entity: str) -> DataFrame:
    """Well-formed change events of one feed, one row per distinct change, with the typed
    document when it passes the entity's checks (``valid``)."""
    fields = FIELDS_BY_ENTITY[entity]
    parsed = messages.filter(F.col("feed") == entity).withColumn("_event", strict_json(F.col("value")))
    event = F.col("_event")
    top = object_fields(event, ["operationType", "documentKey", "clusterTime"])
    key = object_fields(top["documentKey"], ["_id"])["_id"]
    op = F.when(F.schema_of_variant(top["operationType"]) == "STRING",
                F.try_variant_get(top["operationType"], "$", "string"))
    doc_id = F.when(F.schema_of_variant(key) == "STRING", F.try_variant_get(key, "$", "string"))
    ctime = F.when(F.schema_of_variant(top["clusterTime"]) == "STRING",
                   F.try_variant_get(top["clusterTime"], "$", "string"))
    parsed = stage_event(parsed, event, fields)
    outcome, values = event_outcome(fields)
    staged = parsed.select(
        "publish_time", "message_id",
        op.alias("op"), doc_id.alias("doc_key"), ctime.alias("cluster_time"),
        outcome.isNull().alias("valid"),
        *[v.alias(c) for c, v in values.items()],
    )
    complete = F.col("op").isin(*OPERATIONS) & F.col("doc_key").isNotNull() & F.col("cluster_time").rlike(CLUSTER_TIME)
    staged = route(staged, complete, staged.columns)
    staged = staged.withColumn("cs", F.regexp_extract("cluster_time", CLUSTER_TIME, 1).try_cast("decimal(20,0)")) \
        .withColumn("ci", F.regexp_extract("cluster_time", CLUSTER_TIME, 2).try_cast("decimal(20,0)"))
    cols = [c for c in staged.columns if c not in ("doc_key", "cluster_time", "op")]
    # repeated deliveries of one change: keep its first publication
    first = staged.groupBy("doc_key", "cluster_time", "op").agg(
        F.min_by(F.struct(*cols), F.struct("publish_time", "message_id")).alias("e"))
    return first.select("doc_key", "cluster_time", "op", "e.*")


def current_versions(events: DataFrame, entity: str) -> DataFrame:
    """Last applied event per document key, including deletes (``deleted`` true)."""
    effective = events.filter((F.col("op") == "delete") | F.col("valid"))
    cols = TABLE_COLUMNS[entity][:-1]
    order = F.struct("cs", "ci", "publish_time", "message_id")
    last = effective.groupBy("doc_key").agg(
        F.max_by(F.struct(F.col("op"), *cols, F.col("publish_time").alias("version_time"),
                          order.alias("version_key")), order).alias("v"))
    return last.select("doc_key", "v.*").withColumn("deleted", F.col("op") == "delete").drop("op")


def order_history(messages: DataFrame) -> DataFrame:
    """Every version of every order document with the time it was valid, from the change events of the orders feed.

    An event that sets the document begins a version, and the next such event or a delete ends it; a deleted document can come back
    with a further version. Times are the database's, in whole seconds. A document has one open version (without ``valid_to``) at most.
    """
    events = change_events(messages, "orders").filter((F.col("op") == "delete") | F.col("valid"))
    order = Window.partitionBy("doc_key").orderBy("cs", "ci", "publish_time", "message_id")
    sets = F.col("op") != "delete"
    # Seconds after the year 9999 have no timestamp.
    at = F.when(F.col("cs") < 253_402_300_800, F.timestamp_seconds(F.col("cs").cast("bigint")))
    versions = events.withColumns({
        "version": F.count(F.when(sets, 1)).over(order), "valid_from": at, "valid_to": F.lead(at).over(order)}).filter(sets)
    return versions.select(F.col("doc_key").alias("document_id"), "version", F.col("op").alias("operation"), *TABLE_COLUMNS["orders"][1:-1],
                           iso_event_time(F.col("timestamp")).alias("event_time"), "valid_from", "valid_to")


def apply_changes(messages: DataFrame, entity: str) -> DataFrame:
    """Current state after all change events of one feed: one row per present document."""
    return present_documents(current_versions(change_events(messages, entity), entity), entity)


def present_documents(versions: DataFrame, entity: str) -> DataFrame:
    """The documents of a version table that aren't deleted."""
    cols = TABLE_COLUMNS[entity][:-1]
    return versions.filter(~F.col("deleted")).select(
        *cols, iso_event_time(F.col("timestamp")).alias("event_time"), "version_time")


def apply_order_changes(messages: DataFrame) -> DataFrame:
    return apply_changes(messages, "orders")


def apply_inventory_changes(messages: DataFrame) -> DataFrame:
    return apply_changes(messages, "inventory")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Version tables put together, with the latest version of each ``doc_key``.

    Deletes stay as tombstones so an older event replayed later cannot revive a document, which
    makes re-applying the same events a no-op.
    """
    cols = [c for c in versions.columns if c != "doc_key"]
    return versions.groupBy("doc_key").agg(F.max_by(F.struct(*cols), F.col("version_key")).alias("v")).select(
        "doc_key", "v.*")


def encode_change_messages(order_log: DataFrame) -> DataFrame:
    """Each order row as an insert change event (UTF-8 JSON), for replay to downstream consumers."""
    doc = F.struct(
        F.col("id").alias("_id"),
        *[F.col(f.column).alias(f.key) for f in ORDER_FIELDS[1:]],
    )
    event = F.struct(
        F.lit("insert").alias("operationType"),
        F.struct(*[F.lit(v).alias(k) for k, v in ORDER_NAMESPACE.items()]).alias("ns"),
        F.struct(F.col("id").alias("_id")).alias("documentKey"),
        doc.alias("fullDocument"),
    )
    text = F.to_json(event, {"ignoreNullFields": "false"})
    return order_log.select(F.lit("orders").alias("feed"), "id", "loaded_at",
                            F.encode(text, "UTF-8").alias("value"))


# --- dead-letter replay -----------------------------------------------------------------------

@F.pandas_udf(BinaryType())
def bytes_literal(text: pd.Series) -> pd.Series:
    """The bytes written as a Python bytes literal (``b'...'``); null when it is not one."""
    def one(s):
        if s is None or not (s.startswith("b'") or s.startswith('b"')):
            return None
        try:
            value = ast.literal_eval(s)
        except (ValueError, SyntaxError, MemoryError, RecursionError):
            return None
        return value if isinstance(value, bytes) else None
    return text.map(one)


def replay_dead_letters(dead_letters: DataFrame, order_log: DataFrame) -> DataFrame:
    """Order dead letters that now load, skipping documents whose id is already in the orders.

    Parse failures hold the payload as a bytes literal, extraction failures hold the event under
    ``data``, and insert failures (``<dataset>.orders``) hold the flat row with ``id``. Documents
    may carry ``id`` where ``_id`` belongs; that is the fault being repaired.
    """
    ship_package(dead_letters.sparkSession)
    source = F.col("source")
    candidates = dead_letters.filter(
        source.isin("parse", "orders") | source.endswith(".orders")).select("source", "raw_message")

    parse_rows = candidates.filter(source == "parse").withColumn("_payload", bytes_literal(F.col("raw_message")))
    text_rows = candidates.filter(source != "parse").withColumn("_payload", F.encode(F.col("raw_message"), "UTF-8"))
    staged = parse_rows.unionByName(text_rows).withColumn("_json", strict_json(F.col("_payload")))

    flat = source.endswith(".orders")
    wrapped = object_fields(F.col("_json"), ["data"])["data"]
    event = F.when(source == "parse", F.col("_json")).when(~flat, wrapped)
    staged = stage_event(staged, event, ORDER_FIELDS, id_keys=("_id", "id"))
    staged = staged.withColumn("_row_view", F.when(flat, document_view(F.col("_json"), ORDER_FIELDS, ("id",))))
    ev_outcome, ev_values = event_outcome(ORDER_FIELDS, id_keys=("_id", "id"))
    is_obj, missing, bad, row_values = view_checks(F.col("_row_view"), ORDER_FIELDS, id_keys=("id",))
    ok = F.when(flat, is_obj & missing.isNull() & bad.isNull()).otherwise(
        F.col("_json").isNotNull() & ev_outcome.isNull())
    ok = F.coalesce(ok, F.lit(False))
    cols = TABLE_COLUMNS["orders"][:-1]
    values = {c: F.when(flat, row_values[c]).otherwise(ev_values[c]) for c in cols}
    loaded = route(staged, ok, ["source", *[v.alias(c) for c, v in values.items()]])
    known = order_log.select("id").filter(F.col("id").isNotNull())
    fresh = loaded.join(known, "id", "left_anti")
    return fresh.select("source", *cols, iso_event_time(F.col("timestamp")).alias("event_time"))
