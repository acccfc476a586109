"""Warehouse tables with explicit schemas.

Every reader states its schema, so no job depends on inference and streaming reads of the same
folders get the same columns. Tables are Parquet, one folder or file per table under a data root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.session import path_exists

SCHEMAS = {
    "catalogue": "product_id STRING, product_name STRING, category STRING, price DECIMAL(12,2)",
    "opening_stock": "product_id STRING, opening BIGINT, counted_at TIMESTAMP",
    "checkout_requests": (
        "request_id STRING, product_id STRING, requested_quantity BIGINT, customer_id STRING, "
        "channel STRING, requested_at TIMESTAMP"
    ),
    "order_log": (
        "id STRING, order_id STRING, product_id STRING, product_name STRING, category STRING, "
        "quantity BIGINT, price DECIMAL(12,2), customer_id STRING, channel STRING, "
        "order_status STRING, timestamp STRING, loaded_at TIMESTAMP"
    ),
    "stock_movements": (
        "id STRING, inventory_id STRING, product_id STRING, product_name STRING, category STRING, "
        "quantity_before BIGINT, quantity_after BIGINT, movement_type STRING, timestamp STRING, "
        "loaded_at TIMESTAMP"
    ),
    "feed_messages": "feed STRING, message_id STRING, publish_time TIMESTAMP, value BINARY",
    "message_acks": "feed STRING, message_id STRING, ack_time TIMESTAMP",
    "listener_heartbeats": "watcher STRING, feed STRING, beat_time TIMESTAMP",
    "dead_letters": "source STRING, raw_message STRING, failure_reason STRING, timestamp STRING",
}

ORDER_COLUMNS = [
    "id", "order_id", "product_id", "product_name", "category", "quantity", "price",
    "customer_id", "channel", "order_status", "timestamp", "loaded_at",
]
MOVEMENT_COLUMNS = [
    "id", "inventory_id", "product_id", "product_name", "category", "quantity_before",
    "quantity_after", "movement_type", "timestamp", "loaded_at",
]


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``: ``name.parquet``, a file or folder, or else the folder ``name``."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    return candidate if path_exists(spark, candidate) else os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a warehouse table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, data_dir, name))


def read_table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None,
                      only: str | None = None) -> DataFrame:
    """Streaming read of the Parquet files of table ``name`` in folder ``path``, in file order; with
    ``only``, of files with that name."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if only:
        reader = reader.option("pathGlobFilter", only)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class Tables:
    """Lazy accessors for the tables of one data root."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
