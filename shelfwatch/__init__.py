"""shelfwatch: stockout detection and feed monitoring over retail change events, on Spark.

Raw JSON change messages from the ``orders`` and ``inventory`` feeds are parsed into typed
tables, bad messages are routed to a replayable dead-letter table, redeliveries are removed,
per-product stock ledgers are kept, and alerts are raised for products that run out of stock
and for feeds that fail or fall behind, both in batch and in Structured Streaming.

Sub-packages:

* ``functions``  column expressions shared by every job (event-time text, strict JSON, text keys)
* ``sources``    table readers, feed sources and sinks
* ``operators``  DataFrame -> DataFrame operators (ingest, alerts, stock, monitoring, sales, ...)
* ``streaming``  continuous versions of the operators, checkpointed and restartable
* ``plans``      runnable jobs: ``job(spark, data_dir, **params) -> DataFrame``
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
