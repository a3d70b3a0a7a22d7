"""vitalstream: threshold alerting and analytics over vital-sign tables and streams.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
column expressions, joins, aggregates, windows and Structured Streaming, so that
Catalyst plans it and the work scales with the cluster.

Sub-packages:

* ``functions``  column expressions: JSON and CSV decoding, time handling, texts.
* ``operators``  relational operators: rules, alerts, enrichment, analytics.
* ``sources``    readers for tables, topics, CSV folders and JSON-lines files.
* ``sinks``      idempotent writers: archives, alert logs, topics, warehouse, outbox.
* ``streaming``  streaming jobs built on ``foreachBatch`` and stateful operators.
* ``plans``      named end-to-end queries that read a folder of tables.
"""

__version__ = "0.1.0"
