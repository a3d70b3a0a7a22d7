"""The device monitor: topic messages to archive, quarantine, flags, alert log and outbox.

Each micro-batch is decoded once and persisted, then handed to every sink in
turn.  Every sink is a ``BatchTable``, so a batch replayed after a failure
(between two sinks, or after all of them but before Spark recorded the commit)
skips the sinks it already finished and rewrites none of them.  The rule table
is broadcast once; patient details are aggregated once and cached, or reloaded
every batch so dimension edits show up at once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from vitalstream.functions.decode import READING_COLUMNS, classify_messages
from vitalstream.functions.profiles import DEVICE
from vitalstream.functions.text import metric_notification
from vitalstream.operators.alerts import alert_records, flag_breaches
from vitalstream.operators.enrich import first_match_details
from vitalstream.operators.rules import bounded_broadcast
from vitalstream.sinks.batches import BatchTable
from vitalstream.streaming.runner import drain

KEY = ("msg_partition", "msg_offset")
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
    T.StructField("patient_id", T.LongType()), T.StructField("heart_rate", T.IntegerType()),
    T.StructField("systolic_bp", T.IntegerType()), T.StructField("diastolic_bp", T.IntegerType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("respiration_rate", T.IntegerType()),
    T.StructField("spo2", T.DoubleType()), T.StructField("date_time", T.TimestampType()),
])

SINKS = ("archive", "quarantine", "flagged", "alert_log", "outbox", "enriched")


@dataclass
class MonitorTables:
    """The monitor's output tables under one folder."""

    root: str
    tables: dict[str, BatchTable] = field(init=False)

    def __post_init__(self):
        csv = {"header": "true", "timestampFormat": TIMESTAMP_TEXT, "escape": '"'}
        self.tables = {
            "archive": BatchTable(f"{self.root}/archive", "csv", csv, ARCHIVE_SCHEMA),
            "quarantine": BatchTable(f"{self.root}/quarantine"),
            "flagged": BatchTable(f"{self.root}/flagged"),
            "alert_log": BatchTable(f"{self.root}/alert_log"),
            "outbox": BatchTable(f"{self.root}/outbox"),
            "enriched": BatchTable(f"{self.root}/enriched"),
        }

    def __getitem__(self, name: str) -> BatchTable:
        return self.tables[name]

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


class DeviceMonitor:
    """``foreachBatch`` handler of the device monitor.

    ``detected_at`` is the alert detection time (default: the batch's processing
    time).  ``sinks`` names the sinks to write, in order (default: the monitor's
    five; ``enriched`` adds alerts with patient name and address).
    ``after_sink(name, batch_id)`` is called after each sink is written, e.g. for
    metrics.
    """

    def __init__(self, spark: SparkSession, rules: DataFrame, patients: Callable[[], DataFrame], tables: MonitorTables,
                 detected_at: Column | None = None, reload_patients: bool = False,
                 after_sink: Callable[[str, int], None] | None = None,
                 sinks: tuple[str, ...] = ("archive", "quarantine", "flagged", "alert_log", "outbox")):
        self.sinks = sinks
        self.spark = spark
        self.rules = bounded_broadcast(rules)
        self.patients = patients
        self.tables = tables
        self.detected_at = detected_at
        self.reload_patients = reload_patients
        self.after_sink = after_sink
        self._details = None

    def details(self) -> DataFrame:
        if self.reload_patients:
            return first_match_details(self.patients())
        if self._details is None:
            self._details = first_match_details(self.patients()).persist()
        return self._details

    def close(self) -> None:
        """Releases the cached patient details."""
        if self._details is not None:
            self._details.unpersist()
            self._details = None

    def sink_rows(self, decoded: DataFrame, batch_id: int) -> dict[str, Callable[[], DataFrame]]:
        """The rows each sink receives from one decoded batch (built lazily)."""
        readings = decoded.select(*KEY, *READING_COLUMNS)

        def alerts() -> DataFrame:
            return alert_records(readings, self.rules, DEVICE, [*KEY, "patient_id", "date_time"], self.detected_at,
                                 with_bounds=True, broadcast_rules=False)

        def outbox() -> DataFrame:
            enriched = alerts().join(self.details(), "patient_id", "left")
            return enriched.select(
                F.concat_ws("-", F.col("msg_partition"), F.col("msg_offset"), F.col("rule_id")).alias("alert_id"),
                "patient_id",
                metric_notification(F.col("patient_name"), F.col("address"), F.col("alert_metric"), F.col("value"),
                                    F.col("normal_low_val"), F.col("normal_high_val")).alias("message"),
            )

        def enriched() -> DataFrame:
            return alerts().join(self.details(), "patient_id", "left").select(
                *KEY, "alert_metric", "patient_id", "patient_name", "address")

        return {
            "enriched": enriched,
            "archive": lambda: readings,
            "quarantine": lambda: decoded.filter(F.col("reason").isNotNull()).select(*KEY, "reason", "value"),
            "flagged": lambda: flag_breaches(readings, self.rules, DEVICE),
            "alert_log": lambda: alerts().drop("normal_low_val", "normal_high_val", "date_time"),
            "outbox": outbox,
        }

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = classify_messages(batch, keep=(*KEY, "value")).persist()
        try:
            rows = self.sink_rows(decoded, batch_id)
            for name in self.sinks:
                self.tables[name].write(rows[name](), batch_id)
                if self.after_sink is not None:
                    self.after_sink(name, batch_id)
        finally:
            decoded.unpersist()


def run_monitor(stream: DataFrame, monitor: DeviceMonitor) -> StreamingQuery:
    """Drains the message stream through the monitor, resuming from its checkpoint."""
    try:
        return drain(stream.writeStream.foreachBatch(monitor), monitor.tables.checkpoint)
    finally:
        monitor.close()


def batch_counts(spark: SparkSession, tables: MonitorTables) -> DataFrame:
    """Per batch id: rows in the archive, the alert log and the outbox."""
    def per_batch(name: str, alias: str) -> DataFrame:
        return tables[name].read(spark).groupBy("batch_id").agg(F.count(F.lit(1)).alias(alias))

    archived = per_batch("archive", "archived")
    return (
        archived.join(per_batch("alert_log", "alerts"), "batch_id", "left")
        .join(per_batch("outbox", "outbox"), "batch_id", "left")
        .select("batch_id", "archived", F.coalesce("alerts", F.lit(0)).alias("alerts"),
                F.coalesce("outbox", F.lit(0)).alias("outbox"))
    )
