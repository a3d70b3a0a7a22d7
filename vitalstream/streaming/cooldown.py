"""Notifications that don't repeat while a breach persists.

The stream stores every alert.  When it has taken in all that the topic holds, the new
alerts are decided together: per patient and metric one is notified, and those that
follow within the quiet period are held back.  A run is one cycle of the job, started
every minute or so.  Deciding after each cycle rather than after each micro-batch makes
the outcome independent of how the topic was cut and which partition came first, and the
quiet periods still running are kept for the next cycle.

A cycle's notified alerts, its state and how far it read are stored by one commit, so a
crash anywhere repeats or loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.functions.decode import decode_messages
from vitalstream.functions.profiles import DEVICE
from vitalstream.functions.text import metric_notification
from vitalstream.operators.alerts import alert_records
from vitalstream.operators.enrich import enrich_first_match
from vitalstream.operators.quiet_periods import quiet_periods
from vitalstream.operators.rules import bounded_broadcast
from vitalstream.sinks.batches import BatchTable
from vitalstream.sinks.outbox import publish_partitions
from vitalstream.streaming.runner import drain

KEYS = ["patient_id", "alert_metric"]
ORDER = ["msg_partition", "msg_offset"]
ALERT = "msg_partition int, msg_offset bigint, patient_id bigint, broker_ts timestamp, rule_id int, alert_metric string, value double, normal_low_val double, normal_high_val double"
DECISION = f"{ALERT}, held_back bigint, free_from bigint, held bigint, read_up_to bigint"


class AlertCooldown:
    """Notifies once per patient and metric while a breach persists.

    ``root`` holds the job's tables and checkpoint.  ``publisher_factory`` makes clients of
    a notification service; without one the stored ``notifications`` are the delivery.
    A service may get a cycle's notifications again if the job dies before they are
    recorded; their ``alert_id`` stays the same.
    """

    def __init__(self, spark: SparkSession, rules: DataFrame, patients: DataFrame, root: str, quiet_seconds: int = 900,
                 publisher_factory: Callable[[], object] | None = None, after_step: Callable[[str], None] | None = None):
        self.spark, self.rules, self.patients, self.root = spark, bounded_broadcast(rules), patients, root.rstrip("/")
        self.quiet_seconds, self.publisher_factory = quiet_seconds, publisher_factory
        self.after_step = after_step or (lambda step: None)
        empty = spark.createDataFrame([], ALERT)
        self.alerts = BatchTable(f"{self.root}/alerts", schema=empty.schema)
        self.decisions = BatchTable(f"{self.root}/decisions", schema=spark.createDataFrame([], DECISION).schema)
        self.notifications = BatchTable(f"{self.root}/notifications", schema=spark.createDataFrame([], "alert_id string, patient_id bigint, message string").schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Stores the alerts of one micro-batch."""
        decoded = decode_messages(batch, keep=(*ORDER, "broker_ts"))
        found = alert_records(decoded, self.rules, DEVICE, [*ORDER, "patient_id", "broker_ts"], with_bounds=True, broadcast_rules=False)
        self.alerts.write(found.select(*self.alerts.schema.names), batch_id)
        self.after_step("alerts")

    def decide(self) -> None:
        """Decides all alerts stored since the last cycle."""
        past = self.decisions.read(self.spark)
        cycle, read_up_to = past.agg(F.coalesce(F.max("batch_id"), F.lit(-1)), F.coalesce(F.max("read_up_to"), F.lit(-1))).first()
        newest = self.alerts.committed(self.spark).agg(F.max("batch_id")).first()[0]
        if newest is None or newest <= read_up_to:
            return
        new = self.alerts.read(self.spark).where((F.col("batch_id") > read_up_to) & (F.col("batch_id") <= newest)).drop("batch_id")
        state = past.where((F.col("batch_id") == cycle) & F.col("free_from").isNotNull()) if cycle >= 0 else None
        passed, state = quiet_periods(new.where("patient_id is not null"), KEYS, F.col("broker_ts"), ORDER, self.quiet_seconds, state)
        unknown = new.where("patient_id is null").withColumn("held_back", F.lit(0).cast("bigint"))
        mark = self.spark.range(1).select(F.lit(newest).cast("bigint").alias("read_up_to"))
        rows = passed.unionByName(unknown).unionByName(state, allowMissingColumns=True).unionByName(mark, allowMissingColumns=True)
        self.decisions.write(rows.select(*self.decisions.schema.names), cycle + 1)
        self.after_step("decisions")

    def sent(self) -> DataFrame:
        """The alerts that were notified, with the number held back before each."""
        return self.decisions.read(self.spark).where("held_back is not null").drop("free_from", "held", "read_up_to")

    def notify(self) -> None:
        """Delivers the notifications of every cycle that has not recorded them."""
        cycles = self.decisions.committed(self.spark).select("batch_id")
        for cycle in sorted(r.batch_id for r in cycles.join(self.notifications.committed(self.spark), "batch_id", "left_anti").collect()):
            alerts = enrich_first_match(self.sent().where(F.col("batch_id") == cycle), self.patients)
            texts = alerts.select(
                F.concat_ws("-", *ORDER, "rule_id").alias("alert_id"), "patient_id",
                metric_notification(F.col("patient_name"), F.col("address"), F.col("alert_metric"), F.col("value"),
                                    F.col("normal_low_val"), F.col("normal_high_val")).alias("message"))
            if self.publisher_factory:
                publish_partitions(texts, "alert_id", "message", self.publisher_factory)
                self.after_step("published")
            self.notifications.write(texts, cycle)

    def run(self, stream: DataFrame) -> None:
        """One cycle: takes in what the topic holds, decides and notifies; goes on where an earlier run stopped."""
        drain(stream.writeStream.foreachBatch(self), f"{self.root}/_checkpoint")
        self.decide()
        self.notify()
