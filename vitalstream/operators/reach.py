"""How many different patients alerted per ward in the past week, kept up day by day.

Each day is summed up once: its alerts per ward, and a sketch of the patients behind them.
Sketches of several days merge without counting a patient twice, so any week is built
from seven short summaries and no alert is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstream.sinks.batches import BatchTable

# Sketches of 2**12 registers are off by about 1.6 %.
SKETCH_SIZE = 12
WEEK = 7


class DailyReach:
    """Stored daily summaries (admitted_ward, day, alerts, patients)."""

    def __init__(self, root: str):
        self.days = BatchTable(f"{root.rstrip('/')}/days", schema=T.StructType.fromDDL("admitted_ward int, alerts bigint, patients binary, day date"), partition_by=("day",))

    def add(self, alerts: DataFrame, patients: DataFrame) -> None:
        """Sums up whole days of ``alerts`` (patient_id, alert_timestamp); a day added again replaces its former figures.

        An alert belongs to the lowest ward that ``patients`` gives for its patient, or to none.
        """
        spark = alerts.sparkSession
        wards = patients.groupBy("patient_id").agg(F.min("admitted_ward").cast("int").alias("admitted_ward")).hint("rebalance")
        rows = alerts.select("patient_id", F.to_date("alert_timestamp").alias("day")).join(wards, "patient_id", "left")
        summary = rows.groupBy("admitted_ward", "day").agg(F.count(F.lit(1)).alias("alerts"), F.hll_sketch_agg("patient_id", SKETCH_SIZE).alias("patients"))
        last = self.days.committed(spark).agg(F.max("batch_id")).first()[0]
        self.days.write(summary.select(self.days.schema.names), 0 if last is None else last + 1)

    def past_week(self, spark: SparkSession) -> DataFrame:
        """(admitted_ward, day, alerts, approx_patients) over the seven days ending on ``day``, for wards with an alert in them."""
        rows = self.days.read(spark)
        newest = rows.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
        rows = rows.join(newest, ["day", "batch_id"])
        last = F.lit(newest.agg(F.max("day")).first()[0]).cast("date")
        until = F.least(F.date_add("day", WEEK - 1), last)
        weeks = rows.select("admitted_ward", "alerts", "patients", F.explode(F.sequence("day", until, F.expr("INTERVAL 1 DAY"))).alias("day"))
        return weeks.groupBy("admitted_ward", "day").agg(
            F.sum("alerts").alias("alerts"), F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"))
