"""What a change of thresholds would do to the number of notifications, from stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstream.functions.profiles import DEVICE
from vitalstream.functions.times import utc_instant
from vitalstream.operators.alerts import breaches, unpivot_metrics
from vitalstream.operators.quiet_periods import quiet_periods
from vitalstream.operators.rules import bounded_broadcast


def in_device_units(ward_rules: DataFrame) -> DataFrame:
    """Ward rules with the temperature bounds turned from degrees Celsius into Fahrenheit, rounded to two decimals."""
    def fahrenheit(bound: str) -> F.Column:
        return F.when(F.col("column") == "temperature", F.round(F.col(bound) * 9 / 5 + 32, 2)).otherwise(F.col(bound))

    return ward_rules.withColumns({b: fahrenheit(b) for b in ("normal_low_val", "normal_high_val")})


def compare_rules(readings: DataFrame, current: DataFrame, proposed: DataFrame, quiet_seconds: int = 900) -> DataFrame:
    """Per metric and day, how often doctors would be notified under ``current`` and under ``proposed`` rules.

    Both are rules with the ``column`` that each reads; metrics go by the current rules'
    labels.  ``patients_gained`` were notified of on that day under the proposed rules only,
    ``patients_lost`` under the current ones only.  Within a quiet period a patient's metric
    notifies once.  Readings without patient or time are left out; repeated ones count once.
    """
    columns = ["column", "normal_low_val", "normal_high_val"]
    rules = current.select(F.lit(False).alias("is_new"), *columns).unionByName(proposed.select(F.lit(True).alias("is_new"), *columns))
    labels = current.groupBy("column").agg(F.min("label").alias("metric"))
    names = F.create_map(*[F.lit(x) for pair in DEVICE.fields for x in pair])
    values = unpivot_metrics(readings.where("patient_id is not null and date_time is not null"), DEVICE, ["patient_id", "date_time"])
    pairs = values.withColumn("column", names[F.col("metric")]).drop("metric").join(bounded_broadcast(rules.join(labels, "column")), "column")
    events = pairs.where(breaches(F.col("value"), F.col("normal_low_val"), F.col("normal_high_val"))).select("is_new", "patient_id", "metric", "date_time").distinct()
    passed, _ = quiet_periods(events, ["is_new", "patient_id", "metric"], utc_instant(F.col("date_time")), [], quiet_seconds)
    daily = passed.groupBy("metric", F.to_date("date_time").alias("day"), "patient_id").agg(F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new"))
    return daily.groupBy("metric", "day").agg(
        F.sum("old").alias("current_notifications"), F.sum("new").alias("proposed_notifications"),
        F.count_if(F.col("old") == 0).alias("patients_gained"), F.count_if(F.col("new") == 0).alias("patients_lost"))
