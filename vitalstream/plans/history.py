"""Named queries over the historical readings, the stored alert log and the patient table."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream import tables
from vitalstream.functions.normalize import normalize_readings as normalize
from vitalstream.functions.profiles import DEVICE, METRIC_COLUMNS
from vitalstream.operators import alerts as A
from vitalstream.operators import history as H
from vitalstream.operators.positions import preview
from vitalstream.operators.reach import DailyReach
from vitalstream.operators.replay import compare_rules, in_device_units
from vitalstream.operators.research import anonymous_readings
from vitalstream.operators.sets import union_history
from vitalstream.operators.schedule import filter_hours, missed_slots, reading_schedule as schedule
from vitalstream.operators.sequences import episodes, epoch_seconds, with_previous
from vitalstream.plans.common import DEVICE_KEY, detected_at_wall, device_rules, table, ward_rules
from vitalstream.session import new_work_dir
from vitalstream.sinks.warehouse import export_csv

QUANTILES = (0.01, 0.05, 0.5, 0.95, 0.99)
# Expected evening readings: 30 s apart from 18:00 to 20:00 over the two history weeks.
SCHEDULE_START = dt.datetime(2024, 2, 19, 18, 0, 0)
SCHEDULE_DAYS = 14
SCHEDULE_STEP_SECONDS = 30
SCHEDULE_HOURS = (18, 20)
EPISODE_GAP_SECONDS = 120
READING_GAP_SECONDS = 300
READING_GAP_LIMIT_SECONDS = 6 * 3600


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, tables.NIGHT_READINGS)


def _alert_log(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, tables.ALERT_HISTORY)


def _patients(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, tables.PATIENTS)


def describe_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per vital sign."""
    return H.describe(_readings(spark, folder))


def approx_vital_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 1/5/50/95/99th percentiles of each vital sign (rank error below n/10,000)."""
    return H.approx_quantiles(_readings(spark, folder), QUANTILES)


def non_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null values per column of the patient table, in table order."""
    return H.non_null_counts(_patients(spark, folder))


def patient_metric_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient, metric and hour: count, min, mean and max, for dashboard trend lines."""
    return patient_metric_trends_of(_readings(spark, folder))


def patient_metric_trends_of(readings: DataFrame) -> DataFrame:
    hour = F.make_timestamp_ntz(
        F.year("date_time"), F.month("date_time"), F.dayofmonth("date_time"), F.hour("date_time"), F.lit(0), F.lit(0))
    rows = readings.select("patient_id", hour.alias("bucket_start"), *[H.usable(F.col(c)).alias(c) for c in METRIC_COLUMNS])
    # All metrics of an hour are one row until they are summed up.
    hourly = H.dealt_by(rows.filter(F.col("patient_id").isNotNull()), "patient_id", "bucket_start").groupBy("patient_id", "bucket_start").agg(*[
        F.struct(F.lit(c).alias("metric"), F.count(c).alias("n"), F.min(c).alias("min_value"), F.avg(c).alias("mean_value"),
                 F.max(c).alias("max_value")).alias(c)
        for c in METRIC_COLUMNS
    ])
    trends = hourly.select("patient_id", "bucket_start", F.inline(F.array(*METRIC_COLUMNS))).filter(F.col("n") > 0)
    return trends.select("patient_id", "metric", "bucket_start", "n", "min_value", "mean_value", "max_value")


def alert_summary_by_ward_day(spark: SparkSession, folder: str) -> DataFrame:
    """Stored alerts and distinct alerted patients per admitted ward, metric and day."""
    return H.alert_summary(_alert_log(spark, folder), _patients(spark, folder), ["admitted_ward", "alert_metric", "day"])


def approx_patients_by_ward_day(spark: SparkSession, folder: str) -> DataFrame:
    """Stored alerts and an approximate distinct patient count per admitted ward and day."""
    return H.alert_summary(_alert_log(spark, folder), _patients(spark, folder), ["admitted_ward", "day"],
                           approximate=True)


def weekly_ward_alert_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts and different alerted patients per ward over the week ending on each day, from stored daily summaries."""
    reach = DailyReach(new_work_dir(spark, "alert-reach"))
    reach.add(_alert_log(spark, folder), _patients(spark, folder))
    return reach.past_week(spark)


def threshold_change_replay(spark: SparkSession, folder: str) -> DataFrame:
    """How often doctors would be notified if the device feed took over the ward thresholds, per metric and day."""
    return compare_rules(_readings(spark, folder), device_rules(spark, folder), in_device_units(ward_rules(spark, folder)))


def research_export(spark: SparkSession, folder: str, secret: bytes | None = None) -> DataFrame:
    """Stored readings for outside research as headed CSV, read back from the files; no patient can be recognised.

    Subject ids are the same in every export made with the same ``secret``; without one, a new
    secret is drawn and forgotten, so that exports cannot be linked.
    """
    rows = anonymous_readings(_readings(spark, folder), _patients(spark, folder), secret or secrets.token_bytes(32))
    path = f"{new_work_dir(spark, 'research-export')}/readings"
    export_csv(rows, path)
    return spark.read.option("header", True).schema(rows.schema).csv(path)


def heavy_hitter_alert_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patients holding more than 1 % of the stored alerts."""
    return H.heavy_hitters(_alert_log(spark, folder), "patient_id", 0.01)


def clean_alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """The alert log with canonical labels, repeated entries collapsed and counted."""
    return H.clean_alert_log(_alert_log(spark, folder))


def patient_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Patient ids present in more than one row, with their row counts."""
    return H.repeated_ids(_patients(spark, folder))


def _patient_values(spark: SparkSession, folder: str, keep: list[str]) -> DataFrame:
    rows = _readings(spark, folder).filter(F.col("patient_id").isNotNull())
    return H.metric_values(rows, keep)


def patient_deviation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Readings three or more sample deviations from the patient's own mean for the metric."""
    values = _patient_values(spark, folder, ["patient_id", "date_time"])
    return H.deviation_scores(values, ["patient_id", "metric"]).select("patient_id", "metric", "date_time", "value", "z")


def patient_baseline_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient and metric, mean and deviation after trimming beyond three deviations until stable."""
    values = _patient_values(spark, folder, ["patient_id"])
    out = H.trimmed_baselines(values, ["patient_id", "metric"])
    return out.select("patient_id", "metric", F.col("n").cast("bigint").alias("n"), "mean", "stddev",
                      F.col("rounds").cast("int").alias("rounds"))


def pair_readings_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every historical reading with every device rule: the value it reads and the bounds."""
    pairs = A.pair_with_rules(_readings(spark, folder), device_rules(spark, folder), DEVICE, ["patient_id", "date_time"])
    return pairs.select("patient_id", "date_time", F.col("rule_id").cast("int").alias("rule_id"), "value",
                        "normal_low_val", "normal_high_val")


def _history_breaches(spark: SparkSession, folder: str, once: bool = False) -> DataFrame:
    """Historical reading-rule pairs with non-null value, with breach direction and distance.

    With ``once``, a row that was loaded twice counts once.
    """
    readings = _readings(spark, folder)
    readings = readings.dropDuplicates() if once else readings
    pairs = A.pair_with_rules(readings, device_rules(spark, folder), DEVICE, ["patient_id", "date_time"])
    pairs = pairs.filter(F.col("value").isNotNull())
    low = F.coalesce(F.col("value") < F.col("normal_low_val"), F.lit(False))
    high = F.coalesce(F.col("value") > F.col("normal_high_val"), F.lit(False))
    distance = F.when(low, F.col("normal_low_val") - F.col("value")).when(high, F.col("value") - F.col("normal_high_val"))
    return pairs.select("patient_id", "date_time", F.col("label").alias("metric"), "value",
                        low.alias("is_low"), high.alias("is_high"), distance.alias("distance"))


def breach_rate_by_metric_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Share of historical readings that breach each device rule, per metric and hour of day."""
    rows = _history_breaches(spark, folder)
    return (
        rows.groupBy("metric", F.hour("date_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"),
             F.count(F.when(F.col("is_low"), F.lit(1))).alias("low"),
             F.count(F.when(F.col("is_high"), F.lit(1))).alias("high"))
        .withColumn("rate", (F.col("low") + F.col("high")) / F.col("readings"))
    )


def breach_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient and metric, runs of breaching readings at most 120 s apart, with their peak distance."""
    rows = (
        _history_breaches(spark, folder, once=True)
        .filter(F.col("patient_id").isNotNull() & (F.col("is_low") | F.col("is_high")))
        .select("patient_id", "metric", "date_time", "value", "distance")
    )
    out = episodes(rows, ["patient_id", "metric"], "date_time", EPISODE_GAP_SECONDS, {"peak": F.max("distance")})
    return out.select("patient_id", "metric", "episode_start", "episode_end", "readings", "peak")


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of more than five minutes (and under six hours) between a patient's consecutive readings."""
    rows = _readings(spark, folder).filter(F.col("patient_id").isNotNull()).select("patient_id", "date_time").distinct()
    prev = with_previous(rows, ["patient_id"], "date_time")
    gap = epoch_seconds(F.col("date_time")) - epoch_seconds(F.col("_prev_ts"))
    return (
        prev.filter(F.col("_prev_ts").isNotNull() & (gap > READING_GAP_SECONDS) & (gap < READING_GAP_LIMIT_SECONDS))
        .select("patient_id", F.col("_prev_ts").alias("gap_start"), F.col("date_time").alias("gap_end"),
                gap.cast("bigint").alias("gap_seconds"))
    )


def preview_readings(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first five historical readings by time, patient (nulls last) and metrics (nulls last)."""
    order = [F.col("date_time").asc_nulls_last(), F.col("patient_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in METRIC_COLUMNS
    ]
    cols = ["patient_id", *METRIC_COLUMNS, "date_time"]
    return preview(_readings(spark, folder).select(*cols), order, n)


def filter_night_hours(spark: SparkSession, folder: str, start: int = 18, end: int = 20) -> DataFrame:
    """Historical readings whose wall-clock hour lies in [start, end), wrapping past midnight."""
    return filter_hours(_readings(spark, folder), "date_time", start, end).select("patient_id", "date_time", "heart_rate")


def reading_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Every patient at every 30-second tick of the evening window over the history nights."""
    return schedule(_patients(spark, folder), SCHEDULE_START, SCHEDULE_DAYS, SCHEDULE_STEP_SECONDS, *SCHEDULE_HOURS)


def missed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Expected evening slots of known patients with no reading at exactly that time."""
    return missed_slots(_patients(spark, folder), _readings(spark, folder), SCHEDULE_START, SCHEDULE_DAYS,
                        SCHEDULE_STEP_SECONDS, *SCHEDULE_HOURS)


def normalize_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings rounded to two decimals (half to even), whole-number metrics cut, SpO2 capped at 100."""
    rows = normalize(_readings(spark, folder))
    return rows.select("patient_id", "date_time", "heart_rate", "systolic_bp", "diastolic_bp", "temperature",
                       "respiration_rate", "spo2")


def union_alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored alerts and new device alert records as one bag, by column name."""
    from vitalstream.plans.device import device_alerts

    new = device_alerts(spark, folder).select(
        "patient_id", "alert_metric", "value", "threshold_range", detected_at_wall().alias("alert_timestamp"),
        *DEVICE_KEY,
    )
    return union_history(_alert_log(spark, folder), new).select(
        "patient_id", "alert_metric", "value", "threshold_range", "alert_timestamp", *DEVICE_KEY
    )
