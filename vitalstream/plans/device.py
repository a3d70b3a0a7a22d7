"""Named queries over the device feed: decoding, flags, alert records, enrichment,
notification texts, retries, lateness and feed quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstream import tables
from vitalstream.functions.profiles import DEVICE
from vitalstream.functions.text import metric_notification, range_label
from vitalstream.functions.times import format_wall
from vitalstream.operators import alerts as A
from vitalstream.operators import messages as M
from vitalstream.operators.enrich import enrich_first_match
from vitalstream.operators.rules import rule_rejects, valid_rules
from vitalstream.plans.common import (
    DEVICE_KEY, classified, decoded, detected_at, device_rules, messages, table,
)


def decode_device_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings under warehouse names, one per message; undecodable ones all null."""
    return decoded(spark, folder)


def device_message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages to quarantine: corrupt payload, no patient id, or a mistyped field."""
    rows = classified(spark, folder, keep=(*DEVICE_KEY, "value"))
    return rows.filter(F.col("reason").isNotNull()).select(*DEVICE_KEY, "reason", "value")


def flag_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded reading with six 0/1 breach flags."""
    return A.flag_breaches(decoded(spark, folder), device_rules(spark, folder), DEVICE)


def breaching_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with at least one flag set, once each, with the number of flags."""
    flagged = flag_breaches(spark, folder)
    return (
        flagged.withColumn("breaches", A.breach_count(DEVICE))
        .filter(F.col("breaches") >= 1)
        .select(*DEVICE_KEY, "patient_id", "breaches")
    )


def device_alerts(spark: SparkSession, folder: str, with_bounds: bool = False) -> DataFrame:
    """Alert records with the rule id (and, optionally, the rule bounds)."""
    keep = [*DEVICE_KEY, "patient_id"]
    rows = A.alert_records(decoded(spark, folder), device_rules(spark, folder), DEVICE, keep, detected_at(),
                           with_bounds=with_bounds)
    return rows


def metric_alert_records(spark: SparkSession, folder: str) -> DataFrame:
    """One alert record per message and breached device rule."""
    return device_alerts(spark, folder).drop("rule_id")


def enrich_alerts_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Alert records with the name and address of one matching patient row."""
    alerts = metric_alert_records(spark, folder)
    out = enrich_first_match(alerts, table(spark, folder, tables.PATIENTS))
    return out.select(*DEVICE_KEY, "alert_metric", "patient_id", "patient_name", "address")


def notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched alerts with their notification text and rule id."""
    alerts = device_alerts(spark, folder, with_bounds=True)
    out = enrich_first_match(alerts, table(spark, folder, tables.PATIENTS))
    return out.withColumn(
        "message",
        metric_notification(F.col("patient_name"), F.col("address"), F.col("alert_metric"), F.col("value"),
                            F.col("normal_low_val"), F.col("normal_high_val")),
    )


def device_notification_text(spark: SparkSession, folder: str) -> DataFrame:
    """The notification text of each device alert record."""
    return notifications(spark, folder).select(*DEVICE_KEY, "alert_metric", "message")


def range_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule's normal range as the alert log prints it."""
    rules = table(spark, folder, tables.THRESHOLDS)
    return rules.select("rule_id", range_label(F.col("normal_low_val"), F.col("normal_high_val")).alias("threshold_range"))


def load_threshold_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Valid threshold rules with their ordinal within the rule set."""
    rules = valid_rules(table(spark, folder, tables.THRESHOLDS))
    return rules.select("rule_id", "rule_set", "metric", "label", "normal_low_val", "normal_high_val",
                        F.col("ordinal").cast("int").alias("ordinal"))


def threshold_rule_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold rules that cannot be applied, each with the reason."""
    return rule_rejects(table(spark, folder, tables.THRESHOLDS))


def device_time_to_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Device wall-clock text, its UTC instant, and the instant printed back at UTC-05:00."""
    rows = decoded(spark, folder, with_text=True)
    return rows.select(*DEVICE_KEY, "device_text", "date_time", format_wall(F.col("date_time")).alias("device_text_out"))


def patient_latest_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's most recent decoded reading."""
    columns = ["patient_id", "date_time", "msg_partition", "msg_offset", "heart_rate", "systolic_bp",
               "diastolic_bp", "temperature", "respiration_rate", "spo2"]
    return M.latest_per_patient(decoded(spark, folder), columns).select(*columns)


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that reached the broker over a minute after the device time, or claim a future time."""
    rows = decoded(spark, folder, keep=(*DEVICE_KEY, "broker_ts"))
    return M.late_messages(rows).select(*DEVICE_KEY, "patient_id", "date_time", "broker_ts", "lag_seconds")


def dedupe_device_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One message per distinct payload, the earliest on the broker, with its copy count."""
    return M.first_copies(messages(spark, folder))


def device_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC broker day: messages, rejects, retries and late arrivals."""
    rows = classified(spark, folder, keep=(*DEVICE_KEY, "broker_ts"))
    kept = M.first_copies(messages(spark, folder))
    return M.feed_quality(rows, kept)


def top_alerting_patients(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` patients with the most alert records, with the least non-null name of each."""
    counts = (
        metric_alert_records(spark, folder)
        .filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )
    top = counts.orderBy(F.col("alerts").desc(), F.col("patient_id").asc()).limit(n)
    # Least non-null name per patient id: a grouped aggregate of the dimension, joined to the top n once.
    names = table(spark, folder, tables.PATIENTS).groupBy("patient_id").agg(F.min("patient_name").alias("patient_name"))
    ranked = F.row_number().over(Window.orderBy(F.col("alerts").desc(), F.col("patient_id").asc()))
    return (
        F.broadcast(top).join(names, "patient_id", "left")
        .select(ranked.cast("int").alias("rank"), "patient_id", "alerts", "patient_name")
    )


__all__ = [
    "decode_device_messages", "device_message_rejects", "flag_breaches", "breaching_readings",
    "metric_alert_records", "enrich_alerts_first_match", "device_notification_text", "range_labels",
    "load_threshold_rules", "threshold_rule_rejects", "device_time_to_utc", "patient_latest_vitals", "late_message_report",
    "dedupe_device_messages", "device_feed_quality", "top_alerting_patients",
]
