"""Named queries over the ward feed: CSV parsing, rejects, direction classification,
directional alerts with patient details, and JSON encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream import tables
from vitalstream.functions.encode import encode_ward_reading
from vitalstream.functions.profiles import WARD
from vitalstream.functions.wardcsv import WARD_COLUMNS, parse_ward_lines, ward_line_rejects
from vitalstream.operators import alerts as A
from vitalstream.operators.agreement import agreement_by_metric, difference, latest_before
from vitalstream.operators.enrich import PATIENT_DETAILS, enrich_left
from vitalstream.plans.common import DEVICE_KEY, WARD_KEY, decoded, ingested_at, table, ward_readings, ward_rules

AGREEMENT_SECONDS = 3600


def read_ward_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings parsed from the ward CSV lines, bound by position."""
    return ward_readings(spark, folder)


def ward_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Ward CSV lines that cannot become a reading, with their raw text."""
    return ward_line_rejects(table(spark, folder, tables.WARD_CSV_LINES))


def ward_pairs(spark: SparkSession, folder: str, keep: tuple[str, ...] = WARD_KEY) -> DataFrame:
    return A.pair_with_rules(ward_readings(spark, folder), ward_rules(spark, folder), WARD, list(keep))


def classify_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Each ward reading with each ward rule, labelled Low, High or No Alert."""
    return A.classify_direction(ward_pairs(spark, folder)).select(
        *WARD_KEY, F.col("rule_id").cast("int").alias("rule_id"), "alert_message"
    )


def directional_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The breaching reading-rule pairs, each with its whole reading."""
    pairs = ward_pairs(spark, folder, keep=(*WARD_KEY, *WARD_COLUMNS))
    return A.directional_alerts(pairs).select(*WARD_KEY, "rule_id", *WARD_COLUMNS, "alert_message")


def enrich_alerts_left(spark: SparkSession, folder: str) -> DataFrame:
    """Directional ward alerts left-joined to the patient table."""
    alerts = directional_alerts(spark, folder).select(*WARD_KEY, "rule_id", "patient_id", "alert_message")
    out = enrich_left(alerts, table(spark, folder, tables.PATIENTS))
    return out.select(*WARD_KEY, "rule_id", "patient_id", "alert_message", *PATIENT_DETAILS)


def encode_vitals_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each stamped ward reading as the JSON value the vitals topic carries."""
    readings = ward_readings(spark, folder).withColumn("ingested_at", ingested_at())
    return readings.select(*WARD_KEY, encode_ward_reading().alias("value"))


def device_ward_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Each ward reading against the patient's latest device reading of the hour before its file arrived."""
    lines = table(spark, folder, tables.WARD_CSV_LINES)
    ward = parse_ward_lines(lines, keep=(*WARD_KEY, "file_mtime")).withColumn("temperature", F.col("temperature") * 1.8 + 32)
    latest = latest_before(ward, decoded(spark, folder), "patient_id", "file_mtime", "date_time", DEVICE_KEY, AGREEMENT_SECONDS)
    return ward.join(latest, ["patient_id", "file_mtime"]).select(
        *WARD_KEY, "patient_id", *(F.col("found")[c].alias(c) for c in DEVICE_KEY),
        *(difference(F.col("found")[c], F.col(c)).alias(f"{c}_diff") for c in WARD_COLUMNS[1:]))


def device_ward_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Per metric, how far bedside devices read from ward measurements: pairs, mean difference and deviation."""
    return agreement_by_metric(device_ward_agreement(spark, folder))
