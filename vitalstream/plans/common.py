"""Shared inputs of the named queries: table readers and fixed parameters.

Each named query takes ``(spark, folder)``, where ``folder`` holds one Parquet
dataset per table, and returns a DataFrame.  Times that a live job takes from
the clock (detection time, ingest time) are fixed here so that a query gives
the same rows on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalstream import tables
from vitalstream.functions.decode import classify_messages, decode_messages
from vitalstream.functions.profiles import DEVICE, WARD, Profile
from vitalstream.functions.times import instant_literal, wall_literal
from vitalstream.functions.wardcsv import parse_ward_lines
from vitalstream.operators.rules import feed_rules

# Detection time of the alert checks and ingest time of the ward files (UTC).
DETECTION_TIME = "2024-03-11 00:00:00"
INGEST_TIME = "2024-03-11 00:00:00"

DEVICE_KEY = ("msg_partition", "msg_offset")
WARD_KEY = ("file_name", "line_no")


def detected_at():
    return instant_literal(DETECTION_TIME)


def detected_at_wall():
    return wall_literal(DETECTION_TIME)


def ingested_at():
    return instant_literal(INGEST_TIME)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.read_table(spark, folder, name)


def rules_of(spark: SparkSession, folder: str, profile: Profile) -> DataFrame:
    return feed_rules(table(spark, folder, tables.THRESHOLDS), profile)


def device_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rules_of(spark, folder, DEVICE)


def ward_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rules_of(spark, folder, WARD)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, tables.DEVICE_MESSAGES)


def decoded(spark: SparkSession, folder: str, keep: tuple[str, ...] = DEVICE_KEY, with_text: bool = False) -> DataFrame:
    return decode_messages(messages(spark, folder), keep=keep, with_text=with_text)


def classified(spark: SparkSession, folder: str, keep: tuple[str, ...] = DEVICE_KEY) -> DataFrame:
    return classify_messages(messages(spark, folder), keep=keep)


def ward_readings(spark: SparkSession, folder: str) -> DataFrame:
    return parse_ward_lines(table(spark, folder, tables.WARD_CSV_LINES))
