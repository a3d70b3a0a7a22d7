"""Readers for the tables a deployment keeps, one Parquet dataset per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

THRESHOLDS = "thresholds"
DEVICE_MESSAGES = "device_messages"
WARD_CSV_LINES = "ward_csv_lines"
NIGHT_READINGS = "night_readings"
PATIENTS = "patients"
ADDRESS_LINES = "address_lines"
ALERT_HISTORY = "alert_history"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))
