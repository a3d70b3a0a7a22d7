"""Named warehouse queries: table creation, bulk loads and the dashboard rebuild."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vitalstream import tables
from vitalstream.operators.history import alert_summary, repeated_ids
from vitalstream.plans.common import table
from vitalstream.plans.history import patient_metric_trends_of
from vitalstream.session import new_work_dir
from vitalstream.sinks.warehouse import Warehouse, export_csv

VITALS_COLUMNS = ["patient_id", "heart_rate", "systolic_bp", "diastolic_bp", "temperature", "respiration_rate", "spo2",
                  "date_time"]


def _new_warehouse(spark: SparkSession, label: str) -> tuple[Warehouse, str]:
    root = new_work_dir(spark, label)
    wh = Warehouse(spark, f"vitalstream_{uuid.uuid4().hex[:12]}", f"{root}/warehouse")
    wh.ensure_tables()
    return wh, root


def _stage_csv(spark: SparkSession, folder: str, name: str, root: str, columns: list[str] | None = None) -> str:
    """Writes a source table as the headed CSV dataset a bulk load reads."""
    df = table(spark, folder, name)
    path = f"{root}/incoming/{name}"
    export_csv(df.select(*(columns or df.columns)), path)
    return path


def bulk_load_night_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Historical readings as headed CSV, bulk-loaded by position into an empty ``patient_vitals``."""
    wh, root = _new_warehouse(spark, "bulk-load")
    wh.bulk_load_csv(_stage_csv(spark, folder, tables.NIGHT_READINGS, root, VITALS_COLUMNS), "patient_vitals")
    return wh.table("patient_vitals")


def load_warehouse(spark: SparkSession, folder: str) -> tuple[Warehouse, str]:
    """Creates the tables if missing and loads readings, patients and the alert log.

    Patient ids present more than once are written to a report beside the
    warehouse before the load (they are loaded as they are).
    """
    wh, root = _new_warehouse(spark, "warehouse-load")
    patients = table(spark, folder, tables.PATIENTS)
    repeated_ids(patients).write.parquet(f"{root}/reports/duplicate_patient_ids")
    wh.bulk_load_csv(_stage_csv(spark, folder, tables.NIGHT_READINGS, root, VITALS_COLUMNS), "patient_vitals")
    wh.bulk_load_csv(_stage_csv(spark, folder, tables.PATIENTS, root), "patients")
    wh.bulk_load_csv(_stage_csv(spark, folder, tables.ALERT_HISTORY, root), "alerts")
    return wh, root


def warehouse_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse built from the history; returns ``patient_vitals`` after the load."""
    wh, _ = load_warehouse(spark, folder)
    return wh.table("patient_vitals")


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds the dashboard tables from the warehouse after a load.

    Writes ``patient_trends`` (per patient, metric and hour) and
    ``alert_summary`` (per ward, metric and day) and returns the summary.
    """
    wh, root = load_warehouse(spark, folder)
    patient_metric_trends_of(wh.table("patient_vitals")).write.parquet(f"{root}/dashboard/patient_trends")
    summary = alert_summary(wh.table("alerts"), wh.table("patients"), ["admitted_ward", "alert_metric", "day"])
    summary.write.parquet(f"{root}/dashboard/alert_summary")
    return spark.read.parquet(f"{root}/dashboard/alert_summary")
