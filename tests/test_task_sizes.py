"""More rows are spread over more tasks where they are grouped by patient, so that no task's groups grow with the table."""

import pytest
from pyspark.sql import functions as F

from vitalstream.functions.profiles import METRIC_COLUMNS
from vitalstream.operators import history
from vitalstream.plans.history import patient_metric_trends_of
from vitalstream.sinks.warehouse import LiveWarehouse


@pytest.fixture
def readings(spark, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 10)
    time = F.expr("make_timestamp_ntz(2024, 3, 1, cast(id % 20 as int), 30, 0)").alias("date_time")
    return spark.range(200).select((F.col("id") % 100).alias("patient_id"), *[F.col("id").cast("double").alias(c) for c in METRIC_COLUMNS], time)


def test_trends(readings):
    trends = patient_metric_trends_of(readings)
    assert trends.rdd.getNumPartitions() == 21
    assert trends.count() == 600 and {(r.n, r.max_value - r.min_value) for r in trends.collect()} == {(2, 100.0)}


def test_trimmed_baselines(readings):
    values = readings.select("patient_id", F.col("spo2").alias("value"))
    baselines = history.trimmed_baselines(values, ["patient_id"])
    assert baselines.rdd.getNumPartitions() == 21
    assert sorted((r.patient_id, r.n, r.mean) for r in baselines.collect()) == [(i, 2, i + 50.0) for i in range(100)]


def test_alerts_by_patient(spark, readings):
    alerts = readings.select("patient_id", F.lit(" spo2").alias("alert_metric"), F.col("date_time").alias("alert_timestamp"))
    patients = spark.range(50).select(F.col("id").alias("patient_id"), (F.col("id") % 2).cast("int").alias("admitted_ward"))
    patients = patients.union(patients.withColumn("admitted_ward", F.lit(1)))
    counted = history.alerts_by_patient(alerts, patients, ["alert_metric", "day"])
    assert counted.rdd.getNumPartitions() == 21
    assert {(r.patient_id, r.alerts, r.admitted_ward) for r in counted.collect()} == {(i, 2, i % 2 if i < 50 else None) for i in range(100)}
    summary = history.alert_summary(alerts, patients, ["admitted_ward", "day"])
    assert {(r.admitted_ward, r.alerts, r.patients) for r in summary.collect()} == {(0, 50, 25), (1, 50, 25), (None, 100, 50)}
    repeated = history.repeated_ids(patients)
    assert repeated.rdd.getNumPartitions() == 11 and {r.copies for r in repeated.collect()} == {2}


def test_dashboard(spark, readings, tmp_path):
    warehouse = LiveWarehouse(str(tmp_path))
    warehouse.load("patient_vitals", readings, "readings")
    alerts = readings.select("patient_id", F.lit(" spo2").alias("alert_metric"), F.lit(1.0).alias("value"), F.lit("").alias("threshold_range"),
                             F.col("date_time").alias("alert_timestamp"))
    warehouse.load("alerts", alerts, "alerts")
    rules = spark.createDataFrame([("spo2", "SpO2")], "column string, label string")
    dashboard = warehouse.dashboard(spark, rules)
    assert dashboard.rdd.getNumPartitions() == 41
    assert dashboard.count() == 600 and dashboard.where("metric = 'SpO2' and readings = 2 and alerts = 2").count() == 100
