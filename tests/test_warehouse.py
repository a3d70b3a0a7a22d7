"""Warehouse tables: created only if missing, loads append by position, a malformed row
fails the load, and the alert time defaults to the load time."""

import os
import tempfile
import uuid

import pytest

from tests.test_streams import RULES, RULE_SCHEMA, build_topic
from vitalstream.functions.profiles import DEVICE
from vitalstream.operators.rules import feed_rules
from vitalstream.sinks.warehouse import LiveWarehouse, Warehouse, WarehouseInserter, export_csv
from vitalstream.sources.topic import RECORD_SCHEMA

HEADER = "patient_id,heart_rate,systolic_bp,diastolic_bp,temperature,respiration_rate,spo2,date_time\n"


def _warehouse(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, f"wh_{uuid.uuid4().hex[:8]}", f"{root}/wh")
    wh.ensure_tables()
    wh.ensure_tables()
    return wh, root


def _csv(root, name, body):
    path = os.path.join(root, name)
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write(HEADER + body)
    return path


def test_loads_append_and_twice_doubles(spark):
    wh, root = _warehouse(spark)
    path = _csv(root, "ok", "1,72,115,75,97.1,17,97.5,2024-02-19T18:00:00.000000\n,,,,,,,2024-02-19T18:00:30.000000\n")
    wh.bulk_load_csv(path, "patient_vitals")
    wh.bulk_load_csv(path, "patient_vitals")
    rows = wh.table("patient_vitals").collect()
    assert len(rows) == 4 and sum(r.patient_id is None for r in rows) == 2


@pytest.mark.parametrize("bad", ["1,abc,115,75,97.1,17,97.5,2024-02-19T18:00:00.000000\n",
                                 "1,72,115\n",
                                 "1,72,115,75,97.1,17,97.5,2024-02-19T18:00:00.000000,extra\n"])
def test_malformed_row_fails_the_load(spark, bad):
    wh, root = _warehouse(spark)
    path = _csv(root, "bad", "2,70,110,70,97.0,16,98.0,2024-02-19T18:00:00.000000\n" + bad)
    with pytest.raises(Exception):
        wh.bulk_load_csv(path, "patient_vitals")
    assert wh.table("patient_vitals").count() == 0


def test_alert_time_defaults_to_load_time(spark):
    wh, _ = _warehouse(spark)
    spark.sql(f"INSERT INTO {wh.name('alerts')} (patient_id, alert_metric, value, threshold_range) "
              "VALUES (1, 'Heart Rate', 120.0, '(50-100)')")
    row = wh.table("alerts").first()
    assert row.alert_timestamp is not None


def test_export_round_trip_through_bulk_load(spark, small):
    wh, root = _warehouse(spark)
    patients = spark.read.parquet(f"{small}/patients.parquet")
    export_csv(patients, f"{root}/patients")
    wh.bulk_load_csv(f"{root}/patients", "patients")
    assert sorted(map(repr, wh.table("patients").collect())) == sorted(map(repr, patients.collect()))


def test_loads_and_replayed_batches_count_once(spark):
    rules = feed_rules(spark.createDataFrame(RULES, RULE_SCHEMA), DEVICE)
    messages = spark.read.schema(RECORD_SCHEMA).parquet(build_topic(spark))
    history = spark.sql("SELECT 1L AS patient_id, 72 AS heart_rate, NULL AS systolic_bp, 70 AS diastolic_bp, double('NaN') AS temperature, "
                        "16 AS respiration_rate, 97.5D AS spo2, TIMESTAMP_NTZ'2024-02-19 18:00:00' AS date_time")
    logged = spark.sql("SELECT 1L AS patient_id, ' heart RATE ' AS alert_metric, double(NULL) AS value, '(50-100)' AS threshold_range, TIMESTAMP_NTZ'2024-02-19 23:59:59' AS alert_timestamp "
                       "UNION ALL SELECT 1, ' Pulse', 2, '', TIMESTAMP_NTZ'2024-02-20 00:00:00'")

    def dashboard(cuts, times):
        warehouse = LiveWarehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        inserter = WarehouseInserter(rules, warehouse)
        for _ in range(times):
            warehouse.load("patient_vitals", history, "first load")
            warehouse.load("alerts", logged, "first load")
            for i in range(cuts):
                inserter(messages.where(f"msg_offset % {cuts} = {i}"), i)
        return {tuple(r)[:3]: (r.readings, r.mean_value and round(r.mean_value, 9), r.alerts) for r in warehouse.dashboard(spark, rules).collect()}

    once = dashboard(1, 1)
    assert dashboard(3, 2) == once
    days = {(metric, str(day)): row for (patient, metric, day), row in once.items() if patient == 1 and day.month == 2}
    assert days == {("Heart Rate", "2024-02-19"): (1, 72.0, 1), ("Diastolic BP", "2024-02-19"): (1, 70.0, 0), ("Respiration Rate", "2024-02-19"): (1, 16.0, 0),
                    ("SpO2", "2024-02-19"): (1, 97.5, 0), ("Pulse", "2024-02-20"): (0, None, 1)}
