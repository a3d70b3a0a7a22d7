"""Alert semantics on hand-written readings: bounds, nulls, NaN, duplicates, unknown
patients, JSON decoding corners, texts, and the shape of the alert plan."""

import json
import math

import pytest
from pyspark.sql import functions as F

from vitalstream.functions.decode import classify_messages, decode_messages
from vitalstream.functions.profiles import DEVICE, WARD
from vitalstream.functions.text import metric_notification, range_label, ward_notification
from vitalstream.functions.times import format_wall, parse_device_time
from vitalstream.operators import alerts as A
from vitalstream.operators.enrich import enrich_first_match, enrich_left
from vitalstream.operators.rules import feed_rules, rule_rejects, valid_rules

RULES = [
    (1, "ward", "heartBeat", "Heart Rate", 60.0, 100.0, "bpm"),
    (2, "ward", "systolicBP", "Systolic BP", 90.0, 120.0, "mmHg"),
    (3, "ward", "diastolicBP", "Diastolic BP", 60.0, 80.0, "mmHg"),
    (4, "ward", "temperature", "Temperature", 36.5, 37.3, "C"),
    (5, "ward", "respirationRate", "Respiration Rate", 12.0, 20.0, "breaths/min"),
    (6, "ward", "spO2", "spO2", 95.0, 100.0, "%"),
    (7, "device", "Heart Rate", "Heart Rate", 50.0, 100.0, "bpm"),
    (8, "device", "Systolic BP", "Systolic BP", 50.0, 140.0, "mmHg"),
    (9, "device", "Diastolic BP", "Diastolic BP", 50.0, 90.0, "mmHg"),
    (10, "device", "Temperature", "Temperature", 94.0, 100.0, "F"),
    (11, "device", "Respiration Rate", "Respiration Rate", 8.0, 20.0, "breaths/min"),
    (12, "device", "SpO2", "SpO2", 94.5, 101.0, "%"),
    (13, "ward", "etCO2", "End-tidal CO2", 35.0, 45.0, "mmHg"),
    (14, "device", "Heart Rate", "Heart Rate", 120.0, 80.0, "bpm"),
]
RULE_SCHEMA = ("rule_id int, rule_set string, metric string, label string, normal_low_val double, "
               "normal_high_val double, unit string")
WARD_SCHEMA = ("id long, patient_id long, heart_rate double, systolic_bp double, diastolic_bp double, "
               "temperature double, respiration_rate double, spo2 double")


@pytest.fixture(scope="module")
def thresholds(spark):
    return spark.createDataFrame(RULES, RULE_SCHEMA)


def test_rule_validation(thresholds):
    assert sorted(r.rule_id for r in valid_rules(thresholds).collect()) == list(range(1, 13))
    reasons = {r.rule_id: r.reason for r in rule_rejects(thresholds).collect()}
    assert reasons == {13: "unknown_metric", 14: "low_above_high"}


def _ward(spark, rows):
    return spark.createDataFrame(rows, WARD_SCHEMA)


def _alerts(spark, thresholds, rows):
    pairs = A.pair_with_rules(_ward(spark, rows), feed_rules(thresholds, WARD), WARD, ["id"])
    return sorted((r.id, r.alert_message) for r in A.directional_alerts(pairs).collect())


def test_bounds_are_normal(spark, thresholds):
    low = (1, 1, 60.0, 90.0, 60.0, 36.5, 12.0, 95.0)
    high = (2, 1, 100.0, 120.0, 80.0, 37.3, 20.0, 100.0)
    assert _alerts(spark, thresholds, [low, high]) == []


def test_one_step_outside_every_bound(spark, thresholds):
    below = (1, 1, 59.99, 89.99, 59.99, 36.49, 11.99, 94.99)
    above = (2, 1, 100.01, 120.01, 80.01, 37.31, 20.01, 100.01)
    got = _alerts(spark, thresholds, [below, above])
    assert [m for i, m in got if i == 1] == sorted(f"Low {l} than Normal" for l in
                                                   ["Heart Rate", "Systolic BP", "Diastolic BP", "Temperature",
                                                    "Respiration Rate", "spO2"])
    assert len([m for i, m in got if i == 2]) == 6 and all(m.startswith("High ") for i, m in got if i == 2)


def test_nulls_nan_and_duplicates(spark, thresholds):
    nulls = (1, 1, None, None, None, None, None, None)
    one = (2, 1, None, 105.0, 70.0, 37.0, 17.0, 90.0)
    nan = (3, 1, 80.0, 105.0, 70.0, float("nan"), 17.0, 98.0)
    dup = (4, 1, 80.0, 105.0, 70.0, 37.0, 17.0, 90.0)
    got = _alerts(spark, thresholds, [nulls, one, nan, dup, dup])
    assert got == [(2, "Low spO2 than Normal"), (3, "High Temperature than Normal"),
                   (4, "Low spO2 than Normal"), (4, "Low spO2 than Normal")]


def test_flags_and_records_agree(spark, thresholds):
    rows = [(i, i % 3, 40.0 + i * 7, 100.0, 70.0, 97.0, 30.0 - i, 99.0 if i % 2 else None) for i in range(12)]
    readings = _ward(spark, rows).withColumn("heart_rate", F.col("heart_rate").cast("int"))
    rules = feed_rules(thresholds, DEVICE)
    flagged = A.flag_breaches(readings, rules, DEVICE)
    flags = flagged.select(A.breach_count(DEVICE).alias("b")).agg(F.sum("b")).collect()[0][0]
    records = A.alert_records(readings, rules, DEVICE, ["id"]).count()
    assert flags == records
    assert all(r[c] in (0, 1) for r in flagged.collect() for c in A.flag_columns(DEVICE))


def test_widening_a_band_never_adds_alerts(spark, thresholds):
    rows = [(i, 1, 50.0 + 5 * i, 80.0 + 4 * i, 55.0 + 2 * i, 36.0 + 0.1 * i, 10.0 + i, 93.0 + i) for i in range(10)]
    narrow = len(_alerts(spark, thresholds, rows))
    wide_rules = thresholds.withColumn("normal_low_val", F.col("normal_low_val") - 5).withColumn(
        "normal_high_val", F.col("normal_high_val") + 5)
    wide = A.directional_alerts(A.pair_with_rules(_ward(spark, rows), feed_rules(wide_rules, WARD), WARD, ["id"])).count()
    assert wide <= narrow


def test_enrichment_semantics(spark):
    alerts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "patient_id long, alert string")
    # Invented patient rows for the test: id 1 appears twice, id 3 is unknown.
    patients = spark.createDataFrame(
        [(1, "Ann", "(617) 555-0100", 40, 2, "1 A St, 02100"), (1, "Ann B", "(617) 555-0101", 41, 3, "2 B St, 02101"),
         (2, None, None, None, None, None)],
        "patient_id long, patient_name string, phone_number string, age int, admitted_ward int, address string")
    left = enrich_left(alerts, patients)
    assert left.count() == 4 and left.filter("patient_id = 3 and patient_name is null").count() == 1
    first = enrich_first_match(alerts, patients).collect()
    assert len(first) == 3
    by_id = {r.patient_id: (r.patient_name, r.address) for r in first}
    assert by_id[1] in {("Ann", "1 A St, 02100"), ("Ann B", "2 B St, 02101")}
    assert by_id[3] == (None, None)


def _messages(spark, payloads):
    rows = [(0, i, None if p is None else bytearray(p.encode("utf-8"))) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset long, value binary")


def test_decoding_corners(spark):
    good = {"Patient ID": 1, "Heart Rate": 72, "Systolic BP": 115, "Diastolic BP": 75, "Temperature": 97.12,
            "Respiration Rate": 17, "SpO2": 97.5, "Datetime": "2024-03-04 18:00:00"}
    payloads = [
        json.dumps(good),
        "{bad",
        None,
        "",
        "{}",
        json.dumps({**good, "Heart Rate": 120.5}),
        json.dumps({**good, "Systolic BP": "120"}),
        json.dumps({**good, "Heart Rate": None}),
        json.dumps({k if k != "Patient ID" else "patient id": v for k, v in good.items()}),
        json.dumps({**good, "Datetime": "2024-03-04T18:00:00-05:00", "Firmware": "x" * 5000}),
        json.dumps(good).replace("97.12", "NaN"),
        json.dumps({**good, "Datetime": 12345}),
    ]
    rows = {r.msg_offset: r for r in classify_messages(_messages(spark, payloads)).collect()}
    assert rows[0].reason is None and rows[0].heart_rate == 72
    assert rows[0].date_time.isoformat().startswith("2024-03-04")
    assert [rows[i].reason for i in (1, 2, 3)] == ["corrupt"] * 3
    assert rows[1].patient_id is None and rows[1].heart_rate is None
    assert rows[4].reason == "no_id"
    assert rows[5].reason == "type" and rows[5].heart_rate is None and rows[5].systolic_bp == 115
    assert rows[6].reason == "type" and rows[6].systolic_bp is None
    assert rows[7].reason is None and rows[7].heart_rate is None
    assert rows[8].reason == "no_id"
    assert rows[9].reason is None and rows[9].date_time == rows[0].date_time
    assert rows[10].reason is None and math.isnan(rows[10].temperature)
    assert rows[11].reason == "type" and rows[11].date_time is None
    plain = decode_messages(_messages(spark, payloads)).count()
    assert plain == len(payloads)


def test_device_time_is_fixed_offset(spark):
    df = spark.createDataFrame([("2024-03-10 12:00:00",), ("2024-03-04 23:30:00",), ("2024-03-04 1:2:3",)], "t string")
    out = df.select(parse_device_time(F.col("t")).alias("ts")).select("ts", format_wall(F.col("ts")).alias("back"))
    rows = out.collect()
    assert [r.back for r in rows[:2]] == ["2024-03-10 12:00:00", "2024-03-04 23:30:00"]
    assert rows[2].ts is None
    utc = df.select(F.date_format(parse_device_time(F.col("t")), "yyyy-MM-dd HH:mm:ss").alias("u")).first().u
    assert utc == "2024-03-10 17:00:00"


def test_texts(spark):
    df = spark.createDataFrame([(94.5, 101.0, 101.0, "Heart Rate", None, "1 A St, 02100")],
                               "lo double, hi double, v double, label string, name string, address string")
    row = df.select(range_label(F.col("lo"), F.col("hi")).alias("r"),
                    metric_notification(F.col("name"), F.col("address"), F.col("label"), F.col("v"), F.lit(50.0),
                                        F.lit(100.0)).alias("m")).first()
    assert row.r == "(94.5-101)"
    assert row.m == ("Alert:\nPatient: ,\nAddress: 1 A St, 02100,\nHeart Rate is abnormal.\nCurrent value: 101.00\n"
                     "Must be in: (50, 100)")
    w = df.select(ward_notification(F.lit("Low spO2 than Normal"), F.lit("Ann"), F.lit(3), F.lit(None),
                                    F.lit(105.5), F.lit(70.0), F.lit(80.25)).alias("t")).first().t
    assert w == ("Alert Details -\nAlert Message:Low spO2 than Normal\nPatient Name:Ann\nAdmitted Ward:3\nAge:\n"
                 "BP:105.5/70.0\nHeart Beat:80.25")


def test_alert_path_has_no_shuffle_and_no_python(spark, thresholds):
    rows = [(i, 1, 80.0, 105.0, 70.0, 37.0, 17.0, 98.0) for i in range(5)]
    readings = _ward(spark, rows).withColumn("heart_rate", F.col("heart_rate").cast("int"))
    for df in (A.alert_records(readings, feed_rules(thresholds, DEVICE), DEVICE, ["id"]),
               A.flag_breaches(readings, feed_rules(thresholds, DEVICE), DEVICE)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_device_text_survives_a_daylight_saving_session(spark):
    """Printing at the fixed device offset ignores the session zone, even inside its DST gap."""
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2024-03-10 02:08:11",), ("2024-03-10 02:59:59",)], "t string")
        back = [r.b for r in df.select(format_wall(parse_device_time(F.col("t"))).alias("b")).collect()]
        assert back == ["2024-03-10 02:08:11", "2024-03-10 02:59:59"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("text, reason", [
    ('{"Patient ID": 1}', None), ('{"Patient ID": 1} \n', None), ('{"Patient ID": 1, "Firmware": "}x"}', None),
    ('{"Patient ID": 1, "Temperature": NaN}', None), ('{"Patient ID": 1} x', "corrupt"), ('{"Patient ID": 1}{"Patient ID": 2}', "corrupt"),
    ('{"Patient ID": 1},{"Patient ID": 2}', "corrupt"),
])
def test_text_after_a_json_object_is_corrupt(spark, text, reason):
    messages = spark.createDataFrame([(0, 0, text.encode())], "msg_partition int, msg_offset long, value binary")
    assert classify_messages(messages).first().reason == reason
    assert decode_messages(messages).first().patient_id == (None if reason else 1)
