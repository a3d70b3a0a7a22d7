"""The research export against its rules, patient by patient; all patients are made up for the test."""

import datetime as dt
import hashlib
import hmac
from collections import Counter

from vitalstream.operators.research import anonymous_readings, keyed_digest
from vitalstream.plans.history import research_export

READINGS = ("patient_id long, heart_rate int, systolic_bp int, diastolic_bp int, temperature double, "
            "respiration_rate int, spo2 double, date_time timestamp_ntz")
PATIENTS = "patient_id long, age int, admitted_ward int"
SECRET = b"made up for the test"


def export(spark, details):
    """Exports two readings per patient of ``details`` (age and ward by patient id); the heart rate tells the patient."""
    start = dt.datetime(2024, 3, 10, 1, 59, 58)
    readings = [(i, i, 120, 80, float("nan"), None, 97.5, start + dt.timedelta(seconds=i % 7 + s)) for i in details for s in (0, 3.9)]
    patients = [(i, *d) for i, d in details.items() if d]
    rows = anonymous_readings(spark.createDataFrame(readings + [(None, *readings[0][1:])], READINGS), spark.createDataFrame(patients, PATIENTS), SECRET, 3)
    out = {}
    for r in rows.collect():
        out.setdefault(r.heart_rate, []).append(r)
    return out


def test_small_groups_are_merged(spark):
    details = {1: (31, 1), 2: (35, 1), 3: (39, 1), 4: (30, 2), 5: (33, 2), 6: (38, None), 7: (41, 1), 8: (None, 1), 9: None}
    got = export(spark, details)
    want = {1: (30, 1), 2: (30, 1), 3: (30, 1), 4: (30, None), 5: (30, None), 6: (30, None), 7: (None, None), 8: (None, None), 9: (None, None)}
    assert {i: (r[0].age_band, r[0].admitted_ward) for i, r in got.items()} == want
    assert all([r.seconds_in for r in rows] == [0, 3] for rows in got.values())
    for i, rows in got.items():
        assert {r.subject_id for r in rows} == {hmac.new(SECRET, str(i).encode(), hashlib.sha256).hexdigest()}
    # With two patients left over, their readings are left out.
    del details[9]
    assert set(export(spark, details)) == set(range(1, 7))


def test_files_hold_all_vitals_of_shown_patients(spark, small, odd):
    for folder in (small, odd):
        got = research_export(spark, folder, SECRET)
        subjects = got.select("subject_id", "age_band", "admitted_ward").distinct().collect()
        assert len(subjects) == len({s.subject_id for s in subjects})
        assert all(n >= 10 for n in Counter((s.age_band, s.admitted_ward) for s in subjects).values())
        readings = spark.read.parquet(f"{folder}/night_readings.parquet").where("patient_id is not null")
        known = readings.withColumn("subject_id", keyed_digest(readings.patient_id.cast("string"), SECRET))
        vitals = got.columns[4:]
        shown = known.join(got.select("subject_id").distinct(), "subject_id", "left_semi").select("subject_id", *vitals)
        written = got.select("subject_id", *vitals)
        assert shown.exceptAll(written).isEmpty() and written.exceptAll(shown).isEmpty()


def test_new_secret_each_time(spark, small):
    one, two = (research_export(spark, small).select("subject_id").distinct() for _ in range(2))
    assert one.intersect(two).isEmpty()
