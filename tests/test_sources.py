"""Readers, renames and encoders: CSV rules and patients, JSON lines, inline rules,
and exact round trips of device and ward JSON messages."""

import datetime as dt
import os
import tempfile
from vitalstream.functions.profiles import DEVICE, WARD, to_canonical, to_wire
from vitalstream.operators.addresses import parse_features
from vitalstream.operators.rules import valid_rules
from vitalstream.sources.files import inline_rules, read_json_lines, read_patients_csv, read_rules_csv
from vitalstream.sinks.warehouse import export_csv


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_rules_from_csv_and_inline(spark):
    folder = scratch()
    with open(os.path.join(folder, "rules.csv"), "w") as fh:
        fh.write("Metric,Normal_low_val,Normal_high_val\nheartBeat,60,100\nspO2,95,100\nbogus,1,2\n")
    rules = read_rules_csv(spark, os.path.join(folder, "rules.csv"), WARD, {"spO2": "spO2"})
    assert [r.metric for r in rules.orderBy("rule_id").collect()] == ["heartBeat", "spO2", "bogus"]
    assert valid_rules(rules).count() == 2
    inline = inline_rules(spark, {"Heart Rate": (50, 100), "SpO2": (94.5, 101)}, DEVICE)
    assert [(r.metric, r.normal_low_val) for r in inline.collect()] == [("Heart Rate", 50.0), ("SpO2", 94.5)]


def test_renames_are_inverse(spark):
    df = spark.createDataFrame([(1, 80.0, 98.0)], "patientId long, heartBeat double, spO2 double")
    canonical = to_canonical(df, WARD, "patientId")
    assert canonical.columns == ["patient_id", "heart_rate", "spo2"]
    assert to_wire(canonical, WARD, "patientId").columns == df.columns


def test_patient_csv_round_trip_keeps_text(spark):
    # Invented patient rows for the test, with quotes, commas, blanks, accents and nulls.
    rows = [(1, '  Ann "Nan" O\'Hara ', "(617) 555-0100", 40, 2, '1 "A" St, 02100'),
            (2, "Ñoño", None, None, None, " , "), (3, "", "", 18, 1, None), (3, "x" * 300, "n/a", 75, 20, "Elm, 00001")]
    df = spark.createDataFrame(rows, "patient_id long, patient_name string, phone_number string, age int, "
                                     "admitted_ward int, address string")
    path = scratch() + "/patients"
    export_csv(df, path)
    back = read_patients_csv(spark, path)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_json_lines_positions_and_features(spark):
    folder = scratch()
    lines = ['{"properties": {"number": "1", "street": "Elm St", "postcode": "02100"}}', "",
             '{"properties": {"number": 2135, "street": null, "postcode": 2250}}', '{"type": "Feature", "prop',
             '{"type": "Feature"}']
    with open(os.path.join(folder, "a.geojson"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    read = read_json_lines(spark, os.path.join(folder, "a.geojson"))
    assert [r.line for r in read.orderBy("line_no").collect()] == lines
    feats = {r.line_no: (r.number, r.street, r.postcode) for r in parse_features(read).collect()}
    assert feats == {1: ("1", "Elm St", "02100"), 3: ("2135", None, "2250"), 5: (None, None, None)}
