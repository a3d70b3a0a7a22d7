"""Streaming jobs on topics and folders the tests build: a stream equals the batch
result however its input is split, a crash between two sinks loses and doubles
nothing, replays leave sinks unchanged, and a rerun over the same files adds nothing."""

import datetime as dt
import json
import os
import tempfile
import time

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from vitalstream.functions.decode import decode_messages
from vitalstream.functions.profiles import DEVICE
from vitalstream.operators.alerts import alert_records
from vitalstream.sources.topic import RECORD_SCHEMA, read_folder_topic
from vitalstream.streaming.device_monitor import DeviceMonitor, MonitorTables, batch_counts, run_monitor

RULES = [
    (7, "device", "Heart Rate", "Heart Rate", 50.0, 100.0, "bpm"),
    (8, "device", "Systolic BP", "Systolic BP", 50.0, 140.0, "mmHg"),
    (9, "device", "Diastolic BP", "Diastolic BP", 50.0, 90.0, "mmHg"),
    (10, "device", "Temperature", "Temperature", 94.0, 100.0, "F"),
    (11, "device", "Respiration Rate", "Respiration Rate", 8.0, 20.0, "breaths/min"),
    (12, "device", "SpO2", "SpO2", 94.5, 101.0, "%"),
]
RULE_SCHEMA = ("rule_id int, rule_set string, metric string, label string, normal_low_val double, "
               "normal_high_val double, unit string")
T0 = dt.datetime(2024, 3, 4, 12, 0, 0, tzinfo=dt.timezone.utc)


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _payload(i):
    if i % 17 == 5:
        return "{bad"
    if i % 19 == 7:
        return None
    reading = {"Patient ID": 1 if i % 3 == 0 else i % 11, "Heart Rate": 40 + (i * 7) % 80,
               "Systolic BP": 45 + (i * 11) % 110, "Diastolic BP": 48 + (i * 13) % 50,
               "Temperature": 93.5 + (i % 9) * 0.9, "Respiration Rate": 6 + i % 17, "SpO2": 93.0 + (i % 10) * 0.9,
               "Datetime": (T0 + dt.timedelta(seconds=30 * i) - dt.timedelta(hours=5)).strftime("%Y-%m-%d %H:%M:%S")}
    if i % 13 == 4:
        reading["Heart Rate"] = 71.5
    return json.dumps(reading)


def build_topic(spark, n=120, files=4, repeat_every=10):
    """A topic folder of ``files`` record files in offset order; every ``repeat_every``-th
    message is re-sent 2 minutes later (a producer retry)."""
    rows = []
    for i in range(n):
        rows.append(("device-vitals", i % 2, i, T0 + dt.timedelta(seconds=30 * i), _payload(i)))
    retries = [(t, p, o + 10_000, ts + dt.timedelta(minutes=2), v)
               for (t, p, o, ts, v) in rows[::repeat_every] if v is not None]
    rows = sorted(rows + retries, key=lambda r: r[3])
    folder = scratch()
    chunk = -(-len(rows) // files)
    for k in range(files):
        part = [(t, p, o, ts, None if v is None else bytearray(v.encode())) for (t, p, o, ts, v) in
                rows[k * chunk:(k + 1) * chunk]]
        spark.createDataFrame(part, RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/f{k}")
        time.sleep(0.05)
    # One folder of files, oldest first.
    flat = scratch()
    for k in range(files):
        for name in sorted(os.listdir(f"{folder}/f{k}")):
            if name.endswith(".parquet"):
                os.link(f"{folder}/f{k}/{name}", f"{flat}/{k:04d}-{name}")
                stamp = time.time() - 1000 + k
                os.utime(f"{flat}/{k:04d}-{name}", (stamp, stamp))
    return flat


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, RULE_SCHEMA)


@pytest.fixture(scope="module")
def patients(spark):
    # Invented patients for the test; id 2 appears twice, ids above 8 are unknown.
    rows = [(i, f"Name {i}", "(617) 555-0100", 30 + i, 1 + i % 3, f"{i} Elm St, 0210{i}") for i in range(1, 9)]
    rows.append((2, "Other Name", "(617) 555-0199", 50, 4, "9 Oak St, 02109"))
    return spark.createDataFrame(rows, "patient_id long, patient_name string, phone_number string, age int, "
                                       "admitted_ward int, address string")


def expected_alerts(spark, topic, rules):
    messages = spark.read.schema(RECORD_SCHEMA).parquet(topic)
    decoded = decode_messages(messages)
    return alert_records(decoded, rules, DEVICE, ["msg_partition", "msg_offset", "patient_id"], F.lit(None))


def _keys(df):
    return sorted((r.msg_partition, r.msg_offset, r.alert_metric, r.value) for r in df.collect())


def test_monitor_equals_batch_however_split(spark, rules, patients):
    topic = build_topic(spark)
    expected = _keys(expected_alerts(spark, topic, rules))
    for files_per_trigger in (1, 3):
        out = MonitorTables(scratch())
        monitor = DeviceMonitor(spark, rules, lambda: patients, out)
        run_monitor(read_folder_topic(spark, topic, max_files_per_trigger=files_per_trigger), monitor)
        assert _keys(out["alert_log"].read(spark)) == expected
        archived = out["archive"].read(spark)
        assert archived.count() == spark.read.parquet(topic).count()
        assert archived.select("msg_partition", "msg_offset").distinct().count() == archived.count()
        counts = batch_counts(spark, out).collect()
        assert sum(r.alerts for r in counts) == len(expected)
        assert all(r.alerts == r.outbox for r in counts)
    assert len({r.batch_id for r in batch_counts(spark, out).collect()}) == 2


class FailOnce:
    def __init__(self, sink, batch_id):
        self.sink, self.batch_id, self.fired = sink, batch_id, False

    def __call__(self, sink, batch_id):
        if not self.fired and (sink, batch_id) == (self.sink, self.batch_id):
            self.fired = True
            raise RuntimeError("stop between sinks")


@pytest.mark.parametrize("sink,batch_id", [("archive", 0), ("flagged", 1), ("outbox", 2)])
def test_restart_between_sinks_loses_and_doubles_nothing(spark, rules, patients, sink, batch_id):
    topic = build_topic(spark)
    out = MonitorTables(scratch())

    def stream():
        return read_folder_topic(spark, topic, max_files_per_trigger=1)

    with pytest.raises((StreamingQueryException, RuntimeError)):
        run_monitor(stream(), DeviceMonitor(spark, rules, lambda: patients, out, after_sink=FailOnce(sink, batch_id)))
    run_monitor(stream(), DeviceMonitor(spark, rules, lambda: patients, out))
    assert _keys(out["alert_log"].read(spark)) == _keys(expected_alerts(spark, topic, rules))
    archive = out["archive"].read(spark)
    assert archive.count() == spark.read.parquet(topic).count()
    outbox = out["outbox"].read(spark)
    assert outbox.select("alert_id").distinct().count() == outbox.count() == out["alert_log"].read(spark).count()


def _brute_force_retries(pdf, horizon=pd.Timedelta(minutes=10)):
    pdf = pdf.sort_values(["broker_ts", "msg_partition", "msg_offset"])
    kept = []
    for _, g in pdf.groupby(pdf["value"].map(lambda v: None if v is None else bytes(v)), dropna=False):
        prev = None
        for _, r in g.iterrows():
            if r["value"] is None or prev is None or r["broker_ts"] - prev > horizon:
                kept.append((r["msg_partition"], r["msg_offset"]))
            prev = r["broker_ts"]
    nulls = pdf[pdf["value"].isna()]
    kept += [(r["msg_partition"], r["msg_offset"]) for _, r in nulls.iterrows()]
    return sorted(set(kept))


def _write_ward_file(folder, name, lines, age):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    stamp = time.time() - age
    os.utime(path, (stamp, stamp))


HEADER = "Patient ID,Heart Rate,Systolic BP,Diastolic BP,Temperature,Respiration Rate,SpO2"
