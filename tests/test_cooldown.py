"""The cooldown job on topics cut and ordered in several ways, stopped in between, and against each patient's alerts one by one."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from tests.test_streams import RULES, RULE_SCHEMA, build_topic, scratch
from vitalstream.functions.decode import decode_messages
from vitalstream.functions.profiles import DEVICE
from vitalstream.operators.alerts import alert_records
from vitalstream.sinks.outbox import folder_publisher
from vitalstream.sources.topic import RECORD_SCHEMA, read_folder_topic
from vitalstream.streaming.cooldown import AlertCooldown

PATIENTS = "patient_id long, patient_name string, phone_number string, age int, admitted_ward int, address string"


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, RULE_SCHEMA)


@pytest.fixture(scope="module")
def patients(spark):
    # Made up for the test; one id stands twice.
    return spark.createDataFrame([(1, "A", "1", 30, 1, "x"), (1, "B", "1", 30, 1, "y"), (2, None, "1", 30, 1, "z")], PATIENTS)


def one_by_one(spark, topic, rules, quiet):
    decoded = decode_messages(spark.read.schema(RECORD_SCHEMA).parquet(topic), keep=("msg_partition", "msg_offset", "broker_ts"))
    rows = alert_records(decoded, rules, DEVICE, ["msg_partition", "msg_offset", "patient_id", "broker_ts"]).collect()
    by_key, out = defaultdict(list), []
    for r in rows:
        by_key[r.patient_id, r.alert_metric].append((r.broker_ts, r.msg_partition, r.msg_offset))
    for (patient, metric), own in by_key.items():
        last, held = None, 0
        for at, partition, offset in sorted(own):
            if patient is None or last is None or (at - last).total_seconds() >= quiet:
                out.append((partition, offset, metric, held if patient is not None else 0))
                last, held = at, 0
            else:
                held += 1
    return sorted(out)


def sent(job):
    return sorted((r.msg_partition, r.msg_offset, r.alert_metric, r.held_back) for r in job.sent().collect())


def shuffled(spark, topic, seed):
    """The same messages dealt over files regardless of their time."""
    folder = scratch() + "/mixed"
    spark.read.schema(RECORD_SCHEMA).parquet(topic).selectExpr("*", f"rand({seed}) as r").repartition(5, "r").drop("r").write.parquet(folder)
    return folder


def test_same_result_however_cut(spark, rules, patients):
    topic = build_topic(spark, n=150)
    want = one_by_one(spark, topic, rules, 300)
    assert any(held for *_, held in want)
    for source, files in ((topic, 1), (topic, 50), (shuffled(spark, topic, 3), 2)):
        job = AlertCooldown(spark, rules, patients, scratch(), 300)
        job.run(read_folder_topic(spark, source, max_files_per_trigger=files))
        assert sent(job) == want
    texts = job.notifications.read(spark).collect()
    assert len(texts) == len({t.alert_id for t in texts}) == len(want)
    assert any(t.message.startswith("Alert:\nPatient: A,\nAddress: x,") for t in texts)


@pytest.mark.parametrize("step,count", [("alerts", 2), ("decisions", 1), ("published", 1)])
def test_restart_repeats_and_loses_nothing(spark, rules, patients, step, count):
    """Two cycles with a crash in the first; the second brings later messages while quiet periods run."""
    topic = build_topic(spark, n=150, files=4)
    root, seen = scratch(), []

    def stop(name):
        seen.append(name)
        if seen.count(step) == count and name == step:
            raise RuntimeError("stopped")

    early = read_folder_topic(spark, topic, glob="000[01]-*", max_files_per_trigger=1)
    publisher = folder_publisher(f"{root}/service")
    with pytest.raises((StreamingQueryException, RuntimeError)):
        AlertCooldown(spark, rules, patients, root, 300, publisher, stop).run(early)
    AlertCooldown(spark, rules, patients, root, 300, publisher).run(early)
    AlertCooldown(spark, rules, patients, root, 300, publisher).run(early)
    first = AlertCooldown(spark, rules, patients, root, 300)
    assert 0 < len(sent(first)) < len(one_by_one(spark, topic, rules, 300))
    # The topic has grown: the same checkpoint goes on with the files not yet read.
    job = AlertCooldown(spark, rules, patients, root, 300, publisher)
    job.run(read_folder_topic(spark, topic, max_files_per_trigger=1))
    assert sent(job) == one_by_one(spark, topic, rules, 300)
    assert job.decisions.committed(spark).count() == job.notifications.committed(spark).count() == 2
    delivered = [r.key for r in spark.read.json(f"{root}/service").collect()]
    assert set(delivered) == {r.alert_id for r in job.notifications.read(spark).collect()}
    assert step == "published" or len(delivered) == len(set(delivered))
