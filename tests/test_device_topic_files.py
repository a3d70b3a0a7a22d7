"""The device stream queries read the topic's table whole, in however many files it lies."""

import os
import tempfile

import pytest

from vitalstream.plans import device, streams
from vitalstream.plans.common import DEVICE_KEY, table

QUERIES = [
    streams.device_monitor_job, streams.device_monitor_restart, streams.archive_device_batches, streams.append_alert_log,
    streams.fan_out_batch, streams.alert_outbox_delivery, streams.stream_enrich_fresh_patients, streams.warehouse_insert_stream,
    streams.continuous_device_alerts, streams.windowed_vitals_stream, streams.running_alert_counts, streams.stream_dedup_messages,
]


def copied(spark, small, messages):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(small):
        if name != "device_messages.parquet":
            os.symlink(os.path.join(small, name), os.path.join(folder, name))
    messages.write.parquet(f"{folder}/device_messages.parquet")
    return folder


@pytest.fixture(scope="module")
def several(spark, small):
    return copied(spark, small, table(spark, small, "device_messages").repartition(4))


@pytest.fixture(scope="module")
def empty(spark, small):
    return copied(spark, small, table(spark, small, "device_messages").limit(0))


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_several_files_give_the_rows_of_one(spark, small, several, query):
    one, four = query(spark, small), query(spark, several)
    assert one.columns == four.columns
    assert one.count() == four.count() > 0


def test_alerts_equal_the_batch_query(spark, several):
    stream = streams.device_monitor_job(spark, several).select(*DEVICE_KEY, "alert_metric", "value")
    batch = device.metric_alert_records(spark, several).select(*DEVICE_KEY, "alert_metric", "value")
    assert stream.exceptAll(batch).count() == batch.exceptAll(stream).count() == 0


@pytest.mark.parametrize("query", [q for q in QUERIES if q is not streams.append_alert_log and q is not streams.device_monitor_restart], ids=lambda q: q.__name__)
def test_empty_topic_gives_no_rows(spark, empty, query):
    assert query(spark, empty).count() == 0
