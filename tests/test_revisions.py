"""Daily vitals on a topic cut in several ways, published day by day, and stopped in between."""

import datetime as dt

import pytest

from tests.compare import rows_of_spark
from tests.test_streams import scratch
from vitalstream.sources.topic import read_folder_topic
from vitalstream.streaming.revisions import DailyVitals


@pytest.fixture(scope="module")
def topic(spark, small):
    """The messages dealt over 12 files: six with those received up to 6 March, six with the later ones, in no order of time."""
    folder, border = scratch(), dt.datetime(2024, 3, 7, 5, tzinfo=dt.timezone.utc)
    rows = spark.read.parquet(f"{small}/device_messages.parquet")
    for name, part in (("early", rows.where(rows.broker_ts < border)), ("later", rows.where(rows.broker_ts >= border))):
        part.selectExpr("*", "rand(5) as r").repartition(6, "r").drop("r").write.parquet(f"{folder}/{name}")
    return folder


@pytest.fixture(scope="module")
def whole(spark, topic):
    job = DailyVitals(spark, scratch())
    job.take_in(read_folder_topic(spark, f"{topic}/*", max_files_per_trigger=100))
    job.publish()
    return job


def test_later_revisions_add_late_readings(whole):
    rows = whole.published().collect()
    by_day = {}
    for r in sorted(rows, key=lambda r: r.published_on):
        by_day.setdefault((r.patient_id, r.day), []).append(r)
    assert any(len(own) > 1 for own in by_day.values())
    for own in by_day.values():
        assert [r.revision for r in own] == list(range(1, len(own) + 1))
        assert all(a.readings < b.readings for a, b in zip(own, own[1:]))
    latest = {(r.patient_id, r.day): r.revision for r in whole.current().collect()}
    assert latest == {key: len(own) for key, own in by_day.items()}


def test_published_day_by_day_with_a_crash(spark, topic, whole):
    root = scratch()
    early, everything = (read_folder_topic(spark, f"{topic}/{part}", max_files_per_trigger=1) for part in ("early", "*"))

    def stopped(*_):
        raise RuntimeError("stopped")

    job = DailyVitals(spark, root)
    job.take_in(early)
    job.publish(dt.date(2024, 3, 5))
    first = rows_of_spark(job.published())
    job.revisions.write = stopped
    with pytest.raises(RuntimeError):
        job.publish()
    job = DailyVitals(spark, root)
    assert rows_of_spark(job.published()) == first
    job.take_in(everything)
    for _ in range(2):  # the second call finds nothing new
        job.publish()
    assert rows_of_spark(job.published()) == rows_of_spark(whole.published())
    assert set(first) < set(rows_of_spark(job.published()))


def test_message_for_a_published_date_goes_with_the_next(spark, topic, whole):
    """Publishing too early delays the readings that were missing, and loses none."""
    job = DailyVitals(spark, scratch())
    job.take_in(read_folder_topic(spark, f"{topic}/later"))
    job.publish()
    job.take_in(read_folder_topic(spark, f"{topic}/*"))
    job.publish()
    count = lambda j: {(r.patient_id, r.day): r.readings for r in j.current().collect()}
    assert count(job) == count(whole)


def test_no_messages(spark, topic):
    job = DailyVitals(spark, scratch())
    job.publish()
    assert job.published().count() == job.current().count() == 0
