"""Chunked time-series operators equal a plain sequential scan, whatever the chunk size,
including runs and gaps that cross many chunk boundaries; hour windows and schedules."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from vitalstream.operators.schedule import filter_hours, missed_slots, reading_schedule
from vitalstream.operators.sequences import episodes, with_previous

BASE = dt.datetime(2024, 2, 19, 18, 0, 0)


def _readings(seed=3, n=600):
    rng = random.Random(seed)
    rows, t = [], {1: BASE, 2: BASE, 3: BASE}
    for i in range(n):
        # Patient 1 is hot: most readings are its own.
        pid = 1 if rng.random() < 0.7 else rng.choice([2, 3])
        t[pid] = t[pid] + dt.timedelta(seconds=rng.choice([30, 60, 120, 121, 300, 301, 3600]))
        rows.append((pid, t[pid], float(rng.randint(0, 50))))
    return rows


def _sequential_episodes(rows, gap):
    out = []
    for pid in sorted({r[0] for r in rows}):
        times = sorted((r[1], r[2]) for r in rows if r[0] == pid)
        start = prev = None
        peak = count = 0
        for ts, v in times:
            if prev is None or (ts - prev).total_seconds() > gap:
                if start is not None:
                    out.append((pid, start, prev, count, peak))
                start, count, peak = ts, 0, v
            count += 1
            peak = max(peak, v)
            prev = ts
        out.append((pid, start, prev, count, peak))
    return sorted(out)


@pytest.mark.parametrize("chunk", [60, 600, 86400])
def test_episodes_equal_sequential_scan(spark, chunk):
    rows = _readings()
    df = spark.createDataFrame(rows, "patient_id long, ts timestamp_ntz, v double")
    got = episodes(df, ["patient_id"], "ts", 120, {"peak": F.max("v")}, chunk_seconds=chunk)
    assert sorted((r.patient_id, r.episode_start, r.episode_end, r.readings, r.peak) for r in got.collect()) == \
        _sequential_episodes(rows, 120)


@pytest.mark.parametrize("chunk", [60, 3600])
def test_previous_reading_across_chunks(spark, chunk):
    rows = _readings(seed=5)
    df = spark.createDataFrame(rows, "patient_id long, ts timestamp_ntz, v double")
    got = sorted((r.patient_id, r.ts, r._prev_ts) for r in with_previous(df, ["patient_id"], "ts", chunk).collect())
    want = []
    for pid in sorted({r[0] for r in rows}):
        times = sorted(r[1] for r in rows if r[0] == pid)
        want += [(pid, t, p) for t, p in zip(times, [None] + times[:-1])]
    assert got == sorted(want)


def test_hour_window_and_wrap(spark):
    times = ["2024-02-19 17:59:59", "2024-02-19 18:00:00", "2024-02-19 19:59:30", "2024-02-19 20:00:00",
             "2024-02-19 23:10:00", "2024-02-20 05:59:59", "2024-02-20 06:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("ts"))
    kept = [str(r.ts) for r in filter_hours(df, "ts", 18, 20).orderBy("ts").collect()]
    assert kept == ["2024-02-19 18:00:00", "2024-02-19 19:59:30"]
    night = [str(r.ts) for r in filter_hours(df, "ts", 22, 6).orderBy("ts").collect()]
    assert night == ["2024-02-19 23:10:00", "2024-02-20 05:59:59"]


def test_schedule_and_missed_slots(spark):
    patients = spark.createDataFrame([(1,), (2,), (3,), (3,)], "patient_id long")
    slots = reading_schedule(patients, BASE, 1, 30, 18, 20)
    assert slots.count() == 720
    wrapped = reading_schedule(patients, BASE, 2, 30, 22, 6)
    # 22:00-24:00 and 00:00-06:00 of each of the two days: (240 + 720) * 2 ticks per patient.
    assert wrapped.count() == 3 * 1920
    readings = spark.createDataFrame(
        [(1, "2024-02-19 18:00:00"), (1, "2024-02-19 18:00:00"), (1, "2024-02-19 18:00:05"), (2, "2024-02-19 19:59:30"),
         (9, "2024-02-19 18:00:30"), (None, "2024-02-19 18:01:00")], "patient_id long, t string"
    ).select("patient_id", F.col("t").cast("timestamp_ntz").alias("date_time"))
    missed = missed_slots(patients, readings, BASE, 1, 30, 18, 20)
    assert missed.count() == 720 - 2
    assert missed.filter("patient_id = 1 and slot = '2024-02-19 18:00:00'").count() == 0


@pytest.mark.parametrize("days, step, first, last", [(2, 30, 18, 20), (3, 7200, 22, 6), (2, 3600, 0, 0), (40, 86_400, 17, 19), (30, 5 * 43_200, 0, 0)])
def test_missed_slots_equal_the_schedule_less_the_readings(spark, days, step, first, last):
    """Also across a change to daylight-saving time, with repeated, early, late and off-grid readings."""
    def in_window(t):
        return first == last or (first <= t.hour < last if first < last else t.hour >= first or t.hour < last)

    start = dt.datetime(2024, 2, 19, 18)
    grid = [start + dt.timedelta(seconds=k * step) for k in range(days * 86_400 // step)]
    slots = [t for t in grid if in_window(t)]
    readings = [(1, t) for t in slots[::3] * 2] + [(2, t) for t in slots] + [(None, slots[0]), (9, slots[0]), (3, slots[0] + dt.timedelta(microseconds=1))]
    readings += [(3, start - dt.timedelta(seconds=step)), (3, start + dt.timedelta(days=days)), (3, slots[-1])]
    patients = spark.createDataFrame([(1,), (2,), (3,), (3,), (4,), (None,)], "patient_id long")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        table = spark.createDataFrame(readings, "patient_id long, date_time timestamp_ntz")
        missed = missed_slots(patients, table, start, days, step, first, last)
        schedule = reading_schedule(patients, start, days, step, first, last)
        for rows in (missed, schedule):
            assert "make_dt_interval" not in rows._jdf.queryExecution().optimizedPlan().toString()
        got, expected = (sorted((r.patient_id, r.slot) for r in rows.collect()) for rows in (missed, schedule))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert expected == [(p, t) for p in (1, 2, 3, 4) for t in slots]
    assert got == sorted(set(expected) - set(readings))
