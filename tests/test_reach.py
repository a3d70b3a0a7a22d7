"""Weekly reach against exact distinct counts, and day by day against all at once."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.test_streams import scratch
from vitalstream.operators.reach import DailyReach


@pytest.mark.parametrize("which", ["small", "odd"])
def test_near_the_exact_number(spark, which, request):
    folder = request.getfixturevalue(which)
    log = spark.read.parquet(f"{folder}/alert_history.parquet").select("patient_id", "alert_timestamp")
    patients = spark.read.parquet(f"{folder}/patients.parquet")
    wards = {r.patient_id: r.ward for r in patients.groupBy("patient_id").agg(F.min("admitted_ward").alias("ward")).collect()}
    alerts, ids, days = defaultdict(int), defaultdict(set), set()
    for r in log.collect():
        days.add(r.alert_timestamp.date())
        for back in range(7):
            key = wards.get(r.patient_id), r.alert_timestamp.date() + dt.timedelta(back)
            alerts[key] += 1
            ids[key] |= {r.patient_id} - {None}
    exact = {key: n for key, n in alerts.items() if key[1] <= max(days)}

    reach = DailyReach(scratch())
    reach.add(log, patients)
    got = {(r.admitted_ward, r.day): (r.alerts, r.approx_patients) for r in reach.past_week(spark).collect()}
    assert {key: n for key, (n, _) in got.items()} == exact
    near = [abs(got[k][1] - len(ids[k])) <= max(0.05 * len(ids[k]), len(ids[k]) <= 10) for k in exact]
    assert sum(near) >= 0.95 * len(near)

    # Day by day, the first one added wrongly at first.
    by_day, day = DailyReach(scratch()), F.to_date("alert_timestamp")
    first = min(days)
    by_day.add(log.where(day == first).limit(1).withColumn("patient_id", F.lit(-5).cast("bigint")), patients)
    half = first + dt.timedelta(4)
    for part in (day == first, (day > first) & (day <= half), day > half):
        by_day.add(log.where(part), patients)
    assert {(r.admitted_ward, r.day): (r.alerts, r.approx_patients) for r in by_day.past_week(spark).collect()} == got
