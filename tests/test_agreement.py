"""The latest reading before a time equals a brute force, across chunks, ties and nulls."""

import datetime as dt
import random

from vitalstream.operators.agreement import latest_before


def _time(seconds):
    return None if seconds is None else dt.datetime(2024, 3, 9, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def test_latest_before_matches_brute_force(spark):
    pick = random.Random(5)
    readings = [(pick.choice([1, 1, 1, 2, None]), pick.choice([None, *range(0, 900, 20)]), n % 3, n) for n in range(60)]
    asked = [(p, t) for p in (1, 2, 3, None) for t in (None, *range(0, 1100, 10))] * 2
    got = latest_before(
        spark.createDataFrame([(p, _time(t)) for p, t in asked], "patient_id bigint, arrived timestamp"),
        spark.createDataFrame([(p, _time(t), a, b) for p, t, a, b in readings], "patient_id bigint, seen timestamp, part int, place int"),
        "patient_id", "arrived", "seen", ("part", "place"), 100)
    want = {}
    for p, t in asked:
        near = [(s, a, b) for q, s, a, b in readings if None not in (p, t, s) and q == p and t - 100 <= s <= t]
        if near:
            want[p, _time(t).timestamp()] = max(near)[2]
    rows = got.selectExpr("patient_id", "unix_seconds(arrived) as arrived", "found.place").collect()
    assert len(rows) == len(want)
    assert {(r.patient_id, float(r.arrived)): r.place for r in rows} == want
