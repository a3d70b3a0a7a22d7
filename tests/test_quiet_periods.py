"""Quiet periods against walking through each key's events one by one."""

import datetime as dt
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitalstream.operators.quiet_periods import chain_ends, passed_on, quiet_periods

T0 = dt.datetime(2024, 3, 4, 22, 0, tzinfo=dt.timezone.utc)


def one_by_one(events, quiet):
    by_key = defaultdict(list)
    for key, seconds, offset, value in events:
        by_key[key].append((seconds, offset, value))
    out = []
    for key, own in by_key.items():
        last, held = None, 0
        for seconds, offset, value in sorted(own):
            if last is None or seconds - last >= quiet:
                out.append((key, offset, value, held))
                last, held = seconds, 0
            else:
                held += 1
    return sorted(out)


def table(spark, events):
    rows = [(value, key, T0 + dt.timedelta(seconds=s), offset) for key, s, offset, value in events]
    return spark.createDataFrame(rows, "value double, key string, at timestamp, offset long")


def found(df):
    return [(r.key, r.offset, r.value, r.held_back) for r in df.collect()]


@pytest.mark.parametrize("seed", range(3))
def test_equals_one_by_one(spark, seed):
    rng = random.Random(seed)
    span = 4 * 86_400
    events = [("busy", rng.randrange(span), i, float(i)) for i in range(6000)]
    events += [("steady", 7 * i, 10_000 + i, 1.0) for i in range(span // 7)]
    events += [(f"k{rng.randrange(40)}", rng.choice([rng.randrange(span), 900 * rng.randrange(300)]), 90_000 + i, 2.0) for i in range(800)]
    want = one_by_one(events, 900)
    events_table = table(spark, events).repartition(7)
    passed, _ = quiet_periods(events_table, ["key"], F.col("at"), ["offset"], 900)
    assert passed.columns == [*events_table.columns, "held_back"]
    assert sorted(found(passed)) == want
    # The same events in three runs, each going on from the state of the one before.
    state, got = None, []
    for low, high in ((0, 100_000), (100_000, 100_007), (100_007, span)):
        part = [e for e in events if low <= e[1] < high]
        passed, state = quiet_periods(table(spark, part), ["key"], F.col("at"), ["offset"], 900, state)
        got += found(passed)
    assert sorted(got) == want
    assert state.count() == len({e[0] for e in events})


def test_no_events(spark):
    passed, state = quiet_periods(table(spark, []), ["key"], F.col("at"), ["offset"], 900)
    assert passed.count() == state.count() == 0


def test_days_of_many_keys_at_once():
    day = 86_400_000_000
    times = pa.array([[0, 5, 10, 12], [day + 3], [7, 16, 17]], pa.list_(pa.int64()))
    firsts, lasts, rest = chain_ends(times, 10)
    assert firsts.to_pylist() == [[0, 5, 10, 12], [day + 3], [7, 16, 17]]
    assert lasts.to_pylist() == [[10, 5, 10, 12], [day + 3], [17, 16, 17]]
    assert rest.to_pylist() == [[1, 2, 1, 0], [0], [0, 1, 0]]
    places, before = passed_on(times, pa.array([0, day + 4, 8]), pa.array([2, 1, 0]), 10)
    assert places.to_pylist() == [[0, 2], [], [1]] and before.to_pylist() == [[2, 1], [], [1]]
