"""History analytics without reference SQL, checked against brute force on the
small and odd tables: trimmed baselines, approximate quantiles and distinct
counts, and heavy hitters."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from vitalstream.plans import history

METRICS = ["heart_rate", "systolic_bp", "diastolic_bp", "temperature", "respiration_rate", "spo2"]


def _long_values(folder):
    df = duckdb.connect().execute(f"SELECT * FROM '{folder}/night_readings.parquet'").df()
    rows = []
    for m in METRICS:
        part = df[["patient_id", m]].rename(columns={m: "value"}).assign(metric=m)
        rows.append(part)
    long = pd.concat(rows)
    long = long[long["patient_id"].notna() & long["value"].notna()]
    long["value"] = long["value"].astype(float)
    return long[~np.isnan(long["value"])]


def _trim(values):
    v = np.array(values, dtype=float)
    rounds = 0
    while len(v) >= 3:
        mean, sd = v.mean(), v.std(ddof=1)
        keep = np.abs(v - mean) <= 3 * sd
        if keep.all():
            break
        v = v[keep]
        rounds += 1
    sd = v.std(ddof=1) if len(v) >= 2 else None
    return len(v), v.mean(), sd, rounds


@pytest.mark.parametrize("which", ["small", "odd"])
def test_trimmed_baselines_match_brute_force(spark, which, request):
    folder = request.getfixturevalue(which)
    expected = {
        (int(pid), m): _trim(g["value"].to_numpy())
        for (pid, m), g in _long_values(folder).groupby(["patient_id", "metric"])
    }
    got = {(r.patient_id, r.metric): r for r in history.patient_baseline_trimmed(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, (n, mean, sd, rounds) in expected.items():
        row = got[key]
        assert row.n == n and row.rounds == rounds, (key, row, n, rounds)
        assert row.mean == pytest.approx(mean, rel=1e-9, abs=1e-9)
        if sd is None:
            assert row.stddev is None
        else:
            assert row.stddev == pytest.approx(sd, rel=1e-7, abs=1e-9)


def test_approx_quantiles_rank_within_one_percent(spark, odd):
    values = _long_values(odd)
    got = history.approx_vital_quantiles(spark, odd).collect()
    assert len(got) == 30
    for row in got:
        v = np.sort(pd.concat([values[values.metric == row.metric]["value"]]).to_numpy())
        n = len(v)
        lo = np.searchsorted(v, row.value, side="left")
        hi = np.searchsorted(v, row.value, side="right")
        assert row.value in set(v)
        target = row.p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (row, lo, hi, n)


def test_approx_distinct_patients(spark, odd):
    from vitalstream.operators.history import alert_summary


    exact = {
        (r.admitted_ward, r.day): (r.alerts, r.patients)
        for r in alert_summary(spark.read.parquet(f"{odd}/alert_history.parquet"),
                               spark.read.parquet(f"{odd}/patients.parquet"), ["admitted_ward", "day"]).collect()
    }
    approx = {(r.admitted_ward, r.day): (r.alerts, r.approx_patients)
              for r in history.approx_patients_by_ward_day(spark, odd).collect()}
    assert set(approx) == set(exact)
    close = 0
    for key, (alerts, patients) in exact.items():
        got_alerts, estimate = approx[key]
        assert got_alerts == alerts
        if patients <= 10:
            assert abs(estimate - patients) <= 1
        if abs(estimate - patients) <= 0.05 * patients:
            close += 1
    assert close >= 0.95 * len(exact)


def test_heavy_hitters_bounds(spark, odd):
    log = duckdb.connect().execute(f"SELECT patient_id FROM '{odd}/alert_history.parquet'").df().dropna()
    counts = log.value_counts("patient_id")
    n = len(log)
    got = {r.patient_id: r.est_alerts for r in history.heavy_hitter_alert_patients(spark, odd).collect()}
    for pid, c in counts.items():
        if c > 0.01 * n:
            assert pid in got and abs(got[pid] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert pid not in got


def test_trimming_keeps_groups_of_equal_and_of_distant_values(spark):
    """Equal values, values far from zero, single values and a null key: each group stays, as in the brute force."""
    from vitalstream.operators.history import trimmed_baselines

    groups = {
        "equal": [0.1] * 7, "equal after trimming": [98.6] * 40 + [250.0], "far": [1e9 + i % 5 for i in range(50)] + [1e9 + 400],
        "two": [1.0, 5.0], "one": [3.3], "zero": [0.0] * 5, "twice": [float(i % 7) for i in range(60)] + [60.0, 9000.0], None: [1.0] * 30 + [7.0],
    }
    values = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, value double")
    got = {r.g: r for r in trimmed_baselines(values, ["g"]).collect()}
    assert set(got) == set(groups)
    for group, vs in groups.items():
        n, mean, sd, rounds = _trim(vs)
        assert (got[group].n, got[group].rounds) == (n, rounds), group
        assert got[group].mean == pytest.approx(mean, rel=1e-12)
        assert got[group].stddev == (None if sd is None else pytest.approx(sd, rel=1e-7, abs=1e-7))
