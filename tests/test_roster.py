"""Positions, exact-size sampling with replacement and the patient roster, checked by
their laws: exact sizes, draws from the input only, reproducible seeds, whole results."""

import duckdb

from vitalstream.operators.positions import dense_index, sample_exact
from vitalstream.plans import roster
from pyspark.sql import functions as F


def test_dense_index_is_a_permutation_in_order(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5003).alias("k"))
    indexed = dense_index(df, [F.col("k")]).collect()
    positions = sorted(r.position for r in indexed)
    assert positions == list(range(5000))
    by_position = [r.k for r in sorted(indexed, key=lambda r: r.position)]
    assert by_position == sorted(by_position)


def test_sample_exact_laws(spark):
    items = dense_index(spark.range(10).select(F.col("id").alias("item")), [F.col("item")])
    a = sample_exact(items, 400, seed=7)
    b = sample_exact(items, 400, seed=7)
    c = sample_exact(items, 400, seed=8)
    rows_a = sorted((r.sample_no, r.item) for r in a.collect())
    assert [s for s, _ in rows_a] == list(range(400))
    assert rows_a == sorted((r.sample_no, r.item) for r in b.collect())
    assert rows_a != sorted((r.sample_no, r.item) for r in c.collect())
    counts = {}
    for _, item in rows_a:
        counts[item] = counts.get(item, 0) + 1
    assert set(counts) == set(range(10)) and min(counts.values()) > 15


def test_roster_keeps_patients_and_draws_known_addresses(spark, odd):
    out = roster.patient_roster_build(spark, odd)
    con = duckdb.connect()
    patients = con.execute(f"SELECT patient_id, patient_name, phone_number, age, admitted_ward FROM '{odd}/patients.parquet'").fetchall()
    got = out.collect()
    assert sorted(map(str, [tuple(r)[:5] for r in got])) == sorted(map(str, patients))
    consolidated = {r.address for r in roster.consolidate_addresses(spark, odd).collect()}
    assert all(r.address in consolidated for r in got)
    again = sorted(map(str, (tuple(r) for r in roster.patient_roster_build(spark, odd).collect())))
    assert again == sorted(map(str, (tuple(r) for r in got)))


def test_zip_positions_follow_patient_order(spark, small):
    rows = roster.zip_details_addresses(spark, small).collect()
    n = duckdb.connect().execute(f"SELECT count(*) FROM '{small}/patients.parquet'").fetchall()[0][0]
    assert sorted(r.position for r in rows) == list(range(n))
    ids = [r.patient_id for r in sorted(rows, key=lambda r: r.position)]
    assert ids == sorted(ids, key=lambda x: (x is None, x))
    assert all(r.address is not None for r in rows)
