"""Results do not depend on how the work is partitioned: the same queries under few and
many shuffle partitions, with adaptive execution on, give the same bag of rows."""

import pytest

from vitalstream.plans import history, roster

QUERIES = [history.breach_episodes, history.reading_gaps, history.patient_baseline_trimmed,
           roster.zip_details_addresses, history.missed_readings]


def _bag(df):
    """Rows as text, floats to 10 significant digits (summation order moves the last bits)."""
    def norm(v):
        return f"{v:.10g}" if isinstance(v, float) else repr(v)

    return sorted(tuple(norm(v) for v in row) for row in df.collect())


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_rows_under_any_partitioning(spark, small, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _bag(query(spark, small))
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = _bag(query(spark, small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
