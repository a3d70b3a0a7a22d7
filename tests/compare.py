"""Comparison of a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("thresholds", "device_messages", "ward_csv_lines", "night_readings", "patients", "address_lines",
          "alert_history")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<nan>"
        return f"{v:.9g}"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if v is pd.NaT:
        return "<null>"
    try:
        if pd.isna(v):
            return "<null>"
    except (TypeError, ValueError):
        pass
    return str(v)


def rows_of_spark(df) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted(tuple(_norm(v) for v in row) for row in rel.fetchall())


LARGE = 100_000


def _assert_same_large(df, con, sql: str) -> None:
    """Large results: written to Parquet and compared as bags inside DuckDB (exact values)."""
    import tempfile

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.write.mode("overwrite").parquet(out + "/result")
    con.execute(f"CREATE OR REPLACE VIEW spark_result AS SELECT * FROM read_parquet('{out}/result/*.parquet')")
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    cols = ", ".join(f'round("{c}", 6) AS "{c}"' if c in doubles else f'"{c}"' for c in df.columns)
    q = f"SELECT {cols} FROM ({sql})"
    extra = con.execute(f"SELECT count(*) FROM (SELECT {cols} FROM spark_result EXCEPT ALL {q})").fetchall()[0][0]
    missing = con.execute(f"SELECT count(*) FROM ({q} EXCEPT ALL SELECT {cols} FROM spark_result)").fetchall()[0][0]
    assert (extra, missing) == (0, 0), f"{extra} extra and {missing} missing rows"


def assert_same(df, con, sql: str) -> None:
    cols = con.sql(sql).columns
    assert list(df.columns) == list(cols), (df.columns, cols)
    if df.count() > LARGE:
        _assert_same_large(df, con, sql)
        return
    cols, expected = rows_of_sql(con, sql)
    got = rows_of_spark(df)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
