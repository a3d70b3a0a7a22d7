"""Top-k search against scoring every pair, on random vectors."""

import math
import random

import pytest

from vitalstream.llm import vector_search as vs


@pytest.mark.parametrize("spread", [3, 2000, 1e8])
def test_equals_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(vs, "SHARD_ROWS", 90)
    monkeypatch.setattr(vs, "QUERY_ROWS", 7)
    rng = random.Random(2)
    rows = [(i * 5, [rng.gauss(0, spread / 256 / (1 + j)) for j in range(12)]) for i in range(400)]
    rows += [(3, None), (4, []), (6, [1.0, None]), (7, [math.nan, 1.0]), (8, [math.inf]), (9, [0.5]), (None, [1.0])]
    vectors = vs.quantized(spark.createDataFrame([(v, i, "x") for i, v in rows], "embedding array<double>, vec_id long, score string"))
    got = {}
    for r in vs.top_k(vectors.where("vec_id % 50 = 0 or vec_id = 9"), vectors).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: [math.floor(x * 256) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    for q in [i for i in whole if i % 50 == 0 or i == 9]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert sorted(got.pop(q)) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert not got


def test_few_and_no_rows(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, vs.top_k(rows, rows).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert vs.top_k(rows.limit(0), rows).count() == vs.top_k(rows, rows.limit(0)).count() == 0
