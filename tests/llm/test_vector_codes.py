"""Vector codes against a plain assignment of every part to every entry in each round."""

import math
import random
from collections import defaultdict

import pytest

from vitalstream.llm import vector_codes as vc


def brute_force(rows, parts, entries, rounds, scale):
    kept = sorted((i, [math.floor(scale * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(c[p], e)), j) for j, e in enumerate(books[p])) for p in range(parts)] for c in cut]

    for _ in range(rounds):
        chosen = assign()
        for p in range(parts):
            members = defaultdict(list)
            for c, near in zip(cut, chosen):
                members[near[p][1]].append(c[p])
            for j, own in members.items():
                books[p][j] = [sum(x) // len(own) for x in zip(*own)]
    return [(i, label, [j for _, j in near], sum(d for d, _ in near)) for (i, _, label), near in zip(kept, assign())], books


@pytest.mark.parametrize("seed,spread", [(1, 1.0), (2, 0.01), (3, 40.0)])
def test_equals_full_rescans(spark, seed, spread):
    rng = random.Random(seed)
    rows = [(i * 2, [rng.gauss(i % 3, spread) for _ in range(8)], rng.choice(["a", "b", None])) for i in range(500)]
    rows += [(1001 + 2 * i, rows[5][1], "a") for i in range(100)]  # copies, and ties between entries
    rows += [(1, None, "a"), (3, [], None), (5, [math.nan] * 8, "a"), (7, [math.inf] * 8, "b"), (9, [None] * 8, "a")]
    table = spark.createDataFrame([(v, i, label, "x") for i, v, label in rows], "embedding array<double>, vec_id long, label string, codes string").repartition(5)
    codes, books = vc.compress_vectors(vc.whole_vectors(table, 64), parts=4, entries=6, rounds=5)
    want, want_books = brute_force(rows, 4, 6, 5, 64)
    assert books.tolist() == want_books
    assert sorted((r.vec_id, r.label, list(r.codes), r.error) for r in codes.collect()) == want
    by_label = defaultdict(int)
    for _, label, _, error in want:
        by_label[label] += error
    assert {(r.vec_id, r.label_error) for r in vc.with_label_error(codes).collect()} == {(i, by_label[label]) for i, label, _, _ in want}


def test_compares_only_what_moved(monkeypatch):
    """A part whose entry stayed is measured against the moved entries alone."""
    import numpy as np

    parts = np.array([[0], [10], [21]])
    codes, distances = np.array([0, 1, 2]), np.array([0, 0, 1])
    book = np.array([[0], [10], [20], [11]])
    measured = []
    real = np.einsum
    monkeypatch.setattr(vc.np, "einsum", lambda form, a, b: measured.append(len(a)) or real(form, a, b))
    vc.nearest(parts, book, np.array([False, False, False, True]), codes, distances)
    assert codes.tolist() == [0, 1, 2] and sum(measured) == 3
    book[2] = 5
    vc.nearest(parts, book, np.array([False, False, True, False]), codes, distances)
    assert codes.tolist() == [0, 1, 3] and distances.tolist() == [0, 0, 100] and sum(measured) == 3 + 2 + 4


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(4, [0.5, 1.0])], "vec_id long, embedding array<float>")
    codes, books = vc.compress_vectors(vc.whole_vectors(table, 2), parts=2)
    assert [tuple(r) for r in codes.collect()] == [(4, None, [0, 0], 0)] and books.tolist() == [[[1]], [[2]]]
    codes, books = vc.compress_vectors(vc.whole_vectors(table.limit(0)))
    assert codes.count() == 0 and vc.with_label_error(codes).count() == 0 and books.size == 0
