"""Fingerprint likeness against the exact similarity of the shingle sets, on random words."""

import random

from vitalstream.llm.fingerprints import likeness, with_fingerprints


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_is_near_the_similarity(spark):
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(5000)}"
    rows = []
    for i in range(300):
        a = [word() for _ in range(rng.choice([40, 400, 2000]))]
        b = a[:rng.randrange(len(a))]
        b += [word() for _ in range(len(a) - len(b))]
        rows.append((i, " ".join(a), " ".join(b)))
    found = with_fingerprints(spark.createDataFrame(rows, "doc_id long, a string, b string"), {"fa": "a", "fb": "b"})
    errors = []
    for r in found.withColumn("near", likeness("fa", "fb")).collect():
        x, y = (shingles(t) for t in rows[r.doc_id][1:])
        errors.append(r.near - len(x & y) / len(x | y))
    assert abs(sum(errors)) / len(errors) < 0.01
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.05


def test_equal_and_empty_texts(spark):
    rows = [(1, "A b", "a  B"), (2, None, ""), (3, "x", None), (None, "a b c d e f", "a b c d e f")]
    found = with_fingerprints(spark.createDataFrame(rows, "doc_id long, a string, b string"), {"b": "b", "a": "a"})
    near = {r.doc_id: (r.a == r.b, r.near) for r in found.withColumn("near", likeness("a", "b")).collect()}
    assert near == {1: (True, 1.0), 2: (True, 1.0), 3: (False, 0.0), None: (True, 1.0)}
