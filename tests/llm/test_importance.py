"""Importance resampling on random words, some documents spoilt: held-out labels must agree."""

import random

import pytest

from vitalstream.llm import importance


def corpus():
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("ren", "tol", "mik", "sar", "vel", "pon") for b in ("at", "us", "ie", "or", "an", "em")]
    rows, labels = [], []
    for i in range(3000):
        text = [rng.choice(words) for _ in range(rng.choice([5, 60, 200]))]
        spoilt = i % 5 == 0
        if spoilt:
            for _ in range(max(3, len(text) // 12)):
                text[rng.randrange(len(text))] = "zzgrumble" if i % 2 else "@@##"
        rows.append((i, " ".join(text)))
        labels.append((i, int(not spoilt or i % 2), int(spoilt and i % 2)))
    return rows, labels


def test_held_out_documents(spark):
    rows, labels = corpus()
    docs = spark.createDataFrame(rows + [(5000, None), (5001, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels[:1500], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in importance.resample(docs, known).collect()}
    held = labels[1500:]
    good, bad = [i for i, q, t in held if q and not t], [i for i, q, t in held if t or not q]
    assert sum(i in kept for i in good) > 0.98 * len(good)
    assert sum(i in kept for i in bad) < 0.02 * len(bad)
    assert {5000, 5001} <= kept


@pytest.mark.parametrize("n", [800, 4000])
def test_few_rare_words_and_repeated_words(spark, n):
    """Insults that are rare in the whole table, and texts that repeat each word, at two table sizes; all made up for the test."""
    rng = random.Random(n)
    words = [f"{a}{b}{c}" for a in ("ren", "tol", "mik", "sar") for b in ("at", "us", "ie", "or") for c in ("", "an", "em")]
    insults = [f"{a}zz{b}" for a in ("gru", "blo", "sna") for b in ("le", "ck", "rt")]
    rows, kinds = [], {}
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.choice([40, 150, 400]))]
        kinds[i] = "toxic" if i % 10 == 3 else "low" if i % 10 == 7 else "good"
        if kinds[i] == "toxic":
            for _ in range(max(2, len(text) // 40)):
                text[rng.randrange(len(text))] = rng.choice(insults)
        elif kinds[i] == "low":
            text = [w for w in text[::6] for _ in range(6)]
        rows.append((i, " ".join(text)))
    known = [(i, int(kinds[i] != "low"), int(kinds[i] == "toxic")) for i in range(n // 2)]
    drawn = importance.resample(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(known, "doc_id long, quality int, toxic int"))
    kept = {r.doc_id for r in drawn.collect()}
    share = {kind: sum(i in kept for i in range(n // 2, n) if kinds[i] == kind) / sum(kinds[i] == kind for i in range(n // 2, n)) for kind in ("good", "toxic", "low")}
    assert share["good"] > 0.95 and share["toxic"] < 0.05 and share["low"] < 0.05


def test_highest_is_exact(spark):
    values = [random.Random(1).gauss(0, 1e6) for _ in range(9000)] + [7.0] * 50
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    for k in (0, 1, 500, 9050):
        got = sorted(r.x for r in importance.highest(rows, "x", k).collect())
        least = sorted(values, reverse=True)[k - 1] if k else 1e99
        assert got == sorted(v for v in values if v >= least)


def test_no_rows_and_no_labels(spark):
    docs, labels = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert importance.resample(docs.limit(0), labels).count() == 0
    assert [r.doc_id for r in importance.resample(docs, labels).collect()] == [1]
