"""Ranked search against scoring every document in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from vitalstream.llm import ranked_search as rs

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    texts = [(doc_id, Counter(lowered(text))) for doc_id, text in docs]
    n = sum(1 for _, c in texts if c)
    total = sum(sum(c.values()) for _, c in texts)
    df = Counter(t for _, c in texts for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c in texts:
            m = 25 + 75 * sum(c.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in lowered(text) if c[t])
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("leaf,per_trie,per_pass", [(1, 50, 1000), (4, 1000, 5), (500, 1000, 1000)])
def test_equals_scoring_every_document(spark, monkeypatch, leaf, per_trie, per_pass):
    monkeypatch.setattr(rs, "LEAF_DOCUMENTS", leaf)
    monkeypatch.setattr(rs, "DOCUMENTS_PER_TRIE", per_trie)
    monkeypatch.setattr(rs, "ITEMS_PER_PASS", per_pass)
    rng = random.Random(leaf)
    words = ["the", "The", "été", "ÉTÉ", "Ω", "x1", "42", *(f"w{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i * 3, rng.choice([" ", "-", "\n", "\x7f"]).join(rng.choices(words, weights, k=rng.choice([1, 5, 40])))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "?! -"), (None, "w1 w2 w3"), (2003, "w5 " * 30_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 4, 20])))) for i in range(12)]
    items += [(90, None), (91, ""), (92, "unheard of"), (93, docs[7][1]), (94, "w1 w1 w1 w2"), (None, "w3")]
    got = rs.rank_documents(
        spark.createDataFrame([(t, i, "x") for i, t in docs], "text string, doc_id long, score string"),
        spark.createDataFrame([(t, i, 0) for i, t in items], "text string, item_id long, rank int"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, items, 10)


def test_skips_subtrees_that_cannot_win(spark, monkeypatch):
    """With a good match found early, most of the trie stays unread."""
    import numpy as np

    n = 2000
    found = np.stack([np.arange(n) % 5, 5 + np.arange(n) % 40], axis=1).astype(np.int32).ravel()
    counts = np.ones(2 * n, np.int32)
    counts[2 * 1234] = 50
    trie = rs.Trie(np.arange(n), np.full(n, 100), found, counts, np.arange(n + 1) * 2, 45)
    assert trie.after[0] == len(trie.low) > 20
    reads = []
    real = np.cumsum
    monkeypatch.setattr(rs.np, "cumsum", lambda *a, **k: reads.append(1) or real(*a, **k))
    asked = np.array([1234 % 5])
    ids, scores = trie.best(asked, np.array([7]), 1, (np.array([5000]), np.array([7 * rs.gain(np.array([49]), np.array([100]))[0]])))
    assert ids.tolist() == [1234] and len(reads) <= 2


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rs.rank_documents(docs.limit(0), items).count() == 0
    assert rs.rank_documents(docs, items.limit(0)).count() == 0
