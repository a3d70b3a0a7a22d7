"""Repeated passages against a search for every run of words; all texts are random words."""

import random

import pytest

from vitalstream.llm import repeated_passages as rp


def corpus():
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    shared = [text(n) for n in (50, 51, 64, 200, 49, 30)]
    rows = []
    for i in range(90):
        words = text(rng.choice([10, 60, 300]))
        if i % 3 == 0:
            part = shared[i // 3 % len(shared)]
            at = rng.randrange(len(words))
            words = words[:at] + part + words[at:]
        rows.append("  ".join(words).replace("w1", "É"))
    return [(i * 2, t) for i, t in enumerate(rows)] + [(1, None), (3, ""), (1000, "again " * 70), (1001, rows[5])]


def expected(rows):
    """Word numbers by document that lie in a run of MIN_WORDS words that stands earlier."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows):
        words = (text or "").lower().split()
        for i in range(len(words) - rp.MIN_WORDS + 1):
            run = tuple(words[i:i + rp.MIN_WORDS])
            if run in seen:
                out.setdefault(doc_id, set()).update(range(i, i + rp.MIN_WORDS))
            seen.setdefault(run, doc_id)
    return out


def test_equals_search_of_every_run(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, n_chars long, start string")
    texts, got = dict(rows), {}
    for r in rp.repeated_passages(docs).collect():
        before = len(texts[r.doc_id][:r.start].split())
        passage = texts[r.doc_id][r.start:r.end]
        assert passage == passage.strip() and len(passage.split()) == r.n_words
        assert texts[r.first_id][r.first_start:].lower().split()[:r.n_words] == passage.lower().split()
        got.setdefault(r.doc_id, set()).update(range(before, before + r.n_words))
    want = expected(rows)
    assert got == want

    cut = {r.doc_id: r for r in rp.without_repeats(docs).collect()}
    assert len(cut) == len(rows)
    for doc_id, text in rows:
        if doc_id not in want:
            assert cut[doc_id].text == text
        else:
            assert cut[doc_id].text.split() == [w for i, w in enumerate(text.split()) if i not in want[doc_id]]
        assert cut[doc_id].n_chars == (None if text is None else len(cut[doc_id].text))


def test_short_quote_before_the_whole_passage(spark):
    """A document that quotes part of a passage does not hide it in the later ones, nor does one with other words around it."""
    rng = random.Random(6)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, rows = text(60), []
    for part in (passage[12:47], passage[:52], passage, passage[5:], passage):
        rows.append((len(rows), " ".join(text(40) + part + text(40))))
    rows.append((len(rows), " ".join(["one"] * 90 + text(30) + ["one"] * 200 + ["a", "b", "c"] * 50)))
    got = {}
    for r in rp.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        before = len(rows[r.doc_id][1][:r.start].split())
        got.setdefault(r.doc_id, set()).update(range(before, before + r.n_words))
        assert rows[r.first_id][1][r.first_start:].split()[:r.n_words] == rows[r.doc_id][1][r.start:r.end].split()
    assert got == expected(rows)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert rp.repeated_passages(docs).count() == rp.without_repeats(docs).count() == 0
