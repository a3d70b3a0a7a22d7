"""Near duplicates against all pairs, on texts made up for the test."""

import random
import re

import pytest

from vitalstream.llm import near_duplicates as nd


def brute_force(rows, width, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def corpus():
    rng = random.Random(7)
    words = ["the", "of", "and", "to", *(f"w{i}" for i in range(400))]
    text = lambda n: [rng.choice(words[:4]) if rng.random() < 0.4 else rng.choice(words) for _ in range(n)]
    rows = [text(rng.choice([1, 2, 3, 8, 40, 150])) for _ in range(120)]
    for base in (text(120), text(30), text(6)):
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 10))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(copy)
    rows = [" ".join(r) for r in rows] + ["", None, "  \n", "One", "one ", rows and "word " * 3000]
    rng.shuffle(rows)
    return [(i * 3 - 40, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("width", [2, 5])
@pytest.mark.parametrize("block", [16, 512])
def test_links_equal_all_pairs(spark, monkeypatch, width, block):
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", block)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component string, n_shingles int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(docs, width).collect()}
    assert got == brute_force(rows, width, 80)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert nd.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (9, "A b  c"), (2, None)]
    got = sorted(map(tuple, nd.near_duplicates(spark.createDataFrame(rows, schema), 2).collect()), key=str)
    assert got == sorted([(None, 2, None, True), (4, 2, 4, True), (4, 2, 4, True), (9, 2, 4, False), (2, 0, 2, True)], key=str)
