"""Packed pieces rebuild every document and fill gapless sequences; texts are made up for the test."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitalstream.llm import packing


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def test_pieces_and_sequences(spark, path):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["the", "größe", "<|endoftext|>", "x1"]) for _ in range(rng.choice([0, 3, 20, 90]))) for _ in range(300)] + [None, "", "a" * 700]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows = packing.pack(docs, path, capacity=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert sum(r.length for r in own) == len(ids) and all(r.length == 64 for r in own[1:])
        for r in own:
            assert zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) == r.ids_crc32
    for own in by_sequence.values():
        end = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= -(-total // 64) * 1.02 + 1


def test_special_tokens_are_known_but_written_ones_are_text(path):
    encoding = packing.encoding(path)
    assert encoding.special_tokens_set == {"<|endoftext|>"}
    text = "a <|endoftext|> b<|endoftext|>"
    ids = encoding.encode_to_numpy(text, disallowed_special=()).tolist()
    assert encoding.eot_token not in ids and ids == encoding.encode_ordinary(text) and encoding.decode(ids) == text


def test_plan_is_near_the_optimum():
    """Full sequences cut at random places fit into as many sequences again."""
    rng = np.random.default_rng(1)
    counts = np.zeros(129, int)
    for _ in range(10_000):
        cuts = np.unique(np.concatenate([[0, 128], rng.integers(1, 128, rng.integers(0, 5))]))
        np.add.at(counts, np.diff(cuts), 1)
    plan = packing.configurations(counts, 128, rounds=600)
    held = np.zeros(129, int)
    for found, times in plan:
        assert sum(length * n for length, n in found.items()) <= 128
        for length, n in found.items():
            held[length] += n * times
    assert (held == counts).all()
    assert sum(times for _, times in plan) <= 10_000 * 1.01


def test_no_rows(spark, path):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
