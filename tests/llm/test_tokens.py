"""Encoding against the tiktoken library and back, on texts made up for the test."""

import os
import random

import pytest
import tiktoken

from vitalstream.llm import tokens

TEXTS = [
    "Hello world, it's 12 o'clock.", "", None, " ", "\n\n  a  \t b", "été naïve ŒUVRE", "日本語のテキスト", "👩‍👩‍👧 family ½ Ⅷ ²", "<|endoftext|>", "a\x1cb\x85c\xa0d",
    "x" * 5000, "don't we'll I'VE", "́̂ combining", "a" + " " * 300 + "b",
]


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")


def random_texts():
    rng = random.Random(3)
    alphabet = "abcdeABC  \n\t'.,;:!?0123éßñ漢字🙂​\x00"
    return ["".join(rng.choice(alphabet) for _ in range(rng.randrange(80))) for _ in range(2000)]


def test_ids_and_bytes(spark, path):
    library = tiktoken.Encoding("own", pat_str=tokens.PATTERN, mergeable_ranks=tokens.read_ranks(path), special_tokens={})
    rows = list(enumerate(TEXTS + random_texts()))
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id int, ids string")
    decoded = tokens.decode_ids(tokens.encode_texts(docs, path), path).collect()
    assert {r.doc_id: r.ids for r in decoded} == {i: library.encode_ordinary(t or "") for i, t in rows}
    assert {r.doc_id: bytes(r.decoded) for r in decoded} == {i: (t or "").encode() for i, t in rows}


def test_starts_count_code_points(path):
    model = tokens.byte_pairs(path)
    text = "ab 漢字🙂 it"
    starts = tokens.token_starts(model.encode(text), model)
    covered = [model.bytes[i] for i in model.encode(text)]
    at = 0
    for start, token in zip(starts, covered):
        assert len(text.encode()[:at].decode(errors="ignore")) == start
        at += len(token)


def test_no_rows(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokens.decode_ids(tokens.encode_texts(docs, path, offsets=True), path).count() == 0
