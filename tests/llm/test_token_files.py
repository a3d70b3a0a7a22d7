"""Token files: exact round trips, and lookups against plain lists."""

import os
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vitalstream.llm import token_files as tf


def written(ids, doc_ids=(7,), ends=None):
    data = b"".join(tf.written_matrix(np.array(ids, np.uint32), list(doc_ids), [len(ids)] if ends is None else ends))
    return tf.TokenFile(pa.BufferReader(data))


@pytest.mark.parametrize("top", [1, 2, 50_257, 3_000_000])
def test_lookups_equal_a_list(monkeypatch, top):
    monkeypatch.setattr(tf, "BLOCK_BITS", 64)
    rng = random.Random(top)
    ids = [int(top * rng.random() ** 4) for _ in range(1000)]
    file = written(ids)
    assert file.tokens().tolist() == ids
    assert [file.token(i) for i in range(1000)] == ids
    for token in {*ids[:40], 0, top, top * 9, -1}:
        assert file.places(token).tolist() == [i for i, x in enumerate(ids) if x == token]
        start, stop = sorted(rng.choices(range(1001), k=2))
        assert file.count(token, start, stop) == ids[start:stop].count(token)
    with pytest.raises(IndexError):
        file.token(1000)


def test_no_tokens():
    file = written([], [], [])
    assert file.tokens().tolist() == [] and file.count(3) == 0 and file.places(0).tolist() == []


@pytest.mark.parametrize("ids_per_file", [50, 1 << 22])
def test_corpus_round_trip(spark, tokenizer_dir, ids_per_file):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["the", "cat", "été", "你好", "\n\n", "<|endoftext|>", "12345"], k=rng.randrange(40))) for _ in range(120)]
    docs = [(i * 3 - 30, t) for i, t in enumerate(texts)] + [(1000, None), (1001, ""), (1002, "word " * 40_000), (None, "no id"), (0, texts[10])]
    rng.shuffle(docs)
    table = spark.createDataFrame([(t, i, 1) for i, t in docs], "text string, doc_id long, start int").repartition(4)
    files = tf.write_token_files(table, path, ids_per_file)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    docs.sort(key=lambda d: d[1] or "")
    want = [(i, [*plain.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in docs]
    want.sort(key=lambda r: (r[0] is not None, r[0]))
    starts = [0, *accumulate(len(x) for _, x in want)]
    got = [(r.start, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in tf.read_token_files(files).collect()]
    assert sorted(got, key=lambda r: r[0]) == [(s, i, x) for s, (i, x) in zip(starts, want)]
    assert files.count() > 5 or ids_per_file > 50
    token = want[-1][1][1]
    places = sorted(((r.doc_id is not None, r.doc_id, r.place) for r in tf.token_places(files, token).collect()), key=str)
    assert places == sorted(((i is not None, i, p) for i, x in want for p, t in enumerate(x) if t == token), key=str)


def test_empty_table(spark, tokenizer_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = tf.write_token_files(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    assert files.count() == 0 and tf.read_token_files(files).count() == 0
