"""Word and shingle hashes against plain Python sets, on texts made up for the test."""

import re

import numpy as np
import pyarrow as pa
import pytest

from vitalstream.llm import hashing

TEXTS = ["The cat sat", "the CAT sat ", "", None, "a", " \t\n", "b a", "a b", "x" * 3000, "été à la plage", "a b c d e f",
         "word " * 400, "ab ba ab", "\x1ca b"]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("width", [1, 2, 5, 12])
@pytest.mark.parametrize("block", [16, hashing.BLOCK])
def test_equal_shingles_have_equal_hashes_and_others_do_not(monkeypatch, width, block):
    monkeypatch.setattr(hashing, "BLOCK", block)
    column = pa.array(["skipped", *TEXTS])[1:]
    values, first = hashing.shingles(hashing.words(*hashing.text_buffer(column)), width)
    seen = {}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        expected = [tuple(words[j:j + width]) for j in range(max(len(words) - width + 1, 1))] if words else []
        got = values[first[i]:first[i + 1]]
        assert len(got) == len(expected)
        for shingle, value in zip(expected, got):
            assert seen.setdefault(shingle, value) == value
    assert len(set(seen.values())) == len(seen)


def test_empty_column():
    found = hashing.words(*hashing.text_buffer(pa.array([], pa.string())))
    values, first = hashing.shingles(found, 2)
    assert len(values) == 0 and np.array_equal(first, [0])
