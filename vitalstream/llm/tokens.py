"""Byte-level byte-pair encoding of whole texts, and decoding.

A text is cut by a split pattern, each piece's bytes are written as printable
characters, and the byte-pair model of the ``tokenizers`` library turns them into
token ids.  Pieces repeat often, so each Python worker keeps the ids of those it
has met.  Decoding reverses the byte table; since a token may end inside a
character, bytes are joined before they become text.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import models

from vitalstream.llm.tables import lists, map_batches, ragged

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces whose ids a worker keeps; about 100 MB.
KNOWN_PIECES = 400_000


def byte_characters() -> dict[int, str]:
    """A printable character for every byte: itself if printable, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 text and id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs(dict):
    """Ids of text pieces, by piece."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.table = byte_characters()
        name = {token: "".join(self.table[b] for b in token) for token in ranks}
        merges = [
            (name[token[:i]], name[token[i:]])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        vocabulary = {name[token]: rank for token, rank in ranks.items()}
        self.model = models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True, cache_capacity=0)
        self.split = regex.compile(PATTERN).findall
        self.bytes = {rank: token for token, rank in ranks.items()}

    def __missing__(self, piece: str) -> list[int]:
        if len(self) >= KNOWN_PIECES:
            self.clear()
        characters = piece.encode("utf-8").decode("latin-1").translate(self.table)
        ids = [token.id for token in self.model.tokenize(characters)]
        if len(piece) < 64:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.split(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    return BytePairs(read_ranks(path))


def token_starts(ids: list[int], model: BytePairs) -> list[int]:
    """The code point at which each token starts; one that starts inside a character has that character's place."""
    text = np.frombuffer(model.decode(ids), np.uint8)
    place = np.cumsum((text & 0xC0) != 0x80) - 1
    ends = np.cumsum([len(model.bytes[i]) for i in ids], dtype=np.int64)
    return place[np.concatenate([[0], ends[:-1]])].tolist() if ids else []


def encode_texts(docs: DataFrame, ranks_path: str, offsets: bool = False) -> DataFrame:
    """(doc_id, ids), with ``starts`` of the tokens if ``offsets``; a null text has no ids."""

    def run(batch: pa.RecordBatch) -> pa.Table:
        model, out = byte_pairs(ranks_path), []
        for low in range(0, batch.num_rows, 256):
            part = batch.slice(low, 256)
            encoded = [model.encode(text) if text else [] for text in part.column(1).to_pylist()]
            first = np.concatenate([[0], np.cumsum([len(x) for x in encoded])])
            ids = np.fromiter(chain.from_iterable(encoded), np.int32, first[-1])
            columns = {"doc_id": part.column(0), "ids": lists(ids, first)}
            if offsets:
                starts = chain.from_iterable(token_starts(x, model) for x in encoded)
                columns["starts"] = lists(np.fromiter(starts, np.int32, first[-1]), first)
            out.append(pa.table(columns))
        return pa.concat_tables(out)

    schema = "doc_id bigint, ids array<int>" + ", starts array<int>" * offsets
    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), run, schema)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, decoded): the bytes that the ids stand for."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = byte_pairs(ranks_path)
        ids, first = ragged(batch.column(1))
        decoded = [model.decode(ids[a:b].tolist()) for a, b in zip(first[:-1], first[1:])]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id bigint, ids array<int>, decoded binary")
