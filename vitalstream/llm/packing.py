"""Packing tokenized documents into training sequences of a fixed length.

Only how many pieces have each length decides how they fit together, so the plan
is made from the histogram of lengths, which has at most one row per length.  A
configuration is a multiset of lengths that fits into one sequence.  The linear
program "cover every piece with as few configurations as possible" is solved by
multiplicative weights: each round prices the lengths, finds the most valuable
configuration by a knapsack dynamic program, and lowers the prices of what it
covers.  Whole multiples of the solution are kept; the rest is packed longest
piece first, each time with the pieces that fill the sequence best.
"""

from __future__ import annotations

import json
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstream.llm.tables import map_batches, stored
from vitalstream.llm.tokens import PATTERN, byte_characters

END_OF_DOCUMENT = 2
ROUNDS = 1500
ROWS_PER_BUCKET = 100_000


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer file, for the faster of the two libraries that read it."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # Without special tokens the library would look for the empty text at every character.
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    byte = {character: b for b, character in byte_characters().items()}
    ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's tokens and end mark, cut only where they exceed ``capacity``."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        model, rows = encoding(tokenizer_path), []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = model.encode_ordinary(text.as_py() or "")
            ids.append(END_OF_DOCUMENT)
            ids = np.array(ids, "<u4")
            bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
            for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
                rows.append((doc_id, i, low, high - low, zlib.crc32(ids[low:high])))
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), cut, schema)


def best_configuration(prices: np.ndarray, capacity: int) -> dict[int, int]:
    """The most valuable multiset of lengths within ``capacity``; ``prices`` is indexed by length, absent ones below 0."""
    value, chosen = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        gains = value[room - 1::-1] + prices[1:room + 1]
        best = int(gains.argmax())
        if gains[best] > value[room - 1]:
            value[room], chosen[room] = gains[best], best + 1
        else:
            value[room] = value[room - 1]
    found: dict[int, int] = {}
    room = capacity
    while room:
        length = int(chosen[room])
        if length:
            found[length] = found.get(length, 0) + 1
        room -= length or 1
    return found


def fractional(counts: np.ndarray, capacity: int, rounds: int) -> list[tuple[dict[int, int], float]]:
    """Configurations and how often to use each, about covering ``counts`` (indexed by length)."""
    present = counts > 0
    demand = np.where(present, counts, 1).astype(float)
    covered = np.zeros(capacity + 1)
    uses: dict[tuple, float] = {}
    size = np.arange(capacity + 1)
    for _ in range(rounds):
        prices = np.where(present, size * np.exp(-8 * (covered / demand - (covered[present] / demand[present]).min())), -1.0)
        found = best_configuration(prices, capacity)
        step = 0.25 * min(demand[length] / n for length, n in found.items())
        key = tuple(sorted(found.items()))
        uses[key] = uses.get(key, 0) + step
        for length, n in found.items():
            covered[length] += n * step
    share = (size * covered).sum() / (size * counts).sum()
    return [(dict(key), n / share) for key, n in uses.items()]


def fullest(left: dict[int, int], capacity: int) -> dict[int, int]:
    """The longest piece left, with those that fill the rest of its sequence best (subset sums as bits)."""
    longest = max(left)
    room = capacity - longest
    reached, steps = 1, []
    for length in sorted((x for x in left if x <= room), reverse=True):
        steps.append((length, reached))
        n, part = min(left[length] - (length == longest), room // length), 1
        while n > 0:
            take = min(part, n)
            reached |= reached << (take * length)
            n, part = n - take, part * 2
        reached &= (1 << (room + 1)) - 1
        if reached >> room & 1:
            steps.append((0, reached))
            break
    total = reached.bit_length() - 1
    found = {longest: 1}
    for length, before in reversed(steps):
        while length and not before >> total & 1:
            found[length] = found.get(length, 0) + 1
            total -= length
    return found


def configurations(counts: np.ndarray, capacity: int, rounds: int = ROUNDS) -> list[tuple[dict[int, int], int]]:
    """Configurations with whole numbers of uses that hold every piece of ``counts`` exactly once."""
    left = {int(x): int(counts[x]) for x in np.flatnonzero(counts)}
    out: list[tuple[dict[int, int], int]] = []

    def use(found: dict[int, int], times: int) -> None:
        out.append((found, times))
        for length, n in found.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]

    for found, n in sorted(fractional(counts, capacity, rounds), key=lambda x: -x[1]) if left else []:
        times = min(int(n), *(left.get(length, 0) // k for length, k in found.items()))
        if times:
            use(found, times)
    while left:
        found = fullest(left, capacity)
        use(found, max(1, min(left[length] // n for length, n in found.items()) // 2))
    return out


def placement(counts: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Runs of pieces of one length: from piece number ``first`` on, ``each`` a sequence, from ``sequence`` and ``offset`` on."""
    runs, used, sequence = [], dict.fromkeys(range(capacity + 1), 0), 0
    for found, times in configurations(counts, capacity):
        offset = 0
        for length, n in found.items():
            runs.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    runs.sort()
    return dict(zip(("length", "first", "each", "sequence", "offset"), np.array(runs, np.int64).reshape(-1, 5).T))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``number``: the place of each row among those of its length, from 0.

    Each length is numbered in hash buckets of bounded size, which start where the
    buckets before them end.
    """
    buckets = rows.count() // ROWS_PER_BUCKET + 1
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("length", "bucket").agg(F.count("*").alias("n")).select(
        "length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("from"))
    place = F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*order))
    return rows.withColumn("place", place).join(starts, ["length", "bucket"]).withColumn("number", F.col("from") + F.col("place") - 1).drop("bucket", "place", "from")


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 1024) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset), one row per piece of a document.

    A document is its token ids and an end mark; a null text counts as an empty one.
    Documents over ``capacity`` tokens are cut into pieces of that length after a first
    piece with the remainder.  Rows that repeat a doc_id are packed each by itself.
    """
    cut = stored(pieces(docs, tokenizer_path, capacity), "token-pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in cut.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["count"]
    runs = placement(counts, capacity)
    key = (runs["length"] << 40) + runs["first"]
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        length, number = (np.asarray(batch.column(batch.schema.get_field_index(c))) for c in ("length", "number"))
        run = np.searchsorted(key, (length << 40) + number, side="right") - 1
        sequence, slot = np.divmod(number - runs["first"][run], runs["each"][run])
        columns = [batch.column(batch.schema.get_field_index(c)) for c in names]
        columns += [pa.array(runs["sequence"][run] + sequence), pa.array(runs["offset"][run] + slot * length)]
        return pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return map_batches(numbered(cut, ["doc_id", "piece", "ids_crc32"]), place, schema)
