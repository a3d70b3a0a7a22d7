"""Selection of documents that resemble good text, by importance resampling.

Two generative models over hashed n-grams are compared: one of target text (labelled
as good and not toxic), one of all raw text.  The n-grams are the first four and the
last three letters of each word, and whether a word repeats the one before.  How much
rarer its n-grams are in target text, on average over the document, gives the logarithm
of its importance.  Adding Gumbel noise to that and taking the k highest draws k
documents without replacement, in proportion to their importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstream.llm import hashing
from vitalstream.llm.tables import give_back_memory, map_batches, stored

BUCKETS = 1 << 18
HEAD, TAIL = 4, 3
PRIOR = 0.5  # pseudo-count of each bucket
# A longer document counts as one of so many n-grams, or a few would decide the models.
LONG = 600
UNIT = 1024  # counts are whole numbers of such parts, so that their sums do not depend on the order
# Share of the target documents that may look worse than the least accepted importance.
LOSS = 0.01
# Documents labelled as good on which the model of target text is fitted: all, or so many drawn at random.
FIT_DOCUMENTS = 100_000
SLIGHT = 1e-3  # mean evidence that never counts against a document
SHARPNESS = 4.0
REJECT = -3.0


def n_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, three a word, and each text's first (n + 1 entries)."""
    data, offsets = hashing.text_buffer(texts)
    found = hashing.words(data, offsets)
    parts = np.zeros((3, len(found.starts)), np.uint64)
    for j in range(HEAD):
        at = found.starts + j
        inside = at < found.ends
        parts[0, inside] += hashing.mix(data[at[inside]].astype(np.uint64) + np.uint64(256 * j + 1))
    for j in range(TAIL):
        at = found.ends - 1 - j
        inside = at >= found.starts
        parts[1, inside] += hashing.mix(data[at[inside]].astype(np.uint64) + np.uint64(256 * j + 10_001))
    parts[2, 1:] = found.hashes[1:] == found.hashes[:-1]
    parts[2, found.first[:-1][found.first[:-1] < len(found.starts)]] = 0
    parts[2] += np.uint64(20_001)
    return (hashing.mix(parts.T.ravel()) % np.uint64(BUCKETS)).astype(np.int64), found.first * 3


def n_gram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all ``texts`` (text), long ones scaled down; one row a bucket reaches the driver."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                grams, first = n_grams(batch.column(0)[low:low + 512])
                sizes = np.diff(first)
                parts = np.ceil(UNIT * LONG / np.maximum(sizes, LONG))
                counts += np.bincount(grams, np.repeat(parts, sizes), BUCKETS).astype(np.int64)
        at = np.flatnonzero(counts)
        give_back_memory()
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS)
    out[found["bucket"].to_numpy(np.int64)] = found["n"] / UNIT
    return out


def evidence(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """What each bucket says against a document: 0 or less.

    The logarithm of a bucket's probability in target text over that in raw text is drawn
    towards 0 by its standard error, so a rare n-gram counts as far as its counts bear
    out.  Squares let one clear sign outweigh many slight ones.
    """
    if not target.any():
        return np.zeros(BUCKETS)
    seen, due = target + PRIOR, raw * (target.sum() / raw.sum()) + PRIOR
    return -np.minimum(np.log(seen / due) + np.sqrt(1 / seen + 1 / due), 0.0) ** 2


def with_scores(docs: DataFrame, weights: np.ndarray, kept: list[str], name: str) -> DataFrame:
    """The columns ``kept`` of ``docs``, and as ``name`` the mean evidence of each text's n-grams, 0 without any."""
    whole = np.round(weights * (1 << 20)).astype(np.int64)  # sums of whole numbers do not depend on the batch
    text = docs.columns.index("text")

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for low in range(0, batch.num_rows, 512):
            grams, first = n_grams(batch.column(text)[low:low + 512])
            sums = np.concatenate([[0], np.cumsum(whole[grams])])
            out.append((sums[first[1:]] - sums[first[:-1]]) / (np.maximum(np.diff(first), 1) * float(1 << 20)))
        return pa.RecordBatch.from_arrays([*batch.select(kept).columns, pa.array(np.concatenate(out))], [*kept, name])

    return map_batches(docs, score, docs.select(kept).schema.add(name, "double"))


def highest(rows: DataFrame, column: str, k: int) -> DataFrame:
    """The rows with the k highest values, and any that equal the last of them.

    The k-th value is found by counting rows in ever narrower ranges, so no sort or
    task sees all rows.
    """
    if k <= 0:
        return rows.limit(0)
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0  # rows over ``high``
    while low is not None and low < high:
        step = (high - low) / 4096
        if step <= 0 or low + step == low:
            break
        place = F.least(F.floor((F.col(column) - low) / step), F.lit(4095))
        inside = rows.where(F.col(column).between(low, high)).groupBy(place.alias("place"))
        ranges = sorted(inside.agg(F.min(column), F.max(column), F.count("*")).collect(), reverse=True)
        for _, least, most, n in ranges:
            if above + n >= k:
                low, high = least, most
                break
            above += n
        else:
            break
    return rows.where(F.col(column) >= F.lit(low)) if low is not None else rows


class Importance(NamedTuple):
    """A fitted selection: evidence of each n-gram, scale of the log importance, and the least draw that is accepted."""

    weights: np.ndarray
    scale: float
    least: float | None
    seed: int

    def judged(self, name: str) -> tuple[Column, Column]:
        """The log importance, and the same sharpened and with Gumbel noise, from the score in column ``name``."""
        log_weight = F.col(name) * self.scale
        uniform = (F.pmod(F.xxhash64(F.lit(self.seed), F.col("doc_id").cast("bigint")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return log_weight, log_weight * SHARPNESS - F.log(-F.log(uniform))


def fitted(docs: DataFrame, labels: DataFrame, share: float | None, seed: int) -> tuple[Importance, DataFrame]:
    """The selection fitted on ``docs``, and their (doc_id, log_weight, draw)."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").cast("bigint")).distinct()
    sample = F.broadcast(good.orderBy(F.xxhash64("doc_id")).limit(FIT_DOCUMENTS))
    weights = evidence(n_gram_counts(docs.join(sample, "doc_id", "left_semi")), n_gram_counts(docs))
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    scores = stored(with_scores(texts, weights, ["doc_id"], "score"), "importance")
    target = scores.join(sample, "doc_id", "left_semi")
    worst = highest(target, "score", math.ceil((1 - LOSS) * target.count())).agg(F.min("score")).first()[0]
    found = Importance(weights, REJECT / min(worst or 0.0, -SLIGHT), None, seed)
    log_weight, draw = found.judged("score")
    rows = scores.select("doc_id", log_weight.alias("log_weight"), draw.alias("draw"))
    total, reached = rows.agg(F.count("*"), F.count(F.when(F.col("log_weight") >= REJECT * (1 + 1e-9), 1))).first()
    drawn = highest(rows, "draw", reached if share is None else round(share * total))
    return found._replace(least=drawn.agg(F.min("draw")).first()[0]), drawn


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 1) -> DataFrame:
    """(doc_id, log_weight, draw) of the documents drawn from ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality, toxic) names target text: quality 1, not toxic; the model
    is fitted on at most ``FIT_DOCUMENTS`` of it.  ``log_weight`` is the log importance,
    scaled so that all but ``LOSS`` of those documents reach ``REJECT``; ``draw`` is the
    same sharpened and with Gumbel noise.  ``share`` is the part of all rows to draw; by
    default as many as reach ``REJECT``.  Null and empty texts have an importance of 1 and
    so are drawn; so is everything if nothing is labelled as good.  Rows that repeat a
    doc_id and text are drawn together.
    """
    return fitted(docs, labels, share, seed)[1]


def selected(docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 1) -> DataFrame:
    """The rows of ``docs`` that ``resample`` draws, with all their columns.

    Each text is judged again where it lies, which costs less than shuffling all texts.
    """
    found, _ = fitted(docs, labels, share, seed)
    if found.least is None:
        return docs.limit(0)
    name = "score"
    while name in docs.columns:
        name += "_"
    rows = with_scores(docs, found.weights, docs.columns, name)
    return rows.where(found.judged(name)[1] >= found.least).drop(name)
