"""Exact top-k search by inner product with MaxScore.

Every dimension is a term of the query.  Within a shard of candidates a term adds at
least its lowest product, so what counts is the rise above that, whose largest value
bounds the term.  The terms with large bounds are essential: their postings are
traversed for all candidates.  The others are probed one group after another, and
only for candidates that could still enter the top k.  Each shard returns its best k
a query, and the shards' lists are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstream.llm.tables import stored

SHARD_ROWS = 8192
QUERY_ROWS = 1024


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector): floor(scale * x) of each component.

    Vectors that are null or empty or hold null or non-finite components are left out.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    kept = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0) & F.col("vec_id").isNotNull())
    return kept.select(F.col("vec_id").cast("bigint"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def packed(rows: DataFrame, size: int, label: str) -> tuple[DataFrame, int]:
    """(block, ids, vectors), rows gathered into about equal blocks of some ``size`` rows, and how many blocks there may be."""
    blocks = rows.count() // size + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    pairs = F.array_sort(F.collect_list(F.struct("vec_id", "vector")))
    rows = dealt.groupBy("block").agg(pairs.alias("rows"))
    return stored(rows.select("block", F.col("rows.vec_id").alias("ids"), F.col("rows.vector").alias("vectors")), label), blocks


def matrix(vectors: pa.Array) -> np.ndarray:
    """A row per vector; shorter vectors are filled up with zeros."""
    first = np.asarray(vectors.offsets)
    sizes = np.diff(first)
    values = np.asarray(vectors.values)[first[0]:first[-1]]
    if (sizes == sizes[0]).all():
        return values.reshape(len(sizes), -1)
    out = np.zeros((len(sizes), sizes.max()), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(first[:-1] - first[0], sizes)] = values
    return out


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids (``ids`` ascend)."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        kept = np.concatenate([above, equal[:k - len(above)]])
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))]


def max_score(query_id: int, query: np.ndarray, ids: np.ndarray, terms: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best k of a shard for one query: ids and scores.  ``terms`` holds a row per dimension."""
    floor, ceiling = np.minimum(query * low, query * high), np.maximum(query * low, query * high)
    bound = ceiling - floor
    order = np.argsort(-bound)
    rest = np.concatenate([np.cumsum(bound[order][::-1])[::-1], [0]])  # what the terms from each on can add
    base = floor.sum()
    essential = int(np.searchsorted(-rest, -rest[0] / 4))
    first = order[:essential]
    scores = query[first] @ terms[first] + (base - floor[first].sum())
    alive = np.flatnonzero(ids != query_id)
    scores = scores[alive]
    # The most promising candidates are scored in full; they give the score to beat.
    probe = np.argpartition(scores, -4 * k)[-4 * k:] if len(scores) > 4 * k else np.arange(len(scores))
    full = query @ terms[:, alive[probe]]
    beat = np.partition(full, -k)[-k] if len(full) >= k else -np.inf
    while essential < len(order):
        kept = scores + rest[essential] >= beat
        alive, scores = alive[kept], scores[kept]
        group = order[essential:essential + 8]
        scores = scores + query[group] @ terms[np.ix_(group, alive)] - floor[group].sum()
        essential += len(group)
    top = best(ids[alive], scores, k)
    return ids[alive][top], scores[top]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k candidates with the highest inner products for each query.

    Both inputs are (vec_id, vector) with whole-number components.  A query is no
    candidate for itself; ties go to the smaller vec_id; with fewer than k candidates
    all are returned.  The work is a block of queries against a shard of candidates
    at a time.
    """
    shards, _ = packed(candidates, SHARD_ROWS, "search-shards")
    asked, blocks = packed(queries, QUERY_ROWS, "search-queries")
    asked = asked.select("block", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    dealt = shards.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "ids", "vectors")
    both = dealt.join(asked, "block").select("ids", "vectors", "query_ids", "queries")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, vectors, query_ids, questions = (batch.column(c)[i].values for c in range(4))
                ids, vectors, questions = np.asarray(ids), matrix(vectors), matrix(questions)
                width = max(vectors.shape[1], questions.shape[1])
                vectors, questions = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (vectors, questions))
                # Doubles are exact, and faster, while no sum reaches 2**53.
                largest = float(np.abs(vectors).max()) * float(np.abs(questions).max()) * width
                kind = np.float64 if largest < 2**52 else np.int64
                terms, questions = np.ascontiguousarray(vectors.T.astype(kind)), questions.astype(kind)
                low, high = terms.min(axis=1), terms.max(axis=1)
                for query_id, query in zip(np.asarray(query_ids), questions):
                    found, scores = max_score(query_id, query, ids, terms, low, high, k)
                    columns = [np.full(len(found), query_id), found, scores.astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    found = both.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
