"""Ranked lexical search: the best documents for each of a set of items, by a BM25 weight in whole numbers.

Documents are reduced to the terms that the items use.  Each task arranges its documents
as a trie: a document's terms, most frequent first, are its path, so documents that share
frequent terms share a subtree.  A subtree knows the highest count of each term and the
shortest document in it, which bound every score below.  An item walks the trie depth
first and skips a subtree that cannot reach its best documents so far.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstream.llm.tables import give_back_memory, lists, map_batches, ragged, stored

# Items answered in one pass over the documents; their terms are sent to every task.
ITEMS_PER_PASS = 2000
DOCUMENTS_PER_TRIE = 8192
LEAF_DOCUMENTS = 32
# Terms of a path that the trie tells apart; documents equal so far share a leaf.
DEPTH = 12

# Everything but ASCII digits, ASCII letters and characters beyond ASCII parts terms; only A-Z become lower case.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8").translate(TERM_BYTES).split()


@dataclass
class Items:
    """Items of one pass: ids and, for each, the numbers of its terms and how often it has them."""

    ids: list
    numbers: dict[bytes, int]
    asked: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def read(cls, rows: list) -> Items:
        numbers: dict[bytes, int] = {}
        asked = []
        for _, text in rows:
            counts = Counter(terms(text))
            places = np.array([numbers.setdefault(t, len(numbers)) for t in counts], np.int64)
            asked.append((places, np.fromiter(counts.values(), np.int64, len(counts))))
        return cls([item_id for item_id, _ in rows], numbers, asked)


def term_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, length, terms, counts): how many terms each document has, and how often those in ``numbers``."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths, found, counts = [], [], []
        for text in batch.column(1):
            words = terms(text.as_py())
            known = Counter(filter(None.__ne__, map(numbers.get, words)))
            lengths.append(len(words))
            found.append(list(known))
            counts.append(list(known.values()))
        first = np.concatenate([[0], np.cumsum([len(x) for x in found])])
        columns = [lists(np.fromiter(chain.from_iterable(x), np.int32, first[-1]), first) for x in (found, counts)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *columns], ["doc_id", "length", "terms", "counts"])

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), run, "doc_id bigint, length bigint, terms array<int>, counts array<int>")


def gain(count: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What one unit of a term's weight adds to a document: grows with the count, falls with the document's length ``m``."""
    return 1_000_000_000 * count // (1000 * count + 8 * m)


class Trie:
    """Documents with terms numbered by falling frequency, in the order of their paths.

    Subtrees are runs of that order, listed parent first: ``low`` and ``high`` say which
    documents, ``after`` where the list goes on past a subtree.  Small neighbouring
    subtrees of one parent form one leaf.
    """

    def __init__(self, doc_ids: np.ndarray, m: np.ndarray, found: np.ndarray, counts: np.ndarray, first: np.ndarray, width: int):
        size = np.diff(first)
        row = np.repeat(np.arange(len(size)), size)
        order = np.lexsort((found, row))  # each document's terms, most frequent first
        found, counts = found[order], counts[order]
        place = np.arange(len(found)) - first[row]
        near = place < DEPTH
        paths = np.full((len(size), DEPTH), -1, np.int32)
        paths[row[near], place[near]] = found[near]
        rows = np.lexsort(paths.T[::-1])
        self.paths, self.doc_ids, self.m = paths[rows], doc_ids[rows], m[rows]
        self.first = np.concatenate([[0], np.cumsum(size[rows])])
        take = np.repeat(first[rows] - self.first[:-1], size[rows]) + np.arange(len(found))
        self.found, self.counts = found[take], counts[take]
        self.gains = gain(self.counts.astype(np.int64), np.repeat(self.m, size[rows]))
        self.low: list[int] = []
        self.high: list[int] = []
        self.after: list[int] = []
        self.leaf: list[bool] = []
        self.grow(0, len(rows), 0)
        # Highest count of each term and smallest m per subtree; parents come before their leaves.
        self.most = np.zeros((len(self.low), width), np.int32)
        self.least = np.array([self.m[a:b].min() for a, b in zip(self.low, self.high)], np.int64)
        for node in reversed(range(len(self.low))):
            if self.leaf[node]:
                part = slice(self.first[self.low[node]], self.first[self.high[node]])
                np.maximum.at(self.most[node], self.found[part], self.counts[part])
            else:
                child = node + 1
                while child < self.after[node]:
                    np.maximum(self.most[node], self.most[child], out=self.most[node])
                    child = self.after[child]

    def add(self, low: int, high: int, leaf: bool) -> int:
        """Lists a subtree and returns its place."""
        self.low.append(low)
        self.high.append(high)
        self.leaf.append(leaf)
        self.after.append(len(self.low))
        return len(self.low) - 1

    def grow(self, low: int, high: int, depth: int) -> None:
        """Lists the subtree of documents ``low`` to ``high``, whose paths agree up to ``depth``."""
        while depth < DEPTH and self.paths[low, depth] == self.paths[high - 1, depth]:
            depth += 1
        if high - low <= LEAF_DOCUMENTS or depth == DEPTH:
            self.add(low, high, True)
            return
        node = self.add(low, high, False)
        forks = (np.flatnonzero(np.diff(self.paths[low:high, depth])) + low + 1).tolist()
        start = low  # children from here on wait to be listed as one leaf
        for child, end in zip([low, *forks], [*forks, high]):
            large = end - child > LEAF_DOCUMENTS
            if child > start and (large or end - start > LEAF_DOCUMENTS):
                self.add(start, child, True)
                start = child
            if large:
                self.grow(child, end, depth + 1)
                start = end
        if start < high:
            self.add(start, high, True)
        self.after[node] = len(self.low)

    def best(self, asked: np.ndarray, weight: np.ndarray, k: int, known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The best k of ``known`` (doc_ids, scores) and the documents here; equal scores by ascending doc_id."""
        bound = gain(self.most[:, asked].astype(np.int64), self.least[:, None]) @ weight
        by_term = np.zeros(self.most.shape[1], np.int64)
        by_term[asked] = weight
        doc_ids, scores = known
        beat = scores[k - 1] if len(scores) == k else 1
        node = 0
        while node < len(self.low):
            if bound[node] < beat:
                node = self.after[node]
                continue
            if self.leaf[node]:
                low, high = self.low[node], self.high[node]
                part = slice(self.first[low], self.first[high])
                total = np.concatenate([[0], np.cumsum(by_term[self.found[part]] * self.gains[part])])
                ends = self.first[low:high + 1] - self.first[low]
                score = np.diff(total[ends])
                good = np.flatnonzero(score >= beat)
                if len(good):
                    doc_ids, scores = np.concatenate([doc_ids, self.doc_ids[low:high][good]]), np.concatenate([scores, score[good]])
                    top = np.lexsort((doc_ids, -scores))[:k]
                    doc_ids, scores = doc_ids[top], scores[top]
                    beat = scores[k - 1] if len(scores) == k else 1
            node += 1
        return doc_ids, scores


def search(docs: DataFrame, rows: list, k: int) -> DataFrame:
    """(item, doc_id, score) candidates for one pass of items: the best k of each task."""
    items = Items.read(rows)
    width = len(items.numbers)
    vectors = stored(term_vectors(docs, items.numbers), "term-vectors")
    n, total = vectors.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = np.zeros(width, np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most a row per term of the items
        held[term] = count
    # Terms are numbered anew, the most frequent first.
    order = np.argsort(-held, kind="stable")
    number = np.empty(width, np.int32)
    number[order] = np.arange(width)
    weight = np.floor(1000 * np.log((2 * n + 2) / (2 * held[order] + 1))).astype(np.int64)
    asked = [(number[places], weight[number[places]] * counts) for places, counts in items.asked]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for batch in batches:
            for low in range(0, batch.num_rows, DOCUMENTS_PER_TRIE):
                part = batch.slice(low, DOCUMENTS_PER_TRIE)
                found, first = ragged(part.column(2))
                m = 25 + 75 * np.asarray(part.column(1)) * n // total
                trie = Trie(np.asarray(part.column(0)), m, number[found], ragged(part.column(3))[0], first.astype(np.int64), width)
                best = [trie.best(*item, k, known) if len(item[0]) else known for item, known in zip(asked, best)]
        for item, (doc_ids, scores) in enumerate(best):
            if len(doc_ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(doc_ids), item, np.int32)), pa.array(doc_ids), pa.array(scores)], ["item", "doc_id", "score"])
        give_back_memory()

    matching = vectors.where("size(terms) > 0 and doc_id is not null")
    found = matching.mapInArrow(run, "item int, doc_id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = docs.sparkSession.createDataFrame(list(enumerate(items.ids)), "item int, item_id bigint")
    return ranked.join(F.broadcast(ids), "item").select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents with the highest scores above 0 for each item, ties by ascending doc_id.

    A term weighs floor(1000 ln((2N + 2) / (2 df + 1))) over the N documents that have
    any term.  Repeated terms of an item count as often; every row of ``items`` is
    answered for itself, also where ids repeat.  Null texts have no terms; documents
    without a doc_id count in N and df but are not returned.  Items are answered
    ``ITEMS_PER_PASS`` at a time, each pass over all documents.
    """
    count = items.count()
    passes = count // ITEMS_PER_PASS + 1
    dealt = items.select(F.col("item_id").cast("bigint"), "text")
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    result = None
    for i in range(passes):
        rows = [tuple(row) for row in dealt.where(share == i).collect()]  # about ITEMS_PER_PASS rows
        found = search(docs, rows, k)
        result = found if result is None else result.unionByName(found)
    return result
