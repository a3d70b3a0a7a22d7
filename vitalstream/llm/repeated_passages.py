"""Passages that repeat across a corpus, by sparse suffix arrays.

Keeping every suffix of every text would multiply the corpus.  Instead only suffixes
at minimiser positions are kept: a word position is one if the hash of the words from
it on is the smallest within some window.  The choice depends on content alone, so a
repeated passage has the same positions wherever it stands.  Around suffixes that start
with the same words in several documents, every run of ``MIN_WORDS`` words is matched
with the first of its kind; matches that continue one another are joined.  Repeats
within one document are found beforehand, over all of its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstream.llm import hashing
from vitalstream.llm.tables import IdFilter, map_batches, shuffled, stored

MIN_WORDS = 50
SEED_WORDS = 8  # words whose hash decides on a position
WINDOW = 21
CONTEXT = MIN_WORDS - WINDOW + 1  # words by which suffixes are compared: they fit into any passage of MIN_WORDS


def sliding(values: np.ndarray, width: int, smaller: bool) -> np.ndarray:
    """The least (or largest) of each ``width`` values from each place on."""
    pick, out, have = np.minimum if smaller else np.maximum, values, 1
    while have < width:
        step = min(have, width - have)
        out = np.concatenate([pick(out[:-step], out[step:]), out[-step:]]) if len(out) > step else out
        have += step
    return out


def anchors(found: hashing.Words) -> np.ndarray:
    """Word numbers of the minimisers that ``CONTEXT`` words of their text follow."""
    seeds = hashing.windows(found.hashes, SEED_WORDS) >> np.uint64(1)
    n = len(seeds)
    if n < MIN_WORDS:
        return np.zeros(0, np.int64)
    least = sliding(seeds, WINDOW, True) + np.uint64(1)
    last = np.repeat(found.first[1:], np.diff(found.first))  # end of each word's text
    place = np.arange(n)
    least[place + WINDOW + SEED_WORDS - 1 > last] = 0
    # A position is chosen if it is the least of any of the windows that hold it.
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint64), least])
    chosen = sliding(padded, WINDOW, False)[:n] == seeds + np.uint64(1)
    return np.flatnonzero(chosen & (place + CONTEXT <= last))


def suffixes(docs: DataFrame) -> DataFrame:
    """(suffix, doc_id, start, run): hash of a suffix's first words, its word number, and how many equal ones follow word by word."""

    def run(batch: pa.RecordBatch) -> pa.Table:
        out = []
        for low in range(0, batch.num_rows, 512):
            found = hashing.words(*hashing.text_buffer(batch.column(1)[low:low + 512]))
            at = anchors(found)
            keys = hashing.windows(found.hashes, CONTEXT)[at].view(np.int64)
            doc = np.searchsorted(found.first, at, side="right") - 1
            again = np.zeros(len(at), bool)
            again[1:] = (keys[1:] == keys[:-1]) & (at[1:] == at[:-1] + 1) & (doc[1:] == doc[:-1])
            heads = np.flatnonzero(~again)
            runs = np.diff(np.append(heads, len(at)))
            ids = batch.column(0)[low:low + 512].take(pa.array(doc[heads]))
            start = (at - found.first[doc])[heads]
            out.append(pa.table([pa.array(keys[heads]), ids, pa.array(start, pa.int32()), pa.array(runs, pa.int32())], names=["suffix", "doc_id", "start", "run"]))
        return pa.concat_tables(out)

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), run, "suffix bigint, doc_id bigint, start int, run int")


def earlier_runs(found: hashing.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the ``MIN_WORDS`` words from each word on, whether the text has so many, and where it last had the same (or -1)."""
    keys = hashing.windows(found.hashes, MIN_WORDS)
    sizes = np.diff(found.first)
    whole = np.arange(len(keys)) + MIN_WORDS <= np.repeat(found.first[1:], sizes)
    at = np.flatnonzero(whole)
    own = hashing.mix(keys[at] + np.repeat(hashing.mix(np.arange(len(sizes), dtype=np.uint64)), sizes)[at])
    order = np.argsort(own, kind="stable")
    same = own[order[1:]] == own[order[:-1]]
    before = np.full(len(keys), -1)
    before[at[order[1:][same]]] = at[order[:-1][same]]
    return keys.view(np.int64), whole, before


def code_points(data: np.ndarray, offsets: np.ndarray, found: hashing.Words) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in code points of its text."""
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    base = np.repeat(points[offsets[:-1]], np.diff(found.first))
    return points[found.starts] - base, points[found.ends] - base


PASSAGE = "doc_id bigint, start bigint, end bigint, n_words int, first_id bigint, first_start bigint"


def repeats_within(docs: DataFrame) -> DataFrame:
    """Passages that stand earlier in the same document, each with the nearest such place."""

    def run(batch: pa.RecordBatch) -> pa.Table:
        out = []
        for low in range(0, batch.num_rows, 512):
            data, offsets = hashing.text_buffer(batch.column(1)[low:low + 512])
            found = hashing.words(data, offsets)
            starts, ends = code_points(data, offsets, found)
            _, _, before = earlier_runs(found)
            at = np.flatnonzero(before >= 0)
            shift, doc = at - before[at], np.searchsorted(found.first, at, side="right") - 1
            new = np.ones(len(at), bool)
            new[1:] = (at[1:] > at[:-1] + MIN_WORDS) | (shift[1:] != shift[:-1]) | (doc[1:] != doc[:-1])
            heads = np.flatnonzero(new)
            begin, last = at[heads], at[np.append(heads, len(at))[1:] - 1] + MIN_WORDS - 1
            ids = batch.column(0)[low:low + 512].take(pa.array(doc[heads]))
            out.append(pa.table([ids, pa.array(starts[begin]), pa.array(ends[last]), pa.array(last - begin + 1, pa.int32()), ids, pa.array(starts[begin - shift[heads]])],
                                names=["doc_id", "start", "end", "n_words", "first_id", "first_start"]))
        return pa.concat_tables(out)

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), run, PASSAGE)


def candidate_runs(docs: DataFrame) -> DataFrame:
    """(run, doc_id, word, start, length): the runs of ``MIN_WORDS`` words around suffixes that several documents have, each document's first of a kind.

    ``run`` is the hash of the words, ``word`` the number of the first one; ``start``
    and ``length`` are code points.
    """
    kept = stored(suffixes(docs), "suffixes")
    shared = kept.groupBy("suffix").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").select("suffix")
    places = kept.join(shuffled(stored(shared, "shared-suffixes")), "suffix").groupBy("doc_id").agg(F.collect_set(F.struct("start", "run")).alias("places"))
    asked = stored(places, "places")

    def run(batch: pa.RecordBatch) -> pa.Table:
        out = []
        for low in range(0, batch.num_rows, 512):
            data, offsets = hashing.text_buffer(batch.column(1)[low:low + 512])
            found = hashing.words(data, offsets)
            listed = batch.column(2)[low:low + 512]
            counts = np.diff(np.asarray(listed.offsets))
            ranges = listed.flatten()
            text = np.repeat(found.first[:-1], counts)
            start = text + np.asarray(ranges.field("start"))
            # Any run of MIN_WORDS words has a suffix among its first WINDOW words.
            change = np.zeros(len(found.hashes) + 1, np.int64)
            np.add.at(change, np.maximum(start - WINDOW + 1, text), 1)
            np.add.at(change, start + np.asarray(ranges.field("run")), -1)
            keys, whole, before = earlier_runs(found)
            at = np.flatnonzero((np.cumsum(change)[:-1] > 0) & whole & (before < 0))
            starts, ends = code_points(data, offsets, found)
            doc = np.searchsorted(found.first, at, side="right") - 1
            out.append(pa.table([pa.array(keys[at]), batch.column(0)[low:low + 512].take(pa.array(doc)), pa.array(at - found.first[doc], pa.int32()),
                                 pa.array(starts[at], pa.int32()), pa.array(ends[at + MIN_WORDS - 1] - starts[at], pa.int32())], names=["run", "doc_id", "word", "start", "length"]))
        return pa.concat_tables(out)

    wanted = IdFilter(asked.select("doc_id"))
    texts = map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), lambda b: b.filter(wanted(b.column(0))), "doc_id bigint, text string")
    return map_batches(texts.join(shuffled(asked), "doc_id").select("doc_id", "text", "places"), run, "run bigint, doc_id bigint, word int, start int, length int")


def pair(high: Column | str, low: Column | str) -> Column:
    """Two counts in one number, ordered by the first; shuffled rows take eight bytes for a number of any size."""
    high, low = (F.col(c) if isinstance(c, str) else c for c in (high, low))
    return F.shiftleft(high.cast("bigint"), 32).bitwiseOR(low.cast("bigint"))


def halves(numbers: Column | str) -> tuple[Column, Column]:
    """The two counts of a ``pair``."""
    numbers = F.col(numbers) if isinstance(numbers, str) else numbers
    return F.shiftright(numbers, 32), numbers.bitwiseAND(F.lit(0xFFFFFFFF))


def repeats_between(docs: DataFrame) -> DataFrame:
    """Passages that stand in an earlier document too, each with the first such place."""
    runs = stored(candidate_runs(docs), "runs").select("run", "doc_id", pair("word", "start").alias("place"), "length")
    shared = runs.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("most"), F.min_by("place", "doc_id").alias("first")).where("first_id < most")
    first_word, first_start = halves("first")
    first = stored(shared.select("run", "first_id", first_word.cast("int").alias("word"), first_start.cast("int").alias("start")), "first-runs")
    found = runs.join(shuffled(first.select("run", "first_id", pair("word", "start").alias("first"))), "run").where("doc_id <> first_id")
    word, start = halves("place")
    hits = found.select("doc_id", "first_id", (word - first_word).alias("shift"), "place", pair("length", first_start).alias("extent"))
    line = Window.partitionBy("doc_id", "first_id", "shift").orderBy("place")
    apart = F.coalesce(word > halves(F.lag("place").over(line))[0] + MIN_WORDS, F.lit(False))
    joined = hits.withColumn("apart", apart.cast("int")).withColumn("stretch", F.sum("apart").over(line)).groupBy("doc_id", "first_id", "shift", "stretch")
    length, earlier = halves("extent")
    return joined.agg(
        F.min(start).alias("start"), F.max(start + length).alias("end"), (F.max(word) - F.min(word) + MIN_WORDS).cast("int").alias("n_words"), F.min(earlier).alias("first_start"),
    ).select("doc_id", "start", "end", "n_words", "first_id", "first_start")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, n_words, first_id, first_start): passages of ``docs`` (doc_id, text) that stand earlier too.

    ``start`` and ``end`` are code points, the end exclusive.  ``first_id`` and
    ``first_start`` name the earlier place: the nearest in the document itself, or else
    the first by doc_id and position.  Every run of ``MIN_WORDS`` words that stands
    earlier is covered; words are compared without regard to case and white space.
    Overlapping rows of one document tell of several earlier places.  Null and short
    texts and rows without doc_id have none.  Rows that repeat a doc_id are taken for
    copies of one document.
    """
    named = docs.where("doc_id is not null")
    return repeats_within(named).distinct().unionByName(repeats_between(named))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every passage that stands earlier cut out of ``text``; other columns stay, ``n_chars`` is counted anew.

    Only documents that have such passages are joined with them; the others stay where they lie.
    """
    spans = stored(repeated_passages(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("cut")), "cuts")
    wanted, at = IdFilter(spans.select("doc_id")), docs.columns.index("doc_id")
    whole = map_batches(docs, lambda b: b.filter(pc.invert(wanted(b.column(at)))), docs.schema)
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    touched = map_batches(docs, lambda b: b.filter(wanted(b.column(at))), docs.schema).select("doc_id", "text", F.struct(F.lit(0), *others).alias("others"))
    # The pieces between the cut passages, in order.
    kept = """aggregate(array_sort(cut), struct(cast(0 as bigint) as at, '' as text),
              (s, c) -> struct(greatest(s.at, c.end) as at,
                               if(c.start > s.at, concat(s.text, substring(text, cast(s.at + 1 as int), cast(c.start - s.at as int))), s.text) as text),
              s -> concat(s.text, substring(text, cast(s.at + 1 as int))))"""
    text = F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.expr(kept))
    joined = touched.join(shuffled(spans), "doc_id", "left").withColumn("text", text).drop("cut")
    columns = {c: F.col(f"others.{c}") for c in others} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in others:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
        whole = whole.withColumn("n_chars", columns["n_chars"])
    return whole.unionByName(joined.select(*[columns[c].alias(c) for c in docs.columns]))
