"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Each document keeps a bottom-k sketch: the k smallest hashes of its shingles.
Documents that share retained values meet through inverted lists, the overlap of
their sketches estimates the similarity, and the full shingle sets decide.

Two rules keep the work near the size of the input without losing a link:

* A document is listed only under its rarest retained values, just so many that
  two similar documents must share one of them.
* Documents of one list are compared inside blocks rather than as pairs of rows.
  Every document joins the family of the first document of its lists, in each of three
  random orders; a family is cut into blocks of bounded size, each pair of blocks meets
  in one task, and what leaves the task is at most one link per document.  The few
  pairs of one list that share no family are joined as rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstream.llm import hashing
from vitalstream.llm.components import components
from vitalstream.llm.tables import IdFilter, give_back_memory, groups, lists, map_batches, ragged, shuffled, stored

SKETCH = 32
# Fewest retained values that two documents at the threshold of 0.8 share, but for a chance
# of about 1e-9, when a sketch does not hold the whole set.
SHARED = 10
BLOCK_DOCUMENTS = 512
ORDERS = 3
LAST = np.iinfo(np.int64).max


def shingle_sets(docs: DataFrame, width: int, wanted: IdFilter) -> DataFrame:
    """(doc_id, shingles): the sorted distinct shingle hashes of each text whose id passes ``wanted``."""

    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.filter(wanted(batch.column(0)))
        found, sizes = [np.zeros(0, np.int64)], []
        for values in distinct(batch.column(1), width):
            found.append(values)
            sizes.append(len(values))
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        return pa.RecordBatch.from_arrays([batch.column(0), lists(np.concatenate(found), offsets)], ["doc_id", "shingles"])

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), sets, "doc_id bigint, shingles array<bigint>")


def distinct(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for low in range(0, len(texts), 512):
        values, first = hashing.shingles(hashing.words(*hashing.text_buffer(texts[low:low + 512])), width)
        values = values.view(np.int64)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(values[a:b])


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, key_a, key_b, sketch, marks); equal sets have equal keys.

    ``marks`` are 256 bits as four numbers, one bit set for each retained value.
    """

    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, keys, kept, marks = [], [], [], []
        for values in distinct(batch.column(1), width):
            one = hashing.mix(values.view(np.uint64))
            keys.append((one.sum(), hashing.mix(one).sum()))
            sizes.append(len(values))
            kept.append(values[:SKETCH].copy())  # a view would hold the whole set
            bits = np.zeros(256, bool)
            bits[kept[-1] & 255] = True
            marks.append(np.packbits(bits).view(np.int64))
        keys = np.array(keys, np.uint64).view(np.int64)
        offsets = np.concatenate([[0], np.cumsum(np.minimum(sizes, SKETCH))])
        columns = [batch.column(0), pa.array(sizes, pa.int64()), keys[:, 0].copy(), keys[:, 1].copy(), lists(np.concatenate(kept), offsets), lists(np.concatenate(marks), np.arange(len(marks) + 1) * 4)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "n_shingles", "key_a", "key_b", "sketch", "marks"])

    schema = "doc_id bigint, n_shingles bigint, key_a bigint, key_b bigint, sketch array<bigint>, marks array<bigint>"
    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), sketch, schema)


def least_shared(size: Column, percent: int) -> Column:
    """How many retained values a document of ``size`` shingles shares with any similar one."""
    return F.when(size * 100 <= SKETCH * percent, F.ceil(size * percent / 100)).otherwise(F.lit(SHARED)).cast("int")


def similar_sizes(a: str, b: str, percent: int) -> Column:
    return F.expr(f"least({a}, {b}) * 100 >= greatest({a}, {b}) * {percent}")


def postings(seen: DataFrame, percent: int) -> DataFrame:
    """(value, doc_id, n_shingles): the inverted lists of two and more documents."""
    entries = stored(seen.select("doc_id", "n_shingles", F.explode("sketch").alias("value")), "sketch-values")
    common = stored(entries.groupBy("value").agg(F.count("*").alias("df")).where("df > 1"), "sketch-common")
    shared = entries.join(shuffled(common), "value").groupBy("doc_id", "n_shingles").agg(
        F.array_sort(F.collect_list(F.struct("df", "value"))).alias("shared")  # at most SKETCH values
    )
    retained = F.least("n_shingles", F.lit(SKETCH)).cast("int")
    # The values that no other document has come first in the order by rarity.
    room = retained - least_shared(F.col("n_shingles"), percent) + 1 - (retained - F.size("shared"))
    return shared.where(room > 0).select(
        F.explode(F.slice("shared", 1, F.least(room, F.size("shared")))).alias("e"), "doc_id", "n_shingles"
    ).select("e.value", "doc_id", "n_shingles")


def families(listed: DataFrame, single: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The family of each listed document in every order, and the postings with the first document of their list.

    The first table is (doc_id, n_shingles, families, marks), the second (value, doc_id,
    head), ``head`` in the first order.
    """
    first = [F.min(F.struct(F.xxhash64(F.lit(i), "doc_id"), "doc_id")).alias(f"head_{i}") for i in range(ORDERS)]
    heads = stored(listed.groupBy("value").agg(*first, F.count("*").alias("n")).where("n > 1").drop("n"), "list-heads")
    headed = stored(listed.join(shuffled(heads), "value"), "headed-lists")
    least = headed.groupBy("doc_id").agg(F.array(*(F.min(f"head_{i}")["doc_id"] for i in range(ORDERS))).alias("families"))
    own = stored(least.join(shuffled(single.select("doc_id", "n_shingles", "marks")), "doc_id"), "families")
    return own, headed.select("value", "doc_id", F.col("head_0.doc_id").alias("head"))


def pairs_between_families(own: DataFrame, listed: DataFrame, percent: int) -> DataFrame:
    """(a, b): documents of one list that share no family, are alike in size and may share enough retained values.

    The documents whose family is that of the list's head need no pairing with one
    another, so the join goes from the others to all.  Shared values set shared marks,
    except where two values of a document fall on one mark.
    """
    marked = F.expr("bit_count(marks[0]) + bit_count(marks[1]) + bit_count(marks[2]) + bit_count(marks[3])")
    needed, doubled = least_shared(F.col("n_shingles"), percent), F.least("n_shingles", F.lit(SKETCH)) - marked
    columns = ["doc_id", "n_shingles", "needed", "doubled", *(f"family_{i}" for i in range(ORDERS)), *(f"mark_{i}" for i in range(4))]
    flat = own.withColumn("needed", needed).withColumn("doubled", doubled.cast("int")).select(
        "*", *(F.col("families")[i].alias(f"family_{i}") for i in range(ORDERS)), *(F.col("marks")[i].alias(f"mark_{i}") for i in range(4)))
    rows = stored(listed.join(shuffled(flat.select(columns)), "doc_id"), "lists-by-family")
    a = rows.where("family_0 <> head").select("value", *(F.col(c).alias(f"{c}_a") for c in columns))
    b = rows.select("value", "head", *(F.col(c).alias(f"{c}_b") for c in columns))
    apart = " and ".join(f"family_{i}_a <> family_{i}_b" for i in range(ORDERS)) + " and (family_0_b = head or doc_id_a < doc_id_b)"
    common = " + ".join(f"bit_count(mark_{i}_a & mark_{i}_b)" for i in range(4))
    enough = f"{common} >= greatest(needed_a, needed_b) - least(doubled_a, doubled_b)"
    found = a.join(shuffled(b), "value").where(F.expr(apart) & similar_sizes("n_shingles_a", "n_shingles_b", percent) & F.expr(enough))
    return found.select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()


def members(own: DataFrame) -> DataFrame:
    """(level, family, earlier, doc_id): a row for each order.

    ``earlier`` holds the document's families in the orders before: two documents that
    share one of those are compared there.
    """
    earlier = F.transform(F.sequence(F.lit(0), F.lit(ORDERS - 2)), lambda i: F.when(i < F.col("level"), F.get("families", i)).otherwise(F.col("doc_id")))
    return own.select("doc_id", "families", F.posexplode("families").alias("level", "family")).select("level", "family", earlier.alias("earlier"), "doc_id")


def in_blocks(rows: DataFrame) -> DataFrame:
    """Repeats each row (level, family, doc_id, ...) for every pair of blocks of its family that holds it.

    Families of one document have nothing to compare and are left out.
    """
    blocks = F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks")
    sizes = stored(rows.groupBy("level", "family").agg(blocks, F.count("*").alias("n")).where("n > 1").drop("n"), "family-sizes")
    block = F.expr("cast(pmod(xxhash64(doc_id, 1), blocks) as int)")
    others = F.expr("filter(sequence(0, blocks - 1), x -> x <> block)")
    dealt = rows.join(shuffled(sizes), ["level", "family"]).withColumn("block", block)
    other = F.explode(F.when(F.col("blocks") > 1, others).otherwise(F.array(F.lit(0))))
    return dealt.withColumn("other", other).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("blocks", "block", "other")


def overlaps(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many values each two rows of a ragged array of sets share."""
    n = len(first) - 1
    if n == 2:
        both = len(np.intersect1d(values[:first[1]], values[first[1]:], assume_unique=True))
        return np.array([[first[1], both], [both, first[2] - first[1]]])
    own = np.repeat(np.arange(n), np.diff(first))
    _, at, count = np.unique(values, return_inverse=True, return_counts=True)
    kept = count[at] > 1
    number = np.cumsum(count > 1) - 1
    own, at = own[kept], number[at[kept]]
    order = np.argsort(at, kind="stable")
    own, at = own[order], at[order]
    shared = np.zeros((n, n), np.float32)
    for low in range(0, int(at[-1]) + 1 if len(at) else 0, 4096):
        a, b = np.searchsorted(at, [low, low + 4096])
        part = np.zeros((n, min(4096, int(at[-1]) + 1 - low)), np.float32)
        part[own[a:b], at[a:b] - low] = 1
        shared += part @ part.T
    shared = shared.astype(np.int64)
    np.fill_diagonal(shared, np.diff(first))
    return shared


def maybe_similar(values: np.ndarray, first: np.ndarray, sizes: np.ndarray, earlier: np.ndarray, percent: int) -> np.ndarray:
    """Rows whose similarity to another row, estimated on the union of both sketches, may reach the threshold.

    Rows that agree in a column of ``earlier`` are not compared.
    """
    shared, n = overlaps(values, first), len(sizes)
    last = np.where(sizes > SKETCH, values[first[1:] - 1], LAST)
    below = np.empty((n, n), np.int64)  # values of row i up to the last one of row j
    for i in range(n):
        below[i] = np.searchsorted(values[first[i]:first[i + 1]], last, side="right")
    union = below + below.T - shared
    t = percent / 100
    whole = (sizes[:, None] <= SKETCH) & (sizes <= SKETCH)
    slack = np.where(whole, 1e-9, 7 * np.sqrt(union * t * (1 - t)))
    alike = (shared >= union * t - slack) & (np.minimum(sizes[:, None], sizes) * 100 >= np.maximum(sizes[:, None], sizes) * percent)
    np.fill_diagonal(alike, False)
    for families in earlier.T:
        alike &= families[:, None] != families
    return alike.any(axis=1)


def linked(values: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each row, the first row that a chain of similar rows leads to."""
    shared, sizes = overlaps(values, first), np.diff(first)
    alike = shared * 100 >= (sizes[:, None] + sizes - shared) * percent
    label = np.arange(len(sizes))
    while True:
        new = np.where(alike, label, len(label)).min(axis=1)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


BLOCK_KEY = ["level", "family", "low", "high"]


def by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition(*BLOCK_KEY).sortWithinPartitions(*BLOCK_KEY, "doc_id")


def estimated(rows: DataFrame, percent: int) -> DataFrame:
    """(level, family, doc_id) of the documents that may have a similar one in their family."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, BLOCK_KEY):
            if len(group) > 1:
                values, first = ragged(group["sketch"])
                earlier = ragged(group["earlier"])[0].reshape(len(group), -1)
                kept = maybe_similar(values, first, np.asarray(group["n_shingles"]), earlier, percent)
                yield from group.select(["level", "family", "doc_id"]).filter(pa.array(kept)).to_batches()
        give_back_memory()

    return by_block(rows).mapInArrow(run, "level int, family bigint, doc_id bigint").distinct()


def links(rows: DataFrame, percent: int) -> DataFrame:
    """(a, b): each document of a block and the first one that similar documents of the block lead to."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, BLOCK_KEY):
            if len(group) > 1:
                ids = np.asarray(group["doc_id"])
                to = ids[linked(*ragged(group["shingles"]), percent)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[to != ids]), pa.array(to[to != ids])], ["a", "b"])
        give_back_memory()

    return by_block(rows).mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per row of ``docs`` (doc_id, text).

    Documents are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more (at least 0.8, for which the sketches are
    sized).  ``component_id`` is the smallest doc_id that links lead to, and ``kept``
    marks that document.  A text without words, or null, has no shingles and no
    links.  Rows that repeat a doc_id count as one document with the links of each.
    A row without doc_id is linked with nothing, and kept.
    """
    if percent < 80:
        raise ValueError("the sketches find links from a similarity of 0.8 on")
    seen = stored(sketches(docs, width), "sketches")
    filled = seen.where("n_shingles > 0 and doc_id is not null")
    equal = stored(filled.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n"), "equal-sets")
    twins = stored(filled.select("doc_id", "key_a", "key_b").join(equal, ["key_a", "key_b"]).where("doc_id <> b").select(F.col("doc_id").alias("a"), "b"), "equal-links")
    single = filled.join(twins.select(F.col("a").alias("doc_id")), "doc_id", "left_anti").select("doc_id", "n_shingles", "sketch", "marks")

    own, listed = families(stored(postings(single, percent), "lists"), single)
    between = pairs_between_families(own, listed, percent)
    sketch = single.select("doc_id", "n_shingles", "sketch")
    for side in "ab":
        between = between.join(shuffled(sketch.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))), side)
    enough = F.size(F.array_intersect("sketch_a", "sketch_b")) >= F.greatest(least_shared(F.col("n_a"), percent), least_shared(F.col("n_b"), percent))
    between = stored(between.where(enough).select("a", "b"), "pairs")
    alike = stored(estimated(in_blocks(members(own)).join(shuffled(sketch), "doc_id"), percent), "members")

    # Pairs are blocks of two.
    pairs = between.select(F.lit(ORDERS).alias("level"), F.col("a").alias("family"), F.explode(F.array("a", "b")).alias("doc_id"), F.col("b").alias("low"), F.lit(0).alias("high"))
    blocks = stored(in_blocks(alike).unionByName(pairs), "blocks")
    sets = stored(shingle_sets(docs, width, IdFilter(blocks.select("doc_id"))), "shingle-sets")
    found = components(twins.unionByName(links(blocks.join(shuffled(sets), "doc_id"), percent)))

    component = F.coalesce("component", "doc_id")
    return seen.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
