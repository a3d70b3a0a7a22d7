"""Short codes for vectors: each vector is cut into parts, and each part is written as the nearest entry of a codebook.

The codebooks are fitted by Lloyd's method in whole numbers, over all vectors.  Between
rounds every part keeps its entry and the exact distance to it.  Where that entry did
not move, only entries that did can have come nearer, so just those are compared;
where it moved, all entries are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstream.llm.tables import map_batches, stored

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Larger components (after scaling) could overflow a distance in 64 bits.
LARGEST = 1 << 26

BLOCK = "vec_ids array<bigint>, labels array<string>, vectors array<int>, codes binary, distances array<bigint>, sums array<bigint>, counts array<bigint>"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector): floor(scale * x) of each component; the label is kept as text.

    Vectors that are null or empty, or hold null or non-finite components, are left out.
    A component beyond 2**26 after scaling stops the job.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    label = F.col("label").cast("string") if "label" in vectors.columns else F.lit(None).cast("string")
    scaled = F.transform(x, lambda v: F.when(F.abs(v * scale) <= LARGEST, F.floor(v * scale)).otherwise(F.raise_error(F.lit("vector component too large"))).cast("int"))
    kept = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    return kept.select(F.col("vec_id").cast("bigint"), label.alias("label"), scaled.alias("vector"))


def nearest(parts: np.ndarray, book: np.ndarray, moved: np.ndarray, codes: np.ndarray, distances: np.ndarray) -> None:
    """Updates ``codes`` and ``distances`` of one part position after the entries marked in ``moved`` changed.

    Ties go to the lower entry.
    """
    def compare(rows: np.ndarray | slice, entries: np.ndarray) -> None:
        best, least = codes[rows], distances[rows]
        for entry in entries:
            gap = parts[rows] - book[entry]
            distance = np.einsum("ij,ij->i", gap, gap)
            closer = (distance < least) | (distance == least) & (entry < best)
            best, least = np.where(closer, entry, best), np.where(closer, distance, least)
        codes[rows], distances[rows] = best, least

    changed = np.flatnonzero(moved)
    if not len(changed):
        return
    anew = moved[codes]
    compare(np.flatnonzero(~anew), changed)
    rows = np.flatnonzero(anew)
    distances[rows] = np.iinfo(np.int64).max
    compare(rows, np.arange(len(book)))


def assigned(blocks: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The blocks after one assignment, with the sum and number of the parts that each entry got."""
    parts, entries, width = books.shape

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, new = batch.select(["vec_ids", "labels", "vectors"]), []
        for vectors, codes, distances in zip(*(batch.column(c) for c in ("vectors", "codes", "distances"))):
            vectors = np.asarray(vectors.values).astype(np.int64).reshape(-1, parts, width)
            codes = np.frombuffer(codes.as_py(), np.uint8).astype(np.int64).reshape(parts, -1)
            distances = np.array(distances.values).reshape(parts, -1)
            sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
            for p in range(parts):
                nearest(vectors[:, p], books[p], moved[p], codes[p], distances[p])
                np.add.at(sums[p], codes[p], vectors[:, p])
                counts[p] = np.bincount(codes[p], minlength=entries)
            new.append((codes.astype(np.uint8).tobytes(), distances.ravel(), sums.ravel(), counts.ravel()))
        columns = [pa.array(c, batch.schema.field(name).type) for c, name in zip(zip(*new), ("codes", "distances", "sums", "counts"))]
        return pa.RecordBatch.from_arrays([*kept.columns, *columns], batch.schema.names)

    return map_batches(blocks, run, BLOCK)


def totals(blocks: DataFrame, column: str) -> np.ndarray:
    """The sum of an array column over all blocks, place by place; the arrays are as long as the codebooks."""
    rows = blocks.select(F.posexplode(column).alias("place", "value")).groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(rows)], np.int64)


def gathered(vectors: DataFrame, parts: int) -> DataFrame:
    """Vectors in blocks of one Arrow batch each; every part starts at entry 0 with no distance known."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        n = batch.num_rows
        values = batch.column(2).flatten()
        if len({*np.diff(np.asarray(batch.column(2).offsets)).tolist(), len(values) // n}) > 1:
            raise ValueError("vectors differ in length")
        columns = [
            pa.array([batch.column(0)], pa.list_(pa.int64())), pa.array([batch.column(1)], pa.list_(pa.string())), pa.array([values], pa.list_(pa.int32())),
            pa.array([bytes(parts * n)]), pa.array([np.full(parts * n, np.iinfo(np.int64).max)], pa.list_(pa.int64())),
            pa.array([[]], pa.list_(pa.int64())), pa.array([[]], pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["vec_ids", "labels", "vectors", "codes", "distances", "sums", "counts"])

    return map_batches(vectors.select("vec_id", "label", "vector"), run, BLOCK)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, codes, error) for each of ``vectors`` (vec_id, label, vector), and the codebooks (part, entry, component).

    The codebooks start as the parts of the vectors with the lowest vec_ids (fewer than
    ``entries`` if there are not as many vectors).  In each round every part takes its
    nearest entry, ties to the lower one, and each entry becomes the floor of the mean of
    its parts; an unused entry stays.  Then parts are assigned once more.  ``codes`` holds
    an entry number per part and ``error`` the summed squared distances.  All vectors must
    have one length, a multiple of ``parts``.  An empty table gives no rows and empty
    codebooks.
    """
    first = vectors.orderBy("vec_id", "vector").select("vector").limit(entries).collect()
    if not first:
        return vectors.select("vec_id", "label", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("bigint").alias("error")), np.zeros((parts, 0, 0), np.int64)
    books = np.array([row["vector"] for row in first], np.int64)
    if books.shape[1] % parts:
        raise ValueError(f"vectors of {books.shape[1]} components cannot be cut into {parts} equal parts")
    books = np.ascontiguousarray(books.reshape(len(first), parts, -1).transpose(1, 0, 2))
    moved = np.ones(books.shape[:2], bool)
    blocks = gathered(vectors, parts)
    for _ in range(rounds):
        blocks = stored(assigned(blocks, books, moved), "vector-codes")
        sums, counts = totals(blocks, "sums").reshape(books.shape), totals(blocks, "counts").reshape(books.shape[:2])
        means = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books)
        moved = (means != books).any(axis=2)
        books = means
    blocks = stored(assigned(blocks, books, moved), "vector-codes")

    def spread(batch: pa.RecordBatch) -> pa.Table:
        out = []
        for ids, labels, codes, distances in zip(*(batch.column(c) for c in range(4))):
            n = len(ids)
            entry = np.frombuffer(codes.as_py(), np.uint8).reshape(parts, n).T.astype(np.int32)
            error = np.asarray(distances.values).reshape(parts, n).sum(axis=0)
            offsets = pa.array(np.arange(0, n * parts + 1, parts), pa.int32())
            out.append(pa.table({"vec_id": ids.values, "label": labels.values, "codes": pa.ListArray.from_arrays(offsets, pa.array(entry.ravel())), "error": error}))
        return pa.concat_tables(out)

    rows = blocks.select("vec_ids", "labels", "codes", "distances")
    return map_batches(rows, spread, "vec_id bigint, label string, codes array<int>, error bigint"), books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_error(codes: DataFrame) -> DataFrame:
    """Adds ``label_error``, the error summed over all vectors with the same label; those without one count together.

    The sums are written first, so that Spark knows their size: it sends few to every
    task and shuffles many, splitting a label that holds much of the table.
    """
    sums = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "of")
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of")), "left").drop("of")
