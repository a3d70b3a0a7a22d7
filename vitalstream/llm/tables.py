"""Corpus tables, intermediate tables in the shared folder, and groups of sorted Arrow rows."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalstream.session import new_work_dir
from vitalstream.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to the shared folder and reads it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs only its own tasks.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(rows: DataFrame) -> DataFrame:
    """Marks one side of a join of two tables that grow with the corpus.

    Both are then shuffled at every size, and a plan tried on little data is the plan for much.
    """
    return rows.hint("merge")


def give_back_memory() -> None:
    """Returns what a finished task has freed to the system; the worker lives on, and the next task may need little."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | pa.Table], schema: str | StructType) -> DataFrame:
    """Applies ``function`` to each Arrow batch of ``df``; a finished task gives its memory back, since workers live on."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = function(batch)
                yield from out.to_batches() if isinstance(out, pa.Table) else [out]
                del out
        give_back_memory()

    return df.mapInArrow(run, schema)


class IdFilter:
    """A bitmap of document ids: false for most ids outside the given ones, true for all of them.

    It spares a shuffle of all texts when few are wanted.  It takes one megabyte, or 32
    for more than half a million ids; with hundreds of millions it only lets more through.
    """

    SIZES = 8_388_593, 268_435_399  # primes, so that evenly spaced ids spread

    def __init__(self, ids: DataFrame):
        self.bits = self.SIZES[ids.count() > self.SIZES[0] // 16]
        place = F.pmod(F.col(ids.columns[0]), F.lit(self.bits))
        words = ids.select(F.floor(place / 64).alias("word"), (place % 64).cast("int").alias("bit")).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit)) as bits"))
        self.words = np.zeros(self.bits // 64 + 1, np.int64)
        found = words.where("word is not null").toPandas()  # at most bits / 64 rows
        self.words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)

    def __call__(self, ids: pa.Array) -> pa.Array:
        place = np.asarray(ids.fill_null(0)) % self.bits
        return pa.array((self.words[place // 64] >> (place % 64) & 1).astype(bool))


def groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Splits rows that arrive sorted by ``keys`` into one table per key; only the current group is held."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [batch.column(batch.schema.get_field_index(k)) for k in keys]
        change = np.zeros(batch.num_rows, dtype=bool)
        for column in columns:
            change[1:] |= np.asarray(pc.not_equal(column[1:], column[:-1]))
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for low, high in zip(cuts[:-1], cuts[1:]):
            if held and (low or tuple(c[0].as_py() for c in columns) != last):
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(low, high - low))
        last = tuple(c[batch.num_rows - 1].as_py() for c in columns)
    if held:
        yield pa.concat_tables(held)


def ragged(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column end to end, and each row's start (n + 1 entries)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.asarray(column.offsets)
    return np.asarray(column.values)[offsets[0]:offsets[-1]], offsets - offsets[0]


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``ragged``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
