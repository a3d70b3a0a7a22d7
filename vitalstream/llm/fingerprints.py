"""Document fingerprints by one-permutation MinHash.

The hashes of a text's five-word shingles fall into bins, and each bin keeps its
smallest.  An empty bin borrows from a filled one, which it finds by trying all bins
in an order of its own, the same for every text.  Four low-order bits of each bin
are stored, one hexadecimal digit a bin; since unlike bins agree by chance once in
sixteen times, the likeness of two fingerprints is corrected for that.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from vitalstream.llm import hashing
from vitalstream.llm.tables import map_batches

BINS = 512
BITS = 4
DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def _attempts() -> np.ndarray:
    """[filled, empty]: at which attempt an empty bin tries a filled one; each bin's order is a random full cycle."""
    rng = np.random.default_rng(2017)
    step, start = rng.integers(0, BINS // 2, BINS) * 2 + 1, rng.integers(0, BINS, BINS)
    order = (start + step * np.arange(BINS)[:, None]) % BINS  # [attempt, empty]
    out = np.empty((BINS, BINS), np.int16)
    out[order, np.arange(BINS)] = np.arange(BINS, dtype=np.int16)[:, None]
    return out


ATTEMPTS = _attempts()
_EDGES = (np.arange(BINS, dtype=np.uint64) * np.uint64(2**64 // BINS))


def fingerprint(shingles: np.ndarray) -> bytes:
    """One digit per bin; no digits for a text without words."""
    if not len(shingles):
        return b""
    values = np.sort(shingles)
    first = np.searchsorted(values, _EDGES)
    last = np.append(first[1:], len(values))
    filled = first < last
    source = np.arange(BINS)
    have, lack = np.flatnonzero(filled), np.flatnonzero(~filled)
    if len(lack):
        source[lack] = have[ATTEMPTS[np.ix_(have, lack)].argmin(axis=0)]
    return DIGITS[(values[first[source]] & np.uint64(2**BITS - 1)).astype(np.int64)].tobytes()


def with_fingerprints(df: DataFrame, texts: dict[str, str], width: int = 5) -> DataFrame:
    """Replaces text columns by fingerprints: ``texts`` maps new names to text columns; other columns stay.

    Equal texts have equal fingerprints; a null text has that of an empty one, "".
    """
    others = [c for c in df.columns if c not in texts.values()]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [batch.column(i) for i in range(len(others))]
        for i in range(len(others), batch.num_columns):
            found = []
            for low in range(0, batch.num_rows, 256):
                text = hashing.text_buffer(batch.column(i)[low:low + 256])
                values, first = hashing.shingles(hashing.words(*text), width)
                found += [fingerprint(values[a:b]) for a, b in zip(first[:-1], first[1:])]
            columns.append(pa.array(found, pa.binary()).cast(pa.string()))
        return pa.RecordBatch.from_arrays(columns, [*others, *texts])

    schema = df.select(*others).schema
    for name in texts:
        schema = schema.add(name, "string")
    return map_batches(df.select(*others, *(F.col(c).alias(f"text of {n}") for n, c in texts.items())), run, schema)


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    chance, out = 2.0 ** -BITS, []
    for x, y in zip(a, b):
        if x == y or not x or not y:
            out.append(float(x == y))
        else:
            agree = (np.frombuffer(x.encode(), np.uint8) == np.frombuffer(y.encode(), np.uint8)).mean()
            out.append(max(0.0, (agree - chance) / (1 - chance)))
    return pd.Series(out, dtype="float64")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated Jaccard similarity of the texts behind two fingerprints, 0 to 1; of two texts without words it is 1."""
    return _likeness(F.coalesce(a if isinstance(a, Column) else F.col(a), F.lit("")), F.coalesce(b if isinstance(b, Column) else F.col(b), F.lit("")))
