"""Order-dependent operators over per-key time series, safe for hot keys.

A window over a whole key (``Window.partitionBy(key).orderBy(ts)``) sorts every
row of that key in one task; one patient with a third of all readings would make
that task the whole job.  Here each key's timeline is cut into fixed time chunks:
windows run per (key, chunk), and only one summary row per non-empty chunk
carries order across chunk boundaries.  The per-chunk summary grows with the
time span, not with the number of readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstream.operators.history import cut_lineage

DEFAULT_CHUNK_SECONDS = 600


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch (with fraction) of a TIMESTAMP or TIMESTAMP_NTZ, zone-free for NTZ."""
    day = F.unix_date(F.to_date(ts)).cast("double") * F.lit(86400.0)
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("double")
    return day + clock + F.date_part(F.lit("SECOND"), ts).cast("double")


def with_previous(df: DataFrame, keys: list[str], ts: str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Adds ``_prev_ts``: the previous ``ts`` of the same key (null for the first row).

    Rows with equal ``ts`` follow each other in an arbitrary order, so callers
    that need strict order collapse equal timestamps first.
    """
    chunked = df.withColumn("_chunk", F.floor(epoch_seconds(F.col(ts)) / F.lit(float(chunk_seconds))))
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(ts)
    local = chunked.withColumn("_prev_local", F.lag(ts).over(in_chunk))
    chunk_last = (
        chunked.groupBy(*keys, "_chunk").agg(F.max(ts).alias("_chunk_last"))
    )
    # One row per non-empty chunk: the last time of the previous non-empty chunk.
    across = Window.partitionBy(*keys).orderBy("_chunk")
    carried = chunk_last.withColumn("_carried_prev", F.lag("_chunk_last").over(across)).drop("_chunk_last")
    return (
        local.join(carried, [*keys, "_chunk"], "left")
        .withColumn("_prev_ts", F.coalesce(F.col("_prev_local"), F.col("_carried_prev")))
        .drop("_prev_local", "_carried_prev")
    )


def episodes(df: DataFrame, keys: list[str], ts: str, gap_seconds: float, measures: dict[str, Column],
             chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Groups each key's rows into episodes: a row joins the running episode when it
    comes at most ``gap_seconds`` after the previous row.

    Returns one row per episode with ``keys``, ``episode_start``,
    ``episode_end``, ``readings`` and the ``measures`` (aggregate columns).
    Each row's episode start is the latest episode-starting row at or before it:
    found within its chunk by a running max, else carried over from the
    previous chunks' last start.
    """
    prev = with_previous(df, keys, ts, chunk_seconds)
    gap = epoch_seconds(F.col(ts)) - epoch_seconds(F.col("_prev_ts"))
    # Materialized once: both the in-chunk running max and the per-chunk summary read it.
    starts = cut_lineage(prev.withColumn("_is_start", F.col("_prev_ts").isNull() | (gap > F.lit(float(gap_seconds)))))
    start_ts = F.when(F.col("_is_start"), F.col(ts))
    running = Window.partitionBy(*keys, "_chunk").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    local = starts.withColumn("_start_local", F.max(start_ts).over(running))
    chunk_starts = starts.groupBy(*keys, "_chunk").agg(F.max(start_ts).alias("_chunk_start"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_starts.withColumn("_carried_start", F.max("_chunk_start").over(before)).drop("_chunk_start")
    assigned = local.join(carried, [*keys, "_chunk"], "left").withColumn(
        "episode_start", F.coalesce(F.col("_start_local"), F.col("_carried_start"))
    )
    return assigned.groupBy(*keys, "episode_start").agg(
        F.max(ts).alias("episode_end"),
        F.count(F.lit(1)).alias("readings"),
        *[agg.alias(name) for name, agg in measures.items()],
    )
