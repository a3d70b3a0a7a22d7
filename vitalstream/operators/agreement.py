"""Comparing two feeds: the latest reading before a time, and how far paired readings differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstream.functions.profiles import METRIC_COLUMNS


def latest_before(asked: DataFrame, readings: DataFrame, key: str, at: str, time: str, ties: tuple[str, ...],
                  within_seconds: int) -> DataFrame:
    """(key, at, found): for each distinct pair of ``asked``, the latest row of ``readings`` with that key.

    ``found`` is a struct of the reading's other columns.  Its ``time`` is not after ``at``
    and at most ``within_seconds`` before it; of equal times, the greatest ``ties`` win.
    Pairs without such a reading give no row, nor do null keys and times.

    Timelines are cut into chunks of ``within_seconds``, so a task sorts one chunk of a key,
    never all its rows.  An answer lies in the chunk of its question or is the last reading
    of the chunk before.
    """
    chunk = lambda c: F.floor(F.unix_seconds(c) / F.lit(within_seconds)).alias("_chunk")
    order = (time, *ties)
    found = F.struct(*order, *(c for c in readings.columns if c not in (key, *order))).alias("found")
    seen = readings.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        key, chunk(F.col(time)), F.col(time).alias(at), found)
    questions = asked.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(key, at).distinct()
    both = seen.withColumn("_asks", F.lit(False)).unionByName(
        questions.select("*", chunk(F.col(at)), F.lit(True).alias("_asks")), allowMissingColumns=True)
    line = Window.partitionBy(key, "_chunk").orderBy(at, "_asks", *(F.col("found")[c] for c in ties))
    latest = F.last("found", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, 0))
    answers = both.withColumn("_own", latest).where("_asks").drop("found")
    before = seen.groupBy(key, (F.col("_chunk") + 1).alias("_chunk")).agg(F.max("found").alias("_before"))
    out = answers.join(before, [key, "_chunk"], "left").select(key, at, F.coalesce("_own", "_before").alias("found"))
    return out.where(F.unix_micros(F.col("found")[time]) >= F.unix_micros(at) - within_seconds * 1_000_000)


def difference(a: Column, b: Column) -> Column:
    """``a`` - ``b`` to three decimals; null if either is null or NaN."""
    value = F.round(a.cast("double") - b.cast("double"), 3)
    return F.when(~F.isnan(value), value)


def agreement_by_metric(pairs: DataFrame) -> DataFrame:
    """(metric, pairs, mean_difference, stddev) of the ``<metric>_diff`` columns, nulls left out."""
    rows = [F.struct(F.lit(c).alias("metric"), F.col(f"{c}_diff").alias("difference")) for c in METRIC_COLUMNS]
    return pairs.select(F.inline(F.array(*rows))).groupBy("metric").agg(
        F.count("difference").alias("pairs"), F.avg("difference").alias("mean_difference"), F.stddev_samp("difference").alias("stddev"))
