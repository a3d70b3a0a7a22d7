"""Analytics over the historical readings and the stored alert log.

Aggregates are single grouped passes with map-side partial aggregation;
statistics that need a second look at the values (deviation scores, trimmed
baselines) join one row of statistics per group back to the values instead of
sorting a whole group in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstream.functions.profiles import DEVICE_LABELS, METRIC_COLUMNS
from vitalstream.operators.enrich import dealt_anew


ROWS_PER_TASK = 250_000


def tasks_for(*tables: DataFrame) -> int:
    """How many tasks the largest of ``tables`` asks for."""
    return max(rows.count() for rows in tables) // ROWS_PER_TASK + 1


def dealt_by(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with equal ``keys`` in one task, in more tasks the more rows there are.

    Grouping by the keys needs no other shuffle then, and what a task keeps of its groups
    stays small at every size.
    """
    return rows.repartition(tasks_for(rows), *keys)


def usable(c: Column) -> Column:
    """The value, or null when it is NaN."""
    return F.when(~F.isnan(c.cast("double")), c.cast("double"))


def metric_values(readings: DataFrame, keep: list[str], columns: tuple[str, ...] = METRIC_COLUMNS,
                  drop_missing: bool = True) -> DataFrame:
    """Long form ``keep + (metric, value)``; the metric is the column name.  Null and NaN
    values are dropped unless ``drop_missing`` is false."""
    pairs = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in columns]
    long = readings.select(*keep, F.inline(F.array(*pairs)))
    if drop_missing:
        long = long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return long


def describe(readings: DataFrame, columns: tuple[str, ...] = METRIC_COLUMNS) -> DataFrame:
    """Per column: n, mean, sample deviation, min, interpolated quartiles, max (null and NaN left out).

    One global aggregate over the wide rows; ``percentile`` keeps a count per
    distinct value, which is bounded by the value domain of a vital sign.
    """
    aggs = []
    for c in columns:
        v = usable(F.col(c))
        aggs += [
            F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__sd"),
            F.min(v).alias(f"{c}__min"), F.percentile(v, [0.25, 0.5, 0.75]).alias(f"{c}__q"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = readings.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("metric"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__sd").alias("stddev"), F.col(f"{c}__min").alias("min"),
            F.get(F.col(f"{c}__q"), 0).alias("q25"), F.get(F.col(f"{c}__q"), 1).alias("q50"),
            F.get(F.col(f"{c}__q"), 2).alias("q75"), F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def approx_quantiles(readings: DataFrame, probabilities: tuple[float, ...], columns: tuple[str, ...] = METRIC_COLUMNS,
                     accuracy: int = 10_000) -> DataFrame:
    """Per column and probability, an input value whose rank is within n/accuracy of p*n."""
    wide = readings.agg(*[
        F.percentile_approx(usable(F.col(c)), list(probabilities), accuracy).alias(c) for c in columns
    ])
    rows = [
        F.struct(F.lit(c).alias("metric"), F.lit(p).alias("p"), F.get(F.col(c), i).alias("value"))
        for c in columns for i, p in enumerate(probabilities)
    ]
    return wide.select(F.inline(F.array(*rows)))


def non_null_counts(df: DataFrame) -> DataFrame:
    """One row per column in table order: the number of non-null values."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("non_null")) for c in df.columns]
    return counts.select(F.inline(F.array(*rows)))


def canonical_label(label: Column) -> Column:
    """A device label trimmed and matched case-insensitively to its canonical spelling."""
    trimmed = F.trim(label)
    out = None
    for canonical in DEVICE_LABELS:
        cond = F.lower(trimmed) == F.lit(canonical.lower())
        out = F.when(cond, F.lit(canonical)) if out is None else out.when(cond, F.lit(canonical))
    return out.otherwise(trimmed)


def repeated_ids(patients: DataFrame) -> DataFrame:
    """Patient ids present in more than one row, with their row counts."""
    ids = dealt_by(patients.select("patient_id"), "patient_id")
    return ids.groupBy("patient_id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def alerts_by_patient(alerts: DataFrame, patients: DataFrame, by: list[str]) -> DataFrame:
    """Stored alerts per patient and ``by`` (from alert_metric, day), with the patient's lowest admitted ward.

    Alerts are counted before they meet their patient, so one with most of the alerts
    brings few rows to the join.
    """
    tasks, keys = tasks_for(alerts, patients), ["patient_id", *by]
    labelled = alerts.select("patient_id", canonical_label(F.col("alert_metric")).alias("alert_metric"), F.to_date("alert_timestamp").alias("day"))
    counted = labelled.select(*keys).repartition(tasks, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("alerts"))
    wards = patients.select("patient_id", "admitted_ward").repartition(tasks, "patient_id").groupBy("patient_id").agg(F.min("admitted_ward").alias("admitted_ward"))
    return counted.repartition(tasks, "patient_id").join(wards, "patient_id", "left")


def alert_summary(alerts: DataFrame, patients: DataFrame, by: list[str], approximate: bool = False,
                  rsd: float = 0.01) -> DataFrame:
    """Stored alerts per group of ``by`` (from admitted_ward, alert_metric, day): alert
    count and distinct alerted patients (HyperLogLog++ when ``approximate``)."""
    rows = alerts_by_patient(alerts, patients, [c for c in by if c != "admitted_ward"])
    # A patient has one ward, and so one row in each group.
    distinct = (
        F.approx_count_distinct("patient_id", rsd).alias("approx_patients")
        if approximate else F.count("patient_id").alias("patients")
    )
    return rows.groupBy(*by).agg(F.sum("alerts").alias("alerts"), distinct)


def clean_alert_log(alerts: DataFrame) -> DataFrame:
    """Canonical labels; rows equal in all five columns collapse to one with ``copies``."""
    cols = ["patient_id", "alert_metric", "value", "threshold_range", "alert_timestamp"]
    return (
        alerts.withColumn("alert_metric", canonical_label(F.col("alert_metric")))
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding more than ``share`` of the rows with a non-null key, with their counts.

    Counting is exact: the grouped count aggregates map-side, so each task sends
    one partial count per key however hot the key is.
    """
    rows = df.filter(F.col(key).isNotNull())
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("est_alerts"))
    # One row holding the total, joined on a constant key.
    total = rows.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    return (
        counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
        .filter(F.col("est_alerts") > F.col("_n") * F.lit(share)).drop("_n", "_one")
    )


def group_stats(values: DataFrame, keys: list[str]) -> DataFrame:
    return values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev")
    )


def deviation_scores(values: DataFrame, keys: list[str], threshold: float = 3.0) -> DataFrame:
    """Values at least ``threshold`` sample deviations from their group's mean, with z."""
    stats = group_stats(values, keys).filter(F.col("stddev").isNotNull() & (F.col("stddev") != 0))
    scored = values.join(dealt_anew(stats), keys).withColumn("z", (F.col("value") - F.col("mean")) / F.col("stddev"))
    return scored.filter(F.abs(F.col("z")) >= F.lit(threshold)).drop("n", "mean", "stddev")


def cut_lineage(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` (in the session's checkpoint folder), computed once.

    Persisting first lets the checkpoint write reuse the rows the materializing
    job produced instead of computing them a second time.
    """
    cached = df.persist()
    out = cached.checkpoint()
    cached.unpersist()
    return out


def trimmed_baselines(values: DataFrame, keys: list[str], k: float = 3.0, min_n: int = 3) -> DataFrame:
    """(keys, n, mean, stddev, rounds): mean and sample deviation of each group's values
    after repeatedly dropping those more than ``k`` deviations from the mean, until a pass
    drops nothing or fewer than ``min_n`` remain.  ``rounds`` counts the passes that
    dropped something.

    Values are dealt by group to as many tasks as their number asks for.  A pass is one
    aggregate, so no task holds a group.  The least and greatest value tell whether a group
    has anything to drop; only the values of those that do are kept for the next pass.  A
    spread of less than a billionth of the mean is rounding, and drops nothing.  ``values``
    has no null or NaN values.
    """
    rest, finished, rounds = values.select(F.struct(*keys).alias("_group"), "value"), [], 0  # equal also where keys are null
    low, high = (F.col("mean") + F.lit(side * k) * F.col("stddev") for side in (-1, 1))
    spread = F.col("stddev") > F.abs("mean") * F.lit(1e-9)
    outliers = (F.col("n") >= min_n) & spread & ((F.col("least") < low) | (F.col("greatest") > high))
    while True:
        rest = dealt_by(rest, "_group")
        stats = cut_lineage(
            rest.groupBy("_group").agg(
                F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
                F.min("value").alias("least"), F.max("value").alias("greatest"),
            ).withColumn("more", F.coalesce(outliers, F.lit(False)))
        )
        finished.append(stats.filter(~F.col("more")).select("_group.*", "n", "mean", "stddev", F.lit(rounds).alias("rounds")))
        bounds = stats.filter("more").select("_group", low.alias("_low"), high.alias("_high"))
        if bounds.isEmpty():
            return reduce(DataFrame.unionByName, finished)
        within = F.col("value").between(F.col("_low"), F.col("_high"))
        rest = cut_lineage(rest.join(bounds.hint("shuffle_hash"), "_group").where(within).select("_group", "value"))
        rounds += 1
