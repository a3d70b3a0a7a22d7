"""Threshold rules: validation, per-feed selection and size-checked broadcast.

A rule is ``(rule_id, rule_set, metric, label, normal_low_val, normal_high_val)``.
It is valid when its rule set is a known feed, its metric is one of that feed's
six fields, both bounds are present and low does not exceed high.  Rules are a
bag: a repeated rule repeats its alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstream.functions.profiles import PROFILES, Profile

RULE_COLUMNS = ("rule_id", "rule_set", "metric", "label", "normal_low_val", "normal_high_val")

# A rule table larger than this is joined without a broadcast.
MAX_BROADCAST_RULES = 10_000


def _column_of_metric() -> Column:
    """Warehouse column named by (rule_set, metric); null for an unknown pair."""
    expr = None
    for profile in PROFILES.values():
        for metric, column in profile.fields:
            cond = (F.col("rule_set") == F.lit(profile.rule_set)) & (F.col("metric") == F.lit(metric))
            expr = F.when(cond, F.lit(column)) if expr is None else expr.when(cond, F.lit(column))
    return expr


def _reject_reason() -> Column:
    return (
        F.when(~F.col("rule_set").isin(*PROFILES.keys()) | F.col("rule_set").isNull(), F.lit("unknown_rule_set"))
        .when(F.col("column").isNull(), F.lit("unknown_metric"))
        .when(F.col("normal_low_val").isNull() | F.col("normal_high_val").isNull(), F.lit("missing_bound"))
        .when(F.col("normal_low_val") > F.col("normal_high_val"), F.lit("low_above_high"))
    )


def _checked(thresholds: DataFrame) -> DataFrame:
    return thresholds.select(*RULE_COLUMNS).withColumn("column", _column_of_metric()).withColumn(
        "reason", _reject_reason()
    )


def valid_rules(thresholds: DataFrame) -> DataFrame:
    """Valid rules with ``ordinal``, the rank of ``rule_id`` within its rule set."""
    ranked = Window.partitionBy("rule_set").orderBy("rule_id")
    return (
        _checked(thresholds)
        .filter(F.col("reason").isNull())
        .drop("reason", "column")
        .withColumn("ordinal", F.rank().over(ranked))
    )


def rule_rejects(thresholds: DataFrame) -> DataFrame:
    """Rules that cannot be applied, each with the reason."""
    return _checked(thresholds).filter(F.col("reason").isNotNull()).select("rule_id", "rule_set", "metric", "reason")


def feed_rules(thresholds: DataFrame, profile: Profile) -> DataFrame:
    """Valid rules of one feed, with the warehouse ``column`` each one reads."""
    return (
        _checked(thresholds)
        .filter(F.col("reason").isNull() & (F.col("rule_set") == F.lit(profile.rule_set)))
        .drop("reason")
    )


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_RULES) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` as is.

    The check runs one small job; beyond the bound Spark picks a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def wide_bounds(rules: DataFrame, profile: Profile) -> DataFrame:
    """One row per rule set: for each metric column, the tightest bounds of its rules.

    A value breaches at least one rule of a metric exactly when it is below the
    largest low bound or above the smallest high bound.  The result has at most
    one row, so broadcasting it is always safe.
    """
    aggs = []
    for metric, column in profile.fields:
        is_metric = F.col("metric") == F.lit(metric)
        aggs.append(F.max(F.when(is_metric, F.col("normal_low_val"))).alias(f"{column}__low"))
        aggs.append(F.min(F.when(is_metric, F.col("normal_high_val"))).alias(f"{column}__high"))
    return rules.filter(F.col("rule_set") == F.lit(profile.rule_set)).groupBy("rule_set").agg(*aggs)
