"""Alert operators: pair readings with rules, classify, flag and list breaches.

A value breaches a rule when it is below ``normal_low_val`` or above
``normal_high_val``.  A value on a bound is normal, null never breaches and NaN
counts as above (Spark orders NaN above every number).  There is no memory
between readings: duplicates alert again.

Rules are small and broadcast, so every operator here is a map-side pipeline
with no shuffle; they work the same on tables and on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstream.functions.profiles import Profile
from vitalstream.functions.text import directional_message, range_label
from vitalstream.operators.rules import bounded_broadcast, wide_bounds

FLAG_SUFFIX = "_alert"


def breaches(value: Column, low: Column, high: Column) -> Column:
    """True when the value is outside [low, high]; never null."""
    return F.coalesce((value < low) | (value > high), F.lit(False))


def unpivot_metrics(readings: DataFrame, profile: Profile, keep: list[str] | tuple[str, ...]) -> DataFrame:
    """Wide to long: ``keep`` columns plus ``metric`` (wire name) and ``value`` (double), six rows per reading."""
    pairs = [
        F.struct(F.lit(metric).alias("metric"), F.col(column).cast("double").alias("value"))
        for metric, column in profile.fields
    ]
    return readings.select(*keep, F.inline(F.array(*pairs)))


def pair_with_rules(readings: DataFrame, rules: DataFrame, profile: Profile,
                    keep: list[str] | tuple[str, ...], broadcast_rules: bool = True) -> DataFrame:
    """Every reading with every rule of its feed: the value the rule reads, its bounds and label.

    ``rules`` are the feed's valid rules.  The join is an equi-join on the metric
    name against the broadcast rule table, so no reading is shuffled.
    """
    side = rules.select("rule_id", "metric", "label", "normal_low_val", "normal_high_val")
    if broadcast_rules:
        side = bounded_broadcast(side)
    return unpivot_metrics(readings, profile, keep).join(side, "metric")


def classify_direction(pairs: DataFrame) -> DataFrame:
    """Adds ``alert_message``: Low, High or ``No Alert`` for each reading-rule pair."""
    return pairs.withColumn(
        "alert_message",
        directional_message(F.col("value"), F.col("normal_low_val"), F.col("normal_high_val"), F.col("label")),
    )


def directional_alerts(pairs: DataFrame) -> DataFrame:
    """The classified pairs that breach."""
    return classify_direction(pairs).filter(F.col("alert_message") != F.lit("No Alert"))


def flag_breaches(readings: DataFrame, rules: DataFrame, profile: Profile) -> DataFrame:
    """Adds one 0/1 ``<column>_alert`` flag per metric of the feed; 1 when any rule of it is breached."""
    bounds = F.broadcast(wide_bounds(rules, profile))
    joined = readings.withColumn("_rule_set", F.lit(profile.rule_set)).join(
        bounds.withColumnRenamed("rule_set", "_rule_set"), "_rule_set", "left"
    )
    flags = {
        f"{column}{FLAG_SUFFIX}": F.when(
            breaches(F.col(column).cast("double"), F.col(f"{column}__low"), F.col(f"{column}__high")), F.lit(1)
        ).otherwise(F.lit(0))
        for _, column in profile.fields
    }
    return joined.withColumns(flags).select(*readings.columns, *flags.keys())


def flag_columns(profile: Profile) -> list[str]:
    return [f"{column}{FLAG_SUFFIX}" for _, column in profile.fields]


def breach_count(profile: Profile) -> Column:
    """Number of flags set on a flagged reading."""
    total = None
    for name in flag_columns(profile):
        total = F.col(name) if total is None else total + F.col(name)
    return total


def alert_records(readings: DataFrame, rules: DataFrame, profile: Profile, keep: list[str] | tuple[str, ...],
                  detected_at: Column | None = None, with_bounds: bool = False,
                  broadcast_rules: bool = True) -> DataFrame:
    """Long alerts: one row per reading and breached rule.

    Columns: ``keep``, ``rule_id``, ``alert_metric`` (the rule label), ``value``,
    ``threshold_range`` and ``alert_timestamp`` (``detected_at``, default now);
    ``with_bounds`` also keeps ``normal_low_val`` and ``normal_high_val``.
    """
    at = F.current_timestamp() if detected_at is None else detected_at
    pairs = pair_with_rules(readings, rules, profile, keep, broadcast_rules)
    bounds = ["normal_low_val", "normal_high_val"] if with_bounds else []
    return pairs.filter(breaches(F.col("value"), F.col("normal_low_val"), F.col("normal_high_val"))).select(
        *keep,
        "rule_id",
        F.col("label").alias("alert_metric"),
        "value",
        range_label(F.col("normal_low_val"), F.col("normal_high_val")).alias("threshold_range"),
        at.alias("alert_timestamp"),
        *bounds,
    )
