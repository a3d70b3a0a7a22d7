"""Operators over topic messages: retries, lateness, latest reading, feed quality.

All of them are grouped aggregates with map-side partial aggregation, so a hot
key (one patient, or one payload repeated many times) is reduced inside each
task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstream.functions.times import utc_date

LATE_AFTER_SECONDS = 60


def first_copies(messages: DataFrame) -> DataFrame:
    """One row per distinct payload: the copy first on the broker, and ``copies``.

    Messages with equal ``value`` bytes are copies of each other; null values
    are never copies.  The first copy has the smallest ``broker_ts``, ties broken
    by ``msg_partition`` then ``msg_offset``.
    """
    order = F.struct("broker_ts", "msg_partition", "msg_offset")
    grouped = (
        messages.filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(F.col("_first.*"), "copies")
    )
    singles = messages.filter(F.col("value").isNull()).select(
        "broker_ts", "msg_partition", "msg_offset", F.lit(1).cast("bigint").alias("copies")
    )
    return grouped.unionByName(singles).select("msg_partition", "msg_offset", "broker_ts", "copies")


def lag_seconds(broker_ts: Column, device_ts: Column) -> Column:
    """Broker time minus device time in whole seconds, truncated toward zero."""
    micros = F.unix_micros(broker_ts) - F.unix_micros(device_ts)
    return (micros / F.lit(1_000_000)).cast("bigint")


def late_messages(decoded: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Decoded messages that reached the broker more than ``late_after_seconds`` after
    the device time, or whose device time lies after the broker time."""
    lag = lag_seconds(F.col("broker_ts"), F.col("date_time"))
    return (
        decoded.filter(F.col("date_time").isNotNull())
        .withColumn("lag_seconds", lag)
        .filter((F.col("lag_seconds") > F.lit(late_after_seconds)) | (F.col("lag_seconds") < F.lit(0)))
    )


def latest_per_patient(decoded: DataFrame, columns: list[str]) -> DataFrame:
    """Per patient, the reading with the greatest ``date_time``; ties by greatest partition, then offset."""
    order = F.struct("date_time", "msg_partition", "msg_offset")
    rest = [c for c in columns if c not in ("patient_id",)]
    picked = (
        decoded.filter(F.col("patient_id").isNotNull() & F.col("date_time").isNotNull())
        .groupBy("patient_id")
        .agg(F.max_by(F.struct(*rest), order).alias("_r"))
    )
    return picked.select("patient_id", *[F.col("_r").getField(c).alias(c) for c in rest])


def feed_quality(classified: DataFrame, kept: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC broker day: messages, quarantined, retries and late arrivals.

    ``classified`` is the decode with reject reasons (plus ``broker_ts``);
    ``kept`` the first copies.  Retries are the messages that are not a kept copy.
    """
    lag = lag_seconds(F.col("broker_ts"), F.col("date_time"))
    is_late = F.col("date_time").isNotNull() & ((lag > F.lit(late_after_seconds)) | (lag < F.lit(0)))
    per_day = classified.groupBy(utc_date(F.col("broker_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.col("reason")).alias("rejected"),
        F.count(F.when(is_late, F.lit(1))).alias("late"),
    )
    kept_per_day = kept.groupBy(utc_date(F.col("broker_ts")).alias("day")).agg(F.count(F.lit(1)).alias("_kept"))
    return (
        per_day.join(kept_per_day, "day", "left")
        .select(
            "day",
            "messages",
            "rejected",
            (F.col("messages") - F.coalesce(F.col("_kept"), F.lit(0))).alias("retries"),
            "late",
        )
    )
