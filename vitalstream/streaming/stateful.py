"""Stateful streaming operators: windowed aggregates, retry removal, running counts.

State is bounded by an event-time watermark.  Aggregates run in update mode and
every micro-batch's updated rows are appended to a ``BatchTable``; the current
value of a key is its row from the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstream.sinks.batches import BatchTable
from vitalstream.streaming.runner import LateRowsDropped, drain


def windowed_vitals(decoded: DataFrame, lateness: str, width: str = "5 minutes") -> DataFrame:
    """Per patient and tumbling window of device time: readings, mean heart rate, mean SpO2.

    ``lateness`` is the watermark delay: a message whose device time is older
    than the latest device time seen minus ``lateness`` may be dropped, and
    windows older than that leave the state.
    """
    rows = decoded.filter(F.col("patient_id").isNotNull() & F.col("date_time").isNotNull()).withWatermark(
        "date_time", lateness
    )
    return rows.groupBy("patient_id", F.window("date_time", width)).agg(
        F.count(F.lit(1)).alias("n"), F.avg("heart_rate").alias("mean_heart_rate"), F.avg("spo2").alias("mean_spo2")
    ).select("patient_id", F.col("window.start").alias("window_start"), "n", "mean_heart_rate", "mean_spo2")


def running_counts(alerts: DataFrame) -> DataFrame:
    """Per patient and metric: alerts so far and the latest reading time among them."""
    return alerts.filter(F.col("patient_id").isNotNull()).groupBy("patient_id", "alert_metric").agg(
        F.count(F.lit(1)).alias("alerts"), F.max("date_time").alias("last_value_time")
    )


def drain_updates(updates: DataFrame, table: BatchTable, checkpoint: str) -> None:
    """Runs an update-mode aggregate, appending each batch's updated rows to ``table``."""
    drain(updates.writeStream.outputMode("update").foreachBatch(table.write), checkpoint)


def latest_rows(spark: SparkSession, table: BatchTable, keys: list[str]) -> DataFrame:
    """The newest row of each key across all batches of ``table``."""
    rows = table.read(spark)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_r"))
    return picked.select(*keys, *[F.col("_r").getField(c).alias(c) for c in values])


def settled_windows(spark: SparkSession, aggregate: Callable[[DataFrame], DataFrame], stream: DataFrame, stored: DataFrame,
                    width: str, table: BatchTable, checkpoint: str, keys: list[str]) -> DataFrame:
    """The windows of a whole stream, late rows included.

    ``aggregate`` gives one row per ``keys`` with a ``window_start``, ``width`` long, from a
    stream with a watermark or from a table.  If rows came later than the watermark allows,
    the windows that it had closed are computed again from ``stored``, which holds what the
    stream has read; windows still open lack nothing.
    """
    try:
        drain_updates(aggregate(stream), table, checkpoint)
    except LateRowsDropped as late:
        closed = F.col("window_start") + F.expr(f"INTERVAL {width}") <= F.lit(late.watermark)
        return latest_rows(spark, table, keys).where(~closed).unionByName(aggregate(stored).where(closed))
    return latest_rows(spark, table, keys)


def payload_copies(messages: DataFrame, horizon: str = "10 minutes") -> DataFrame:
    """Per payload and window of broker time: its first message and the time of its last one.

    Payloads are told apart by a digest; a null one is like no other.  The watermark on
    ``broker_ts`` bounds the state to payloads of the last two windows.
    """
    payload = F.coalesce(F.sha2("value", 256), F.concat_ws("/", "msg_partition", "msg_offset")).alias("payload")
    rows = messages.withWatermark("broker_ts", horizon).select("broker_ts", "msg_partition", "msg_offset", payload)
    return rows.groupBy("payload", F.window("broker_ts", horizon)).agg(
        F.min(F.struct("broker_ts", "msg_partition", "msg_offset")).alias("first"), F.max("broker_ts").alias("last")
    ).select("payload", F.col("window.start").alias("window_start"), "first", "last")


def first_copies(copies: DataFrame, horizon: str = "10 minutes") -> DataFrame:
    """(msg_partition, msg_offset, broker_ts) of the messages that are no retries: no copy reached the broker at most ``horizon`` before.

    Within a window, which is ``horizon`` long, only the first message can be one.
    """
    before = F.lag("last").over(Window.partitionBy("payload").orderBy("window_start"))
    found = copies.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("first.broker_ts") - F.col("_before") > F.expr(f"INTERVAL {horizon}")))
    return found.select("first.msg_partition", "first.msg_offset", "first.broker_ts")
