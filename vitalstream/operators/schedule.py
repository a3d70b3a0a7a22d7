"""Reading schedules: hour windows, expected reading slots and missed slots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_hours(ts: Column, start: int, end: int) -> Column:
    """True when the wall-clock hour of ``ts`` lies in [start, end), wrapping past midnight when start > end."""
    h = F.hour(ts)
    if start < end:
        return (h >= start) & (h < end)
    if start > end:
        return (h >= start) | (h < end)
    return F.lit(True)


def filter_hours(df: DataFrame, ts: str, start: int, end: int) -> DataFrame:
    return df.filter(in_hours(F.col(ts), start, end))


def _segments(start: dt.datetime, days: int, first_hour: int, last_hour: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """Wall-clock intervals [a, b) of each day whose hour lies in the window."""
    base = dt.datetime(start.year, start.month, start.day)
    hours = [(first_hour, last_hour)] if first_hour < last_hour else [(first_hour, 24), (0, last_hour)]
    if first_hour == last_hour:
        hours = [(0, 24)]
    out = []
    for d in range(-1, days + 1):
        day = base + dt.timedelta(days=d)
        for a, b in hours:
            if b > a:
                out.append((day + dt.timedelta(hours=a), day + dt.timedelta(hours=b)))
    return out


def tick_ranges(start: dt.datetime, days: int, step_seconds: int, first_hour: int, last_hour: int) -> list[tuple[int, int]]:
    """Ranges [k0, k1) of tick numbers k (tick = start + k*step, before start + days) inside the hour window."""
    total = (days * 86400) // step_seconds
    ranges = []
    for a, b in _segments(start, days, first_hour, last_hour):
        lo = -(-int((a - start).total_seconds()) // step_seconds)
        hi = -(-int((b - start).total_seconds()) // step_seconds)
        lo, hi = max(lo, 0), min(hi, total)
        if hi > lo:
            ranges.append((lo, hi))
    return ranges


def _spread(patient_rows: DataFrame) -> DataFrame:
    """Patient rows spread over every core before they are expanded into slots.

    Adaptive execution sizes partitions by their input, and a few thousand
    patient ids fit one partition; every patient expands to thousands of slots,
    so an explicit partition count keeps the expansion parallel.
    """
    parallelism = patient_rows.sparkSession.sparkContext.defaultParallelism
    # Round-robin: a hash repartition on patient_id would be dropped as redundant
    # after the distinct, and the distinct's own partitions are coalesced to one.
    return patient_rows.repartition(max(parallelism, 1) * 2)


def reading_schedule(patients: DataFrame, start: dt.datetime, days: int, step_seconds: int,
                     first_hour: int, last_hour: int) -> DataFrame:
    """Every distinct patient at every tick ``start + k*step`` before ``start + days`` whose hour is in window.

    Ticks are generated per patient with ``sequence`` (a generator, no join), so
    the work is spread with the patients.  Only a short list of per-day tick
    ranges (computed from the parameters, not the data) is a literal.
    """
    ids = _spread(patients.select("patient_id").filter(F.col("patient_id").isNotNull()).distinct())
    spans = _tick_spans(start, days, step_seconds, first_hour, last_hour)
    return ids.select("patient_id", F.explode(spans).alias("_span")).select("patient_id", F.explode(_ticks(step_seconds)).alias("slot"))


def _wall(time: dt.datetime) -> Column:
    return F.lit(time.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _tick_spans(start: dt.datetime, days: int, step_seconds: int, first_hour: int, last_hour: int) -> Column:
    """The first and last tick of each stretch of the hour window, as an array."""
    def tick(k: int) -> Column:
        return _wall(start + dt.timedelta(seconds=k * step_seconds))

    ranges = tick_ranges(start, days, step_seconds, first_hour, last_hour)
    return F.array(*[F.struct(tick(lo).alias("first"), tick(hi - 1).alias("last")) for lo, hi in ranges])


def _ticks(step_seconds: int) -> Column:
    """All ticks of ``_span``, made as times at once: adding an interval to each row costs several times as much."""
    return F.sequence("_span.first", "_span.last", F.lit(dt.timedelta(seconds=step_seconds)))


def _tick_number(ts: Column, start: dt.datetime, step_seconds: int) -> Column:
    """The tick number k of a time exactly on the grid ``start + k*step``, else null."""
    from vitalstream.operators.sequences import epoch_seconds

    offset = epoch_seconds(ts) - F.lit((start - dt.datetime(1970, 1, 1)).total_seconds())
    k = F.floor(offset / F.lit(float(step_seconds)))
    return F.when(k * F.lit(float(step_seconds)) == offset, k.cast("bigint"))


def missed_slots(patients: DataFrame, readings: DataFrame, start: dt.datetime, days: int, step_seconds: int,
                 first_hour: int, last_hour: int) -> DataFrame:
    """Slots of ``reading_schedule`` with no reading of that patient at exactly that time.

    Rather than building every slot and anti-joining the readings (a shuffle of
    the whole schedule), each patient's covered slots are collected (a set no
    larger than the schedule itself, however many readings the patient has) and
    removed with ``array_except`` from the ticks of each day that has any, before
    the remaining ticks are exploded.
    """
    at = F.col("date_time").cast("timestamp_ntz")
    covered = (
        readings.filter(F.col("patient_id").isNotNull())
        .filter((at >= _wall(start)) & (at < _wall(start + dt.timedelta(days=days))) & in_hours(at, first_hour, last_hour))
        .filter(_tick_number(at, start, step_seconds).isNotNull())
        .groupBy("patient_id")
        .agg(F.collect_set(at).alias("_covered"))
    )
    ids = patients.select("patient_id").filter(F.col("patient_id").isNotNull()).distinct()
    spans = _tick_spans(start, days, step_seconds, first_hour, last_hour)
    per_span = _spread(ids.join(covered, "patient_id", "left")).select("patient_id", "_covered", F.explode(spans).alias("_span"))
    any_covered = F.exists("_covered", lambda slot: slot.between(F.col("_span.first"), F.col("_span.last")))
    ticks = _ticks(step_seconds)
    free = F.when(F.col("_any_covered"), F.array_except(ticks, F.col("_covered"))).otherwise(ticks)
    return per_span.withColumn("_any_covered", any_covered).select("patient_id", F.explode(free).alias("slot"))
