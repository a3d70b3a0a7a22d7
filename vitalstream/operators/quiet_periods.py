"""Quiet periods: of the events of one key, only those that come long enough after the last one passed on.

Whether an event passes depends on the one that passed before it, so a key's events form
a chain.  To keep a busy key out of a single task, its timeline is cut into days.  A day
depends on earlier ones only through the first of its events that passes, so each day
works out where the chain from every event would end.  Chains soon merge, and what meets
per key is a short list for each day.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstream.operators.history import cut_lineage

DAY = 86_400_000_000
LONG_AGO = -(1 << 62)
LONGS = T.ArrayType(T.LongType())


def with_columns(df: DataFrame, needed: list[str], function: Callable[..., tuple], added: dict[str, T.DataType]) -> DataFrame:
    """``df`` with the columns ``added``, which ``function`` works out from the ``needed`` columns of many rows at once."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = function(*(batch.column(c) for c in needed))
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, *(T.StructField(n, t) for n, t in added.items())]))


def ragged(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The values of a list column end to end, and where each row's start (one more entry than rows)."""
    offsets = np.asarray(column.offsets).astype(np.int64)
    return column.values[offsets[0]:offsets[-1]], offsets - offsets[0]


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int64()))


def on_one_line(times: np.ndarray, row: np.ndarray, midnight: np.ndarray, quiet: int) -> np.ndarray:
    """Times of different rows in one ascending order: each row has a day and a quiet period for itself.

    Times before the row's day count as its midnight, later ones as its end.
    """
    return row * (DAY + quiet) + np.clip(times - midnight, 0, DAY)


def timelines(column: pa.ListArray, quiet: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of one day's sorted times as: times, offsets, midnight by row, places on one line, and the next event a quiet period later."""
    values, offsets = ragged(column)
    times, row = np.asarray(values), np.repeat(np.arange(len(column)), np.diff(offsets))
    midnight = times[offsets[:-1]] // DAY * DAY  # every row has an event
    at = on_one_line(times, row, midnight[row], quiet)
    return times, offsets, midnight, at, np.searchsorted(at, at + quiet)


def chain_ends(column: pa.ListArray, quiet: int) -> tuple[pa.ListArray, pa.ListArray, pa.ListArray]:
    """For each day's sorted times: which event passes last, and how many come after it, by the first event that passes.

    Returned as (latest first event, last event, events after it), one entry per run of first events with the same end.
    An end has no event a quiet period later, so there are no more ends than events in the last quiet period.
    """
    times, offsets, _, _, following = timelines(column, quiet)
    end = np.repeat(offsets[1:], np.diff(offsets))
    last = np.where(following < end, following, np.arange(len(times)))
    while ((further := last[last]) != last).any():  # each look doubles the way
        last = further
    final = np.flatnonzero(np.append(last[1:] != last[:-1], True))
    ends, starts = last[final], np.searchsorted(final, offsets)
    return lists(times[final], starts), lists(times[ends], starts), lists(end[final] - 1 - ends, starts)


def follow_days(column: pa.ListArray, free_from: pa.Array, held_back: pa.Array, quiet: int) -> tuple:
    """Per day of each key: when the quiet period running at its start ends, and how many events were held back until then."""
    free, held = np.array(free_from.fill_null(LONG_AGO)), np.array(held_back.fill_null(0))
    days, offsets = ragged(column)
    day, size = np.asarray(days.field("day")), np.asarray(days.field("size"))
    firsts, starts = ragged(days.field("firsts"))
    lasts, rest = (np.asarray(ragged(days.field(name))[0]) for name in ("lasts", "rest"))
    row = np.repeat(np.arange(len(day)), np.diff(starts))
    line = on_one_line(np.asarray(firsts), row, day[row] * DAY, quiet)
    frees, helds = np.empty(len(day), np.int64), np.empty(len(day), np.int64)
    keys, number = np.arange(len(column)), 0
    while len(keys := keys[offsets[keys] + number < offsets[keys + 1]]):  # the first day of every key, then the second, ...
        now = offsets[keys] + number
        frees[now], helds[now] = free[keys], held[keys]
        place = np.searchsorted(line, on_one_line(free[keys], now, day[now] * DAY, quiet))
        passes = place < starts[now + 1]
        free[keys[passes]], held[keys[passes]] = lasts[place[passes]] + quiet, rest[place[passes]]
        held[keys[~passes]] += size[now[~passes]]
        number += 1
    return lists(day, offsets), lists(frees, offsets), lists(helds, offsets), pa.array(free), pa.array(held)


def passed_on(column: pa.ListArray, free: pa.Array, held: pa.Array, quiet: int) -> tuple[pa.ListArray, pa.ListArray]:
    """The places of each day's events that pass, and how many were held back before each."""
    times, offsets, midnight, at, following = timelines(column, quiet)
    rows, passes = np.arange(len(column)), np.zeros(len(times), bool)
    place = np.searchsorted(at, on_one_line(np.asarray(free), rows, midnight, quiet))
    while len(place):
        going = place < offsets[rows + 1]
        rows, place = rows[going], place[going]
        passes[place] = True
        place = following[place]
    chosen = np.flatnonzero(passes)
    starts = np.searchsorted(chosen, offsets)
    row = np.repeat(np.arange(len(column)), np.diff(starts))
    before = np.diff(chosen, prepend=0) - 1
    first = starts[:-1][np.diff(starts) > 0]
    before[first] = chosen[first] - offsets[row[first]] + np.asarray(held)[row[first]]
    return lists(chosen - offsets[row], starts), lists(before, starts)


def quiet_periods(events: DataFrame, keys: list[str], time: Column, order: list[str], quiet_seconds: int,
                  state: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The events that pass, with ``held_back``, and the state to go on from.

    A key's first event passes, and each later one that comes ``quiet_seconds`` or more
    after the last one that did.  Events are taken by ``time`` (a timestamp), then by
    ``order``.  ``held_back`` counts the events held back since the previous one that
    passed.  ``state`` is what an earlier call returned: (keys, ``free_from``, ``held``),
    the end of the running quiet period in microseconds and the events held back so far;
    it holds every key seen.  Keys, time and order columns must not be null.
    """
    quiet = quiet_seconds * 1_000_000
    others = [c for c in events.columns if c not in keys and c not in order]
    place = F.struct(F.unix_micros(time).alias("_time"), *order)
    days = events.select(*keys, F.floor(F.unix_micros(time) / DAY).alias("_day"), F.struct(place.alias("place"), F.struct(*others).alias("others")).alias("_row"))
    days = cut_lineage(days.groupBy(*keys, "_day").agg(F.sort_array(F.collect_list("_row")).alias("_rows")))
    times = F.transform("_rows", lambda r: r["place"]["_time"])

    ends = with_columns(days.select(*keys, "_day", times.alias("_times")), ["_times"], lambda at: chain_ends(at, quiet),
                        {"firsts": LONGS, "lasts": LONGS, "rest": LONGS})
    summary = F.struct(F.col("_day").alias("day"), F.size("_times").alias("size"), "firsts", "lasts", "rest")
    chains = ends.groupBy(*keys).agg(F.sort_array(F.collect_list(summary)).alias("_days"))
    if state is None:
        chains = chains.withColumns({"free_from": F.lit(None).cast("bigint"), "held": F.lit(None).cast("bigint")})
    else:
        chains = chains.join(state.select(*keys, "free_from", "held"), keys, "full")
    followed = cut_lineage(with_columns(chains, ["_days", "free_from", "held"], lambda d, free, held: follow_days(d, free, held, quiet),
                                        {"_day": LONGS, "_free": LONGS, "_held": LONGS, "_next_free": T.LongType(), "_next_held": T.LongType()}).drop("_days"))
    starts = followed.select(*keys, F.explode(F.arrays_zip("_day", "_free", "_held")).alias("_start")).select(*keys, "_start.*")

    marked = with_columns(days.withColumn("_times", times).join(starts, [*keys, "_day"]), ["_times", "_free", "_held"],
                          lambda at, free, held: passed_on(at, free, held, quiet), {"_places": LONGS, "_before": LONGS})
    chosen = F.transform(F.arrays_zip("_places", "_before"), lambda p: F.struct(F.get("_rows", p["_places"].cast("int")).alias("row"), p["_before"].alias("held_back")))
    passed = marked.select(*keys, F.explode(chosen).alias("_event"))
    columns = [F.col(c) if c in keys else F.col(f"_event.row.{'place' if c in order else 'others'}.{c}").alias(c) for c in events.columns]
    return passed.select(*columns, "_event.held_back"), followed.select(*keys, F.col("_next_free").alias("free_from"), F.col("_next_held").alias("held"))
