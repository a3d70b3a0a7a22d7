"""Time expressions that do not depend on the session time zone.

Device clocks run at a fixed UTC-05:00 offset with no daylight-saving shift.
Parsing attaches that offset explicitly; rendering works from epoch arithmetic,
so the results are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEVICE_OFFSET = "-05:00"
DEVICE_OFFSET_SECONDS = -5 * 3600
DEVICE_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

_MICROS_PER_DAY = 86_400_000_000


def parse_device_time(text: Column, offset: str = DEVICE_OFFSET) -> Column:
    """Device text to a UTC instant.

    Accepts ``yyyy-MM-dd HH:mm:ss`` read at ``offset``, or ISO-8601 with its own
    offset (``...T16:34:54-05:00`` or ``...Z``); anything else is null.
    """
    plain = F.try_to_timestamp(F.concat(text, F.lit(" " + offset)), F.lit("yyyy-MM-dd HH:mm:ss XXX"))
    iso = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    iso_fraction = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.coalesce(plain, iso, iso_fraction)


def wall_time(instant: Column, offset_seconds: int = DEVICE_OFFSET_SECONDS) -> Column:
    """The wall-clock time (TIMESTAMP_NTZ) of an instant at a fixed offset."""
    micros = F.unix_micros(instant) + F.lit(offset_seconds * 1_000_000)
    day = F.floor(micros / F.lit(_MICROS_PER_DAY))
    within = micros - day * F.lit(_MICROS_PER_DAY)
    midnight = F.date_from_unix_date(day.cast("int")).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), within / F.lit(1_000_000))


def wall_text(instant: Column, offset_seconds: int = DEVICE_OFFSET_SECONDS, millis: bool = False,
              separator: str = " ") -> Column:
    """An instant printed as ``yyyy-MM-dd HH:mm:ss[.SSS]`` at a fixed offset.

    Built from epoch arithmetic: ``date_format`` would read a wall time in the
    session zone, which shifts times inside a daylight-saving gap.
    """
    micros = F.unix_micros(instant) + F.lit(offset_seconds * 1_000_000)
    day = F.floor(micros / F.lit(_MICROS_PER_DAY))
    within = micros - day * F.lit(_MICROS_PER_DAY)
    seconds = F.floor(within / F.lit(1_000_000))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    parts = [
        F.date_from_unix_date(day.cast("int")).cast("string"), F.lit(separator),
        two(F.floor(seconds / 3600)), F.lit(":"), two(F.floor(seconds / 60) % 60), F.lit(":"), two(seconds % 60),
    ]
    if millis:
        parts += [F.lit("."), F.lpad(F.floor((within % F.lit(1_000_000)) / 1000).cast("string"), 3, "0")]
    return F.concat(*parts)


def format_wall(instant: Column, offset_seconds: int = DEVICE_OFFSET_SECONDS) -> Column:
    """An instant printed as ``yyyy-MM-dd HH:mm:ss`` at a fixed offset."""
    return wall_text(instant, offset_seconds)


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_wall(instant: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ."""
    return wall_time(instant, 0)


def utc_instant(wall: Column) -> Column:
    """The instant whose UTC wall clock is ``wall`` (a TIMESTAMP_NTZ)."""
    day_micros = F.unix_date(F.to_date(wall)).cast("long") * F.lit(_MICROS_PER_DAY)
    clock = (F.hour(wall) * 3600 + F.minute(wall) * 60).cast("long") * F.lit(1_000_000)
    seconds = (F.date_part(F.lit("SECOND"), wall) * F.lit(1_000_000)).cast("long")
    return F.timestamp_micros(day_micros + clock + seconds)


def instant_literal(text: str) -> Column:
    """A TIMESTAMP literal from ``yyyy-MM-dd HH:mm:ss`` text read as UTC."""
    return F.to_timestamp(F.lit(text + " +00:00"), "yyyy-MM-dd HH:mm:ss XXX")


def wall_literal(text: str) -> Column:
    """A TIMESTAMP_NTZ literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.lit(text).cast("timestamp_ntz")
