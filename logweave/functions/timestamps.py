"""Parsing and rendering of times.

Log headers carry ``YYYY-MM-DD HH:MM:SS.mmm+HHMM``. The written wall time is
read as if it were UTC and the offset is then subtracted in microseconds, so
any offset up to 23:59 works and the result does not depend on the session
time zone. Times that are not real dates (30 February) become null.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The header time format, as strptime reads it.
LOG_TIME_FORMAT = "%Y-%m-%d %H:%M:%S.%f%z"
_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 86_400_000_000


def log_time_to_instant(raw: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS.mmm±HHMM`` text to a timestamp, null if impossible."""
    def part(start: int, length: int) -> Column:
        return F.substring(raw, start, length).try_cast("int")

    seconds = F.substring(raw, 18, 6).try_cast("decimal(8,6)")
    wall = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds,
                                F.lit("UTC"))
    sign = F.when(F.substring(raw, 24, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.substring(raw, 25, 2).try_cast("long")
    off_m = F.substring(raw, 27, 2).try_cast("long")
    offset = sign * (off_h * 60 + off_m) * F.lit(_MICROS_PER_MINUTE)
    # Spark reads second 60 as the next minute; it is not a real time here.
    ok = wall.isNotNull() & (off_h <= 23) & (off_m <= 59) & (part(1, 4) >= 1) & (part(18, 2) < 60)
    return F.when(ok, F.timestamp_micros(F.unix_micros(wall) - offset))


def utc_text(ts: Column, sep: str = " ") -> Column:
    """``YYYY-MM-DD{sep}HH:MM:SS.ffffff``: an instant's UTC wall time.

    Computed from microseconds since the epoch, so neither the session time
    zone nor its daylight-saving changes can shift it.
    """
    us = F.unix_micros(ts)
    day = F.floor(us / F.lit(_MICROS_PER_DAY))
    rem = us - day * F.lit(_MICROS_PER_DAY)
    date = F.date_from_unix_date(day.cast("int")).cast("string")
    hours = F.floor(rem / F.lit(3_600_000_000)).cast("int")
    minutes = F.floor(F.pmod(rem, F.lit(3_600_000_000)) / F.lit(_MICROS_PER_MINUTE)).cast("int")
    seconds = F.floor(F.pmod(rem, F.lit(_MICROS_PER_MINUTE)) / F.lit(1_000_000)).cast("int")
    micros = F.pmod(rem, F.lit(1_000_000)).cast("int")
    clock = F.format_string("%02d:%02d:%02d.%06d", hours, minutes, seconds, micros)
    return F.when(ts.isNotNull(), F.concat(date, F.lit(sep), clock))


def parse_instant(value: datetime | str) -> datetime:
    """A time parameter: a datetime, log-format text or ISO-8601 text.

    Text with no offset, and naive datetimes, are read as UTC. Unreadable text
    raises ``ValueError``.
    """
    if isinstance(value, datetime):
        parsed = value
    else:
        text = value.strip()
        try:
            parsed = datetime.strptime(text, LOG_TIME_FORMAT)
        except ValueError:
            parsed = datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    return parsed.astimezone(timezone.utc)


def from_epoch_micros(micros: int | None) -> datetime | None:
    """An aware UTC datetime from microseconds since the epoch."""
    if micros is None:
        return None
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def epoch_micros(instant: datetime) -> int:
    """Microseconds since the epoch of an aware datetime."""
    delta = instant - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
