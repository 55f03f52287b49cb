"""Timestamp parsing, truncation and formatting. Assumes the session time zone is UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_trunc,
    dayofmonth,
    floor,
    hour,
    lit,
    month,
    pmod,
    timestamp_micros,
    trim,
    unix_micros,
    unix_seconds,
    when,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

SUMMARY_LEVELS = ("minute", "hour", "day")

# Spark's cast also accepts "2024", "12:30" (as today) and time zone names, so validate the format first.
_ISO_TIMESTAMP_PATTERN = (
    r"^ *\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?)? *\z"
)


def parse_iso(text: Column) -> Column:
    """Parse an ISO date or datetime into a timestamp, or null if invalid. Values without an offset are UTC."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), trim(text).try_cast("timestamp"))


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as an ISO string with second precision and no offset."""
    return date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def as_utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO string to an aware UTC datetime, independent of the system time zone."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def timestamp_literal(moment: datetime | str) -> Column:
    """Convert a datetime or ISO string to a UTC timestamp literal."""
    return lit(as_utc(moment))


def truncate_to_level(ts: Column | str, level: str) -> Column:
    """Truncate to the minute, hour or day. Raise on an invalid level, for which ``date_trunc`` would return null."""
    if level not in SUMMARY_LEVELS:
        raise ValueError(
            f"level must be one of {', '.join(SUMMARY_LEVELS)}, not {level!r}"
        )
    return date_trunc(level, ts)


def period_offset_micros(ts: Column | str, period_seconds: int) -> Column:
    """Return the microseconds since the start of the period, with periods aligned to the Unix epoch."""
    return pmod(unix_micros(ts), lit(period_seconds * MICROS_PER_SECOND))


def period_start(ts: Column | str, period_seconds: int) -> Column:
    return timestamp_micros(unix_micros(ts) - period_offset_micros(ts, period_seconds))


def period_number(ts: Column | str, period_seconds: int) -> Column:
    return floor(unix_seconds(ts) / period_seconds)


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(
        unix_micros(ts) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def month_key(ts: Column | str) -> Column:
    """Return the month as a yyyyMM integer, such as 202412."""
    return year(ts) * 100 + month(ts)


def day_key(ts: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer, such as 20241231."""
    return month_key(ts) * 100 + dayofmonth(ts)


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    return {
        "year": year(ts),
        "month": month(ts),
        "day": dayofmonth(ts),
        "hour": hour(ts),
    }
