"""Conversions from epoch milliseconds to timestamps and calendar units.

Results are in UTC unless a time zone is passed. Timestamps are `TIMESTAMP_NTZ`, so values do not depend on the
session or system time zone. Null inputs return null.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# The Unix epoch was a Thursday, three days after the start of its week.
_EPOCH_WEEKDAY = 3


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def midnight_ms(day: datetime.date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - datetime.date(1970, 1, 1)).days * DAY_MS


def period_number(ms: Column | str, period_ms: int) -> Column:
    """Return the number of whole periods of length `period_ms` since the epoch."""
    return F.floor(_column(ms) / period_ms)


def to_timestamp(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp with millisecond precision."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.expr(
        "INTERVAL '0.001' SECOND"
    ) * _column(ms)


def period_start(ms: Column | str, period_ms: int) -> Column:
    """Return the timestamp rounded down to a multiple of `period_ms`."""
    return to_timestamp(period_number(ms, period_ms) * period_ms)


def truncate_to_second(ms: Column | str) -> Column:
    """Return the timestamp truncated to the second, which is the key of the time dimension."""
    return period_start(ms, SECOND_MS)


def date(ms: Column | str) -> Column:
    return F.date_from_unix_date(period_number(ms, DAY_MS).cast("int"))


def week_number(ms: Column | str) -> Column:
    """Return the index of the Monday-to-Sunday week, where week 0 contains the epoch."""
    return period_number(_column(ms) + _EPOCH_WEEKDAY * DAY_MS, WEEK_MS)


def week_start(ms: Column | str) -> Column:
    """Return the Monday of the week containing `ms`."""
    return F.date_from_unix_date((week_number(ms) * 7 - _EPOCH_WEEKDAY).cast("int"))


def hour(ms: Column | str) -> Column:
    return F.pmod(period_number(ms, HOUR_MS), F.lit(24)).cast("int")


def to_local_time(utc_time: Column, zone: str) -> Column:
    """Convert a UTC timestamp to local time in `zone`."""
    return (
        utc_time
        if zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a whole-second timestamp as a string such as `2020-11-01 09:05:00`.

    Avoids `date_format`, which converts through the session time zone and is affected by its DST gaps.
    """
    return timestamp.cast("string")


def parse_timestamp(text: Column | str) -> Column:
    """Parse the output of `format_timestamp`, returning null for invalid input."""
    return _column(text).try_cast("timestamp_ntz")


def calendar_columns(timestamp: Column | str) -> dict[str, Column]:
    """Return the time dimension columns. `week` is the ISO week, `year` the calendar year, and Sunday is weekday 1."""
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "week": F.weekofyear(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "weekday": F.dayofweek(timestamp),
    }


def year_and_month(ms: Column | str) -> list[Column]:
    """Return the `year` and `month` partition columns used by fact tables."""
    return [F.year(date(ms)).alias("year"), F.month(date(ms)).alias("month")]
