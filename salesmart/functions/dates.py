"""Date keys, calendar attributes and arithmetic on ``timestamp_ntz`` values.

``date_trunc``, ``date_format`` and ``window`` convert these values via the session time zone, which
shifts timestamps that fall in a DST gap. The functions here avoid that shift.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_DATE_KEY = 0

_EARLIEST_TIME = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime | None) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def date_key(col_name: str) -> Column:
    """Convert a timestamp or date column to a yyyyMMdd integer, or ``NO_DATE_KEY`` if null."""
    key = f"year(`{col_name}`) * 10000 + month(`{col_name}`) * 100 + day(`{col_name}`)"
    return F.expr(f"coalesce({key}, {NO_DATE_KEY})")


def day_key(day: date) -> int:
    """Return the date key for a Python date."""
    return day.year * 10000 + day.month * 100 + day.day


def date_from_key(col_name: str) -> Column:
    """Convert a date key column to a date, mapping ``NO_DATE_KEY`` to null."""
    day = f"make_date(int(`{col_name}` div 10000), int(`{col_name}` div 100 % 100), `{col_name}` % 100)"
    return F.expr(f"CASE WHEN `{col_name}` <> {NO_DATE_KEY} THEN {day} END")


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(F.to_date(timestamp), "month")


def month_label(day: Column | str) -> Column:
    return F.date_format(day, "yyyy-MM")


def month_name(day: Column | str) -> Column:
    return F.date_format(day, "MMMM")


def day_name(day: Column | str) -> Column:
    return F.date_format(day, "EEEE")


def day_of_week(day: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (day_of_week(day) >= 6).cast("int")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count the full 24-hour periods between two timestamps, rather than calendar days."""
    return F.extract(F.lit("DAY"), end - start)


def floor_to_interval(col_name: str, seconds: int) -> Column:
    """Round a timestamp column down to a multiple of ``seconds``."""
    interval = f"INTERVAL {seconds} SECONDS"
    return F.expr(
        f"{_EARLIEST_TIME} + {interval} * ((`{col_name}` - {_EARLIEST_TIME}) div {interval})"
    )
