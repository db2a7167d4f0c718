"""Date and timestamp helpers. None of them depends on the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_EPOCH = date(1970, 1, 1)


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its calendar month."""
    return F.trunc(day, "month")


def week_of(day: Column | str) -> Column:
    """Truncate a date to the Monday on or before it."""
    return F.trunc(day, "week")


def quarter_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its calendar quarter."""
    return F.trunc(day, "quarter")


def month_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array of month start dates from the month of ``start`` through that of ``end``."""
    return F.transform(
        F.sequence(F.lit(0), calendar_month_diff(start, end)),
        lambda offset: F.add_months(month_of(start), offset),
    )


def calendar_month_diff(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def to_month_index(month: Column | str) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    return calendar_month_diff(F.lit(_EPOCH), month)


def from_month_index(month_index: Column | str) -> Column:
    """Convert a month index to its start date. Inverse of ``to_month_index``."""
    return F.add_months(F.lit(_EPOCH), month_index)


def in_months(day: Column, months: Iterable[date]) -> Column:
    """Check whether ``day`` is in one of ``months``, with bounds for Parquet predicate pushdown."""
    starts = sorted(month.replace(day=1) for month in months)
    if not starts:
        return F.lit(False)
    return day.between(starts[0], F.last_day(F.lit(starts[-1]))) & month_of(day).isin(
        starts
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def utc_timestamp_literal(value: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal. Naive values are assumed to be UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def epoch_seconds(utc_timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to seconds since the Unix epoch."""
    elapsed = utc_timestamp - utc_timestamp_literal(datetime(1970, 1, 1))
    return elapsed.cast("decimal(20, 6)").cast("double")


def format_file_timestamp(utc_timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` for file names: ``yyyyMMddTHHmmss`` plus six fractional digits."""
    digits = F.rpad(F.regexp_replace(utc_timestamp.cast("string"), r"\D", ""), 20, "0")
    return F.concat_ws("T", F.substring(digits, 1, 8), F.substring(digits, 9, 12))
