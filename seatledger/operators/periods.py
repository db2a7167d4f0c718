"""Allocate the period totals reported by exports to dates.

A total covering about a month or less is assigned to the period's start date. Doing the same for
an annual total would put all usage in one month, so longer periods are prorated by day count
across the months the member was active. None of these transformations shuffle.

Period rows have the date columns ``start`` and ``end`` (inclusive), ``created`` (account creation)
and ``first`` and ``last`` (activity within the period); all except ``start`` are nullable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.calendar import month_of, calendar_month_diff

# A period is long if it ends more than this many days after its start. Monthly exports are shorter.
LONG_PERIOD_DAYS = 40


def is_long_period() -> Column:
    return F.coalesce(F.datediff("end", "start") > LONG_PERIOD_DAYS, F.lit(False))


def explode_months(rows: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Explode each row into one row per calendar ``month`` overlapping an inclusive date range.

    ``overlap_days`` is the number of days in the range that fall in that month, and ``window_days``
    is the range's total length. Rows with an inverted range or a null bound are dropped.
    """
    start = F.col("_since")
    end = F.col("_until")
    month = F.col("month")
    month_offsets = F.sequence(F.lit(0), calendar_month_diff(start, end))
    overlap_days = (
        F.datediff(F.least(end, F.last_day(month)), F.greatest(start, month)) + 1
    )
    return (
        rows.withColumns({"_since": first_day, "_until": last_day})
        .withColumn("_step", F.explode(F.when(start <= end, month_offsets)))
        .withColumn("month", F.add_months(month_of(start), "_step"))
        .withColumns(
            {"overlap_days": overlap_days, "window_days": F.datediff(end, start) + 1}
        )
        .drop("_since", "_until", "_step")
    )


def allocate_period_totals(totals: DataFrame) -> DataFrame:
    """Assign a ``date`` to each period's ``value``, prorating long periods across months.

    Drops rows with a null start and long periods without a positive value.
    """
    start = F.col("start")
    window_start, window_end = _proration_window()
    prorated = _prorate_by_month(
        totals,
        F.when(is_long_period(), window_start).otherwise(start),
        F.when(is_long_period(), window_end).otherwise(start),
    )
    return prorated.withColumn(
        "date", F.when(is_long_period(), F.col("month")).otherwise(start)
    )


def prorate_long_periods(totals: DataFrame) -> DataFrame:
    """Filter to long periods and prorate each ``value`` by month (see ``explode_months``)."""
    window_start, window_end = _proration_window()
    return _prorate_by_month(totals, F.when(is_long_period(), window_start), window_end)


def _proration_window() -> tuple[Column, Column]:
    """Return the member's possible active date range, or the full period if the dates conflict."""
    earliest = F.greatest("start", "created", "first")
    latest = F.least("end", "last")
    is_valid_range = earliest <= latest
    first_day = F.when(is_valid_range, earliest).otherwise(F.col("start"))
    last_day = F.when(is_valid_range, latest).otherwise(F.col("end"))
    return F.when(F.col("value") > 0, first_day), last_day


def _prorate_by_month(
    totals: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    prorated_value = F.col("value") * F.col("overlap_days") / F.col("window_days")
    return explode_months(totals, first_day, last_day).withColumn(
        "value", prorated_value
    )
