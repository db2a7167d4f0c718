"""Row-level queries on the ChatGPT workspace member export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatledger.operators import members
from seatledger.schemas import MEMBER_EXPORT
from seatledger.sources.tables import read_table


def clean_export_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each row's email, parse its dates and numbers, and count its invalid cells."""
    return members.clean_members(read_table(spark, folder, MEMBER_EXPORT))


def clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw value in the date columns with its parsed date."""
    return members.profile_date_values(read_table(spark, folder, MEMBER_EXPORT))


def clean_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw value in the numeric columns with its parsed number."""
    return members.profile_numeric_values(read_table(spark, folder, MEMBER_EXPORT))


def month_overlap_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each row's period into calendar months, with the days of overlap in each."""
    return members.explode_period_months(read_table(spark, folder, MEMBER_EXPORT))


def prorate_long_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Prorate long-period message totals across the months in which the member was active."""
    return members.prorate_messages(read_table(spark, folder, MEMBER_EXPORT))


def unpivot_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the counter columns into dated facts."""
    return members.extract_counter_facts(read_table(spark, folder, MEMBER_EXPORT))


def explode_breakdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the per-model and per-feature breakdowns into one named metric per entry."""
    return members.extract_breakdown_entries(read_table(spark, folder, MEMBER_EXPORT))


def seat_status_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's enabled, pending and deleted seat counts as organization-level facts."""
    return members.count_seats_by_status(read_table(spark, folder, MEMBER_EXPORT))
