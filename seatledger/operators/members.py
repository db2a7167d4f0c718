"""Clean and transform a chat workspace member export loaded as a table of raw strings.

Exposes the steps of ``exports`` individually and preserves row-level lineage, so a value in the
warehouse can be traced to its source row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions import cells
from seatledger.operators import periods
from seatledger.operators.exports import build_seat_snapshots
from seatledger.operators.keyed import keep_last
from seatledger.operators.measures import (
    counter_measures,
    model_and_feature_measures,
    unpivot_measures,
)
from seatledger.schemas import MEMBERS, ORG_LEVEL
from seatledger.sources.routes import COUNTERS

_ROW_KEY = ("file_name", "row_no")

# Maps the column names that ``periods`` expects to the export's date columns.
_DATE_COLUMNS = {
    "start": "period_start",
    "end": "period_end",
    "created": "created_or_invited_date",
    "first": "first_day_active_in_period",
    "last": "last_day_active_in_period",
}


def clean_members(export: DataFrame) -> DataFrame:
    """Parse each row's user ID, dates and totals into typed columns.

    ``bad_cells`` counts the non-missing values that failed to parse.
    """
    column_mapping = {
        "period_start": "start",
        "period_end": "end",
        "created_date": "created",
        "first_active": "first",
        "last_active": "last",
        "messages": "messages",
        "credits_used": "credits_used",
    }
    numeric_cols = ("messages", "credits_used")
    raw_cells = (
        cells.present(F.col(name)) for name in (*_DATE_COLUMNS.values(), *numeric_cols)
    )
    populated_count = sum(cell.isNotNull().cast("int") for cell in raw_cells)
    parsed_count = sum(
        F.col(name).isNotNull().cast("int") for name in column_mapping.values()
    )
    return _parse_columns(
        export.withColumn("filled", populated_count), *numeric_cols
    ).select(
        *_ROW_KEY,
        "user_id",
        *(F.col(column).alias(name) for name, column in column_mapping.items()),
        (F.col("filled") - parsed_count).alias("bad_cells"),
    )


def profile_date_values(export: DataFrame) -> DataFrame:
    """Return each date column's distinct raw values with their parsed dates and counts."""
    return _profile_values(export, list(_DATE_COLUMNS.values()), cells.day, "date")


def profile_numeric_values(export: DataFrame) -> DataFrame:
    """Return each numeric column's distinct raw values with their parsed numbers and counts."""
    return _profile_values(export, ["messages", *COUNTERS], cells.number, "value")


def explode_period_months(export: DataFrame) -> DataFrame:
    """Explode each row's period into calendar months, with the days of overlap in each."""
    period_months = periods.explode_months(
        _parse_columns(export), F.col("start"), F.col("end")
    )
    return period_months.select(*_ROW_KEY, "month", "overlap_days")


def prorate_messages(export: DataFrame) -> DataFrame:
    """Prorate each long period's message total across the months the member was active."""
    totals = _parse_columns(export, "messages").withColumnRenamed("messages", "value")
    return periods.prorate_long_periods(totals).select(
        *_ROW_KEY,
        "user_id",
        "month",
        "overlap_days",
        "window_days",
        F.col("value").alias("messages"),
    )


def extract_counter_facts(export: DataFrame) -> DataFrame:
    """Extract positive counters as facts, dated at the period start or prorated if it is long."""
    parsed = _parse_columns(export, *COUNTERS)
    totals = unpivot_measures(
        parsed, counter_measures(), *_ROW_KEY, "user_id", *_DATE_COLUMNS
    )
    return periods.allocate_period_totals(totals).select(
        *_ROW_KEY, "date", "user_id", "metric", "value"
    )


def extract_breakdown_entries(export: DataFrame) -> DataFrame:
    """Unpivot each row's per-model and per-feature counts into named metrics."""
    with_user_id = export.withColumn("user_id", cells.identity(F.col("email")))
    return unpivot_measures(
        with_user_id, model_and_feature_measures(), *_ROW_KEY, "user_id"
    )


def count_seats_by_status(export: DataFrame) -> DataFrame:
    """Count each file's enabled, pending and deleted seats for the month its periods end in."""
    statuses = export.select(
        "file_name",
        F.col("user_status").alias("status"),
        cells.day(F.col("period_end")).alias("anchor"),
    )
    return build_seat_snapshots(statuses, "file_name")


def get_member_statuses(export: DataFrame) -> DataFrame:
    """Return whether each member's seat is ``enabled``, based on their latest row."""
    statuses = export.select(
        cells.identity(F.col("email")).alias("user_id"),
        cells.day(F.col("period_end")).alias("period_end"),
        *_ROW_KEY,
        F.col("user_status").alias("status"),
    )
    return _get_latest_statuses(statuses)


def get_statuses_from_records(records: DataFrame) -> DataFrame:
    """Variant of ``get_member_statuses`` for typed records from CSV files with a status column."""
    column_mapping = {"anchor": "period_end", "line_no": "row_no"}
    return _get_latest_statuses(
        records.filter("has_status").withColumnsRenamed(column_mapping)
    )


def _get_latest_statuses(rows: DataFrame) -> DataFrame:
    order = ["period_end", *_ROW_KEY]
    is_enabled = cells.normalize_keyword("status").eqNullSafe("enabled")
    valid_rows = rows.filter(
        F.col("period_end").isNotNull() & (F.col("user_id") != ORG_LEVEL)
    )
    statuses = valid_rows.select("user_id", *order, is_enabled.alias("enabled"))
    return keep_last(statuses, MEMBERS.key, order).select(*MEMBERS.columns)


def _parse_columns(export: DataFrame, *numeric_cols: str) -> DataFrame:
    return export.withColumns(
        {
            "user_id": cells.identity(F.col("email")),
            **{
                name: cells.day(F.col(source_col))
                for name, source_col in _DATE_COLUMNS.items()
            },
            **{name: cells.number(F.col(name)) for name in numeric_cols},
        }
    )


def _profile_values(
    export: DataFrame,
    columns: list[str],
    parser: Callable[[Column], Column],
    output_col: str,
) -> DataFrame:
    raw_values = export.unpivot([], columns, "column_name", "cell").filter(
        F.col("cell").isNotNull()
    )
    value_counts = raw_values.groupBy("column_name", "cell").agg(
        F.count("*").alias("occurrences")
    )
    return value_counts.select(
        "column_name", "cell", parser(F.col("cell")).alias(output_col), "occurrences"
    )
