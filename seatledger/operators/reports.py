"""Monthly report tables, with column names shortened to fit the page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ADOPTION_HEADINGS = {
    "display_name": "tool",
    "mau": "mau",
    "licensed_seats": "seats",
    "activation_rate": "activation_rate",
    "seats_inactive": "seats_inactive",
    "data_quality": "data_quality",
}
_ROI_HEADINGS = {
    "display_name": "tool",
    "hours_saved_conservative": "hrs_cons",
    "hours_saved_expected": "hrs_exp",
    "value_conservative_usd": "value_cons",
    "value_expected_usd": "value_exp",
    "monthly_cost_usd": "cost",
    "roi_conservative": "roi_cons",
    "roi_expected": "roi_exp",
    "cost_per_active_user_usd": "cost_per_mau",
}


def rank_scorecard(scorecard: DataFrame) -> DataFrame:
    """Rank tools within each month by active users and by expected hours saved."""

    def rank_by(flag_col: str, metric_col: str) -> Column:
        order = (F.desc(flag_col), F.desc_nulls_last(metric_col), "tool_id")
        return F.when(
            F.col(flag_col),
            F.row_number().over(Window.partitionBy("month").orderBy(*order)),
        )

    return scorecard.select(
        *_alias_report_columns(_ADOPTION_HEADINGS | _ROI_HEADINGS),
        rank_by("has_adoption", "mau").alias("adoption_rank"),
        rank_by("has_hours", "hours_saved_expected").alias("roi_rank"),
    )


def build_adoption_table(adoption: DataFrame) -> DataFrame:
    """Build the adoption table, sorted by month and then by active users descending."""
    table = adoption.select(*_alias_report_columns(_ADOPTION_HEADINGS))
    return table.orderBy("month", F.desc_nulls_last("mau"), "tool_id")


def build_roi_table(roi: DataFrame) -> DataFrame:
    """Build the ROI table, sorted by month and then by expected hours saved descending."""
    table = roi.select(*_alias_report_columns(_ROI_HEADINGS))
    return table.orderBy("month", F.desc_nulls_last("hrs_exp"), "tool_id")


def list_available_months(adoption: DataFrame) -> DataFrame:
    """List the months available for reporting, newest first."""
    return adoption.select("month").distinct().orderBy(F.desc("month"))


def _alias_report_columns(headings: dict[str, str]) -> list[Column | str]:
    return [
        "month",
        "tool_id",
        *(F.col(name).alias(heading) for name, heading in headings.items()),
    ]
