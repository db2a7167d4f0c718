"""Build the monthly report as DataFrames for downstream rendering."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.kpis import Kpis
from seatledger.operators import reports
from seatledger.operators.activity import get_latest_month

# Display sort order for each view; a leading "-" means descending.
VIEW_SORT_KEYS = {
    "v_fact_dedup": ("date", "tool_id", "user_id", "metric"),
    "v_multiplier_current": ("tool_id", "metric"),
    "v_user_activity_monthly": ("month", "tool_id", "user_id"),
    "kpi_adoption_monthly": ("month", "-mau", "tool_id"),
    "kpi_adoption_weekly": ("week", "tool_id"),
    "kpi_engagement_monthly": ("month", "tool_id"),
    "v_department_monthly": ("month", "tool_id", "department"),
    "kpi_retention_monthly": ("-month", "tool_id"),
    "kpi_hours_saved_monthly": ("month", "-hours_saved_expected", "tool_id"),
    "kpi_roi_monthly": ("month", "-value_expected_usd", "tool_id"),
    "kpi_survey_summary": ("month",),
    "v_survey_tool_mentions": ("month", "-mentions", "tool_id"),
    "v_source_freshness": ("source",),
}


class MonthlyReport:
    """Report for a single month, by default the latest with facts. Only that month is scanned.

    If there are no facts yet, ``month`` is None and the monthly tables are empty.
    """

    def __init__(self, kpis: Kpis, month: date | None = None):
        self.month = (
            month.replace(day=1)
            if month
            else get_latest_month(kpis.facts).first()["month"]
        )
        self._kpis = kpis.of_months([self.month] if self.month else [])

    def scorecard(self) -> DataFrame:
        """Return each tool's adoption and ROI metrics, with its rank for both."""
        return reports.rank_scorecard(self._kpis.scorecard)

    def adoption(self) -> DataFrame:
        return reports.build_adoption_table(self._kpis.adoption)

    def roi(self) -> DataFrame:
        return reports.build_roi_table(self._kpis.roi)

    def responses(self) -> DataFrame:
        """Return the survey summary for all months, as a cross-check on the modelled hours."""
        return get_sorted_view(self._kpis, "kpi_survey_summary")

    def freshness(self) -> DataFrame:
        return get_sorted_view(self._kpis, "v_source_freshness")


def get_sorted_view(kpis: Kpis, view: str, month: date | None = None) -> DataFrame:
    """Return a view sorted for display, optionally filtered to ``month`` (monthly views only)."""
    df = kpis.view(view)
    if month is not None:
        if "month" not in df.columns:
            raise ValueError(f"{view} has no months")
        df = df.filter(F.col("month") == month.replace(day=1))
    sort_columns = (
        F.desc(key[1:]) if key[0] == "-" else F.asc(key) for key in VIEW_SORT_KEYS[view]
    )
    return df.orderBy(*sort_columns)
