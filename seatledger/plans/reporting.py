"""Queries for the monthly report, the BI export and SQL access to the KPI views."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from seatledger.jobs.export import export_kpis
from seatledger.jobs.report import MonthlyReport, get_sorted_view
from seatledger.kpis import Kpis
from seatledger.operators import activity, reports
from seatledger.sources.scratch import Scratch

ADOPTION_PAGE = """
    SELECT month, tool_id, department, d.active_users, e.active_users AS tool_active_users,
           avg_active_days, messages_per_active_user, retention_rate
    FROM v_department_monthly d
    JOIN kpi_engagement_monthly e USING (month, tool_id)
    LEFT JOIN kpi_retention_monthly USING (month, tool_id)
    WHERE month = :month
"""


def latest_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest month with data, which is the default reporting month."""
    return activity.get_latest_month(Kpis.of_folder(spark, folder).facts)


def available_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months available for reporting, newest first."""
    return reports.list_available_months(Kpis.of_folder(spark, folder).adoption)


def monthly_kpi_report(
    spark: SparkSession, folder: str, month: date | None = None
) -> DataFrame:
    """Return adoption, hours saved and ROI per tool for one month (default: the latest)."""
    return MonthlyReport(Kpis.of_folder(spark, folder), month).scorecard()


def adoption_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report's adoption table for all months."""
    return reports.build_adoption_table(Kpis.of_folder(spark, folder).adoption)


def roi_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report's hours saved and ROI table for all months."""
    return reports.build_roi_table(Kpis.of_folder(spark, folder).roi)


def kpi_slices(
    spark: SparkSession,
    folder: str,
    view: str = "v_department_monthly",
    month: date | None = None,
) -> DataFrame:
    """Return a view sorted for display, optionally filtered to one month."""
    return get_sorted_view(Kpis.of_folder(spark, folder), view, month)


def sql_over_kpis(
    spark: SparkSession, folder: str, month: date | None = None
) -> DataFrame:
    """Join one month's department usage to tool engagement and retention using Spark SQL.

    Retention also needs the following month, so ``month`` defaults to the second-latest month.
    Only those two months are read. The views are then registered over all months for later queries.
    """
    kpis = Kpis.of_folder(spark, folder)
    if month is None:
        month = (
            activity.get_latest_month(kpis.facts).first()[0] or date.today()
        ) - timedelta(days=1)
    month = month.replace(day=1)
    page_df = kpis.of_months([month, month + timedelta(days=31)]).sql(
        ADOPTION_PAGE, {"month": month}
    )
    kpis.register()
    return page_df


def curated_export(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Export the KPI tables as CSV (to scratch space by default) and return a summary per table."""
    return export_kpis(
        Kpis.of_folder(spark, folder), out_dir or f"{Scratch(spark).folder}/export"
    )
