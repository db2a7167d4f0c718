"""Reports for the June 2026 reporting cycle, with dates pinned for reproducibility.

The underlying functions accept any date and default to the current time or the latest data.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.jobs.dashboard import publish_dashboard
from seatledger.kpis import Kpis
from seatledger.plans import data_quality, reporting, tool_detail
from seatledger.sources.scratch import Scratch

LOADED_AT = datetime(2026, 6, 15)
PERIOD_END = date(2026, 5, 31)
LAST_RETENTION_MONTH = date(2026, 4, 1)

# Parameters for a later dashboard run that reports on an earlier month and a different tool.
FOLLOW_UP_PARAMS = {
    "month": date(2026, 2, 1),
    "tool_id": "claude",
    "as_of": datetime(2026, 7, 5),
}


def stale_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sources that were stale as of the cycle's load time."""
    return data_quality.stale_sources(spark, folder, LOADED_AT)


def shelfware_seats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the idle seats that could be reclaimed at the end of the period."""
    return tool_detail.shelfware_seats(spark, folder, PERIOD_END)


def sql_over_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the adoption report for the cycle's latest month with retention data."""
    return reporting.sql_over_kpis(spark, folder, LAST_RETENTION_MONTH)


def dashboard_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard, overwrite it with the follow-up, and return both headline KPI rows."""
    kpis = Kpis.of_folder(spark, folder)
    out_dir = f"{Scratch(spark).folder}/dashboard"
    initial_df, follow_up_df = (
        publish_dashboard(kpis, out_dir, **params).select(F.lit(run).alias("run"), "*")
        for run, params in enumerate([{"as_of": LOADED_AT}, FOLLOW_UP_PARAMS], start=1)
    )
    return initial_df.unionByName(follow_up_df)
