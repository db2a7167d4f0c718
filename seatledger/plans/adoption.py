"""Tool adoption and engagement queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatledger.jobs.summaries import USER_SKETCHES, store_user_sketches
from seatledger.kpis import Kpis
from seatledger.operators import adoption, engagement, sketches
from seatledger.plans.trial import create_empty_warehouse
from seatledger.sources.scratch import Scratch


def fact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate facts, keeping the maximum value reported by any source."""
    return Kpis.of_folder(spark, folder).reconciled_facts


def user_activity_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return active days and messages per user, tool and month."""
    return Kpis.of_folder(spark, folder).user_months


def adoption_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly active users, activation rate and unused seats per tool."""
    return Kpis.of_folder(spark, folder).adoption


def adoption_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly active users per tool."""
    return Kpis.of_folder(spark, folder).weekly_adoption


def mau_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly active users and three-month growth, flagging tools that have stalled."""
    return adoption.adoption_trend(Kpis.of_folder(spark, folder).adoption)


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact rolling 1-, 7- and 30-day active user counts per day and tool."""
    return adoption.rolling_active_users(Kpis.of_folder(spark, folder).facts)


def tool_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count users shared by each pair of tools per month, to identify duplicate licences."""
    return adoption.tool_overlap(Kpis.of_folder(spark, folder).facts)


def engagement_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return active days and messages per engaged user, by tool and month."""
    return Kpis.of_folder(spark, folder).engagement


def engagement_depth_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Return messages, sessions and actions per active user, by tool and week."""
    return engagement.weekly_depth(Kpis.of_folder(spark, folder).facts)


def department_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Count engaged users per department, tool and month."""
    return Kpis.of_folder(spark, folder).departments


def department_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return engaged users as a share of headcount, for the tool-by-department heatmap."""
    kpis = Kpis.of_folder(spark, folder)
    return engagement.department_coverage(
        Scratch(spark).store(kpis.departments), kpis.users
    )


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active users per week, month and quarter from stored daily sketches."""
    warehouse = create_empty_warehouse(spark)
    store_user_sketches(warehouse, Kpis.of_folder(spark, folder).facts)
    return sketches.estimate_active_users(warehouse.read(USER_SKETCHES))


def approx_message_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of messages per user, by tool and month."""
    return sketches.message_percentiles(Kpis.of_folder(spark, folder).facts)
