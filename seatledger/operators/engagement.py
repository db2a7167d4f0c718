"""Engagement metrics: usage intensity per tool and adoption by department."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.numeric import (
    zero_if_null,
    safe_divide,
    round_half_away_from_zero,
)
from seatledger.operators.activity import active_users, reconcile_facts, with_week
from seatledger.operators.people import is_user_level, with_department
from seatledger.schemas import UNMAPPED

# Metrics that measure usage volume.
VOLUME_METRICS = ("messages", "sessions", "actions")


def monthly_engagement(engaged_users: DataFrame) -> DataFrame:
    """Return average active days and messages per engaged user, by month and tool.

    Users with only a message total have no day count and are excluded from ``avg_active_days``.
    """
    days = F.col("active_days")
    return engaged_users.groupBy("month", "tool_id").agg(
        F.count("*").alias("active_users"),
        round_half_away_from_zero(F.avg(F.when(days != 0, days)), 1).alias(
            "avg_active_days"
        ),
        round_half_away_from_zero(F.sum("messages") / F.count("*"), 1).alias(
            "messages_per_active_user"
        ),
    )


def department_activity(engaged_users: DataFrame, users: DataFrame) -> DataFrame:
    """Count engaged users per month, tool and current department."""
    by_department = with_department(engaged_users, users).groupBy(
        "month", "tool_id", "department"
    )
    return by_department.agg(F.count("*").alias("active_users"))


def department_coverage(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Return active users as a share of department headcount, zero-filling inactive departments.

    ``activity``, the output of ``department_activity``, is read twice, so materialize it first.
    """
    headcounts = (
        users.filter(~F.col("active").eqNullSafe(False))
        .groupBy(F.coalesce("department", F.lit(UNMAPPED)).alias("department"))
        .agg(F.count("*").alias("headcount"))
    )
    # One entry per heatmap column (month and tool), so this does not grow with users or departments.
    tool_months = activity.agg(F.collect_set(F.struct("month", "tool_id"))).scalar()
    headcount_grid = headcounts.withColumn("tool_months", tool_months).select(
        F.inline("tool_months"), "department", "headcount"
    )
    join_keys = ["month", "tool_id", "department"]
    active_count = zero_if_null("active_users")
    headcount = zero_if_null("headcount")
    return activity.join(headcount_grid, join_keys, "full").select(
        *join_keys,
        active_count.alias("active_users"),
        headcount.alias("headcount"),
        safe_divide(active_count, headcount).alias("coverage"),
    )


def weekly_depth(facts: DataFrame) -> DataFrame:
    """Return messages, sessions and actions per active user, by week and tool.

    Falls back to organization-level totals only where there are no user-level facts.
    """
    value = F.col("value")
    total = F.coalesce(F.sum(F.when(is_user_level(), value)), F.sum(value))
    totals = (
        with_week(reconcile_facts(facts.filter(F.col("metric").isin(*VOLUME_METRICS))))
        .groupBy("week", "tool_id", "metric")
        .agg(total.alias("total"))
    )
    joined = totals.join(
        active_users(with_week(facts), "week"), ["week", "tool_id"], "left"
    )
    return joined.withColumn(
        "depth", safe_divide(F.col("total"), F.col("active_users"))
    )
