"""User retention, churn and cohort metrics per tool.

Every window here runs over one user's distinct active months for one tool, so partition size is
bounded by the number of months, regardless of how many facts the user has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seatledger.functions.calendar import (
    to_month_index,
    calendar_month_diff,
    from_month_index,
)
from seatledger.functions.numeric import safe_divide, round_half_away_from_zero
from seatledger.operators.activity import get_active_months, get_latest_month
from seatledger.operators.series import fill_gaps


def monthly_retention(facts: DataFrame) -> DataFrame:
    """Compute the share of each month's users who use the same tool in the following month.

    The latest month has no following month yet, so its rate is 0.
    """
    return retention_from_active_months(get_active_months(facts))


def retention_from_active_months(active_months: DataFrame) -> DataFrame:
    """Compute ``monthly_retention`` from distinct active (month, tool_id, user_id) rows."""
    return _compute_retention(active_months.select("month", "tool_id", "user_id")).drop(
        "addresses"
    )


def retention_by_person(facts: DataFrame, renames: DataFrame) -> DataFrame:
    """Compute ``monthly_retention``, merging addresses linked by ``resolve_renames``."""
    current_ids = renames.select(F.col("address").alias("user_id"), "current_user_id")
    active_months = get_active_months(facts).join(current_ids, "user_id", "left")
    resolved_user_id = F.coalesce("current_user_id", "user_id").alias("user_id")
    return _compute_retention(
        active_months.select("month", "tool_id", resolved_user_id)
    )


def churn_flows(facts: DataFrame) -> DataFrame:
    """Count new, retained, returned and churned users per tool for every month since its first."""
    months_since_active = calendar_month_diff(
        F.lag("month").over(_user_history_window()), "month"
    )
    counts = (
        get_active_months(facts)
        .withColumn("absence", months_since_active)
        .groupBy("tool_id", to_month_index("month").alias("number"))
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("absence").isNull()).alias("new_users"),
            F.count_if(F.col("absence") == 1).alias("retained_users"),
            F.count_if(F.col("absence") > 1).alias("returned_users"),
        )
    )
    filled_counts = fill_gaps(
        counts, ["tool_id"], "number", to_month_index(get_latest_month(facts).scalar())
    )
    prev_active_users = F.lag("active_users", default=0).over(
        Window.partitionBy("tool_id").orderBy("number")
    )
    return filled_counts.select(
        from_month_index("number").alias("month"),
        "tool_id",
        "active_users",
        "new_users",
        "retained_users",
        "returned_users",
        (prev_active_users - F.col("retained_users")).alias("churned_users"),
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Count active users per tool, first-use cohort and number of months since first use."""
    cohort_keys = ["tool_id", "cohort_month"]
    counts = (
        get_active_months(facts)
        .withColumn("cohort_month", F.first("month").over(_user_history_window()))
        .groupBy(
            *cohort_keys,
            calendar_month_diff("cohort_month", "month").alias("months_since"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    cohort_age = calendar_month_diff("cohort_month", get_latest_month(facts).scalar())
    cohort_size = F.first("active_users").over(
        Window.partitionBy(*cohort_keys).orderBy("months_since")
    )
    return (
        fill_gaps(counts, cohort_keys, "months_since", cohort_age)
        .select(
            *cohort_keys,
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_users",
        )
        .withColumn("share", safe_divide(F.col("active_users"), F.col("cohort_size")))
    )


def _user_history_window() -> WindowSpec:
    return Window.partitionBy("tool_id", "user_id").orderBy("month")


def _compute_retention(user_months: DataFrame) -> DataFrame:
    """Compute retention from one row per month, tool and user email address.

    Each row counts in its own month and marks the user as retained in the previous month. Unlike a
    window over the user's history, this lets a month filter prune the scan to that month and the
    next.
    """
    retention_flags = user_months.withColumns(
        {"month": F.add_months("month", -1), "stays": F.lit(True)}
    )
    active_count = F.count("*")
    retained_count = F.count("stays")
    return (
        user_months.unionByName(retention_flags, allowMissingColumns=True)
        .groupBy("month", "tool_id", "user_id")
        .agg(
            F.count_if(F.isnull("stays")).alias("addresses"),
            F.bool_or("stays").alias("stays"),
        )
        .filter(F.col("addresses") > 0)
        .groupBy("month", "tool_id")
        .agg(
            F.sum("addresses").alias("addresses"),
            active_count.alias("active_users"),
            retained_count.alias("retained_next_month"),
            round_half_away_from_zero(retained_count / active_count, 3).alias(
                "retention_rate"
            ),
        )
    )
