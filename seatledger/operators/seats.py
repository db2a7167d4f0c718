"""Seat allocation: licence counts, idle seats and roster drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.numeric import zero_if_null
from seatledger.operators.activity import (
    filter_latest_month,
    filter_user_activity,
    metric_value,
)
from seatledger.operators.exports import SEAT_STATUSES
from seatledger.operators.people import is_user_level, with_department
from seatledger.schemas import UNMAPPED

IDLE_AFTER_DAYS = 60


def latest_seat_snapshot(facts: DataFrame, tools: DataFrame, tool_id: str) -> DataFrame:
    """Return one row with a tool's purchased seats and its latest seat counts by status.

    A status missing from the latest snapshot is reported as 0 rather than carried forward.
    """
    matches_tool = F.col("tool_id") == tool_id
    metrics = [f"seats_{status}" for status in SEAT_STATUSES]
    latest = (
        facts.filter(
            matches_tool & ~is_user_level() & F.col("metric").startswith("seats_")
        )
        .groupBy("date")
        .agg(*(F.max(metric_value(metric)).alias(metric) for metric in metrics))
        .agg(
            F.max("date").alias("snapshot_date"),
            *(
                zero_if_null(F.max_by(metric, "date")).alias(metric)
                for metric in metrics
            ),
        )
    )
    purchased_seats = tools.filter(matches_tool).select("licensed_seats").scalar()
    return latest.select(
        F.lit(tool_id).alias("tool_id"),
        "snapshot_date",
        zero_if_null(purchased_seats).alias("seats_purchased"),
        *metrics,
    )


def find_shelfware(
    facts: DataFrame,
    tools: DataFrame,
    users: DataFrame,
    members: DataFrame,
    member_tool_id: str,
    as_of: date,
    idle_after_days: int = IDLE_AFTER_DAYS,
) -> DataFrame:
    """Find seats of registered tools that were never used or idle for at least ``idle_after_days``.

    ``members`` lists the user_ids that hold a seat of ``member_tool_id``. Other tools publish no
    member list, so any user who appears in their facts is assumed to hold a seat.
    """
    as_of = date(as_of.year, as_of.month, as_of.day)
    usage_date = F.when((F.col("value") > 0) & (F.col("date") <= as_of), F.col("date"))
    observed_seats = facts.filter(is_user_level()).select(
        "tool_id",
        "user_id",
        (F.col("tool_id") != member_tool_id).alias("holds"),
        usage_date.alias("used_on"),
    )
    member_seats = members.select(
        F.lit(member_tool_id).alias("tool_id"), "user_id", F.lit(True).alias("holds")
    )
    idle_days = F.datediff(F.lit(as_of), "last_used")
    idle_seats = (
        observed_seats.unionByName(member_seats, allowMissingColumns=True)
        .groupBy("tool_id", "user_id")
        .agg(F.bool_or("holds").alias("holds"), F.max("used_on").alias("last_used"))
        .filter(F.col("holds") & (idle_days.isNull() | (idle_days >= idle_after_days)))
    )
    return with_department(idle_seats.join(tools, "tool_id"), users).select(
        "tool_id",
        "user_id",
        "department",
        "last_used",
        idle_days.alias("idle_days"),
        F.col("monthly_cost_per_seat").alias("monthly_cost_usd"),
    )


def seat_use(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Return the first and last usage dates and the latest fact date per tool and user_id.

    Min and max are unaffected by order and duplicates, so results for any subsets of the facts can
    be combined with ``merge_seat_usage``. ``group_cols`` lists additional grouping columns.
    """
    usage_date = F.when(F.col("value") > 0, F.col("date"))
    return facts.groupBy("tool_id", "user_id", *group_cols).agg(
        F.min(usage_date).alias("first_used"),
        F.max(usage_date).alias("last_used"),
        F.max("date").alias("last_seen"),
    )


def merge_seat_usage(seat_usage: DataFrame, *group_cols: str) -> DataFrame:
    """Merge ``seat_use`` rows into one row per seat and combination of ``group_cols``."""
    return seat_usage.groupBy("tool_id", "user_id", *group_cols).agg(
        F.min("first_used").alias("first_used"),
        F.max("last_used").alias("last_used"),
        F.max("last_seen").alias("last_seen"),
    )


def flag_idle_seats(
    seat_usage: DataFrame, idle_after_days: int = IDLE_AFTER_DAYS
) -> DataFrame:
    """Add an ``idle`` flag to user-level ``seat_use`` seats, as of the latest date in all rows."""
    as_of = seat_usage.agg(F.max("last_seen")).scalar()
    is_idle = F.coalesce(F.datediff(as_of, "last_used") >= idle_after_days, F.lit(True))
    seats = merge_seat_usage(seat_usage.filter(is_user_level()))
    return seats.select(
        "tool_id", "user_id", "first_used", "last_used", is_idle.alias("idle")
    )


def detect_roster_drift(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Find users active in the latest month who are unknown, have left, or have no department."""
    active_accounts = (
        filter_user_activity(filter_latest_month(facts))
        .groupBy("user_id")
        .agg(
            F.array_join(F.sort_array(F.collect_set("tool_id")), ",").alias("tools"),
            F.size(F.collect_set("date")).cast("bigint").alias("days_used"),
            F.max("date").alias("last_used"),
        )
    )
    roster = users.select(
        "user_id", "active", "department", F.lit(True).alias("listed")
    )
    status = (
        F.when(F.col("listed").isNull(), "unknown")
        .when(~F.col("active"), "leaver")
        .when(F.coalesce("department", F.lit(UNMAPPED)) == UNMAPPED, "unmapped")
    )
    return (
        active_accounts.join(roster, "user_id", "left")
        .select("user_id", status.alias("status"), "tools", "days_used", "last_used")
        .dropna(subset="status")
    )
