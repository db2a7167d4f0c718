"""Shared building blocks for all KPIs: fact deduplication and user activity.

Two optimizations keep the KPIs cheap. Whether a user was active does not depend on the reporting
source, so user counts skip source reconciliation. Sums filter to the metrics they need before
reconciling, so only those rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.calendar import in_months, month_of, week_of
from seatledger.functions.numeric import zero_if_null, positive_or_null
from seatledger.operators.partitioning import repartition_by_key
from seatledger.operators.people import is_user_level

FACT_KEY = ("date", "tool_id", "user_id", "metric")


def with_month(facts: DataFrame) -> DataFrame:
    """Add ``month`` if missing. An existing column is kept to preserve partition pruning."""
    return (
        facts
        if "month" in facts.columns
        else facts.withColumn("month", month_of("date"))
    )


def with_week(facts: DataFrame) -> DataFrame:
    return facts.withColumn("week", week_of("date"))


def of_months(facts: DataFrame, months: Collection[date]) -> DataFrame:
    """Filter facts to the given months, pruning both partitions and Parquet row groups."""
    month_starts = [month.replace(day=1) for month in months]
    return with_month(facts).filter(
        F.col("month").isin(month_starts) & in_months(F.col("date"), month_starts)
    )


def get_latest_month(facts: DataFrame) -> DataFrame:
    """Return a single row with the latest ``month``, which is null if there are no facts."""
    return with_month(facts).agg(F.max("month").alias("month"))


def filter_latest_month(facts: DataFrame) -> DataFrame:
    """Filter facts to the latest month, collecting it first so that other months are pruned."""
    month = get_latest_month(facts).first()["month"]
    return of_months(facts, [month] if month else [])


def reconcile_facts(facts: DataFrame, folded: bool = False) -> DataFrame:
    """Deduplicate facts by date, tool, user and metric, keeping the maximum value across sources.

    An export and an API pull often cover the same days. Taking the maximum avoids double counting
    and favours the more complete source.

    A key normally has one row per source, too few to benefit from map-side aggregation. Set
    ``folded`` to enable it when the caller has collapsed many facts onto the same key.
    """
    group_keys = ("month", *FACT_KEY)
    df = (
        with_month(facts)
        if folded
        else repartition_by_key(with_month(facts), *group_keys)
    )
    return df.groupBy(*group_keys).agg(F.max("value").alias("value"))


def filter_user_activity(facts: DataFrame) -> DataFrame:
    """Filter to user-level facts with a positive value, regardless of metric or source."""
    return with_month(facts).filter(is_user_level() & (F.col("value") > 0))


def get_active_months(facts: DataFrame) -> DataFrame:
    """Return the distinct ``(month, tool_id, user_id)`` rows with user-level activity."""
    return filter_user_activity(facts).select("month", "tool_id", "user_id").distinct()


def get_active_dates(facts: DataFrame) -> DataFrame:
    """Return the distinct ``(month, date, tool_id, user_id)`` rows with user-level activity."""
    return (
        filter_user_activity(facts)
        .select("month", "date", "tool_id", "user_id")
        .distinct()
    )


def metric_value(metric: str) -> Column:
    """Return ``value`` for the given metric and null otherwise, for conditional aggregation."""
    return F.when(F.col("metric") == metric, F.col("value"))


def active_users(facts: DataFrame, period_col: str) -> DataFrame:
    """Count active users per ``period_col`` and tool.

    Some tools report only totals. Without user-level activity, the count falls back to the period's
    maximum organization-level ``active_users``, which is a lower bound and may be null.
    """
    by_user = facts.filter(is_adoption_fact()).groupBy(period_col, "tool_id", "user_id")
    return (
        by_user.agg(reported_users())
        .groupBy(period_col, "tool_id")
        .agg(count_active_users(is_user_level()))
    )


def is_adoption_fact() -> Column:
    """Check whether a fact is organization-level or has a positive user-level value."""
    return ~is_user_level() | (F.col("value") > 0)


def reported_users() -> Column:
    """Return a group's maximum organization-level ``active_users``, aliased as ``reported``."""
    return F.max(F.when(~is_user_level(), metric_value("active_users"))).alias(
        "reported"
    )


def count_active_users(is_active: Column) -> Column:
    """Count active users in a group with one row per user, falling back to ``reported`` if zero."""
    active_count = positive_or_null(F.count_if(is_active)).cast("double")
    return F.coalesce(active_count, F.max("reported")).alias("active_users")


def user_months(facts: DataFrame) -> DataFrame:
    """Aggregate active days and messages for each month, tool and user with any fact.

    Active days are the sum of daily flags and period totals. Other metrics only ensure that the
    user appears in the result, so they are collapsed into one row per month before the shuffle.
    """
    is_activity_metric = has_activity_metric()
    user_facts = with_month(facts).filter(is_user_level())
    return _aggregate_user_months(
        user_facts.withColumn("date", F.when(is_activity_metric, F.col("date")))
    )


def engaged_user_months(facts: DataFrame) -> DataFrame:
    """Return the rows of ``user_months`` with positive active days or messages."""
    return filter_engaged_users(
        _aggregate_user_months(
            with_month(facts).filter(is_user_level() & has_activity_metric())
        )
    )


def filter_engaged_users(monthly_totals: DataFrame) -> DataFrame:
    """Filter monthly totals to user-level rows with positive active days or messages."""
    is_engaged = (F.col("active_days") > 0) | (F.col("messages") > 0)
    return monthly_totals.filter(is_user_level() & is_engaged).select(
        "month", "tool_id", "user_id", "active_days", "messages"
    )


def activity_aggregates() -> list[Column]:
    """Return the ``active_days`` and ``messages`` aggregates for one user's reconciled facts."""
    active_days = F.count_if(metric_value("active") > 0) + zero_if_null(
        F.sum(metric_value("active_days"))
    )
    return [
        active_days.alias("active_days"),
        F.sum(metric_value("messages")).alias("messages"),
    ]


def has_activity_metric() -> Column:
    """Check whether a fact counts towards active days or messages."""
    return F.col("metric").isin("active", "active_days", "messages")


def _aggregate_user_months(facts: DataFrame) -> DataFrame:
    group_keys = ("month", "tool_id", "user_id")
    daily_activity = facts.groupBy(*group_keys, "date").agg(
        F.max(metric_value("active")).alias("flag"),
        F.max(metric_value("active_days")).alias("days"),
        F.max(metric_value("messages")).alias("messages"),
    )
    return daily_activity.groupBy(*group_keys).agg(
        (F.count_if(F.col("flag") > 0) + zero_if_null(F.sum("days"))).alias(
            "active_days"
        ),
        F.sum("messages").alias("messages"),
    )
