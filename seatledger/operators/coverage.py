"""Telemetry coverage gaps: months with missing data and usage reported only in surveys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.functions.calendar import month_of, month_sequence
from seatledger.functions.numeric import zero_if_null
from seatledger.operators.activity import get_active_months, with_month
from seatledger.operators.hours import ESTIMATES
from seatledger.operators.keyed import keep_last
from seatledger.operators.people import is_user_level
from seatledger.operators.registry import monthly_licence_cost
from seatledger.operators.responses import WEEKS_PER_MONTH

_TOOL_MONTH = ["month", "tool_id"]


def summarize_monthly_coverage(facts: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Return the sources and number of days with data for each month and tool that has facts.

    ``personal`` is true if any fact is user-level, and ``priced`` if any has a multiplier.
    """
    by_day = with_month(facts).groupBy(*_TOOL_MONTH, "date", "source", "metric")
    return aggregate_deliveries_by_month(
        by_day.agg(F.bool_or(is_user_level()).alias("personal")), multipliers
    )


def aggregate_deliveries_by_month(
    deliveries: DataFrame, multipliers: DataFrame
) -> DataFrame:
    """Compute ``summarize_monthly_coverage`` from pre-aggregated daily rows.

    ``deliveries`` has one row per tool, date, source and metric, with a ``personal`` flag.
    """
    rated_metrics = multipliers.select("tool_id", "metric", F.lit(True).alias("priced"))
    daily_coverage = deliveries.join(rated_metrics, ["tool_id", "metric"], "left")
    return daily_coverage.groupBy(_TOOL_MONTH).agg(
        F.collect_set("source").alias("sources"),
        F.size(F.collect_set("date")).cast("bigint").alias("days"),
        F.bool_or("personal").alias("personal"),
        F.bool_or("priced").alias("priced"),
    )


def coverage_gaps(
    monthly_coverage: DataFrame, mentions: DataFrame, tools: DataFrame
) -> DataFrame:
    """Return each registered tool's coverage level for every month in the facts' date range.

    ``missing_sources`` lists sources with data in an earlier month but not in this one.
    ``unreported_cost_usd`` is the licence cost of a month without priced usage, which the ROI
    figures exclude. ``monthly_coverage``, the output of ``summarize_monthly_coverage``, is read
    twice, so materialize it first.
    """
    months = monthly_coverage.agg(
        month_sequence(F.min("month"), F.max("month"))
    ).scalar()
    cumulative_window = Window.partitionBy("tool_id").orderBy("month")
    known_sources = F.flatten(F.collect_list("sources").over(cumulative_window))
    missing_sources = F.sort_array(
        F.array_except(known_sources, F.coalesce("sources", F.array()))
    )
    coverage_level = (
        F.when(F.col("personal"), "user")
        .when(~F.col("personal"), "organization")
        .when(F.col("mentions").isNotNull(), "survey")
        .otherwise("none")
    )
    unreported_cost = F.when(F.col("priced"), 0.0).otherwise(monthly_licence_cost())
    return (
        tools.withColumn("months", months)
        .withColumn("month", F.explode("months"))
        .join(monthly_coverage, _TOOL_MONTH, "left")
        .join(mentions, _TOOL_MONTH, "left")
        .select(
            *_TOOL_MONTH,
            "data_quality",
            coverage_level.alias("coverage"),
            zero_if_null("days").alias("days_with_data"),
            F.array_join(missing_sources, ",").alias("missing_sources"),
            unreported_cost.alias("unreported_cost_usd"),
        )
    )


def self_reported_hours(
    responses: DataFrame,
    facts: DataFrame,
    multipliers: DataFrame,
    tool_id: str = "copilot",
) -> DataFrame:
    """Estimate the code assistant's monthly active days and hours saved from survey responses.

    Uses each user's latest valid answer (0 to 7 days a week) in the month. The ``unseen`` columns
    cover users who report usage but have none in that month's facts. Hours are null if active days
    have no multiplier. Results are not extrapolated to non-respondents.
    """
    days = F.col("copilot_days_per_week")
    valid_responses = responses.filter(is_user_level() & days.between(0, 7)).select(
        month_of("survey_date").alias("month"), "user_id", "survey_date", days
    )
    active_months = get_active_months(facts.filter(F.col("tool_id") == tool_id))
    is_survey_only = (days > 0) & F.col("tool_id").isNull()
    monthly_totals = (
        keep_last(valid_responses, ["month", "user_id"], ["survey_date"])
        .join(active_months, ["month", "user_id"], "left")
        .groupBy("month")
        .agg(
            F.count("*").alias("respondents"),
            F.count_if(days > 0).alias("reported_users"),
            (F.sum(days) * WEEKS_PER_MONTH).alias("reported_days"),
            F.count_if(is_survey_only).alias("unseen_users"),
            (zero_if_null(F.sum(F.when(is_survey_only, days))) * WEEKS_PER_MONTH).alias(
                "unseen_days"
            ),
        )
    )
    rates = multipliers.filter(
        (F.col("tool_id") == tool_id) & (F.col("metric") == "active_days")
    )
    minutes = {
        name: rates.agg(F.max(f"minutes_saved_{name}")).scalar() for name in ESTIMATES
    }

    def estimate_hours(days_col: str, prefix: str) -> list[Column]:
        return [
            (F.col(days_col) * minutes[n] / 60).alias(f"{prefix}_{n}")
            for n in ESTIMATES
        ]

    return monthly_totals.select(
        *monthly_totals.columns[:4],
        *estimate_hours("reported_days", "hours"),
        "unseen_users",
        *estimate_hours("unseen_days", "unseen_hours"),
    )
