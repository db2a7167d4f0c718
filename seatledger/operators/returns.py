"""Return on investment (ROI): the value of hours saved compared with tool costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.functions.calendar import month_of, month_sequence, quarter_of
from seatledger.functions.numeric import (
    zero_if_null,
    safe_divide,
    relative_change,
    round_half_away_from_zero,
)
from seatledger.operators.activity import filter_user_activity, with_month
from seatledger.operators.adoption import add_seat_utilization
from seatledger.operators.hours import ESTIMATES, HOURS_SAVED
from seatledger.operators.registry import DEFAULT_HOURLY_RATE, monthly_licence_cost

# Costs of ownership beyond the licences, in dollars.
TRAINING_COST_PER_SEAT = 170.0
MONTHLY_ADMINISTRATION_COST = 680.0

ROI_COLUMNS = {
    "month": "date",
    "tool_id": "string",
    "display_name": "string",
    "hours_saved_conservative": "double",
    "hours_saved_expected": "double",
    "value_conservative_usd": "double",
    "value_expected_usd": "double",
    "monthly_cost_usd": "double",
    "roi_conservative": "double",
    "roi_expected": "double",
    "mau": "double",
    "cost_per_active_user_usd": "double",
    "data_quality": "string",
}


def scorecard(
    usage: DataFrame, tools: DataFrame, hourly_rate: float = DEFAULT_HOURLY_RATE
) -> DataFrame:
    """Compute adoption and ROI metrics for the registered tools in ``users_and_hours``.

    ``has_adoption`` and ``has_hours`` flag which metrics a row has. Value is computed from rounded
    hours so that readers can verify it; ROI is computed from unrounded dollar amounts.
    """
    licence_cost = F.when(F.col("has_hours"), monthly_licence_cost()).alias("licences")
    monthly_usage = add_seat_utilization(
        usage, tools, "has_adoption", "has_hours", *HOURS_SAVED, licence_cost
    )
    cost = F.col("licences")
    metrics = {
        "seats_inactive": F.when(F.col("has_adoption"), F.col("seats_inactive")),
        "monthly_cost_usd": round_half_away_from_zero(cost),
        "cost_per_active_user_usd": round_half_away_from_zero(
            safe_divide(cost, F.col("mau")), 2
        ),
    }
    for estimate in ESTIMATES:
        value = F.col(f"hours_saved_{estimate}") * hourly_rate
        metrics[f"value_{estimate}_usd"] = round_half_away_from_zero(value)
        metrics[f"roi_{estimate}"] = round_half_away_from_zero(
            relative_change(value, cost), 2
        )
    return monthly_usage.withColumns(metrics).drop("licences")


def monthly_roi(scorecard_df: DataFrame) -> DataFrame:
    """Return value, cost and ROI per month and tool, omitting months without priced usage."""
    return scorecard_df.filter("has_hours").select(*ROI_COLUMNS)


def roi_with_hard_savings(
    hours: DataFrame,
    ledger: DataFrame,
    tools: DataFrame,
    hourly_rate: float = DEFAULT_HOURLY_RATE,
) -> DataFrame:
    """Compute unrounded ROI from hours saved plus a ledger (``tool_id``, ``date``, ``dollars``).

    Each registered tool gets a row for every month with hours or a ledger entry. Negative and
    duplicate entries are included; entries without a date or a registered tool are dropped.
    """
    grouped_entries = ledger.dropna(subset="date").groupBy(
        month_of("date").alias("month"), "tool_id"
    )
    monthly_savings = hours.join(
        grouped_entries.agg(F.sum("dollars").alias("saved")),
        ["month", "tool_id"],
        "full",
    )
    values = {
        name: zero_if_null(f"hours_saved_{name}") * hourly_rate for name in ESTIMATES
    }
    hard_savings = zero_if_null("saved").cast("double")
    cost = monthly_licence_cost()
    return monthly_savings.join(tools, "tool_id").select(
        "month",
        "tool_id",
        *(value.alias(f"value_{name}_usd") for name, value in values.items()),
        hard_savings.alias("hard_savings_usd"),
        cost.alias("monthly_cost_usd"),
        *(
            relative_change(values[name] + hard_savings, cost).alias(f"roi_{name}")
            for name in ESTIMATES
        ),
    )


def executive_summary(scorecard_df: DataFrame) -> DataFrame:
    """Aggregate hours, value, spend and blended ROI across tools for months with adoption data."""
    totals = scorecard_df.groupBy("month").agg(
        F.bool_or("has_adoption").alias("listed"), *_total_aggregates()
    )
    return _with_blended_roi(totals.filter("listed").drop("listed"))


def quarterly_summary(roi: DataFrame, facts: DataFrame, tools: DataFrame) -> DataFrame:
    """Aggregate ``monthly_roi`` by quarter, with distinct active users across registered tools."""
    quarter = quarter_of("month").alias("quarter")
    totals = roi.groupBy(quarter).agg(
        F.size(F.collect_set("month")).alias("months"), *_total_aggregates()
    )
    active_users = (
        filter_user_activity(facts)
        .join(tools.select("tool_id"), "tool_id", "left_semi")
        .groupBy(quarter)
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    summary = totals.join(active_users, "quarter", "left").select(
        "quarter",
        "months",
        zero_if_null("active_users").alias("active_users"),
        *totals.columns[2:],
    )
    return _with_blended_roi(summary)


def payback(
    roi: DataFrame,
    facts: DataFrame,
    tools: DataFrame,
    training_cost_per_seat: float = TRAINING_COST_PER_SEAT,
    monthly_administration_cost: float = MONTHLY_ADMINISTRATION_COST,
) -> DataFrame:
    """Compute each tool's total cost of ownership and the months until it first breaks even.

    Costs accrue from the tool's first fact to the latest month across all facts, including months
    with no usage.
    """
    timeline = (
        with_month(facts)
        .groupBy("tool_id")
        .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
        .withColumn("last_month", F.max("last_month").over(Window.partitionBy()))
        .join(tools, "tool_id")
        .select(
            "tool_id",
            "first_month",
            (F.col("licensed_seats") * training_cost_per_seat).alias("setup_cost"),
            (monthly_licence_cost() + monthly_administration_cost).alias(
                "running_cost"
            ),
            F.posexplode(month_sequence("first_month", "last_month")).alias(
                "elapsed", "month"
            ),
        )
        .join(roi, ["month", "tool_id"], "left")
    )
    month_count = F.col("elapsed") + 1
    cumulative_cost = F.col("setup_cost") + month_count * F.col("running_cost")
    window = Window.partitionBy("tool_id").orderBy("month")
    cumulative_values = {
        name: F.sum(zero_if_null(f"value_{name}_usd")).over(window)
        for name in ESTIMATES
    }
    return (
        timeline.withColumns(cumulative_values)
        .groupBy("tool_id", "first_month")
        .agg(
            F.max(month_count).alias("months"),
            F.max_by(cumulative_cost, month_count).alias("total_cost_usd"),
            *(
                F.max_by(name, month_count).alias(f"value_{name}_usd")
                for name in ESTIMATES
            ),
            *(
                F.min(F.when(F.col(name) >= cumulative_cost, month_count)).alias(
                    f"payback_months_{name}"
                )
                for name in ESTIMATES
            ),
        )
    )


def _total_aggregates() -> list[Column]:
    aliases = {
        **{f"hours_saved_{name}": f"hours_{name}" for name in ESTIMATES},
        **{f"value_{name}_usd": f"value_{name}_usd" for name in ESTIMATES},
        "monthly_cost_usd": "spend_usd",
    }
    return [
        zero_if_null(F.sum(column)).alias(alias) for column, alias in aliases.items()
    ]


def _with_blended_roi(totals: DataFrame) -> DataFrame:
    spend = F.col("spend_usd")
    return totals.withColumns(
        {
            f"blended_roi_{n}": relative_change(F.col(f"value_{n}_usd"), spend)
            for n in ESTIMATES
        }
    )
