"""Approximate aggregates from mergeable sketches, for metrics too expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.calendar import month_of, quarter_of, week_of
from seatledger.operators.activity import filter_user_activity, reconcile_facts
from seatledger.operators.people import is_user_level

ALL_TOOLS = "(all)"

# 2^14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8 percent.
SKETCH_LOG_BUCKETS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_user_sketches(facts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of active users per day and tool. Sketches contain no emails."""
    grouped = filter_user_activity(facts).groupBy("date", "tool_id")
    return grouped.agg(F.hll_sketch_agg("user_id", SKETCH_LOG_BUCKETS).alias("sketch"))


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active users per week, month and quarter, by tool and across all tools."""
    grains = {"week": week_of, "month": month_of, "quarter": quarter_of}
    periods = (
        F.struct(F.lit(grain).alias("grain"), truncate("date").alias("period_start"))
        for grain, truncate in grains.items()
    )
    return (
        sketches.select("tool_id", "sketch", F.inline(F.array(*periods)))
        .withColumn("tool_id", F.explode(F.array("tool_id", F.lit(ALL_TOOLS))))
        .groupBy("grain", "period_start", "tool_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_users"))
    )


def message_percentiles(facts: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of messages per user, by month and tool."""
    totals = (
        reconcile_facts(facts.filter(is_user_level() & (F.col("metric") == "messages")))
        .groupBy("month", "tool_id", "user_id")
        .agg(F.sum("value").alias("total"))
        .filter(F.col("total") > 0)
    )
    estimates = F.percentile_approx(
        "total", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return totals.groupBy("month", "tool_id").agg(
        F.count("*").alias("users"),
        *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )
