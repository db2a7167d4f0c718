"""Usage breakdowns for a single tool: messages, models, features, credits and top users.

Totals include organization-level facts, since an export row without an email is still usage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.functions.numeric import round_half_away_from_zero
from seatledger.operators.activity import reconcile_facts, metric_value, with_month
from seatledger.operators.numbering import with_row_number
from seatledger.operators.people import is_user_level
from seatledger.sources.scratch import Scratch

POWER_USER_MESSAGES = 150
TOP_USERS = 15

# The metrics that divide a chat tool's message volume into categories.
MESSAGE_CATEGORIES = ("messages", "gpt_messages", "project_messages")


def monthly_total(facts: DataFrame, tool_id: str, metric: str, name: str) -> DataFrame:
    """Return a metric's rounded total per month, in a column called ``name``."""
    by_month = _get_tool_facts(facts, tool_id, F.col("metric") == metric).groupBy(
        "month"
    )
    return by_month.agg(round_half_away_from_zero(F.sum("value")).alias(name))


def messages_by_category(facts: DataFrame, tool_id: str) -> DataFrame:
    """Return the rounded message total per month and category."""
    messages = _get_tool_facts(
        facts, tool_id, F.col("metric").isin(*MESSAGE_CATEGORIES)
    )
    return messages.groupBy("month", "metric").agg(
        round_half_away_from_zero(F.sum("value")).alias("messages")
    )


def power_users(
    facts: DataFrame, tool_id: str, min_messages: float = POWER_USER_MESSAGES
) -> DataFrame:
    """Return monthly message totals and the number of user_ids with at least ``min_messages``."""
    per_user = (
        _get_tool_facts(facts, tool_id, F.col("metric") == "messages")
        .groupBy("month", "user_id")
        .agg(F.sum("value").alias("messages"))
    )
    return per_user.groupBy("month").agg(
        round_half_away_from_zero(F.sum("messages")).alias("total_messages"),
        F.count_if(F.col("messages") >= min_messages).alias("power_users"),
    )


def breakdown_ranking(
    facts: DataFrame, tool_id: str, prefix: str, name: str, scratch: Scratch
) -> DataFrame:
    """Rank the keys of ``<prefix>:<key>`` metrics by all-time messages, in descending order.

    Keys are returned in a column called ``name``. They are user-defined, so their cardinality is
    unbounded.
    """
    key = F.replace("metric", F.lit(f"{prefix}:"), F.lit(""))
    totals = (
        _get_tool_facts(facts, tool_id, F.col("metric").startswith(f"{prefix}:"))
        .groupBy("tool_id", key.alias(name))
        .agg(round_half_away_from_zero(F.sum("value")).alias("messages"))
    )
    order = [F.desc("messages"), name]
    return with_row_number(totals, "position", order, scratch, within=["tool_id"]).drop(
        "tool_id"
    )


def top_users(
    facts: DataFrame, users: DataFrame, tool_id: str, k: int = TOP_USERS
) -> DataFrame:
    """Return each month's top ``k`` users by messages, with their department and credits.

    Spark keeps the top ``k`` of each task before the shuffle, so a full month is never shuffled to
    a single partition.
    """
    # Other metrics only make a user eligible for ranking, so collapse them to one row per month.
    is_summed_metric = F.col("metric").isin("messages", "credits_used")
    user_facts = (
        with_month(facts)
        .filter((F.col("tool_id") == tool_id) & is_user_level())
        .withColumns(
            {name: F.when(is_summed_metric, F.col(name)) for name in ("date", "metric")}
        )
    )
    totals = (
        reconcile_facts(user_facts, folded=True)
        .groupBy("month", "user_id")
        .agg(
            round_half_away_from_zero(F.sum(metric_value("messages"))).alias(
                "est_messages"
            ),
            round_half_away_from_zero(F.sum(metric_value("credits_used")), 1).alias(
                "est_credits"
            ),
        )
    )
    window = Window.partitionBy("month").orderBy(
        F.desc_nulls_last("est_messages"), "user_id"
    )
    top_k = totals.withColumn("position", F.row_number().over(window)).filter(
        F.col("position") <= k
    )
    return top_k.join(users.select("user_id", "department"), "user_id", "left").select(
        "month",
        "position",
        F.col("user_id").alias("email"),
        "department",
        "est_messages",
        "est_credits",
    )


def _get_tool_facts(facts: DataFrame, tool_id: str, condition: Column) -> DataFrame:
    return reconcile_facts(facts.filter((F.col("tool_id") == tool_id) & condition))
