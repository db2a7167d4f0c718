"""Estimate conservative and expected hours saved by applying the task-time model to usage.

The same activity can appear in several metrics, such as an active day, its message count, and the
organization total. To avoid double counting, each month and tool uses a single basis: the first of
the following with a priced fact (one that has a multiplier): user-level active days, other
user-level metrics, organization-level active days, other organization-level metrics. Facts are
pre-aggregated by basis before one is selected, so no single task has to process all of a tool's
facts for a month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.functions.calendar import month_of
from seatledger.functions.numeric import (
    zero_if_null,
    safe_divide,
    relative_change,
    round_half_away_from_zero,
)
from seatledger.operators.activity import (
    FACT_KEY,
    activity_aggregates,
    count_active_users,
    has_activity_metric,
    reconcile_facts,
    reported_users,
    is_adoption_fact,
    with_month,
    with_week,
)
from seatledger.operators.adoption import weekly_adoption
from seatledger.operators.keyed import keep_last
from seatledger.operators.partitioning import repartition_by_key
from seatledger.operators.people import is_user_level
from seatledger.operators.registry import DEFAULT_HOURLY_RATE, current_version
from seatledger.operators.responses import to_monthly_hours
from seatledger.schemas import UNMAPPED

ESTIMATES = ("conservative", "expected")
HOURS_SAVED = tuple(f"hours_saved_{name}" for name in ESTIMATES)

# Metrics that count active days rather than volume.
DAY_METRICS = ("active", "active_days", "active_users")

# Placeholder role family for organization-level hours.
ORGANIZATION = "(organization)"

# Maximum relative difference between reported and modelled hours before recalibration is needed.
DIVERGENCE_TOLERANCE = 0.3

_RATE_JOIN_KEY = ["tool_id", "metric"]
_TOOL_MONTH = ("month", "tool_id")
_BASIS_PRIORITIES = range(4)
_RATE_COLUMNS = {name: f"minutes_saved_{name}" for name in ESTIMATES}


def monthly_hours_saved(facts: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Return hours saved per month and tool, to one decimal, using one version's multipliers."""
    minutes_saved = _apply_multipliers(
        _get_priced_usage(facts, multipliers), multipliers
    )
    return minutes_saved.groupBy(*_TOOL_MONTH).agg(
        *(
            round_half_away_from_zero(_best_basis_hours(name), 1).alias(
                f"hours_saved_{name}"
            )
            for name in ESTIMATES
        )
    )


def users_and_hours(facts: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Compute ``active_users`` and ``monthly_hours_saved`` per month and tool in a single scan.

    ``has_adoption`` and ``has_hours`` flag which results a row contains. User-level facts without
    a multiplier only indicate activity, so they are collapsed to one row per user, tool and month
    before the shuffle.
    """
    date = F.when(_has_rate(), F.col("date"))
    metric = F.when(_has_rate() | ~is_user_level(), F.col("metric"))
    usage = _with_rates(facts, multipliers).withColumns(
        {"date": date, "metric": metric}
    )
    return _aggregate_by_tool(_aggregate_by_user(usage))


def aggregate_user_totals(facts: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Compute minutes saved and ``activity_aggregates`` per month, tool and user in one shuffle.

    User-level facts that contribute to neither are filtered out before the shuffle.
    """
    is_relevant = F.when(
        is_user_level(), _has_rate() | has_activity_metric()
    ).otherwise(True)
    usage = _with_rates(facts, multipliers).filter(is_relevant)
    return _aggregate_by_user(
        repartition_by_key(usage, *_TOOL_MONTH, "user_id"), *activity_aggregates()
    )


def users_and_hours_from_totals(
    totals: DataFrame, active_months: DataFrame
) -> DataFrame:
    """Compute ``users_and_hours`` from ``aggregate_user_totals`` and ``get_active_months`` output.

    Both inputs must be derived from the same facts.
    """
    unflagged_totals = totals.withColumn(
        "shown", F.when(is_user_level(), False).otherwise(F.col("shown"))
    )
    active_flags = active_months.select(
        *_TOOL_MONTH, "user_id", F.lit(True).alias("shown")
    )
    return _aggregate_by_tool(
        unflagged_totals.unionByName(active_flags, allowMissingColumns=True)
    )


def hours_by_estimate(hours: DataFrame, tools: DataFrame) -> DataFrame:
    """Unpivot the monthly hours of registered tools to one row per estimate."""
    tool_hours = hours.join(tools, "tool_id").withColumnRenamed("display_name", "tool")
    estimate_cols = [F.col(f"hours_saved_{name}").alias(name) for name in ESTIMATES]
    return tool_hours.unpivot(
        [*_TOOL_MONTH, "tool"], estimate_cols, "estimate", "hours"
    )


def weekly_hours_per_user(facts: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Return unrounded hours saved per week and tool, in total and per active user."""
    minutes_saved = with_week(
        _apply_multipliers(_get_priced_usage(facts, multipliers), multipliers)
    )
    subtotals = minutes_saved.groupBy(*_TOOL_MONTH, "basis", "week").agg(
        *_sum_estimates("minutes")
    )
    weekly_hours = (
        _filter_best_basis(subtotals).groupBy("week", "tool_id").agg(*_total_hours())
    )
    wau = zero_if_null("wau")
    per_user = {
        f"per_user_{name}": safe_divide(F.col(f"hours_{name}"), wau)
        for name in ESTIMATES
    }
    joined = weekly_hours.join(weekly_adoption(facts), ["week", "tool_id"], "left")
    return joined.withColumns({"wau": wau, **per_user})


def value_by_role(
    facts: DataFrame,
    multipliers: DataFrame,
    users: DataFrame,
    default_rate: float = DEFAULT_HOURLY_RATE,
) -> DataFrame:
    """Return unrounded hours saved per month, tool and role family, valued at each user's rate."""
    user_role = F.coalesce("role_family", F.lit(UNMAPPED))
    role = (
        F.when(is_user_level(), user_role).otherwise(ORGANIZATION).alias("role_family")
    )
    rate = F.coalesce(
        F.when(is_user_level(), F.col("burdened_rate")), F.lit(default_rate)
    )
    dollar_aggs = (
        F.sum(F.col(f"minutes_{name}") * rate / 60).alias(f"dollars_{name}")
        for name in ESTIMATES
    )
    subtotals = (
        _aggregate_user_minutes(facts, multipliers)
        .join(
            users.select("user_id", "role_family", "burdened_rate"), "user_id", "left"
        )
        .groupBy(*_TOOL_MONTH, "basis", role)
        .agg(*_sum_estimates("minutes"), *dollar_aggs)
    )
    return _filter_best_basis(subtotals).select(
        *_TOOL_MONTH,
        "role_family",
        *((F.col(f"minutes_{name}") / 60).alias(f"hours_{name}") for name in ESTIMATES),
        *(F.col(f"dollars_{name}").alias(f"value_{name}_usd") for name in ESTIMATES),
    )


def hours_by_version(facts: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Recompute all historical hours under each model version and compare with the current one.

    Usage is pre-aggregated by metric, so additional versions need no extra scan of the facts.
    """
    totals = (
        _get_priced_usage(facts, multipliers)
        .groupBy(*_TOOL_MONTH, "basis", "metric")
        .agg(F.sum("value").alias("value"))
    )
    hours = (
        _apply_multipliers(totals, multipliers, "version")
        .groupBy("version", *_TOOL_MONTH)
        .agg(*(_best_basis_hours(name).alias(f"hours_{name}") for name in ESTIMATES))
        .withColumn("is_current", F.col("version") == current_version(multipliers))
    )
    expected = F.col("hours_expected")
    current = F.max(F.when(F.col("is_current"), expected)).over(
        Window.partitionBy(*_TOOL_MONTH)
    )
    return hours.select(
        "version",
        *_TOOL_MONTH,
        "is_current",
        "hours_conservative",
        expected,
        (expected - current).alias("expected_vs_current"),
    )


def compare_model_to_survey(
    responses: DataFrame,
    facts: DataFrame,
    multipliers: DataFrame,
    tolerance: float = DIVERGENCE_TOLERANCE,
) -> DataFrame:
    """Compare monthly self-reported hours with modelled hours for the same respondents."""
    respondent_key = ["month", "user_id"]
    valid_responses = responses.filter(
        F.col("weekly_minutes_saved_mid").isNotNull()
    ).select(
        month_of("survey_date").alias("month"),
        "user_id",
        "survey_date",
        F.col("weekly_minutes_saved_mid").alias("weekly_minutes"),
    )
    latest_responses = keep_last(valid_responses, respondent_key, ["survey_date"])
    reported = latest_responses.groupBy("month").agg(
        F.count("*").alias("respondents"),
        to_monthly_hours(F.sum("weekly_minutes")).alias("reported_hours"),
    )

    # Zero out non-respondents instead of dropping them, so the basis is selected over all users.
    respondent_minutes = F.when(F.col("survey_date").isNull(), 0.0).otherwise(
        F.col("minutes_expected")
    )
    modelled = (
        _aggregate_user_minutes(facts.filter(is_user_level()), multipliers)
        .join(latest_responses, respondent_key, "left")
        .withColumn("minutes_expected", respondent_minutes)
        .groupBy(*_TOOL_MONTH)
        .agg(_best_basis_hours("expected").alias("hours"))
        .groupBy("month")
        .agg(F.sum("hours").alias("model_hours"))
    )
    divergence = relative_change(F.col("reported_hours"), F.col("model_hours"))
    return reported.join(modelled, "month", "left").withColumns(
        {
            "model_hours": zero_if_null("model_hours"),
            "divergence": divergence,
            "recalibrate": (F.abs(divergence) > tolerance).eqNullSafe(True),
        }
    )


def _get_priced_usage(facts: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Return deduplicated facts that have a multiplier, with ``basis`` priority (0 is highest)."""
    priced_facts = facts.join(
        multipliers.select(*_RATE_JOIN_KEY), _RATE_JOIN_KEY, "left_semi"
    )
    return reconcile_facts(priced_facts).withColumn("basis", _basis_priority())


def _basis_priority() -> Column:
    level_offset = F.when(is_user_level(), 0).otherwise(2)
    return level_offset + F.when(F.col("metric").isin(*DAY_METRICS), 0).otherwise(1)


def _apply_multipliers(
    usage: DataFrame, multipliers: DataFrame, *extra_cols: str
) -> DataFrame:
    rates = multipliers.select(
        *_RATE_JOIN_KEY, *extra_cols, *(f"minutes_saved_{n}" for n in ESTIMATES)
    )
    minutes = {
        f"minutes_{n}": F.col("value") * F.col(f"minutes_saved_{n}") for n in ESTIMATES
    }
    return usage.join(rates, _RATE_JOIN_KEY).withColumns(minutes)


def _aggregate_user_minutes(facts: DataFrame, multipliers: DataFrame) -> DataFrame:
    minutes_saved = _apply_multipliers(
        _get_priced_usage(facts, multipliers), multipliers
    )
    return minutes_saved.groupBy(*_TOOL_MONTH, "basis", "user_id").agg(
        *_sum_estimates("minutes")
    )


def _best_basis_hours(estimate: str) -> Column:
    """Sum the hours on the highest-priority basis present in a month and tool group."""
    minutes = F.col(f"minutes_{estimate}")
    return (
        F.coalesce(
            *(
                F.sum(F.when(F.col("basis") == basis, minutes))
                for basis in _BASIS_PRIORITIES
            )
        )
        / 60
    )


def _filter_best_basis(subtotals: DataFrame) -> DataFrame:
    """Keep the subtotals with the highest-priority basis for each month and tool."""
    best_basis = F.min("basis").over(Window.partitionBy(*_TOOL_MONTH))
    return subtotals.withColumn("best", best_basis).filter(
        F.col("basis") == F.col("best")
    )


def _sum_estimates(prefix: str) -> Sequence[Column]:
    return [F.sum(f"{prefix}_{name}").alias(f"{prefix}_{name}") for name in ESTIMATES]


def _total_hours() -> Sequence[Column]:
    return [
        (F.sum(f"minutes_{name}") / 60).alias(f"hours_{name}") for name in ESTIMATES
    ]


def _with_rates(facts: DataFrame, multipliers: DataFrame) -> DataFrame:
    rates = multipliers.select(*_RATE_JOIN_KEY, *_RATE_COLUMNS.values())
    return with_month(facts).join(rates, _RATE_JOIN_KEY, "left")


def _has_rate() -> Column:
    return F.coalesce(*_RATE_COLUMNS.values()).isNotNull()


def _aggregate_by_user(facts_with_rates: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate facts, then sum minutes saved by basis for each month, tool and user."""

    def sum_minutes(estimate: str, basis: int) -> Column:
        minutes = F.when(
            _basis_priority() == basis, F.col("value") * F.col(_RATE_COLUMNS[estimate])
        )
        return F.sum(minutes).alias(f"{estimate}_{basis}")

    max_aggs = (F.max(name).alias(name) for name in ("value", *_RATE_COLUMNS.values()))
    deduplicated = facts_with_rates.groupBy("month", *FACT_KEY).agg(*max_aggs)
    return deduplicated.groupBy(*_TOOL_MONTH, "user_id").agg(
        F.bool_or(is_adoption_fact()).alias("shown"),
        reported_users(),
        *(
            sum_minutes(estimate, basis)
            for estimate in ESTIMATES
            for basis in _BASIS_PRIORITIES
        ),
        *extra_aggs,
    )


def _aggregate_by_tool(user_totals: DataFrame) -> DataFrame:
    def sum_hours(estimate: str) -> Column:
        minutes = F.coalesce(
            *(F.sum(f"{estimate}_{basis}") for basis in _BASIS_PRIORITIES)
        )
        return round_half_away_from_zero(minutes / 60, 1).alias(
            f"hours_saved_{estimate}"
        )

    return (
        user_totals.groupBy(*_TOOL_MONTH)
        .agg(
            F.bool_or("shown").alias("has_adoption"),
            count_active_users(is_user_level() & F.col("shown")),
            *map(sum_hours, ESTIMATES),
        )
        .withColumn("has_hours", F.col("hours_saved_expected").isNotNull())
        .filter("has_adoption OR has_hours")
    )
