"""Join usage to business outcomes for tools whose value is understated by hours saved alone.

Outcomes come from external systems via the ``BIDS``, ``AGREEMENTS`` and ``SUGGESTIONS`` tables.

All results have the columns ``month``, ``tool_id``, ``kpi``, ``cohort``, ``cases`` and ``value``.
Cohorts are self-selected, so differences between them do not establish causation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.calendar import month_of
from seatledger.functions.cells import identity
from seatledger.operators.activity import get_active_dates, reconcile_facts
from seatledger.operators.people import is_user_level
from seatledger.schemas import ORG_LEVEL


def outcome_kpis(
    facts: DataFrame,
    bids: DataFrame,
    agreements: DataFrame,
    suggestions: DataFrame,
    renames: DataFrame,
) -> DataFrame:
    """Compute three monthly KPIs in one table. ``renames`` is the output of ``resolve_renames``.

    ``win_rate`` is the share of decided bids that were won, split by whether the owner generated
    drafts while the bid was open. ``cycle_days`` is the mean agreement cycle time, split by whether
    the owner had any AI reviews while it was open. For ``acceptance_rate`` see ``acceptance_rates``.
    """
    won = F.col("won").cast("int")
    cycle_days = F.datediff("closed", "opened")
    drafts = _filter_by_metric(facts, "pwin", "drafts")
    reviews = _filter_by_metric(facts, "icertis", "agreements_ai_reviewed")
    win_rates = _to_kpi_rows(
        aggregate_outcomes_by_cohort(bids, won, drafts, renames), "pwin", "win_rate"
    )
    cycle_times = _to_kpi_rows(
        aggregate_outcomes_by_cohort(agreements, cycle_days, reviews, renames),
        "icertis",
        "cycle_days",
    )
    return win_rates.unionByName(cycle_times).unionByName(
        acceptance_rates(suggestions, facts)
    )


def aggregate_outcomes_by_cohort(
    cases: DataFrame, outcome: Column, usage: DataFrame, renames: DataFrame
) -> DataFrame:
    """Average outcomes by closing month and whether the owner had ``usage`` while a case was open.

    The cohorts are ``assisted``, ``unassisted`` and ``no owner``. Renamed users are resolved to
    their current ID. Cases are deduplicated, and those with a null outcome or with missing or
    inverted dates are dropped.

    Active dates are collected into one row per user, so the join cannot fan out. Cases are
    pre-aggregated by owner and dates, so the number of date pairs bounds the skew from any owner.
    """

    def resolve_user_ids(rows: DataFrame) -> DataFrame:
        id_mapping = renames.select(
            F.col("address").alias("user_id"), "current_user_id"
        )
        resolved_id = F.coalesce("current_user_id", "user_id")
        return rows.join(id_mapping, "user_id", "left").withColumn(
            "user_id", resolved_id
        )

    active_dates = (
        resolve_user_ids(get_active_dates(usage))
        .groupBy("user_id")
        .agg(F.collect_set("date").alias("days"))
    )
    opened, closed = F.col("opened"), F.col("closed")
    totals = (
        cases.filter((opened <= closed) & outcome.isNotNull())
        .distinct()
        .groupBy(identity(F.col("owner_id")).alias("user_id"), opened, closed)
        .agg(F.count("*").alias("cases"), F.sum(outcome).alias("total"))
    )
    cohort = (
        F.when(F.col("user_id") == ORG_LEVEL, "no owner")
        .when(F.exists("days", lambda day: day.between(opened, closed)), "assisted")
        .otherwise("unassisted")
    )
    return (
        resolve_user_ids(totals)
        .join(active_dates, "user_id", "left")
        .groupBy(month_of(closed).alias("month"), cohort.alias("cohort"))
        .agg(
            F.sum("cases").alias("cases"),
            (F.sum("total") / F.sum("cases")).alias("value"),
        )
    )


def acceptance_rates(
    suggestions: DataFrame, facts: DataFrame, tool_id: str = "copilot"
) -> DataFrame:
    """Compute the monthly ratio of accepted to shown suggestions; ``cases`` is the number shown.

    Only days with both counts are included, since a missing count is unknown rather than zero.
    Daily accepted counts are clamped between zero and the number shown. The ``users`` and
    ``organization`` cohorts are reported separately because the latter includes the former.
    """
    join_keys = ["user_id", "date"]
    shown = (
        suggestions.filter("shown > 0")
        .groupBy(join_keys)
        .agg(F.sum("shown").alias("shown"))
    )
    accepted_facts = reconcile_facts(
        _filter_by_metric(facts, tool_id, "accepted_suggestions")
    )
    accepted = F.least(F.greatest("value", F.lit(0)), "shown")
    monthly_rates = (
        shown.join(accepted_facts, join_keys)
        .groupBy(
            "month",
            F.when(is_user_level(), "users").otherwise("organization").alias("cohort"),
        )
        .agg(
            F.sum("shown").alias("cases"),
            (F.sum(accepted) / F.sum("shown")).alias("value"),
        )
    )
    return _to_kpi_rows(monthly_rates, tool_id, "acceptance_rate")


def _filter_by_metric(facts: DataFrame, tool_id: str, metric: str) -> DataFrame:
    return facts.filter((F.col("tool_id") == tool_id) & (F.col("metric") == metric))


def _to_kpi_rows(monthly_values: DataFrame, tool_id: str, kpi: str) -> DataFrame:
    labels = (F.lit(tool_id).alias("tool_id"), F.lit(kpi).alias("kpi"))
    return monthly_values.select("month", *labels, "cohort", "cases", "value")
