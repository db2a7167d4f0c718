"""Queries for hours saved, their dollar value and ROI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatledger.kpis import Kpis
from seatledger.operators import coverage, hours, identities, outcomes, returns
from seatledger.operators.responses import summarize_dependence_answers
from seatledger.schemas import (
    AGREEMENTS,
    BIDS,
    HARD_SAVINGS,
    MULTIPLIERS,
    RESPONSES,
    SUGGESTIONS,
    USER_MAPPING,
)
from seatledger.sources.scratch import Scratch
from seatledger.sources.tables import read_table


def hours_saved_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return conservative and expected hours saved per tool and month."""
    return Kpis.of_folder(spark, folder).hours_saved


def hours_saved_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot hours saved to one row per tool, month and estimate, with tool display names."""
    kpis = Kpis.of_folder(spark, folder)
    return hours.hours_by_estimate(kpis.hours_saved, kpis.tools)


def hours_per_user_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Return hours saved per tool and week, in total and per active user."""
    kpis = Kpis.of_folder(spark, folder)
    return hours.weekly_hours_per_user(kpis.facts, kpis.current_multipliers)


def role_rate_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return hours saved by role family, valued at each user's hourly rate."""
    kpis = Kpis.of_folder(spark, folder)
    return hours.value_by_role(
        kpis.facts, kpis.current_multipliers, kpis.users, kpis.hourly_rate
    )


def multiplier_version_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute hours saved over the full history for each multiplier version."""
    kpis = Kpis.of_folder(spark, folder)
    return hours.hours_by_version(kpis.facts, kpis.table(MULTIPLIERS))


def roi_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return ROI per tool and month, comparing the value of hours saved with licence cost."""
    return Kpis.of_folder(spark, folder).roi


def hard_savings_roi(
    spark: SparkSession,
    folder: str,
    input_dir: str | None = None,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Return monthly ROI per tool, adding hard savings to the value of hours saved.

    If ``ledger`` is omitted, read the ``hard_savings`` table from ``input_dir``, which defaults to
    ``folder``.
    """
    kpis = Kpis.of_folder(spark, folder)
    if ledger is None:
        ledger = read_table(spark, input_dir or folder, HARD_SAVINGS)
    return returns.roi_with_hard_savings(
        kpis.hours_saved, ledger, kpis.tools, kpis.hourly_rate
    )


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly hours saved, value, spend and blended ROI across all tools."""
    return returns.executive_summary(Kpis.of_folder(spark, folder).scorecard)


def quarterly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct active users, hours saved, value, spend and blended ROI per quarter."""
    kpis = Kpis.of_folder(spark, folder)
    return returns.quarterly_summary(kpis.roi, kpis.facts, kpis.tools)


def payback_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tool's total cost of ownership and payback period in months."""
    kpis = Kpis.of_folder(spark, folder)
    return returns.payback(kpis.roi, kpis.facts, kpis.tools)


def survey_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize self-reported time savings per month."""
    return Kpis.of_folder(spark, folder).response_summary


def survey_tool_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Count survey mentions per tool and month."""
    return Kpis.of_folder(spark, folder).tool_mentions


def survey_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize self-reported tool dependence overall, by department and by tool mentioned."""
    kpis = Kpis.of_folder(spark, folder)
    return summarize_dependence_answers(kpis.table(RESPONSES), kpis.users)


def survey_model_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare self-reported and modelled hours for the same users and flag months that diverge."""
    kpis = Kpis.of_folder(spark, folder)
    responses = kpis.table(RESPONSES)
    return hours.compare_model_to_survey(
        responses, kpis.facts, kpis.current_multipliers
    )


def survey_fallback_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate code assistant usage and hours saved from survey responses.

    Also report the portion from respondents with no recorded usage that month.
    """
    kpis = Kpis.of_folder(spark, folder)
    return coverage.self_reported_hours(
        kpis.table(RESPONSES), kpis.facts, kpis.current_multipliers
    )


def tool_outcome_kpis(
    spark: SparkSession, folder: str, input_dir: str | None = None
) -> DataFrame:
    """Return win rates, agreement cycle times and suggestion acceptance rates by usage cohort.

    The three outcome tables are read from ``input_dir``, which defaults to ``folder``.
    """
    kpis = Kpis.of_folder(spark, folder)
    outcome_dfs = (
        read_table(spark, input_dir or folder, table)
        for table in (BIDS, AGREEMENTS, SUGGESTIONS)
    )
    renames = identities.resolve_renames(kpis.table(USER_MAPPING), Scratch(spark))
    return outcomes.outcome_kpis(kpis.facts, *outcome_dfs, renames)
