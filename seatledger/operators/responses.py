"""Normalize and summarize pulse survey responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.answers import band_midpoint, time_band, tool_list
from seatledger.functions.calendar import month_of
from seatledger.functions.cells import normalize_keyword, non_empty
from seatledger.functions.numeric import round_half_away_from_zero
from seatledger.operators.keyed import keep_last
from seatledger.operators.people import is_user_level, with_department
from seatledger.schemas import RESPONSES
from seatledger.sources.routes import SURVEY

WEEKS_PER_MONTH = 4.33

NO_ANSWER = "(no answer)"


def is_valid_response() -> Column:
    """Check that a typed record comes from a survey file and has both a date and a user."""
    return (F.col("route") == SURVEY) & F.col("date").isNotNull() & is_user_level()


def normalize_responses(records: DataFrame) -> DataFrame:
    """Keep the last response per date and user, and normalize its time band and tool list."""
    responses = records.filter(is_valid_response()).select(
        F.col("date").alias("survey_date"),
        "user_id",
        "tools",
        "band",
        F.col("days").alias("copilot_days_per_week"),
        "dependence",
        F.col("task").alias("top_task"),
        "file_name",
        "line_no",
    )
    band = time_band(F.col("band"))
    normalized_cols = {
        "tools_used": tool_list(F.col("tools")),
        "weekly_minutes_saved_band": band,
        "weekly_minutes_saved_mid": band_midpoint(band),
    }
    latest = keep_last(responses, RESPONSES.key, ["file_name", "line_no"])
    return latest.withColumns(normalized_cols).select(*RESPONSES.columns)


def profile_band_answers(records: DataFrame) -> DataFrame:
    """Return each distinct time-saved answer with its band, weekly minutes and response count."""
    band = time_band(F.col("answer"))
    return _count_answers(records, "band").select(
        "answer", band.alias("band"), band_midpoint(band).alias("minutes"), "responses"
    )


def profile_tool_answers(records: DataFrame) -> DataFrame:
    """Return each distinct tools-used answer with its parsed tool IDs and response count."""
    return _count_answers(records, "tools").select(
        "answer", tool_list(F.col("answer")).alias("tools_used"), "responses"
    )


def to_monthly_hours(weekly_minutes: Column) -> Column:
    """Convert minutes per week to hours per month."""
    return weekly_minutes * WEEKS_PER_MONTH / 60


def response_summary(responses: DataFrame) -> DataFrame:
    """Aggregate response counts and self-reported time saved by month."""
    minutes = F.col("weekly_minutes_saved_mid")
    return responses.groupBy(month_of("survey_date").alias("month")).agg(
        F.count("*").alias("responses"),
        round_half_away_from_zero(F.avg(minutes), 1).alias(
            "avg_weekly_minutes_reported"
        ),
        round_half_away_from_zero(to_monthly_hours(F.sum(minutes)), 1).alias(
            "implied_monthly_hours_respondents"
        ),
    )


def tool_mentions(responses: DataFrame) -> DataFrame:
    """Count the mentions of each tool per month."""
    mentions = responses.filter(F.col("tools_used") != "").select(
        month_of("survey_date").alias("month"),
        F.explode(F.split("tools_used", ",")).alias("name"),
    )
    per_tool = mentions.groupBy("month", F.trim("name").alias("tool_id"))
    return per_tool.agg(F.count("*").alias("mentions"))


def summarize_dependence_answers(responses: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the monthly distribution of answers on how much losing the tools would slow work.

    Each response is counted in every applicable ``scope``: overall, the user's department, and each
    tool it mentions. Answers are trimmed and lowercased, but no rating scale is assumed. The
    denominator of each share is all responses in the group, including those with no answer.
    """

    def build_group(scope: str, member: Column) -> Column:
        return F.struct(F.lit(scope).alias("scope"), member.alias("member"))

    tool_ids = F.transform(
        F.split(F.coalesce("tools_used", F.lit("")), ","), lambda tool: F.trim(tool)
    )
    groups = F.concat(
        F.array(
            build_group("all", F.lit("all")),
            build_group("department", F.col("department")),
        ),
        F.transform(
            F.array_distinct(F.array_remove(tool_ids, "")),
            lambda tool: build_group("tool", tool),
        ),
    )
    scoped_answers = with_department(responses, users).select(
        month_of("survey_date").alias("month"),
        F.inline(groups),
        F.coalesce(non_empty(normalize_keyword("dependence")), F.lit(NO_ANSWER)).alias(
            "answer"
        ),
        "weekly_minutes_saved_mid",
    )
    group_keys = ["month", "scope", "member"]
    answer_stats = scoped_answers.groupBy(*group_keys, "answer").agg(
        F.count("*").alias("responses"),
        F.avg("weekly_minutes_saved_mid").alias("avg_weekly_minutes"),
    )
    # Answers are free text, so their cardinality per group may be too high for a window.
    group_counts = scoped_answers.groupBy(group_keys).count()
    share = (F.col("responses") / F.col("count")).alias("share")
    joined = answer_stats.join(group_counts, group_keys)
    return joined.select(
        *group_keys, "answer", "responses", share, "avg_weekly_minutes"
    )


def _count_answers(records: DataFrame, role: str) -> DataFrame:
    answered = records.filter((F.col("route") == SURVEY) & F.col(role).isNotNull())
    return answered.groupBy(F.col(role).alias("answer")).agg(
        F.count("*").alias("responses")
    )
