"""Extract usage facts from the typed records of vendor CSV exports.

Each vendor defines an array of measures per record. The array is selected by route in a single
pass, so adding a vendor does not add a scan.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.calendar import month_of
from seatledger.functions.cells import normalize_keyword
from seatledger.functions.numeric import zero_if_null, positive_or_null
from seatledger.operators.keyed import keep_last
from seatledger.operators.measures import (
    counter_measures,
    build_measures,
    model_and_feature_measures,
    unpivot_measures,
)
from seatledger.operators.periods import allocate_period_totals, is_long_period
from seatledger.schemas import ORG_LEVEL
from seatledger.sources.routes import CHAT_ROUTES, TOOL_ROUTES

# Member statuses that count as seats.
SEAT_STATUSES = ("enabled", "pending", "deleted")

# Lowercase app names that mark a row as the total across all apps.
OVERALL_APPS = ("all", "overall", "total", "all apps", "all_apps")

_FILE_KEY = ("file_name", "route")
_FACT_KEY = ("date", "user_id", "metric")


def export_source_name(route: Column) -> Column:
    """Return the source name used to store and log a tool's exported facts."""
    return F.concat(route, F.lit("_export"))


def extract_export_facts(
    records: DataFrame, routes: Collection[str] = TOOL_ROUTES
) -> DataFrame:
    """Extract one fact per file, date, user and metric for the given tool routes.

    Duplicates within a file are resolved by keeping the last record; they are never summed.
    """
    fact_dfs = []
    if record_routes := [route for route in _MEASURES_BY_ROUTE if route in routes]:
        route_measures = (
            F.when(F.col("route") == name, _MEASURES_BY_ROUTE[name]())
            for name in record_routes
        )
        matching_records = records.filter(F.col("route").isin(record_routes))
        fact_dfs.append(
            _extract_record_facts(matching_records, F.coalesce(*route_measures))
        )
    if "chatgpt" in routes:
        fact_dfs.append(
            build_seat_snapshots(
                records.filter(F.col("route") == "chatgpt"), *_FILE_KEY
            )
        )
    if "rovo" in routes:
        fact_dfs.append(_extract_app_trend_facts(records))
    return _select_fact_columns(reduce(DataFrame.unionByName, fact_dfs))


def extract_daily_chat_facts(records: DataFrame) -> DataFrame:
    """Extract active flags and message counts from chat exports with one row per user and day."""
    daily_records = records.filter(
        F.col("route").isin(*CHAT_ROUTES) & F.col("has_date")
    )
    return _select_fact_columns(_extract_record_facts(daily_records, _chat_measures()))


def extract_period_chat_facts(records: DataFrame) -> DataFrame:
    """Extract active days and message counts from chat export periods of up to about a month."""
    short_periods = records.filter(
        F.col("route").isin(*CHAT_ROUTES) & ~F.col("has_date") & ~is_long_period()
    )
    return _select_fact_columns(_extract_record_facts(short_periods, _chat_measures()))


def build_seat_snapshots(members: DataFrame, *file_columns: str) -> DataFrame:
    """Count each file's rows by seat ``status`` and return them as organization-level facts.

    Facts are dated to the month of the file's latest ``anchor``. Files without one are skipped.
    """
    status = normalize_keyword("status")
    counts = {
        f"seats_{name}": positive_or_null(F.count_if(status == name))
        for name in SEAT_STATUSES
    }
    snapshots = members.groupBy(*file_columns).agg(
        month_of(F.max("anchor")).alias("date"), build_measures(**counts).alias("seats")
    )
    dated_snapshots = snapshots.filter(F.col("date").isNotNull())
    return unpivot_measures(
        dated_snapshots, F.col("seats"), *file_columns, "date", _org_user_id()
    )


def aggregate_daily_app_trends(records: DataFrame) -> DataFrame:
    """Aggregate the per-app trend exports by file and date.

    User counts are non-additive because people use several apps. The count comes from the overall
    row or, if that is missing, the per-app maximum as a lower bound. Actions are summed over all
    rows, including the overall row, to stay comparable with previously reported figures.
    """
    is_overall = F.coalesce(normalize_keyword("app").isin(*OVERALL_APPS), F.lit(False))
    overall_users = F.when(
        F.bool_or(is_overall), F.max(F.when(is_overall, F.col("users")))
    )
    has_app_breakdown = F.bool_or(F.col("has_app") & F.col("has_users"))
    return (
        records.filter((F.col("route") == "rovo") & F.col("date").isNotNull())
        .groupBy(*_FILE_KEY, "date")
        .agg(
            overall_users.otherwise(F.max("users")).alias("active_users"),
            F.when(F.bool_or("has_actions"), zero_if_null(F.sum("actions"))).alias(
                "total_actions"
            ),
            (has_app_breakdown & ~F.bool_or(is_overall)).alias("lacks_overall"),
        )
    )


def _chat_measures() -> Column:
    is_daily = F.col("has_date")
    messages = F.col("messages")
    return build_measures(
        active=F.when(is_daily & (messages.isNull() | (messages > 0)), 1),
        active_days=F.when(
            ~is_daily & ~is_long_period(), positive_or_null(F.col("days"))
        ),
        messages=messages,
    )


def _chat_workspace_measures() -> Column:
    return F.concat(_chat_measures(), counter_measures(), model_and_feature_measures())


def _code_assistant_measures() -> Column:
    flag = F.col("flag")
    return build_measures(
        active=F.when(flag.isNull() | (flag > 0), 1),
        accepted_suggestions=F.col("accepted"),
    )


def _proposal_measures() -> Column:
    drafts = F.col("drafts")
    return build_measures(
        active=F.when(drafts > 0, 1),
        drafts=positive_or_null(drafts),
        documents=F.col("documents"),
    )


def _contract_review_measures() -> Column:
    agreements = F.col("agreements")
    return build_measures(
        active=F.when(F.col("has_email") & (agreements > 0), 1),
        agreements_ai_reviewed=positive_or_null(agreements),
    )


_MEASURES_BY_ROUTE = {
    "chatgpt": _chat_workspace_measures,
    "claude": _chat_measures,
    "claude_code": _chat_measures,
    "copilot": _code_assistant_measures,
    "pwin": _proposal_measures,
    "icertis": _contract_review_measures,
}


def _extract_record_facts(records: DataFrame, measures: Column) -> DataFrame:
    # Treat a daily record as a period that starts on its date and has a null end.
    is_daily = F.col("has_date")
    start = F.when(is_daily, F.col("date")).otherwise(F.col("start")).alias("start")
    end = F.when(~is_daily, F.col("end")).alias("end")
    totals = unpivot_measures(
        records,
        measures,
        *_FILE_KEY,
        "line_no",
        "user_id",
        start,
        end,
        "created",
        "first",
        "last",
    )
    facts = allocate_period_totals(totals).select(
        *_FILE_KEY, *_FACT_KEY, "value", "line_no"
    )
    return keep_last(facts, [*_FILE_KEY, *_FACT_KEY], ["line_no"]).drop("line_no")


def _extract_app_trend_facts(records: DataFrame) -> DataFrame:
    measures = build_measures(
        active_users=F.col("active_users"), actions=F.col("total_actions")
    )
    return unpivot_measures(
        aggregate_daily_app_trends(records),
        measures,
        *_FILE_KEY,
        "date",
        _org_user_id(),
    )


def _org_user_id() -> Column:
    return F.lit(ORG_LEVEL).alias("user_id")


def _select_fact_columns(facts: DataFrame) -> DataFrame:
    return facts.select(
        "file_name", F.col("route").alias("tool_id"), *_FACT_KEY, "value"
    )
