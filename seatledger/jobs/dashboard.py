"""Publish the data for each dashboard page under stable file names.

All tables are derived from materialized aggregates, so each run scans the facts four times: for
hours and engagement, for user presence by period, for deliveries, and for the selected tool's page.
"""

from __future__ import annotations

import copy
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.calendar import utc_now
from seatledger.functions.numeric import zero_if_null
from seatledger.jobs.export import export_tables, materialize_shared_views
from seatledger.jobs.running import run_concurrently
from seatledger.kpis import Kpis
from seatledger.operators import audit, coverage, returns, seats, tool_usage
from seatledger.operators.activity import filter_engaged_users
from seatledger.operators.adoption import adoption_trend
from seatledger.operators.hours import (
    hours_by_estimate,
    aggregate_user_totals,
    users_and_hours_from_totals,
)
from seatledger.operators.registry import measurement_catalog
from seatledger.operators.responses import summarize_dependence_answers
from seatledger.operators.retention import retention_from_active_months
from seatledger.operators.rollups import (
    rollup_to_facts,
    filter_by_grain,
    build_presence_rollup,
    build_usage_rollup,
)
from seatledger.operators.tool_usage import breakdown_ranking, top_users
from seatledger.schemas import INGEST_LOG, RESPONSES
from seatledger.sources.routes import CHAT_WORKSPACE
from seatledger.sources.scratch import Scratch
from seatledger.sources.tables import local_table


def publish_dashboard(
    kpis: Kpis,
    out_dir: str,
    month: date | None = None,
    tool_id: str = CHAT_WORKSPACE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Export the tables for all five pages as ``<page>_<table>`` and return the headline row.

    ``month`` defaults to the latest month with adoption data. ``tool_id`` selects the tool for the
    detail page. ``as_of`` is the reference time for the source freshness check and defaults to now.
    """
    spark = kpis.facts.sparkSession
    with Scratch(spark) as scratch:
        totals, presence = run_concurrently(
            spark,
            lambda: scratch.store(
                aggregate_user_totals(kpis.facts, kpis.current_multipliers)
            ),
            lambda: scratch.store(build_presence_rollup(kpis.facts)),
        )
        kpis = copy.copy(kpis)
        kpis.users_and_hours = users_and_hours_from_totals(
            totals, filter_by_grain(presence, "month")
        )
        kpis.engaged_user_months = filter_engaged_users(totals)
        kpis = materialize_shared_views(kpis, scratch)
        weekly_groups = filter_by_grain(presence, "week").groupBy("week", "tool_id")
        deliveries = filter_by_grain(presence, "delivery")
        monthly_deliveries = coverage.aggregate_deliveries_by_month(
            deliveries, kpis.current_multipliers
        )
        month = (
            month.replace(day=1)
            if month
            else kpis.adoption.agg(F.max("month")).first()[0]
        )
        in_month = F.col("month") == F.lit(month)
        tables = {
            "overview_totals": returns.executive_summary(kpis.scorecard).filter(
                in_month
            ),
            "overview_trend": adoption_trend(kpis.adoption),
            "overview_adoption": kpis.adoption.filter(in_month),
            "adoption_weekly": weekly_groups.agg(F.count("*").alias("wau")),
            "adoption_departments": kpis.departments.filter(in_month),
            "adoption_engagement": kpis.engagement.filter(in_month),
            "adoption_retention": retention_from_active_months(
                filter_by_grain(presence, "month")
            ),
            "efficiency_hours": hours_by_estimate(kpis.hours_saved, kpis.tools).filter(
                in_month
            ),
            "efficiency_roi": kpis.roi.filter(in_month),
            "efficiency_responses": kpis.response_summary,
            "efficiency_mentions": kpis.tool_mentions,
            "efficiency_dependence": summarize_dependence_answers(
                kpis.table(RESPONSES), kpis.users
            ),
            **_build_tool_page(kpis, tool_id, in_month, scratch),
            "methodology_multipliers": kpis.current_multipliers,
            "methodology_tools": measurement_catalog(kpis.tools),
            "methodology_gaps": coverage.coverage_gaps(
                monthly_deliveries, kpis.tool_mentions, kpis.tools
            ),
            "methodology_freshness": kpis.freshness,
            "methodology_stale": audit.stale_sources(
                kpis.table(INGEST_LOG), as_of or utc_now()
            ),
        }
        selection = local_table(spark, [(month, tool_id)], "month date, tool_id string")
        headline = Scratch(spark).store(
            selection.select("*", *_headline_metrics(tables))
        )
        export_tables({"overview_headline": headline, **tables}, out_dir)
    return headline


def _build_tool_page(
    kpis: Kpis, tool_id: str, in_month: Column, scratch: Scratch
) -> dict:
    usage = build_usage_rollup(kpis.facts.filter(F.col("tool_id") == tool_id))
    usage = scratch.store(usage.filter((F.col("grain") != "user") | in_month))
    user_facts, monthly_facts, total_facts, snapshot_facts = (
        rollup_to_facts(usage, grain)
        for grain in ("user", "month", "total", "snapshot")
    )
    build_ranking = partial(breakdown_ranking, total_facts, tool_id, scratch=scratch)
    # Materialize these tables: the rankings require it, and the headline reuses the top users.
    steps = {
        "tool_top_users": lambda: scratch.store(
            top_users(user_facts, kpis.users, tool_id)
        ),
        "tool_models": partial(build_ranking, "model_messages", "model"),
        "tool_features": partial(build_ranking, "tool_usage", "feature"),
    }
    return dict(
        zip(steps, run_concurrently(usage.sparkSession, *steps.values()), strict=True)
    ) | {
        "tool_seats": seats.latest_seat_snapshot(snapshot_facts, kpis.tools, tool_id),
        "tool_messages": tool_usage.power_users(user_facts, tool_id),
        "tool_categories": tool_usage.messages_by_category(monthly_facts, tool_id),
        "tool_credits": tool_usage.monthly_total(
            monthly_facts, tool_id, "credits_used", "credits"
        ),
    }


def _headline_metrics(tables: dict[str, DataFrame]) -> list[Column]:
    def get_scalar(table: str, column: str) -> Column:
        return tables[table].select(F.struct("*")).scalar()[column]

    total_columns = tables["overview_totals"].columns[1:]
    seat_columns = ("seats_purchased", "seats_enabled", "seats_pending")
    usage_columns = ("total_messages", "power_users")
    stale_sources = F.array_join(F.sort_array(F.collect_list("source")), ",")
    return [
        *(get_scalar("overview_totals", name).alias(name) for name in total_columns),
        *(get_scalar("tool_seats", name).alias(name) for name in seat_columns),
        *(
            zero_if_null(get_scalar("tool_messages", name)).alias(name)
            for name in usage_columns
        ),
        tables["tool_top_users"]
        .filter("position = 1")
        .select("email")
        .scalar()
        .alias("top_user"),
        tables["methodology_stale"].agg(stale_sources).scalar().alias("stale_sources"),
    ]
