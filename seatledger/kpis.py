"""KPI views built on a shared set of tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import cache, cached_property
from threading import RLock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from seatledger.operators import (
    activity,
    adoption,
    audit,
    engagement,
    hours,
    members,
    registry,
    responses,
    retention,
    returns,
)
from seatledger.schemas import (
    CORE_TABLES,
    FACTS,
    INGEST_LOG,
    MEMBER_EXPORT,
    MEMBERS,
    MULTIPLIER_ENTRIES,
    MULTIPLIERS,
    RESPONSES,
    SETTINGS,
    TOOL_REGISTRY,
    TOOLS,
    USERS,
    Table,
)
from seatledger.sources.settings import HOURLY_RATE, read_setting, build_setting_row
from seatledger.sources.tables import read_table
from seatledger.sources.warehouse import Warehouse

# Maps each view name exposed to SQL and BI tools to its Kpis attribute.
VIEWS = {
    "v_fact_dedup": "reconciled_facts",
    "v_multiplier_current": "current_multipliers",
    "v_user_activity_monthly": "user_months",
    "kpi_adoption_monthly": "adoption",
    "kpi_adoption_weekly": "weekly_adoption",
    "kpi_engagement_monthly": "engagement",
    "v_department_monthly": "departments",
    "kpi_retention_monthly": "retention",
    "kpi_hours_saved_monthly": "hours_saved",
    "kpi_roi_monthly": "roi",
    "kpi_survey_summary": "response_summary",
    "v_survey_tool_mentions": "tool_mentions",
    "v_source_freshness": "freshness",
}

# Temp views are session-scoped, so one thread must not replace them while another resolves them.
_VIEW_NAMES_LOCK = RLock()


class Kpis:
    """Lazy DataFrames for all views. Each is planned on first use and reads only what it needs.

    A job that reuses a view can assign a materialized copy to its attribute; views planned
    afterwards build on that copy.
    """

    def __init__(self, table_reader: Callable[[Table], DataFrame], hourly_rate: float):
        self.table = cache(table_reader)
        self.hourly_rate = hourly_rate

    @classmethod
    def of_warehouse(cls, warehouse: Warehouse) -> Kpis:
        """Create the views from the warehouse's current snapshot."""
        snapshot = warehouse.snapshot()
        hourly_rate = (
            read_setting(snapshot, HOURLY_RATE) or registry.DEFAULT_HOURLY_RATE
        )
        return cls(snapshot.read, float(hourly_rate))

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str) -> Kpis:
        """Create the views from a warehouse root or a folder of ``<name>.parquet`` tables.

        A Parquet folder holds its config tables alongside the data and uses the default hourly rate.
        """
        warehouse = Warehouse(spark, folder)
        if warehouse.table_names():
            return cls.of_warehouse(warehouse)
        hourly_rate = registry.DEFAULT_HOURLY_RATE

        def load_table(table: Table) -> DataFrame:
            if table is TOOLS:
                return registry.apply_registry_defaults(
                    read_table(spark, folder, TOOL_REGISTRY)
                )
            if table is MULTIPLIERS:
                return registry.build_multipliers(
                    read_table(spark, folder, MULTIPLIER_ENTRIES)
                )
            if table is MEMBERS:
                return members.get_member_statuses(
                    read_table(spark, folder, MEMBER_EXPORT)
                )
            if table is SETTINGS:
                return build_setting_row(spark, HOURLY_RATE, hourly_rate)
            return read_table(spark, folder, table)

        return cls(load_table, hourly_rate)

    def of_months(self, months: Collection[date]) -> Kpis:
        """Return the same views with the facts filtered to the given months."""
        filtered_kpis = Kpis(self.table, self.hourly_rate)
        filtered_kpis.facts = activity.of_months(self.facts, months)
        return filtered_kpis

    def view(self, name: str) -> DataFrame:
        """Look up a view by its SQL name."""
        return getattr(self, VIEWS[name])

    def register(self) -> None:
        """Register the core tables and all views as temp views for ``spark.sql``."""
        dfs_by_name = {table.name: self.table(table) for table in CORE_TABLES}
        dfs_by_name |= {name: self.view(name) for name in VIEWS}
        with _VIEW_NAMES_LOCK:
            for name, df in dfs_by_name.items():
                df.createOrReplaceTempView(name)

    def sql(
        self, query: str, args: Mapping[str, Any] | Sequence[Any] | None = None
    ) -> DataFrame:
        """Run a SQL query on the tables and views, binding ``:name`` or ``?`` parameters."""
        with _VIEW_NAMES_LOCK:
            self.register()
            return self.facts.sparkSession.sql(query, args=args)

    @cached_property
    def facts(self) -> DataFrame:
        return self.table(FACTS)

    @cached_property
    def users(self) -> DataFrame:
        return self.table(USERS)

    @cached_property
    def tools(self) -> DataFrame:
        return self.table(TOOLS)

    @cached_property
    def reconciled_facts(self) -> DataFrame:
        return activity.reconcile_facts(self.facts).drop("month")

    @cached_property
    def current_multipliers(self) -> DataFrame:
        return registry.current_multipliers(self.table(MULTIPLIERS))

    @cached_property
    def user_months(self) -> DataFrame:
        return activity.user_months(self.facts)

    @cached_property
    def engaged_user_months(self) -> DataFrame:
        return activity.engaged_user_months(self.facts)

    @cached_property
    def adoption(self) -> DataFrame:
        return adoption.monthly_adoption(self.facts, self.tools)

    @cached_property
    def weekly_adoption(self) -> DataFrame:
        return adoption.weekly_adoption(self.facts)

    @cached_property
    def engagement(self) -> DataFrame:
        return engagement.monthly_engagement(self.engaged_user_months)

    @cached_property
    def departments(self) -> DataFrame:
        return engagement.department_activity(self.engaged_user_months, self.users)

    @cached_property
    def retention(self) -> DataFrame:
        return retention.monthly_retention(self.facts)

    @cached_property
    def hours_saved(self) -> DataFrame:
        return hours.monthly_hours_saved(self.facts, self.current_multipliers)

    @cached_property
    def users_and_hours(self) -> DataFrame:
        return hours.users_and_hours(self.facts, self.current_multipliers)

    @cached_property
    def scorecard(self) -> DataFrame:
        return returns.scorecard(self.users_and_hours, self.tools, self.hourly_rate)

    @cached_property
    def roi(self) -> DataFrame:
        return returns.monthly_roi(self.scorecard)

    @cached_property
    def response_summary(self) -> DataFrame:
        return responses.response_summary(self.table(RESPONSES))

    @cached_property
    def tool_mentions(self) -> DataFrame:
        return responses.tool_mentions(self.table(RESPONSES))

    @cached_property
    def freshness(self) -> DataFrame:
        return audit.source_freshness(self.table(INGEST_LOG))
