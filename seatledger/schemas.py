"""Schemas and primary keys for every table the library reads or writes."""

from __future__ import annotations

from dataclasses import dataclass

# Sentinel user_id for organization-level metrics.
ORG_LEVEL = ""

# Default department or role family for users with no roster data.
UNMAPPED = "(unmapped)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their SQL types, and primary key.

    If ``dated_by`` is set, the table is partitioned by that date column and by ``tool_id``.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    dated_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


# Warehouse tables

# feed, load_id and row_no record a value's source feed and sequence position, to detect stale rows
# that arrive after their correction. All three are null for facts loaded from files.
FACTS = Table(
    "fact_usage_daily",
    {
        "date": "date",
        "tool_id": "string",
        "user_id": "string",
        "metric": "string",
        "source": "string",
        "value": "double",
        "ingested_at": "timestamp_ntz",
        "feed": "string",
        "load_id": "bigint",
        "row_no": "bigint",
    },
    key=("date", "tool_id", "user_id", "metric", "source"),
    dated_by="date",
)

USERS = Table(
    "dim_user",
    {
        "user_id": "string",
        "display_name": "string",
        "department": "string",
        "role_family": "string",
        "burdened_rate": "double",
        "active": "boolean",
    },
    key=("user_id",),
)

# origin records whether a row came from a seed file or from a vendor's directory.
USER_MAPPING = Table(
    "user_mapping",
    {
        "source": "string",
        "native_id": "string",
        "user_id": "string",
        "origin": "string",
    },
    key=("source", "native_id"),
)

# Transitive closure of the user mapping. An alias is a source-specific account ID or, if source is
# null, a former email address. A warehouse with this table stores all facts under current emails.
IDENTITY_CLOSURE = Table(
    "identity_closure", {"source": "string", "alias": "string", "present": "string"}
)

RESPONSES = Table(
    "fact_survey",
    {
        "survey_date": "date",
        "user_id": "string",
        "tools_used": "string",
        "weekly_minutes_saved_band": "string",
        "weekly_minutes_saved_mid": "double",
        "copilot_days_per_week": "double",
        "dependence": "string",
        "top_task": "string",
    },
    key=("survey_date", "user_id"),
)

INGEST_LOG = Table(
    "ingest_log",
    {
        "source": "string",
        "file_or_run": "string",
        "rows_loaded": "bigint",
        "min_date": "date",
        "max_date": "date",
        "ingested_at": "timestamp_ntz",
    },
)

TOOLS = Table(
    "dim_tool",
    {
        "tool_id": "string",
        "display_name": "string",
        "vendor": "string",
        "monthly_cost_per_seat": "double",
        "monthly_flat_cost": "double",
        "licensed_seats": "int",
        "data_quality": "string",
    },
    key=("tool_id",),
)

MULTIPLIERS = Table(
    "multiplier",
    {
        "tool_id": "string",
        "metric": "string",
        "unit": "string",
        "minutes_saved_conservative": "double",
        "minutes_saved_expected": "double",
        "basis": "string",
        "version": "string",
    },
    key=("tool_id", "metric", "version"),
)

# Each member's seat status from the latest chat workspace export.
MEMBERS = Table(
    "workspace_members",
    {"user_id": "string", "period_end": "date", "enabled": "boolean"},
    key=("user_id",),
)

SETTINGS = Table("config_kv", {"key": "string", "value": "string"}, key=("key",))

CORE_TABLES = (
    FACTS,
    USERS,
    USER_MAPPING,
    RESPONSES,
    INGEST_LOG,
    TOOLS,
    MULTIPLIERS,
    SETTINGS,
)


# Configuration

TOOL_REGISTRY = Table("tool_registry", TOOLS.columns, key=TOOLS.key)

MULTIPLIER_ENTRIES = Table(
    "multiplier_entries",
    {
        "entry_id": "bigint",
        "version": "string",
        "tool_id": "string",
        "metrics": "array<string>",
        "unit": "string",
        "conservative": "double",
        "expected": "double",
        "basis": "string",
    },
    key=("entry_id",),
)


# Raw input

# Raw CSV data with one complete record per row, so the line column may contain quoted newlines.
DROP_LINES = Table(
    "drop_lines",
    {"file_name": "string", "line_no": "bigint", "line": "string"},
    key=("file_name", "line_no"),
)

API_PAGES = Table(
    "api_pages",
    {
        "pull_id": "bigint",
        "page_no": "bigint",
        "endpoint": "string",
        "pulled_at": "timestamp_ntz",
        "requested_day": "date",
        "http_status": "int",
        "body": "string",
    },
    key=("pull_id", "page_no"),
)

FACT_BATCHES = Table(
    "fact_batches",
    {
        "load_id": "bigint",
        "row_no": "bigint",
        "tool_id": "string",
        "source": "string",
        "file_or_run": "string",
        "loaded_at": "timestamp_ntz",
        "date": "date",
        "user_id": "string",
        "metric": "string",
        "value": "string",
    },
    key=("load_id", "row_no"),
)

# Chat workspace member export, already split into raw string fields. Unused columns are omitted.
MEMBER_EXPORT = Table(
    "workspace_export",
    {
        "file_name": "string",
        "row_no": "bigint",
        "email": "string",
        "user_status": "string",
        "period_start": "string",
        "period_end": "string",
        "created_or_invited_date": "string",
        "first_day_active_in_period": "string",
        "last_day_active_in_period": "string",
        "messages": "string",
        "gpt_messages": "string",
        "tool_messages": "string",
        "project_messages": "string",
        "projects_created": "string",
        "credits_used": "string",
        "model_to_messages": "string",
        "tool_to_messages": "string",
    },
    key=("file_name", "row_no"),
)


# Business outcomes from external systems

AGREEMENTS = Table(
    "agreements",
    {
        "agreement_id": "bigint",
        "owner_id": "string",
        "opened": "date",
        "closed": "date",
    },
    key=("agreement_id",),
)

BIDS = Table(
    "bids",
    {
        "bid_id": "bigint",
        "owner_id": "string",
        "opened": "date",
        "closed": "date",
        "won": "boolean",
    },
    key=("bid_id",),
)

SUGGESTIONS = Table(
    "suggestions_shown",
    {"date": "date", "user_id": "string", "editor": "string", "shown": "bigint"},
    key=("date", "user_id", "editor"),
)

# Direct cost savings per tool, such as cancelled external spend. Corrections are negative amounts.
HARD_SAVINGS = Table(
    "hard_savings", {"tool_id": "string", "date": "date", "dollars": "double"}
)
