"""File types accepted in the drop folder and their vendor-specific header aliases.

Files are routed by the longest route name that is a prefix of the lowercased file name. Each route
defines roles (logical columns such as ``email`` or ``messages``), and each role resolves to its
first alias present in the normalized header. To support a new vendor header, add an alias here.
"""

from __future__ import annotations

from dataclasses import dataclass

CSV_SUFFIX = ".csv"

# The tool that provides a member export and detailed metrics.
CHAT_WORKSPACE = "chatgpt"

ROSTER = "roster"
SURVEY = "survey"
CHAT_ROUTES = ("chatgpt", "claude", "claude_code")

# Optional counters in a chat workspace export. Each name serves as the role, alias and metric name.
COUNTERS = (
    "gpt_messages",
    "tool_messages",
    "project_messages",
    "projects_created",
    "credits_used",
)

# Maps each breakdown column in a chat workspace export to its metric name prefix.
BREAKDOWNS = {"model_to_messages": "model_messages", "tool_to_messages": "tool_usage"}


@dataclass(frozen=True)
class Route:
    """Header aliases per role (space-separated, in priority order) and the required roles."""

    aliases: dict[str, str]
    required: tuple[str, ...]


# Normalized header names, by role.
_EMAIL_ALIASES = "email user_email user member_email email_address"
_DATE_ALIASES = "date day activity_date"
_CHAT_ALIASES = {
    "email": _EMAIL_ALIASES,
    "date": _DATE_ALIASES,
    "start": "period_start start_date week_start month_start period month",
    "end": "period_end end_date",
    "days": "active_days days_active num_active_days",
    "first": "first_day_active_in_period first_day_active first_active",
    "last": "last_day_active_in_period last_active",
    "created": "created_or_invited_date created_date invite_date",
}
_PLAIN_CHAT_ROUTE = Route(
    {**_CHAT_ALIASES, "messages": "messages conversations chats prompts message_count"},
    ("email",),
)

ROUTES = {
    "chatgpt": Route(
        {
            **_CHAT_ALIASES,
            "messages": "messages message_count messages_sent total_messages prompts",
            "status": "user_status status",
            "anchor": "period_end end_date period_start date period",
            **{name: name for name in (*COUNTERS, *BREAKDOWNS)},
        },
        ("email",),
    ),
    "claude": _PLAIN_CHAT_ROUTE,
    "claude_code": _PLAIN_CHAT_ROUTE,
    "copilot": Route(
        {
            "email": _EMAIL_ALIASES,
            "date": _DATE_ALIASES,
            "flag": "active was_active is_active",
            "accepted": "accepted_suggestions suggestions_accepted acceptances",
        },
        ("email", "date"),
    ),
    "rovo": Route(
        {
            "date": "date day week period_start",
            "app": "app product application",
            "users": "active_users users monthly_active_users daily_active_users",
            "actions": "actions ai_interactions interactions agent_actions queries",
        },
        ("date",),
    ),
    "pwin": Route(
        {
            "email": _EMAIL_ALIASES,
            "date": _DATE_ALIASES,
            "drafts": "drafts drafts_generated proposal_drafts generated_drafts",
            "documents": "documents documents_processed docs",
        },
        ("email", "date", "drafts"),
    ),
    "icertis": Route(
        {
            "email": _EMAIL_ALIASES,
            "date": _DATE_ALIASES,
            "agreements": "agreements_ai_reviewed ai_reviews agreements_reviewed ai_agreements",
        },
        ("date", "agreements"),
    ),
    ROSTER: Route(
        {
            "email": "email user_email email_address mail",
            "name": "name display_name full_name",
            "department": "department dept org_unit",
            "role": "role_family role job_family title",
            "rate": "burdened_rate hourly_rate rate",
            "active": "active is_active employed",
        },
        ("email",),
    ),
    SURVEY: Route(
        {
            "date": "timestamp submitted_at completion_time start_time date",
            "email": "email user_email respondent_email email_address",
            "band": "weekly_time_saved_band time_saved weekly_time_saved",
            "tools": "tools_used tools which_tools",
            "task": "top_task task most_helpful_task",
            "days": "copilot_days_per_week copilot_days",
            "dependence": "dependence impact_if_removed",
        },
        ("date", "email", "band"),
    ),
}

# Routes that produce usage facts. The route name is used as the facts' tool_id.
TOOL_ROUTES = tuple(name for name in ROUTES if name not in (ROSTER, SURVEY))

# Roles parsed as dates or numbers. All other roles are read as strings.
DATE_ROLES = ("date", "start", "end", "first", "last", "created", "anchor")
NUMBER_ROLES = (
    "days",
    "messages",
    *COUNTERS,
    "accepted",
    "users",
    "actions",
    "drafts",
    "documents",
    "agreements",
    "rate",
)
