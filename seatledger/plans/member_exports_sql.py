"""DuckDB SQL equivalents of the ``member_exports`` queries."""

from seatledger.plans.common_sql import (
    breakdown_entries,
    day,
    normalize_identity,
    number,
    present,
    prorate_by_month,
    trim_sql,
)

_DATES = {
    "start": "period_start",
    '"end"': "period_end",
    "created": "created_or_invited_date",
    "first": "first_day_active_in_period",
    "last": "last_day_active_in_period",
}
_COUNTERS = (
    "gpt_messages, tool_messages, project_messages, projects_created, credits_used"
)
_PERIOD = f"file_name, row_no, user_id, {', '.join(_DATES)}"

_MEMBERS = f"""
    SELECT *, {normalize_identity("email")} AS user_id,
           {", ".join(f"{day(column)} AS {alias}" for alias, column in _DATES.items())}
    FROM workspace_export
"""

_PARSE_EXPRESSIONS = {
    **{column: alias for alias, column in _DATES.items()},
    **{f"m.{column}": number(f"m.{column}") for column in ("messages", "credits_used")},
}
_INVALID_CELL_COUNT = " + ".join(
    f"({present(column)} IS NOT NULL AND {parsed_expr} IS NULL)::INT"
    for column, parsed_expr in _PARSE_EXPRESSIONS.items()
)

CLEAN_EXPORT_CELLS = f"""
    SELECT file_name, row_no, user_id, start AS period_start, "end" AS period_end,
           created AS created_date, first AS first_active, last AS last_active,
           {number("m.messages")} AS messages, {number("m.credits_used")} AS credits_used,
           {_INVALID_CELL_COUNT} AS bad_cells
    FROM ({_MEMBERS}) m
"""

CLEAN_DATES = f"""
    SELECT column_name, cell, {day("cell")} AS date, count(*) AS occurrences
    FROM workspace_export UNPIVOT (cell FOR column_name IN ({", ".join(_DATES.values())}))
    GROUP BY ALL
"""

CLEAN_NUMBERS = f"""
    SELECT column_name, cell, {number("cell")} AS value, count(*) AS occurrences
    FROM workspace_export UNPIVOT (cell FOR column_name IN (messages, {_COUNTERS}))
    GROUP BY ALL
"""

MONTH_OVERLAP_SPANS = f"""
    SELECT file_name, row_no, date_trunc('month', day)::DATE AS month, count(*)::INT AS overlap_days
    FROM (SELECT *, unnest(generate_series(start, "end", INTERVAL 1 DAY)) AS day FROM ({_MEMBERS}))
    GROUP BY ALL
"""

_MESSAGE_TOTALS = f"SELECT {_PERIOD}, {number('messages')} AS value FROM ({_MEMBERS})"

PRORATE_LONG_PERIODS = f"""
    SELECT file_name, row_no, user_id, month, overlap_days, window_days, value AS messages
    FROM ({prorate_by_month(_MESSAGE_TOTALS)})
"""

UNPIVOT_COUNTERS = f"""
    WITH totals AS (
        SELECT {_PERIOD}, metric, {number("cell")} AS value
        FROM ({_MEMBERS}) UNPIVOT (cell FOR metric IN ({_COUNTERS})))
    SELECT file_name, row_no, start AS date, user_id, metric, value FROM totals
    WHERE start IS NOT NULL AND value > 0 AND ("end" IS NULL OR "end" - start <= 40)
    UNION ALL
    SELECT file_name, row_no, month, user_id, metric, value FROM ({prorate_by_month("FROM totals")})
"""

_BREAKDOWN_CELLS = f"""
    SELECT file_name, row_no, {normalize_identity("email")} AS user_id,
           unnest(['model_messages', 'tool_usage']) AS prefix,
           unnest([model_to_messages, tool_to_messages]) AS cell
    FROM workspace_export
"""

EXPLODE_BREAKDOWNS = breakdown_entries(_BREAKDOWN_CELLS, "file_name, row_no")

SEAT_STATUS_SNAPSHOT = f"""
    SELECT file_name, date_trunc('month', anchor)::DATE AS date, '' AS user_id,
           'seats_' || status AS metric, count(*)::DOUBLE AS value
    FROM (SELECT file_name, lower({trim_sql("user_status")}) AS status,
                 max("end") OVER (PARTITION BY file_name) AS anchor
          FROM ({_MEMBERS}))
    WHERE anchor IS NOT NULL AND status IN ('enabled', 'pending', 'deleted') GROUP BY ALL
"""
