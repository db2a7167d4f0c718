"""Shared DuckDB SQL expressions and subqueries."""

from __future__ import annotations

SPACE = r"[\s\x0b\x{85}\pZ]"

MONTH = "date_trunc('month', date)::DATE"
WEEK = "date_trunc('week', date)::DATE"


def round_sql(expr: str, digits: int) -> str:
    return f"(round(({expr})::DOUBLE * 1e{digits}) / 1e{digits})"


def trim_sql(cell: str) -> str:
    return f"regexp_replace({cell}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def present(cell: str) -> str:
    is_missing = f"{trim_sql(cell)} = '' OR {cell} IN ('NA', 'N/A', 'NULL', 'NaN')"
    return f"(CASE WHEN {is_missing} THEN NULL ELSE {cell} END)"


def normalize_identity(cell: str) -> str:
    return (
        f"coalesce(nullif(nullif(lower({trim_sql(present(cell))}), 'nan'), 'none'), '')"
    )


def number(cell: str) -> str:
    trimmed = trim_sql(cell)
    is_numeric = (
        rf"regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"(CASE WHEN {is_numeric} THEN try_cast({trimmed} AS DOUBLE) END)"


def day(cell: str) -> str:
    time_pattern = r"(T\d\d?| \d\d?:\d\d| \d\d? ?[AaPp]\.?[Mm]).*"
    date_text = f"regexp_replace({trim_sql(cell)}, '{time_pattern}', '')"
    formats = "'%Y-%m-%d', '%Y-%m', '%m/%d/%Y', '%d/%m/%Y', '%b %d, %Y', '%d %b %Y'"
    return rf"""(CASE
        WHEN regexp_full_match({date_text}, '\d\d?/\d\d?/\d\d')
            THEN try_strptime(regexp_replace({date_text}, '(\d\d)$', '20\1'), '%m/%d/%Y')
        WHEN regexp_full_match({date_text}, '\d{{4}}/.*') THEN try_strptime({date_text}, '%Y/%m/%d')
        WHEN regexp_full_match({date_text}, '\d{{8}}') THEN try_strptime({date_text}, '%Y%m%d')
        WHEN regexp_matches({date_text}, '\d{{4}}') THEN try_strptime({date_text}, [{formats}])
    END)::DATE"""


def breakdown_entries(cells_sql: str, row_key: str) -> str:
    """Build SQL that explodes each dict-literal ``cell`` into positive metrics under ``prefix``."""
    string_pattern = """''[^'']*''|"[^"]*\""""
    entry_pattern = rf"\s*({string_pattern})\s*:\s*({string_pattern}|[\w.+-]+)\s*"
    return rf"""
        SELECT * EXCLUDE (prefix, cell, name, text, place), prefix || ':' || name[2:-2] AS metric,
               CASE WHEN text = 'True' THEN 1 ELSE {number("text")} END AS value
        FROM (
            SELECT *, unnest(regexp_extract_all(cell, '{entry_pattern}', 1)) AS name,
                   unnest(regexp_extract_all(cell, '{entry_pattern}', 2)) AS text,
                   generate_subscripts(regexp_extract_all(cell, '{entry_pattern}', 1), 1) AS place
            FROM ({cells_sql})
            WHERE regexp_full_match(cell, '\s*\{{({entry_pattern},)*({entry_pattern})?\s*\}}\s*'))
        QUALIFY place = max(place) OVER (PARTITION BY {row_key}, prefix, name[2:-2]) AND value > 0
    """


def prorate_by_month(totals_sql: str) -> str:
    """Build SQL that prorates long periods' ``value`` by month, exploding each window into days."""
    return f"""
        SELECT * EXCLUDE (day, value), date_trunc('month', day)::DATE AS month,
               count(*)::INT AS overlap_days, (until - since + 1)::INT AS window_days,
               any_value(value) * count(*) / any_value(until - since + 1) AS value
        FROM (
            SELECT *, unnest(generate_series(since, until, INTERVAL 1 DAY)) AS day
            FROM (
                SELECT *, greatest(start, created, first) > least("end", last) AS inverted,
                       if(inverted, start, greatest(start, created, first)) AS since,
                       if(inverted, "end", least("end", last)) AS until
                FROM ({totals_sql}) WHERE "end" - start > 40 AND value > 0))
        GROUP BY ALL
    """


RECONCILED = f"""
    SELECT {MONTH} AS month, date, tool_id, user_id, metric, max(value) AS value
    FROM fact_usage_daily GROUP BY ALL
"""

PERSONAL_USE = f"SELECT * FROM ({RECONCILED}) WHERE user_id <> '' AND value > 0"

ACTIVE_MONTHS = f"SELECT DISTINCT month, tool_id, user_id FROM ({PERSONAL_USE})"

LAST_MONTH = f"SELECT max({MONTH}) AS month FROM fact_usage_daily"

TOOLS = """
    SELECT tool_id, coalesce(display_name, tool_id) AS display_name, coalesce(vendor, '') AS vendor,
           coalesce(monthly_cost_per_seat, 0) AS monthly_cost_per_seat,
           coalesce(monthly_flat_cost, 0) AS monthly_flat_cost,
           coalesce(licensed_seats, 0) AS licensed_seats, data_quality
    FROM tool_registry
"""
