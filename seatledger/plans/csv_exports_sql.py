"""DuckDB SQL equivalents of the ``csv_exports`` queries."""

from seatledger.functions.answers import BAND_MIDPOINTS, TOOL_IDS_BY_NAME
from seatledger.plans.common_sql import (
    SPACE,
    breakdown_entries,
    day,
    normalize_identity,
    number,
    present,
    prorate_by_month,
    trim_sql,
)
from seatledger.sources.routes import COUNTERS, DATE_ROLES, NUMBER_ROLES, ROUTES

_ALIASES = ", ".join(
    f"('{name}', '{role}', {role in route.required}, {aliases.split()})"
    for name, route in ROUTES.items()
    for role, aliases in route.aliases.items()
)
_ROLES = sorted({role for route in ROUTES.values() for role in route.aliases})


def _typed_column_sql(role: str) -> str:
    parser = day if role in DATE_ROLES else number if role in NUMBER_ROLES else str
    parsed_expr = parser(f"cell['{role}']")
    return f'{parsed_expr} AS "{role}"'


def with_file_ctes(query: str) -> str:
    """Wrap a query with the ``files``, ``headers``, ``roles``, ``cells`` and ``records`` CTEs."""
    return rf"""
    WITH aliases (route, role, required, names) AS (VALUES {_ALIASES}),
    routed AS (
        SELECT file_name,
               (SELECT max(route) FROM aliases WHERE starts_with(lower(file_name), route)) AS route
        FROM (SELECT DISTINCT file_name FROM drop_lines WHERE file_name LIKE '%.csv')),
    lines AS (
        SELECT file_name, line,
               row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS record_no
        FROM drop_lines WHERE line <> '' AND file_name LIKE '%.csv'),
    fields AS (
        SELECT file_name, record_no, position::INT AS position,
               if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS text
        FROM (SELECT *, unnest(parts) AS field, generate_subscripts(parts, 1) AS position
              FROM (SELECT *, regexp_extract_all(
                              ',' || if(record_no = 0, ltrim(line, chr(65279)), line),
                              ',("(?:[^"]|"")*"|[^,]*)', 1) AS parts
                    FROM lines))),
    headers AS (
        SELECT file_name, position, text AS header,
               trim(regexp_replace(lower(text), '[^a-z0-9]+', '_', 'g'), '_') AS column_name
        FROM fields WHERE record_no = 0),
    roles AS (
        SELECT DISTINCT ON (routed.file_name, role)
               routed.file_name, route, role, required, column_name, position, header
        FROM routed JOIN aliases USING (route)
        LEFT JOIN headers ON headers.file_name = routed.file_name AND column_name IN names
        ORDER BY list_position(names, column_name), position),
    files AS (
        SELECT *, route IS NOT NULL AND distinct_names AND complete
                  AND (route NOT IN ('chatgpt', 'claude', 'claude_code') OR 'date' IN found
                       OR ('start' IN found AND ('days' IN found OR 'messages' IN found)))
                  IS true AS loadable
        FROM routed
        LEFT JOIN (SELECT file_name, count(DISTINCT column_name) = count(*) AS distinct_names
                   FROM headers GROUP BY ALL) USING (file_name)
        LEFT JOIN (SELECT file_name, list(role) FILTER (position IS NOT NULL) AS found,
                          bool_and(position IS NOT NULL OR NOT required) AS complete
                   FROM roles GROUP BY ALL) USING (file_name)),
    cells AS (
        SELECT file_name, record_no, column_name, {present("text")} AS cell
        FROM fields JOIN headers USING (file_name, position) JOIN files USING (file_name)
        WHERE loadable AND record_no > 0),
    records AS (
        SELECT *, {normalize_identity("cell['email']")} AS user_id, {", ".join(map(_typed_column_sql, _ROLES))}
        FROM (SELECT file_name, record_no,
                     map_from_entries(list((role, cell)) FILTER (role IS NOT NULL)) AS cell
              FROM cells LEFT JOIN roles USING (file_name, column_name) GROUP BY ALL)
        JOIN files USING (file_name))
    SELECT * FROM ({query})
    """


def _unpivot_measures_sql(source: str, **values: str) -> str:
    return f"""
        SELECT file_name, route, record_no, user_id, 'date' IN found AS daily,
               date, start, "end", created, first, last,
               unnest({list(values)}) AS metric,
               unnest([{", ".join(values.values())}])::DOUBLE AS value
        FROM records WHERE {source}
    """


def _aggregate_facts_sql(measures_sql: str) -> str:
    """Build SQL for one fact per file, date, user and metric from daily and period measures."""
    columns = "file_name, route AS tool_id, record_no, user_id, metric, value"
    return f"""
        WITH measured AS (SELECT * FROM ({measures_sql}) WHERE value IS NOT NULL)
        SELECT DISTINCT ON (file_name, date, user_id, metric)
               file_name, tool_id, date, user_id, metric, value
        FROM (SELECT {columns}, date FROM measured WHERE daily
              UNION ALL SELECT {columns}, start FROM measured WHERE NOT daily AND {_IS_SHORT_PERIOD}
              UNION ALL SELECT {columns}, month
              FROM ({prorate_by_month("FROM measured WHERE NOT daily AND metric <> 'active_days'")}))
        WHERE date IS NOT NULL ORDER BY record_no DESC
    """


def _chat_measures_sql(source: str) -> str:
    return _unpivot_measures_sql(
        source,
        active="if('date' IN found AND coalesce(messages, 1) > 0, 1, NULL)",
        active_days="if('date' NOT IN found AND days > 0, days, NULL)",
        messages="messages",
    )


_IS_SHORT_PERIOD = '("end" IS NULL OR "end" - start <= 40)'
_IS_CHAT_ROUTE = "route IN ('chatgpt', 'claude', 'claude_code')"
_IS_OVERALL_ROW = (
    f"lower({trim_sql('app')}) IN ('all', 'overall', 'total', 'all apps', 'all_apps')"
)

_BREAKDOWN_CELLS = """
    SELECT file_name, route, record_no, user_id, 'date' IN found AS daily,
           date, start, "end", created, first, last,
           unnest(['model_messages', 'tool_usage']) AS prefix,
           unnest([model_to_messages, tool_to_messages]) AS cell
    FROM records WHERE route = 'chatgpt'
"""

_WORKSPACE_MEASURES = " UNION ALL ".join(
    [
        _chat_measures_sql("route = 'chatgpt'"),
        _unpivot_measures_sql(
            "route = 'chatgpt'", **{c: f"if({c} > 0, {c}, NULL)" for c in COUNTERS}
        ),
        breakdown_entries(_BREAKDOWN_CELLS, "file_name, record_no"),
    ]
)

_WORKSPACE_FACTS = f"""
    SELECT * FROM ({_aggregate_facts_sql(_WORKSPACE_MEASURES)})
    UNION ALL
    SELECT file_name, route, date_trunc('month', latest)::DATE, '', 'seats_' || seat, count(*)
    FROM (SELECT *, lower({trim_sql("status")}) AS seat,
                 max(anchor) OVER (PARTITION BY file_name) AS latest
          FROM records WHERE route = 'chatgpt')
    WHERE latest IS NOT NULL AND seat IN ('enabled', 'pending', 'deleted') GROUP BY ALL
"""

_PLAIN_CHAT_FACTS = _aggregate_facts_sql(
    _chat_measures_sql("route IN ('claude', 'claude_code')")
)

_FLAG = f"CASE lower({trim_sql('flag')}) WHEN 'false' THEN 0 ELSE coalesce({number('flag')}, 1) END"

_CODE_ASSISTANT_FACTS = _aggregate_facts_sql(
    _unpivot_measures_sql(
        "route = 'copilot'",
        active=f"if({_FLAG} > 0, 1, NULL)",
        accepted_suggestions="accepted",
    )
)

_PROPOSAL_FACTS = _aggregate_facts_sql(
    _unpivot_measures_sql(
        "route = 'pwin'",
        active="if(drafts > 0, 1, NULL)",
        drafts="if(drafts > 0, drafts, NULL)",
        documents="documents",
    )
)

_CONTRACT_REVIEW_FACTS = _aggregate_facts_sql(
    _unpivot_measures_sql(
        "route = 'icertis' AND agreements > 0",
        active="if('email' IN found, 1, NULL)",
        agreements_ai_reviewed="agreements",
    )
)

_APP_TREND_FACTS = f"""
    SELECT * FROM (
        SELECT file_name, route AS tool_id, date, '' AS user_id,
               if(bool_or({_IS_OVERALL_ROW}), max(users) FILTER ({_IS_OVERALL_ROW}), max(users)) AS active_users,
               if(bool_or('actions' IN found), coalesce(sum(actions), 0), NULL) AS actions
        FROM records WHERE route = 'rovo' AND date IS NOT NULL GROUP BY ALL)
    UNPIVOT (value FOR metric IN (active_users, actions))
"""

# Union of the facts from all tool exports. Must be used inside ``with_file_ctes``.
FILE_FACTS = " UNION ALL ".join(
    f"SELECT * FROM ({facts_sql})"
    for facts_sql in (
        _WORKSPACE_FACTS,
        _PLAIN_CHAT_FACTS,
        _CODE_ASSISTANT_FACTS,
        _APP_TREND_FACTS,
        _PROPOSAL_FACTS,
        _CONTRACT_REVIEW_FACTS,
    )
)

_LOWERCASE_BAND = f"lower({trim_sql('band')})"
_STANDARDIZED_BAND = (
    f"replace(replace(replace({_LOWERCASE_BAND}, '–', '-'), ' - ', '-'), 'hrs.', 'hrs')"
)
_BAND = f"regexp_replace({_STANDARDIZED_BAND}, '{SPACE}+', ' ', 'g')"
_MINUTES = f"(MAP {BAND_MIDPOINTS})[{_BAND}]::DOUBLE"
_TOOL_NAMES = f"list_transform(regexp_split_to_array(tools, '[;,]'), lambda part: {trim_sql('part')})"
_TOOL_IDS = (
    f"list_transform({_TOOL_NAMES}, lambda tool: (MAP {TOOL_IDS_BY_NAME})[lower(tool)])"
)
_DISTINCT_TOOL_IDS = f"list_filter({_TOOL_IDS}, lambda id, place: list_position({_TOOL_IDS}, id) = place)"
_TOOLS_USED = f"coalesce(array_to_string({_DISTINCT_TOOL_IDS}, ','), '')"
_RESPONSES = "SELECT * FROM records WHERE route = 'survey' AND date IS NOT NULL AND user_id <> ''"

ROUTE_FILES = with_file_ctes(
    "SELECT file_name, route, loadable IS true AS loadable FROM files"
)

NORMALIZE_HEADERS = with_file_ctes("FROM headers")

HARMONIZE_COLUMNS = with_file_ctes("FROM roles")

FILE_DIGESTS = """
    SELECT file_name, strlen(content) AS size_bytes, sha256(content) AS sha256
    FROM (SELECT file_name, string_agg(line || chr(10), '' ORDER BY line_no) AS content
          FROM drop_lines WHERE file_name LIKE '%.csv' GROUP BY ALL)
"""

INGEST_DIAGNOSTICS = with_file_ctes(f"""
    SELECT file_name, kind, coalesce(value, '') AS value, count(*) AS occurrences
    FROM (
        SELECT file_name, 'bad_date' AS kind,
               {trim_sql("cell[if('date' IN found, 'date', 'start')]")} AS value
        FROM records WHERE route <> 'roster' AND if('date' IN found, date, start) IS NULL
        UNION ALL
        SELECT file_name, 'no_overall_row', date::VARCHAR FROM records
        WHERE route = 'rovo' AND 'app' IN found AND 'users' IN found AND date IS NOT NULL
        GROUP BY file_name, date HAVING bool_or({_IS_OVERALL_ROW}) IS NOT true
        UNION ALL
        SELECT file_name, 'unknown_band', {_BAND} FROM ({_RESPONSES}) WHERE {_MINUTES} IS NULL
        UNION ALL
        FROM (SELECT file_name, 'unknown_tool', unnest({_TOOL_NAMES}) AS tool FROM ({_RESPONSES}))
        WHERE tool <> '' AND lower(tool) NOT IN {list(TOOL_IDS_BY_NAME)})
    GROUP BY ALL
""")

DAILY_ACTIVITY_FACTS = with_file_ctes(
    _aggregate_facts_sql(_chat_measures_sql(f"{_IS_CHAT_ROUTE} AND 'date' IN found"))
)

PERIOD_ACTIVITY_FACTS = with_file_ctes(
    _aggregate_facts_sql(
        _chat_measures_sql(
            f"{_IS_CHAT_ROUTE} AND 'date' NOT IN found AND {_IS_SHORT_PERIOD}"
        )
    )
)

CHATGPT_EXPORT_FACTS = with_file_ctes(
    f"SELECT * EXCLUDE (tool_id) FROM ({_WORKSPACE_FACTS})"
)

CLAUDE_EXPORT_FACTS = with_file_ctes(_PLAIN_CHAT_FACTS)

COPILOT_EXPORT_FACTS = with_file_ctes(
    f"SELECT * EXCLUDE (tool_id) FROM ({_CODE_ASSISTANT_FACTS})"
)

ROVO_EXPORT_FACTS = with_file_ctes(
    f"SELECT * EXCLUDE (tool_id) FROM ({_APP_TREND_FACTS})"
)

PWIN_EXPORT_FACTS = with_file_ctes(
    f"SELECT * EXCLUDE (tool_id) FROM ({_PROPOSAL_FACTS})"
)

ICERTIS_EXPORT_FACTS = with_file_ctes(
    f"SELECT * EXCLUDE (tool_id) FROM ({_CONTRACT_REVIEW_FACTS})"
)

SURVEY_BAND_MIDPOINTS = with_file_ctes(f"""
    SELECT band AS answer, {_BAND} AS band, {_MINUTES} AS minutes, count(*) AS responses
    FROM records WHERE route = 'survey' AND band IS NOT NULL GROUP BY records.band
""")

SURVEY_TOOL_LISTS = with_file_ctes(f"""
    SELECT tools AS answer, {_TOOLS_USED} AS tools_used, count(*) AS responses
    FROM records WHERE route = 'survey' AND tools IS NOT NULL GROUP BY tools
""")

ROSTER_UPSERT = with_file_ctes(f"""
    WITH listed AS (
        SELECT DISTINCT ON (user_id) user_id,
               if('name' IN found, name, split_part(user_id, '@', 1)) AS display_name,
               if('department' IN found, department, '(unmapped)') AS department,
               role AS role_family, rate AS burdened_rate,
               lower({trim_sql("active")}) IN ('0', 'false', 'no', 'n', 'inactive', 'terminated')
                   IS NOT true AS active
        FROM records WHERE route = 'roster' AND user_id <> ''
        ORDER BY file_name DESC, record_no DESC)
    FROM listed UNION ALL FROM dim_user ANTI JOIN listed USING (user_id)
""")

SURVEY_UPSERT = with_file_ctes(f"""
    WITH answered AS (
        SELECT DISTINCT ON (date, user_id) date AS survey_date, user_id,
               {_TOOLS_USED} AS tools_used, {_BAND} AS weekly_minutes_saved_band,
               {_MINUTES} AS weekly_minutes_saved_mid, days AS copilot_days_per_week,
               dependence, task AS top_task
        FROM ({_RESPONSES}) ORDER BY file_name DESC, record_no DESC)
    FROM answered UNION ALL FROM fact_survey ANTI JOIN answered USING (survey_date, user_id)
""")
