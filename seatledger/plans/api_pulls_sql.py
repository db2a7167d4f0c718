"""DuckDB SQL reference implementations of the ``api_pulls`` queries."""

from seatledger.plans.common_sql import normalize_identity

_FAILED_PULLS = """
    SELECT pull_id FROM api_pages WHERE http_status <> 200 OR json_valid(body) IS NOT true
"""


def _records_sql(endpoint: str, path: str = "$.data[*]") -> str:
    return f"""
        SELECT * EXCLUDE (records), unnest(records) AS record,
               generate_subscripts(records, 1) AS place
        FROM (SELECT DISTINCT pull_id, page_no, pulled_at, requested_day,
                     if(json_valid(body), json_extract(body, '{path}'), NULL) AS records
              FROM api_pages WHERE endpoint = '{endpoint}' AND pull_id NOT IN ({_FAILED_PULLS}))
    """


def _text_field(*paths: str) -> str:
    fields = ", ".join(f"nullif(record ->> '$.{path}', '')" for path in paths)
    return f"coalesce({fields})"


def _numeric_field(path: str) -> str:
    return f"(record ->> '$.{path}')::DOUBLE"


def _deduplicate_facts(facts_sql: str) -> str:
    return f"""
        SELECT DISTINCT ON (pull_id, date, user_id, metric) pull_id, date, user_id, metric, value
        FROM ({facts_sql}) WHERE date IS NOT NULL AND value IS NOT NULL
        ORDER BY page_no DESC, place DESC
    """


_RECORD_DATE = "try_strptime(left(record ->> '$.date', 10), '%Y-%m-%d')::DATE"

CONVERSATION_LOG_FACTS = f"""
    WITH directory AS (
        SELECT DISTINCT ON (pull_id, id) pull_id, {_text_field("id")} AS id, {_text_field("email")} AS email
        FROM ({_records_sql("users")}) WHERE id IS NOT NULL AND email IS NOT NULL
        ORDER BY page_no DESC, place DESC),
    logged AS (
        SELECT pull_id, {_text_field("user_id", "owner_id")} AS id, {_text_field("user_email")} AS own_email,
               coalesce(nullif({_numeric_field("last_active_at")}, 0), {_numeric_field("created_at")}) AS seconds
        FROM ({_records_sql("conversations")}) WHERE seconds >= epoch(pulled_at - INTERVAL 30 DAY))
    SELECT pull_id, date, user_id, unnest(['active', 'conversations']) AS metric,
           unnest([1, count(*)])::DOUBLE AS value
    FROM (SELECT pull_id, epoch_ms(floor(seconds)::BIGINT * 1000)::DATE AS date,
                 {normalize_identity("coalesce(email, own_email)")} AS user_id
          FROM logged LEFT JOIN directory USING (pull_id, id))
    WHERE user_id <> '' GROUP BY pull_id, date, user_id
"""

CODING_USAGE_FACTS = _deduplicate_facts(f"""
    SELECT *, if((record ->> '$.date') IS NULL, requested_day, {_RECORD_DATE}) AS date,
           {normalize_identity(_text_field("actor_email", "actor.email_address", "actor.email"))} AS user_id,
           unnest(['active', 'sessions', 'lines_added', 'commits']) AS metric,
           unnest([1, {_numeric_field("core_metrics.num_sessions")},
                   {_numeric_field("core_metrics.lines_of_code.added")},
                   {_numeric_field("core_metrics.commits_by_claude_code")}]) AS value
    FROM ({_records_sql("coding_usage")}) WHERE pulled_at::DATE - requested_day BETWEEN 1 AND 30
""")

ORG_METRICS_FACTS = _deduplicate_facts(f"""
    SELECT *, {_RECORD_DATE} AS date, '' AS user_id,
           unnest(['active_users', 'engaged_users']) AS metric,
           unnest([{_numeric_field("total_active_users")}, {_numeric_field("total_engaged_users")}]) AS value
    FROM ({_records_sql("org_metrics", "$[*]")}) WHERE {_RECORD_DATE} >= pulled_at::DATE - 27
""")

PULLED_FACTS = f"""
    SELECT *, 'chatgpt' AS tool_id, 'openai_api' AS source FROM ({CONVERSATION_LOG_FACTS})
    UNION ALL SELECT *, 'claude_code', 'claude_code_api' FROM ({CODING_USAGE_FACTS})
    UNION ALL SELECT *, 'copilot', 'copilot_api' FROM ({ORG_METRICS_FACTS})
"""

API_PAYLOAD_INGEST = f"""
    WITH pulls AS (
        SELECT DISTINCT pull_id, pull_id IN ({_FAILED_PULLS}) AS failed,
               CASE WHEN endpoint IN ('users', 'conversations') THEN 'openai_api'
                    WHEN endpoint = 'coding_usage' THEN 'claude_code_api'
                    WHEN endpoint = 'org_metrics' THEN 'copilot_api' END AS source
        FROM api_pages WHERE source IS NOT NULL)
    SELECT pull_id, source, if(failed, 'failed', 'loaded') AS outcome,
           source || ':last30d' AS run_label, if(failed, NULL, count(date)) AS rows_loaded,
           min(date) AS min_date, max(date) AS max_date
    FROM pulls LEFT JOIN ({PULLED_FACTS}) USING (pull_id, source) GROUP BY pull_id, source, failed
"""

PAYLOAD_INGEST = f"""
    SELECT source, coalesce(min(pulls.outcome), 'skipped') AS outcome, count(pull_id) AS pulls,
           count(*) FILTER (pulls.outcome = 'failed') AS failed_pulls,
           coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded
    FROM (VALUES ('openai_api'), ('claude_code_api'), ('copilot_api')) apis (source)
    LEFT JOIN ({API_PAYLOAD_INGEST}) pulls USING (source) GROUP BY source
"""

USER_MAPPING_LOAD = f"""
    SELECT DISTINCT ON (source, native_id) source, native_id, {normalize_identity("email")} AS user_id, origin
    FROM (SELECT source, native_id, user_id AS email, 'seed' AS origin, []::BIGINT[] AS place
          FROM user_mapping
          UNION ALL
          SELECT 'openai_api', record ->> '$.id', record ->> '$.email', 'directory',
                 [pull_id, page_no, place]
          FROM ({_records_sql("users")}))
    WHERE native_id <> '' AND user_id <> '' ORDER BY place DESC
"""
