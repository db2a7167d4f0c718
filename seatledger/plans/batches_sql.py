"""DuckDB SQL equivalents of the ``batches`` queries."""

from seatledger.plans.common_sql import MONTH, normalize_identity, number
from seatledger.plans.retention_sql import IDENTITY_CHAIN_RESOLUTION
from seatledger.plans.value_sql import ROI_MONTHLY

_FACT_KEY = "date, tool_id, user_id, metric, source"

_VALID_ROWS = f"""
    SELECT * FROM (
        SELECT * REPLACE ({normalize_identity("user_id")} AS user_id, {number("value")} AS value)
        FROM fact_batches)
    WHERE date IS NOT NULL AND metric IS NOT NULL AND value IS NOT NULL
"""

CANONICAL_IDENTITY = f"""
    SELECT {normalize_identity("raw")} AS user_id, count(DISTINCT [raw]) AS spellings, count(*) AS occurrences
    FROM (SELECT user_id AS raw FROM fact_batches) GROUP BY ALL
"""

RESOLVE_NATIVE_IDENTITY = f"""
    WITH arrivals AS (
        SELECT DISTINCT load_id, row_no, source, {normalize_identity("user_id")} AS account
        FROM fact_batches),
    accounts AS (
        SELECT source, native_id, {normalize_identity("native_id")} AS account, {normalize_identity("user_id")} AS email
        FROM user_mapping WHERE account <> '' AND email <> '')
    SELECT DISTINCT ON (load_id, row_no) load_id, row_no, source,
           coalesce(email, account) AS user_id,
           if(email IS NOT NULL, 'mapping', if(account = '', 'blank', 'own')) AS resolved_by
    FROM arrivals LEFT JOIN accounts USING (source, account) ORDER BY native_id DESC
"""

CONFORM_FACTS = f"""
    SELECT DISTINCT ON (load_id, {_FACT_KEY}) load_id, {_FACT_KEY}, value, row_no
    FROM ({_VALID_ROWS}) ORDER BY row_no DESC
"""

KEEP_LAST_PER_KEY = f"""
    SELECT DISTINCT ON ({_FACT_KEY}) {_FACT_KEY}, value, loaded_at AS ingested_at, load_id, row_no
    FROM ({_VALID_ROWS}) ORDER BY load_id DESC, row_no DESC
"""

RESTATEMENT_IMPACT = f"""
    SELECT {MONTH} AS month, tool_id, source, metric,
           count(*) FILTER (stored.value IS NULL) AS inserted,
           count(*) FILTER (stored.value <> incoming.value) AS changed,
           count(*) FILTER (stored.value = incoming.value) AS unchanged,
           sum(incoming.value) - coalesce(sum(stored.value), 0) AS net_change
    FROM ({KEEP_LAST_PER_KEY}) incoming LEFT JOIN fact_usage_daily stored USING ({_FACT_KEY})
    GROUP BY ALL
"""

FACT_UPSERT = f"""
    SELECT {_FACT_KEY}, coalesce(incoming.value, stored.value) AS value,
           coalesce(incoming.ingested_at, stored.ingested_at) AS ingested_at
    FROM ({KEEP_LAST_PER_KEY}) incoming FULL JOIN fact_usage_daily stored USING ({_FACT_KEY})
"""


def resolve_identities(facts_sql: str) -> str:
    return f"""
        WITH accounts AS (
            SELECT DISTINCT ON (source, account) source, {normalize_identity("native_id")} AS account,
                   {normalize_identity("user_id")} AS email
            FROM user_mapping WHERE account <> '' AND email <> '' ORDER BY native_id DESC)
        SELECT * REPLACE (
            if(user_id = '', '', coalesce(current_user_id, email, user_id)) AS user_id)
        FROM (SELECT *, {normalize_identity("user_id")} AS account FROM ({facts_sql}))
        LEFT JOIN accounts USING (source, account)
        LEFT JOIN ({IDENTITY_CHAIN_RESOLUTION}) ON address = coalesce(email, user_id)
    """


IDENTITY_BACKFILL = f"""
    SELECT DISTINCT ON ({_FACT_KEY}) {_FACT_KEY}, value, ingested_at
    FROM ({resolve_identities(FACT_UPSERT)}) ORDER BY ingested_at DESC NULLS LAST, value DESC
"""

_ALIASES = f"""
    SELECT source, {normalize_identity("native_id")} AS alias FROM user_mapping
    WHERE alias <> '' AND {normalize_identity("user_id")} <> ''
    UNION SELECT NULL, native_id FROM user_mapping WHERE source = 'rename'
"""

IDENTITY_CLOSURE = f"""
    SELECT source, alias, user_id AS present
    FROM ({resolve_identities(f"SELECT *, alias AS user_id FROM ({_ALIASES})")})
    WHERE source IS NOT NULL OR present <> alias
"""

INGEST_AUDIT_LOG = f"""
    SELECT * REPLACE (rows_loaded::BIGINT AS rows_loaded) FROM ingest_log
    UNION ALL
    SELECT source, file_or_run, facts, earliest, latest, loaded_at
    FROM (SELECT load_id, source, count(*) AS facts, min(date) AS earliest, max(date) AS latest
          FROM ({CONFORM_FACTS}) GROUP BY ALL)
    JOIN (SELECT DISTINCT ON (load_id, source) * FROM fact_batches ORDER BY row_no DESC)
    USING (load_id, source)
"""

REGISTER_UNMAPPED_USERS = f"""
    SELECT *, false AS added FROM dim_user
    UNION ALL
    SELECT user_id, split_part(user_id, '@', 1), '(unmapped)', NULL, NULL, true, true
    FROM (SELECT user_id FROM fact_usage_daily UNION SELECT user_id FROM ({_VALID_ROWS})
          EXCEPT SELECT user_id FROM dim_user)
    WHERE user_id <> ''
"""

INCREMENTAL_KPI_REFRESH = f"""
    WITH merged AS ({FACT_UPSERT})
    SELECT roi.*, touched.tool_id IS NOT NULL AS refreshed
    FROM (WITH fact_usage_daily AS (FROM merged) {ROI_MONTHLY}) roi
    LEFT JOIN (SELECT DISTINCT {MONTH} AS month, tool_id FROM ({_VALID_ROWS})) touched
    USING (month, tool_id)
"""
