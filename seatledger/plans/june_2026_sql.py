"""DuckDB SQL equivalents of the ``june_2026`` queries."""

from seatledger.plans.adoption_sql import (
    ADOPTION_MONTHLY,
    DEPARTMENT_MONTHLY,
    ENGAGEMENT_MONTHLY,
)
from seatledger.plans.common_sql import (
    PERSONAL_USE,
    TOOLS,
    day,
    normalize_identity,
    trim_sql,
)
from seatledger.plans.data_quality_sql import SOURCE_FRESHNESS
from seatledger.plans.retention_sql import RETENTION_MONTHLY
from seatledger.plans.tool_detail_sql import (
    LATEST_SEAT_SNAPSHOT,
    POWER_USERS,
    TOP_USERS,
)
from seatledger.plans.value_sql import EXECUTIVE_SUMMARY


def _stale_sources_sql(as_of: str) -> str:
    return f"""
        SELECT source, last_ingested_at FROM ({SOURCE_FRESHNESS})
        WHERE last_ingested_at < TIMESTAMP '{as_of}' - INTERVAL 35 DAY
    """


def _headline_kpis_sql(run: int, month_sql: str, tool_id: str, as_of: str) -> str:
    seats_sql, power_users_sql, top_users_sql = (
        query.replace("'chatgpt'", f"'{tool_id}'")
        for query in (LATEST_SEAT_SNAPSHOT, POWER_USERS, TOP_USERS)
    )
    return f"""
        SELECT {run} AS run, month, tool_id, totals.* EXCLUDE (month), seats_purchased,
               seats_enabled, seats_pending, coalesce(total_messages, 0) AS total_messages,
               coalesce(power_users, 0) AS power_users, email AS top_user,
               (SELECT coalesce(string_agg(source, ',' ORDER BY source), '')
                FROM ({_stale_sources_sql(as_of)})) AS stale_sources
        FROM (SELECT *, {month_sql} AS month FROM ({seats_sql}))
        LEFT JOIN ({EXECUTIVE_SUMMARY}) totals USING (month)
        LEFT JOIN ({power_users_sql}) USING (month)
        LEFT JOIN (FROM ({top_users_sql}) WHERE position = 1) USING (month)
    """


STALE_SOURCES = _stale_sources_sql("2026-06-15")

SHELFWARE_SEATS = f"""
    WITH members AS (
        SELECT DISTINCT ON (user_id) user_id, lower({trim_sql("user_status")}) AS status
        FROM (SELECT *, {normalize_identity("email")} AS user_id, {day("period_end")} AS ended
              FROM workspace_export)
        WHERE ended IS NOT NULL ORDER BY ended DESC, file_name DESC, row_no DESC),
    holders AS (
        SELECT 'chatgpt' AS tool_id, user_id FROM members WHERE status = 'enabled'
        UNION SELECT tool_id, user_id FROM fact_usage_daily WHERE tool_id <> 'chatgpt'),
    used AS (
        SELECT tool_id, user_id, max(date) AS last_used
        FROM ({PERSONAL_USE}) WHERE date <= DATE '2026-05-31' GROUP BY ALL)
    SELECT tool_id, user_id, coalesce(department, '(unmapped)') AS department, last_used,
           (DATE '2026-05-31' - last_used)::INT AS idle_days,
           monthly_cost_per_seat AS monthly_cost_usd
    FROM holders JOIN ({TOOLS}) USING (tool_id)
    LEFT JOIN used USING (tool_id, user_id) LEFT JOIN dim_user USING (user_id)
    WHERE user_id <> '' AND (idle_days IS NULL OR idle_days >= 60)
"""

SQL_OVER_KPIS = f"""
    SELECT d.*, e.active_users AS tool_active_users, avg_active_days, messages_per_active_user,
           retention_rate
    FROM ({DEPARTMENT_MONTHLY}) d JOIN ({ENGAGEMENT_MONTHLY}) e USING (month, tool_id)
    LEFT JOIN ({RETENTION_MONTHLY}) USING (month, tool_id)
    WHERE month = DATE '2026-04-01'
"""

DASHBOARD_PUBLISH = f"""
    {_headline_kpis_sql(1, f"(SELECT max(month) FROM ({ADOPTION_MONTHLY}))", "chatgpt", "2026-06-15")}
    UNION ALL {_headline_kpis_sql(2, "DATE '2026-02-01'", "claude", "2026-07-05")}
"""
