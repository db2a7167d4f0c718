"""DuckDB SQL equivalents of the ``tool_detail`` queries."""

from seatledger.plans.common_sql import LAST_MONTH, PERSONAL_USE, RECONCILED, round_sql

_FACTS = f"SELECT * FROM ({RECONCILED}) WHERE tool_id = 'chatgpt'"


def _ranking_sql(prefix: str, label_col: str) -> str:
    return f"""
        SELECT *, row_number() OVER (ORDER BY messages DESC, {label_col}) AS position
        FROM (SELECT replace(metric, '{prefix}', '') AS {label_col}, round(sum(value)) AS messages
              FROM ({_FACTS}) WHERE starts_with(metric, '{prefix}') GROUP BY ALL)
    """


MONTHLY_MESSAGE_TOTAL = f"""
    SELECT month, round(sum(value)) AS messages
    FROM ({_FACTS}) WHERE metric = 'messages' GROUP BY ALL
"""

CREDITS_MONTHLY = f"""
    SELECT month, round(sum(value)) AS credits
    FROM ({_FACTS}) WHERE metric = 'credits_used' GROUP BY ALL
"""

MESSAGES_BY_CATEGORY = f"""
    SELECT month, metric, round(sum(value)) AS messages
    FROM ({_FACTS}) WHERE metric IN ('messages', 'gpt_messages', 'project_messages') GROUP BY ALL
"""

POWER_USERS = f"""
    SELECT month, round(sum(sent)) AS total_messages, count(*) FILTER (sent >= 150) AS power_users
    FROM (SELECT month, user_id, sum(value) AS sent
          FROM ({_FACTS}) WHERE metric = 'messages' GROUP BY ALL)
    GROUP BY ALL
"""

TOP_USERS = f"""
    SELECT month,
           row_number() OVER (PARTITION BY month ORDER BY est_messages DESC NULLS LAST, email)::INT
               AS position,
           email, department, est_messages, est_credits
    FROM (SELECT month, user_id AS email,
                 round(sum(value) FILTER (metric = 'messages')) AS est_messages,
                 {round_sql("sum(value) FILTER (metric = 'credits_used')", 1)} AS est_credits
          FROM ({_FACTS}) WHERE user_id <> '' GROUP BY ALL)
    LEFT JOIN dim_user ON user_id = email
    QUALIFY position <= 15
"""

MODEL_FAMILY_USAGE = _ranking_sql("model_messages:", "model")

FEATURE_USAGE = _ranking_sql("tool_usage:", "feature")

LATEST_SEAT_SNAPSHOT = f"""
    SELECT 'chatgpt' AS tool_id, max(date) AS snapshot_date,
           coalesce((SELECT licensed_seats FROM tool_registry WHERE tool_id = 'chatgpt'), 0)
               AS seats_purchased,
           coalesce(max(value) FILTER (metric = 'seats_enabled'), 0) AS seats_enabled,
           coalesce(max(value) FILTER (metric = 'seats_pending'), 0) AS seats_pending,
           coalesce(max(value) FILTER (metric = 'seats_deleted'), 0) AS seats_deleted
    FROM (SELECT * FROM ({_FACTS}) WHERE user_id = '' AND starts_with(metric, 'seats_')
          QUALIFY rank() OVER (ORDER BY date DESC) = 1)
"""

ROSTER_DRIFT_USAGE = f"""
    SELECT f.user_id,
           CASE WHEN u.user_id IS NULL THEN 'unknown' WHEN NOT active THEN 'leaver'
                WHEN department IS NULL OR department = '(unmapped)' THEN 'unmapped' END AS status,
           string_agg(DISTINCT tool_id, ',' ORDER BY tool_id) AS tools,
           count(DISTINCT date) AS days_used, max(date) AS last_used
    FROM ({PERSONAL_USE}) f LEFT JOIN dim_user u ON u.user_id = f.user_id
    WHERE month = ({LAST_MONTH}) AND status IS NOT NULL GROUP BY ALL
"""

USAGE_ROLLUP = f"""
    WITH facts AS ({RECONCILED})
    SELECT 'user' AS grain, tool_id, month, NULL::DATE AS snapshot_date, user_id,
           if(summed, metric, NULL) AS metric, sum(value) FILTER (summed) AS value
    FROM (SELECT *, metric IN ('messages', 'credits_used') AS summed FROM facts) GROUP BY ALL
    UNION ALL SELECT 'month', tool_id, month, NULL, NULL, metric, sum(value) FROM facts GROUP BY ALL
    UNION ALL SELECT 'total', tool_id, NULL, NULL, NULL, metric, sum(value) FROM facts GROUP BY ALL
    UNION ALL SELECT 'snapshot', tool_id, NULL, date, NULL, metric, value
              FROM facts WHERE user_id = '' AND starts_with(metric, 'seats_')
"""
