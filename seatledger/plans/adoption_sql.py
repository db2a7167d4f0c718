"""DuckDB SQL reference implementations of the ``adoption`` queries."""

from seatledger.plans.common_sql import (
    ACTIVE_MONTHS,
    PERSONAL_USE,
    RECONCILED,
    TOOLS,
    WEEK,
    round_sql,
)

_ACTIVE_USERS = """coalesce(
    nullif(count(DISTINCT user_id) FILTER (user_id <> '' AND value > 0), 0),
    max(value) FILTER (user_id = '' AND metric = 'active_users'))::DOUBLE"""

FACT_DEDUP = f"SELECT * EXCLUDE (month) FROM ({RECONCILED})"

USER_ACTIVITY_MONTHLY = f"""
    SELECT month, tool_id, user_id,
           count(*) FILTER (metric = 'active' AND value > 0)
               + coalesce(sum(value) FILTER (metric = 'active_days'), 0) AS active_days,
           sum(value) FILTER (metric = 'messages') AS messages
    FROM ({RECONCILED}) WHERE user_id <> '' GROUP BY ALL
"""

_ENGAGED = (
    f"SELECT * FROM ({USER_ACTIVITY_MONTHLY}) WHERE active_days > 0 OR messages > 0"
)

ADOPTION_MONTHLY = f"""
    SELECT month, tool_id, display_name, mau, licensed_seats,
           if(licensed_seats > 0, {round_sql("mau / licensed_seats", 3)}, NULL) AS activation_rate,
           if(licensed_seats > 0, greatest(licensed_seats - mau, 0), NULL) AS seats_inactive,
           data_quality
    FROM (SELECT month, tool_id, {_ACTIVE_USERS} AS mau
          FROM ({RECONCILED}) WHERE user_id = '' OR value > 0 GROUP BY ALL)
    JOIN ({TOOLS}) USING (tool_id)
"""

ADOPTION_WEEKLY = f"""
    SELECT {WEEK} AS week, tool_id, count(DISTINCT user_id) AS wau
    FROM ({PERSONAL_USE}) GROUP BY ALL
"""

MAU_TREND = f"""
    WITH adoption AS ({ADOPTION_MONTHLY})
    SELECT a.month, a.tool_id, a.display_name AS tool, a.mau, b.mau AS mau_3_months_ago,
           if(b.mau > 0, (a.mau - b.mau) / b.mau, NULL) AS growth,
           coalesce(growth <= 0, false) AS stalled
    FROM adoption a
    LEFT JOIN adoption b ON b.tool_id = a.tool_id AND b.month = a.month - INTERVAL 3 MONTH
"""

ROLLING_ACTIVE_USERS = f"""
    WITH used AS (SELECT DISTINCT date, tool_id, user_id FROM ({PERSONAL_USE})),
    days AS (
        SELECT tool_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
        FROM used GROUP BY tool_id)
    SELECT day AS date, days.tool_id,
           count(DISTINCT user_id) FILTER (used.date = day) AS dau,
           count(DISTINCT user_id) FILTER (used.date > day - 7) AS wau,
           count(DISTINCT user_id) AS mau, dau / nullif(mau, 0) AS stickiness
    FROM days LEFT JOIN used ON used.tool_id = days.tool_id AND used.date BETWEEN day - 29 AND day
    GROUP BY day, days.tool_id
"""

TOOL_OVERLAP = f"""
    WITH used AS (
        SELECT *, count(*) OVER (PARTITION BY month, tool_id) AS users FROM ({ACTIVE_MONTHS}))
    SELECT a.month, a.tool_id AS tool_a, b.tool_id AS tool_b, a.users AS users_a,
           b.users AS users_b, count(*) AS users_both,
           count(*) / (a.users + b.users - count(*)) AS overlap
    FROM used a JOIN used b USING (month, user_id)
    WHERE a.tool_id < b.tool_id GROUP BY 1, 2, 3, 4, 5
"""

ENGAGEMENT_MONTHLY = f"""
    SELECT month, tool_id, count(*) AS active_users,
           {round_sql("avg(active_days) FILTER (active_days <> 0)", 1)} AS avg_active_days,
           {round_sql("sum(messages) / count(*)", 1)} AS messages_per_active_user
    FROM ({_ENGAGED}) GROUP BY ALL
"""

ENGAGEMENT_DEPTH_WEEKLY = f"""
    WITH facts AS (SELECT {WEEK} AS week, * FROM ({RECONCILED}))
    SELECT *, if(active_users > 0, total / active_users, NULL) AS depth
    FROM (SELECT week, tool_id, metric,
                 coalesce(sum(value) FILTER (user_id <> ''), sum(value)) AS total
          FROM facts WHERE metric IN ('messages', 'sessions', 'actions') GROUP BY ALL)
    JOIN (SELECT week, tool_id, {_ACTIVE_USERS} AS active_users FROM facts GROUP BY ALL)
    USING (week, tool_id)
"""

DEPARTMENT_MONTHLY = f"""
    SELECT month, tool_id, coalesce(department, '(unmapped)') AS department,
           count(*) AS active_users
    FROM ({_ENGAGED}) LEFT JOIN dim_user USING (user_id) GROUP BY ALL
"""

DEPARTMENT_COVERAGE = f"""
    WITH engaged AS ({DEPARTMENT_MONTHLY}),
    cells AS (
        SELECT *, 0 AS headcount FROM engaged
        UNION ALL
        SELECT unnest((SELECT list(DISTINCT {{'m': month, 't': tool_id}}) FROM engaged),
                      recursive := true),
               coalesce(department, '(unmapped)'), 0, 1
        FROM dim_user WHERE active IS NOT false)
    SELECT month, tool_id, department, sum(active_users)::BIGINT AS active_users,
           sum(headcount)::BIGINT AS headcount,
           sum(active_users) / nullif(sum(headcount), 0) AS coverage
    FROM cells GROUP BY ALL
"""
