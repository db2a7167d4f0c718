"""DuckDB SQL equivalents of the ``retention`` queries."""

from seatledger.plans.common_sql import ACTIVE_MONTHS, LAST_MONTH, round_sql

_HISTORIES = f"SELECT tool_id, user_id, list(month) AS months FROM ({ACTIVE_MONTHS}) GROUP BY ALL"

_RETENTION_AGGREGATES = f"""
    count(*) AS active_users,
    count(*) FILTER (list_contains(months, (month + INTERVAL 1 MONTH)::DATE))
        AS retained_next_month,
    {round_sql("retained_next_month / active_users", 3)} AS retention_rate
"""

RETENTION_MONTHLY = f"""
    SELECT month, tool_id, {_RETENTION_AGGREGATES}
    FROM (SELECT *, unnest(months) AS month FROM ({_HISTORIES})) GROUP BY month, tool_id
"""

_TIMELINES = f"""
    SELECT *, list_min(months) AS first_month,
           unnest(generate_series(list_min(months), ({LAST_MONTH}), INTERVAL 1 MONTH))::DATE
               AS month
    FROM ({_HISTORIES})
"""

USER_CHURN_FLOWS = f"""
    SELECT month, tool_id, count(*) FILTER (here) AS active_users,
           count(*) FILTER (month = first_month) AS new_users,
           count(*) FILTER (here AND was_here) AS retained_users,
           count(*) FILTER (here AND NOT was_here AND month > first_month) AS returned_users,
           count(*) FILTER (was_here AND NOT here) AS churned_users
    FROM (SELECT *, list_contains(months, month) AS here,
                 list_contains(months, (month - INTERVAL 1 MONTH)::DATE) AS was_here
          FROM ({_TIMELINES}))
    GROUP BY ALL
"""

COHORT_RETENTION = f"""
    SELECT tool_id, first_month AS cohort_month,
           date_diff('month', first_month, month)::INT AS months_since, count(*) AS cohort_size,
           count(*) FILTER (list_contains(months, month)) AS active_users,
           active_users / cohort_size AS share
    FROM ({_TIMELINES}) GROUP BY 1, 2, 3
"""

IDENTITY_CHAIN_RESOLUTION = """
    WITH RECURSIVE renames AS (SELECT * FROM user_mapping WHERE source = 'rename'),
    walks AS (
        SELECT native_id AS address, native_id AS reached, []::VARCHAR[] AS passed FROM renames
        UNION ALL
        SELECT address, user_id, list_append(passed, reached)
        FROM walks JOIN renames ON native_id = reached
        WHERE user_id <> '' AND NOT list_contains(passed, reached))
    SELECT address, if(looped, address, reached) AS current_user_id,
           if(looped, NULL, len(passed))::INT AS hops, looped AS in_loop
    FROM (SELECT DISTINCT ON (address) *, list_contains(passed, reached) AS looped
          FROM walks ORDER BY len(passed) DESC)
"""

RETENTION_ACROSS_RENAMES = f"""
    SELECT month, tool_id, sum(addresses)::BIGINT AS addresses, {_RETENTION_AGGREGATES}
    FROM (
        SELECT *, list(month) OVER (PARTITION BY tool_id, person) AS months
        FROM (SELECT month, tool_id, coalesce(current_user_id, user_id) AS person,
                     count(*) AS addresses
              FROM ({ACTIVE_MONTHS}) LEFT JOIN ({IDENTITY_CHAIN_RESOLUTION}) ON address = user_id
              GROUP BY ALL))
    GROUP BY month, tool_id
"""
