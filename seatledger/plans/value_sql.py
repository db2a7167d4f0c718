"""DuckDB SQL equivalents of the ``value`` queries."""

from seatledger.plans.adoption_sql import ADOPTION_MONTHLY, ADOPTION_WEEKLY
from seatledger.plans.common_sql import (
    LAST_MONTH,
    MONTH,
    PERSONAL_USE,
    RECONCILED,
    TOOLS,
    WEEK,
    normalize_identity,
    round_sql,
    trim_sql,
)
from seatledger.plans.configuration_sql import MULTIPLIER_CURRENT, MULTIPLIER_LOAD
from seatledger.plans.retention_sql import IDENTITY_CHAIN_RESOLUTION


def _minutes_saved_sql(multipliers_sql: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT *, value * minutes_saved_conservative AS low,
                   value * minutes_saved_expected AS high,
                   metric IN ('active', 'active_days', 'active_users') AS by_day
            FROM ({RECONCILED}) JOIN ({multipliers_sql}) USING (tool_id, metric)
            QUALIFY user_id <> ''
                 OR bool_and(user_id = '') OVER (PARTITION BY version, month, tool_id))
        QUALIFY by_day OR NOT bool_or(by_day) OVER (PARTITION BY version, month, tool_id)
    """


_CURRENT_MINUTES_SAVED = _minutes_saved_sql(MULTIPLIER_CURRENT)
_HOURS = "sum(low) / 60 AS hours_conservative, sum(high) / 60 AS hours_expected"
_LICENCE_COST = "(licensed_seats * monthly_cost_per_seat + monthly_flat_cost)"
_RESPONSE_MONTH = "date_trunc('month', survey_date)::DATE"

HOURS_SAVED_MONTHLY = f"""
    SELECT month, tool_id, {round_sql("sum(low) / 60", 1)} AS hours_saved_conservative,
           {round_sql("sum(high) / 60", 1)} AS hours_saved_expected
    FROM ({_CURRENT_MINUTES_SAVED}) GROUP BY ALL
"""

HOURS_SAVED_LONG = f"""
    SELECT month, tool_id, display_name AS tool, unnest(['conservative', 'expected']) AS estimate,
           unnest([hours_saved_conservative, hours_saved_expected]) AS hours
    FROM ({HOURS_SAVED_MONTHLY}) JOIN ({TOOLS}) USING (tool_id)
"""

HOURS_PER_USER_WEEKLY = f"""
    SELECT week, tool_id, hours_conservative, hours_expected, coalesce(users.wau, 0) AS wau,
           hours_conservative / users.wau AS per_user_conservative,
           hours_expected / users.wau AS per_user_expected
    FROM (SELECT {WEEK} AS week, tool_id, {_HOURS} FROM ({_CURRENT_MINUTES_SAVED}) GROUP BY ALL)
    LEFT JOIN ({ADOPTION_WEEKLY}) users USING (week, tool_id)
"""

ROLE_RATE_VALUE = f"""
    SELECT month, tool_id,
           if(f.user_id = '', '(organization)', coalesce(role_family, '(unmapped)')) AS role_family,
           {_HOURS},
           sum(low / 60 * coalesce(burdened_rate, 85)) AS value_conservative_usd,
           sum(high / 60 * coalesce(burdened_rate, 85)) AS value_expected_usd
    FROM ({_CURRENT_MINUTES_SAVED}) f LEFT JOIN dim_user u ON u.user_id = f.user_id AND u.user_id <> ''
    GROUP BY ALL
"""

MULTIPLIER_VERSION_AUDIT = f"""
    WITH hours AS (
        SELECT version, month, tool_id,
               version = (SELECT max(version) FROM ({MULTIPLIER_LOAD})) AS is_current, {_HOURS}
        FROM ({_minutes_saved_sql(MULTIPLIER_LOAD)}) GROUP BY 1, 2, 3)
    SELECT v.*, v.hours_expected - c.hours_expected AS expected_vs_current
    FROM hours v LEFT JOIN hours c ON c.is_current AND c.month = v.month AND c.tool_id = v.tool_id
"""

ROI_MONTHLY = f"""
    SELECT month, tool_id, display_name, hours_saved_conservative, hours_saved_expected,
           round(low) AS value_conservative_usd, round(high) AS value_expected_usd,
           round(cost) AS monthly_cost_usd,
           if(cost > 0, {round_sql("(low - cost) / cost", 2)}, NULL) AS roi_conservative,
           if(cost > 0, {round_sql("(high - cost) / cost", 2)}, NULL) AS roi_expected,
           mau, if(mau > 0, {round_sql("cost / mau", 2)}, NULL) AS cost_per_active_user_usd,
           data_quality
    FROM (SELECT *, hours_saved_conservative * 85 AS low, hours_saved_expected * 85 AS high,
                 {_LICENCE_COST} AS cost
          FROM ({HOURS_SAVED_MONTHLY}) JOIN ({TOOLS}) USING (tool_id))
    LEFT JOIN (SELECT month, tool_id, mau FROM ({ADOPTION_MONTHLY})) USING (month, tool_id)
"""

_TOTALS = """
    coalesce(sum(hours_saved_conservative), 0) AS hours_conservative,
    coalesce(sum(hours_saved_expected), 0) AS hours_expected,
    coalesce(sum(value_conservative_usd), 0) AS value_conservative_usd,
    coalesce(sum(value_expected_usd), 0) AS value_expected_usd,
    coalesce(sum(monthly_cost_usd), 0) AS spend_usd,
    if(spend_usd > 0, (sum(value_conservative_usd) - spend_usd) / spend_usd, NULL)
        AS blended_roi_conservative,
    if(spend_usd > 0, (sum(value_expected_usd) - spend_usd) / spend_usd, NULL)
        AS blended_roi_expected
"""

EXECUTIVE_SUMMARY = f"""
    SELECT month, {_TOTALS}
    FROM (SELECT DISTINCT month FROM ({ADOPTION_MONTHLY})) LEFT JOIN ({ROI_MONTHLY}) USING (month)
    GROUP BY month
"""

QUARTERLY_SUMMARY = f"""
    WITH reach AS (
        SELECT date_trunc('quarter', month)::DATE AS quarter, count(DISTINCT user_id) AS people
        FROM ({PERSONAL_USE}) JOIN tool_registry USING (tool_id) GROUP BY ALL)
    SELECT quarter, count(DISTINCT month)::INT AS months,
           coalesce(max(people), 0) AS active_users, {_TOTALS}
    FROM (SELECT date_trunc('quarter', month)::DATE AS quarter, * FROM ({ROI_MONTHLY}))
    LEFT JOIN reach USING (quarter)
    GROUP BY quarter
"""

PAYBACK_PERIOD = f"""
    WITH timeline AS (
        SELECT *, unnest(generate_series(first_month, ({LAST_MONTH}), INTERVAL 1 MONTH))::DATE
                  AS month
        FROM (SELECT tool_id, min({MONTH}) AS first_month FROM fact_usage_daily GROUP BY ALL)
        JOIN ({TOOLS}) USING (tool_id)),
    running AS (
        SELECT tool_id, first_month, count(*) OVER so_far AS n,
               sum({_LICENCE_COST} + 680 + if(month = first_month, 170e0 * licensed_seats, 0))
                   OVER so_far AS cost,
               coalesce(sum(value_conservative_usd) OVER so_far, 0) AS low,
               coalesce(sum(value_expected_usd) OVER so_far, 0) AS high
        FROM timeline LEFT JOIN ({ROI_MONTHLY}) USING (month, tool_id)
        WINDOW so_far AS (PARTITION BY tool_id ORDER BY month))
    SELECT tool_id, first_month, max(n)::INT AS months, arg_max(cost, n) AS total_cost_usd,
           arg_max(low, n) AS value_conservative_usd, arg_max(high, n) AS value_expected_usd,
           (min(n) FILTER (low >= cost))::INT AS payback_months_conservative,
           (min(n) FILTER (high >= cost))::INT AS payback_months_expected
    FROM running GROUP BY ALL
"""

SURVEY_SUMMARY = f"""
    SELECT month, count(*) AS responses,
           {round_sql("avg(minutes)", 1)} AS avg_weekly_minutes_reported,
           {round_sql("sum(minutes) * 4.33 / 60", 1)} AS implied_monthly_hours_respondents
    FROM (SELECT {_RESPONSE_MONTH} AS month, weekly_minutes_saved_mid AS minutes FROM fact_survey)
    GROUP BY month
"""

SURVEY_TOOL_MENTIONS = f"""
    SELECT {_RESPONSE_MONTH} AS month, trim(name, ' ') AS tool_id, count(*) AS mentions
    FROM (SELECT *, unnest(split(nullif(tools_used, ''), ',')) AS name FROM fact_survey)
    GROUP BY ALL
"""

SURVEY_DEPENDENCE = f"""
    WITH memberships AS (
        SELECT *, 'all' AS scope, 'all' AS member FROM fact_survey
        UNION ALL SELECT s.*, 'department', coalesce(department, '(unmapped)')
                  FROM fact_survey s LEFT JOIN dim_user USING (user_id)
        UNION ALL SELECT *, 'tool',
                         unnest(list_distinct([trim(name, ' ') FOR name IN split(tools_used, ',')]))
                  FROM fact_survey),
    answers AS (
        SELECT {_RESPONSE_MONTH} AS month, scope, member,
               coalesce(nullif(lower({trim_sql("dependence")}), ''), '(no answer)') AS answer,
               count(*) AS responses, avg(weekly_minutes_saved_mid) AS mean
        FROM memberships WHERE scope <> 'tool' OR member <> '' GROUP BY ALL)
    SELECT * EXCLUDE (mean),
           responses / sum(responses) OVER (PARTITION BY month, scope, member) AS share,
           mean AS avg_weekly_minutes
    FROM answers
"""

# Requires an additional input table, hard_savings.
ROI_WITH_HARD_SAVINGS = f"""
    SELECT month, tool_id, coalesce(hours_saved_conservative, 0) * 85 AS value_conservative_usd,
           coalesce(hours_saved_expected, 0) * 85 AS value_expected_usd,
           coalesce(saved, 0) AS hard_savings_usd, {_LICENCE_COST} AS monthly_cost_usd,
           (value_conservative_usd + hard_savings_usd - cost) / cost AS roi_conservative,
           (value_expected_usd + hard_savings_usd - cost) / cost AS roi_expected
    FROM ({HOURS_SAVED_MONTHLY})
    FULL JOIN (SELECT {MONTH} AS month, tool_id, sum(dollars)::DOUBLE AS saved
               FROM hard_savings WHERE date IS NOT NULL GROUP BY ALL) USING (month, tool_id)
    JOIN (SELECT *, if({_LICENCE_COST} > 0, {_LICENCE_COST}, NULL) AS cost FROM ({TOOLS}))
    USING (tool_id)
"""

SURVEY_MODEL_CALIBRATION = f"""
    WITH answers AS (
        SELECT {_RESPONSE_MONTH} AS month, user_id,
               arg_max(weekly_minutes_saved_mid, survey_date) AS minutes
        FROM fact_survey WHERE weekly_minutes_saved_mid IS NOT NULL GROUP BY ALL),
    model AS (
        SELECT month, user_id, sum(high) AS high FROM ({_CURRENT_MINUTES_SAVED}) WHERE user_id <> '' GROUP BY ALL)
    SELECT month, count(*) AS respondents, sum(minutes) * 4.33 / 60 AS reported_hours,
           coalesce(sum(high), 0) / 60 AS model_hours,
           if(model_hours > 0, (reported_hours - model_hours) / model_hours, NULL) AS divergence,
           coalesce(abs(divergence) > 0.3, false) AS recalibrate
    FROM answers LEFT JOIN model USING (month, user_id) GROUP BY month
"""

SURVEY_FALLBACK_HOURS = f"""
    WITH answers AS (
        SELECT DISTINCT ON (month, user_id) {_RESPONSE_MONTH} AS month, user_id,
               copilot_days_per_week * 4.33 AS days
        FROM fact_survey WHERE user_id <> '' AND copilot_days_per_week BETWEEN 0 AND 7
        ORDER BY survey_date DESC),
    marked AS (
        SELECT *, if(EXISTS (FROM ({PERSONAL_USE}) f WHERE tool_id = 'copilot'
                             AND f.user_id = a.user_id AND f.month = a.month), 0, days) AS unseen
        FROM answers a)
    SELECT month, count(*) AS respondents, count(*) FILTER (days > 0) AS reported_users,
           sum(days) AS reported_days,
           sum(days * minutes_saved_conservative) / 60 AS hours_conservative,
           sum(days * minutes_saved_expected) / 60 AS hours_expected,
           count(*) FILTER (unseen > 0) AS unseen_users,
           sum(unseen * minutes_saved_conservative) / 60 AS unseen_hours_conservative,
           sum(unseen * minutes_saved_expected) / 60 AS unseen_hours_expected
    FROM marked LEFT JOIN ({MULTIPLIER_CURRENT}) ON tool_id = 'copilot' AND metric = 'active_days'
    GROUP BY month
"""

TOOL_OUTCOME_KPIS = f"""
    WITH renames AS ({IDENTITY_CHAIN_RESOLUTION}),
    cases AS (
        SELECT bid_id, 'pwin' AS tool_id, 'drafts' AS metric, 'win_rate' AS kpi, owner_id, opened,
               closed, won::INT AS outcome
        FROM bids
        UNION
        SELECT agreement_id, 'icertis', 'agreements_ai_reviewed', 'cycle_days', owner_id, opened,
               closed, closed - opened
        FROM agreements),
    owned AS (
        SELECT *, coalesce(current_user_id, email) AS person
        FROM (SELECT *, {normalize_identity("owner_id")} AS email FROM cases)
        LEFT JOIN renames ON address = email
        WHERE opened <= closed AND outcome IS NOT NULL),
    used AS (
        SELECT *, coalesce(current_user_id, user_id) AS person
        FROM ({PERSONAL_USE}) LEFT JOIN renames ON address = user_id)
    SELECT date_trunc('month', closed)::DATE AS month, tool_id, kpi,
           CASE WHEN person = '' THEN 'no owner'
                WHEN EXISTS (FROM used u WHERE u.person = o.person AND u.tool_id = o.tool_id
                             AND u.metric = o.metric AND u.date BETWEEN opened AND closed)
                    THEN 'assisted'
                ELSE 'unassisted' END AS cohort,
           count(*) AS cases, avg(outcome) AS value
    FROM owned o GROUP BY ALL
    UNION ALL
    SELECT {MONTH}, 'copilot', 'acceptance_rate', if(user_id = '', 'organization', 'users'),
           sum(shown)::BIGINT, sum(least(greatest(accepted, 0), shown)) / sum(shown)
    FROM (SELECT date, user_id, sum(shown) AS shown
          FROM suggestions_shown WHERE shown > 0 GROUP BY ALL)
    JOIN (SELECT date, user_id, max(value) AS accepted FROM fact_usage_daily
          WHERE tool_id = 'copilot' AND metric = 'accepted_suggestions' GROUP BY ALL)
    USING (date, user_id) GROUP BY ALL
"""
