"""DuckDB SQL equivalents of the ``data_quality`` queries."""

from seatledger.plans.common_sql import MONTH, TOOLS
from seatledger.plans.value_sql import ROI_MONTHLY, SURVEY_TOOL_MENTIONS

SOURCE_FRESHNESS = """
    SELECT source, max(max_date) AS latest_data_date, max(ingested_at) AS last_ingested_at,
           sum(rows_loaded)::BIGINT AS total_rows_loaded
    FROM ingest_log GROUP BY ALL
"""

SOURCE_OVERLAP_AUDIT = f"""
    SELECT {MONTH} AS month, tool_id, metric, count(*) AS facts,
           count(*) FILTER (len(reports) > 1) AS shared_facts,
           count(*) FILTER (list_unique(reports) > 1) AS conflicting_facts,
           max(reports[-1] - reports[1]) AS largest_gap,
           sum(list_sum(reports[:-2])) AS value_removed
    FROM (SELECT date, tool_id, user_id, metric, list_sort(list(value)) AS reports
          FROM fact_usage_daily GROUP BY ALL)
    GROUP BY ALL HAVING shared_facts > 0
"""

TOOL_MEASUREMENT_CATALOG = f"""
    SELECT tool_id, display_name, vendor, data_quality, licensed_seats FROM ({TOOLS})
"""

COVERAGE_GAPS = f"""
    WITH facts AS (SELECT *, {MONTH} AS month FROM fact_usage_daily),
    calendar AS (
        SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM facts),
    grid AS (
        SELECT *, licensed_seats * monthly_cost_per_seat + monthly_flat_cost AS licences
        FROM ({TOOLS}), calendar),
    delivered AS (SELECT DISTINCT month, tool_id, source FROM facts),
    missing AS (
        SELECT g.month, g.tool_id, source
        FROM grid g JOIN delivered d ON d.tool_id = g.tool_id AND d.month < g.month
        EXCEPT FROM delivered)
    SELECT month, tool_id, grid.data_quality,
           CASE WHEN last_user <> '' THEN 'user' WHEN days > 0 THEN 'organization'
                WHEN mentions > 0 THEN 'survey' ELSE 'none' END AS coverage,
           coalesce(days, 0) AS days_with_data, coalesce(sources, '') AS missing_sources,
           if(roi.month IS NULL, licences, 0) AS unreported_cost_usd
    FROM grid
    LEFT JOIN (SELECT month, tool_id, count(DISTINCT date) AS days, max(user_id) AS last_user
               FROM facts GROUP BY ALL) USING (month, tool_id)
    LEFT JOIN (SELECT month, tool_id, string_agg(source, ',' ORDER BY source) AS sources
               FROM missing GROUP BY ALL) USING (month, tool_id)
    LEFT JOIN ({SURVEY_TOOL_MENTIONS}) USING (month, tool_id)
    LEFT JOIN ({ROI_MONTHLY}) roi USING (month, tool_id)
"""
