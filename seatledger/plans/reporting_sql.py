"""DuckDB SQL equivalents of the ``reporting`` queries."""

from seatledger.plans.adoption_sql import (
    ADOPTION_MONTHLY,
    DEPARTMENT_MONTHLY,
    ENGAGEMENT_MONTHLY,
)
from seatledger.plans.common_sql import LAST_MONTH, TOOLS
from seatledger.plans.configuration_sql import MULTIPLIER_CURRENT
from seatledger.plans.data_quality_sql import SOURCE_FRESHNESS
from seatledger.plans.retention_sql import RETENTION_MONTHLY
from seatledger.plans.value_sql import HOURS_SAVED_MONTHLY, ROI_MONTHLY, SURVEY_SUMMARY

LATEST_MONTH = LAST_MONTH

AVAILABLE_MONTHS = f"SELECT DISTINCT month FROM ({ADOPTION_MONTHLY})"

ADOPTION_REPORT = f"""
    SELECT * RENAME (display_name AS tool, licensed_seats AS seats) FROM ({ADOPTION_MONTHLY})
"""

ROI_REPORT = f"""
    SELECT * EXCLUDE (mau, data_quality)
    FROM ({ROI_MONTHLY}) roi (month, tool_id, tool, hrs_cons, hrs_exp, value_cons, value_exp, cost,
                              roi_cons, roi_exp, mau, cost_per_mau)
"""

MONTHLY_KPI_REPORT = f"""
    WITH adoption AS (
        SELECT *, row_number() OVER (ORDER BY mau DESC NULLS LAST, tool_id)::INT AS adoption_rank
        FROM ({ADOPTION_REPORT}) WHERE month = ({LAST_MONTH})),
    roi AS (
        SELECT *, row_number() OVER (ORDER BY hrs_exp DESC, tool_id)::INT AS roi_rank
        FROM ({ROI_REPORT}) WHERE month = ({LAST_MONTH}))
    SELECT month, tool_id, display_name AS tool, mau, licensed_seats AS seats, activation_rate,
           seats_inactive, tools.data_quality, hrs_cons, hrs_exp, value_cons, value_exp, cost,
           roi_cons, roi_exp, cost_per_mau, adoption_rank, roi_rank
    FROM adoption FULL JOIN roi USING (month, tool_id) JOIN ({TOOLS}) tools USING (tool_id)
"""

KPI_SLICES = DEPARTMENT_MONTHLY

_EXPORTED = {
    "kpi_adoption_monthly": ADOPTION_MONTHLY,
    "kpi_engagement_monthly": ENGAGEMENT_MONTHLY,
    "kpi_retention_monthly": RETENTION_MONTHLY,
    "kpi_hours_saved_monthly": HOURS_SAVED_MONTHLY,
    "kpi_roi_monthly": ROI_MONTHLY,
    "kpi_survey_summary": SURVEY_SUMMARY,
    "v_department_monthly": DEPARTMENT_MONTHLY,
    "v_source_freshness": SOURCE_FRESHNESS,
    "v_multiplier_current": MULTIPLIER_CURRENT,
}

CURATED_EXPORT = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name,
           array_to_string(json_keys(to_json(counts))[2:], ',') AS header, row_count
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({query})) counts
    """ for name, query in _EXPORTED.items())
