"""DuckDB SQL equivalents of the ``configuration`` queries."""

from seatledger.plans.common_sql import TOOLS

WAREHOUSE_INIT = f"""
    SELECT *, coalesce(data_quality IN ('api', 'export', 'vendor', 'survey'), false) AS valid
    FROM ({TOOLS})
"""

MULTIPLIER_LOAD = """
    SELECT DISTINCT ON (tool_id, metric, version)
           tool_id, metric, coalesce(unit, '') AS unit, conservative AS minutes_saved_conservative,
           expected AS minutes_saved_expected, coalesce(basis, '') AS basis, version
    FROM (SELECT *, unnest(metrics) AS metric FROM multiplier_entries)
    WHERE version <> '' AND tool_id IS NOT NULL AND metric IS NOT NULL
      AND conservative IS NOT NULL AND expected IS NOT NULL
    ORDER BY entry_id DESC
"""

MULTIPLIER_CURRENT = (
    f"SELECT * FROM ({MULTIPLIER_LOAD}) QUALIFY version = max(version) OVER ()"
)
