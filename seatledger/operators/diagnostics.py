"""Data quality warnings for CSV loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.answers import (
    band_midpoint,
    time_band,
    lookup_tool_id,
    split_tool_names,
)
from seatledger.functions.cells import trim_whitespace
from seatledger.operators.exports import aggregate_daily_app_trends
from seatledger.operators.responses import is_valid_response
from seatledger.sources.routes import ROSTER


def summarize_record_warnings(records: DataFrame) -> DataFrame:
    """Count warnings by file, kind and offending value.

    The kinds are ``bad_date`` (the record is dropped), ``unknown_band`` (the response's minutes
    are null), ``unknown_tool`` (the name is ignored) and ``no_overall_row`` (that date's active
    user count is only a lower bound).
    """
    has_valid_date = (
        F.when(F.col("has_date"), F.col("date")).otherwise(F.col("start")).isNotNull()
    )
    band = time_band(F.col("band"))
    unknown_tools = F.filter(
        split_tool_names(F.col("tools")), lambda name: lookup_tool_id(name).isNull()
    )
    warnings = F.concat(
        _build_warnings(
            "bad_date",
            (F.col("route") != ROSTER) & ~has_valid_date,
            F.array(trim_whitespace("date_text")),
        ),
        _build_warnings(
            "unknown_band",
            is_valid_response() & band_midpoint(band).isNull(),
            F.array(band),
        ),
        _build_warnings(
            "unknown_tool",
            is_valid_response() & F.col("tools").isNotNull(),
            unknown_tools,
        ),
    )
    record_warnings = (
        records.select("file_name", F.inline(warnings))
        .groupBy("file_name", "kind", "value")
        .agg(F.count("*").alias("occurrences"))
    )
    daily_warnings = (
        aggregate_daily_app_trends(records)
        .filter("lacks_overall")
        .select(
            "file_name",
            F.lit("no_overall_row").alias("kind"),
            F.col("date").cast("string").alias("value"),
            F.lit(1).cast("bigint").alias("occurrences"),
        )
    )
    return record_warnings.unionByName(daily_warnings)


def _build_warnings(kind: str, condition: Column, values: Column) -> Column:
    def to_warning(value: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), F.coalesce(value, F.lit("")).alias("value")
        )

    return F.when(condition, F.transform(values, to_warning)).otherwise(F.array())
