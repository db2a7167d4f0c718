"""Unpivot wide records into the long ``(metric, value)`` format used to store all usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.breakdowns import parse_breakdown_measures
from seatledger.functions.numeric import positive_or_null
from seatledger.sources.routes import BREAKDOWNS, COUNTERS


def build_measures(**values: Column) -> Column:
    """Build an array of ``(metric, value)`` structs, one per keyword argument."""
    return F.array(
        *(
            F.struct(F.lit(metric).alias("metric"), value.cast("double").alias("value"))
            for metric, value in values.items()
        )
    )


def counter_measures() -> Column:
    """Build measures from a chat workspace record's counters; non-positive values become null."""
    return build_measures(
        **{counter: positive_or_null(F.col(counter)) for counter in COUNTERS}
    )


def model_and_feature_measures() -> Column:
    """Build measures from the positive entries in a chat workspace record's breakdown columns."""
    breakdowns = F.create_map(
        *(
            part
            for name, prefix in BREAKDOWNS.items()
            for part in (F.lit(prefix), F.col(name))
        )
    )
    parsed = F.transform_values(
        breakdowns, lambda prefix, cell: parse_breakdown_measures(cell, prefix)
    )
    has_breakdown = F.coalesce(*BREAKDOWNS).isNotNull()
    return F.when(has_breakdown, F.flatten(F.map_values(parsed))).otherwise(F.array())


def unpivot_measures(
    records: DataFrame, measures: Column, *id_cols: Column | str
) -> DataFrame:
    """Unpivot to one row per record and non-null measure, retaining ``id_cols``."""
    # Projecting the array as its own column lets it use codegen. inline_outer prevents Spark from
    # inferring a filter on the array's size, which would evaluate it a second time.
    exploded = records.withColumn("_measured", measures).select(
        *id_cols, F.inline_outer("_measured")
    )
    return exploded.filter(F.col("value").isNotNull())
