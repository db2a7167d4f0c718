"""Multi-grain fact aggregates built with grouping sets.

A rollup has a ``grain`` column, and columns outside a row's grain are null. A materialized rollup
can serve any number of queries without rescanning the facts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.calendar import to_month_index, from_month_index
from seatledger.operators.activity import (
    filter_user_activity,
    reconcile_facts,
    with_month,
)
from seatledger.operators.people import is_user_level
from seatledger.schemas import ORG_LEVEL

# Metrics summed per user. For all other metrics, only the existence of a fact is recorded.
USER_METRICS = ("messages", "credits_used")

# Days from the Unix epoch to the first Monday of 1970.
_FIRST_MONDAY_EPOCH_DAY = 4


def build_usage_rollup(facts: DataFrame) -> DataFrame:
    """Deduplicate facts and sum ``value`` per tool and metric at four grains.

    ``user`` is by month and user, with a null metric for all but ``USER_METRICS``. ``month`` is by
    month, ``total`` is over all time, and ``snapshot`` has the seat counts by ``snapshot_date``.
    """
    metric = F.col("metric")
    derived_keys = {
        "user_metric": F.when(metric.isin(*USER_METRICS), metric),
        "snapshot_date": F.when(
            ~is_user_level() & metric.startswith("seats_"), F.col("date")
        ),
    }
    grains = {
        "user": ("tool_id", "month", "user_id", "user_metric"),
        "month": ("tool_id", "month", "metric"),
        "total": ("tool_id", "metric"),
        "snapshot": ("tool_id", "snapshot_date", "metric"),
    }
    totals = _aggregate_by_grains(
        reconcile_facts(facts).withColumns(derived_keys),
        grains,
        F.sum("value").alias("value"),
    )
    metric_name = F.coalesce(metric, "user_metric")
    return totals.filter("grain != 'snapshot' OR snapshot_date IS NOT NULL").select(
        "grain",
        "tool_id",
        "month",
        "snapshot_date",
        "user_id",
        metric_name.alias("metric"),
        F.when(metric_name.isNotNull(), F.col("value")).alias("value"),
    )


def rollup_to_facts(usage_rollup: DataFrame, grain: str) -> DataFrame:
    """Reshape one grain of ``build_usage_rollup`` as facts so that fact operators can read it."""
    fact_columns = {
        "date": F.coalesce("snapshot_date", "month"),
        "user_id": F.coalesce("user_id", F.lit(ORG_LEVEL)),
    }
    return filter_by_grain(usage_rollup, grain).withColumns(fact_columns)


def build_presence_rollup(facts: DataFrame) -> DataFrame:
    """Roll up each tool's active users by ``month`` and ``week``, and its facts by ``delivery``.

    A delivery is a (date, source, metric) group. It is ``personal`` if it has a user-level fact.
    """
    grouped = with_month(facts).groupBy("tool_id", "month", "date", "source", "metric")
    deliveries = grouped.agg(F.bool_or(is_user_level()).alias("personal"))
    return _get_active_periods(facts).unionByName(
        deliveries.withColumn("grain", F.lit("delivery")), allowMissingColumns=True
    )


def filter_by_grain(rollup: DataFrame, grain: str) -> DataFrame:
    return rollup.filter(F.col("grain") == grain)


def _get_active_periods(facts: DataFrame) -> DataFrame:
    """Return each seat's active months and weeks. Periods are shuffled as 64-bit bitmaps."""
    seat_keys = ("tool_id", "user_id")
    period_indexes = {
        "month": to_month_index("month"),
        "week": F.floor((F.unix_date("date") - _FIRST_MONDAY_EPOCH_DAY) / 7).cast(
            "int"
        ),
    }
    bitmaps = (
        filter_user_activity(facts)
        .withColumns(period_indexes)
        .groupBy(
            *seat_keys,
            *(F.shiftright(name, 6).alias(f"{name}_block") for name in period_indexes),
        )
        .agg(
            *(
                F.expr(f"bit_or(shiftleft(1L, {name} & 63)) AS {name}_bits")
                for name in period_indexes
            )
        )
    )
    grains = {name: (*seat_keys, f"{name}_block") for name in period_indexes}
    bitmap_aggs = (
        F.bit_or(f"{name}_bits").alias(f"{name}_bits") for name in period_indexes
    )
    is_monthly = F.col("grain") == "month"
    bits = F.when(is_monthly, F.col("month_bits")).otherwise(F.col("week_bits"))
    period_index = F.coalesce("month_block", "week_block") * 64 + F.col("bit")
    return (
        _aggregate_by_grains(bitmaps, grains, *bitmap_aggs)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        # Facts with a null date have a null bitmap and produce a single null period.
        .filter(F.bit_get(F.coalesce(bits, F.lit(1)), "bit") == 1)
        .select(
            "grain",
            *seat_keys,
            F.when(is_monthly, from_month_index(period_index)).alias("month"),
            F.when(
                ~is_monthly,
                F.date_from_unix_date(period_index * 7 + _FIRST_MONDAY_EPOCH_DAY),
            ).alias("week"),
        )
    )


def _aggregate_by_grains(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *aggs: Column
) -> DataFrame:
    keys = list(dict.fromkeys(chain(*grains.values())))

    def grouping_id(grain: Sequence[str]) -> int:
        return int("".join("0" if key in grain else "1" for key in keys), 2)

    labels = (
        F.when(F.grouping_id() == grouping_id(grain), name)
        for name, grain in grains.items()
    )
    grouped = df.groupingSets(list(grains.values()), *keys)
    return grouped.agg(F.coalesce(*labels).alias("grain"), *aggs)
