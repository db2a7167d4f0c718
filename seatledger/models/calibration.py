"""Estimate each tool's minutes saved per active day from survey responses."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.calendar import month_of
from seatledger.models.profiles import build_usage_vectors, collect_tool_ids
from seatledger.operators.activity import get_active_dates
from seatledger.operators.responses import WEEKS_PER_MONTH
from seatledger.sources.scratch import Scratch
from seatledger.sources.tables import local_table

_RESULT_SCHEMA = (
    "tool_id string, observations bigint, minutes_per_day double, rmse double"
)
_MAX_ITERATIONS = 100_000


def fit_minutes_per_day(responses: DataFrame, facts: DataFrame) -> DataFrame:
    """Regress reported monthly minutes saved on active days per tool (non-negative least squares).

    Every response with a time band is an observation, even if the user was inactive that month.
    Spark aggregates them into the normal equations, one per tool, and only those are collected.
    """
    spark = facts.sparkSession
    join_keys = ["month", "user_id"]
    observations = responses.select(
        month_of("survey_date").alias("month"),
        "user_id",
        (F.col("weekly_minutes_saved_mid") * WEEKS_PER_MONTH).alias("minutes"),
    ).dropna(subset="minutes")

    with Scratch(spark) as scratch:
        tool_days = scratch.store(
            get_active_dates(facts)
            .groupBy(*join_keys, "tool_id")
            .agg(F.count("*").alias("days"))
            .join(observations, join_keys, "left_semi")
        )
        tool_ids = collect_tool_ids(tool_days)
        if not tool_ids:
            return local_table(spark, [], _RESULT_SCHEMA)
        days = F.col("own_days")
        minutes = F.col("minutes")
        gram_row = (F.sum(days * F.col("days")[i]) for i in range(len(tool_ids)))
        equations = (
            observations.join(
                build_usage_vectors(tool_days, join_keys, tool_ids), join_keys
            )
            .select("days", minutes, F.posexplode("days").alias("place", "own_days"))
            .filter(days > 0)
            .groupBy("place")
            .agg(F.array(*gram_row), F.sum(days * minutes), F.count("*"))
        )
        _, gram, moments, counts = map(
            np.array, zip(*sorted(equations.collect()), strict=True)
        )

    weights = non_negative_least_squares(gram, moments)
    sum_of_squares, num_observations = observations.agg(
        F.sum(minutes * minutes), F.count("*")
    ).first()
    squared_error = sum_of_squares - 2 * weights @ moments + weights @ gram @ weights
    rmse = math.sqrt(max(squared_error, 0.0) / num_observations)
    rows = zip(
        tool_ids, counts.tolist(), weights.tolist(), [rmse] * len(tool_ids), strict=True
    )
    return local_table(spark, rows, _RESULT_SCHEMA)


def non_negative_least_squares(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Minimize ``|Xw - y|`` over ``w >= 0`` by coordinate descent, given ``X'X`` and ``X'y``."""
    weights = np.zeros(len(moments))
    for _ in range(_MAX_ITERATIONS):
        previous_weights = weights.copy()
        for i, row in enumerate(gram):
            step = (moments[i] - row @ weights) / row[i]
            weights[i] = max(0.0, weights[i] + step)
        if np.allclose(weights, previous_weights, rtol=1e-12, atol=1e-12):
            return weights
    raise ArithmeticError(f"the fit has not converged after {_MAX_ITERATIONS} sweeps")
