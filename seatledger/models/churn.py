"""Predict which users will stop using a tool next month."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.functions.calendar import to_month_index
from seatledger.functions.numeric import zero_if_null
from seatledger.operators.activity import (
    get_latest_month,
    filter_user_activity,
    metric_value,
)
from seatledger.sources.scratch import Scratch

_MONTHLY_FEATURES = ("days", "volume", "quiet_days")
_HISTORY_FEATURES = (
    "usual_days",
    "usual_volume",
    "previous_days",
    "recent_months",
    "is_new",
)
_REGULARIZATION = 1e-3

# Partial sums are merged in task completion order, so their last digits are nondeterministic. Round
# fitted values to this many decimals to keep risk scores reproducible.
_COEFFICIENT_DECIMALS = 4


def backtest_churn(facts: DataFrame, scratch: Scratch) -> DataFrame:
    """Return predicted risk and actual churn for users active in the month before the latest.

    The latest month is held out: it supplies the ``churned`` label and does not affect ``risk``.
    """
    holdout_month = get_latest_month(facts).first()["month"] or date.max
    scoring_month = (holdout_month - timedelta(days=1)).replace(day=1)
    return predict_churn_risk(
        scratch.store(build_user_month_features(facts)), scoring_month, scratch
    )


def build_user_month_features(facts: DataFrame) -> DataFrame:
    """Build features as of month end and the ``churned`` label per active month, tool and user."""
    group_keys = ("month", "tool_id", "user_id")
    monthly_features = (
        filter_user_activity(facts)
        .groupBy(*group_keys, "date")
        .agg(
            F.max("value").alias("peak"),
            F.max(metric_value("active_days")).alias("reported_days"),
        )
        .groupBy(*group_keys)
        .agg(
            F.log1p(F.greatest(F.count("*"), F.max("reported_days"))).alias("days"),
            F.log1p(F.sum("peak")).alias("volume"),
            F.datediff(F.last_day("month"), F.max("date")).alias("quiet_days"),
        )
    )
    history_window = Window.partitionBy("tool_id", "user_id").orderBy(
        to_month_index("month")
    )

    def count_active_months(start_offset: int, end_offset: int = -1) -> Column:
        return F.count("*").over(history_window.rangeBetween(start_offset, end_offset))

    return monthly_features.select(
        "*",
        F.avg("days").over(history_window).alias("usual_days"),
        F.avg("volume").over(history_window).alias("usual_volume"),
        zero_if_null(F.max("days").over(history_window.rangeBetween(-1, -1))).alias(
            "previous_days"
        ),
        count_active_months(-6).alias("recent_months"),
        (count_active_months(Window.unboundedPreceding) == 0).alias("is_new"),
        (count_active_months(1, 1) == 0).alias("churned"),
    )


def predict_churn_risk(features: DataFrame, month: date, scratch: Scratch) -> DataFrame:
    """Predict the probability that each user active in ``month`` churns the following month.

    Trains a logistic regression on earlier months, whose labels are known by then. Pass the latest
    month to get a forecast.
    """
    # Tools report at different grains, so center monthly features on the mean per month and tool.
    peer_stats = features.groupBy("month", "tool_id").agg(
        *(
            F.round(F.avg(name), _COEFFICIENT_DECIMALS).alias(f"peer_{name}")
            for name in _MONTHLY_FEATURES
        ),
        F.bool_and("churned").alias("all_left"),
    )
    enriched_df = features.join(scratch.store(peer_stats), ["month", "tool_id"])

    # 100% churn for a tool in one month indicates missing data, so exclude it from training.
    train_df = enriched_df.filter((F.col("month") < month) & ~F.col("all_left"))
    risk = _fit_risk_model(train_df).alias("risk")
    scoring_df = enriched_df.filter(F.col("month") == month)
    return scoring_df.select("month", "tool_id", "user_id", risk, "churned")


def _fit_risk_model(train_df: DataFrame) -> Column:
    tool_ids, num_examples, num_churned = train_df.agg(
        F.sort_array(F.collect_set("tool_id")), F.count("*"), F.count_if("churned")
    ).first()
    if not 0 < num_churned < num_examples:
        return F.lit((num_churned + 1) / (num_examples + 2))

    features = [
        *(F.col(name) - F.col(f"peer_{name}") for name in _MONTHLY_FEATURES),
        *(F.col(name).cast("double") for name in _HISTORY_FEATURES),
        *((F.col("tool_id") == tool_id).cast("double") for tool_id in tool_ids),
    ]
    labelled_df = train_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("churned").cast("int").alias("label"),
    )
    model = LogisticRegression(regParam=_REGULARIZATION).fit(labelled_df)
    weights = model.coefficients.toArray().round(_COEFFICIENT_DECIMALS).tolist()
    terms = (
        feature * weight for feature, weight in zip(features, weights, strict=True)
    )
    return 1 / (
        1 + F.exp(-sum(terms, F.lit(round(model.intercept, _COEFFICIENT_DECIMALS))))
    )
