"""Validate models and estimates against exact results, synthetic data and holdout months."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seatledger.jobs.summaries import USER_SKETCHES, store_user_sketches
from seatledger.models import calibration, churn, segments, themes
from seatledger.operators import sketches
from seatledger.plans import adoption, models
from seatledger.plans.common_sql import PERSONAL_USE, RECONCILED
from seatledger.schemas import FACTS, RESPONSES
from seatledger.sources.tables import read_table
from tests.builders import ANA, BO, CY, fact, facts, on, rows, table
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


def test_approx_active_users_are_close_to_exact_counts(spark, folder):
    exact = run_sql(
        f"""SELECT grain, date_trunc(grain, date)::DATE AS period_start, tool AS tool_id,
                   count(DISTINCT user_id) AS exact
            FROM (SELECT *, unnest([tool_id, '(all)']) AS tool
                  FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain
                        FROM ({PERSONAL_USE})))
            GROUP BY ALL""",
        folder,
    ).to_pandas()
    merged = (
        adoption.approx_active_users(spark, folder).toPandas().merge(exact, how="outer")
    )
    assert (
        (merged.active_users - merged.exact).abs() <= np.maximum(2, 0.05 * merged.exact)
    ).all()


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    user = F.format_string("user%d@example.com", "id").alias("user_id")
    constants = {
        "date": F.lit(on("05-04")),
        "tool_id": F.lit("rovo"),
        "value": F.lit(1.0),
    }
    daily = sketches.daily_user_sketches(
        spark.range(300_000).select(user).withColumns(constants)
    )
    assert len(daily.first().sketch) < 17_000
    assert b"example" not in daily.first().sketch
    estimates = rows(sketches.estimate_active_users(daily), "active_users")
    assert estimates == [(pytest.approx(300_000, rel=0.03),)] * 6


def test_restating_a_month_removes_its_stale_sketches(spark, warehouse):
    store_user_sketches(warehouse, facts(spark, fact("04-01", ANA), fact("05-01", BO)))
    restated_df = facts(spark, fact("04-01", ANA), fact("05-01", BO, value=0))
    store_user_sketches(warehouse, restated_df, [on("05-01")])
    assert rows(warehouse.read(USER_SKETCHES), "date") == [(on("04-01"),)]


def test_approx_percentiles_are_within_rank_error_tolerance(spark, folder):
    exact = run_sql(
        f"""SELECT month, tool_id, list(total ORDER BY total) AS totals
            FROM (SELECT month, tool_id, user_id, sum(value) AS total FROM ({RECONCILED})
                  WHERE metric = 'messages' AND user_id <> '' GROUP BY ALL)
            WHERE total > 0 GROUP BY ALL""",
        folder,
    ).to_pandas()
    merged = (
        adoption.approx_message_percentiles(spark, folder)
        .toPandas()
        .merge(exact, how="outer")
    )
    for row in merged.itertuples():
        assert row.users == len(row.totals)
        for name, quantile in sketches.PERCENTILES.items():
            ranks = np.flatnonzero(row.totals == getattr(row, name)) + 1
            assert np.abs(ranks - quantile * row.users).min() <= 0.005 * row.users + 1


def test_nnls_matches_brute_force_subset_search():
    rng = np.random.default_rng(6)
    for _ in range(20):
        days = rng.poisson(3, (30, 5)).astype(float)
        days[:, 4] = days[:, 3] + rng.integers(0, 2, 30) * rng.integers(0, 2)
        minutes = days @ rng.normal(5, 20, 5) + rng.normal(0, 5, 30)
        squared_errors = [minutes @ minutes]
        for size in range(1, 6):
            for subset in itertools.combinations(range(5), size):
                weights = np.linalg.lstsq(days[:, subset], minutes)[0]
                if (weights >= 0).all():
                    squared_errors.append(
                        ((days[:, subset] @ weights - minutes) ** 2).sum()
                    )
        solution = calibration.non_negative_least_squares(
            days.T @ days, days.T @ minutes
        )
        assert (solution >= 0).all()
        assert ((days @ solution - minutes) ** 2).sum() == pytest.approx(
            min(squared_errors)
        )


def test_calibration_recovers_known_minutes_per_day(spark):
    rng, usage, answers = random.Random(7), [], []
    for i in range(30):
        user, days_by_tool = f"user{i}", {
            tool_id: rng.randrange(1, 9) for tool_id in "ab"
        }
        usage += [
            fact(f"05-0{day + 1}", user, metric, tool=tool_id)
            for tool_id, count in days_by_tool.items()
            for day in range(count)
            for metric in ("active", "messages")
        ]
        answers.append((user, (20 * days_by_tool["a"] + 5 * days_by_tool["b"]) / 4.33))
    usage += [
        fact("04-01", "user0", tool="earlier"),
        fact("05-01", "", tool="organization"),
    ]
    answers += [("", 0.0), ("used nothing", 32 / 4.33), ("gave no band", None)]
    responses = (
        {
            "survey_date": on("05-20"),
            "user_id": user,
            "weekly_minutes_saved_mid": minutes,
        }
        for user, minutes in answers
    )
    responses_df = table(spark, RESPONSES, responses)
    fitted = calibration.fit_minutes_per_day(responses_df, facts(spark, *usage))
    rmse = pytest.approx((32**2 / 32) ** 0.5)
    assert rows(fitted) == [
        ("a", 30, pytest.approx(20), rmse),
        ("b", 30, pytest.approx(5), rmse),
    ]


@pytest.fixture(scope="module")
def backtest(spark, folder) -> pd.DataFrame:
    return (
        models.churn_risk_model(spark, folder).orderBy("tool_id", "user_id").toPandas()
    )


def test_churn_model_meets_auc_and_calibration_thresholds_on_holdout(backtest):
    churned = backtest.risk[backtest.churned]
    retained = backtest.risk[~backtest.churned]
    auc = (np.sign(np.subtract.outer(churned.values, retained.values)).mean() + 1) / 2
    assert auc >= 0.7
    assert backtest.risk.mean() == pytest.approx(backtest.churned.mean(), abs=0.06)
    assert backtest.risk.between(0, 1).all()


def test_holdout_month_does_not_leak_into_risk_scores(spark, folder, scratch, backtest):
    history_df = read_table(spark, folder, FACTS).where(F.col("date") < on("05-01"))
    modified_df = history_df.unionByName(
        facts(spark, fact("05-01", ANA, tool="newcomer"))
    )
    rescored = (
        churn.backtest_churn(modified_df, scratch)
        .orderBy("tool_id", "user_id")
        .toPandas()
    )
    assert rescored.churned.all()
    assert rescored.risk.tolist() == backtest.risk.tolist()


def test_churn_risk_defaults_to_50_percent_without_history(spark, scratch):
    usage_df = facts(spark, fact("04-01", ANA), fact("04-01", BO), fact("05-01", BO))
    scored_df = churn.backtest_churn(usage_df, scratch)
    assert rows(scored_df, "user_id", "risk", "churned") == [
        (ANA, 0.5, True),
        (BO, 0.5, False),
    ]


def test_segments_meet_explained_variance_threshold(spark, folder):
    days = run_sql(
        f"SELECT user_id, tool_id, count(DISTINCT date) AS days FROM ({PERSONAL_USE}) GROUP BY ALL",
        folder,
    ).to_pandas()
    days = days.pivot(index="user_id", columns="tool_id", values="days").fillna(0)
    result = (
        models.usage_segments(spark, folder)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    features = np.log1p(days)
    residuals = features - features.groupby(result.segment).transform("mean")

    assert result.index.tolist() == days.index.tolist()
    assert set(result.segment) == set(range(5))
    assert (result.tools == (days > 0).sum(axis=1)).all()
    assert (result.tool_days == days.sum(axis=1)).all()
    assert np.allclose(result.distance, np.linalg.norm(residuals, axis=1))
    assert (result.distance**2).sum() <= 0.6 * (
        (features - features.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_distinct_profiles_get_separate_segments_up_to_segment_limit(
    spark, scratch, profiles
):
    usage = [
        fact(f"05-0{day + 1}", f"user{days}-{user_index}")
        for days in range(1, profiles + 1)
        for user_index in range(200 if days == 1 else 2)
        for day in range(days)
    ]
    result = segments.segment_users(facts(spark, *usage), scratch).toPandas()
    assert len(result[["tool_days", "segment"]].drop_duplicates()) == profiles
    assert result.segment.nunique() == profiles
    assert np.allclose(result.distance, 0)


def test_recovers_known_themes_and_keeps_all_non_blank_answers(spark, scratch):
    # Generate synthetic answers from three disjoint vocabularies.
    vocabularies = {
        15: (["debugging", "testing", "refactoring"], ["code", "scripts", "modules"]),
        45: (
            ["redlining", "comparing", "summarizing"],
            ["contracts", "clauses", "terms"],
        ),
        120: (["drafting", "polishing", "scoring"], ["bids", "tenders", "proposals"]),
    }
    answers = [
        (f"{verb.title()} the {noun}!", minutes)
        for minutes, words in vocabularies.items()
        for verb, noun in itertools.product(*words)
    ]
    answers += [("the " * 5000 + "debugging code", 15), ("?", 600), (" ", 0), (None, 0)]
    responses = (
        {"user_id": str(i), "top_task": task, "weekly_minutes_saved_mid": minutes}
        for i, (task, minutes) in enumerate(answers)
    )
    themed_df = themes.assign_themes(
        table(spark, RESPONSES, responses), scratch, themes=3
    )
    columns = ("avg_weekly_minutes_reported", "responses", "label")
    summary = rows(themes.summarize_themes(themed_df), *columns)
    assert [row[:2] for row in summary] == [(15, 10), (45, 9), (120, 9), (600, 1)]
    assert summary[0][2].startswith("code, debugging")
    assert summary[3][2] == themes.NO_THEME_LABEL


def test_recovers_known_themes_from_large_uniform_vocabularies(spark, scratch):
    # Each synthetic answer samples five words from one of three 1,728-word vocabularies.
    rng = random.Random(0)
    suffixes = list(itertools.product("bcdfghjklmpq", repeat=3))
    responses = [
        {
            "user_id": prefix,
            "top_task": " ".join(
                prefix + "".join(suffix) for suffix in rng.sample(suffixes, 5)
            ),
        }
        for prefix in "xyz" * 3000
    ]
    themed_df = themes.assign_themes(
        table(spark, RESPONSES, responses), scratch, themes=3
    )
    theme_counts = rows(themed_df.groupBy("theme", "user_id").count(), "theme", "count")
    assert theme_counts == [(0, 3000), (1, 3000), (2, 3000)]


@pytest.mark.parametrize("planted", [3, 7])
def test_infers_theme_count_from_answers(spark, scratch, planted):
    # Each synthetic answer has three of its theme's twelve words, plus one shared by all answers.
    rng = random.Random(planted)
    suffixes = "bcdfghjklmpq"
    responses = [
        {
            "user_id": prefix,
            "top_task": f" {prefix}q".join(["daily", *rng.sample(suffixes, 3)]),
        }
        for prefix in "stuvwxz"[:planted] * 100
    ]
    themed_df = themes.assign_themes(table(spark, RESPONSES, responses), scratch)
    summary_df = themes.summarize_themes(themed_df)
    score = pytest.approx(0.75 * (1 / planted - 1 / planted**2), abs=1e-4)
    assert (
        rows(summary_df, "responses", "respondents", "modularity")
        == [(100, 1, score)] * planted
    )


def test_models_handle_empty_and_degenerate_inputs(spark, scratch):
    inactive_df = facts(spark, fact("05-01", CY, value=0))
    response_df = table(spark, RESPONSES, [{"user_id": ANA, "top_task": "drafting"}])
    for usage_df in (inactive_df, inactive_df.limit(0)):
        assert calibration.fit_minutes_per_day(response_df, usage_df).isEmpty()
        assert churn.backtest_churn(usage_df, scratch).isEmpty()
        assert segments.segment_users(usage_df, scratch).isEmpty()
    for input_df in (response_df, response_df.union(response_df), response_df.limit(0)):
        summary_df = themes.summarize_themes(themes.assign_themes(input_df, scratch))
        assert sum(row.responses for row in summary_df.collect()) == input_df.count()
