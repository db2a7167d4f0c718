import re

import pytest

from seatledger.operators import bloom, keyed
from seatledger.operators.bloom import split_by_bloom_filter
from tests.builders import rows

KEY_COLUMNS = ["day", "user"]


def make_keyed_rows(spark, start: int, end: int):
    return spark.range(start, end).selectExpr(
        "id % 7 AS day", "string(id) AS user", "id AS value"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    existing_df = make_keyed_rows(spark, 0, 200_000)
    candidate_df, unmatched_df = split_by_bloom_filter(
        existing_df, make_keyed_rows(spark, 0, 50_000)[KEY_COLUMNS], 50_000
    )
    assert candidate_df.columns == unmatched_df.columns == existing_df.columns
    assert candidate_df.filter("value < 50000").count() == 50_000
    assert 200_000 - unmatched_df.count() == candidate_df.count() < 53_000


def test_bloom_filter_is_skipped_when_it_would_saturate(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    existing_df = make_keyed_rows(spark, 0, 1000)
    candidate_df, unmatched_df = split_by_bloom_filter(
        existing_df, existing_df[KEY_COLUMNS], 1000
    )
    assert candidate_df is existing_df and unmatched_df.isEmpty()


@pytest.mark.parametrize("recency", [None, keyed.RecencyOrder(("value",))])
def test_large_batch_upsert_matches_small_batch_upsert(spark, monkeypatch, recency):
    existing_df = make_keyed_rows(spark, 0, 1000)
    incoming_df = make_keyed_rows(spark, 900, 1100).selectExpr(
        *KEY_COLUMNS, "950L AS value"
    )
    expected = rows(keyed.upsert(existing_df, incoming_df, KEY_COLUMNS, recency))
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 100)
    merged_df = keyed.upsert(
        existing_df, incoming_df, KEY_COLUMNS, recency, n_incoming=200
    )
    plan = merged_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"(?s)SortMergeJoin.*LeftAnti.*BroadcastHashJoin \[_block", plan)
    assert rows(merged_df) == expected
