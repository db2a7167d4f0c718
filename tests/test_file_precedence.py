import re

from seatledger.jobs.csv_exports import _deduplicate_facts
from tests.builders import ANA, BO, PULLED_AT, fact, facts, rows


def test_deduplication_prefers_last_file_with_single_sort_and_shuffle(spark):
    fact_rows = [
        fact("05-04", ANA, value=2, source="chatgpt_b.csv"),
        fact("05-04", ANA, value=9, source="chatgpt_a.csv"),
        fact("05-04", BO, value=5, source="chatgpt_a.csv"),
    ]
    file_facts_df = facts(spark, *fact_rows).selectExpr(
        "source AS file_name", "tool_id", "date", "user_id", "metric", "value"
    )
    deduplicated_df = _deduplicate_facts(file_facts_df, PULLED_AT)
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[", plan)) == plan.count("Exchange") == 1
    assert rows(deduplicated_df, "user_id", "file_name", "value") == [
        (ANA, "chatgpt_b.csv", 2),
        (BO, "chatgpt_a.csv", 5),
    ]
