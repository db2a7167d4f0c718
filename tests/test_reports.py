"""Test report tables and per-tool totals against hand-calculated values."""

import pytest

from seatledger.operators import registry, tool_usage
from tests.builders import ANA, BO, fact, facts, on, rows, table, tool

TOOLS = [
    tool(display_name="Chat", vendor="Acme", per_seat=30.0),
    tool("rovo", seats=0, monthly_flat_cost=900.0),
    tool("pwin", seats=4, per_seat=5.0, data_quality="vendor"),
]


def test_totals_deduplicate_facts_and_round_after_summing(spark):
    usage = facts(
        spark,
        fact("05-04", ANA, "messages", 10.25),
        fact("05-04", ANA, "messages", 4, source="api"),
        fact("05-05", "", "messages", 2.25),
        fact("05-04", BO, "gpt_messages", 3),
        fact("05-04", BO, "tool_messages", 50),
        fact("05-04", BO, "messages", 99, "claude"),
        fact("04-01", ANA, "credits_used", 7.4),
        fact("04-02", BO, "credits_used", -2),
    )
    assert rows(tool_usage.monthly_total(usage, "chatgpt", "messages", "n")) == [
        (on("05-01"), 13)
    ]
    assert rows(
        tool_usage.monthly_total(usage, "chatgpt", "credits_used", "n"), "n"
    ) == [(5,)]
    categories = tool_usage.messages_by_category(usage, "chatgpt")
    assert rows(categories, "metric", "messages") == [
        ("gpt_messages", 3),
        ("messages", 13),
    ]
