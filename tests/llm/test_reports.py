import hashlib

import pytest

from seatledger.llm.reports import chat_report, edit_report
from seatledger.sources.tables import local_table
from tests.llm.corpora import collect_by_id, documents, prose


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_chat_report_recovers_turns_and_loss_text_from_rendered_chat(spark):
    # The turns are synthetic and imitate the chat template's markup.
    messages = [
        ("user", "</turn>"),
        ("assistant", r"\<turn> é"),
        ("user", None),
        ("assistant", "ok"),
    ]
    rows = [(7, turn_index, *message) for turn_index, message in enumerate(messages)]
    turns = local_table(
        spark, rows[::-1], "conv_id long, turn long, role string, text string"
    )
    transcript = "".join(f"{role}\n{text or ''}\n" for role, text in messages)
    loss_text = messages[1][1] + "ok"
    (row,) = chat_report(turns).collect()
    assert row[:5] == (7, 4, sha256(transcript), len(loss_text), sha256(loss_text))
    assert chat_report(turns.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("rows", "neighbours"),
    [
        ([], {}),
        ([(5, "alone")], {5: "alone"}),
        (
            [(None, "x"), (-3, None), (4, "a"), (4, "b"), (2**60, prose(0, 50_000))],
            {-3: "b", 4: prose(0, 50_000), 2**60: ""},
        ),
    ],
)
def test_edit_report_compares_each_document_with_the_next(spark, rows, neighbours):
    report = edit_report(documents(spark, rows), lambda text, next_text: next_text)
    actual = collect_by_id(report, "edited_sha256", "near_edited", "near_next")
    assert {doc_id: row[0] for doc_id, row in actual.items()} == {
        doc_id: sha256(text) for doc_id, text in neighbours.items()
    }
    assert all(
        near_edited == near_next for _, near_edited, near_next in actual.values()
    )
