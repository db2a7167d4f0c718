"""Tests for chat templates and conversation formatting. All chat turns are synthetic."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seatledger.llm.chat import (
    TAGGED_FORMAT,
    ChatFormat,
    format_conversations,
    parse_tagged,
)
from seatledger.llm.templates import (
    Constant,
    Field,
    Print,
    TemplateError,
    compile_template,
    fold_constants,
    parse,
)
from seatledger.sources.tables import local_table

DDL = "conv_id long, turn long, role string, text string"


def wrap_in_message_loop(body: str) -> str:
    return "{% for message in messages %}" + body + "{% endfor %}"


def test_renders_conditionals_functions_and_loop_fields():
    body = """
        {%- if message.role == 'system' and loop.first %}[{{ trim(message.content) }}]
        {%- elif message.role in ('user', 'tool') %}{{ title(message.role) }} {{ loop.index + 1 }}
        {%- else %}{% generation %}{{ message.content or '...' }}{% endgeneration %}
        {%- endif %}{# a comment #}{{ '.' if loop.last else '|' }}"""
    render = compile_template(
        "{{ bos }}" + wrap_in_message_loop(body) + "END", {"bos": "<s>"}
    )
    output = render([("system", " be brief "), ("user", "hi"), ("assistant", "")])
    assert (output.text, output.generated) == (
        "<s>[be brief]|User 2|....END",
        [(21, 24)],
    )


def test_constant_folding_merges_adjacent_text():
    body = (
        "<{{ upper(tag) + '>' }}{% if n % 2 == 0 %}dead{% else %}{{ n - 1 }}{% endif %}"
    )
    tree = parse(
        wrap_in_message_loop(body + "{{ message.role if n else 'dead' }}"),
        {"tag": "b", "n": 3},
    )
    assert fold_constants(tree.turn) == (Print(Constant("<B>2")), Print(Field("role")))


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ message.__class__ }}"),
        wrap_in_message_loop("{{ message.content.upper() }}"),
        wrap_in_message_loop("{{ __import__('os') }}"),
        wrap_in_message_loop("{{ message['role'] }}"),
        wrap_in_message_loop("{{ 'a' * 999999999999 }}"),
        wrap_in_message_loop("{{ '%9999999999d' % 1 }}"),
        wrap_in_message_loop("{{ [x for x in 'ab'] }}"),
        wrap_in_message_loop("{{ unknown }}"),
        wrap_in_message_loop("{{ opener }}"),
        wrap_in_message_loop("{{ 1 + }}"),
        wrap_in_message_loop("{{ message.role"),
        wrap_in_message_loop("{% if loop.first %}"),
        wrap_in_message_loop("{% include 'other' %}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop(
            "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}"
        ),
        "{{ message.role }}" + wrap_in_message_loop(""),
        "no loop",
    ],
)
def test_rejects_invalid_or_unsafe_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, {"opener": open})


CONTROL_FRAGMENTS = [*TAGGED_FORMAT.control_strings, *"\\<;\n😀", "3c", "turn>"]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(CONTROL_FRAGMENTS)).map("".join)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.just("assistant") | ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS)))
def test_escaping_prevents_turn_injection(messages):
    output = TAGGED_FORMAT.renderer()(messages)
    assert parse_tagged(output.text) == messages
    assert output.text.count("</turn>") == len(messages)
    loss_texts = [
        TAGGED_FORMAT.unescape(output.text[start:end])
        for start, end in output.generated
    ]
    assert loss_texts == [
        text for role, text in messages if role == "assistant" and text
    ]


def test_generation_prompt_opens_assistant_turn():
    prompt_format = replace(
        TAGGED_FORMAT,
        constants={**TAGGED_FORMAT.constants, "add_generation_prompt": True},
    )
    text = prompt_format.renderer()([("user", "hi")]).text
    assert text == "<chat>\n<turn>user<text>hi</turn>\n<turn>assistant<text>"


def test_rejects_control_string_that_collides_with_escape_sequence():
    with pytest.raises(ValueError):
        ChatFormat(wrap_in_message_loop(""), ("c;",))


def test_orders_edge_case_rows_deterministically(spark):
    long_text = "é" * 500_000
    rows = [
        (1, None, "user", "last"),
        (1, 7, "assistant", long_text),
        (1, 2, "user", "b"),
    ]
    rows += [
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
        (1, -1, None, None),
        (None, 0, "user", "x"),
    ]
    clashing_columns = dict.fromkeys(
        ["rank", "count", "length", "stretch"], F.lit("extra")
    )
    parts_df = format_conversations(
        local_table(spark, rows, DDL).withColumns(clashing_columns)
    )
    text = "".join(
        row.text for row in parts_df.orderBy("conv_id", "first_turn").collect()
    )
    assert parse_tagged(text) == [
        *[("user", "x"), ("", ""), ("user", "a"), ("user", "a"), ("user", "b")],
        *[("assistant", long_text), ("user", "last")],
    ]
    assert text.count("<chat>") == text.count("</chat>") == 2


@pytest.mark.parametrize("step", [0, 3])
def test_concatenated_parts_match_full_conversation(spark, step):
    messages = [("assistant", f"{n:04} </turn>") for n in range(500)]
    rows = [(5, n * step, *message) for n, message in enumerate(messages)]
    turns_df = local_table(spark, rows, DDL).repartition(3)
    parts = (
        format_conversations(turns_df, turns_per_part=32)
        .orderBy("first_turn")
        .collect()
    )
    assert max(part.n_turns for part in parts) <= 32
    assert (
        "".join(part.text for part in parts) == TAGGED_FORMAT.renderer()(messages).text
    )
    loss_texts = [
        TAGGED_FORMAT.unescape(part.text[start:end])
        for part in parts
        for start, end in part.loss_spans
    ]
    assert loss_texts == [text for _, text in messages]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(local_table(spark, [], DDL)).count() == 0
