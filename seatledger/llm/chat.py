"""Render conversations as training text, with the spans that the loss is computed on."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatledger.llm.frames import Batches, map_batches
from seatledger.llm.spans import SPANS_TYPE
from seatledger.llm.templates import Renderer, compile_template

_ESCAPED = re.compile(r"\\([0-9a-f]+);")
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


@dataclass(frozen=True)
class ChatFormat:
    r"""A chat template (see ``templates``), its constants, and its reserved control strings.

    Within a message, each backslash and the first character of each control string are escaped as
    ``\<hex>;``, so a message cannot inject a control string into the rendered text.
    """

    template: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, str | int] = field(default_factory=dict)

    def __post_init__(self):
        for control in self.control_strings:
            if not re.fullmatch(r"[^0-9a-f;\\][^\\]*", control):
                raise ValueError(
                    f"{control!r} could be mistaken for a part of an escape"
                )

    def escape(self, text: str) -> str:
        return self._unsafe.sub(lambda match: f"\\{ord(match[0]):x};", text)

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)

    def renderer(self) -> Renderer:
        return compile_template(self.template, self.constants, self.escape)

    @cached_property
    def _unsafe(self) -> re.Pattern:
        patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})"
            for text in self.control_strings
        )
        return re.compile("|".join([r"\\", *patterns]))


TAGGED_FORMAT = ChatFormat(
    template="""
        {{- '<chat>' + newline -}}
        {%- for message in messages -%}
            <turn>{{ message.role }}<text>
            {%- if message.role == learner -%}
                {% generation %}{{ message.content }}{% endgeneration %}
            {%- else -%}
                {{ message.content }}
            {%- endif -%}
            </turn>{{ newline }}
        {%- endfor -%}
        {{ '<turn>' + learner + '<text>' if add_generation_prompt else '</chat>' -}}
    """,
    control_strings=("<chat>", "</chat>", "<turn>", "<text>", "</turn>"),
    constants={"learner": "assistant", "add_generation_prompt": False, "newline": "\n"},
)

_TAGGED_TURN = re.compile("<turn>(.*?)<text>(.*?)</turn>", re.DOTALL)


def parse_tagged(text: str) -> list[tuple[str, str]]:
    """Parse (role, content) pairs from a ``TAGGED_FORMAT`` conversation, or from one part of it."""
    return [
        tuple(map(TAGGED_FORMAT.unescape, turn)) for turn in _TAGGED_TURN.findall(text)
    ]


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat = TAGGED_FORMAT, turns_per_part: int = 256
) -> DataFrame:
    """Render conversations from rows of ``conv_id``, ``turn`` (numeric), ``role`` and ``text``.

    Returns ``conv_id``, ``first_turn``, ``n_turns``, ``text`` and ``loss_spans``, the code point
    ranges of ``text`` that the template marks as generated. A conversation produces one row as long
    as its turn numbers are below ``turns_per_part``. Longer ones are split into parts rendered by
    separate tasks; concatenating the parts in ``first_turn`` order gives the full text.

    A null role or text is treated as empty, and null is a valid conversation id. Null turn numbers
    sort last, and ties are broken by role, then text. Duplicate rows are kept as separate turns.
    Other columns are ignored.
    """
    # Compile on the driver so an invalid template fails before any job starts.
    chat_format.renderer()
    bucket_number = F.floor(F.col("turn") / turns_per_part).alias("number")
    bucketed_turns = turns.select(
        # Struct equality is null-safe per field, so this join key drops no rows below.
        F.struct("conv_id", bucket_number).alias("stretch"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    conv_window = Window.partitionBy("stretch.conv_id")
    running_count = F.sum("count").over(
        conv_window.orderBy(F.asc_nulls_last("stretch.number"))
    )
    bucket_counts = bucketed_turns.groupBy("stretch").count()
    bucket_offsets = bucket_counts.select(
        "stretch",
        (running_count - F.col("count")).alias("earlier"),
        F.sum("count").over(conv_window).alias("length"),
    )
    turn_window = Window.partitionBy("stretch").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    parts = (
        bucketed_turns.join(bucket_offsets, "stretch")
        .withColumn("rank", F.row_number().over(turn_window) - 1)
        .groupBy("stretch", "length", F.floor(F.col("rank") / turns_per_part))
        .agg(
            F.min(F.col("earlier") + F.col("rank")).alias("first_turn"),
            F.sort_array(F.collect_list(F.struct("rank", "role", "text"))).alias(
                "messages"
            ),
        )
        .select(
            "stretch.conv_id", "first_turn", "length", "messages.role", "messages.text"
        )
    )
    id_type = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, first_turn long, n_turns long, text string, loss_spans {SPANS_TYPE}"
    return map_batches(parts, partial(_render, chat_format), schema)


def _render(chat_format: ChatFormat, batches: Batches) -> Batches:
    render = chat_format.renderer()
    for batch in batches:
        for start in range(0, len(batch), 256):
            parts = batch[start : start + 256]
            rendered = [
                render(
                    list(zip(part["role"], part["text"])),
                    part["first_turn"],
                    part["length"],
                )
                for part in parts.to_pylist()
            ]
            yield pa.record_batch(
                {
                    "conv_id": parts["conv_id"],
                    "first_turn": parts["first_turn"],
                    "n_turns": parts["role"].value_lengths().cast(pa.int64()),
                    "text": pa.array([result.text for result in rendered], pa.string()),
                    "loss_spans": pa.array(
                        [result.generated for result in rendered], _SPANS
                    ),
                }
            )
