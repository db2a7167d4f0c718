"""Breakdown cells: dict literals such as ``{'Search': 95, "Editor's Desk": 2.5}``.

They look like JSON but are not: quotes are mixed, ``None`` and ``True`` occur, and a trailing
comma is allowed. One unusable value must cost only its own entry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatledger.functions.cells import let, number

_SPACE = r"\p{IsWhite_Space}*+"
_STRING = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_VALUE = rf"{_STRING}|[\w.+-]++"
_ENTRY = rf"{_SPACE}({_STRING}|\d++){_SPACE}:{_SPACE}({_VALUE}){_SPACE}(?:,|(?=\}}))"
_WHOLE_DICT = rf"\A{_SPACE}\{{(?:{_ENTRY})*+{_SPACE}\}}{_SPACE}\z"

# Patterns to tokenize a cell on brackets outside strings, and to detect multiple opening brackets.
_BRACKET_OR_TEXT = rf"""(?:[^'"\[\](){{}}]++|{_STRING})++|(?s:.)"""
_NESTED = r"\A(?:[^\[({]*+[\[({]){2}"

# Matches the start of a hex escape such as \xa0, which JSON requires as a four-digit escape.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\x"


def parse_breakdown_measures(cell: Column, prefix: Column) -> Column:
    """Parse the positive entries into an array of ``(metric, value)``, named ``<prefix>:<key>``.

    Duplicate keys take their last value, even if that value is then filtered out. ``True`` is
    parsed as 1. A missing, truncated or non-dict cell returns an empty array.
    """
    flat_cell = F.when(cell.rlike(_NESTED), _replace_nested_containers(cell)).otherwise(
        cell
    )
    return let(flat_cell, lambda text: _parse_flat_measures(text, prefix))


def _replace_nested_containers(cell: Column) -> Column:
    """Replace each nested list, tuple or dict with ``None``, regardless of its depth."""

    def consume_token(state: Column, token: Column) -> Column:
        is_open = token.isin(*"[({")
        is_close = token.isin(*"])}")
        depth = state["depth"] + is_open.cast("int")
        text = (
            F.when(depth <= 1, F.concat(state["text"], token))
            .when((depth == 2) & is_open, F.concat(state["text"], F.lit(" None ")))
            .otherwise(state["text"])
        )
        return F.struct(
            (depth - is_close.cast("int")).alias("depth"), text.alias("text")
        )

    tokens = F.regexp_extract_all(cell, F.lit(_BRACKET_OR_TEXT), 0)
    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return F.aggregate(
        tokens, initial_state, consume_token, lambda state: state["text"]
    )


def _parse_flat_measures(cell: Column, prefix: Column) -> Column:
    keys = F.transform(F.regexp_extract_all(cell, F.lit(_ENTRY), 1), _unquote_key)
    values = F.regexp_extract_all(cell, F.lit(_ENTRY), 2)
    entries = F.transform(
        F.zip_with(keys, values, lambda key, value: F.array(key, value)),
        lambda pair, index: F.struct(
            pair[0].alias("key"), index, pair[1].alias("text")
        ),
    )
    measures = F.transform(
        let(F.sort_array(entries), _keep_last_per_key),
        lambda entry: F.struct(
            F.concat_ws(":", prefix, entry["key"]).alias("metric"),
            F.when(entry["text"] == "True", 1.0)
            .otherwise(number(entry["text"]))
            .alias("value"),
        ),
    )
    positive_measures = F.filter(measures, lambda measure: measure["value"] > 0)
    return F.when(cell.rlike(_WHOLE_DICT), positive_measures).otherwise(F.array())


def _keep_last_per_key(sorted_entries: Column) -> Column:
    return F.filter(
        sorted_entries,
        lambda entry, index: ~entry["key"].eqNullSafe(
            F.get(sorted_entries, index + 1)["key"]
        ),
    )


def _unquote_key(literal: Column) -> Column:
    """Strip a key's quotes and decode its backslash escapes if they are all well formed."""
    as_json = F.regexp_replace(literal, _HEX_ESCAPE, r"$1\\u00")
    decoded = F.get(
        F.from_json(F.concat(F.lit("["), as_json, F.lit("]")), "array<string>"), 0
    )
    return F.coalesce(
        F.when(literal.contains("\\"), decoded),
        F.regexp_replace(literal, r"""\A['"]|['"]\z""", ""),
    )
