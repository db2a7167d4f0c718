"""Normalize pulse survey answers: time-saved bands and tool names."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatledger.functions.cells import normalize_keyword, trim_whitespace

# Maps each normalized time-saved band to its midpoint in minutes per week.
BAND_MIDPOINTS = {
    "0": 0,
    "none": 0,
    "<30 min": 15,
    "less than 30 min": 15,
    "30-60 min": 45,
    "1-3 hrs": 120,
    "1-3 hours": 120,
    "3-8 hrs": 330,
    "3-8 hours": 330,
    "8+ hrs": 600,
    "8+ hours": 600,
    "more than 8 hrs": 600,
}

# Maps spelling variants in time-saved answers to their canonical forms. Applied in order.
BAND_REPLACEMENTS = {"–": "-", " - ": "-", "hrs.": "hrs"}

# Maps the lowercased tool names used by respondents to tool_id.
TOOL_IDS_BY_NAME = {
    "chatgpt": "chatgpt",
    "chatgpt enterprise": "chatgpt",
    "claude": "claude",
    "claude team": "claude",
    "claude code": "claude_code",
    "copilot": "copilot",
    "github copilot": "copilot",
    "rovo": "rovo",
    "icertis": "icertis",
    "pwin": "pwin",
    "pwin.ai": "pwin",
}


def time_band(answer: Column) -> Column:
    """Normalize a time-saved answer, e.g. ``1 - 3 Hrs.`` to ``1-3 hrs``."""
    band = normalize_keyword(answer)
    for variant, canonical in BAND_REPLACEMENTS.items():
        band = F.replace(band, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(band, r"\p{IsWhite_Space}+", " ")


def band_midpoint(band: Column) -> Column:
    """Return a normalized band's midpoint in minutes per week, or null for an unknown band."""
    return _lookup(BAND_MIDPOINTS, "double", band)


def split_tool_names(answer: Column) -> Column:
    """Split a multi-select answer on ``;`` and ``,`` into trimmed, non-empty names."""
    return F.array_remove(
        F.transform(F.split(answer, "[;,]"), lambda name: trim_whitespace(name)), ""
    )


def lookup_tool_id(name: Column) -> Column:
    """Return the tool_id for a tool name (case-insensitive), or null for an unknown name."""
    return _lookup(TOOL_IDS_BY_NAME, "string", F.lower(name))


def tool_list(answer: Column) -> Column:
    """Return an answer's distinct known tool ids, comma-separated in order of first mention."""
    tool_ids = F.array_distinct(
        F.transform(split_tool_names(answer), lambda name: lookup_tool_id(name))
    )
    return F.coalesce(F.array_join(tool_ids, ","), F.lit(""))


def _lookup(mapping: Mapping[str, object], value_type: str, key: Column) -> Column:
    map_col = F.from_json(F.lit(json.dumps(mapping)), f"map<string, {value_type}>")
    return F.try_element_at(map_col, key)
