"""Parse raw cells from vendor exports: missing values, user ids, numbers and dates.

These functions never raise on bad input, with or without ANSI mode. Unparseable cells become null.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode property White_Space.
WHITE_SPACE = "".join(
    map(
        chr,
        [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680]
        + [*range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000],
    )
)

# Missing-value placeholders written by spreadsheet tools.
MISSING_TOKENS = ("NA", "N/A", "NULL", "NaN")

# Lowercased values produced when a script stringifies a missing email.
BLANK_EMAILS = ("nan", "none")

_PADDING = r"\p{IsWhite_Space}*+"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
# Matches an hour, optionally followed by unseparated minutes and seconds. The rest is ignored.
_TIME = r"(?:2[0-4]|[01]?\d)(?:\d\d){0,2}(?!\d)(?s:.*+)"

# Maps each supported date regex to the formats to try, in order.
_DATE_FORMATS = {
    r"\d{4}-\d{2}-\d{2}": ["yyyy-MM-dd"],
    r"\d{4}-\d{2}": ["yyyy-MM"],
    r"\d{1,2}/\d{1,2}/\d{4}": ["M/d/yyyy", "d/M/yyyy"],
    r"\d{1,2}/\d{1,2}/\d{2}": ["M/d/yy"],
    r"\d{4}/\d{1,2}/\d{1,2}": ["yyyy/M/d"],
    r"\d{8}": ["yyyyMMdd"],
    r"[A-Za-z]{3} \d{1,2}, \d{4}": ["MMM d, yyyy"],
    r"\d{1,2} [A-Za-z]{3} \d{4}": ["d MMM yyyy"],
}
_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}"
_NOT_YEAR_ZERO = r"(?!0000|[^:]*[/ ]0000\b)"
_DATE = "|".join(_DATE_FORMATS)
_DATE_CELL = rf"\A{_PADDING}{_NOT_YEAR_ZERO}({_DATE})(?:[ T]{_TIME}|{_PADDING})\z"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def trim_whitespace(cell: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(cell, F.lit(WHITE_SPACE))


def normalize_keyword(cell: Column | str) -> Column:
    """Trim and lowercase the cell for keyword matching."""
    return F.lower(trim_whitespace(cell))


def present(cell: Column) -> Column:
    """Return the cell unchanged, or null if it is blank or a missing-value token."""
    return F.when(~cell.isin(*MISSING_TOKENS) & (trim_whitespace(cell) != ""), cell)


def non_empty(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return F.nullif(text, F.lit(""))


def identity(email: Column) -> Column:
    """Return the canonical user id: the trimmed, lowercased email, or ``''`` if it is missing."""
    normalized_email = normalize_keyword(email)
    is_missing = normalized_email.isin(*BLANK_EMAILS) | email.isin(*MISSING_TOKENS)
    return F.when(~is_missing, normalized_email).otherwise("")


def number(cell: Column) -> Column:
    """Parse the cell as a finite double. ``1,204``, ``$90``, ``3d`` and ``NaN`` become null."""
    # A huge exponent casts to infinity. Wrap in an array to remove it without casting twice.
    parsed = F.array(trim_whitespace(cell).try_cast("double"))
    finite = F.get(F.array_remove(F.array_remove(parsed, math.inf), -math.inf), 0)
    return F.when(cell.rlike(rf"\A{_PADDING}{_NUMBER}{_PADDING}\z"), finite)


def flag(cell: Column) -> Column:
    """Parse the cell as a number, mapping ``true`` and ``false`` (case-insensitive) to 1 and 0."""
    keyword = normalize_keyword(cell)
    return (
        F.when(keyword == "true", 1.0)
        .when(keyword == "false", 0.0)
        .otherwise(number(cell))
    )


def day(cell: Column) -> Column:
    """Parse the cell as a date in any supported format, ignoring the time and time zone.

    ``3/4/2026`` is parsed as March 4. Day-first order is used only when month-first is invalid,
    as in ``25/4/2026``.
    """

    def parse(text: Column) -> Column:
        return F.coalesce(
            *(
                F.when(text.rlike(rf"\A{regex}\z"), F.try_to_date(text, date_format))
                for regex, date_formats in _DATE_FORMATS.items()
                for date_format in date_formats
            )
        )

    fallback_date = let(F.regexp_extract(cell, _DATE_CELL, 1), parse)
    iso_date = F.when(cell.rlike(rf"{_ISO_DATE}\z"), cell.try_cast("date"))
    return iso_date.when(cell.isNotNull(), fallback_date)


def iso_day(text: Column) -> Column:
    """Parse the first ten characters of an API timestamp as a ``yyyy-MM-dd`` date."""
    return F.when(text.rlike(_ISO_DATE), F.left(text, F.lit(10)).try_cast("date"))
