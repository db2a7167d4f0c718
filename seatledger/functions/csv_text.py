"""Parse fields and header names from raw CSV text.

Spark's CSV reader applies one schema by position to all files in a scan. Vendor exports vary in
column count and order from file to file, so records are split into arrays instead and each file's
header maps positions to columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A quote opens a quoted field only as the field's first character; elsewhere it is literal text.
# Possessive quantifiers keep matching linear and avoid stack overflows at any input length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?[^,]*+'
_COMPLETE_FIELDS = rf'(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+'


def is_empty_line(line: Column) -> Column:
    """Check whether a line is empty, ignoring a byte order mark and the CR of a CRLF."""
    return line.isin("", "\r", BYTE_ORDER_MARK, f"{BYTE_ORDER_MARK}\r")


def split_record(line: Column) -> Column:
    """Split a record into a field array, stripping enclosing quotes and unescaping doubled ones."""
    record = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    unquoted_fields = F.transform(fields, _unquote)
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def plain_field_count(line: Column) -> Column:
    """Count fields, treating every comma as a delimiter. Return null for an empty line."""
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(~is_empty_line(line), comma_count + 1)


def parse_header(line: Column) -> Column:
    """Split a header line into raw column names, removing quotes and any byte order mark."""
    return split_record(F.regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", ""))


def normalized_name(header: Column) -> Column:
    """Convert a header name to lowercase snake case, e.g. ``User E-mail`` to ``user_e_mail``."""
    return F.btrim(F.regexp_replace(F.lower(header), "[^a-z0-9]+", "_"), F.lit("_"))


def opens_quote(text: Column) -> Column:
    """Whether a line of text that starts a record ends inside a quoted cell."""
    return text.contains('"') & text.rlike(rf'\A{_COMPLETE_FIELDS}"{_QUOTED_TEXT}\z')


def keeps_quote_open(text: Column) -> Column:
    """Whether a line of text that starts inside a quoted cell also ends inside one."""
    reopen_pattern = rf'"[^,]*+,{_COMPLETE_FIELDS}"{_QUOTED_TEXT}'
    return ~text.contains('"') | text.rlike(rf"\A{_QUOTED_TEXT}(?:{reopen_pattern})?\z")


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)"({_QUOTED_TEXT})"?(.*)'
    quoted_text = F.regexp_extract(field, pattern, 1)
    suffix = F.regexp_extract(field, pattern, 2)
    text = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), text).otherwise(field)
