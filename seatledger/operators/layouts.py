"""Parse lines from CSV files with different layouts into records with a common schema.

Headers are resolved in a DataFrame with one row per file and joined back to the lines. A single
scan therefore handles any number of files and layouts without collecting to the driver.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions import cells, csv_text
from seatledger.operators.numbering import with_row_number
from seatledger.sources.csv_files import LineStats
from seatledger.sources.routes import (
    CHAT_ROUTES,
    CSV_SUFFIX,
    DATE_ROLES,
    NUMBER_ROLES,
    ROUTES,
)
from seatledger.sources.scratch import Scratch

_ROLES = sorted({role for route in ROUTES.values() for role in route.aliases})

_ROLE_PARSERS = {
    **dict.fromkeys(_ROLES, (cells.present, "string")),
    **dict.fromkeys(DATE_ROLES, (cells.day, "date")),
    **dict.fromkeys(NUMBER_ROLES, (cells.number, "double")),
    "flag": (cells.flag, "double"),
}

# Roles for which a missing column must be distinguished from a column of missing values.
_PRESENCE_TRACKED_ROLES = (
    "date",
    "email",
    "name",
    "department",
    "app",
    "users",
    "actions",
    "status",
)


def route_of(file_name: Column) -> Column:
    """Return the longest route name that is a prefix of the lowercased file name, or null."""
    longest_first = "|".join(sorted(ROUTES, key=len, reverse=True))
    return F.regexp_substr(F.lower(file_name), F.lit(rf"\A(?:{longest_first})"))


def filter_by_routes(lines: DataFrame, *routes: str) -> DataFrame:
    """Filter to lines from files that match one of the given routes."""
    # Parquet can skip row groups on a literal prefix, but not on a case-insensitive one.
    file_name = F.col("file_name")
    initials = sorted(
        {letter for route in routes for letter in (route[0], route[0].upper())}
    )
    prefix_filter = reduce(operator.or_, map(file_name.startswith, initials))
    return lines.filter(prefix_filter & route_of(file_name).isin(*routes))


def detect_file_layouts(
    lines: DataFrame, line_stats: LineStats | None = None
) -> DataFrame:
    """Return one row per CSV file with its route, header and the column position of each role.

    ``fault`` holds the rejection reason, or null if the file can be loaded. Input lines may
    already have a ``fault`` set by the reader. ``all_lines`` is the line count across all files.
    Passing ``line_stats`` avoids a full scan to compute them.
    """
    if "fault" not in lines.columns:
        lines = lines.withColumn("fault", F.lit(None).cast("string"))
    line = F.col("line")
    lines = lines.filter(F.col("file_name").endswith(CSV_SUFFIX))
    is_non_empty = ~csv_text.is_empty_line(line)
    # Find the header line numbers first so that only a few lines per file need sorting.
    if line_stats:
        max_header_line, total_lines = (
            F.lit(stat).cast("bigint") for stat in line_stats
        )
    else:
        header_line = F.coalesce(
            F.min(F.when(is_non_empty, F.col("line_no"))), F.min("line_no")
        )
        file_stats = lines.groupBy("file_name").agg(
            header_line.alias("first"), F.count("*").alias("lines")
        )
        max_header_line, total_lines = (
            file_stats.agg(stat).scalar() for stat in (F.max("first"), F.sum("lines"))
        )
    files = (
        lines.filter((F.col("line_no") <= max_header_line) | F.col("fault").isNotNull())
        .groupBy("file_name")
        .agg(
            F.min(F.when(is_non_empty, F.struct("line_no", line))).alias("header"),
            F.min("fault").alias("unreadable"),
        )
        .select(
            "file_name",
            route_of(F.col("file_name")).alias("route"),
            "unreadable",
            total_lines.alias("all_lines"),
            F.col("header.line_no").alias("header_line"),
            csv_text.parse_header(F.col("header.line")).alias("headers"),
        )
        .withColumn("names", F.transform("headers", csv_text.normalized_name))
    )

    def find_first_alias_position(aliases: Column) -> Column:
        alias_positions = F.transform(
            aliases, lambda alias: F.array_position("names", alias).cast("int")
        )
        return F.get(F.array_remove(alias_positions, 0), 0)

    positions = F.map_filter(
        F.transform_values(
            _lookup_route()["aliases"],
            lambda role, aliases: find_first_alias_position(aliases),
        ),
        lambda role, position: position.isNotNull(),
    )
    return files.withColumn("positions", positions).withColumn(
        "fault", _rejection_reason()
    )


def get_rejected_files(layouts: DataFrame) -> DataFrame:
    """Return the files that cannot be loaded, with their rejection reasons."""
    return layouts.filter(F.col("fault").isNotNull()).select("file_name", "fault")


def list_header_columns(layouts: DataFrame) -> DataFrame:
    """List each file's raw and normalized column names with their 1-based positions."""
    columns = layouts.select(
        "file_name", F.posexplode(F.arrays_zip("headers", "names"))
    )
    return columns.select(
        "file_name",
        (F.col("pos") + 1).alias("position"),
        F.col("col.headers").alias("header"),
        F.col("col.names").alias("column_name"),
    )


def map_roles_to_columns(layouts: DataFrame) -> DataFrame:
    """For each routed file, map every role of its route to the matching source column, if any."""
    position = F.try_element_at("positions", "role")
    return layouts.withColumn(
        "role", F.explode(F.map_keys(_lookup_route()["aliases"]))
    ).select(
        "file_name",
        "route",
        "role",
        F.array_contains(_lookup_route()["required"], F.col("role")).alias("required"),
        F.try_element_at("names", position).alias("column_name"),
        position.alias("position"),
        F.try_element_at("headers", position).alias("header"),
    )


def parse_typed_records(
    lines: DataFrame, layouts: DataFrame, routes: Collection[str] = ROUTES.keys()
) -> DataFrame:
    """Parse the valid files of the given routes into records with one typed column per role.

    Roles missing from a file are null. The email is normalized to ``user_id``.
    ``has_<role>`` distinguishes a missing column from missing values, and ``date_text`` retains
    the record's unparsed date for diagnostics.
    """
    used_roles = {role for route in routes for role in ROUTES[route].aliases}

    # Look up roles by name once per file, so each record only needs array indexing.
    role_indexes = F.transform(F.lit(_ROLES), lambda role: F.col("positions")[role] - 1)
    indexed_layouts = layouts.filter(F.col("route").isin(list(routes))).withColumn(
        "places", role_indexes
    )

    def get_cell_index(role: str) -> Column:
        return F.col("places")[_ROLES.index(role)]

    def parse_role(role: str) -> Column:
        parser, data_type = _ROLE_PARSERS[role]
        return (
            parser(F.get("cells", get_cell_index(role)))
            if role in used_roles
            else F.lit(None).cast(data_type)
        )

    raw_date = F.get(
        "cells", F.coalesce(get_cell_index("date"), get_cell_index("start"))
    )
    return (
        _get_record_lines(lines, indexed_layouts, "route", "places")
        .withColumn("cells", csv_text.split_record(F.col("line")))
        .select(
            "file_name",
            "line_no",
            "route",
            cells.identity(F.get("cells", get_cell_index("email"))).alias("user_id"),
            *(parse_role(role).alias(role) for role in _ROLES if role != "email"),
            *(
                get_cell_index(role).isNotNull().alias(f"has_{role}")
                for role in _PRESENCE_TRACKED_ROLES
            ),
            cells.present(raw_date).alias("date_text"),
        )
    )


def extract_raw_cells(
    lines: DataFrame, layouts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each non-missing cell of the valid files with its file, record number and column."""
    record_lines = _get_record_lines(lines, layouts)
    records = with_row_number(
        record_lines, "record_no", ["line_no"], scratch, within=["file_name"]
    )
    named_cells = F.arrays_zip(
        F.col("names").alias("column_name"),
        csv_text.split_record(F.col("line")).alias("cell"),
    )
    return (
        records.join(layouts.select("file_name", "names"), "file_name")
        .select("file_name", "record_no", F.inline(named_cells))
        .filter(
            F.col("column_name").isNotNull() & cells.present(F.col("cell")).isNotNull()
        )
    )


def _get_record_lines(
    lines: DataFrame, layouts: DataFrame, *layout_columns: str
) -> DataFrame:
    valid_layouts = layouts.filter(F.col("fault").isNull())
    return (
        lines.filter(~csv_text.is_empty_line(F.col("line")))
        .join(
            valid_layouts.select("file_name", "header_line", *layout_columns),
            "file_name",
        )
        .filter(F.col("line_no") > F.col("header_line"))
        .drop("header_line")
    )


def _lookup_route() -> Column:
    """Look up the row's route definition in a literal map."""
    definitions = {
        name: {
            "aliases": {
                role: aliases.split() for role, aliases in route.aliases.items()
            },
            "required": route.required,
        }
        for name, route in ROUTES.items()
    }
    schema = "map<string, struct<aliases: map<string, array<string>>, required: array<string>>>"
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(definitions)), schema), "route"
    )


def _rejection_reason() -> Column:
    def has_role(role: str) -> Column:
        return F.map_contains_key("positions", role)

    missing_roles = F.array_except(_lookup_route()["required"], F.map_keys("positions"))
    has_grain = has_role("date") | (
        has_role("start") & (has_role("days") | has_role("messages"))
    )
    header_error = (
        F.when(
            F.size(F.array_distinct("names")) < F.size("names"), "column names repeat"
        )
        .when(
            F.size(missing_roles) > 0,
            F.concat(F.lit("no column for "), F.array_join(missing_roles, ", ")),
        )
        .when(
            F.col("route").isin(*CHAT_ROUTES) & ~has_grain,
            "no date column, nor a period start with active days or messages",
        )
    )
    return (
        F.when(
            F.col("route").isNull(),
            f"the name starts with none of: {', '.join(ROUTES)}",
        )
        .when(F.col("unreadable").isNotNull(), F.col("unreadable"))
        .when(F.col("headers").isNull(), "the file is empty")
        .otherwise(
            F.concat(header_error, F.lit("; found: "), F.array_join("names", ", "))
        )
    )
