"""Read CSV files into a single DataFrame of records, ``(file_name, line_no, line)``.

Quoted fields may contain newlines, which forces Spark's CSV reader to use one task per file.
This module instead reads the files as splittable text and reassembles the few multiline records,
so large files are read in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from seatledger.functions.csv_text import (
    is_empty_line,
    keeps_quote_open,
    opens_quote,
    plain_field_count,
)
from seatledger.operators.numbering import compute_chunk_offsets
from seatledger.schemas import DROP_LINES
from seatledger.sources.files import RAW_LOCAL_FS_OPTIONS, literal_path
from seatledger.sources.manifest import Manifest
from seatledger.sources.routes import CSV_SUFFIX
from seatledger.sources.scratch import Scratch
from seatledger.sources.tables import local_table

_BLOCK_KEY = ["file_name", "chunk"]

# File systems and their clients round modification times differently, by up to this many ms.
_MTIME_TOLERANCE_MS = 2000

_RECORD_LIKE_LINE_RATIO = 0.9


@dataclass(frozen=True)
class WrapLimits:
    """Thresholds for rejecting a file whose multiline record is likely caused by stray quotes.

    Two stray quotes merge all records between them into one field, causing silent data loss.
    A multiline record is therefore limited to ``max_lines`` and ``max_bytes``. If at least 90% of
    its lines match the header's field count, at most ``max_lookalikes`` such lines are allowed.
    """

    max_lines: int = 10_000
    max_bytes: int = 16 << 20
    max_lookalikes: int = 20


class LineStats(NamedTuple):
    """The maximum header line number and the total line count across all files."""

    deepest_header: int
    n_lines: int


def list_csv_files(spark: SparkSession, folder: str, scratch: Scratch) -> Manifest:
    """List a folder's ``.csv`` files non-recursively. A missing folder gives an empty manifest."""
    return Manifest.of_folder(spark, folder, CSV_SUFFIX, scratch)


def read_lines(
    manifest: Manifest, scratch: Scratch, limits: WrapLimits = WrapLimits()
) -> DataFrame:
    """Read the manifest's files into records, each with its 1-based starting line number.

    Files are read once and materialized in ``scratch``, so the result stays valid after they are
    archived. An empty file, or one Spark treats as hidden, yields one empty line numbered 0. A file
    that cannot be split into records yields a row with ``fault`` set; its other rows are invalid.
    """
    return read_with_extent(manifest, scratch, limits)[0]


def read_with_extent(
    manifest: Manifest, scratch: Scratch, limits: WrapLimits = WrapLimits()
) -> tuple[DataFrame, LineStats]:
    """Return the ``read_lines`` result and its ``LineStats``, collected without an extra job."""
    if not manifest.count:
        return local_table(
            manifest.spark, [], f"{DROP_LINES.ddl}, fault string"
        ), LineStats(0, 0)
    col_fns = {
        "opens": opens_quote,
        "keeps": keeps_quote_open,
        "fields": plain_field_count,
        "is_empty": is_empty_line,
    }
    text_df, text_stats = scratch.measure(
        _scan_text(manifest).withColumns(
            {name: fn(F.col("line")) for name, fn in col_fns.items()}
        ),
        wraps=F.bool_or("opens"),
        n_lines=F.count("*"),
    )

    def first_non_null(col_name: str, order_col: str) -> Column:
        return F.min_by(col_name, F.when(F.col(col_name).isNotNull(), F.col(order_col)))

    block_aggs = (
        F.bool_or("opens").alias("wraps"),
        first_non_null("fields", "serial").alias("width"),
        F.min(F.when(~F.col("is_empty"), F.col("serial"))).alias("first_filled"),
    )
    file_aggs = {
        "wraps": F.bool_or("wraps"),
        "width": first_non_null("width", "chunk"),
        "header_line": F.min(F.col("first_filled") + F.col("shift")),
    }
    file_aggs = {
        name: agg.over(Window.partitionBy("file_name"))
        for name, agg in file_aggs.items()
    }
    blocks_df = _compute_block_offsets(text_df, manifest, *block_aggs).withColumns(
        file_aggs
    )
    blocks_df, header_stats = scratch.measure(blocks_df, deepest=F.max("header_line"))
    line_stats = LineStats(header_stats["deepest"] or 1, text_stats["n_lines"])
    lines_df = _add_line_numbers(text_df, blocks_df.drop("fault"))
    lines_df = (
        _merge_multiline_records(lines_df, limits, scratch)
        if text_stats["wraps"]
        else lines_df[list(DROP_LINES.columns)]
    )
    unread_df = blocks_df.filter("chunk IS NULL OR fault IS NOT NULL")
    placeholders_df = unread_df.selectExpr(
        "file_name", "0L AS line_no", "'' AS line", "fault"
    )
    return placeholders_df.unionByName(lines_df, allowMissingColumns=True), line_stats


def read_raw_lines(manifest: Manifest, scratch: Scratch) -> DataFrame:
    """Read numbered physical lines directly from the files, without materializing the text."""
    if not manifest.count:
        return local_table(manifest.spark, [], DROP_LINES.ddl)
    text_df = _scan_text(manifest)
    return _add_line_numbers(
        text_df, scratch.store(_compute_block_offsets(text_df, manifest))
    ).select(*DROP_LINES.columns)


def _scan_text(manifest: Manifest) -> DataFrame:
    """Scan the folder rather than a path list, pruning files by depth and modification time."""
    text_df = manifest.spark.read.options(**RAW_LOCAL_FS_OPTIONS).text(
        literal_path(manifest.folder),
        lineSep="\n",
        pathGlobFilter=f"*{CSV_SUFFIX}",
        # Disable partition discovery, which would pick up subfolders with "=" in their names.
        recursiveFileLookup=True,
    )
    depth = sum(map(bool, manifest.folder.split("/"))) + 1
    mtime_range = (
        manifest.oldest - _MTIME_TOLERANCE_MS,
        manifest.newest + _MTIME_TOLERANCE_MS,
    )
    file_filter = F.regexp_count("_metadata.file_path", F.lit("[^/]+")) == depth
    file_filter &= F.unix_millis("_metadata.file_modification_time").between(
        *mtime_range
    )
    # The metadata file name is URI-encoded, so "+" is literal and must not decode to a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return text_df.filter(file_filter).select(
        file_name.alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("chunk"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )


def _compute_block_offsets(
    text_df: DataFrame, manifest: Manifest, *aggs: Column
) -> DataFrame:
    """Return ``compute_chunk_offsets`` for the manifest's files, plus a row per file with no text."""
    blocks_df = compute_chunk_offsets(
        text_df, ["file_name"], F.max("file_size").alias("size_read"), *aggs
    )
    size_changed = F.coalesce("size_read", F.lit(0)) != F.col("size")
    fault = F.when(
        size_changed & ~F.col("file_name").rlike("^[_.]"),
        "the file changed as it was read",
    )
    joined_df = blocks_df.join(manifest.files, "file_name", "right")
    return joined_df.select(*blocks_df.columns, fault.alias("fault"))


def _add_line_numbers(text_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    return text_df.join(blocks_df, _BLOCK_KEY).withColumn(
        "line_no", F.col("serial") + F.col("shift")
    )


def _find_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Return each multiline record's ``first`` and ``last`` line; ``last`` is null if unterminated.

    Whether a block starts inside a quoted field depends on earlier blocks, so each is evaluated for
    both cases. Chaining the one-row block summaries in file order then resolves each block's
    initial quote state and the end of any record that crosses a block boundary.
    """
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")
    file_window = Window.partitionBy("file_name").orderBy("chunk")

    def select_by_state(outside_col: str, inside_col: str) -> Column:
        return F.when(F.col("begins_inside"), F.col(inside_col)).otherwise(
            F.col(outside_col)
        )

    def line_no_if_closed(is_open_col: str) -> Column:
        return F.when(~F.col(is_open_col), F.col("line_no"))

    def min_following(
        value: Column, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        desc_window = Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        return F.min(value).over(desc_window.rowsBetween(Window.unboundedPreceding, -1))

    lines_df = _propagate_quote_state(lines_df, block_window)
    blocks_df = lines_df.groupBy(*_BLOCK_KEY).agg(
        F.max_by("opens", "line_no").alias("opens"),
        F.max_by("keeps", "line_no").alias("keeps"),
        F.min(line_no_if_closed("opens")).alias("end_if_outside"),
        F.min(line_no_if_closed("keeps")).alias("end_if_inside"),
    )
    later_end = min_following(
        select_by_state("end_if_outside", "end_if_inside"), ["file_name"], "chunk"
    )
    blocks_df = (
        _propagate_quote_state(blocks_df, file_window)
        .withColumn("begins_inside", F.lag("opens", default=False).over(file_window))
        .select(*_BLOCK_KEY, "begins_inside", later_end.alias("later_end"))
    )
    was_open = F.coalesce(F.lag("is_open").over(block_window), "begins_inside")
    last = F.coalesce(
        min_following(line_no_if_closed("is_open"), _BLOCK_KEY, "line_no"), "later_end"
    )
    return (
        lines_df.join(blocks_df, _BLOCK_KEY)
        .withColumn("is_open", select_by_state("opens", "keeps"))
        .withColumns({"was_open": was_open, "last": last})
        .filter("is_open AND NOT was_open")
        .select("file_name", F.col("line_no").alias("first"), "last")
    )


def _merge_multiline_records(
    lines_df: DataFrame, limits: WrapLimits, scratch: Scratch
) -> DataFrame:
    """Merge the lines of each multiline record within the limits. Other lines pass through."""
    first = F.col("first")
    last = F.col("last")
    join_keys = list(DROP_LINES.key)
    n_lines = last - first + 1
    is_valid = F.isnull("fault")
    stray_quote_msg = F.format_string(
        "a stray quote seems to make one record of lines %s to %s", first, last
    )
    max_lines_fault = F.when(n_lines > limits.max_lines, stray_quote_msg)
    # Only lines with a quote can start or end a multiline record. Shuffle their flags, not the text.
    quote_flags_df = lines_df.filter("wraps AND (opens OR NOT keeps)").drop("line")
    # Materialize so Spark bases its broadcast decision on the exploded line count, not record count.
    record_lines_df = scratch.store(
        _find_multiline_records(quote_flags_df)
        .withColumn(
            "fault",
            max_lines_fault.when(last.isNull(), "the file ends inside a quoted cell"),
        )
        .withColumn("until", F.when(is_valid, last).otherwise(first))
        .withColumn("line_no", F.explode(F.sequence(first, "until")))
    )

    # Windows can spill to disk, so check size and field counts before collecting a record in memory.
    record_window = Window.partitionBy("file_name", first)
    n_record_like = F.count_if(F.col("fields") == F.col("width")).over(record_window)
    exceeds_limits = (n_record_like > limits.max_lookalikes) & (
        n_record_like >= _RECORD_LIKE_LINE_RATIO * n_lines
    )
    exceeds_limits |= (
        F.sum(F.octet_length("line")).over(record_window) > limits.max_bytes
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.when(is_valid, F.struct("line_no", "line")))
    )
    multiline_df = (
        lines_df.join(record_lines_df, join_keys)
        .withColumn(
            "fault", F.coalesce("fault", F.when(exceeds_limits, stray_quote_msg))
        )
        .groupBy("file_name", first)
        .agg(
            F.array_join(sorted_lines["line"], "\n").alias("line"),
            F.max("fault").alias("fault"),
        )
        .withColumnRenamed("first", "line_no")
    )
    single_line_df = lines_df.join(record_lines_df, join_keys, "left_anti").select(
        *DROP_LINES.columns
    )
    return single_line_df.unionByName(
        scratch.store(multiline_df), allowMissingColumns=True
    )


def _propagate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Make ``opens`` and ``keeps`` cumulative from the start of the window through each segment.

    The flags indicate whether a text segment ends inside quotes when it starts outside (``opens``)
    or inside (``keeps``). Each segment preserves the quote state, toggles it, or resets it to a
    fixed value. The state after a segment is thus the last reset value, with later toggles applied.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens, keeps = F.col("opens"), F.col("keeps")
    flipped = F.col("flipped")
    last_reset = F.last(
        F.when(opens == keeps, opens != flipped), ignorenulls=True
    ).over(running_window)
    return (
        segments_df.withColumn(
            "flipped", F.count_if(opens & ~keeps).over(running_window) % 2 == 1
        )
        .withColumn("reset", last_reset)
        .withColumns(
            {
                "opens": F.coalesce("reset", F.lit(False)) != flipped,
                "keeps": F.coalesce("reset", F.lit(True)) != flipped,
            }
        )
        .drop("flipped", "reset")
    )
