"""Counts and digests of operator outputs, used to compare results across runs."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from seatledger.llm.chat import TAGGED_FORMAT, format_conversations, parse_tagged
from seatledger.llm.fingerprints import fingerprint, fingerprint_similarity
from seatledger.llm.frames import (
    Batches,
    Workspace,
    select_id_and_text,
    map_batches,
    deduplicate_by_id,
    shuffle_partitions,
)
from seatledger.llm.periodic_runs import find_periodic_runs
from seatledger.sources.tables import local_table

_RANGES_PER_PARTITION = 16
_MAX_RANGES = 100_000

_DIGESTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def chat_report(turns: DataFrame) -> DataFrame:
    """Format and materialize all conversations, then hash the stored turns and loss text.

    Malformed rows are handled as in ``format_conversations``. Empty input returns no rows.
    """
    parts = Workspace(turns.sparkSession).store(format_conversations(turns))
    # SHA-256 is sequential, so each conversation's parts must stream through one task in order.
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_batches(
        sorted_parts, _digest_conversations, from_arrow_schema(_DIGESTS).toDDL()
    )


def edit_report(
    docs: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Report each document's fingerprint similarity to its edited text and to the next document.

    ``edit_fn`` builds the edited text from the current and next documents' texts. Documents are
    ordered by id, wrapping from the last to the first, so a single document is compared with
    itself. Null text is treated as empty, and long texts are not truncated. Rows are deduplicated
    by id, keeping the maximum text. Rows with a null id have no next document and are dropped.
    """
    docs = _with_next_text(deduplicate_by_id(select_id_and_text(docs)))
    fingerprints = docs.withColumn(
        "edited", edit_fn(F.col("text"), F.col("next_text"))
    ).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("text").alias("own"),
        fingerprint("edited").alias("changed"),
        fingerprint("next_text").alias("next"),
    )
    return fingerprints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.hex("own").alias("fingerprint"),
        F.hex("changed").alias("edited_fingerprint"),
        fingerprint_similarity("own", "changed").alias("near_edited"),
        fingerprint_similarity("own", "next").alias("near_next"),
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's longest periodic run, with digests of its runs and collapsed text."""
    ranked_runs = F.transform(
        "runs", lambda run: F.struct(-run["length"], run.alias("run"))
    )
    longest_run = F.array_min(ranked_runs)["run"]
    keys = ("start", "length", "period")
    lines = F.transform(
        "runs", lambda run: F.printf(F.lit("%s,%s,%s\n"), *map(run.getField, keys))
    )
    normalized_text = F.trim(F.regexp_replace("text", r"[\t-\r ]{2,}+|[\t-\r]", " "))
    return find_periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(longest_run[name].alias(name) for name in keys),
        F.floor(1000 * longest_run["length"] / longest_run["period"]).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def _digest_conversations(batches: Batches) -> Batches:
    parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
    digests = (
        _digest(conv_id, group)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, 10_000):
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_DIGESTS.names, row)) for row in rows], _DIGESTS
        )


def _digest(conv_id: int | None, parts) -> tuple:
    turns_sha = hashlib.sha256()
    loss_sha = hashlib.sha256()
    n_turns = loss_chars = total_chars = 0
    for part in parts:
        total_chars += len(part["text"])
        for role, text in parse_tagged(part["text"]):
            turns_sha.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = TAGGED_FORMAT.unescape(
                part["text"][span["start"] : span["end"]]
            )
            loss_sha.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_sha.hexdigest(),
        loss_chars,
        loss_sha.hexdigest(),
        total_chars,
    )


def _with_next_text(docs: DataFrame) -> DataFrame:
    """Add the next document's text in id order, wrapping from last to first. Drop null ids.

    Ids are bucketed into quantile ranges, and the first document of each range is copied to the end
    of the previous range. This needs only one shuffle and limits each window partition to a range.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col("doc_id").isNotNull())
    n_ranges = min(_RANGES_PER_PARTITION * shuffle_partitions(spark), _MAX_RANGES)
    probabilities = [i / n_ranges for i in range(n_ranges)]
    quantiles = docs.approxQuantile("doc_id", probabilities, 0.25 / n_ranges)
    splits = [float("-inf"), *sorted({0.0, *quantiles}), float("inf")]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="doc_id", outputCol="range"
    ).transform(docs)
    min_ids = sorted(bucketed_df.groupBy("range").agg(F.min("doc_id")).collect())
    prev_ranges = [(doc_id, min_ids[i - 1][0]) for i, (_, doc_id) in enumerate(min_ids)]
    prev_ranges = F.broadcast(
        local_table(spark, prev_ranges, "doc_id long, earlier_range double")
    )
    exploded_df = bucketed_df.join(prev_ranges, "doc_id", "left").select(
        "doc_id",
        "text",
        F.posexplode(F.array_compact(F.array("range", "earlier_range"))).alias(
            "is_copy", "range"
        ),
    )
    next_text = F.lead("text").over(
        Window.partitionBy("range").orderBy("is_copy", "doc_id")
    )
    return exploded_df.withColumn("next_text", next_text).where("is_copy = 0")
