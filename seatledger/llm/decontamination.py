"""Detect benchmark contamination in training documents by phrase search in a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.llm.frames import Workspace, broadcast_if_small, exclude_doc_ids
from seatledger.llm.postings import PositionalIndex, extract_terms

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: float = MIN_HIT_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Build a temporary index and run ``measure_indexed_contamination`` on it."""
    with Workspace(docs.sparkSession) as workspace:
        index = PositionalIndex.build(docs, f"{workspace.folder}/index")
        report = measure_indexed_contamination(
            index, benchmark, window, min_percent, slop
        )
        return Workspace(docs.sparkSession).store(report)


def measure_indexed_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: float = MIN_HIT_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed document's n-gram overlap with a benchmark (``item_id``, ``text``).

    Searches for every n-gram of ``window`` words in an item, or the whole item if it is shorter. A
    document word is a hit if any match covers it. Returns ``doc_id``, ``n_words``, ``n_hit``,
    ``item_ids`` (the matched item ids as sorted strings) and ``contaminated``, which is true if
    there are hits and they make up at least ``min_percent`` of the words.

    ``slop`` lets each word of an n-gram be displaced by up to that many positions, to tolerate
    insertions and transpositions. Such a match covers the positions the exact n-gram would occupy.

    Items without words match nothing. Duplicate items count once, and rows that share an
    ``item_id`` are treated as one item. Items with a null id produce hits but are not listed.
    """
    ngrams = Workspace(benchmark.sparkSession).store(
        _benchmark_windows(benchmark, window)
    )
    matches = index.search(ngrams.select("phrase_id", "terms").distinct(), slop)
    phrase_items = broadcast_if_small(ngrams.drop("terms"))
    # Aggregate to one row per document and phrase before joining to the items that share the phrase.
    match_starts = matches.groupBy("doc_id", "phrase_id").agg(
        F.collect_list("start").alias("starts")
    )
    match_ranges = F.transform(
        "starts", lambda start: F.sequence(start, start + F.col("length") - 1)
    )
    hit_positions = F.flatten(F.collect_set(F.array_distinct(F.flatten(match_ranges))))
    hits = (
        match_starts.join(phrase_items, "phrase_id")
        .groupBy("doc_id")
        .agg(
            F.size(F.array_distinct(hit_positions)).cast("long").alias("n_covered"),
            F.min(F.array_min("starts")).alias("start"),
            F.max(F.array_max("starts") + F.col("length")).alias("end"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    n_before_start = -F.col("start")
    n_past_end = F.col("end") - F.col("n_words")
    n_out_of_bounds = F.greatest(n_before_start, F.lit(0)) + F.greatest(
        n_past_end, F.lit(0)
    )
    n_hit = F.coalesce(F.col("n_covered") - n_out_of_bounds, F.lit(0))
    doc_lengths = index.lengths()
    return doc_lengths.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by ``measure_contamination``, preserving all columns."""
    return exclude_doc_ids(
        docs, measure_contamination(docs, benchmark, **options).filter("contaminated")
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct n-grams. Equal ones share a ``phrase_id`` and are queried once."""
    if window < 1:
        raise ValueError("window must be positive")
    items = benchmark.select(
        F.col("item_id").cast("string"), extract_terms("text").alias("terms")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - window + 1, F.lit(1)))
    ngrams = F.transform(starts, lambda start: F.slice("terms", start, window))
    return (
        items.filter(F.size("terms") > 0)
        .select("item_id", F.explode(ngrams).alias("terms"))
        .distinct()
        .withColumns({"phrase_id": F.xxhash64("terms"), "length": F.size("terms")})
    )
