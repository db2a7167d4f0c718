"""Corpus operators with their production settings, exposed as functions of ``(spark, folder)``.

The folder contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``. For
operators that produce text or files, the queries return counts and digests for comparing runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.llm.decontamination import measure_contamination
from seatledger.llm.frames import Workspace
from seatledger.llm.importance import SamplingConfig, HashedNgrams, rank_by_importance
from seatledger.llm.labels import held_out, training_labels
from seatledger.llm.mixing import MixtureConfig, mix_sources
from seatledger.llm.near_duplicates import find_near_duplicates
from seatledger.llm.quality import KEEP_THRESHOLD, fit_quality
from seatledger.llm.substring_dedup import remove_repeated_words
from seatledger.llm.suffix_dedup import remove_repeated_bytes
from seatledger.llm.token_store import write_tokens
from seatledger.llm.toxicity import fit_toxicity
from seatledger.llm.url_filter import ALLOW, BLOCK, classify_urls, parse_rules
from seatledger.sources.files import literal_path
from seatledger.sources.tables import local_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# Sample as many tokens as the corpus contains, reducing source imbalance by at least 75%.
EVENING_OUT = MixtureConfig(
    budget=1.0, target_entropy=0.98, max_epochs=2.0, gap_closed=0.75
)

URL_RULES = [
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
]

BENCHMARK_DRAW = SamplingConfig(
    percent=10, min_words=20, seed=2024, features=HashedNgrams(max_words=1)
)


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{folder}/{name}.parquet"))


def write_and_verify_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and return its ``checksums``, read back from the files.

    ``output`` defaults to a scratch directory that exists for the lifetime of the application.
    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output = output or f"{Workspace(docs.sparkSession).folder}/tokens"
    return write_tokens(docs, output, tokenizer_path, END_ID).checksums()


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files and return each document's location, length and checksum."""
    return write_and_verify_tokens(read_input(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_input(spark, folder, "documents")
    model = fit_quality(
        docs, training_labels(read_input(spark, folder, "labels"), "quality")
    )
    scored_docs = docs.select(
        "doc_id", held_out().alias("held_out"), model.score().alias("score")
    )
    return scored_docs.withColumn("predicted", _binarize_score(KEEP_THRESHOLD))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and summarize matched items."""
    docs, benchmark = (
        read_input(spark, folder, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return find_near_duplicates(read_input(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans as comma-separated ``start-end``."""
    docs = read_input(spark, folder, "documents")
    model = fit_toxicity(
        docs, training_labels(read_input(spark, folder, "labels"), "toxic")
    )
    scored_docs = docs.select("doc_id", model.assess().alias("found")).select(
        "doc_id", "found.*"
    )
    offsets = F.transform(
        "spans", lambda span: F.concat_ws("-", span["start"], span["end"])
    )
    return scored_docs.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        _binarize_score(0.5).alias("predicted"),
        F.array_join(offsets, ",").alias("offsets"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    return remove_repeated_bytes(read_input(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 20-word sequences that occurred earlier."""
    return remove_repeated_words(read_input(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents using ``EVENING_OUT``, with one row for each epoch a document appears in."""
    return mix_sources(read_input(spark, folder, "documents"), EVENING_OUT)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict."""
    rules = parse_rules(local_table(spark, URL_RULES, "verdict string, entry string"))
    pages = read_input(spark, folder, "pages").select("page_id", "url")
    return classify_urls(pages, rules).drop("url")


def importance_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if sampled."""
    docs, benchmark = (
        read_input(spark, folder, name) for name in ("documents", "benchmark")
    )
    return rank_by_importance(docs, benchmark, BENCHMARK_DRAW).drop("n_words")


def _binarize_score(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int")
