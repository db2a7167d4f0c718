"""Positional inverted index over a corpus, with phrase and proximity search.

Everything here is DataFrame code that runs in the JVM. The index is bucketed by document: each task
writes the postings for its own documents, sorted by term, so even the most frequent term's posting
list is spread across all files. Postings are never shuffled to build the index or to verify a
match. Instead, candidate positions are shuffled to the shard (bucket) that holds their document.

A term is the 64-bit hash of a word, and a phrase is an array of terms.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatledger.llm.frames import (
    Workspace,
    broadcast_if_small,
    holding,
    select_id_and_text,
    prefilter_by_keys,
    deduplicate_by_id,
    shuffle_partitions,
)
from seatledger.sources.files import Files, literal_path

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"

# Sentinel appended to each document. The position of its posting is the document's word count.
_END_WORD = ""

_MATCH_KEY = ["phrase_id", "doc_id", "start"]

# During the sort, postings take ten times the space of their text. Repartitioning the texts into
# small shards first moves fewer bytes than spilling the postings of a whole input block would.
_SHARDS_PER_SHUFFLE_PARTITION = 3

# Without concurrent writers, Spark sorts by bucket first, even though each task has only one.
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# When enabled, a join with more keys than just ``doc_id`` ignores the bucketing.
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"
# When enabled, a table's location is interpreted as a glob pattern.
_GLOB_PATHS_OPTION = "__globPaths__"


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into an ordered array of terms. Null text gives an empty array."""
    return F.transform(_words(text), _hash_term)


@dataclass(frozen=True)
class PositionalIndex:
    """Inverted index that records the position of every word in a corpus.

    ``postings`` has one row of ``term``, ``doc_id`` and ``position`` per word occurrence.
    ``frequencies`` has one row per ``term`` with the ``count`` of its postings.
    """

    postings: DataFrame
    frequencies: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Build a full-text index in a new directory. Only ASCII letters are lowercased.

        Null text has no words. Rows are deduplicated by id, keeping the maximum text. A row with a
        null id has a length but never matches. Other columns are ignored, and empty input produces
        an index with no matches.
        """
        spark = docs.sparkSession
        words = F.concat(_words("text"), F.array(F.lit(_END_WORD)))
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        n_shards = min(
            _SHARDS_PER_SHUFFLE_PARTITION * shuffle_partitions(spark), max_buckets
        )
        sharded_docs = deduplicate_by_id(select_id_and_text(docs)).repartition(
            n_shards, "doc_id"
        )
        word_positions = sharded_docs.select(
            "doc_id", F.posexplode(words).alias("position", "word")
        )
        postings = word_positions.select(
            _hash_term(F.col("word")).alias("term"), "doc_id", "position"
        )
        path = Files(spark).qualified(path)
        writer = postings.sortWithinPartitions("term").write.bucketBy(
            n_shards, "doc_id"
        )
        with _temporary_table(spark) as table, holding(spark, _MAX_WRITERS_CONF, "2"):
            options = {
                "path": f"{path}/postings",
                "compression": "zstd",
                _GLOB_PATHS_OPTION: "false",
            }
            writer.saveAsTable(table, "parquet", **options)
        frequencies = (
            _read_bucketed_postings(spark, f"{path}/postings", n_shards)
            .groupBy("term")
            .count()
        )
        frequencies.write.parquet(f"{path}/frequencies")
        # Write the layout last so that an incomplete index cannot be opened.
        spark.sql(f"SELECT {n_shards} AS n_shards").write.parquet(f"{path}/layout")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an index written by ``build`` in this or another session."""

        def read_table(name: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(literal_path(f"{path}/{name}"))

        (n_shards,) = read_table("layout", "n_shards int").first()
        postings = _read_bucketed_postings(
            spark, Files(spark).qualified(f"{path}/postings"), n_shards
        )
        return cls(postings, read_table("frequencies", "term long, count long"))

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every document."""
        sentinels = self.postings.filter(F.col("term") == _hash_term(F.lit(_END_WORD)))
        return sentinels.select(
            "doc_id", F.col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of each phrase, given as rows of a unique ``phrase_id`` and ``terms``.

        A match is a posting of the phrase's rarest term for which every other term occurs within
        ``slop`` words of its expected position, with no two terms sharing a position.
        Returns ``phrase_id``, ``doc_id``, ``start`` (the expected position of the first term) and
        ``distance``, the maximum displacement of any term. An exact match has distance 0.

        An empty phrase matches nothing. The posting lists of the two rarest terms are intersected
        first, and the other lists are then probed only at the resulting candidate positions.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        spark = phrases.sparkSession
        with Workspace(spark) as workspace:
            phrase_terms, vocabulary = self._slots_by_rarity(phrases, workspace)
            candidates = workspace.store(self._leads(phrase_terms, slop))
            doc_ids = workspace.store(candidates.select("doc_id").distinct())
            postings = prefilter_by_keys(
                prefilter_by_keys(self.postings, doc_ids, "doc_id"), vocabulary, "term"
            )
            with holding(spark, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"):
                return Workspace(spark).store(
                    _verify_candidates(candidates, phrase_terms, postings, slop)
                )

    def _leads(self, phrase_terms: DataFrame, slop: int) -> DataFrame:
        """Find candidates by intersecting the offset-adjusted postings of the two rarest terms."""
        return (
            self.postings.join(
                broadcast_if_small(phrase_terms.filter("rarity <= 2")), "term"
            )
            .select("*", _explode_shifts(slop))
            .filter("rarity = 2 OR shift = 0")
            .withColumn("start", F.col("position") - F.col("offset") - F.col("shift"))
            .groupBy(*_MATCH_KEY, "length")
            .agg(F.bit_count(F.bit_or("rarity")).alias("lists"))
            .filter("lists = least(length, 2)")
            .select(_MATCH_KEY)
        )

    def _slots_by_rarity(
        self, phrases: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Return each phrase's terms ranked by ascending corpus frequency, and the distinct terms."""
        terms = F.posexplode("terms").alias("offset", "term")
        phrase_terms = phrases.select(
            "phrase_id", F.size("terms").alias("length"), terms
        )
        vocabulary = workspace.store(phrase_terms.select("term").distinct())
        frequencies = broadcast_if_small(
            workspace.store(prefilter_by_keys(self.frequencies, vocabulary, "term"))
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        ranked_terms = phrase_terms.join(frequencies, "term", "left").select(
            *phrase_terms.columns, F.row_number().over(rarity_window).alias("rarity")
        )
        return workspace.store(ranked_terms), vocabulary


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit.

    Spark supports bucketing only for tables. The data files remain after the drop.
    """
    name = f"postings_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _read_bucketed_postings(spark: SparkSession, path: str, n_shards: int) -> DataFrame:
    """Read stored postings as a table bucketed by ``doc_id``."""
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} (term long, doc_id long, position int) USING parquet"
            f" CLUSTERED BY (doc_id) INTO {n_shards} BUCKETS"
            f" OPTIONS ('{_GLOB_PATHS_OPTION}' 'false') LOCATION :folder",
            args={"folder": path},
        )
        return spark.table(table)


def _explode_shifts(slop: int) -> Column:
    return F.explode(F.sequence(F.lit(-slop), F.lit(slop))).alias("shift")


def _verify_candidates(
    candidates: DataFrame, phrase_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return the candidates where every term of the phrase matches, with their ``distance``."""
    probes = (
        candidates.join(broadcast_if_small(phrase_terms), "phrase_id")
        .select("*", _explode_shifts(slop))
        .withColumn("position", F.col("start") + F.col("offset") + F.col("shift"))
    )
    hits = postings.join(probes, ["doc_id", "position", "term"])
    return (
        _align_terms(hits, [*_MATCH_KEY, "length"], slop)
        .groupBy(*_MATCH_KEY, "length")
        .agg(F.sum("slots").alias("terms"), F.max("distance").alias("distance"))
        .filter("terms = length")
        .select(*_MATCH_KEY, "distance")
    )


def _align_terms(hits: DataFrame, candidate_key: list[str], slop: int) -> DataFrame:
    """Compute the matched offset count (``slots``) and minimum ``distance`` per candidate and term.

    Each phrase offset needs a distinct document position. Greedily assigning each offset, in order,
    to the first available position in range is optimal. A term is dropped if its offsets cannot all
    be assigned.
    """
    if not slop:
        return hits.withColumns({"slots": F.lit(1), "distance": F.lit(0)})

    def can_align_within(max_distance: Column) -> Column:
        def find_next_position(previous: Column, offset: Column) -> Column:
            available = F.filter(
                "words",
                lambda word: (word > previous) & (F.abs(word - offset) <= max_distance),
            )
            return F.array_min(available)

        return F.aggregate("offsets", F.lit(-slop - 1), find_next_position).isNotNull()

    term_hits = hits.groupBy(*candidate_key, "term").agg(
        F.sort_array(F.collect_set("offset")).alias("offsets"),
        F.collect_set(F.col("offset") + F.col("shift")).alias("words"),
    )
    distance = F.array_min(
        F.filter(F.sequence(F.lit(0), F.lit(slop)), can_align_within)
    )
    aligned_terms = term_hits.withColumns(
        {"slots": F.size("offsets"), "distance": distance}
    )
    return aligned_terms.dropna(subset="distance")


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def _hash_term(word: Column) -> Column:
    # ``lower`` is equivalent to ``translate`` on ASCII input, and much faster.
    is_ascii = F.octet_length(word) == F.length(word)
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.xxhash64(F.when(is_ascii, F.lower(word)).otherwise(translated))
