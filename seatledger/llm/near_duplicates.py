"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Documents that share an LSH band of their min-max signatures are candidates, and every match is
verified on the full shingle sets. Buckets are neither capped nor expanded into pairs:

1. Deduplicate documents with identical shingle sets.
2. Compare each document with one *leader*, the most central document in its buckets. This resolves
   most of a large near-duplicate cluster with one comparison per document.
3. In buckets that are still oversized (e.g. from a page template), use an exact prefix filter to
   find documents that cannot match there, and those that need not be compared with each other.
4. Screen buckets that still contain multiple clusters tile by tile, using signature sketches.
5. Compare the remaining candidates exactly, again in tiles, each returning a spanning forest.
6. Compute connected components over the resulting edges.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatledger.llm.arrays import (
    duplicate_run_mask,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    segment_sums,
)
from seatledger.llm.components import connected_components
from seatledger.llm.frames import (
    Batches,
    Workspace,
    broadcast_if_small,
    select_id_and_text,
    map_batches,
    prefilter_by_keys,
    deduplicate_by_id,
    exclude_doc_ids,
)
from seatledger.llm.minmax_hash import MinMaxHash, shingle_sets
from seatledger.llm.texts import Texts, text_chunks
from seatledger.llm.tiles import map_tiles, plan_tiles

# Block sizes: in documents for sketch comparisons, and in shingles for exact set comparisons.
SKETCHES_PER_BLOCK = 1024
SHINGLES_PER_BLOCK = 500_000

_SIGNATURE_DDL = (
    "doc_id long, n_shingles long, digest binary, buckets array<long>, sketch binary"
)
_LINK = ["doc_id", "other_id"]
_MEMBER = ["group", "doc_id", "label", "passive", "weight"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Match settings: documents match if their shingles' Jaccard similarity is >= ``threshold``.

    Use fewer rows per band for lower thresholds; ``hashing.miss_probability`` gives the false
    negative rate.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    hashing: MinMaxHash = MinMaxHash()

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words positive"
            )

    def sign(self, batches: Batches) -> Batches:
        """Compute each document's shingle count, shingle set digest, LSH buckets and sketch."""
        for rows, texts in text_chunks(batches):
            sets = list(shingle_sets(texts, self.shingle_words))
            signatures = np.array(
                [self.hashing.signature(shingles) for shingles in sets]
            )
            band_offsets = np.arange(len(sets) + 1) * self.hashing.bands
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "buckets": to_list_array(
                        band_offsets, self.hashing.band_keys(signatures).ravel()
                    ),
                    "sketch": [
                        sketch.tobytes() for sketch in self.hashing.sketches(signatures)
                    ],
                }
            )

    def shingles(self, batches: Batches) -> Batches:
        """Explode each document into one row per distinct shingle."""
        for rows, texts in text_chunks(batches):
            sets = list(shingle_sets(texts, self.shingle_words))
            sizes = [len(shingles) for shingles in sets]
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(rows["doc_id"].to_numpy(), sizes),
                    "n_shingles": np.repeat(sizes, sizes),
                    "shingle": np.concatenate(sets).view(np.int64),
                }
            )

    def screen(self, tile: pa.RecordBatch) -> list[tuple]:
        """Return the members whose sketch is close enough to one with a different label."""
        min_matches = self.hashing.least_agreement(self.threshold)
        sketches = Texts.of(tile["sketch"]).data.reshape(len(tile), -1)
        labels = tile["label"].to_numpy()
        is_candidate = np.zeros(len(tile), bool)
        for row in range(tile["is_core"].false_count):
            later_rows = slice(row + 1, None)
            match_counts = (sketches[later_rows] == sketches[row]).sum(
                axis=1, dtype=np.uint16
            )
            is_similar = (match_counts >= min_matches) & (
                labels[later_rows] != labels[row]
            )
            is_candidate[later_rows] |= is_similar
            is_candidate[row] |= is_similar.any()
        columns = ("hub", "doc_id", "label", "passive", "n_shingles")
        return list(zip(*(tile[name].to_numpy()[is_candidate] for name in columns)))

    def links_to_leader(self, tile: pa.RecordBatch) -> list[tuple]:
        """Return verified edges from members to their leader, whose id is the group key."""
        ids = tile["doc_id"].to_numpy()
        index = self._overlaps(tile)
        leaders = np.flatnonzero(ids == tile["group"].to_numpy())
        return [
            (ids[other], ids[row]) for row in leaders for other in index.similar_to(row)
        ]

    def spanning_links(self, tile: pa.RecordBatch) -> list[tuple]:
        """Return verified edges forming a spanning forest of the labels that matches connect."""
        ids = tile["doc_id"].to_numpy()
        index = self._overlaps(tile)
        labels = tile["label"].to_numpy().copy()
        edges = []
        for row in range(tile["is_core"].false_count):
            if (labels == labels[row]).all():
                break
            matches = index.similar_to(row)
            matches = matches[labels[matches] != labels[row]]
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            edges += [(ids[other], ids[row]) for other in matches[first_indices]]
            labels[np.isin(labels, matched_labels)] = labels[row]
        return edges

    def _overlaps(self, tile: pa.RecordBatch) -> _OverlapIndex:
        sets = list(shingle_sets(Texts.of(tile["text"]), self.shingle_words))
        return _OverlapIndex(sets, Fraction(self.threshold).limit_denominator())


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster similar documents and label each with the smallest id in its connected component.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``
    (true if the two ids are equal). Matches have no false positives; see ``MinMaxHash`` for the
    false negative rate.

    Null or blank text has no shingles and never matches. Rows are deduplicated by id, keeping the
    text that sorts last. A row with a null id never matches, has no component and is kept. Texts
    are never truncated, empty input returns no rows, and other columns are ignored.
    """
    return _cluster_documents(deduplicate_by_id(select_id_and_text(docs)), config)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all columns, per document that ``find_near_duplicates`` keeps."""
    docs = deduplicate_by_id(docs)
    return exclude_doc_ids(
        docs,
        _cluster_documents(select_id_and_text(docs), config).filter(~F.col("kept")),
    )


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    with Workspace(docs.sparkSession) as workspace:
        signatures = workspace.store(map_batches(docs, config.sign, _SIGNATURE_DDL))
        valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        exact_duplicates = broadcast_if_small(
            _find_exact_duplicates(valid_signatures, workspace)
        )
        edges = _find_similar_pairs(
            docs,
            valid_signatures.join(exact_duplicates, "doc_id", "left_anti"),
            config,
            workspace,
        )
        components = connected_components(edges, workspace).withColumnRenamed(
            "doc_id", "original"
        )
        component_id = F.coalesce("component_id", "original")
        return Workspace(docs.sparkSession).store(
            signatures.join(exact_duplicates, "doc_id", "left")
            .withColumn("original", F.coalesce("original", "doc_id"))
            .join(broadcast_if_small(components), "original", "left")
            .select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                F.col("doc_id").eqNullSafe(component_id).alias("kept"),
            )
        )


def _find_exact_duplicates(signatures: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each duplicate ``doc_id`` to ``original``, the smallest id with the same shingle set."""
    digest_counts = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    duplicates = signatures.join(
        broadcast_if_small(workspace.store(digest_counts.filter("n > 1"))), "digest"
    )
    return workspace.store(
        duplicates.filter("doc_id != original").select("doc_id", "original")
    )


def _find_similar_pairs(
    docs: DataFrame,
    signatures: DataFrame,
    config: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return verified edges between documents, given the signatures of distinct shingle sets."""
    members = _bucket_members(signatures, workspace)
    doc_leaders = workspace.store(
        members.groupBy("doc_id", "n_shingles").agg(
            F.max(F.struct("centrality", "hub"))["hub"].alias("leader")
        )
    )
    texts = workspace.store(
        docs.join(broadcast_if_small(doc_leaders), "doc_id", "left_semi")
    )

    def verify_candidates(groups: DataFrame, compare_fn) -> DataFrame:
        tile_plan = _plan_comparisons(groups, SHINGLES_PER_BLOCK, workspace)
        return map_tiles(
            tile_plan.join(prefilter_by_keys(texts, groups, "doc_id"), "doc_id"),
            compare_fn,
            _LINK,
        )

    leader_edges = workspace.store(
        verify_candidates(
            workspace.store(_group_by_leader(doc_leaders)), config.links_to_leader
        )
    )
    buckets = workspace.store(
        members.join(broadcast_if_small(leader_edges), "doc_id", "left").select(
            F.col("bucket").alias("group"),
            "doc_id",
            F.coalesce("other_id", "doc_id").alias("label"),
            F.lit(0).alias("passive"),
            F.lit(1).alias("weight"),
            "hub",
            "n_shingles",
        )
    )
    buckets = _prune_large_buckets(buckets, texts, config, workspace)
    sketches = prefilter_by_keys(
        signatures.select("doc_id", "sketch"), doc_leaders, "doc_id"
    )
    tiles = _plan_comparisons(buckets, SKETCHES_PER_BLOCK, workspace).join(
        sketches, "doc_id"
    )
    # Regroup candidates by hub to shuffle fewer copies of each text: most of a pair's buckets
    # have the same hub.
    candidates = map_tiles(tiles, config.screen, _MEMBER)
    return leader_edges.union(
        verify_candidates(workspace.store(candidates.distinct()), config.spanning_links)
    )


def _bucket_members(signatures: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one row per document and shared bucket, with its most central member as ``hub``.

    A document's centrality is the total size of its buckets, which is highest for the original
    of many edited copies.
    """
    doc_buckets = signatures.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = workspace.store(
        doc_buckets.groupBy("bucket").count().filter("count > 1")
    )
    members = workspace.store(
        doc_buckets.join(broadcast_if_small(shared_buckets), "bucket")
    )
    scored_members = members.withColumn(
        "centrality", F.sum("count").over(Window.partitionBy("doc_id"))
    )
    most_central = F.max(F.struct("centrality", F.col("doc_id").alias("hub"))).alias(
        "best"
    )
    hubs = workspace.store(
        scored_members.groupBy("bucket").agg(most_central).select("bucket", "best.*")
    )
    return members.drop("count").join(broadcast_if_small(hubs), "bucket")


def _group_by_leader(doc_leaders: DataFrame) -> DataFrame:
    """Build one comparison group per leader, labelling the leader 0 and its followers 1."""
    followers = doc_leaders.filter("doc_id != leader")
    leader_ids = followers.select(F.col("leader").alias("doc_id")).distinct()
    leaders = doc_leaders.join(leader_ids, "doc_id", "left_semi").withColumn(
        "leader", F.col("doc_id")
    )
    return followers.unionByName(leaders).select(
        F.col("leader").alias("group"),
        "doc_id",
        (F.col("doc_id") != F.col("leader")).cast("long").alias("label"),
        F.lit(0).alias("passive"),
        F.col("n_shingles").alias("weight"),
    )


def _plan_comparisons(
    members: DataFrame, block_weight: int, workspace: Workspace
) -> DataFrame:
    """Run ``plan_tiles`` with one label for all passive members, to skip comparisons among them."""
    label = F.struct(
        "passive", F.when(F.col("passive") == 0, F.col("label")).alias("own")
    )
    relabelled = members.withColumn("own_label", F.col("label")).withColumn(
        "label", label
    )
    tile_plan = plan_tiles(relabelled, block_weight, workspace)
    return tile_plan.drop("label").withColumnRenamed("own_label", "label")


def _prune_large_buckets(
    buckets: DataFrame, texts: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Remove documents from large buckets in which they provably have no match.

    A document in a large bucket is *passive* if it has no edge to a leader and cannot be the
    smaller side of a match among the large-bucket documents. Two passive documents never match,
    whichever bucket they share.
    """
    label_counts = buckets.groupBy("group").agg(
        F.count_distinct("label").alias("labels")
    )
    large_buckets = workspace.store(
        label_counts.filter(F.col("labels") > SKETCHES_PER_BLOCK)
    )
    if large_buckets.isEmpty():
        return buckets
    flagged_buckets = buckets.join(broadcast_if_small(large_buckets), "group", "left")
    large_bucket_docs = workspace.store(
        flagged_buckets.filter("labels IS NOT NULL")
        .select("doc_id", "n_shingles")
        .distinct()
    )
    texts = texts.join(broadcast_if_small(large_bucket_docs), "doc_id", "left_semi")
    doc_flags = workspace.store(
        large_bucket_docs.join(
            _prefix_filter(texts, config, workspace), "doc_id", "left"
        )
    )
    has_own_label = F.col("label") == F.col("doc_id")
    is_passive = (
        F.col("in_crowd") & has_own_label & ~F.col("may_be_smaller").eqNullSafe(True)
    )
    doc_flags = doc_flags.select(
        "doc_id", "may_be_smaller", F.lit(True).alias("in_crowd")
    )
    return workspace.store(
        flagged_buckets.join(broadcast_if_small(doc_flags), "doc_id", "left")
        .filter("labels IS NULL OR may_be_smaller IS NOT NULL")
        .withColumn("passive", is_passive.eqNullSafe(True).cast("int"))
        .select(buckets.columns)
    )


def _prefix_filter(
    texts: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return the documents that may match another in ``texts``, with a ``may_be_smaller`` flag.

    At threshold t, a matching pair's intersection covers at least a fraction t of the larger set
    and 2t / (1 + t) of the smaller. With shingles sorted rarest first, the first shared shingle
    must therefore lie in a prefix of the larger set and in a shorter prefix of the smaller one
    (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
    """
    numerator, denominator = (
        Fraction(config.threshold).limit_denominator().as_integer_ratio()
    )
    shingles = map_batches(
        texts, config.shingles, "doc_id long, n_shingles long, shingle long"
    )
    shared_shingles = workspace.store(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    remaining = F.col("remaining")
    size = F.col("n_shingles")
    prefixes = workspace.store(
        shingles.join(broadcast_if_small(shared_shingles), "shingle")
        .withColumn("remaining", F.row_number().over(frequency_window).cast("long"))
        .filter(denominator * remaining >= numerator * size)
        .select(
            "doc_id",
            "shingle",
            ((denominator + numerator) * remaining >= 2 * numerator * size).alias(
                "early"
            ),
        )
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.count("*").alias("n"), F.max("early").alias("any")
    )
    matched_shingles = broadcast_if_small(
        workspace.store(shingle_stats.filter("n > 1 AND `any`").select("shingle"))
    )
    matched_prefixes = prefixes.join(matched_shingles, "shingle")
    return matched_prefixes.groupBy("doc_id").agg(
        F.max("early").alias("may_be_smaller")
    )


class _OverlapIndex:
    """Index for exact one-to-many set intersections. Shingles unique to one set are not indexed."""

    def __init__(self, sets: list[np.ndarray], threshold: Fraction):
        self._threshold = threshold
        self._sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        is_run_start = run_start_mask(shingles[order])
        is_shared = duplicate_run_mask(is_run_start)
        codes = np.zeros(len(shingles), np.int64)
        codes[order] = np.cumsum(is_run_start & is_shared) * is_shared
        self._offsets = lengths_to_offsets(
            segment_sums(codes > 0, lengths_to_offsets(self._sizes))
        )
        self._codes = codes[codes > 0]
        self._n_codes = codes.max() + 1

    def similar_to(self, row: int) -> np.ndarray:
        """Return the indices of other sets whose similarity to set ``row`` meets the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        query_codes = self._codes[self._offsets[row] : self._offsets[row + 1]]
        if denominator * len(query_codes) < numerator * self._sizes[row]:
            return np.zeros(0, np.int64)
        in_query = np.zeros(self._n_codes, bool)
        in_query[query_codes] = True
        overlap_sizes = segment_sums(in_query.take(self._codes), self._offsets)
        is_similar = denominator * overlap_sizes >= numerator * (
            self._sizes + self._sizes[row] - overlap_sizes
        )
        is_similar[row] = False
        return np.flatnonzero(is_similar)
