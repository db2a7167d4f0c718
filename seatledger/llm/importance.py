"""Sample documents that resemble a target dataset, using importance resampling (DSIR).

The corpus and the target are each modelled as a bag of hashed word n-grams. A document's weight is
its log-likelihood ratio under the two models. Adding Gumbel noise and taking the top-k scores then
samples without replacement, in proportion to the likelihood ratio (Xie et al., "Data selection for
language models via importance resampling", 2023).

Log values are stored as integer millinats, so sums are exact and independent of partitioning.
The texts are scanned twice, to count features and to compute weights, and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.llm.arrays import lengths_to_offsets, segment_sums
from seatledger.llm.frames import (
    Batches,
    Workspace,
    broadcast_if_small,
    select_id_and_text,
    map_batches,
    deduplicate_by_id,
    sum_over_partitions,
)
from seatledger.llm.prefix_crc import PrefixCrcs, between
from seatledger.llm.texts import Texts, text_chunks
from seatledger.operators.numbering import with_row_number

# Bounds memory use: the model and every task each hold one value per bucket.
MAX_BUCKETS = 1 << 22

_MILLINATS_PER_NAT = 1000


@dataclass(frozen=True)
class HashedNgrams:
    """A featurizer that hashes n-grams of 1 to ``max_words`` words into buckets by CRC-32.

    A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
    The words of an n-gram are joined by a single space, regardless of the original separator.
    """

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"max_words must be positive, and n_buckets from 1 to {MAX_BUCKETS}"
            )

    def buckets(self, texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram bucket ids and per-text n-gram counts for n from 1 to ``max_words``."""
        texts = texts.lowercased()
        data = texts.data
        is_word_byte = (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data > 127)
        )
        words = texts.runs(is_word_byte)
        offsets = lengths_to_offsets(words.sizes + 1)
        starts, ends = offsets[:-1], offsets[1:] - 1
        normalised = np.full(offsets[-1], ord(" "), np.uint8)
        output_mask = np.ones(offsets[-1], bool)
        output_mask[ends] = False
        normalised[output_mask] = data[is_word_byte]

        prefix_crcs = PrefixCrcs(normalised)
        start_crcs = prefix_crcs.up_to(starts)
        end_crcs = prefix_crcs.up_to(ends)
        for ngram_size in range(1, self.max_words + 1):
            first = words.window_starts(ngram_size)
            last = first + ngram_size - 1
            crcs = between(
                start_crcs[first], end_crcs[last], ends[last] - starts[first]
            )
            yield crcs % self.n_buckets, words.window_counts(ngram_size)

    def count(self, df: DataFrame) -> np.ndarray:
        """Count the features per bucket over the full ``text`` of all rows."""

        def count_batch(batch: pa.RecordBatch) -> np.ndarray:
            hashed = (
                pair
                for texts in Texts.of(batch[0]).chunks()
                for pair in self.buckets(texts)
            )
            return sum(
                np.bincount(buckets, minlength=self.n_buckets) for buckets, _ in hashed
            )

        texts = df.select(F.col("text").cast("string"))
        return sum_over_partitions(texts, count_batch, (self.n_buckets,))


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket target-to-corpus log ratios, stored in ``gains`` as millinats, rounded down."""

    features: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls, corpus: DataFrame, target: DataFrame, features: HashedNgrams
    ) -> ImportanceModel:
        """Fit on all corpus and target texts. Add-one smoothing allows either to be empty."""
        corpus_counts = features.count(corpus) + 1
        target_counts = features.count(target) + 1
        ratios = (
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
        return cls(
            features, np.floor(_MILLINATS_PER_NAT * np.log(ratios)).astype(np.int64)
        )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``n_features`` and log-ratio ``weight``."""
        schema = "doc_id long, n_words long, n_features long, weight long"
        return map_batches(select_id_and_text(docs), self._weights, schema)

    def _weights(self, batches: Batches) -> Batches:
        for batch, texts in text_chunks(batches):
            counts, weights = [], []
            for buckets, ngram_counts in self.features.buckets(texts):
                counts.append(ngram_counts)
                weights.append(
                    segment_sums(
                        self.gains.take(buckets), lengths_to_offsets(ngram_counts)
                    )
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": counts[0],
                    "n_features": sum(counts),
                    "weight": sum(weights),
                }
            )


@dataclass(frozen=True)
class SamplingConfig:
    """Settings to sample ``percent`` (rounded down) of the documents with ``min_words`` or more."""

    percent: float = 10
    min_words: int = 20
    seed: int = 0
    features: HashedNgrams = HashedNgrams()

    def __post_init__(self):
        if not 0 <= self.percent <= 100:
            raise ValueError("percent must be from 0 to 100")


def rank_by_importance(
    docs: DataFrame, target: DataFrame, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Score every document against the ``text`` column of ``target`` and rank the sampled ones.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` (the weight plus noise
    determined only by the seed and the id) and ``rank``. Ranks start at 1 in descending score order,
    with ties broken by ascending id, and are null for documents that are not sampled.

    Null or empty text has no features and weight 0, and long texts are not truncated. Rows are
    deduplicated by id, keeping the text that sorts last. Rows with a null id are counted and
    weighted, but have a null score and are never sampled. An empty corpus returns no rows, and an
    empty target favours rare features. Other columns are ignored.
    """
    return _compute_ranks(deduplicate_by_id(select_id_and_text(docs)), target, config)


def resample(
    docs: DataFrame, target: DataFrame, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return one row, with all columns, for each document sampled by ``rank_by_importance``."""
    docs = deduplicate_by_id(docs)
    sampled_ids = (
        _compute_ranks(docs, target, config).filter("rank IS NOT NULL").select("doc_id")
    )
    sampled_ids = Workspace(docs.sparkSession).store(sampled_ids)
    return docs.join(
        broadcast_if_small(sampled_ids),
        docs["doc_id"] == sampled_ids["doc_id"],
        "left_semi",
    )


def _compute_ranks(
    docs: DataFrame, target: DataFrame, config: SamplingConfig
) -> DataFrame:
    weighted = ImportanceModel.fit(docs, target, config.features).weigh(docs)
    with Workspace(docs.sparkSession) as workspace:
        scored = workspace.store(
            weighted.withColumn("score", F.col("weight") + _gumbel_noise(config.seed))
        )
        is_eligible = (F.col("n_words") >= config.min_words) & F.col(
            "score"
        ).isNotNull()
        sample_size = (
            scored.filter(is_eligible).count() * Fraction(str(config.percent)) // 100
        )
        sort_order = [F.desc(is_eligible), F.desc("score"), "doc_id"]
        ranked = with_row_number(
            scored, "rank", sort_order, Workspace(docs.sparkSession)
        )
    return ranked.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2**32
    return F.floor(-_MILLINATS_PER_NAT * F.log(-F.log(uniform)))
