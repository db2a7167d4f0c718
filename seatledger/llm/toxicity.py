"""Tag toxic spans with a conditional random field (CRF) and score whole documents.

The CRF is trained on token labels, taken from annotated spans when available. With only document
labels, training is bootstrapped from *cues*: words and stems that are significantly more frequent
in toxic documents. If many toxic documents contain no cue, training continues with latent tags,
assuming only that toxic documents have at least one toxic token and clean ones have none.

The forward-backward marginals determine the toxic spans. Their sum over a document is converted to
a score by a logistic regression fitted to the document labels.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from seatledger.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    segment_sums,
)
from seatledger.llm.chain_crf import (
    SLOT_BITS,
    ChainCrf,
    WeaklyLabeledBatch,
    TaggedBatch,
    fit_crf,
)
from seatledger.llm.frames import Workspace, select_id_and_text, map_columns
from seatledger.llm.spans import SPANS_TYPE, Spans
from seatledger.llm.texts import LOW_BYTE_MASKS, Texts, Words

log = logging.getLogger(__name__)

# Token features are the word, its stems (prefixes of these byte lengths) and the adjacent words.
_STEM_BYTE_LENGTHS = (4, 5, 6, 7, 8)
_NUM_TOKEN_FEATURES = 1 + len(_STEM_BYTE_LENGTHS)

# Minimum relative risk (toxic vs. clean document frequency) and log-likelihood ratio for a cue.
_CUE_RISK_THRESHOLD = 8.0
_CUE_EVIDENCE_THRESHOLD = 9.0

# Once cues cover this fraction of toxic documents, fitting the rest mostly adds false positives.
_CUE_COVERAGE_THRESHOLD = 0.9

# Every token has a small marginal. Subtract this baseline so length alone cannot inflate the sum.
_BACKGROUND_RATE = 0.02

_TRAINING_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic weights that map a document's summed marginals to its score."""

    tagger: ChainCrf
    document_weights: np.ndarray

    def predict(self, texts: Texts) -> tuple[np.ndarray, Spans]:
        """Return each text's score and its spans of tokens with toxicity probability above 0.5."""
        tokens = _Tokens.of(texts)
        marginals = self.tagger.marginals(tokens.slots, tokens.linked)
        scores = _sigmoid(
            _build_document_features(tokens.words, marginals) @ self.document_weights
        )
        is_toxic = marginals > 0.5
        is_continuation = np.r_[is_toxic & np.roll(is_toxic, 1) & tokens.linked, False]
        is_start = is_toxic & ~is_continuation[:-1]
        is_end = is_toxic & ~is_continuation[1:]
        starts, ends = tokens.character_ranges()
        return scores, Spans(
            tokens.words.owners()[is_start], starts[is_start], ends[is_end]
        )

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct column with the full text's ``score`` and toxic ``spans``.

        Span offsets are in code points. Null text is treated as empty.
        """

        def assess_batch(texts: pa.Array) -> pa.Array:
            results = []
            for chunk in Texts.of(texts).chunks():
                scores, spans = self.predict(chunk)
                fields = [scores, spans.to_column(len(chunk))]
                results.append(pa.StructArray.from_arrays(fields, ["score", "spans"]))
            return pa.concat_arrays(results)

        return map_columns(
            assess_batch, f"struct<score: double, spans: {SPANS_TYPE}>", text
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    spans: str | None = None,
    max_documents: int = 4000,
    max_bytes: int = 5_000_000,
) -> ToxicityModel:
    """Train on a sample of the documents in ``labels`` (``doc_id``, ``label`` of 0 or 1).

    ``spans`` optionally names a column of ``labels`` holding toxic spans, as structs of ``start``
    and ``end`` in code points. Whole texts are sampled by hash, up to ``max_documents`` and
    ``max_bytes`` per label. The sample is reweighted to match the original class distribution.

    Texts are deduplicated, null text is treated as empty, and other columns are ignored. If there
    are no labelled documents, every score is 0.5.
    """
    spans_col = F.col(spans) if spans else F.lit(None).cast(SPANS_TYPE)
    with Workspace(docs.sparkSession) as workspace:
        labels = workspace.store(
            labels.select("doc_id", "label", spans_col.alias("spans"))
        )
        class_counts = labels.agg(
            *(F.count_if(F.col("label") == label) for label in (0, 1))
        ).first()
        sample = _sample_training_rows(docs, labels, max_documents, max_bytes)
    return _fit_model(sample, np.array(class_counts), annotated=spans is not None)


def _fit_model(
    sample: list[Row], class_counts: np.ndarray, annotated: bool
) -> ToxicityModel:
    texts = Texts.of(pa.array([row.text for row in sample], pa.string()))
    labels = np.array([row.label for row in sample], np.int64)
    batches = [_Tokens.of(chunk) for chunk in texts.chunks(_TRAINING_BATCH_BYTES)]
    offsets = lengths_to_offsets([len(tokens.texts) for tokens in batches])
    batch_slices = [
        (tokens, slice(*bounds))
        for tokens, bounds in zip(batches, zip(offsets, offsets[1:]))
    ]

    if annotated:
        tags, weak_batches = [
            _compute_span_mask(tokens, sample[rows]) for tokens, rows in batch_slices
        ], []
    else:
        labelled_batches = [(tokens, labels[rows]) for tokens, rows in batch_slices]
        tags = _tag_cue_tokens(labelled_batches)
        weak_batches = _build_weakly_labelled_batches(labelled_batches, tags)
    tagged_batches = [
        TaggedBatch(tokens.slots, tokens.linked, batch_tags)
        for tokens, batch_tags in zip(batches, tags)
    ]
    tagger = fit_crf(tagged_batches, weak_batches)

    features = np.zeros((len(sample), 3))
    for tokens, rows in batch_slices:
        features[rows] = _build_document_features(
            tokens.words, tagger.marginals(tokens.slots, tokens.linked)
        )
    expected_counts = class_counts * len(sample) / max(class_counts.sum(), 1)
    weights = expected_counts[labels] / np.bincount(labels)[labels]
    return ToxicityModel(tagger, _fit_logistic(features, labels, weights))


class _Tokens(NamedTuple):
    """Runs of letters, digits and non-ASCII characters, with ASCII letters lowercased."""

    texts: Texts
    words: Words
    slots: np.ndarray
    linked: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> _Tokens:
        texts = texts.lowercased()
        letters, digits = (texts.data - np.uint8(ord(base_char)) for base_char in "a0")
        words = texts.runs((texts.data >= 128) | (letters < 26) | (digits < 10))
        hashes = words.hashes()
        linked = np.ones(len(hashes) + 1, bool)
        linked[words.offsets] = False
        prefixes = (
            sliding_uint64(texts.data)[words.starts]
            & LOW_BYTE_MASKS[np.minimum(words.sizes, 8)]
        )
        features = [
            hashes,
            *(mix64(prefixes & LOW_BYTE_MASKS[size]) for size in _STEM_BYTE_LENGTHS),
            np.roll(hashes, 1) * linked[:-1],
            np.roll(hashes, -1) * linked[1:],
        ]
        slots = np.empty((len(features), len(hashes)), np.int32)
        for i, values in enumerate(features):
            slots[i] = ((values + np.uint64(i)) * GOLDEN_RATIO_64) >> np.uint64(
                64 - SLOT_BITS
            )
        return cls(texts, words, slots, linked[:-1])

    def character_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets within its text, in code points."""
        char_offsets = lengths_to_offsets((self.texts.data & 0xC0) != 0x80)
        text_starts = np.repeat(
            char_offsets[self.texts.offsets[:-1]], self.words.counts
        )
        return (
            char_offsets[self.words.starts] - text_starts,
            char_offsets[self.words.ends] - text_starts,
        )


def _sample_training_rows(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> list[Row]:
    """Collect a stratified sample of ``text``, ``label`` and ``spans`` in pseudorandom order."""
    clean, toxic = (
        labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
        for label in (0, 1)
    )
    text_hash = F.xxhash64("text")
    size = F.octet_length("text")
    return (
        select_id_and_text(docs)
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .filter(size <= max_bytes)
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy(text_hash).orderBy("doc_id"))
        )
        .filter("copy = 1")
        .withColumn(
            "spent", F.sum(size).over(Window.partitionBy("label").orderBy(text_hash))
        )
        .filter(F.col("spent") <= max_bytes)
        .orderBy(F.hash("text"), text_hash)
        .select("text", "label", "spans")
        .collect()
    )


def _compute_span_mask(tokens: _Tokens, rows: list[Row]) -> np.ndarray:
    """Return a mask of the tokens that overlap an annotated span in their text."""
    starts, ends = tokens.character_ranges()
    mask = np.zeros(len(starts), bool)
    offsets = tokens.words.offsets
    for row, first, last in zip(rows, offsets, offsets[1:]):
        for span in row.spans or []:
            mask[first:last] |= (starts[first:last] < span.end) & (
                ends[first:last] > span.start
            )
    return mask


def _tag_cue_tokens(batches: list[tuple[_Tokens, np.ndarray]]) -> list[np.ndarray]:
    """Return a mask of cue tokens in toxic documents for each (tokens, document labels) batch."""
    class_counts = np.zeros(2, np.int64)
    doc_freqs = np.zeros((2, 1 << SLOT_BITS), np.int32)
    for tokens, labels in batches:
        pairs = (tokens.words.owners() << SLOT_BITS) | tokens.slots[
            :_NUM_TOKEN_FEATURES
        ]
        doc_idx, slots = np.divmod(distinct(pairs.ravel()), 1 << SLOT_BITS)
        np.add.at(
            doc_freqs.ravel(), (labels[doc_idx] << SLOT_BITS) | slots, np.int32(1)
        )
        class_counts += np.bincount(labels, minlength=2)
    is_cue = (doc_freqs[1] > 1) & class_counts.all()
    observed = doc_freqs[:, is_cue]
    expected = np.outer(class_counts, observed.sum(axis=0)) / max(class_counts.sum(), 1)
    log_likelihood_ratio = (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    relative_risk = (
        observed[1] * class_counts[0] / ((observed[0] + 0.5) * class_counts[1])
    )
    is_cue[is_cue] = (log_likelihood_ratio >= _CUE_EVIDENCE_THRESHOLD) & (
        relative_risk >= _CUE_RISK_THRESHOLD
    )
    return [
        is_cue[tokens.slots[:_NUM_TOKEN_FEATURES]].any(axis=0)
        & (labels[tokens.words.owners()] == 1)
        for tokens, labels in batches
    ]


def _build_weakly_labelled_batches(
    batches: list[tuple[_Tokens, np.ndarray]], tags: list[np.ndarray]
) -> list[WeaklyLabeledBatch]:
    """Return weakly labelled batches, or an empty list if cues cover enough toxic documents."""
    n_toxic = n_covered = 0
    weak_batches = []
    for (tokens, labels), batch_tags in zip(batches, tags):
        doc_idx = tokens.words.owners()
        n_toxic += labels.sum()
        n_covered += len(np.unique(doc_idx[batch_tags]))
        weak_batches.append(
            WeaklyLabeledBatch(tokens.slots, tokens.linked, labels[doc_idx] == 1)
        )
    if n_toxic and not n_covered:
        log.warning("no word stands out in %d toxic documents; label more", n_toxic)
    return weak_batches if n_covered < _CUE_COVERAGE_THRESHOLD * n_toxic else []


def _build_document_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, log expected toxic token count and log length."""
    expected = segment_sums(np.maximum(marginals - _BACKGROUND_RATE, 0), words.offsets)
    columns = [
        np.ones(len(expected)),
        np.log(0.3 + expected),
        np.log1p(words.counts / 100),
    ]
    return np.column_stack(columns)


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression using Newton's method.

    L2 regularization keeps the coefficients finite on separable data.
    """
    l2_penalty = 0.3
    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (labels - probs)) - l2_penalty * coefficients
        hessian = (features.T * (weights * probs * (1 - probs))) @ features
        coefficients += np.linalg.solve(
            hessian + l2_penalty * np.eye(len(gradient)), gradient
        )
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
