"""Additive fingerprints that hash a text as a multiset of paragraphs.

Each paragraph is hashed to a vector of 224 integers, and a text's fingerprint is the sum of its
paragraph vectors modulo 2 ** 32. As a result, paragraph order does not matter but multiplicity
does; edits can be applied incrementally without reading the rest of the text; and a corpus
fingerprint is the sum of its document fingerprints.

The first 32 lanes hash the whole paragraph. They make accidental collisions negligible, but are too
few to resist deliberate collision attacks. The other 192 are a count sketch of its shingles: each
word, together with the next two in the paragraph, adds 1 or -1 to one lane. A paragraph is
therefore weighted by its word count, and an edit leaves most of its vector unchanged. The angle
between two sketches estimates the angle between the texts' shingle count vectors to about 0.07 at
any length, provided no shingle occurs 2 ** 31 times.

A paragraph is a single line, without normalization. Empty lines are ignored, and null text is
treated as empty. The column functions are row-wise, so they preserve all rows and other columns.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.llm.arrays import GOLDEN_RATIO_64, mix64, run_start_mask
from seatledger.llm.frames import map_columns, sum_over_partitions
from seatledger.llm.texts import Texts, Words

WIDE_LANES = 32
SKETCH_LANES = 192
LANES = WIDE_LANES + SKETCH_LANES
PHRASE_WORDS = 3

_LANE = np.dtype("<u4")
_BYTES = LANES * _LANE.itemsize
_WIDE_BYTES = WIDE_LANES * _LANE.itemsize
_PARAGRAPHS_PER_STEP = 4096


def fingerprint(text: Column | str) -> Column:
    """Compute a text's 896-byte fingerprint, which is all zeros if it has no paragraphs."""
    return map_columns(
        lambda texts: _encode_fingerprints(_fingerprint_vectors(Texts.of(texts))),
        "binary",
        text,
    )


def edited(
    base_fingerprint: Column | str, inserted: Column | str, deleted: Column | str
) -> Column:
    """Update a fingerprint by adding the ``inserted`` paragraphs and removing the ``deleted`` ones."""

    def apply_edits(
        fingerprints: pa.Array, insertions: pa.Array, deletions: pa.Array
    ) -> pa.Array:
        return _encode_fingerprints(
            _decode_fingerprints(fingerprints)
            + _fingerprint_vectors(Texts.of(insertions))
            - _fingerprint_vectors(Texts.of(deletions))
        )

    return map_columns(apply_edits, "binary", base_fingerprint, inserted, deleted)


def fingerprint_similarity(left_col: Column | str, right_col: Column | str) -> Column:
    """Estimate the cosine similarity (0 to 1) of two texts' shingles from their fingerprints.

    Equal fingerprints score exactly 1. Null is treated as the fingerprint of an empty text.
    """

    def estimate_cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        left, right = _decode_fingerprints(left), _decode_fingerprints(right)
        a, b = (
            lanes[:, WIDE_LANES:].astype(np.int32).astype(float)
            for lanes in (left, right)
        )
        norms = np.sqrt(np.vecdot(a, a) * np.vecdot(b, b))
        estimate = np.clip(np.vecdot(a, b) / np.maximum(norms, 1), 0, 1)
        return pa.array(np.where((left == right).all(axis=1), 1.0, estimate))

    return map_columns(estimate_cosine, "double", left_col, right_col)


def corpus_fingerprint(docs: DataFrame, text_col: str = "text") -> bytes:
    """Compute one fingerprint over all rows, independent of row order and partitioning."""
    total = sum_over_partitions(
        docs.select(F.col(text_col).alias("text")),
        lambda batch: _fingerprint_vectors(Texts.of(batch["text"])).sum(
            axis=0, dtype=_LANE
        ),
        (LANES,),
        _LANE,
    )
    return total.tobytes()


def _fingerprint_vectors(texts: Texts) -> np.ndarray:
    chunk_vectors = [np.zeros((0, LANES), _LANE)]
    for chunk in texts.chunks():
        paragraphs = chunk.runs(chunk.data != ord("\n"))
        chunk_vectors.append(
            np.hstack([_wide_sums(paragraphs), _sketches(chunk.words(), paragraphs)])
        )
    return np.concatenate(chunk_vectors)


def _wide_sums(paragraphs: Words) -> np.ndarray:
    totals = np.zeros((len(paragraphs.counts), WIDE_LANES), _LANE)
    text_indices = paragraphs.owners()
    data = paragraphs.data.data
    for start in range(0, len(text_indices), _PARAGRAPHS_PER_STEP):
        batch = slice(start, start + _PARAGRAPHS_PER_STEP)
        spans = map(
            slice, paragraphs.starts[batch].tolist(), paragraphs.ends[batch].tolist()
        )
        digests = [hashlib.shake_128(data[span]).digest(_WIDE_BYTES) for span in spans]
        vectors = np.frombuffer(b"".join(digests), _LANE).reshape(-1, WIDE_LANES)
        run_starts = np.flatnonzero(run_start_mask(text_indices[batch]))
        totals[text_indices[batch][run_starts]] += np.add.reduceat(
            vectors, run_starts, dtype=_LANE
        )
    return totals


def _sketches(words: Words, paragraphs: Words) -> np.ndarray:
    """Build each text's count sketch. Shingles never cross paragraphs, so sketches are additive."""
    shingles = hashes = words.hashes()
    paragraph_ends = np.searchsorted(words.starts, paragraphs.ends)
    remaining = np.repeat(
        paragraph_ends, np.diff(paragraph_ends, prepend=0)
    ) - np.arange(len(hashes))
    for shift in range(1, PHRASE_WORDS):
        shingles = mix64(
            shingles * GOLDEN_RATIO_64 + np.roll(hashes, -shift) * (shift < remaining)
        )
    lanes = (shingles >> np.uint64(32)).astype(np.uint32) % SKETCH_LANES
    signs = (shingles & np.uint64(1)) * 2.0 - 1
    n_bins = len(words.counts) * SKETCH_LANES
    totals = np.bincount(words.owners() * SKETCH_LANES + lanes, signs, n_bins)
    return totals.astype(np.int64).astype(_LANE).reshape(-1, SKETCH_LANES)


def _decode_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    return (
        Texts.of(fingerprints.fill_null(bytes(_BYTES)))
        .data.view(_LANE)
        .reshape(len(fingerprints), LANES)
    )


def _encode_fingerprints(lanes: np.ndarray) -> pa.Array:
    return Texts(
        lanes.view(np.uint8).ravel(), np.arange(len(lanes) + 1) * _BYTES
    ).to_arrow()
