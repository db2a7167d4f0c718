"""Language-agnostic text features: character, word and repetition statistics."""

from __future__ import annotations

import string

import numpy as np
import zstandard

from seatledger.llm.arrays import run_start_mask, segment_sums
from seatledger.llm.texts import Texts, Words, window_hashes

# Byte classes. Unlisted bytes, such as those of non-ASCII characters, count as lowercase letters.
_BYTE_CLASSES = {
    "small_letters": string.ascii_lowercase,
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": string.whitespace,
    "prose_marks": ".,;:'\"()-",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}

STATISTICS = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "commonest_word",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
    "repeated_runs_of_eight",
    "repeated_lines",
    "compressed_size",
    "word_bytes",
    "line_words",
    "words",
)


def _build_byte_class_table() -> np.ndarray:
    table = np.zeros(256, np.intp)
    for class_id, chars in enumerate(_BYTE_CLASSES.values()):
        table[list(chars.encode())] = class_id
    return table


_BYTE_CLASS_TABLE = _build_byte_class_table()


def text_statistics(texts: Texts) -> np.ndarray:
    """Compute one row of ``STATISTICS`` over each full text. Empty texts produce all zeros.

    Ratios are square-root transformed and the last three features (sizes) are log transformed, so
    that distances are roughly comparable across each feature's range.
    """
    chunk_stats = [_statistics(chunk) for chunk in texts.chunks()]
    return np.concatenate([np.zeros((0, len(STATISTICS))), *chunk_stats])


def _statistics(texts: Texts) -> np.ndarray:
    words = texts.lowercased().words()
    lines = texts.runs(texts.data != ord("\n"))
    hashes = words.hashes()
    n_bytes = np.maximum(texts.sizes, 1)
    n_words = np.maximum(words.counts, 1)
    compressor = zstandard.ZstdCompressor(level=1)
    compressed_sizes = np.array([len(compressor.compress(text)) for text in texts])
    repeated_word_ratio, top_word_ratio = _ngram_repetition_ratios(words, hashes, 1)
    is_consecutive_repeat = ~(run_start_mask(hashes) | run_start_mask(words.owners()))
    ratios = [
        *(_class_counts(texts).T / n_bytes),
        segment_sums(words.sizes <= 3, words.offsets) / n_words,
        segment_sums(words.sizes >= 12, words.offsets) / n_words,
        top_word_ratio,
        segment_sums(is_consecutive_repeat, words.offsets) / n_words,
        repeated_word_ratio,
        _ngram_repetition_ratios(words, hashes, 3)[0],
        _ngram_repetition_ratios(words, hashes, 8)[0],
        _ngram_repetition_ratios(lines, lines.hashes(), 1)[0],
        np.minimum(compressed_sizes, texts.sizes) / n_bytes,
    ]
    sizes = [
        segment_sums(words.sizes, words.offsets) / n_words,
        words.counts / np.maximum(lines.counts, 1),
        words.counts,
    ]
    return np.column_stack([*np.sqrt(ratios), *np.log1p(sizes)])


def _class_counts(texts: Texts) -> np.ndarray:
    n_classes = len(_BYTE_CLASSES)
    bin_idx = np.repeat(np.arange(len(texts)) * n_classes, texts.sizes)
    bin_idx += _BYTE_CLASS_TABLE.take(texts.data)
    return np.bincount(bin_idx, minlength=len(texts) * n_classes).reshape(-1, n_classes)


def _ngram_repetition_ratios(
    words: Words, hashes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two n-gram repetition ratios per text, neither counting first occurrences as repeats.

    The first is the fraction of n-grams that repeat any earlier n-gram. The second is the fraction
    that repeat the most frequent n-gram.
    """
    counts = words.window_counts(n)
    ngram_hashes = window_hashes(hashes, n)[words.window_starts(n)]
    row_bits = np.uint64(len(counts).bit_length())
    row_idx = np.repeat(np.arange(len(counts)), counts)
    keys = np.sort(
        (row_idx.view(np.uint64) << (np.uint64(64) - row_bits))
        | (ngram_hashes >> row_bits)
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    n_repeats = np.diff(np.r_[run_starts, len(keys)]) - 1
    max_repeats = np.zeros_like(counts)
    np.maximum.at(max_repeats, row_idx[run_starts], n_repeats)
    total = np.maximum(counts, 1)
    return (
        np.bincount(row_idx[run_starts], n_repeats, len(counts)) / total,
        max_repeats / total,
    )
