"""Word shingling and min-max hash signatures.

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two unbiased estimates per
permutation, which halves the hashing cost and has slightly lower variance than two independent
minima (Ji et al., "Min-max hash for Jaccard similarity", 2013).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from seatledger.llm.arrays import GOLDEN_RATIO_64, distinct, mix64
from seatledger.llm.texts import Texts, window_hashes

_SHINGLES_PER_STEP = 1024


def shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words produces a single shingle of all its words; a text with no words produces none.
    """
    for chunk in texts.chunks():
        words = chunk.lowercased().words()
        hashes = words.hashes()
        offsets = words.offsets.tolist()
        shingles = window_hashes(hashes, width)
        for start, end in zip(offsets, offsets[1:]):
            if end - start >= width:
                yield distinct(shingles[start : end - width + 1])
            else:
                yield window_hashes(hashes[start:end], end - start) + np.uint64(
                    end - start
                )


@dataclass(frozen=True)
class MinMaxHash:
    """Builds LSH signatures of ``bands * rows`` values: the minima followed by the maxima.

    No band mixes minima and maxima, so the values in a band come from different permutations. With
    the defaults, the false negative rate is about two in a million at similarity 0.75, and lower
    for more similar pairs.
    """

    bands: int = 48
    rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if self.bands < 2 or self.bands % 2 or self.rows < 1:
            raise ValueError("bands must be even and positive, and rows positive")

    @property
    def size(self) -> int:
        return self.bands * self.rows

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with the given similarity share no band."""
        return (1 - similarity**self.rows) ** self.bands

    def least_agreement(self, similarity: float) -> int:
        """Return a lower bound on the number of matching signature values at this similarity.

        Only about one pair in a million falls below the bound.
        """
        stddev = math.sqrt(self.size * similarity * (1 - similarity))
        return max(0, math.floor(self.size * similarity - 5 * stddev))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum and maximum hash of a shingle set under each permutation."""
        multipliers, increments = self._permutations
        maxima = np.zeros(self.size // 2, np.uint32)
        minima = ~maxima
        elements = shingles.astype(np.uint32)
        for start in range(0, len(elements), _SHINGLES_PER_STEP):
            permuted = multipliers * elements[start : start + _SHINGLES_PER_STEP]
            permuted += increments
            np.minimum(minima, permuted.min(axis=1), out=minima)
            np.maximum(maxima, permuted.max(axis=1), out=maxima)
        return np.concatenate([minima, maxima])

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit bucket key per band for each row of ``signatures``."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for values in np.moveaxis(signatures.reshape(-1, self.bands, self.rows), 2, 0):
            keys = mix64(keys * GOLDEN_RATIO_64 + values)
        return keys.view(np.int64)

    @staticmethod
    def sketches(signatures: np.ndarray) -> np.ndarray:
        """Hash each value to a byte. Equal values stay equal, so matches are never undercounted."""
        return ((signatures * GOLDEN_RATIO_64) >> np.uint64(56)).astype(np.uint8)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Affine hash coefficients. Odd multipliers make each map permute the 32-bit integers."""
        shape = (2, self.size // 2, 1)
        coefficients = np.random.default_rng(self.seed).integers(
            2**32, size=shape, dtype=np.uint32
        )
        return coefficients[0] | np.uint32(1), coefficients[1]
