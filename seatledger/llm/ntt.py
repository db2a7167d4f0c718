"""Exact pattern matching of integer blocks in windows, using number-theoretic transforms (NTT).

A block matches at an offset if the sum of squared differences there is zero. That sum equals both
sides' sums of squares minus twice their cross-correlation, which one convolution computes for all
offsets. All arithmetic is modulo primes, so there is no rounding error.
"""

from __future__ import annotations

import numpy as np

# Primes below 2 ** 31 that have roots of unity of order 2 ** 26, each mapped to a primitive root.
_PRIMES = {2_013_265_921: 31, 1_811_939_329: 13, 469_762_049: 3}
MAX_WINDOW = 1 << 26


def occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets at which ``blocks[i]`` occurs in ``windows[i]``.

    The block size must be a power of two, and equals the number of offsets. Windows must be twice
    as long, and values must be from 0 to 2 ** 31. Primes are applied until their product exceeds
    the maximum possible sum, so a sum that is zero modulo each of them is exactly zero.
    """
    if windows.shape[1] > MAX_WINDOW:
        raise ValueError(f"a window may have {MAX_WINDOW} values at most")
    max_sum = (
        blocks.shape[1] * int(max(blocks.max(initial=0), windows.max(initial=0))) ** 2
    )
    is_match = np.ones(blocks.shape, bool)
    for prime in _PRIMES:
        rows = np.flatnonzero(is_match.any(axis=1))
        if not max_sum or not len(rows):
            break
        is_match[rows] &= squared_differences(blocks[rows], windows[rows], prime) == 0
        max_sum //= prime
    return is_match


def squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int
) -> np.ndarray:
    """Return the sum of squared differences per row and offset, modulo one of ``_PRIMES``."""
    size = blocks.shape[1]
    blocks = blocks.astype(np.int64) % prime
    windows = windows.astype(np.int64) % prime
    reversed_blocks = np.hstack([blocks[:, ::-1], np.zeros_like(blocks)])
    spectra = (
        _forward_ntt(reversed_blocks, prime)
        * _forward_ntt(windows.copy(), prime)
        % prime
    )
    correlations = _inverse_ntt(spectra, prime)[:, size - 1 : -1]

    squares = windows * windows % prime
    prefix_sums = squares.cumsum(axis=1)
    window_sum_squares = (
        prefix_sums[:, size - 1 : -1] - prefix_sums[:, :size] + squares[:, :size]
    )
    block_sum_squares = (blocks * blocks % prime).sum(axis=1, keepdims=True)
    return (block_sum_squares + window_sum_squares - 2 * correlations) % prime


def _forward_ntt(rows: np.ndarray, prime: int) -> np.ndarray:
    """Transform each row in place, leaving the bit-reversed order that ``_inverse_ntt`` expects."""
    twiddles = _twiddle_factors(rows.shape[1], prime, 1)
    while len(twiddles):
        low, high = _butterfly_halves(rows, len(twiddles))
        low[:], high[:] = (low + high) % prime, (low - high + prime) * twiddles % prime
        twiddles = twiddles[:-1:2]
    return rows


def _inverse_ntt(rows: np.ndarray, prime: int) -> np.ndarray:
    twiddles = _twiddle_factors(rows.shape[1], prime, -1)
    half_size = 1
    while half_size <= len(twiddles):
        low, high = _butterfly_halves(rows, half_size)
        scaled_high = high * twiddles[:: len(twiddles) // half_size] % prime
        low[:], high[:] = (low + scaled_high) % prime, (
            low - scaled_high + prime
        ) % prime
        half_size *= 2
    return rows * pow(rows.shape[1], -1, prime) % prime


def _butterfly_halves(rows: np.ndarray, half_size: int) -> np.ndarray:
    """Return views of the first and second halves of each group of ``2 * half_size`` values."""
    return rows.reshape(-1, 2, half_size).swapaxes(0, 1)


def _twiddle_factors(order: int, prime: int, direction: int) -> np.ndarray:
    """Return the first ``order // 2`` powers of a root of unity of this order, or its inverse."""
    root = pow(_PRIMES[prime], direction * (prime - 1) // order, prime)
    powers = np.ones(1, np.int64)
    while len(powers) < order // 2:
        powers = np.concatenate(
            [powers, powers * pow(root, len(powers), prime) % prime]
        )
    return powers
