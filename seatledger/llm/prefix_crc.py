"""Compute the CRC-32 of any substring from two prefix CRCs.

A CRC is linear over GF(2): ``crc(a + b) == shift_crcs(crc(a), len(b)) ^ crc(b)``, where shifting by
one byte multiplies by x ** 8 modulo the CRC polynomial. The CRC of ``b`` is therefore the longer
prefix's CRC XORed with the shorter prefix's shifted CRC, so no bytes need to be reread.
"""

from __future__ import annotations

from functools import cache

import numpy as np

# The CRC-32 polynomial in reflected form (lowest power in the highest bit).
_POLYNOMIAL = np.uint32(0xEDB88320)

# Shifts are applied digit by digit in this base, which is also the scan's lane size in bytes.
_DIGIT_BITS = 6
_BASE = 1 << _DIGIT_BITS


class PrefixCrcs:
    """The CRC-32 of every prefix of a byte array, computed in a single scan.

    The bytes are split into lanes that are scanned together with vectorized operations. The per-lane
    CRCs are then combined by recursive doubling to get the CRC of all bytes before each lane.
    """

    def __init__(self, data: np.ndarray):
        lanes = np.pad(data, (0, _BASE - len(data) % _BASE)).reshape(-1, _BASE)
        self._within_lane = np.empty(lanes.T.shape, np.uint32)
        registers = np.full(len(lanes), 0xFFFFFFFF, np.uint32)
        for column, running_crcs in zip(
            np.ascontiguousarray(lanes.T), self._within_lane
        ):
            np.invert(registers, out=running_crcs)
            registers = _shift_one_byte(registers ^ column)
        prefix_crcs, stride = ~registers, 1
        while stride < len(lanes):
            prefix_crcs[stride:] ^= shift_crcs(
                prefix_crcs[:-stride], np.full(len(lanes) - stride, stride * _BASE)
            )
            stride *= 2
        self._before_lane = np.insert(prefix_crcs, 0, 0)

    def up_to(self, positions: np.ndarray) -> np.ndarray:
        """Return the CRC of the bytes before each position."""
        lanes = positions >> _DIGIT_BITS
        offsets = positions & (_BASE - 1)
        return (
            shift_crcs(self._before_lane[lanes], offsets)
            ^ self._within_lane[offsets, lanes]
        )


def between(
    start_crcs: np.ndarray, end_crcs: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the CRCs of substrings from their lengths and the prefix CRCs at both ends."""
    return end_crcs ^ shift_crcs(start_crcs, lengths)


def shift_crcs(crcs: np.ndarray, lengths: np.ndarray, digit: int = 0) -> np.ndarray:
    """Return each CRC's contribution to the combined CRC after ``lengths`` bytes are appended."""
    result = _apply_linear_maps(crcs, _shift_tables(digit), lengths & (_BASE - 1))
    remaining = np.flatnonzero(lengths >= _BASE)
    if len(remaining):
        result[remaining] = shift_crcs(
            result[remaining], lengths[remaining] >> _DIGIT_BITS, digit + 1
        )
    return result


def _apply_linear_maps(
    crcs: np.ndarray, tables: np.ndarray, table_indices: np.ndarray | int
) -> np.ndarray:
    """Apply the selected linear map to each CRC by XORing the table lookups for its four bytes."""
    table_offsets = table_indices * 1024
    result = np.zeros_like(crcs)
    for byte in range(4):
        result ^= tables.ravel()[256 * byte :].take(
            table_offsets + (crcs >> 8 * byte & 0xFF)
        )
    return result


@cache
def _shift_tables(digit: int) -> np.ndarray:
    """Build per-byte lookup tables, where row ``n`` shifts a CRC by ``n * _BASE ** digit`` bytes."""
    rows = [
        np.concatenate(
            [np.arange(256, dtype=np.uint32) << 8 * byte for byte in range(4)]
        )
    ]
    for _ in range(_BASE):
        if digit:
            rows.append(_apply_linear_maps(rows[-1], _shift_tables(digit - 1), _BASE))
        else:
            rows.append(_shift_one_byte(rows[-1]))
    return np.array(rows)


def _shift_one_byte(registers: np.ndarray) -> np.ndarray:
    return _byte_table().take(registers & 0xFF) ^ (registers >> 8)


@cache
def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * _POLYNOMIAL
    return table
