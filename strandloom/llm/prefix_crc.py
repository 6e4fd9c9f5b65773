"""Compute the CRC-32 of any substring from prefix CRCs built in a single scan.

A CRC is a polynomial remainder over GF(2), so ``crc(a + b) = shift(crc(a), len(b)) ^ crc(b)``, where
``shift`` multiplies by ``x ** (8 * len(b))``. A substring's CRC is therefore the shifted CRC of the prefix
before it, XORed with the CRC of the prefix that ends with it.
"""

from __future__ import annotations

import numpy as np

# The CRC-32 generator polynomial in reflected form (lowest power first).
_POLYNOMIAL = np.uint32(0xEDB88320)
# Shift distances are split into digits of this many bits. The scan's lane length equals the radix.
_DIGIT_BITS = 6
_LANE = 1 << _DIGIT_BITS


def _append_zero_byte(crcs: np.ndarray) -> np.ndarray:
    for _ in range(8):
        crcs = crcs >> 1 ^ (crcs & 1) * _POLYNOMIAL
    return crcs


def _apply_shift_tables(
    tables: np.ndarray, table_indices: np.ndarray | int, crcs: np.ndarray
) -> np.ndarray:
    """Shift each CRC by XORing the table entries for its four bytes, which works because shifting is linear."""
    crc_bytes = crcs.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)
    offsets = np.int64(4 * 256) * table_indices
    shifted = tables.take(offsets + crc_bytes[:, 0])
    for byte_index in range(1, 4):
        shifted ^= tables[256 * byte_index :].take(offsets + crc_bytes[:, byte_index])
    return shifted


class CrcShifter:
    """Shifts CRCs by arbitrary byte distances, using one lookup table per digit position and value."""

    def __init__(self):
        self._unshifted = np.concatenate(
            [
                np.arange(256, dtype=np.uint32) << 8 * byte_index
                for byte_index in range(4)
            ]
        )
        self._unit = _append_zero_byte(self._unshifted)
        self._digits: list[np.ndarray] = []

    def _tables(self, digit: int) -> np.ndarray:
        while len(self._digits) <= digit:
            tables = [self._unshifted]
            for _ in range(_LANE):
                tables.append(_apply_shift_tables(self._unit, 0, tables[-1]))
            self._unit = tables.pop()
            self._digits.append(np.concatenate(tables))
        return self._digits[digit]

    def shift(
        self, crcs: np.ndarray, distances: np.ndarray, digit: int = 0
    ) -> np.ndarray:
        shifted = _apply_shift_tables(self._tables(digit), distances & _LANE - 1, crcs)
        if len(multi_digit := np.flatnonzero(distances >= _LANE)):
            shifted[multi_digit] = self.shift(
                shifted[multi_digit], distances[multi_digit] >> _DIGIT_BITS, digit + 1
            )
        return shifted


class PrefixCrcs:
    """Provides the CRC-32 of any prefix of a byte array.

    The data is scanned once, vectorized across many short lanes. The CRC of the data preceding a lane is
    combined with the in-lane CRC at lookup time.
    """

    def __init__(self, data: np.ndarray, shifter: CrcShifter):
        lanes = np.pad(data, (0, _LANE - len(data) % _LANE)).reshape(-1, _LANE)
        byte_table = _append_zero_byte(np.arange(256, dtype=np.uint32))
        registers = np.full((_LANE + 1, len(lanes)), 0xFFFFFFFF, np.uint32)
        for previous, current, column in zip(registers, registers[1:], lanes.T):
            np.bitwise_xor(
                byte_table.take(previous.astype(np.uint8) ^ column),
                previous >> 8,
                out=current,
            )
        self._shifter = shifter
        self._in_lane = np.invert(registers, out=registers)
        # Parallel prefix scan: each step doubles the number of lanes that an entry covers.
        self._before_lane = np.append(np.uint32(0), self._in_lane[-1, :-1])
        stride = 1
        while stride < len(lanes):
            preceding_crcs = self._before_lane[:-stride]
            self._before_lane[stride:] ^= shifter.shift(
                preceding_crcs, np.full(len(preceding_crcs), stride), digit=1
            )
            stride *= 2

    def of_prefixes(self, lengths: np.ndarray) -> np.ndarray:
        lane_indices = lengths >> _DIGIT_BITS
        lane_offsets = lengths & _LANE - 1
        lane_crcs = self._in_lane.take(
            lane_offsets * len(self._before_lane) + lane_indices
        )
        return lane_crcs ^ self._shifter.shift(
            self._before_lane.take(lane_indices), lane_offsets
        )
