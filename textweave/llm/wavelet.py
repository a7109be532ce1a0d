"""Wavelet matrix: a sequence of integers as one bit plane per binary digit.

Each plane stores one digit of every value, and the values are stably split by that digit
before the next plane is written.  Counting ones before a position is enough to read any
value, to count a symbol before a position and to find its k-th occurrence.
"""

from __future__ import annotations

import numpy as np

WORD = 64


class WaveletMatrix:
    """All positions and symbols are numpy arrays, so one call answers many queries."""

    def __init__(self, planes: np.ndarray, length: int):
        """planes: for each digit, highest first, its bits packed into 64-bit words."""
        self.planes, self.length, self.digits = planes, length, len(planes)
        ones = np.bitwise_count(planes).astype(np.int64)
        self.before = np.zeros((self.digits, planes.shape[1] + 1), dtype=np.int64)
        np.cumsum(ones, axis=1, out=self.before[:, 1:])
        self.zeros = length - self.before[:, -1]

    @classmethod
    def build(cls, values: np.ndarray, digits: int) -> WaveletMatrix:
        """values: unsigned integers below 2 ** digits."""
        n = len(values)
        planes = np.zeros((digits, -(-n // WORD) + 1), dtype=np.uint64)
        for level in range(digits):
            ones = (values & values.dtype.type(1 << (digits - 1 - level))) != 0
            packed = np.packbits(ones, bitorder="little")
            planes[level].view(np.uint8)[:len(packed)] = packed
            values = np.concatenate([values[~ones], values[ones]])
        return cls(planes, n)

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level].view(np.uint8), count=self.length, bitorder="little").view(bool)

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if self.digits <= 16 else np.uint32
        values = np.zeros(self.length, dtype=kind)
        for level in range(self.digits - 1, -1, -1):
            ones = self._bits(level)
            above = np.empty_like(values)
            above[~ones] = values[:self.zeros[level]]
            above[ones] = values[self.zeros[level]:] | kind(1 << (self.digits - 1 - level))
            values = above
        return values

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each position."""
        word, bit = at // WORD, (at % WORD).astype(np.uint64)
        part = self.planes[level][word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[level][word] + np.bitwise_count(part)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at the given positions."""
        at = np.asarray(at, dtype=np.int64)
        out = np.zeros(len(at), dtype=np.int64)
        for level in range(self.digits):
            ones = self._ones(level, at)
            bit = self._ones(level, at + 1) - ones
            out = out * 2 + bit
            at = np.where(bit == 1, self.zeros[level] + ones, at - ones)
        return out

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position beside it."""
        symbols, end = np.asarray(symbols, dtype=np.int64), np.asarray(at, dtype=np.int64)
        begin = np.zeros_like(end)
        for level in range(self.digits):
            bit = (symbols >> (self.digits - 1 - level)) & 1
            low, high = self._ones(level, begin), self._ones(level, end)
            begin = np.where(bit == 1, self.zeros[level] + low, begin - low)
            end = np.where(bit == 1, self.zeros[level] + high, end - high)
        return end - begin

    def select(self, symbol: int, k: np.ndarray) -> np.ndarray:
        """Positions of the k-th occurrences of a symbol, counted from 0; -1 beyond the last."""
        k = np.asarray(k, dtype=np.int64)
        begin, path = np.zeros(1, dtype=np.int64), []
        for level in range(self.digits):
            bit = (symbol >> (self.digits - 1 - level)) & 1
            ones = self._ones(level, begin)
            begin = self.zeros[level] + ones if bit else begin - ones
            path.append(bit)
        found = k < self.rank(np.full(1, symbol), np.full(1, self.length))[0]
        at = begin[0] + np.where(found, k, 0)
        if not found.any():
            return np.full(len(k), -1, dtype=np.int64)
        for level in range(self.digits - 1, -1, -1):
            places = np.flatnonzero(self._bits(level) == bool(path[level]))
            at = places[np.where(found, at - (self.zeros[level] if path[level] else 0), 0)]
        return np.where(found, at, -1)

    def to_bytes(self) -> bytes:
        return self.planes.tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes, length: int, digits: int) -> WaveletMatrix:
        return cls(np.frombuffer(raw, dtype=np.uint64).reshape(digits, -1), length)
