"""Words and word n-grams of whole Arrow text columns as numpy hash arrays.

Tasks that compare word sequences work on the UTF-8 bytes of many texts at once.  Words are
runs of bytes that a table marks; since only ASCII characters separate words, byte runs are
character runs.  A word's hash and an n-gram's hash are polynomials over 64-bit wrap-around
arithmetic, read off prefix sums, so their cost does not depend on word or n-gram length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from types import ModuleType

import numpy as np
import pyarrow as pa

MASK64 = (1 << 64) - 1
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
#: Text that is hashed at once. Hashing takes about 60 times as much memory for a short while.
SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])


def byte_table(separators: bytes) -> np.ndarray:
    """True for each byte that belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are everything between white space.
SPACED = byte_table(WHITESPACE)
#: Words are digits, letters and all characters beyond ASCII.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def worker_cache() -> dict:
    """What a Python process keeps between tasks; Spark reuses its Python workers."""
    name = "textweave_worker_cache"
    return sys.modules.setdefault(name, ModuleType(name)).__dict__


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), wrapping at 64 bits."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    kept = worker_cache()
    have = kept.get(base)
    if have is None or len(have) < n:
        have = powers(base, max(n, 1 << 16))
        if n <= SLICE_BYTES * 2:
            kept[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _range_hashes(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of values[start:end] for each pair, independent of where the range lies."""
    n = len(values)
    sums = np.empty(n + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(values * _powers(base, n), out=sums[1:])
    back = _powers(pow(base, -1, 1 << 64), n + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some consecutive texts. Text i has the words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return _range_hashes(BYTE_VALUES[self.data], BYTE_BASE, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> Words:
    """Words of the texts data[bounds[i]:bounds[i + 1]]; no word crosses a text's end."""
    inside = table[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges]
    edges = edges[edges > 0] - 1
    stops[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))


def text_slices(column: pa.Array, lower: bool = False, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, bounds) of runs of rows with about ``limit`` bytes at most;
    a longer text comes alone. A null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        part = data[offsets[row]:offsets[end]]
        yield row, end, LOWER[part] if lower else part, offsets[row:end + 1] - offsets[row]
        row = end


def column_words(column: pa.Array, table: np.ndarray, lower: bool = False,
                 limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) for runs of rows of a text column."""
    for row, end, data, bounds in text_slices(column, lower, limit):
        yield row, end, split_words(data, bounds, table)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; empty when there are fewer than n."""
    starts = np.arange(max(0, len(words) - n + 1))
    return _range_hashes(words, WORD_BASE, starts, starts + n)


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words[start:end] for each pair; equal to ngram_hashes for equal words."""
    return _range_hashes(words, WORD_BASE, starts, ends)
