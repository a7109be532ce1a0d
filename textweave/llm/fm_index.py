"""FM-index over a sequence of small integers: finds all places of many phrases at once."""

from __future__ import annotations

import numpy as np

from textweave.llm.wavelet import WaveletMatrix

SAMPLE = 16


def suffix_order(values: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n = len(values)
    rank, length = np.unique(values, return_inverse=True)[1].astype(np.int64), 1
    while True:
        later = np.zeros(n, dtype=np.int64)
        later[:max(0, n - length)] = rank[length:] + 1
        key = rank * (n + 1) + later
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.append(0, np.cumsum(ordered[1:] != ordered[:-1]))
        length *= 2
        if n == 0 or rank[order[-1]] == n - 1:
            return order


class FMIndex:
    """values: integers from 1 to 2 ** digits - 1; 0 is kept for the end."""

    def __init__(self, values: np.ndarray):
        text = np.append(values, 0).astype(np.uint32)
        order = suffix_order(text)
        last = text[order - 1]
        self.digits = max(1, int(text.max()).bit_length())
        self.turned = WaveletMatrix.build(last, self.digits)
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=1 << self.digits)))
        #: Every SAMPLE-th text position is kept with its place in the suffix order.
        kept = order % SAMPLE == 0
        self.kept_rows, self.kept_at = np.flatnonzero(kept), order[kept]

    def ranges(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffix order that begin with each phrase. phrases: one per line,
        aligned at the right."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.turned.length, dtype=np.int64)
        for step in range(phrases.shape[1]):
            at = np.flatnonzero((step < lengths) & (low < high))
            if not len(at):
                break
            symbol = phrases[at, phrases.shape[1] - 1 - step]
            low[at] = self.first[symbol] + self.turned.rank(symbol, low[at])
            high[at] = self.first[symbol] + self.turned.rank(symbol, high[at])
        return low, np.maximum(low, high)

    def positions(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows of the suffix order: step back to a kept position."""
        rows, out, open_ = rows.copy(), np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        steps = 0
        while len(open_):
            at = np.searchsorted(self.kept_rows, rows[open_])
            found = at < len(self.kept_rows)
            found[found] = self.kept_rows[at[found]] == rows[open_][found]
            out[open_[found]] = self.kept_at[at[found]] + steps
            open_ = open_[~found]
            symbol = self.turned.access(rows[open_])
            rows[open_] = self.first[symbol] + self.turned.rank(symbol, rows[open_])
            steps += 1
        return out

    def locate(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence."""
        low, high = self.ranges(phrases, lengths)
        count = high - low
        which = np.repeat(np.arange(len(phrases)), count)
        rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[which]
        return which, self.positions(rows)
