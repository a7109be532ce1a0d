"""All runs (maximal periodic stretches) of a sequence of integers, by its Lyndon words.

A Lyndon word is smaller than all its proper suffixes.  Every run holds a Lyndon word of its
period's length that is the longest one at its start, under the natural order of the symbols
or under the reversed one.  So two tables of longest Lyndon words name a candidate for every
run, and extending each candidate to both sides while it keeps its period gives the run.
"""

from __future__ import annotations

import numpy as np

from textweave.llm.words import WORD_BASE, mix, powers


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word at each position, from the first phase of a suffix
    sorter that groups suffixes.

    Suffixes start in one group for each symbol.  Groups are taken from the highest to the
    lowest; when a group's turn comes, its suffixes share their longest Lyndon word, whose
    length is known.  Each of them hands that word to the nearest suffix on its left that has
    had no turn.  A suffix that gets words moves to a new group just above its old one, the
    higher the more words it got, and its own word grows by them.
    """
    n, top = len(symbols), max(symbols, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(top)]
    # Position 0 stands for the end on the left, which never has its turn.
    group = [0, *symbols]
    for i, symbol in enumerate(symbols, 1):
        members[symbol].append(i)
    below, above, length = list(range(-1, top - 1)), [*range(1, top), -1][:top], [1] * top
    left, done, out = list(range(-1, n)), [False] * (n + 1), [0] * (n + 1)
    now = top - 1
    while now >= 0:
        own = [i for i in members[now] if group[i] == now and not done[i]]
        word = length[now]
        for i in own:
            done[i] = True
            out[i] = word
        got: dict[int, int] = {}
        for i in own:
            j = left[i]
            if done[j]:
                while done[j]:
                    j = left[j]
                k = i
                while left[k] != j:
                    left[k], k = j, left[k]
            if j:
                got[j] = got.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, count in got.items():
            moved.setdefault((count, group[j]), []).append(j)
        for count, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new, positions = len(members), moved[count, old]
            members.append(positions)
            length.append(length[old] + count * word)
            for j in positions:
                group[j] = new
            after = above[old]
            below.append(old)
            above.append(after)
            above[old] = new
            below[after] = new
        now = below[now]
    return out[1:]


class Extensions:
    """How far two places of a sequence agree, by prefix sums of a 64-bit polynomial hash."""

    def __init__(self, symbols: np.ndarray):
        self.n = len(symbols)
        values = mix(symbols.astype(np.uint64) + np.uint64(WORD_BASE))
        self.sums = np.append(np.uint64(0), np.cumsum(values * powers(WORD_BASE, self.n)))
        self.back = powers(pow(WORD_BASE, -1, 1 << 64), self.n + 1)
        self.steps = [1 << k for k in range(self.n.bit_length() - 1, -1, -1)]

    def equal(self, a: np.ndarray, b: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        return ((self.sums[a + size] - self.sums[a]) * self.back[a]) == ((self.sums[b + size] - self.sums[b]) * self.back[b])

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common part from a and from b > a on."""
        got = np.zeros(len(a), dtype=np.int64)
        for step in self.steps:
            fits = np.flatnonzero(b + got + step <= self.n)
            x, y = (a + got)[fits], (b + got)[fits]
            got[fits] += step * self.equal(x, y, step)
        return got

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common part that ends before a < b and before b."""
        got = np.zeros(len(a), dtype=np.int64)
        for step in self.steps:
            fits = np.flatnonzero(a - got - step >= 0)
            x, y = (a - got)[fits] - step, (b - got)[fits] - step
            got[fits] += step * self.equal(x, y, step)
        return got


def find_runs(symbols: np.ndarray, min_length: int = 2) -> np.ndarray:
    """(start, length, period) of every run of at least ``min_length`` symbols, by start and
    period. A run is at least twice as long as its smallest period."""
    symbols = np.unique(symbols, return_inverse=True)[1]
    n, found = len(symbols), []
    if not n:
        return np.zeros((0, 3), dtype=np.int64)
    places = Extensions(symbols)
    for order in (symbols, symbols.max() - symbols):
        period = np.array(lyndon_lengths(order.tolist()), dtype=np.int64)
        at = np.arange(n)
        # A word that repeats the one before it leads to the same run as that one.
        before = np.maximum(at - period, 0)
        known = (at >= period) & (period[before] == period)
        known[known] = places.equal(before[known], at[known], period[known])
        # A run goes on for a whole period on the word's two sides together.
        after = np.minimum(at + period, n - 1)
        goes_on = (at + period < n) & (order[at] == order[after])
        goes_on |= (at > 0) & (order[at - 1] == order[at + period - 1])
        at = at[~known & goes_on]
        period = period[at]
        ahead, behind = places.ahead(at, at + period), places.behind(at, at + period)
        length = ahead + behind + period
        real = length >= np.maximum(2 * period, min_length)
        found.append(np.stack([at - behind, length, period], axis=1)[real])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]
