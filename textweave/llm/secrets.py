"""Secret scans: passwords, access keys and other strings that look random."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from textweave.llm.tables import texts
from textweave.llm.words import text_slices

#: What names itself a secret: (kind, pattern, group that holds the secret, its least length).
NAMED = (
    ("assign", re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.I), 1, 12),
    ("access", re.compile(rb"AKIA[A-Z0-9]+"), 0, 18),
    # Shorter digit runs can't be part of a longer match, so the pattern skips them itself.
    ("hex", re.compile(rb"[0-9a-f]{16,}"), 0, 16),
)
KINDS = [kind for kind, *_ in NAMED] + ["entropy"]

#: Strings that look random and are no secrets: UUIDs, written-out alphabets and digits, samples.
ALLOWED = (
    r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"abcdefgh|01234567|12345678",
    r"example|sample|placeholder|dummy|xxxx",
)

#: Least bits a character in a window of 20, by the characters in it. Random strings of these
#: alphabets reach about 3.4, 3.8 and 4.0.
THRESHOLDS = {"hex": 3.1, "one case": 3.6, "mixed": 3.8}
SCHEMA = "doc_id long, spans array<struct<kind:string,start:long,end:long>>"
SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def window_entropies(codes: np.ndarray, width: int) -> np.ndarray:
    """Shannon entropy in bits of each ``width`` neighbouring bytes.

    With n equal bytes in a window, each byte value adds n * log2(n) to a sum that the entropy
    follows from.  The sum is kept up to date: a byte that comes in or goes out changes only
    its own term, by how many others like it the window holds.  It is kept in whole numbers,
    so that it stays exact over any length.
    """
    if len(codes) < width:
        return np.zeros(0)
    alike_before, alike_after = np.zeros(len(codes), dtype=np.int64), np.zeros(len(codes), dtype=np.int64)
    for d in range(1, width):
        same = codes[d:] == codes[:-d]
        alike_before[d:] += same
        alike_after[:-d] += same
    counts = np.arange(width + 1)
    terms = np.rint(counts * np.log2(np.maximum(counts, 1)) * (1 << 30)).astype(np.int64)
    change = np.diff(terms)
    coming, going = change[alike_before], change[alike_after][:-width]
    # The first bytes meet fewer than width - 1 others, so their counts are right as well.
    total = np.cumsum(coming)[width - 1:]
    total[1:] -= np.cumsum(going)
    return np.log2(width) - total / (width * float(1 << 30))


def looks_random(strings: list[bytes], width: int, thresholds: dict[str, float]) -> np.ndarray:
    """Whether some window of each string, which has ``width`` bytes at least, reaches the entropy of its
    character class. Windows with less than a tenth of digits or of letters never do."""
    codes = np.frombuffer(b"".join(strings), dtype=np.uint8)
    bits = window_entropies(codes, width)

    def count(member: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(member))
        return sums[width:] - sums[:-width]

    digits = count((codes >= 48) & (codes <= 57))
    upper, lower = count((codes >= 65) & (codes <= 90)), count((codes >= 97) & (codes <= 122))
    hexes = digits + count(((codes | 32) >= 97) & ((codes | 32) <= 102))
    one_case = (upper == 0) | (lower == 0)
    least = np.where(one_case & (hexes == width), thresholds["hex"], np.where(one_case, thresholds["one case"], thresholds["mixed"]))
    high = np.append(0, np.cumsum((bits >= least) & (digits * 10 >= width) & ((upper + lower) * 10 >= width)))
    ends = np.cumsum([len(s) for s in strings])
    starts = np.append(0, ends[:-1])
    return high[ends - width + 1] > high[starts]


def find_secrets(docs: DataFrame, width: int = 20, thresholds: dict[str, float] = THRESHOLDS,
                 allowed: tuple[str, ...] = ALLOWED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each text holds secrets, as (kind, start, end) in characters, end exclusive.

    ``assign`` is a value of 12 characters or more that is set for a password, secret, token or
    key, with its name; ``access`` an access key id; ``hex`` 16 or more lower-case hexadecimal
    digits.  ``entropy`` is any other string of letters, digits and ``+/_=-`` with a window of
    ``width`` characters whose Shannon entropy reaches the threshold of its character class.
    Strings in which a pattern of ``allowed`` (any case) is found, and those inside a span of another
    kind, are no ``entropy`` spans.  Spans are sorted by start, then in the order above; spans
    of different kinds can overlap.  Returns one row per row of ``docs`` with an id: doc_id, spans.
    A null or empty text has none; rows without an id are left out.
    """
    candidate = re.compile(rb"[A-Za-z0-9+/_=-]{%d,}" % width)
    harmless = re.compile("|".join(f"(?:{p})" for p in allowed).encode() or rb"(?!)", re.I)

    def spans_of(texts_: list[bytes]) -> list[list[tuple[int, int, int]]]:
        """Sorted (start, number of the kind, end) in bytes."""
        found, strings, places = [], [], []
        for i, text in enumerate(texts_):
            own = [(m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(NAMED)
                   for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
            found.append(own)
            for m in candidate.finditer(text):
                if not harmless.search(m[0]):
                    strings.append(m[0])
                    places.append((i, m.start(), m.end()))
        if strings:
            for (i, start, end), random in zip(places, looks_random(strings, width, thresholds).tolist()):
                if random:
                    found[i].append((start, len(NAMED), end))
        return [without_inner(own) for own in found]

    def without_inner(own: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Sorted spans, without entropy spans that a named one covers."""
        own.sort()
        named = np.array([s for s in own if s[1] < len(NAMED)], dtype=np.int64).reshape(-1, 3)
        reach = np.append(0, np.maximum.accumulate(named[:, 2]))
        return [s for s in own if s[1] < len(NAMED) or reach[np.searchsorted(named[:, 0], s[0], side="right")] < s[2]]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_slices(batch.column(1)):
                raw, out = data.tobytes(), []
                for (a, b), own in zip(zip(bounds, bounds[1:]), spans_of([raw[a:b] for a, b in zip(bounds, bounds[1:])])):
                    if own:
                        before = np.append(0, np.cumsum((data[a:b] & 0xC0) != 0x80))
                        own = [{"kind": KINDS[k], "start": int(before[s]), "end": int(before[e])} for s, k, e in own]
                    out.append(own)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).slice(row, end - row), "spans": pa.array(out, SPAN)})

    return texts(docs, id_col, text_col).mapInArrow(search, SCHEMA)
