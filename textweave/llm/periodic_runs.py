"""Periodic run detection: find texts that repeat a passage over and over, and keep it once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from textweave.llm.lyndon import find_runs
from textweave.llm.tables import texts
from textweave.llm.words import SPACED, Words, column_words, ngram_hashes

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for each of n places inside one of the ranges."""
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:n] > 0


def text_runs(words: Words, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """(text of each run, (first word, length, period) of each run), by start and period.

    A run of min_length words holds two equal stretches, one period apart, of half that many
    words at least, which cover it together.  So only words under a repeated stretch of their text
    are searched, all texts at once; a symbol of its own stands between two such passages.
    """
    hashes, size = words.hashes(), -(-min_length // 2)
    doc = np.repeat(np.arange(len(words.first) - 1), words.counts())
    grams = ngram_hashes(hashes, size)
    at = np.flatnonzero(doc[:len(grams)] == doc[size - 1:])
    nothing = np.zeros(0, dtype=np.int64), np.zeros((0, 3), dtype=np.int64)
    if not len(at):
        return nothing
    order = at[np.lexsort((grams[at], doc[at]))]
    same = (grams[order][1:] == grams[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    repeated = order[np.append(same, False) | np.append(False, same)]
    kept = np.flatnonzero(covered(len(hashes), repeated, repeated + size))
    if not len(kept):
        return nothing
    breaks = np.flatnonzero((np.diff(kept) > 1) | (np.diff(doc[kept]) > 0)) + 1
    symbols = np.unique(hashes[kept], return_inverse=True)[1].astype(np.int64)
    symbols = np.insert(symbols, breaks, symbols.max() + 1 + np.arange(len(breaks)))
    runs = find_runs(symbols, min_length)
    runs[:, 0] = np.insert(kept, breaks, -1)[runs[:, 0]]
    return doc[runs[:, 0]], runs


def joined_words(words: Words, keep: np.ndarray) -> list[str]:
    """The kept words of each text, with one space between them."""
    raw, out = words.data.tobytes(), []
    for a, b in zip(words.first, words.first[1:]):
        own = np.flatnonzero(keep[a:b]) + a
        out.append(b" ".join([raw[x:y] for x, y in zip(words.starts[own].tolist(), words.ends[own].tolist())]).decode("utf-8", "replace"))
    return out


def collapse_runs(docs: DataFrame, min_length: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every run of words in every text and keep only its first period.

    Words are everything between ASCII white space, compared as they are.  A run is a stretch
    of ``min_length`` words or more, at least twice as long as its smallest period, that cannot
    be extended to either side with that period.  Returns one row per row of ``docs`` with an id:
    doc_id, n_words, runs (start, length and period in words, by start and period) and text:
    the words that stand in no run or in the first period of each run around them, joined by one space.
    A null or empty text has no words and no runs, and becomes an empty text; rows with equal
    ids are judged one by one; rows without an id are left out.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in column_words(batch.column(1), SPACED):
                doc, runs = text_runs(words, min_length)
                start, length, period = runs.T
                keep = ~covered(len(words.starts), start + period, start + length)
                offsets = np.searchsorted(doc, np.arange(end - row + 1)).astype(np.int32)
                columns = [pa.array(c) for c in (start - words.first[doc], length, period)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(row, end - row), "n_words": pa.array(words.counts()),
                    "runs": pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, fields=list(RUN))),
                    "text": pa.array(joined_words(words, keep), pa.string())})

    return texts(docs, id_col, text_col).mapInArrow(search, SCHEMA)
