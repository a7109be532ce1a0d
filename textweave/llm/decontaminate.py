"""Benchmark decontamination: find the words of training documents that repeat test items."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textweave.llm.fm_index import FMIndex
from textweave.llm.tables import stored, texts
from textweave.llm.words import ALPHANUMERIC, Words, column_words

#: Text behind one FM-index.
SHARD_BYTES = 2 << 20
SPANS = "array<struct<start:int,stop:int>>"


@dataclass
class Phrases:
    """Distinct windows of the items' words, as word numbers from 1 aligned at the right."""

    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    window: np.ndarray
    item: np.ndarray
    names: list[str]


def item_phrases(items: list[tuple[str, str | None]], window: int) -> Phrases:
    """All windows of ``window`` consecutive words of each item; an item with fewer words,
    but not none, is one window."""
    column = pa.array([t for _, t in items], pa.string())
    found, owners = {}, set()
    all_words = [w for _, _, words in column_words(column, ALPHANUMERIC, lower=True)
                 for h in [words.hashes()] for w in np.split(h, words.first[1:-1])]
    vocabulary = np.unique(np.concatenate(all_words)) if all_words else np.zeros(0, dtype=np.uint64)
    for i, words in enumerate(all_words):
        codes = np.searchsorted(vocabulary, words) + 1
        for k in range(max(1, len(codes) - window + 1) if len(codes) else 0):
            owners.add((found.setdefault(tuple(codes[k:k + window].tolist()), len(found)), i))
    codes = np.zeros((len(found), window), dtype=np.int64)
    for phrase, k in found.items():
        codes[k, window - len(phrase):] = phrase
    pairs = np.array(sorted(owners), dtype=np.int64).reshape(-1, 2)
    return Phrases(vocabulary, codes, np.array([len(p) for p in found], dtype=np.int64),
                   pairs[:, 0], pairs[:, 1], [n for n, _ in items])


def shard_hits(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, first word) of every occurrence in a shard's documents.

    Only runs of words that the items use can hold a phrase, so the index keeps those runs
    and one break between them; shorter runs than the shortest phrase are left out.
    """
    nothing = np.zeros(0, dtype=np.int64)
    if not len(phrases.lengths) or not len(words.starts):
        return nothing, nothing
    hashes = words.hashes()
    code = np.searchsorted(phrases.vocabulary, hashes)
    code[code == len(phrases.vocabulary)] = 0
    known = phrases.vocabulary[code] == hashes
    begins = known.copy()
    begins[1:] &= ~known[:-1]
    heads = words.first[:-1][words.first[:-1] < len(known)]
    begins[heads] = known[heads]
    run = np.cumsum(begins)
    keep = known & (np.bincount(run[known], minlength=run[-1] + 1)[run] >= phrases.lengths.min())
    at = np.flatnonzero(keep)
    if not len(at):
        return nothing, nothing
    breaks = np.flatnonzero(np.diff(run[at])) + 1
    sequence = np.insert(code[at] + 1, breaks, len(phrases.vocabulary) + 1)
    place = np.insert(at, breaks, -1)
    which, position = FMIndex(sequence).locate(phrases.codes, phrases.lengths)
    return which, place[position]


def merged_spans(starts: np.ndarray, stops: np.ndarray) -> list[dict]:
    """Overlapping or touching word ranges as one."""
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    new = np.append(True, starts[1:] > stops[:-1])
    return [{"start": int(a), "stop": int(b)} for a, b in zip(starts[new], stops[np.append(np.flatnonzero(new)[1:] - 1, len(stops) - 1)])]


def without_spans(text: bytes, starts: np.ndarray, ends: np.ndarray, spans: list[dict]) -> str:
    """The text without the given ranges of words, whose places are starts and ends."""
    parts, done = [], 0
    for s in spans:
        parts.append(text[done:starts[s["start"]]])
        done = ends[s["stop"] - 1]
    return b"".join([*parts, text[done:]]).decode("utf-8", "replace")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, cut: bool = False, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                       max_item_bytes: int = 32 << 20) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a test item.

    Words are lower-cased runs of ASCII letters, digits and characters beyond ASCII.  Each
    shard of documents gets an FM-index, in which all test phrases are searched backwards.
    Returns one row per row of ``docs`` with an id: doc_id, n_words, spans (word ranges to remove, merged), items
    (ids of the items found, sorted as text) and with ``cut`` the text without those ranges.  A null text has
    no words; null items are ignored; rows with equal ids are searched one by one; rows without an id are left out.

    The test items travel to every task, about ``max_item_bytes`` of their text at a time. Beyond
    that, the documents are stored and searched once for each such part, and the spans are merged.
    """
    items = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where(
        "item is not null and text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-size // max_item_bytes))
    found = texts(docs, id_col, text_col).select("doc_id", "text", F.lit(None).cast(SPANS).alias("spans"), F.lit(None).cast("array<string>").alias("items"))
    for k in range(parts):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k).collect()
        search = searcher(item_phrases([(r["item"], r["text"]) for r in part], window), k + 1 < parts, cut)
        found = found.mapInArrow(search, f"doc_id long, text string, n_words long, spans {SPANS}, items array<string>")
        if k + 1 < parts:
            found = stored(found.select("doc_id", "text", "spans", "items"), "searched")
    return found.select("doc_id", "n_words", "spans", "items", *["text"] * cut)


def searcher(phrases: Phrases, more: bool, cut: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the phrases found in each text to the spans and items of its row. The text goes on as it
    is if ``more`` phrases are to come; then it is cut, or left out without ``cut``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in column_words(batch.column(1), ALPHANUMERIC, lower=True, limit=SHARD_BYTES):
                part = batch.slice(row, end - row)
                which, at = shard_hits(words, phrases)
                doc = np.searchsorted(words.first, at, side="right") - 1
                order = np.argsort(doc, kind="stable")
                which, at, doc = which[order], at[order], doc[order]
                spans, names = ([known or [] for known in part.column(k).to_pylist()] for k in (2, 3))
                bounds = np.append(np.flatnonzero(np.diff(doc, prepend=-1)), len(doc))
                for a, b in zip(bounds, bounds[1:]):
                    i, first = doc[a], at[a:b] - words.first[doc[a]]
                    starts = np.append(first, [s["start"] for s in spans[i]]).astype(np.int64)
                    stops = np.append(first + phrases.lengths[which[a:b]], [s["stop"] for s in spans[i]]).astype(np.int64)
                    spans[i] = merged_spans(starts, stops)
                    own = phrases.item[np.isin(phrases.window, which[a:b])]
                    names[i] = sorted({phrases.names[k] for k in own}.union(names[i]))
                text = part.column(1) if more else cut_texts(part.column(1), words, spans) if cut else pa.nulls(end - row, pa.string())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(0), "text": text, "n_words": pa.array(words.counts()),
                    "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                    "items": pa.array(names, pa.list_(pa.string()))})

    return search


def cut_texts(column: pa.Array, words: Words, spans: list[list[dict]]) -> pa.Array:
    """The texts without the words of their spans."""
    out, at = column.to_pylist(), 0
    for i, text in enumerate(out):
        raw = (text or "").encode()
        if spans[i]:
            own = slice(words.first[i], words.first[i + 1])
            out[i] = without_spans(raw, words.starts[own] - at, words.ends[own] - at, spans[i])
        at += len(raw)
    return pa.array(out, pa.string())
