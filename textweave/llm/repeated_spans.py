"""Substring dedup: remove long word sequences that an earlier document already holds.

The windows of ``window`` words are the edges of a de Bruijn graph, whose nodes are the
``window - 1`` words that two neighbouring windows share.  Every document is a path in it.
Inside a document, neighbouring edges with the same smallest anchor (a hash of a few words)
are compacted into one stretch.  Anchors depend on the words alone, so documents that share
a passage cut it into the same stretches, and a join of equal stretches finds the repeated
unbranched paths with about one row for twenty words.  Where paths branch, stretches share
an anchor but not all words; only those are opened again into single edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textweave.llm.tables import stored, texts, with_version
from textweave.llm.words import SPACED, Words, column_words, ngram_hashes, run_hashes

ANCHOR_WORDS = 10
STRETCH_SCHEMA = "doc_id long, version long, anchor long, path long, at int, windows int"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def stretches(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """(document, anchor, path hash, first word in the document, windows) of each stretch."""
    hashes = words.hashes()
    if len(hashes) < window:
        return tuple(np.zeros(0, dtype=k) for k in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    width = min(ANCHOR_WORDS, window)
    anchors = sliding_min(ngram_hashes(hashes, width), window - width + 1)
    doc = np.repeat(np.arange(len(words.first) - 1), words.counts())[:len(anchors)]
    inside = np.arange(len(anchors)) + window <= words.first[doc + 1]
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1]))
    starts = np.flatnonzero(new & inside)
    count = np.add.reduceat(inside.astype(np.int64), np.flatnonzero(new))[inside[np.flatnonzero(new)]]
    return (doc[starts], anchors[starts], run_hashes(hashes, starts, starts + count + window - 1),
            starts - words.first[doc[starts]], count)


def remove_repeated_spans(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also stand in a document
    with a smaller id.

    Words are everything between ASCII white space, compared as they are.  Windows are
    judged on the input, not on what is left of it.  Returns doc_id, text (the kept words
    joined by one space), n_words, n_removed and spans (the removed word ranges).  A null
    text has no words; a text under ``window`` words stays whole; rows without an id are left
    out; rows that share an id never remove each other's words.
    """
    docs = with_version(texts(docs, id_col, text_col))

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for row, end, words in column_words(batch.column(1), SPACED):
                doc, anchor, path, at, count = stretches(words, window)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids[row:end][doc]), "version": pa.array(versions[row:end][doc]), "anchor": pa.array(anchor.view(np.int64)),
                    "path": pa.array(path.view(np.int64)), "at": pa.array(at.astype(np.int32)),
                    "windows": pa.array(count.astype(np.int32))})

    found = stored(docs.mapInArrow(compact, STRETCH_SCHEMA), "stretches")
    paths = found.groupBy("anchor", "path").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    branches = (paths.groupBy("anchor").agg(F.min("path").alias("a"), F.max("path").alias("b"))
                .where("a < b").select(F.col("anchor"), F.lit(True).alias("branched")))
    shared = (paths.join(branches, "anchor", "left").where("first_doc < last_doc or branched")
              .select("anchor", "path", "first_doc", F.coalesce("branched", F.lit(False)).alias("branched")))
    known = stored(found.join(shared, ["anchor", "path"]).where("first_doc < doc_id or branched")
                   .select("doc_id", "version", "at", "windows", (F.col("first_doc") < F.col("doc_id")).alias("repeated")), "shared-stretches")
    span = F.struct(F.col("at").alias("start"), (F.col("at") + F.col("windows") + (window - 1)).alias("stop"))

    def open_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch.column(0).to_numpy(), batch.column(3).to_numpy()
            for row, end, words in column_words(batch.column(1), SPACED):
                hashes = words.hashes()
                edge, opened = ngram_hashes(hashes, window), batch.column(2).slice(row, end - row)
                doc = np.repeat(np.arange(end - row), opened.value_lengths().to_numpy())
                at, count = (opened.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
                inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                doc, at = np.repeat(doc, count), np.repeat(at, count) + inner
                place = words.first[doc] + at
                # A second hash over other words' places makes a chance match of 64 bits harmless.
                check = run_hashes(hashes, place, place + window // 2)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids[row:end][doc]), "version": pa.array(versions[row:end][doc]), "at": pa.array(at.astype(np.int32)),
                    "edge": pa.array(edge[place].view(np.int64)), "check": pa.array(check.view(np.int64))})

    opened = known.where("not repeated").groupBy("doc_id", "version").agg(F.collect_list(F.struct("at", "windows")).alias("opened"))
    edges = stored(docs.join(opened, ["doc_id", "version"]).select("doc_id", "text", "opened", "version").mapInArrow(open_edges, "doc_id long, version long, at int, edge long, check long"), "edges")
    first = (edges.groupBy("edge", "check").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
             .where("first_doc < last_doc").drop("last_doc"))
    later = edges.join(first, ["edge", "check"]).where("first_doc < doc_id").select("doc_id", "version", "at", F.lit(1).alias("windows"))
    removed = (known.where("repeated").select("doc_id", "version", "at", "windows").union(later)
               .groupBy("doc_id", "version").agg(F.collect_list(span).alias("spans")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in column_words(batch.column(1), SPACED):
                spans, first = batch.column(2).slice(row, end - row), words.first
                doc = np.repeat(np.arange(end - row), spans.fill_null([]).value_lengths().to_numpy())
                start, stop = (spans.flatten().field(k).to_numpy() + first[doc] for k in (0, 1))
                change = np.bincount(start, minlength=first[-1] + 1) - np.bincount(stop, minlength=first[-1] + 1)
                gone = np.cumsum(change)[:-1] > 0
                raw, text, ranges = words.data.tobytes(), [], []
                for a, b in zip(first, first[1:]):
                    kept = np.flatnonzero(~gone[a:b]) + a
                    text.append(b" ".join([raw[x:y] for x, y in zip(words.starts[kept].tolist(), words.ends[kept].tolist())]).decode())
                    edge = np.flatnonzero(np.diff(np.concatenate([[0], gone[a:b], [0]]).astype(np.int8)))
                    ranges.append([{"start": x, "stop": y} for x, y in edge.reshape(-1, 2).tolist()])
                counts = np.add.reduceat(np.append(gone, False), first[:-1]) * (words.counts() > 0)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(row, end - row), "text": pa.array(text, pa.string()),
                    "n_words": pa.array(words.counts()), "n_removed": pa.array(counts.astype(np.int64)),
                    "spans": pa.array(ranges, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))})

    return docs.join(removed, ["doc_id", "version"], "left").select("doc_id", "text", "spans").mapInArrow(
        keep, "doc_id long, text string, n_words long, n_removed long, spans array<struct<start:int,stop:int>>")
