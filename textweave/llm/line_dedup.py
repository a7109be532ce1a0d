"""Line dedup: drop lines that many documents share."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textweave.llm.tables import texts, with_version
from textweave.llm.words import WHITESPACE

PARTS = 64
KEY_BYTES = 16


def line_keys(text: str | None, min_chars: int) -> list[tuple[int, bytes]]:
    """(line number, hash of the line's key) for lines that may be dropped. A key is the line
    without white space at its ends and with ASCII letters in lower case."""
    lines = (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")
    keys = ((i, line.strip(WHITESPACE)) for i, line in enumerate(lines))
    return [(i, blake2b(key, digest_size=KEY_BYTES).digest()) for i, key in keys
            if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars)]


def bit_places(keys: set[bytes], bits: int) -> np.ndarray:
    """Two places in a filter of ``bits`` bits for each key, one per line."""
    return np.frombuffer(b"".join(keys), dtype=np.uint64).reshape(-1, 2) % np.uint64(bits)


class SeenTwice:
    """Two Bloom filters: keys seen once, and keys seen again after that."""

    def __init__(self, bits: int):
        self.bits, self.once, self.twice = bits, np.zeros(bits, dtype=bool), np.zeros(bits, dtype=bool)

    def add(self, keys: set[bytes]) -> None:
        places = bit_places(keys, self.bits)
        again = places[self.once[places].all(axis=1)]
        self.twice[again.ravel()] = True
        # Keys of one call can share bits by chance; such a pair counts as seen twice.
        flat = np.sort(places.ravel())
        self.twice[flat[1:][flat[1:] == flat[:-1]]] = True
        self.once[flat] = True


def merge_filters(once: list[np.ndarray], twice: list[np.ndarray]) -> np.ndarray:
    """The part of the seen-again filter that follows from several tasks' filters."""
    seen, again = once[0] & 0, once[0] & 0
    for a, b in zip(once, twice):
        again |= b | (seen & a)
        seen |= a
    return again


def repeated_line_filter(docs: DataFrame, min_chars: int, bits: int, tasks: int) -> np.ndarray:
    """Packed bits that are set for every key found in two or more documents, and for a few
    others. It has ``bits`` bits however large the corpus is."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenTwice(bits)
        for batch in batches:
            for text in batch.column(0):
                if keys := {k for _, k in line_keys(text.as_py(), min_chars)}:
                    seen.add(keys)
        once, twice = (np.packbits(x).reshape(PARTS, -1) for x in (seen.once, seen.twice))
        for part in range(PARTS):
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "once": [once[part].tobytes()],
                                              "twice": [twice[part].tobytes()]})

    def merge(part):
        read = lambda column: [np.frombuffer(x, dtype=np.uint8) for x in part[column]]
        return part[["part"]].head(1).assign(bits=[merge_filters(read("once"), read("twice")).tobytes()])

    merged = (docs.select("text").coalesce(tasks).mapInArrow(build, "part int, once binary, twice binary")
              .groupBy("part").applyInPandas(merge, "part int, bits binary").collect())
    out = np.zeros((PARTS, bits // 8 // PARTS), dtype=np.uint8)
    for r in merged:
        out[r["part"]] = np.frombuffer(r["bits"], dtype=np.uint8)
    return out.ravel()


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False,
                      id_col: str = "doc_id", text_col: str = "text", filter_bits: int = 1 << 26,
                      filter_tasks: int = 256) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_documents`` documents.

    Lines end at a line feed; keys ignore white space at the ends and the case of ASCII
    letters, and need ``min_chars`` characters.  Two Bloom filters of ``filter_bits`` bits
    (a multiple of 512) find the keys that may repeat; only those are shuffled and counted
    exactly.  More lines than the filters can hold cost a larger shuffle, not a wrong
    result.  With ``keep_first`` the document with the smallest id keeps its lines.

    Returns doc_id, text (kept lines joined by line feeds), n_lines and n_dropped.  A null
    or empty text is one empty line; rows without an id are left out; rows that share an id
    count as one document, and each loses its own lines.
    """
    docs = with_version(texts(docs, id_col, text_col))
    spark = docs.sparkSession
    repeated = spark.sparkContext.broadcast(repeated_line_filter(docs, min_chars, filter_bits, filter_tasks))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = repeated.value
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [(doc, version, line, key) for doc, text, version in zip(part.column(0).to_pylist(), part.column(1), part.column(2).to_pylist())
                         for line, key in line_keys(text.as_py(), min_chars)]
                if found:
                    ids, versions, lines, keys = zip(*found)
                    places = bit_places(keys, filter_bits)
                    hit = ((packed[places >> np.uint64(3)] >> (np.uint64(7) - (places & np.uint64(7))).astype(np.uint8)) & 1).all(axis=1)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(np.array(ids)[hit]), "version": pa.array(np.array(versions)[hit]), "line": pa.array(np.array(lines, dtype=np.int32)[hit]),
                        "key": pa.array([k for k, h in zip(keys, hit) if h], pa.binary())})

    lines = docs.mapInArrow(suspects, "doc_id long, version long, line int, key binary")
    shared = (lines.select("key", "doc_id").distinct().groupBy("key")
              .agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc"))
              .where(F.col("documents") >= min_documents).select("key", "first_doc"))
    dropped = lines.join(shared, "key")
    if keep_first:
        dropped = dropped.where("doc_id > first_doc")
    dropped = dropped.groupBy("doc_id", "version").agg(F.collect_set("line").alias("dropped"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                out, n_lines, n_dropped = [], [], []
                for text, gone in zip(part.column(1), part.column(2)):
                    rows, gone = (text.as_py() or "").split("\n"), set(gone.as_py() or ())
                    out.append("\n".join(x for i, x in enumerate(rows) if i not in gone) if gone else "\n".join(rows))
                    n_lines.append(len(rows))
                    n_dropped.append(len(gone))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(out, pa.string()), pa.array(n_lines, pa.int64()),
                                                  pa.array(n_dropped, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"])

    return docs.join(dropped, ["doc_id", "version"], "left").select("doc_id", "text", "dropped").mapInArrow(keep, "doc_id long, text string, n_lines long, n_dropped long")


def text_sha256(column: str):
    """Lowercase hex SHA-256 of a text column's UTF-8 bytes."""
    return F.sha2(F.col(column).cast("binary"), 256)
