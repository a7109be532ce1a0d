"""Cross-tokenizer alignment: which tokens of two tokenizers cover the same stretch of text."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textweave.llm.tables import stored, texts
from textweave.llm.words import Words, text_slices, worker_cache

LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])
SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
          "links array<struct<a:int,b:int,n:long>>")
SPACE = "▁"


def common_places(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in short, place in long) of the values that two ascending lists share.

    Every value of the shorter list gallops through the longer one, all at once: from the place
    of the same relative rank it goes on in steps that double until it has passed the value,
    and a binary search ends between the last two places.
    """
    if not len(short):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    last = len(long) - 1
    low = np.arange(len(short)) * len(long) // len(short)
    high, step = low.copy(), 1
    while True:
        down, up = (low > 0) & (long[low] > short), (high < last) & (long[high] < short)
        if not (down | up).any():
            break
        low, high = (np.where(down, np.maximum(low - step, 0), np.where(up, high, low)),
                     np.where(up, np.minimum(high + step, last), np.where(down, low, high)))
        step *= 2
    while (high - low > 1).any():
        middle = (low + high) // 2
        right = long[middle] <= short
        low, high = np.where(right, middle, low), np.where(right, high, middle)
    at = np.where(long[high] == short, high, low)
    found = np.flatnonzero(long[at] == short)
    return found, at[found]


def weighted_ids(ids: np.ndarray, sizes: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct ids of each group, how often each occurs there, number of distinct ids by group)."""
    keys, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) * n_ids + ids, return_counts=True)
    return keys % n_ids, times, np.bincount(keys // n_ids, minlength=len(sizes))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range in a row."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Aligner:
    """Aligns the chunks that texts consist of, each distinct one once per Python worker.

    A chunk begins at a space after a character that is no white space.  Neither tokenizer has a token
    across such a place, so a text's tokens are those of its chunks in a row.  The memory of
    chunks starts afresh beyond ``max_chunks`` chunks or ``max_bytes`` of their text.
    """

    def __init__(self, byte_level: str, pieces: bytes, max_chunks: int = 200_000, max_bytes: int = 16 << 20):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        names = {i: token for token, i in self.a.get_vocab().items()}
        self.n_a, self.n_b = max(names) + 1, self.b.get_piece_size()
        # The byte-level alphabet shows printable Latin-1 characters as they are and the other
        # bytes, in order, as the characters from 256 on.
        plain = [c for c in range(256) if chr(c) in set(ByteLevel.alphabet())]
        shown = {chr(c): c for c in plain} | {chr(256 + k): c for k, c in enumerate(sorted(set(range(256)) - set(plain)))}
        self.bytes_a = [bytes(shown[c] for c in names.get(i, "") if c in shown) for i in range(self.n_a)]
        pieces_b = [self.b.id_to_piece(i) for i in range(self.n_b)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces_b)]
        self.sizes_a, self.sizes_b = (np.array([len(b) for b in side]) for side in (self.bytes_a, self.bytes_b))
        self.names = np.array([[f"{i}{mark}" for i in range(max(self.n_a, self.n_b))] for mark in ",|;"], dtype=object)
        self.cuts = not any(SPACE in p.lstrip(SPACE) for p in pieces_b)
        self.max_chunks, self.max_bytes = max_chunks, max_bytes
        self._forget()

    def _forget(self) -> None:
        self.size, self.keys, self.slots = 0, np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        #: For each chunk: tokens of both kinds, groups, links, and whether the tokens give its text.
        self.counts, self.groups = np.zeros((0, 5), dtype=np.int64), []
        self.link_ends, self.links, self.times = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def chunks(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        """The chunks of the texts data[bounds[i]:bounds[i + 1]], each without its first space.
        The first chunk of a text has its first space before the text; empty texts have no chunk."""
        at = np.flatnonzero(data[1:] == 32) + 1 if self.cuts else np.zeros(0, dtype=np.int64)
        one, two, three = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
        # White space beyond ASCII has one of these beginnings; other characters with them do no harm.
        wide = (one >= 128) & ((two == 0xC2) | (np.isin(three, (0xE1, 0xE2, 0xE3)) & np.isin(two, (0x80, 0x81, 0x9A, 0xA0))))
        at = at[(one > 32) & (one != 127) & ~wide]
        at = at[~np.isin(at, bounds) & ~np.isin(at + 1, bounds)]
        heads = bounds[:-1][np.diff(bounds) > 0]
        starts = np.sort(np.concatenate([heads, at + 1]))
        ends = np.sort(np.concatenate([bounds[1:][np.diff(bounds) > 0], at]))
        return Words(data, starts, ends, np.searchsorted(starts, bounds))

    def _encode(self, chunks: list[str], together: int = 200) -> Iterator[tuple[list[str], list[int], list[int], bool]]:
        """(some of the chunks, their ids in A, those in B, whether both give back the text)."""
        lines: list[list[str]] = [[]]
        for chunk in chunks:
            if len(lines[-1]) == together or lines[-1] and lines[-1][-1][-1:].isspace():
                lines.append([])
            lines[-1].append(chunk)
        joined = [" " + " ".join(line) for line in lines]
        ids_a = [e.ids for e in self.a.encode_batch_fast(joined, add_special_tokens=False)]
        ids_b = self.b.encode([text[1:] for text in joined], num_threads=1)
        for line, text, a, b in zip(lines, joined, ids_a, ids_b):
            if b"".join([self.bytes_a[i] for i in a]) == text.encode() == b"".join([self.bytes_b[i] for i in b]):
                yield line, a, b, True
            elif len(line) == 1:
                yield line, [], [], False
            else:
                yield from self._encode(line, 1)

    def _learn(self, chunks: list[str]) -> None:
        sizes, right, flat_a, flat_b = [], [], [], []
        for line, a, b, good in self._encode(chunks):
            sizes += [len(c.encode()) + 1 if good else 0 for c in line]
            right += [good] * len(line)
            flat_a += a
            flat_b += b
        id_a, id_b, stops = np.array(flat_a, dtype=np.int64), np.array(flat_b, dtype=np.int64), np.cumsum(sizes)
        ends_a, ends_b = np.cumsum(self.sizes_a[id_a]), np.cumsum(self.sizes_b[id_b])
        if len(ends_a) <= len(ends_b):
            cut_a, cut_b = common_places(ends_a, ends_b)
        else:
            cut_b, cut_a = common_places(ends_b, ends_a)
        # Between two common ends lies a group; the difference of their ranks is its token count.
        size_a, size_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
        last = np.searchsorted(ends_a[cut_a], stops, side="right")
        per_chunk = lambda values: np.diff(np.append(0, np.cumsum(values))[last], prepend=0)
        self.counts = np.concatenate([self.counts, np.stack(
            [per_chunk(size_a), per_chunk(size_b), np.diff(last, prepend=0), per_chunk(size_a * size_b), right], axis=1)])
        # Ids as text in the order of the groups, each with the mark that follows it.
        listed = np.empty(len(id_a) + len(id_b), dtype=object)
        mark_a, mark_b = np.zeros(len(id_a), dtype=np.int64), np.zeros(len(id_b), dtype=np.int64)
        mark_a[cut_a], mark_b[cut_b] = 1, 2
        listed[np.arange(len(id_a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)] = self.names[mark_a, id_a]
        listed[np.arange(len(id_b)) + np.repeat(np.cumsum(size_a), size_b)] = self.names[mark_b, id_b]
        listed, until = listed.tolist(), np.cumsum(per_chunk(size_a + size_b)).tolist()
        self.groups += ["".join(listed[a:b]) for a, b in zip([0, *until], until)]
        # Equal ids of a group are taken together, so that a long group doesn't give all pairs.
        id_a, times_a, n_a = weighted_ids(id_a, size_a, self.n_a)
        id_b, times_b, n_b = weighted_ids(id_b, size_b, self.n_b)
        group = np.repeat(np.arange(len(n_a)), n_a)
        left, other = np.repeat(np.arange(len(id_a)), n_b[group]), ranges((np.cumsum(n_b) - n_b)[group], n_b[group])
        self.links = np.append(self.links, id_a[left] * self.n_b + id_b[other])
        self.times = np.append(self.times, times_a[left] * times_b[other])
        self.link_ends = np.append(self.link_ends, self.link_ends[-1] + np.cumsum(per_chunk(n_a * n_b)))

    def _find(self, chunks: Words) -> np.ndarray:
        """The slot of each chunk, after aligning those that are new."""
        distinct, sample, which = np.unique(chunks.hashes(), return_index=True, return_inverse=True)
        if len(self.keys) > self.max_chunks or self.size > self.max_bytes:
            self._forget()
        new = ~np.isin(distinct, self.keys)
        if new.any():
            raw, first = chunks.data.tobytes(), len(self.groups)
            found = [raw[a:b].decode() for a, b in zip(chunks.starts[sample[new]].tolist(), chunks.ends[sample[new]].tolist())]
            self._learn(found)
            self.size += sum(map(len, found))
            at = np.searchsorted(self.keys, distinct[new])
            self.keys = np.insert(self.keys, at, distinct[new])
            self.slots = np.insert(self.slots, at, np.arange(first, len(self.groups)))
        return self.slots[np.searchsorted(self.keys, distinct)][which]

    def align(self, data: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
        """The columns of SCHEMA after doc_id for some texts."""
        chunks = self.chunks(data, bounds)
        slots, first = self._find(chunks), chunks.first
        doc = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        wrong = np.bincount(doc[self.counts[slots, 4] == 0], minlength=len(bounds) - 1) > 0
        sums = np.concatenate([np.zeros((1, 4), dtype=np.int64), np.cumsum(self.counts[slots, :4], axis=0)])
        totals = np.where(wrong[:, None], 0, np.diff(sums[first], axis=0))
        listed = [self.groups[s] for s in slots.tolist()]
        groups = ["" if w else "".join(listed[a:b])[:-1] for w, a, b in zip(wrong.tolist(), first.tolist(), first[1:].tolist())]
        doc, slots = doc[~wrong[doc]], slots[~wrong[doc]]
        size = self.link_ends[slots + 1] - self.link_ends[slots]
        at, span = ranges(self.link_ends[slots], size), self.n_a * self.n_b
        keys, which = np.unique(np.repeat(doc, size) * span + self.links[at], return_inverse=True)
        times = np.bincount(which, weights=self.times[at], minlength=len(keys)).astype(np.int64)
        pair, offsets = keys % span, np.searchsorted(keys, np.arange(len(bounds)) * span)
        columns = [pa.array((pair // self.n_b).astype(np.int32)), pa.array((pair % self.n_b).astype(np.int32)), pa.array(times)]
        return {**{name: pa.array(totals[:, k]) for k, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))},
                "groups": pa.array(groups, pa.string()),
                "links": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays(columns, fields=list(LINK)))}


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the tokens that two tokenizers make of each text into groups over the same bytes.

    byte_level: path of a byte-level BPE file whose tokens never reach across the end of a word
    (tokenizer A); pieces: path of a SentencePiece BPE model that puts a space before each text
    (tokenizer B). A gets that space too.  Special tokens' strings in texts are plain text.

    A group ends wherever a token of A and one of B end at the same byte. Returns one row per row
    of ``docs`` with an id: doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of a token of A and one of
    B in the same group), groups (``a1,a2|b1;a3|b2,b3``) and links: each distinct pair of ids (a, b)
    and how many links it has.  A null or empty text, and one whose tokens do not give back its bytes,
    has no tokens.  Rows with equal ids are aligned one by one; rows without an id are left out.
    """
    with open(byte_level, encoding="utf-8") as f, open(pieces, "rb") as g:
        files = f.read(), g.read()
    name = "aligner-" + hashlib.sha1(files[0].encode() + files[1]).hexdigest()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = worker_cache()
        if name not in kept:
            kept[name] = Aligner(*files)
        for batch in batches:
            for row, end, data, bounds in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).slice(row, end - row), **kept[name].align(data, bounds)})

    return texts(docs, id_col, text_col).mapInArrow(align, SCHEMA)


def rate_links(aligned: DataFrame, common_pairs: int = 1 << 19) -> DataFrame:
    """Judge each row's links by how many rows of the whole table hold the same pair of ids.

    aligned: rows with ``links`` as from ``align_tokens``.  Returns its other columns with n_best (links
    whose pair is in as many rows as the best pair of its a) and count_sum (the sum of these numbers
    of rows over all links); both are 0 without links.

    Counts of the pairs in most rows travel to every task, ``common_pairs`` of them at most; rows meet
    the other counts in a shuffled join, where no pair is frequent enough to fill a task.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.count("*").alias("held"))
    best = counts.groupBy("a").agg(F.max("held").alias("top"))
    counts = stored(counts.join(best, "a").select("a", "b", "held", (F.col("held") == F.col("top")).alias("best")), "pair-counts")
    # At most 63 classes of frequency: pairs in 1, 2 to 3, 4 to 7 ... rows.
    classes = counts.groupBy(F.floor(F.log2("held")).cast("int").alias("k")).count().orderBy(F.desc("k")).collect()
    least, total = 1 << 62, 0
    for k, n in classes:
        total += n
        if total > common_pairs:
            break
        least = 1 << k
    common, rare = counts.where(F.col("held") >= least), counts.where(F.col("held") < least)
    rated = links.join(F.broadcast(common), ["a", "b"])
    if total > common_pairs:
        others = links.join(F.broadcast(common.select("a", "b")), ["a", "b"], "left_anti")
        rated = rated.unionByName(others.join(rare.hint("shuffle_merge"), ["a", "b"]))
    sums = rated.groupBy(F.col("row").alias("of")).agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                                       F.sum(F.col("n") * F.col("held")).alias("count_sum"))
    return (rows.drop("links").join(sums, F.col("row") == F.col("of"), "left").drop("row", "of")
            .fillna(0, ["n_best", "count_sum"]))
