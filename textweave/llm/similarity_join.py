"""N-gram Jaccard join: find documents whose sets of word n-grams nearly agree.

Two sets with Jaccard similarity t differ in few elements, at most (1 - t) / (1 + t) of their
summed sizes.  Hashing splits the universe of n-grams into more segments than that, so two
similar sets agree on some whole segments.  How many segments there are depends on a band of
set sizes; a set is also indexed in the next band when a larger partner could lie there.

Long texts index the exact content of segments.  A set need not index all of them, only one more
than it can differ in from any similar set.  It takes the segments with the most elements, which
say most, and a few spare ones.  Of these it then leaves out the most frequent ones, which are
the costly ones.  Short texts have few segments; they use
half as many larger ones, and index each with and without every single element, which still
meets when the sets differ there by one element.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textweave.llm.components import smallest_reachable
from textweave.llm.tables import stored, texts
from textweave.llm.words import SPACED, column_words, mix, ngram_hashes

BAND_RATIO = 3
#: Up to so many differences, segments are indexed with their one-deletion neighbours.
SHORT = 3
#: Bits of the filter for repeated index keys, however many keys there are.
FILTER_BITS = 1 << 27


@dataclass(frozen=True)
class Band:
    """Sets of low to high - 1 elements; two similar ones differ in ``differences`` at most."""

    number: int
    low: int
    high: int
    differences: int

    @property
    def short(self) -> bool:
        return self.differences <= SHORT

    @property
    def segments(self) -> int:
        return self.differences // 2 + 1 if self.short else self.differences + 1 + self.spare

    @property
    def spare(self) -> int:
        """How many of its index keys a set can do without."""
        return 0 if self.short else 1 + self.differences // 12


def size_bands(largest: int, percent: int) -> list[Band]:
    """Bands up to the given set size for a similarity of ``percent`` / 100."""
    bands, low = [], 1
    while low <= largest:
        high = max(low + 1, int(low * BAND_RATIO))
        bands.append(Band(len(bands), low, high, 2 * (high - 1) * (100 - percent) // (100 + percent)))
        low = high
    return bands


def shingle_sets(batch_column, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct n-gram hashes) of each text; a text with fewer than n words is
    one n-gram, a text without words has none."""
    for row, _, words in column_words(batch_column, SPACED, lower=True):
        hashes = words.hashes()
        grams = ngram_hashes(hashes, n)
        for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
            if b - a >= n:
                yield row + i, np.unique(grams[a:b - n + 1])
            else:
                yield row + i, ngram_hashes(hashes[a:b], b - a) if b > a else grams[:0]


def segment_keys(elements: np.ndarray, band: Band, percent: int) -> np.ndarray:
    """Hashes of the set's segments, for short sets with their one-deletion neighbours.

    Long sets rank their segments by number of elements, then by hash. Let a set differ from
    similar ones in d segments at most. Among its first d + 1 + spare segments are then the first
    spare + 1 of those that it shares with a similar set, which has them among its own.
    """
    place = (mix(elements + np.uint64(band.number)) % np.uint64(band.segments)).astype(np.int64)
    value = mix(elements ^ np.uint64(0x5DEECE66D))
    total = np.zeros(band.segments, dtype=np.uint64)
    np.add.at(total, place, value)
    label = np.arange(band.segments, dtype=np.uint64) + np.uint64((band.number + 1) << 32)
    keys = mix(total + mix(label))
    if band.short:
        return np.unique(np.append(keys, mix(total[place] - value + mix(label[place]))))
    largest = min(band.high - 1, len(elements) * 100 // percent)
    differences = (len(elements) + largest) * (100 - percent) // (100 + percent)
    ranked = np.lexsort((keys, -np.bincount(place, minlength=band.segments)))
    return keys[ranked[:differences + 1 + band.spare]]


def similar_documents(docs: DataFrame, n: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents by links between sets of ``n`` consecutive words that have a Jaccard
    similarity of ``percent`` / 100 or more.

    Words are everything between ASCII white space, with ASCII letters in lower case.
    Returns doc_id, n_shingles (the set's size) and component_id, the smallest doc_id
    reachable over links.  A null text or a text without words has an empty set and links
    with nothing; rows without an id are left out.

    Equal sets are joined first and stand for one set from then on.  Sets with the same index
    key are compared with their leader, the one with the smallest id, not all with each other.
    Links between members that are not similar to the leader are found by what they have in
    common against it, so no link between groups is lost.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must lie between 70 and 100, so that similar sets lie in neighbouring size bands")
    docs = texts(docs, id_col, text_col)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, low, high = (np.zeros(batch.num_rows, dtype=np.int64) for _ in range(3))
            for row, elements in shingle_sets(batch.column(1), n):
                size[row] = len(elements)
                low[row] = int(elements.sum(dtype=np.uint64).view(np.int64))
                high[row] = int(mix(elements + np.uint64(1)).sum(dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (size, low, high))],
                                             names=["doc_id", "n_shingles", "low", "high"])

    sets = stored(docs.mapInArrow(describe, "doc_id long, n_shingles long, low long, high long"), "sets")
    classes = sets.where("n_shingles > 0").groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("first_doc"))
    classes = stored(classes, "classes")
    bands = size_bands(classes.agg(F.coalesce(F.max("n_shingles"), F.lit(0))).first()[0], percent)
    limits = np.array([b.low for b in bands])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), []
            for row, elements in shingle_sets(batch.column(1), n):
                own = int(np.searchsorted(limits, len(elements), side="right")) - 1 if len(elements) else len(bands)
                for band in bands[own:own + 2]:
                    if band.differences and (band.number == own or 100 * len(elements) >= percent * band.low):
                        keys = segment_keys(elements, band, percent)
                        rows.append((ids[row], band.number, len(elements), band.spare, keys.view(np.int64)))
                if len(rows) > 1000:
                    yield packed(rows)
                    rows = []
            if rows:
                yield packed(rows)

    indexed = docs.mapInArrow(index, "doc_id long, band int, n_shingles long, spare int, keys array<long>")
    chosen = indexed.join(classes.select(F.col("first_doc").alias("doc_id")), "doc_id", "left_semi")
    groups = linked_groups(docs, rare_keys(stored(chosen, "index"), "band"), n, percent)
    found = classes.join(groups.withColumnRenamed("node", "first_doc"), "first_doc", "left").select(
        "n_shingles", "low", "high", F.coalesce("component", "first_doc").alias("component_id"))
    return sets.join(found, ["n_shingles", "low", "high"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def rare_keys(indexed: DataFrame, *others: str) -> DataFrame:
    """(key, doc_id, n_shingles, others, rank) of index keys that several rows have. Of each row's keys,
    its ``spare`` most frequent ones are left out; rank counts from the most frequent one. The
    doc_id and others identify a row."""
    owner = ["doc_id", "n_shingles", *others]
    common = stored(indexed.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "common-keys")
    postings = with_common_keys(indexed.select(*owner, "spare", "keys"), common).select(*owner, "spare", F.explode("keys").alias("key"))
    kept = (postings.join(common, "key").groupBy(*owner, "spare")
            .agg(F.sort_array(F.collect_list(F.struct("n", "key")), False).alias("keys"))
            .select(*owner, "spare", F.posexplode("keys").alias("rank", "k")).where("rank >= spare"))
    return stored(kept.select(F.col("k.key").alias("key"), *owner, "rank"), "rare-postings")


def with_common_keys(indexed: DataFrame, common: DataFrame) -> DataFrame:
    """indexed without most keys that are not in common, so that they need no shuffle. A filter
    of FILTER_BITS bits decides; the keys that it lets through by chance go in the next join."""
    place = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (common.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = indexed.sparkSession.sparkContext.broadcast(bits.view(np.uint64))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            keys = column.flatten().to_numpy().view(np.uint64)
            at = keys & np.uint64(FILTER_BITS - 1)
            hit = (shared.value[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) > 0
            ends = np.append(0, np.cumsum(hit))[np.append(0, np.cumsum(column.value_lengths().to_numpy()))]
            kept = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[hit].view(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], kept], names=batch.schema.names)

    return indexed.mapInArrow(keep, indexed.schema)


def packed(rows: list[tuple]) -> pa.RecordBatch:
    """Index rows as one Arrow batch."""
    ids, numbers, sizes, spare, keys = zip(*rows)
    ends = np.append(0, np.cumsum([len(k) for k in keys]))
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(ids, pa.int64()), "band": pa.array(numbers, pa.int32()), "n_shingles": pa.array(sizes, pa.int64()),
        "spare": pa.array(spare, pa.int32()),
        "keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys), pa.int64()))})


def linked_groups(docs: DataFrame, postings: DataFrame, n: int, percent: int) -> DataFrame:
    """(node, component) over all verified links between sets that share an index key."""
    leaders = postings.groupBy("key").agg(F.min(F.struct("doc_id", "n_shingles")).alias("lead")).select(
        "key", F.col("lead.doc_id").alias("a"), F.col("lead.n_shingles").alias("a_size"))
    led = postings.join(leaders, "key").where("a < doc_id")
    sets = stored(needed_sets(docs, led.select("doc_id").union(led.select("a")).distinct(), n), "compared-sets")

    # First every set is compared with the leader that it shares most keys with.
    best = (led.where(near_sizes("a_size", "n_shingles", percent)).groupBy("doc_id", "a").agg(F.count("*").alias("n"))
            .groupBy("doc_id").agg(F.max_by("a", F.struct("n", "a")).alias("a")).select("a", F.col("doc_id").alias("b")))
    links = stored(similar_pairs(stored(best, "best-leaders"), sets, percent), "links")
    # Then with the leaders of its keys that are still in other groups.
    compared = stored(differences(led_pairs(links, postings), sets, percent), "differences")
    links = stored(links.union(compared.where("similar").select("leader", "doc_id")), "links")
    # Members of one key can be similar to each other and not to their leader. They then
    # share many of their differences from it, which become the next keys. One of the two has
    # the key among its rarest differences; the other one as well, unless the first is in the leader's group.
    postings = rare_keys(compared, "leader", "similar", "half").withColumn("rare", F.col("rank") >= F.col("half"))
    placed = stored(in_groups(postings, links), "placed")
    other = placed.select("key", F.col("doc_id").alias("b"), F.col("n_shingles").alias("b_size"), F.col("component").alias("b_component"),
                          F.col("rare").alias("b_rare"))
    pairs = (placed.where("rare").join(other, "key").where((F.col("component") != F.col("b_component")) & (F.col("b_rare") | F.col("similar"))
                                                           & near_sizes("n_shingles", "b_size", percent))
             .select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct())
    return smallest_reachable(links.union(similar_pairs(stored(pairs, "pairs"), sets, percent)))


def near_sizes(x: str, y: str, percent: int) -> Column:
    return 100 * F.least(x, y) >= percent * F.greatest(x, y)


def in_groups(postings: DataFrame, links: DataFrame) -> DataFrame:
    """postings with the component that each document has by the links so far."""
    return (postings.join(smallest_reachable(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select(*postings.columns, F.coalesce("component", "doc_id").alias("component")))


def led_pairs(links: DataFrame, postings: DataFrame) -> DataFrame:
    """Pairs (a, b) of a leader and a document for keys that join several groups. The smallest of
    those groups' first document leads, so that one document leads most keys of a large group."""
    placed = in_groups(postings, links)
    lead = placed.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("high")).where("a < high")
    led = (placed.join(lead, "key").where("doc_id <> a")
           .select("a", F.col("doc_id").alias("b"), "n_shingles").distinct())
    return stored(led, "led-pairs")


def differences(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Index rows for the elements in which a document b and its leader a differ, and whether
    the two are similar.

    Let x, y and their leader have X, Y and L elements, and let x and y differ from the leader in a
    and b elements.  Similar sets of X and Y elements differ in d * (X + Y) elements at most, with
    d = (100 - percent) / (100 + percent).  So if x and y are similar, they share at least
    (a + b - d * (X + Y)) / 2 of their differences.

    If one of them is not similar to the leader, b > d * (Y + L) say, the other shares more than
    (a - d * (X - L)) / 2 of its own: it can spare so many (``half``) and still meet the first. If both are not,
    this holds for both.  If x alone is not, it shares a - d * (X + Y) or more, as b is at least that,
    and can spare one less (``spare``).
    """
    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaders, keys, spare, half, similar = batch.column(0).to_numpy(), [], [], [], []
            for lead, x, y in zip(leaders, map(unpacked, batch.column(2)), map(unpacked, batch.column(3))):
                differing = np.setxor1d(x, y, assume_unique=True)
                similar.append(enough_shared(len(x), len(y), (len(x) + len(y) - len(differing)) // 2, percent))
                keys.append(mix(differing ^ mix(np.array([lead], dtype=np.uint64))).view(np.int64))
                half.append(max(0, (len(differing) * (100 + percent) - (len(y) - len(x)) * (100 - percent)) // (2 * (100 + percent))))
                most = (len(y) + len(y) * 100 // percent) * (100 - percent) // (100 + percent)
                spare.append(half[-1] if similar[-1] else min(half[-1], max(0, len(differing) - most - 1)))
            ends = np.append(0, np.cumsum([len(k) for k in keys]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(0), batch.column(4), pa.array(similar, pa.bool_()), pa.array(half, pa.int32()), pa.array(spare, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys)))],
                names=["doc_id", "leader", "n_shingles", "similar", "half", "spare", "keys"])

    return (with_elements(pairs, sets).select("a", "b", "x", "y", "n_shingles")
            .mapInArrow(differ, "doc_id long, leader long, n_shingles long, similar boolean, half int, spare int, keys array<long>"))


def enough_shared(x: int, y: int, same: int, percent: int) -> bool:
    """Whether sets of x and y elements with ``same`` common ones are similar."""
    return 100 * same >= percent * (x + y - same)


def with_elements(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Stored pairs (a, b) with the elements x of a and y of b. Of sets, which are large, only
    those that the pairs name are moved."""
    first = sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("x")).join(pairs.select("a"), "a", "left_semi")
    return pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("y")), "b").join(first, "a")


def needed_sets(docs: DataFrame, ids: DataFrame, n: int) -> DataFrame:
    """(doc_id, elements) of the given documents, with the sorted elements as 64-bit integers."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [elements.tobytes() for _, elements in shingle_sets(part.column(1), n)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.binary())], names=["doc_id", "elements"])

    return docs.join(ids.withColumnRenamed(ids.columns[0], "doc_id"), "doc_id", "left_semi").mapInArrow(build, "doc_id long, elements binary")


def unpacked(elements: pa.BinaryScalar) -> np.ndarray:
    """The elements of a compared set as 64-bit integers."""
    return np.frombuffer(elements.as_buffer(), dtype=np.uint64)


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have a similarity of percent / 100 or more."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.zeros(batch.num_rows, dtype=bool)
            for i, (x, y) in enumerate(zip(map(unpacked, batch.column(2)), map(unpacked, batch.column(3)))):
                both = np.sort(np.concatenate([x, y]), kind="stable")
                same = int(np.count_nonzero(both[1:] == both[:-1]))
                good[i] = enough_shared(len(x), len(y), same, percent)
            yield batch.select(["a", "b"]).filter(pa.array(good))

    return with_elements(pairs, sets).select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")
