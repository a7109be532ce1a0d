"""Mixing sources to target weights, in blocks of a fixed number of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textweave.llm.tables import stored, texts
from textweave.llm.words import SPACED, column_words, mix
from textweave.session import ship_with_tasks


def source_targets(sizes: dict, weights: dict, limit: float = 3.0) -> dict:
    """How much to take of each source: the total size shared by weight, where a source gives
    ``limit`` times its size at most and the others share what it can't give."""
    targets, open_ = {}, {s for s in sizes if sizes[s] > 0}
    left = float(sum(sizes.values()))
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > limit * sizes[s]}
        if not full:
            targets |= {s: left * weights[s] / total for s in open_}
            break
        targets |= {s: limit * sizes[s] for s in full}
        left -= sum(limit * sizes[s] for s in full)
        open_ -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray, back: bool = False) -> np.ndarray:
    """A pseudorandom permutation of 0 .. size - 1 for each seed, one index at a time: a
    four-round Feistel network over the next even number of bits, walked until it lands inside.
    With ``back`` the inverse permutation."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, open_ = index.astype(np.uint64), np.arange(len(index))
    while len(open_):
        left, right = out[open_] >> half[open_], out[open_] & mask[open_]
        if back:
            left, right = right, left
        for turn in reversed(range(4)) if back else range(4):
            left, right = right, left ^ (mix(right + seed[open_] + np.uint64(turn << 56)) & mask[open_])
        if back:
            left, right = right, left
        out[open_] = (left << half[open_]) | right
        open_ = open_[out[open_] >= size[open_].astype(np.uint64)]
    return out.astype(np.int64)


def turn_seed(source: np.ndarray, turn: np.ndarray, seed: int) -> np.ndarray:
    """The seed of the permutation in which a source's blocks come in one turn."""
    return mix((source.astype(np.uint64) << np.uint64(32)) + turn.astype(np.uint64) + np.uint64(seed << 48))


def block_quota(source: int, size: int, target: float, block_size: int, seed: int) -> int:
    """How many blocks of a source come nearest to its target. Its last block can be short, so
    it matters whether that one is among the blocks of the last turn."""
    if not size:
        return 0
    blocks, (turns, rest) = -(-size // block_size), divmod(target, size)
    number = lambda n: np.array([n], dtype=np.int64)
    short = permuted(number(blocks - 1), number(blocks), turn_seed(number(source), number(int(turns)), seed), back=True)[0]
    words = lambda n: n * block_size - (blocks * block_size - size if n > short else 0)
    fewest = int(rest // block_size)
    return int(turns) * blocks + min(range(fewest, min(fewest + 2, blocks) + 1), key=lambda n: abs(words(n) - rest))


def shard_counts(quotas: np.ndarray, shard_slots: int, seed: int) -> Iterator[np.ndarray]:
    """How many slots each source gets in each output shard: multinomial draws by what is left
    of the sources' quotas, so that all shards together use the quotas up."""
    rng, left = np.random.default_rng(seed), quotas.astype(np.int64).copy()
    while left.sum():
        size = min(shard_slots, int(left.sum()))
        count = np.minimum(rng.multinomial(size, left / left.sum()), left)
        for i in np.argsort(count - left):
            more = min(size - count.sum(), left[i] - count[i])
            count[i] += more
        left -= count
        yield count


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                size_col: str = "size", block_size: int = 128, shard_slots: int = 1 << 16, limit: float = 3.0,
                seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """A mix of all sources as large as the corpus.

    docs has an id, a source and a size in words.  Sources in code-point order, null last,
    weigh 5, 2, 1 and so on again.  A source's documents are packed into blocks of
    ``block_size`` words; every output shard draws how many blocks it takes of each source,
    and a pseudorandom permutation names them, so no block comes again before all others of its
    source have come.  No document is taken more than ``limit`` times.

    Returns two tables. Pieces: shard, slot, doc_id, start and length (words of the document),
    turn (0 for a block's first use). Sources: source, source_size, target.  Rows without an id
    are left out; a null size counts as 0, and empty documents are in no piece; rows that share an id are packed one by one.
    """
    ship_with_tasks()
    spark = docs.sparkSession
    rows = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                              F.coalesce(F.col(size_col).cast("long"), F.lit(0)).alias("size")).where("doc_id is not null"), "sizes")
    # Documents are packed in groups of bounded size, so that a large source needs no single task.
    groups = rows.count() // 20_000 + 1
    rows = rows.withColumn("pack", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    packs = rows.groupBy("source", "pack").agg(F.sum("size").alias("size"))
    by_pack = Window.partitionBy("source").orderBy("pack")
    packs = packs.withColumn("pack_start", F.sum("size").over(by_pack) - F.col("size"))
    totals = {r["source"]: r["size"] for r in packs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    targets = source_targets(totals, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, limit)
    sources = spark.createDataFrame([(i, s, totals[s], targets[s]) for i, s in enumerate(names)],
                                    "source_no int, source string, source_size long, target double")

    in_pack = Window.partitionBy("source", "pack").orderBy("doc_id", "size")
    placed = (rows.join(packs.select(F.col("source").alias("s"), F.col("pack").alias("p"), "pack_start"),
                        F.col("source").eqNullSafe(F.col("s")) & (F.col("pack") == F.col("p")))
              .withColumn("begin", F.col("pack_start") + F.sum("size").over(in_pack) - F.col("size"))
              .join(F.broadcast(sources.select("source_no", F.col("source").alias("name"))), F.col("source").eqNullSafe(F.col("name")))
              .where("size > 0")
              .select("source_no", "doc_id", "begin", "size",
                      F.explode(F.sequence(F.expr(f"begin div {block_size}"), F.expr(f"(begin + size - 1) div {block_size}"))).alias("block")))
    start = F.greatest(F.lit(0), F.col("block") * block_size - F.col("begin"))
    stop = F.least(F.col("size"), (F.col("block") + 1) * block_size - F.col("begin"))
    pieces = placed.select("source_no", "block", "doc_id", start.alias("start"), (stop - start).alias("length"))

    blocks = np.array([-(-totals[s] // block_size) for s in names], dtype=np.int64)
    quotas = np.array([min(int(limit) * blocks[i], block_quota(i, totals[s], targets[s], block_size, seed))
                       for i, s in enumerate(names)], dtype=np.int64)
    used, plan = np.zeros(len(names), dtype=np.int64), []
    for shard, count in enumerate(shard_counts(quotas, shard_slots, seed)):
        plan += [(shard, i, int(used[i]), int(c), int(blocks[i])) for i, c in enumerate(count) if c]
        used += count

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, source, number, size = (batch.column(i).to_numpy() for i in range(4))
            turn = number // size
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(shard), "source_no": pa.array(source), "turn": pa.array(turn.astype(np.int32)),
                "number": pa.array(number), "block": pa.array(permuted(number % size, size, turn_seed(source, turn, seed)))})

    slots = (spark.createDataFrame(plan, "shard int, source_no int, used long, count long, blocks long")
             .repartition(int(quotas.sum()) // 250_000 + 1, "shard", "source_no")
             .select("shard", "source_no", F.explode(F.expr("sequence(used, used + count - 1)")).alias("number"), "blocks")
             .mapInArrow(draw, "shard int, source_no int, turn int, number long, block long")
             .withColumn("slot", F.xxhash64("shard", "source_no", "number")))
    # The slots grow out of a small table, so Spark would take them for small too and broadcast them.
    mixed = slots.hint("merge").join(pieces, ["source_no", "block"]).select("shard", "slot", "doc_id", "start", "length", "turn")
    return mixed, sources.drop("source_no")


def mixed_texts(docs: DataFrame, pieces: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, turn, text) of what the mix takes: one row for each turn of a document, with the
    taken pieces in text order. Neighbouring pieces stay joined as in the text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in column_words(batch.column(1), SPACED):
                raw, out = words.data.tobytes(), []
                for first, spans in zip(words.first, batch.column(3).slice(row, end - row).to_pylist()):
                    parts, stop = [], -1
                    for s in sorted(spans, key=lambda s: s["start"]):
                        if s["start"] != stop:
                            parts.append([first + s["start"], 0])
                        stop = s["start"] + s["length"]
                        parts[-1][1] = first + stop - 1
                    out.append(b"\n".join(raw[words.starts[a]:words.ends[b]] for a, b in parts).decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), batch.column(2).slice(row, end - row),
                                                  pa.array(out, pa.string())], names=["doc_id", "turn", "text"])

    taken = pieces.groupBy("doc_id", "turn").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    return texts(docs, id_col, text_col).join(taken, "doc_id").select("doc_id", "text", "turn", "spans").mapInArrow(
        cut, "doc_id long, turn int, text string")
