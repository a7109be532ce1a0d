"""Wavelet matrices, token files, separator scans and source mixing: exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from textweave.llm.fm_index import FMIndex
from textweave.llm.mixing import block_quota, mix_sources, mixed_texts, permuted, source_targets, turn_seed
from textweave.llm.separators import count_document_tokens
from textweave.llm.tables import new_folder
from textweave.llm.token_files import read_token_files, write_token_files
from textweave.llm.wavelet import WaveletMatrix

TEXTS = [(9, "The cat's 12 Hats, <|endoftext|> über ÉTÉ"), (2, None), (5, ""), (7, "a b " * 3000), (11, "# the end\n\n# of it"), (None, "lost")]


@pytest.fixture
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, 64, 1000])
def test_wavelet_matrix(n):
    values = np.random.default_rng(n).integers(0, 50, n).astype(np.uint16)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values, 6).to_bytes(), n, 6)
    assert (matrix.decode() == values).all()
    at = np.arange(n)
    assert (matrix.access(at) == values).all()
    for symbol in (0, 7, 49):
        places = np.flatnonzero(values == symbol)
        assert (matrix.rank(np.full(n, symbol), at) == np.cumsum(values == symbol) - (values == symbol)).all()
        assert (matrix.select(symbol, np.arange(len(places) + 2)) == np.append(places, [-1, -1])).all()


def test_fm_index():
    values = np.random.default_rng(3).integers(1, 4, 500)
    phrases = np.array([[0, 1, 2], [3, 3, 3], [0, 0, 2], [1, 2, 3]])
    lengths = np.array([2, 3, 1, 3])
    which, at = FMIndex(values).locate(phrases, lengths)
    want = {(i, k) for i, n in enumerate(lengths) for k in range(500 - n + 1) if (values[k:k + n] == phrases[i, 3 - n:]).all()}
    assert set(zip(which.tolist(), at.tolist())) == want and len(at) == len(want)


def test_token_files(spark, tokenizer):
    from tokenizers import Tokenizer
    path = new_folder(spark, "test-tokens")
    write_token_files(spark.createDataFrame(TEXTS, "doc_id long, text string"), path, tokenizer, end_id=2, slice_bytes=50)
    model, start, want = Tokenizer.from_file(tokenizer), 0, []
    for i, text in sorted(x for x in TEXTS if x[0] is not None):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, path).collect())) == want


def test_separator_scan(spark, tmp_path):
    """Made-up ids; 9 ends a document."""
    files = {"a": [1, 9, 9, 2, 3, 4, 5, 6, 7, 9], "b": [1, 2, 3, 4, 5], "c": [], "d": [9]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, dtype="<u2").tobytes())
    got = sorted((r.file[-1], r.doc_index, r.start, r.n_tokens, r.complete)
                 for r in count_document_tokens(spark, str(tmp_path), 9, block_tokens=3).collect())
    assert got == [("a", 0, 0, 1, True), ("a", 1, 2, 0, True), ("a", 2, 3, 6, True), ("b", 0, 0, 5, False), ("d", 0, 0, 0, True)]


def test_permutation_and_targets():
    for size in (1, 2, 7, 100):
        n = np.arange(size)
        assert sorted(permuted(n, np.full(size, size), np.full(size, 5, dtype=np.uint64))) == n.tolist()
    assert source_targets({"a": 10, "b": 1000, "c": 0}, {"a": 5, "b": 2, "c": 1}) == {"a": 30, "b": 980, "c": 0}


def test_mix(spark):
    words = lambda i: 40 + i % 300
    docs = spark.createDataFrame([(i, "p" if i % 9 else None if i % 2 else "q", words(i), " ".join(f"{i}-{k}" for k in range(words(i)))) for i in range(600)]
                                 + [(600, "q", 0, ""), (601, "empty", None, None)], "doc_id long, source string, size long, text string")
    pieces, sources = mix_sources(docs, block_size=16)
    rows, again = ({tuple(r) for r in mix_sources(docs, block_size=16)[0].collect()} for _ in range(2))
    assert rows == again
    taken = {s: 0 for s in ("p", "q", None)}
    of = {r.doc_id: r for r in docs.collect()}
    use = {}
    for _, _, i, start, length, turn in rows:
        taken[of[i].source] += length
        for k in range(start, start + length):
            use[i, k] = use.get((i, k), 0) + 1
    assert max(use.values()) <= 3
    for s in sources.where("target > 0").collect():
        assert abs(taken[s.source] - s.target) < 0.03 * s.target + 64
    cut = mixed_texts(docs, pieces).collect()
    assert sum(len(r.text.split()) for r in cut) == sum(taken.values())
    assert all(w.startswith(f"{r.doc_id}-") for r in cut for w in r.text.split())
    assert mix_sources(docs.limit(0))[0].count() == 0


def test_small_sources_reach_their_targets(spark):
    sizes = {"a": 20, "b": 43, "c": 257, "d": 1025, "e": 400_000}
    docs = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes.items())], "doc_id long, source string, size long")
    pieces, sources = mix_sources(docs)
    taken = {list(sizes)[r.doc_id]: r.n for r in pieces.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    target = {r.source: r.target for r in sources.collect()}
    assert all(taken[s] == target[s] == 3 * sizes[s] for s in "abcd")
    assert abs(taken["e"] - target["e"]) <= 64


def test_quota_is_nearest_to_target():
    for size in (1, 20, 129, 257, 1000, 5000):
        for target in np.linspace(0, 3 * size, 50):
            blocks = -(-size // 128)
            lengths = [128] * (blocks - 1) + [size - 128 * (blocks - 1)]
            number, whole = np.arange(3 * blocks), np.full(3 * blocks, blocks)
            order = permuted(number % blocks, whole, turn_seed(np.full(3 * blocks, 4), number // blocks, 7))
            words = np.append(0, np.cumsum(np.array(lengths)[order]))
            assert abs(words[block_quota(4, size, target, 128, 7)] - target) == np.abs(words - target).min()
