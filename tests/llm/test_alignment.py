"""Token alignment against a plain-Python version that encodes whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from textweave.llm.alignment import align_tokens, common_places, rate_links
from textweave.llm.queries import tokenizer_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts):
    """Per text (n_a, n_b, n_groups, n_links, n_best, count_sum, groups)."""
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    # Bytes without a printable character of their own are shown as the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(c): bytes([c]) for c in plain} | {chr(256 + k): bytes([c]) for k, c in enumerate(c for c in range(256) if c not in plain)}
    grouped = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids_a, ids_b = a.encode(whole.decode(), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a = [b"".join(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            grouped.append([])
            continue
        ends_a, ends_b = (set(np.cumsum([len(t) for t in side]).tolist()) for side in (bytes_a, bytes_b))
        groups = defaultdict(lambda: ([], []))
        for side, (ids, parts) in enumerate([(ids_a, bytes_a), (ids_b, bytes_b)]):
            at, group = 0, 0
            for i, part in zip(ids, parts):
                groups[group][side].append(i)
                at += len(part)
                group += at in ends_a and at in ends_b
        grouped.append(list(groups.values()))
    links = [Counter((x, y) for left, right in groups for x in left for y in right) for groups in grouped]
    held = Counter(pair for own in links for pair in own)
    top = defaultdict(int)
    for (x, _), n in held.items():
        top[x] = max(top[x], n)
    return [(sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(own.values()),
             sum(n for pair, n in own.items() if held[pair] == top[pair[0]]), sum(n * held[pair] for pair, n in own.items()),
             ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)) for groups, own in zip(grouped, links)]


@pytest.fixture(scope="module")
def rows():
    """Invented texts of pieces that tokenizers treat in special ways."""
    rng = random.Random(6)
    parts = ["word", "Überraschung", "été", "語彙", " ", " ", "　", "\u0085", " ", "  ", "\n", "\r\n", "\t", "don't", "'s", "12345", "<s>", "<0x0A>",
             "<|endoftext|>", "😀", "ﬁ", "\x00", "\x7f", "...", "====", "a" * 30, "“", "”", "und", "the", "İ", "​", " ", "\x1c"]
    texts = [None, "", " ", "  ", "a", " a", "a ", "a  ", "\n", "a▁b c", "▁", "x" * 3000, "the word " * 3000]
    texts += ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(1, 40))) for _ in range(250)]
    return [(i // 2, t, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("common_pairs", [1 << 19, 40])
def test_alignment(spark, rows, common_pairs):
    """Two rows share each id, and a column is named as a result's."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3)
    got = rate_links(align_tokens(docs, *FILES), common_pairs)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    want = [(i, *values) for (i, *_), values in zip(rows, plain_alignment([t for _, t, _ in rows]))]
    assert sorted(tuple(r) for r in got.select("doc_id", *names).collect()) == sorted(want)
    assert rate_links(align_tokens(docs.limit(0), *FILES)).count() == 0


def test_registered_alignment(spark, rows, tmp_path):
    spark.createDataFrame(rows[:60], "doc_id long, text string, links string").write.parquet(str(tmp_path / "documents.parquet"))
    want = [(i, *v[:6], sha256(v[6].encode()).hexdigest() if v[0] else "") for (i, *_), v in zip(rows, plain_alignment([t for _, t, _ in rows[:60]]))]
    assert sorted(map(tuple, tokenizer_alignment(spark, str(tmp_path)).collect())) == sorted(want)


def test_common_places():
    rng = np.random.default_rng(2)
    for n, m in ((0, 5), (1, 1), (3, 400), (200, 210), (50, 50)):
        short, long = (np.sort(rng.choice(500, k, replace=False)) for k in (n, m))
        at, other = common_places(short, long)
        assert short[at].tolist() == long[other].tolist() == sorted(set(short.tolist()) & set(long.tolist()))
