"""Periodic runs against plain-Python versions, on small made-up sequences and texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from textweave.llm.lyndon import find_runs, lyndon_lengths
from textweave.llm.periodic_runs import collapse_runs
from textweave.llm.queries import run_digests


def plain_lyndon(s):
    is_lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
    return [max(j - i for j in range(i + 1, len(s) + 1) if is_lyndon(s[i:j])) for i in range(len(s))]


def plain_runs(s, shortest):
    """(start, length, period): stretches that keep a period, without those whose smallest period is another."""
    found = []
    for p in range(1, len(s) // 2 + 1):
        i = 0
        while i + p < len(s):
            j = i
            while j + p < len(s) and s[j] == s[j + p]:
                j += 1
            smaller = any(all(s[k] == s[k + q] for k in range(i, j + p - q)) for q in range(1, p))
            if j - i >= p and j + p - i >= shortest and not smaller:
                found.append((i, j + p - i, p))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_words_and_runs_of_short_sequences():
    rng = random.Random(3)
    for _ in range(400):
        s = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(24))]
        assert lyndon_lengths(s) == plain_lyndon(s)
        assert [tuple(r) for r in find_runs(np.array(s, dtype=np.int64)).tolist()] == plain_runs(s, 2)


@pytest.fixture(scope="module")
def rows():
    """Invented texts: odd ones, repeated passages inside others, and a long one."""
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "b", "ä", "Wort", "word", "語"])
    texts = [None, "", " \n\t", "one", "a " * 11, "a " * 12, "a b " * 4000, "A a " * 6, "x y " * 13]
    for _ in range(60):
        part = [word() for _ in range(rng.randrange(1, 15))]
        repeated = (part * 5)[:rng.randrange(1, 5 * len(part) + 1)]
        texts.append("  ".join([word() for _ in range(rng.randrange(20))] + repeated + [word() for _ in range(rng.randrange(20))]))
    return [(i // 2, t) for i, t in enumerate(texts)]


def test_collapse_runs(spark, rows):
    """Two texts share each id; columns of the input may be named as those of the result."""
    docs = spark.createDataFrame([(i, t, "r", "w") for i, t in rows], "doc_id long, text string, runs string, n_words string")
    got = sorted((r.doc_id, r.n_words, tuple(tuple(x) for x in r.runs), r.text) for r in collapse_runs(docs.repartition(3)).collect())
    want = []
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = plain_runs(words, 12) if len(words) < 1000 else [(0, len(words), 2)]
        gone = {k for a, length, p in runs for k in range(a + p, a + length)}
        want.append((i, len(words), tuple(runs), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert got == sorted(want)
    assert collapse_runs(docs.limit(0)).count() == 0
    assert collapse_runs(docs.withColumn("doc_id", docs.doc_id * 0 + None)).count() == 0


def test_run_digests(spark):
    """Of equally long runs the first is named; without runs the checksum is that of nothing."""
    text = " ".join(["a"] * 12 + ["x"] + ["b"] * 12)
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, two = run_digests(collapse_runs(docs)).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 2, 0, 12, 1, 12000)
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert tuple(two) == (2, 0, None, None, None, None, empty, empty)
