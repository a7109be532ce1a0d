"""Duplicate removal and decontamination against plain-Python versions on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from textweave.llm.components import smallest_reachable
from textweave.llm.decontaminate import find_contamination
from textweave.llm.line_dedup import drop_shared_lines
from textweave.llm.repeated_spans import remove_repeated_spans
from textweave.llm.similarity_join import similar_documents

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, key string, component string, spans string"


def lower(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


def edited(rng, words, share):
    return [f"x{rng.randrange(10 ** 6)}" if rng.random() < share else w for w in words]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: odd ones, copies, near copies with few and many edits, shared passages."""
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    base, passage = text(300), text(70)
    texts = [None, "", " \t\n", "one", "Two words", "two WORDS", "é ü ß", "a " * 300, " ".join(text(5000))]
    texts += [" ".join(edited(rng, base, share)) for share in (0, 0, 0.01, 0.01, 0.02, 0.03, 0.04, 0.06, 0.1) for _ in range(4)]
    texts += [" ".join(text(30) + passage + text(n)) for n in (0, 10, 40)]
    texts += ["\n".join([" Shared line ", f"own {i}", "shared LINE", ""]) for i in range(4)]
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "k", "c", "s") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents(docs, rows, empty):
    sets = {}
    for i, t in rows:
        w = SPACED.findall(lower(t or ""))
        sets[i] = {tuple(w[k:k + 3]) for k in range(len(w) - 2)} if len(w) >= 3 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                same = len(sets[a] & sets[b])
                if same and 100 * same >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert similar_documents(empty).count() == 0


def test_repeated_spans(docs, rows, empty):
    for window in (7, 50):
        first, want = {}, {}
        for i, t in rows:
            w, gone = SPACED.findall(t or ""), set()
            for k in range(len(w) - window + 1):
                if first.setdefault(tuple(w[k:k + window]), i) < i:
                    gone.update(range(k, k + window))
            want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
        got = remove_repeated_spans(docs, window=window).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want
        assert all(sum(s.stop - s.start for s in r.spans) == r.n_removed for r in got)
    assert remove_repeated_spans(empty).count() == 0


def test_shared_lines(docs, rows, empty):
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    lines = {i: (t or "").split("\n") for i, t in rows}
    holders = {}
    for i, own in lines.items():
        for line in own:
            holders.setdefault(key(line), set()).add(i)
    for keep_first in (False, True):
        got = {r.doc_id: r for r in drop_shared_lines(docs, min_documents=3, keep_first=keep_first, filter_bits=1 << 12).collect()}
        for i, own in lines.items():
            kept = [x for x in own if not key(x) or len(holders[key(x)]) < 3 or keep_first and i == min(holders[key(x)])]
            assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(own), len(own) - len(kept))
    assert drop_shared_lines(empty).count() == 0


def test_contamination(spark, docs, rows, empty):
    longest = WORDS.findall(next(t for _, t in rows if t and len(t) > 9000))
    items = [(1, " ".join(longest[40:60])), (2, "TWO, words"), (3, None), (4, "..."), (5, " ".join(longest[55:70]))]
    windows = {}
    for i, t in items:
        w = WORDS.findall(lower(t or ""))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(i))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in find_contamination(docs, table, cut=True).collect()}
    for i, t in rows:
        w, hit, names = WORDS.findall(lower(t or "")), set(), set()
        for phrase, own in windows.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k:k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    names |= own
        assert {k for s in got[i].spans for k in range(s.start, s.stop)} == hit
        assert (got[i].n_words, got[i].items) == (len(w), sorted(names))
        assert WORDS.findall(lower(got[i].text or "")) == [x for k, x in enumerate(w) if k not in hit]
    assert find_contamination(empty, table).count() == 0
    assert not any(r.spans for r in find_contamination(docs, table.limit(0)).collect())
    in_parts = find_contamination(docs, table, cut=True, max_item_bytes=40)
    assert {r.doc_id: r for r in in_parts.collect()} == got


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in smallest_reachable(chain).collect()}
    assert got == {i: 0 for i in range(41)} | {80: 80, 90: 80}


def test_rows_that_share_an_id_keep_their_own_text(spark):
    """Two made-up texts under one id, each with another place for the shared line and passage."""
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, passage), (2, "own words " + passage), (2, passage + " other words"), (2, "short"), (3, None), (3, "own words " + passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.text) for r in remove_repeated_spans(docs, window=50).collect())
    assert got == [(1, passage), (2, "other words"), (2, "own words"), (2, "short"), (3, ""), (3, "")]
    lines = spark.createDataFrame([(1, "x\nshared"), (2, "SHARED\ny"), (2, "a\nb\nshared "), (2, "a\nb\nc")], "doc_id long, text string")
    got = sorted((r.doc_id, r.text, r.n_dropped) for r in drop_shared_lines(lines, min_documents=2).collect())
    assert got == [(1, "x", 1), (2, "a\nb", 1), (2, "a\nb\nc", 0), (2, "y", 1)]
