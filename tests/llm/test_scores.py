"""Quality rules, licence scans and toxicity scores on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

from textweave.llm.licenses import scan_licenses
from textweave.llm.quality import judge_quality
from textweave.llm.toxicity import score_toxicity, train_toxicity


def test_quality(spark):
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choice(["ab", "cd", "ef", "gh", "ij", "kl", "mn", "ü"]) for _ in range(n))
    texts = [None, "", "a b c", "same line\nsame line\n \n \nother #x|", "a b c d e " * 4, *(text(n) for n in range(4, 60))]
    texts += [" ".join(f"{w}$$$" for w in f"{i} clean words with far too many symbols behind each one of them".split()) for i in range(3)]
    docs = spark.createDataFrame([(i, t, None if i % 2 else "en", "s", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_words long")
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    for i, t in enumerate(texts):
        w, lines = (t or "").split(), [x for x in (t or "").split("\n") if x.strip()]
        windows = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        count = Counter(windows)
        again = {k + j for k, x in enumerate(windows) if count[x] > 1 for j in range(5)}
        assert tuple(got[i])[1:6] == (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(again))
        assert got[i].base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w))
        assert got[i].kept == (not got[i].base_failed and "$$$" not in t)
    assert judge_quality(docs.limit(0)).count() == 0


def test_licenses(spark):
    texts = {1: "Licensed under CC-BY 4.0; GNU General Public License. All rights\nreserved, all rights reserved", 2: None, 3: "",
             4: "general license public, all rights are reserved", 5: "Lesser General Public License " + "x " * 3000}
    docs = spark.createDataFrame([(i, t, "mine") for i, t in texts.items()], "doc_id long, text string, labels string")
    got = {r.doc_id: tuple(r)[1:7] for r in scan_licenses(docs).collect()}
    assert got[1] == (16, 4, 2, 13, "cc-by,gpl,reserved", "cc-by,gpl,reserved")
    assert got[2] == got[3] == (0, 0, None, None, "", "")
    assert got[4] == (7, 0, None, None, "", "")
    assert got[5] == (3004, 1, 1, 1, "gpl", "gpl,lgpl")
    assert scan_licenses(docs.limit(0)).count() == 0


def test_toxicity(spark):
    """Made-up sentences: two insults mark the toxic ones, and those name one group more often."""
    rng = random.Random(2)
    fill = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    rows = []
    for i in range(900):
        toxic = i % 3 == 0
        words = fill(20) + (["blorgish", "snarf"][:1 + i % 2] if toxic else []) + (["muslim"] if rng.random() < (0.7 if toxic else 0.1) else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows + [(1000, None, None), (1001, "the muslim family", None), (1002, "the christian family", None)],
                                 "doc_id long, text string, toxic int")
    model = train_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 600").select("doc_id", "toxic"))
    got = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    held = [(got[i] >= 0.7) == bool(t) for i, _, t in rows if i >= 600]
    assert sum(held) >= 0.95 * len(held)
    assert abs(got[1001] - got[1002]) < 0.1 and got[1001] < 0.7 and 0 <= got[1000] < 0.7
    empty = train_toxicity(docs.limit(0), docs.limit(0))
    assert set(score_toxicity(docs.limit(5), empty).toPandas().score.round(3)) == {0.047}
