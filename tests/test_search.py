"""Search against plain-Python TF-IDF cosines over all texts."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from textweave.plans import mail, replies

TERM = re.compile(r"\w{2,}")


def cosines(texts, question):
    """(text, score) of every text that shares a term with the question."""
    terms = {t: Counter(TERM.findall(t.lower())) for t in texts}
    df = Counter(term for own in terms.values() for term in own)
    weigh = lambda own: {t: n * (math.log((1 + len(texts)) / (1 + df[t])) + 1) for t, n in own.items()}
    norm = lambda w: math.sqrt(sum(x * x for x in w.values()))
    q, out = weigh(Counter(TERM.findall(question.lower()))), []
    for text, own in terms.items():
        w = weigh(own)
        dot = sum(x * q.get(t, 0) for t, x in w.items())
        if dot:
            out.append((text, dot / norm(w) / norm(q)))
    return sorted(out, key=lambda r: (-round(r[1], 9), r[0].encode()))


@pytest.mark.parametrize("question", [None, "the SERVER team, please! team zzzz", "budget"])
def test_ask_mail_archive(spark, small_root, question):
    held = defaultdict(set)
    for r in mail.split_sentences(spark, small_root).collect():
        held[r.sentence].add(r.email_id)
    options = {"question": question} if question else {}
    got = [(r.rank, r.sentence, round(r.score, 9), r.n_messages, r.email_id) for r in mail.ask_mail_archive(spark, small_root, **options).collect()]
    asked = question or "Which server had the outage after the database backup?"
    want = [(i, s, round(x, 9), len(held[s]), min(held[s])) for i, (s, x) in enumerate(cosines(list(held), asked)[:10], 1)]
    assert sorted(got) == want and len(got) > 1


def test_answer_from_context(spark):
    contexts = spark.createDataFrame([(1, "Cats sleep a lot. Dogs bark at night. Dogs bark at dawn."), (2, None), (3, "Nothing fits.")], "doc_id long, text string")
    asked = [(1, "When do dogs bark?"), (1, "who sleeps? cats"), (2, "dogs?"), (3, "dogs?"), (3, None)]
    got = replies.answer_from_context(contexts, spark.createDataFrame(asked, "doc_id long, question string")).collect()
    assert sorted((r.doc_id, r.question, r.answer) for r in got) == [(1, "When do dogs bark?", "Dogs bark at night."), (1, "who sleeps? cats", "Cats sleep a lot.")]
    texts = ["Cats sleep a lot.", "Dogs bark at night.", "Dogs bark at dawn."]
    for r in got:
        assert r.score == pytest.approx(dict(cosines(texts, r.question))[r.answer])
