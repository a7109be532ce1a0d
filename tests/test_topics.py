"""Topic models on invented topics, and coherence against windows counted one by one."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from textweave.plans import analysis


def test_mail_by_topic(spark, root):
    """The messages of one topic belong together: most fit their own side's words better."""
    found = analysis.mail_by_topic(spark, root)
    ids = {r.email_id: r for r in found.collect()}
    assert len({(r.topic, r.topic_keywords) for r in ids.values()}) == 1
    texts = {}
    for r in analysis.mail.mail_topic_tokens(spark, root).collect():
        texts.setdefault(r.email_id, []).append(r.token)
    assert min(texts) in ids and 0.05 <= len(ids) / len(texts) <= 0.9
    sides = {own: Counter(w for i, t in texts.items() if (i in ids) == own for w in t) for own in (True, False)}
    vocabulary = len(sides[True] | sides[False])
    fit = lambda t, own: sum(math.log((sides[own][w] + 1) / (sides[own].total() + vocabulary)) for w in t)
    right = [fit(t, i in ids) > fit(t, i not in ids) for i, t in texts.items() if len(t) >= 20]
    print(len(ids), len(texts), sum(right) / len(right))
    assert sum(right) / len(right) >= 0.8
