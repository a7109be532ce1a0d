"""Summaries against reference SQL (position, TF-IDF) and against a plain-Python
version of the per-message graph and latent-space scores."""

import math
import re

import numpy as np

from tests.conftest import assert_same
from textweave.plans import analysis, mail


def test_position_matches_sql(spark, root):
    assert_same(analysis.summarize_position(spark, root), analysis.SUMMARIZE_POSITION_SQL, root, ["mail_messages"])


def test_tfidf_matches_sql(spark, root):
    assert_same(analysis.summarize_tfidf(spark, root), analysis.SUMMARIZE_TFIDF_SQL, root, ["mail_messages"])


def _sentences(body):
    t = re.sub(r"\s+", " ", body).strip()
    return [p for p in re.split(r"(?<=[.!?]) ", t) if p]


def _unit_tfidf(sents):
    n = len(sents)
    terms = [re.findall(r"[^\W]{2,}", s.lower()) for s in sents]
    df = {}
    for ts in terms:
        for t in set(ts):
            df[t] = df.get(t, 0) + 1
    vecs = []
    for ts in terms:
        v = {}
        for t in ts:
            v[t] = v.get(t, 0) + 1
        v = {t: c * (math.log((1 + n) / (1 + df[t])) + 1) for t, c in v.items()}
        norm = math.sqrt(sum(x * x for x in v.values()))
        vecs.append({t: x / norm for t, x in v.items()} if norm else {})
    return vecs


def _pagerank(adj, d=0.85):
    n = len(adj)
    out = [sum(row) for row in adj]
    r = [1.0 / n] * n
    for _ in range(10000):
        dangling = sum(r[i] for i in range(n) if out[i] == 0)
        nxt = [(1 - d) / n + d * (dangling / n + sum(r[j] * adj[j][i] / out[j] for j in range(n) if out[j]))
               for i in range(n)]
        done = sum(abs(a - b) for a, b in zip(nxt, r)) < 1e-13
        r = nxt
        if done:
            break
    s = sum(r)
    return [x / s for x in r]


def _brute(bodies, method):
    out = {}
    for eid, body in bodies.items():
        sents = _sentences(body or "")
        if not sents:
            continue
        vecs = _unit_tfidf(sents)
        n = len(sents)
        if method == "lsa":
            terms = sorted({t for v in vecs for t in v})
            x = np.array([[v.get(t, 0.0) for t in terms] for v in vecs]) if terms else np.zeros((n, 0))
            k = min(2, n, len(terms))
            if k == 0:
                scores = [0.0] * n
            else:
                u, s, _ = np.linalg.svd(x, full_matrices=False)
                scores = list(np.linalg.norm(u[:, :k] * s[:k], axis=1))
        else:
            sim = [[0.0 if i == j else round(sum(w * vecs[j].get(t, 0.0) for t, w in vecs[i].items()), 12)
                    for j in range(n)] for i in range(n)]
            if method == "lexrank":
                adj = [[1.0 if i != j and sim[i][j] >= 0.1 else 0.0 for j in range(n)] for i in range(n)]
            else:
                adj = [[max(sim[i][j], 0.0) for j in range(n)] for i in range(n)]
            scores = _pagerank(adj)
        ranked = sorted(range(n), key=lambda i: (-round(scores[i], 9), -i))[:2]
        for i in ranked:
            out[(eid, i)] = (sents[i], scores[i])
    return out


def _check(spark, root, method, job):
    bodies = {r["email_id"]: r["body"] for r in mail.mail_load(spark, root).select("email_id", "body").collect()}
    want = _brute(bodies, method)
    got = {(r["email_id"], r["sent_no"]): (r["sentence"], r["score"]) for r in job(spark, root).collect()}
    assert got.keys() == want.keys()
    for k, (sent, score) in want.items():
        assert got[k][0] == sent
        assert abs(got[k][1] - score) < 1e-6, (k, got[k][1], score)


def test_textrank_matches_brute_force(spark, small_root):
    _check(spark, small_root, "textrank", analysis.summarize_textrank)


def test_lexrank_matches_brute_force(spark, small_root):
    _check(spark, small_root, "lexrank", analysis.summarize_lexrank)


def test_lsa_matches_brute_force(spark, small_root):
    _check(spark, small_root, "lsa", analysis.summarize_lsa)
