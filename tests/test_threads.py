"""Thread summaries against a plain-Python version over the whole small table."""

import math
import re

from tests.conftest import data_root
from textweave.plans import analysis, mail


def _key(subject):
    k = re.sub(r"^(\s*(re|fwd?)\s*:\s*)+", "", (subject or "").strip().lower()).strip()
    return k or None


def _sentences(body):
    t = re.sub(r"\s+", " ", body or "").strip()
    return [p for p in re.split(r"(?<=[.!?]) ", t) if p]


def test_thread_summaries_match_python(spark):
    root = data_root("sf0.001")
    rows = mail.mail_load(spark, root).select("email_id", "subject", "body").collect()
    threads = {}
    for r in rows:
        k = _key(r["subject"])
        if k:
            threads.setdefault(k, []).append(r)
    want = {}
    for k, msgs in threads.items():
        sents = [(m["email_id"], i, s) for m in msgs for i, s in enumerate(_sentences(m["body"]))]
        n = len(sents)
        terms = [re.findall(r"[^\W]{2,}", s.lower()) for _, _, s in sents]
        df = {}
        for ts in terms:
            for t in set(ts):
                df[t] = df.get(t, 0) + 1
        scores, totals = [], {}
        for ts in terms:
            c = {}
            for t in ts:
                c[t] = c.get(t, 0) + 1
            raw = {t: v * (math.log((1 + n) / (1 + df[t])) + 1) for t, v in c.items()}
            norm = math.sqrt(sum(x * x for x in raw.values()))
            w = {t: x / norm for t, x in raw.items()} if norm else {}
            scores.append(sum(w.values()))
            for t, x in w.items():
                totals[t] = totals.get(t, 0.0) + x
        best = sorted(range(n), key=lambda i: (-round(scores[i], 12), -sents[i][0], -sents[i][1]))[:2]
        summary = " ".join(sents[i][2] for i in sorted(best, key=lambda i: (sents[i][0], sents[i][1])))
        kw = ", ".join(t for t, _ in sorted(totals.items(), key=lambda x: (-round(x[1], 12), x[0]))[:5])
        want[k] = (len(msgs), summary if n else None, kw if n else None)
    got = {r["thread"]: (r["n_messages"], r["summary"], r["keywords"])
           for r in analysis.thread_summaries(spark, root).collect()}
    assert got == {k: v for k, v in want.items() if v[1] is not None}
