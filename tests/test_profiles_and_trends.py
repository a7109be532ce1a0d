"""Column profiles, cohorts, ticket routing, money amounts and trend moods."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest

from tests.conftest import assert_same, data_root
from textweave.operators.table import describe_strings
from textweave.plans import mail, posts, replies


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql, names", [
    (mail.mail_text_profile, mail.MAIL_TEXT_PROFILE_SQL, ["mail_messages"]),
    (replies.ticket_triage, replies.TICKET_TRIAGE_SQL, ["support_tickets", "model_replies"]),
    (replies.reply_accuracy, replies.REPLY_ACCURACY_SQL, ["support_tickets", "model_replies"]),
    (posts.signup_cohorts, posts.SIGNUP_COHORTS_SQL, ["account_profiles", "social_posts"]),
])
def test_against_sql(spark, tables, job, sql, names):
    assert_same(job(spark, data_root(tables)), sql, data_root(tables), names)


def test_describe_strings(spark):
    """Ties, single values, empty texts and columns without values."""
    df = spark.createDataFrame([("b", "x", None), ("a", "", None), ("b", None, None), ("a", "é", None)], "p string, q string, r string")
    got = {tuple(r) for r in describe_strings(df, ["p", "q", "r"]).collect()}
    assert got == {("p", 4, 2, "a", 2), ("q", 3, 3, "", 1), ("r", 0, 0, None, None)}
    assert {tuple(r) for r in describe_strings(df.limit(0), ["p"]).collect()} == {("p", 0, 0, None, None)}


def test_post_amounts(spark, tmp_path):
    """Invented texts."""
    texts = {"30 € 45,50": [("€", 30.0)], "€ 1.234,50 and $5": [("€", 1234.5), ("$", 5.0)], "a5 € 5a € €5.30x": [], "12.5a€": [], "£1,234,567": [("£", None)],
             "5€.": [("€", 5.0)], "5  €": [], "é7$ 8$,9 $": [("$", 8.0), ("$", 9.0)], "€5€ 6": [("€", 5.0), ("€", 6.0)], "1..5 €": [("€", 5.0)]}
    rows = list(enumerate(texts))
    spark.createDataFrame(rows + rows[:1], "post_id long, text string").write.parquet(str(tmp_path / "social_posts.parquet"))
    got = defaultdict(list)
    for r in posts.post_amounts(spark, str(tmp_path)).orderBy("post_id", "pos").collect():
        assert r.pos == len(got[r.post_id])
        got[r.post_id].append((r.currency, r.amount))
    assert got == {i: texts[t] for i, t in rows if texts[t]}


def test_trend_sentiment(spark, small_root):
    read = lambda name: spark.read.parquet(os.path.join(small_root, name + ".parquet")).collect()
    words = {r.word: r for r in read("sentiment_lexicon")}
    days = defaultdict(list)
    for r in {r.post_id: r for r in read("social_posts")}.values():
        if r.repost_of is not None or r.text.startswith("RT @") or r.trend is None:
            continue
        tokens, hits = re.findall(r"[^\W\d_](?:[^\W\d_]|')*|'(?:[^\W\d_]|')*", r.text.lower()), []
        for before, word in zip(["", *tokens], tokens):
            if word in words and words[word].polarity is not None:
                scale = words[before].intensity if before in words and words[before].intensity else 1.0
                hits.append(max(-1.0, min(1.0, words[word].polarity * (-0.5 if before in ("not", "never", "no") else scale))))
        days[r.trend, r.created_at.date()].append(sum(hits) / len(hits) if hits else 0.0)
    got = {(r.trend, r.day): (r.n_posts, r.mean_polarity, r.positive_share, r.negative_share) for r in posts.trend_sentiment(spark, small_root).collect()}
    assert got.keys() == days.keys() and got
    for key, own in days.items():
        share = lambda test: sum(map(test, own)) / len(own)
        assert got[key] == pytest.approx((len(own), sum(own) / len(own), share(lambda p: p > 0.1), share(lambda p: p < -0.1)))
