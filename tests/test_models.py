"""Model-backed jobs checked by held-out accuracy and properties."""

import math

import pytest
from pyspark.sql import functions as F

from textweave.operators import sentiment as SN
from textweave.plans import analysis, mail, replies


def test_classifier_held_out_accuracy_and_case(spark, root):
    t = spark.read.parquet(f"{root}/support_tickets.parquet")
    out = replies.classify_tickets(spark, root)
    assert out.count() == t.count()
    assert {r[0] for r in out.select("label").distinct().collect()} <= set(replies.CATEGORIES)
    assert out.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    test = t.filter(F.col("category").isNotNull() & (F.col("ticket_id") % 5 == 0))
    acc = (test.join(out, "ticket_id").select((F.col("label") == F.col("category")).cast("double").alias("ok"))
           .agg(F.avg("ok")).first()[0])
    assert acc >= 0.85, acc
    model = replies.fit_text_classifier(t.filter(F.col("category").isNotNull() & (F.col("ticket_id") % 5 != 0)))
    lower = replies.predict_labels(model, t, "ticket_id").select("ticket_id", F.col("label").alias("a"))
    upper = replies.predict_labels(model, t.withColumn("text", F.upper("text")), "ticket_id") \
        .select("ticket_id", F.col("label").alias("b"))
    assert lower.join(upper, "ticket_id").filter(F.col("a") != F.col("b")).count() == 0


def test_topic_mixtures_sum_to_one(spark, small_root):
    mix = analysis.message_topic_mixture(spark, small_root)
    rows = mix.select("mixture", "dominant_topic").collect()
    assert rows
    for r in rows:
        assert abs(sum(r["mixture"]) - 1.0) < 1e-6
        assert r["mixture"][r["dominant_topic"]] == max(r["mixture"])


def test_sweep_covers_one_to_nine_topics(spark, small_root):
    rows = {r["k"]: r for r in analysis.topic_perplexity_sweep(spark, small_root).collect()}
    assert sorted(rows) == list(range(1, 10))
    assert all(r["perplexity"] > 1 and r["coherence"] is not None for r in rows.values())
    counts = [r["count"] for r in mail.mail_topic_tokens(spark, small_root).groupBy("token").count().collect()]
    entropy = -sum(n / sum(counts) * math.log(n / sum(counts)) for n in counts)
    assert rows[1]["perplexity"] == pytest.approx(math.exp(entropy))


def test_sentiment_rules(spark):
    """Made-up sentences and lexicon."""
    docs = spark.createDataFrame([(1, "a good day"), (2, "not good"), (3, "VERY good"), (4, "nothing here"),
                                  (5, None), (6, "good and bad")], "id long, text string")
    lexicon = spark.createDataFrame([("good", 0.7, 0.6, None), ("bad", -0.7, 0.7, None), ("very", None, None, 1.3)],
                                    "word string, polarity double, subjectivity double, intensity double")
    got = {r["id"]: (round(r["polarity"], 6), round(r["subjectivity"], 6)) for r in SN.sentiment_scores(docs, "id", "text", lexicon).collect()}
    assert got == {1: (0.7, 0.6), 2: (-0.35, 0.6), 3: (0.91, 0.78), 4: (0.0, 0.0), 5: (0.0, 0.0), 6: (0.0, 0.65)}
