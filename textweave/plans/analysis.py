"""Mail-corpus analysis jobs: sentiment, topic models, extractive summaries and
word-level tagging, stemming and lemmas; plus the per-author style profile of posts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textweave.functions.text import sentences as split_sentences
from textweave.operators import lexicons as LX
from textweave.operators import sentiment as SN
from textweave.operators import summarize as S
from textweave.operators import text as TX
from textweave.operators import topics as TP
from textweave.operators.table import top_k_per_group
from textweave.plans import mail
from textweave.plans.posts import posts
from textweave.session import cut_lineage
from textweave.sources.tables import read_table

# ---------------------------------------------------------------- sentiment


def mail_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Polarity, subjectivity and a positive / neutral / negative label per message."""
    m = mail.clean_messages(spark, root)
    s = SN.sentiment_scores(m, "email_id", "text", read_table(spark, root, "sentiment_lexicon"))
    return s.withColumn("label", SN.sentiment_label("polarity"))


def sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean polarity, label counts and the most positive and most negative message."""
    scored = mail_sentiment(spark, root).join(mail.clean_messages(spark, root).select("email_id", "text"), "email_id")
    return SN.sentiment_summary(scored, "email_id", "text")


# ---------------------------------------------------------------- topics

def _mail_topics(spark: SparkSession, root: str, k: int = 3) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(topic-term weights, message mixtures, term counts) of a model with k topics."""
    counts = TP.term_counts(mail.mail_topic_tokens(spark, root), "email_id")
    terms, mixtures = TP.fit_topics(counts, "email_id", (k,))
    return terms.drop("k"), TP.dominant_topics(mixtures.drop("k")), counts


def _keywords(terms: DataFrame, n: int) -> DataFrame:
    return F.broadcast(TP.keywords(top_k_per_group(terms, "topic_id", n, [F.desc("weight"), F.col("term")]), n))


def mail_topic_model(spark: SparkSession, root: str) -> DataFrame:
    """Three topics of the mail corpus: the weight of every term in every topic, ranked."""
    return TP.ranked_terms(_mail_topics(spark, root)[0])


def message_topic_mixture(spark: SparkSession, root: str, topn: int = 5) -> DataFrame:
    """Topic mixture, dominant topic and its keywords per message."""
    terms, mixtures, _ = _mail_topics(spark, root)
    return (mixtures.select("email_id", "mixture", "dominant_topic")
            .join(_keywords(terms, topn).withColumnRenamed("topic_id", "dominant_topic"), "dominant_topic", "left")
            .select("email_id", "mixture", "dominant_topic", "keywords"))


def mail_by_topic(spark: SparkSession, root: str, topic: int | None = None, topn: int = 5) -> DataFrame:
    """All messages whose dominant topic is ``topic``, with its keywords. Without a topic, that of
    the message with the smallest id that has topic tokens."""
    terms, mixtures, _ = _mail_topics(spark, root)
    if topic is None:
        first = mixtures.agg(F.min_by("dominant_topic", "email_id")).first()[0]
        topic = -1 if first is None else first
    found = mixtures.where(F.col("dominant_topic") == topic).select("email_id", F.col("dominant_topic").alias("topic"))
    words = _keywords(terms, topn).select(F.col("topic_id").alias("topic"), F.col("keywords").alias("topic_keywords"))
    messages = mail.mail_load(spark, root)
    return messages.join(found, "email_id").join(words, "topic").select(*messages.columns, "topic", "topic_keywords")


def mail_topic_report(spark: SparkSession, root: str, topn: int = 5) -> DataFrame:
    """Per dominant topic: keywords, message count and mean polarity; topics that
    dominate no message are absent."""
    mix = message_topic_mixture(spark, root, topn)
    pol = mail_sentiment(spark, root).select("email_id", "polarity")
    return (mix.join(pol, "email_id").groupBy(F.col("dominant_topic").alias("topic_id"), "keywords")
            .agg(F.count("*").cast("bigint").alias("num_emails"), F.avg("polarity").alias("mean_polarity")))


def topic_coherence(spark: SparkSession, root: str, topn: int = 20) -> DataFrame:
    """C_v coherence of each topic's top words over 110-token sliding windows."""
    best = top_k_per_group(_mail_topics(spark, root)[0], "topic_id", topn, [F.desc("weight"), F.col("term")])
    return TP.coherence_cv(mail.mail_topic_tokens(spark, root), "email_id", best, topn)


def topic_perplexity_sweep(spark: SparkSession, root: str, k_values=range(1, 10), topn: int = 20) -> DataFrame:
    """Perplexity and mean C_v coherence for models with each topic count. All models are
    fitted in the same rounds; one topic is the corpus's own term distribution."""
    tokens = cut_lineage(mail.mail_topic_tokens(spark, root))
    counts = TP.term_counts(tokens, "email_id")
    perplexity, terms = {}, []
    if 1 in k_values:
        perplexity[1], single = TP.single_topic(counts)
        terms.append(single.select(F.lit(1).alias("k"), "topic_id", "term", "weight"))
    several = tuple(k for k in k_values if k > 1)
    if several:
        fitted, mixtures = TP.fit_topics(counts, "email_id", several)
        terms.append(fitted)
        scores = mixtures.groupBy("k").agg(F.exp(-F.sum("log_likelihood") / F.sum("n_tokens"))).collect()
        perplexity |= {k: p for k, p in scores}
    best = top_k_per_group(reduce(DataFrame.unionByName, terms), ["k", "topic_id"], topn, [F.desc("weight"), F.col("term")])
    # The topics of all models are rated together under numbers of their own.
    own = best.withColumn("topic_id", F.col("k") * 1000 + F.col("topic_id"))
    coherence = TP.coherence_cv(tokens, "email_id", own, topn).groupBy(F.floor(F.col("topic_id") / 1000).cast("int").alias("k")).agg(F.avg("coherence").alias("coherence"))
    rows = spark.createDataFrame([(int(k), float(p)) for k, p in perplexity.items()], "k int, perplexity double")
    return rows.join(coherence, "k", "left").select("k", "perplexity", "coherence")


def topic_map(spark: SparkSession, root: str) -> DataFrame:
    """Topic shares, per-topic and corpus term frequencies and topic divergences."""
    return TP.topic_map(*_mail_topics(spark, root))


# ---------------------------------------------------------------- summaries

def _sentences(spark, root) -> DataFrame:
    return S.sentence_table(mail.clean_messages(spark, root), "email_id", "body")


def summarize_position(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The first ``n`` sentences of each message as its summary."""
    return S.position_summary(_sentences(spark, root), "email_id", n)


def summarize_tfidf(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The ``n`` sentences with the largest summed TF-IDF weight, in text order."""
    return S.top_sentences(S.tfidf_scores(_sentences(spark, root), "email_id"), "email_id", n)


def summarize_textrank(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The ``n`` best sentences by PageRank on the cosine-weighted sentence graph."""
    return S.top_sentences(S.graph_scores(_sentences(spark, root), "email_id", "textrank"), "email_id", n)


def summarize_lexrank(spark: SparkSession, root: str, n: int = 2, threshold: float = 0.1) -> DataFrame:
    """The ``n`` best sentences by PageRank on pairs with cosine >= ``threshold``."""
    return S.top_sentences(S.graph_scores(_sentences(spark, root), "email_id", "lexrank", threshold),
                           "email_id", n)


def summarize_lsa(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The ``n`` sentences longest in the rank-2 latent space of each message."""
    return S.top_sentences(S.graph_scores(_sentences(spark, root), "email_id", "lsa"), "email_id", n)


def thread_key(subject) -> "F.Column":
    """A mail thread's key: the subject lower-cased and trimmed, with any run of
    leading 're:', 'fw:' or 'fwd:' prefixes removed; NULL for an empty subject."""
    k = F.regexp_replace(F.lower(F.trim(subject)), r"^(\s*(re|fwd?)\s*:\s*)+", "")
    return F.when(F.trim(k) != "", F.trim(k))


def thread_summaries(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Per mail thread (messages sharing a subject once reply and forward prefixes
    are removed): message count, the ``n`` best sentences of the whole thread by
    TF-IDF weight in text order, and the five heaviest terms.  Threads whose
    messages hold no sentence are absent."""
    m = mail.clean_messages(spark, root).select("email_id", thread_key(F.col("subject")).alias("thread"), "body") \
        .filter(F.col("thread").isNotNull())
    sents = m.select("thread", "email_id", F.posexplode(split_sentences("body")).alias("sent_no", "sentence")) \
        .withColumn("sent_no", F.col("sent_no").cast("int"))
    counts = m.groupBy("thread").agg(F.count("*").cast("bigint").alias("n_messages"))
    return counts.join(S.collection_summary(sents, "thread", ["email_id", "sent_no"], n), "thread") \
        .select("thread", "n_messages", "summary", "keywords")


# ---------------------------------------------------------------- word tables

def tag_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Part-of-speech tag per message token from the tagged word list, suffix rules
    and a default noun tag."""
    tokens = mail.mail_topic_tokens(spark, root)
    tagged, rules = read_table(spark, root, "tagged_words"), read_table(spark, root, "tag_suffixes")
    return TX.tag_tokens(tokens, tagged, rules).select("email_id", "pos", "token", "tag")


def conflate_stems(spark: SparkSession, root: str) -> DataFrame:
    """Stem of every distinct message term by its longest matching suffix rule, with
    the number of forms sharing the stem."""
    rules = LX.table(spark, LX.SUFFIX_RULES, "suffix string, replacement string, min_stem int")
    return TX.conflate_stems(mail.mail_topic_tokens(spark, root), rules)


def lemmatize_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary form per message token; unknown forms pass through."""
    lemmas = LX.table(spark, LX.LEMMAS, "form string, lemma string")
    return TX.lemmatize(mail.mail_topic_tokens(spark, root), lemmas).select("email_id", "pos", "token", "lemma")


def style_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per author: tokens, verb density (verb tags over tokens) and the ratio of
    adjectives to nouns, from the tagged post words."""
    p = posts(spark, root).select("user_name", "post_id", "text")
    words = p.select("user_name", "post_id",
                     F.posexplode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)).alias("pos", "token"))
    tagged, rules = read_table(spark, root, "tagged_words"), read_table(spark, root, "tag_suffixes")
    t = TX.tag_tokens(words, tagged, rules)
    return t.groupBy("user_name").agg(
        F.count("*").cast("bigint").alias("n_tokens"),
        (F.count_if(F.col("tag").startswith("VB") | (F.col("tag") == "MD")) / F.count("*")).alias("verb_density"),
        F.try_divide(F.count_if(F.col("tag").startswith("JJ")), F.count_if(F.col("tag").startswith("NN")))
        .alias("adj_noun_ratio"))


# Reference SQL over DuckDB views of the same tables, used by the tests.

_MAIL_SENTENCES_SQL = mail.SPLIT_SENTENCES_SQL

SUMMARIZE_POSITION_SQL = """
WITH s AS ({sentences})
SELECT email_id, string_agg(sentence, ' ' ORDER BY sent_no) AS summary FROM s WHERE sent_no < 2 GROUP BY email_id
""".replace("{sentences}", _MAIL_SENTENCES_SQL)

SUMMARIZE_TFIDF_SQL = r"""
WITH s AS ({sentences}),
n AS (SELECT email_id, count(*) AS big_n FROM s GROUP BY email_id),
t AS (SELECT email_id, sent_no, unnest(regexp_extract_all(lower(sentence), '[\p{L}\p{N}_]{2,}')) AS term FROM s),
tf AS (SELECT email_id, sent_no, term, count(*) AS tf FROM t GROUP BY ALL),
df AS (SELECT email_id, term, count(*) AS df FROM tf GROUP BY ALL),
raw AS (
  SELECT tf.email_id, tf.sent_no, tf.tf * (ln((1 + n.big_n) / (1 + df.df)) + 1) AS r
  FROM tf JOIN df USING (email_id, term) JOIN n USING (email_id)),
w AS (SELECT email_id, sent_no, r / sqrt(sum(r * r) OVER (PARTITION BY email_id, sent_no)) AS w FROM raw),
sc AS (SELECT email_id, sent_no, sum(w) AS score FROM w GROUP BY ALL),
a AS (
  SELECT s.email_id, s.sent_no, s.sentence, coalesce(sc.score, 0.0) AS score
  FROM s LEFT JOIN sc USING (email_id, sent_no)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY email_id ORDER BY round(score, 12) DESC, sent_no DESC) AS rk FROM a)
SELECT email_id, sent_no, sentence, score FROM r WHERE rk <= 2
""".replace("{sentences}", _MAIL_SENTENCES_SQL)
