"""Lexicon sentiment scores per document.

Each word found in the lexicon contributes its polarity and subjectivity; the word
just before it can scale both (an intensifier) or flip and damp the polarity (a
negation, times -0.5).  A document's polarity is the mean over its lexicon hits,
clipped to [-1, 1], and its subjectivity the clipped mean in [0, 1]; 0 with no hits.
The lexicon is only as good as the table passed in.

Words are paired with their predecessor inside each row (array functions), then
joined to the word table (broadcast by the planner when it is small), so the only large
shuffle is the final per-document aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


NEGATIONS = ("not", "never", "no")


def sentiment_scores(docs: DataFrame, id_col: str, text_col: str, lexicon: DataFrame,
                     negations: tuple[str, ...] = NEGATIONS) -> DataFrame:
    """(id, polarity, subjectivity) for every document.

    lexicon: lower-case word, polarity and subjectivity of opinion words, and intensity: the factor by which
    the word scales the next one."""
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(r"[\p{L}']+"), 0)
    prev = F.concat(F.array(F.lit("")), F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))))
    pairs = docs.select(id_col, F.explode(F.arrays_zip(words.alias("w"), prev.alias("p"))).alias("z")) \
        .select(id_col, F.col("z.w").alias("word"), F.col("z.p").alias("prev"))
    lex = lexicon.where("polarity is not null").select("word", "polarity", "subjectivity")
    mods = lexicon.where("intensity is not null").select(F.col("word").alias("prev"), F.col("intensity").alias("factor"))
    hits = pairs.join(lex, "word").join(mods, "prev", "left").withColumn("negate", F.col("prev").isin(*negations))
    factor = F.coalesce("factor", F.lit(1.0))
    pol = F.when(F.col("negate"), F.col("polarity") * -0.5).otherwise(F.col("polarity") * factor)
    subj = F.col("subjectivity") * F.when(F.col("negate"), F.lit(1.0)).otherwise(factor)
    agg = hits.groupBy(id_col).agg(F.avg(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pol))).alias("__p"),
                                   F.avg(F.greatest(F.lit(0.0), F.least(F.lit(1.0), subj))).alias("__s"))
    return docs.select(id_col).join(agg, id_col, "left").select(
        id_col, F.coalesce("__p", F.lit(0.0)).alias("polarity"), F.coalesce("__s", F.lit(0.0)).alias("subjectivity"))


def sentiment_label(polarity, threshold: float = 0.1, labels=("positive", "neutral", "negative")):
    """Positive above ``threshold``, negative below ``-threshold``, else neutral."""
    p = F.col(polarity) if isinstance(polarity, str) else polarity
    return F.when(p > threshold, labels[0]).when(p < -threshold, labels[2]).otherwise(labels[1])


def sentiment_summary(scored: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row: mean polarity, documents per label, and the most positive and most
    negative document (smallest id on a tie)."""
    return scored.agg(
        F.avg("polarity").alias("mean_polarity"),
        F.count_if(F.col("label") == "positive").cast("bigint").alias("n_positive"),
        F.count_if(F.col("label") == "neutral").cast("bigint").alias("n_neutral"),
        F.count_if(F.col("label") == "negative").cast("bigint").alias("n_negative"),
        F.max_by(F.col(id_col), F.struct(F.col("polarity"), -F.col(id_col))).alias("most_positive_id"),
        F.max_by(F.col(text_col), F.struct(F.col("polarity"), -F.col(id_col))).alias("most_positive_text"),
        F.min_by(F.col(id_col), F.struct(F.col("polarity"), F.col(id_col))).alias("most_negative_id"),
        F.min_by(F.col(text_col), F.struct(F.col("polarity"), F.col(id_col))).alias("most_negative_text"))
