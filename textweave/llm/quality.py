"""Quality rules with thresholds that adapt to each language and source.

All measures are Spark SQL expressions over one row's text, so nothing is shuffled until the
small per-document measures are summarised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textweave.llm.tables import stored

SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
#: Measures that make a text worse as they grow, with the least threshold each can get.
#: Below it a text is never rejected, however uniform its group is.
MEASURES = {"symbols": 0.04, "repeated_lines": 0.5}


def let(value: Column, body) -> Column:
    """body(value) with the value computed once per row."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words in windows of five words that occur twice or more, the first time included."""
    def covered(starts: Column) -> Column:
        step = lambda at, k: F.when(k + 1 < F.size(starts), F.least(F.lit(WINDOW), F.get(starts, k + 1) - at)).otherwise(WINDOW)
        return F.aggregate(F.transform(starts, step), F.lit(0), lambda total, n: total + n)

    def repeats(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(ordered, k + 1)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, same), lambda x: x["at"]))

    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(let(ordered, repeats), covered))

    def windows(hashes: Column) -> Column:
        ahead = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))
        return F.slice(ahead, F.lit(1), F.size(hashes) - (WINDOW - 1))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < WINDOW, 0).otherwise(let(let(hashes, windows), count))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """doc_id, the group columns and the counts that the rules use."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = lambda t: F.array_remove(F.split(t, SPACES), "")
    lines = lambda t: F.filter(F.split(t, "\n"), lambda line: line.rlike(NOT_SPACE))
    return docs.select(
        F.col(id_col).alias("doc_id"), *[F.col(g).cast("string").alias(f"group_{i}") for i, g in enumerate(groups)],
        let(words(text), lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
                                            repeated_words(w).alias("n_repeat_words"))).alias("by_word"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        let(lines(text), lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
    ).select("doc_id", *[f"group_{i}" for i in range(len(groups))],
             *[F.col(c).cast("long").alias(n) for c, n in (
                 ("by_word.n_words", "n_words"), ("by_word.word_chars", "word_chars"), ("n_symbols", "n_symbols"),
                 ("lines.n", "n_lines"), ("by_word.n_repeat_words", "n_repeat_words"))],
             (F.col("lines.n") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: tuple[str, ...] = ("lang", "source"),
                  min_words: int = 10, max_repeat_percent: int = 20, spread: float = 4.0, min_group: int = 200, sketch_size: int = 2000) -> DataFrame:
    """Judge every document by fixed base rules and by thresholds of its own group.

    The base rules reject texts under ``min_words`` words and those with more than
    ``max_repeat_percent`` % of their words in repeated windows of five.  Among the rest, each
    group's shares of symbols and of repeated lines are summarised in quantile sketches, which
    merge into one per first group column.  A document is rejected
    when a share exceeds the group's median by more than ``spread`` times the distance from
    median to upper quartile, and also the least threshold of that measure.  Groups under
    ``min_group`` documents use the merged sketch.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept and failed (the measures beyond their thresholds).  A null text has no words and
    fails; null group values form a group of their own; each row is judged by itself, so
    repeated ids stay.
    """
    measured = stored(text_measures(docs, id_col, text_col, groups), "measures")
    keys = [f"group_{i}" for i in range(len(groups))]
    share = {"symbols": F.col("n_symbols") / F.col("word_chars"), "repeated_lines": F.col("n_dup_lines") / F.col("n_lines")}
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = measured.withColumn("base_failed", base_failed)
    passed = judged.where("not base_failed").select(*keys, *[share[m].alias(m) for m in MEASURES])
    own = passed.groupBy(*keys).agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(m, F.lit(sketch_size)).alias(m) for m in MEASURES])
    own = stored(own, "sketches")
    wide = own.groupBy(keys[0]).agg(*[F.kll_merge_agg_double(m).alias(f"wide_{m}") for m in MEASURES]).withColumnRenamed(keys[0], "wide_key")

    def threshold(m: str) -> Column:
        sketch = F.when(F.col("n") >= min_group, F.col(m)).otherwise(F.col(f"wide_{m}"))
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
        return F.greatest(F.lit(MEASURES[m]), F.round(middle + spread * (upper - middle), 2)).alias(f"most_{m}")

    limits = (own.join(wide, F.col(keys[0]).eqNullSafe(F.col("wide_key")))
              .select(*[F.col(k).alias(f"limit_{k}") for k in keys], *[threshold(m) for m in MEASURES]))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"limit_{k}"))
    failed = F.array_compact(F.array(*[F.when(share[m] > F.col(f"most_{m}"), F.lit(m)) for m in MEASURES]))
    ok = ~F.col("base_failed")
    return (judged.join(limits, same, "left").withColumn("failed", F.when(ok, failed).otherwise(F.array().cast("array<string>")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (ok & (F.size("failed") == 0)).alias("kept"), "failed"))
