"""Corpus operators over long token tables ``(doc, pos, token)``: stop-word removal,
frequencies, word-cloud weights, suffix stemming, lemmas, part-of-speech tags,
vocabularies, bags of words and balanced-parenthesis spans.

Lexicons, stop lists, suffix rules and tagged word lists are DataFrames supplied by
the caller; small defaults written for this library are in ``textweave.operators.lexicons``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textweave.functions.patterns import line_records
from textweave.operators.table import row_index, top_k


def token_table(docs: DataFrame, id_col: str, tokens: Column, token_name: str = "token") -> DataFrame:
    """One row per token occurrence: (id, pos 0-based, token)."""
    return docs.select(F.col(id_col), F.posexplode(tokens).alias("pos", token_name)) \
        .withColumn("pos", F.col("pos").cast("int"))


def remove_stopwords(tokens: DataFrame, stop_words: DataFrame, token_col: str = "token",
                     word_col: str = "word") -> DataFrame:
    """Drop tokens equal to a lower-cased stop word; order (pos) and repeats stay.
    An anti-join, so a long stop list costs one shuffle (or a broadcast, when the
    optimizer sees that the list is small)."""
    stops = stop_words.select(F.lower(F.col(word_col)).alias("__stop")).distinct()
    return tokens.join(stops, tokens[token_col] == stops["__stop"], "left_anti")


def word_frequencies(words: DataFrame, stop_words: DataFrame | None = None, k: int = 50,
                     word_col: str = "word") -> DataFrame:
    """The ``k`` most frequent words (ties to the smaller word) with rank 1 to k."""
    w = words.select(F.col(word_col).alias("word"))
    if stop_words is not None:
        stops = stop_words.select(F.lower("word").alias("word")).distinct()
        w = w.join(stops, "word", "left_anti")
    counts = w.groupBy("word").agg(F.count("*").cast("bigint").alias("n"))
    top = top_k(counts, k, [F.col("n").desc(), F.col("word").asc()])
    return top.select("rank", "word", "n")


def term_weights(frequencies: DataFrame) -> DataFrame:
    """Word-cloud weights: each count over the largest count."""
    top = frequencies.agg(F.max("n").alias("__max")).withColumn("__k", F.lit(1))
    return (frequencies.withColumn("__k", F.lit(1)).join(F.broadcast(top), "__k")
            .select("word", "n", (F.col("n") / F.col("__max")).alias("weight")))


def term_suffixes(term: str = "term") -> Column:
    """Every non-empty suffix of a term, shortest first, so suffix rules can be
    matched with an equi-join instead of a pattern test against every rule."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(term), F.lit(1))), lambda i: F.right(F.col(term), i))


def conflate_stems(terms: DataFrame, rules: DataFrame, term_col: str = "token") -> DataFrame:
    """Stem each distinct term by the longest matching suffix rule
    ``(suffix, replacement, min_stem)``; terms without a matching rule are their own
    stem.  Each distinct term is expanded to its suffixes and joined to the rules on
    equality, so the match costs term length per term whatever the rule count.
    Returns (term, stem, n_forms) where n_forms is the number of distinct terms
    sharing the stem."""
    vocab = terms.select(F.col(term_col).alias("term")).distinct().filter(F.col("term").isNotNull())
    r = rules.select("suffix", "replacement", F.coalesce("min_stem", F.lit(2)).alias("min_stem"))
    ends = vocab.select("term", F.explode(term_suffixes("term")).alias("suffix"))
    matches = (ends.join(r, "suffix")
               .filter(F.length("term") - F.length("suffix") >= F.col("min_stem"))
               .groupBy("term").agg(F.max_by(F.struct("suffix", "replacement"), F.length("suffix")).alias("rule")))
    stemmed = vocab.join(matches, "term", "left").select(
        "term", F.when(F.col("rule").isNull(), F.col("term")).otherwise(
            F.concat(F.expr("substring(term, 1, length(term) - length(rule.suffix))"),
                     F.col("rule.replacement"))).alias("stem"))
    forms = stemmed.groupBy("stem").agg(F.count("*").cast("bigint").alias("n_forms"))
    return stemmed.join(forms, "stem").select("term", "stem", "n_forms")


def lemmatize(tokens: DataFrame, lemmas: DataFrame, token_col: str = "token",
              pos_col: str | None = None) -> DataFrame:
    """Dictionary form per token from a caller's ``(form, lemma[, pos])`` table;
    unknown forms pass through unchanged."""
    keys = [F.col("form").alias("__form")]
    if pos_col:
        keys.append(F.col("pos").alias("__pos"))
    lex = lemmas.select(*keys, F.col("lemma").alias("__lemma")).dropDuplicates(
        ["__form"] + (["__pos"] if pos_col else []))
    cond = F.col(token_col) == F.col("__form")
    if pos_col:
        cond = cond & (F.col(pos_col) == F.col("__pos"))
    out = tokens.join(lex, cond, "left")
    return out.withColumn("lemma", F.coalesce("__lemma", F.col(token_col))) \
        .drop("__form", "__lemma", *(["__pos"] if pos_col else []))


def tag_tokens(tokens: DataFrame, tagged: DataFrame, suffix_tags: DataFrame,
               default_tag: str = "NN", token_col: str = "token") -> DataFrame:
    """A part-of-speech tag per token: the tag that a ``(word, tag, n_seen)`` table has seen
    most often for the word (smallest tag on a tie), else the tag of the longest
    matching suffix rule, else ``default_tag``."""
    known = (tagged.groupBy(F.lower("word").alias("__w"), "tag").agg(F.sum("n_seen").alias("__n"))
             .groupBy("__w").agg(F.min_by("tag", F.struct(-F.col("__n"), F.col("tag"))).alias("__known")))
    vocab = tokens.select(F.col(token_col).alias("__w")).distinct()
    ends = vocab.select("__w", F.explode(term_suffixes("__w")).alias("suffix"))
    by_suffix = (ends.join(suffix_tags.select("suffix", F.col("tag").alias("__st")), "suffix")
                 .filter(F.length("__w") > F.length("suffix"))
                 .groupBy("__w").agg(F.max_by("__st", F.length("suffix")).alias("__suffix_tag")))
    tags = vocab.join(known, "__w", "left").join(by_suffix, "__w", "left").select(
        "__w", F.coalesce("__known", "__suffix_tag", F.lit(default_tag)).alias("tag"))
    return tokens.join(tags, tokens[token_col] == tags["__w"], "left").drop("__w")


def vocabulary(tokens: DataFrame, doc_col: str, token_col: str = "token") -> DataFrame:
    """One row per distinct term: 0-based term_id, document and collection
    frequency.  Ids follow documents in ascending id; the new terms of each document
    get the next ids in code-point order.  Positions come from a distributed index,
    not a single-partition window."""
    stats = tokens.groupBy(F.col(token_col).alias("term")).agg(
        F.min(doc_col).alias("__first"), F.countDistinct(doc_col).cast("bigint").alias("df"),
        F.count("*").cast("bigint").alias("cf"))
    indexed = row_index(stats, [F.col("__first"), F.col("term")], "term_id")
    return indexed.select("term_id", "term", "df", "cf")


def bag_of_words(tokens: DataFrame, vocab: DataFrame, doc_col: str, token_col: str = "token") -> DataFrame:
    """Sparse counts (doc, term_id, n) over a vocabulary.  Counting happens before the
    vocabulary join, so only one row per (doc, term) crosses the shuffle."""
    counts = tokens.groupBy(doc_col, F.col(token_col).alias("term")).agg(F.count("*").cast("bigint").alias("n"))
    return counts.join(vocab.select("term", "term_id"), "term").select(doc_col, "term_id", "n")


def balanced_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Outermost balanced parenthesis groups per text, parentheses included.

    Scans the brackets left to right with a depth that never drops below zero
    (an unmatched ')' is ignored).  A span opens at a '(' met at depth 0 and closes
    at the ')' that brings the depth back to 0; an unclosed '(' yields no span.
    The depth is a running fold over the bracket positions of each text, done by
    Spark's ``aggregate`` on the array of brackets, so only texts, never pairs of
    brackets, are materialised.  Rows are (id, pos 0-based, span).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    marks = F.regexp_extract_all(text, F.lit(r"[()]"), 0)
    # Splitting on brackets gives the text before each bracket, so a bracket's
    # 1-based offset is the previous offset plus that piece's length plus one.
    pieces = F.split(text, r"[()]")
    init = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("start"), F.lit(0).alias("at"),
                    F.array().cast("array<struct<s:int,e:int>>").alias("spans"))

    def fold(acc, j):
        ch = F.element_at(marks, j)
        off = acc["at"] + F.length(F.element_at(pieces, j)) + 1
        d = acc["depth"]
        opening = ch == "("
        new_depth = F.when(opening, d + 1).when(d > 0, d - 1).otherwise(F.lit(0))
        new_start = F.when(opening & (d == 0), off).otherwise(acc["start"])
        closes = (~opening) & (d == 1)
        new_spans = F.when(closes, F.array_append(acc["spans"], F.struct(acc["start"].alias("s"), off.alias("e")))) \
            .otherwise(acc["spans"])
        return F.struct(new_depth.alias("depth"), new_start.alias("start"), off.alias("at"),
                        new_spans.alias("spans"))

    folded = F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(marks), F.lit(1))), init,
                         lambda acc, j: F.when(F.size(marks) == 0, acc).otherwise(fold(acc, j)))
    spans = docs.select(F.col(id_col), text.alias("__t"), folded["spans"].alias("__spans"))
    return spans.select(id_col, F.posexplode("__spans").alias("pos", "sp"), "__t").select(
        id_col, F.col("pos").cast("int"),
        F.expr("substring(__t, sp.s, sp.e - sp.s + 1)").alias("span"))


# A list line is '- NAME: EMAIL, FOLLOWERS'; a name may itself hold ': ' and ', '.
CONTACT_FIELDS = {"mark": r"^(- )", "name": r"(?s)^- (.*): .*, [0-9]+\s*$", "email": r"(?s)^- .*: (.*), [0-9]+\s*$",
                  "followers": r", ([0-9]+)\s*$"}


def contact_records(lists: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One typed record per line of plain-text contact lists: (id, name, email, followers).

    Only lines that start with '- ' count; one that isn't '- NAME: EMAIL, FOLLOWERS' has nulls.
    Names and addresses are kept as written; an empty name stays empty.
    """
    lines = lists.select(id_col, F.explode(line_records(text_col, CONTACT_FIELDS)).alias("r")).where("r.mark is not null")
    email = F.col("r.email")
    return lines.select(id_col, F.coalesce("r.name", F.when(email.isNotNull(), "")).alias("name"), email.alias("email"),
                        F.expr("try_cast(r.followers as bigint)").alias("followers"))
