"""License scans: find licence notices by their rarest words and positions.

A notice's words are looked up by position: a word at place p that stands at place k of a
notice votes for a notice that starts at p - k.  The scan begins with the word of each notice
that fewest documents hold, keeps the starts on which all its key words agree, and so
verifies the key phrase without comparing every place of a text with every notice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Key phrase and label of each notice. The first three are the base phrases.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
MORE = {
    "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc0": "cc0", "creative commons attribution": "cc-by",
    "lesser general public license": "lgpl", "affero general public license": "agpl", "mozilla public license": "mpl",
    "eclipse public license": "epl", "apache license": "apache", "mit license": "mit", "bsd license": "bsd",
    "permission is hereby granted free of charge": "mit", "redistribution and use in source and binary forms": "bsd",
}
#: Words that often stand beside a notice's key phrase.
CONTEXT = ("license", "licensed", "copyright", "rights", "reserved", "version", "work", "public")
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def let(value: Column, body) -> Column:
    """body(value) with the value computed once per row."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(word: Column) -> Column:
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def phrase_starts(hits: Column, phrase: list[str], rarest: int) -> Column:
    """Where all words of a phrase agree on one start. hits: (word, at) of the text's licence words."""
    def votes(k: int) -> Column:
        return F.transform(F.filter(hits, lambda h: h["word"] == phrase[k]), lambda h: h["at"] - k)

    order = [rarest, *(k for k in range(len(phrase)) if k != rarest)]
    agreed = reduce(F.array_intersect, map(votes, order))
    anchored = F.exists(hits, lambda h: h["word"] == phrase[rarest])
    return F.when(anchored, agreed).otherwise(F.array().cast("array<int>"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence notices in every text.

    Words are lower-cased runs of ASCII letters, digits and characters beyond ASCII.  Returns
    doc_id, n_words, n_base (places of the base phrases), first_word and last_word (their
    smallest and largest start, null without any), base_labels and labels (comma-joined) and
    score: 0 without a notice, else 0.5 and more with every kind of word from CONTEXT in the
    text, up to 1.  A null text has no words; each row is judged by itself, so repeated ids stay.
    """
    phrases = {p: p.split() for p in BASE | MORE}
    vocabulary = sorted({w for words in phrases.values() for w in words} | set(CONTEXT))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, SEPARATORS), "")

    known = F.array_distinct(F.transform(F.filter(words, lambda w: F.lower(w).isin(vocabulary)), ascii_lower))
    documents = {r["word"]: r["n"] for r in docs.select(F.explode(known).alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    rarest = {p: min(range(len(w)), key=lambda k: (documents.get(w[k], 0), k)) for p, w in phrases.items()}
    anchors = sorted({w[rarest[p]] for p, w in phrases.items()})

    def licence_words(w: Column) -> Column:
        places = F.transform(w, lambda x, at: F.when(F.lower(x).isin(vocabulary), F.struct(ascii_lower(x).alias("word"), at.alias("at"))))
        none = F.array().cast("array<struct<word:string,at:int>>")
        found = F.when(text.rlike("(?i)" + "|".join(anchors)), F.array_compact(places)).otherwise(none)
        return F.struct(F.size(w).cast("long").alias("n_words"), found.alias("hits"))

    def starts(hits: Column) -> Column:
        return F.array(*[F.struct(F.lit((BASE | MORE)[p]).alias("label"), F.lit(p in BASE).alias("base"),
                                  phrase_starts(hits, w, rarest[p]).alias("at")) for p, w in phrases.items()])

    def report(row: Column) -> Column:
        def describe(found: Column) -> Column:
            present = F.filter(found, lambda x: F.size(x["at"]) > 0)
            base = F.filter(present, lambda x: x["base"])
            places = F.flatten(F.transform(base, lambda x: x["at"]))
            labels = lambda rows: F.array_join(F.array_sort(F.array_distinct(F.transform(rows, lambda x: x["label"]))), ",")
            near = F.size(F.array_intersect(F.transform(row["hits"], lambda h: h["word"]), F.array(*map(F.lit, CONTEXT))))
            return F.struct(row["n_words"].alias("n_words"), F.size(places).cast("long").alias("n_base"),
                            F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
                            labels(base).alias("base_labels"), labels(present).alias("labels"),
                            F.when(F.size(present) == 0, 0.0).otherwise(0.5 + 0.5 * near / len(CONTEXT)).alias("score"))
        return let(starts(row["hits"]), describe)

    return (docs.select(F.col(id_col).alias("doc_id"), let(let(words, licence_words), report).alias("found"))
            .select("doc_id", "found.*"))
