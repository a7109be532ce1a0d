"""Small default word tables written for this library.  Every operator that uses
one takes the table as an argument, so callers can pass their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Suffix rules for stemming: suffix, replacement, shortest stem kept.
SUFFIX_RULES = [
    ("ations", "ate", 2), ("ation", "ate", 2), ("ings", "", 3), ("ing", "", 3), ("edly", "", 3),
    ("ed", "", 3), ("ies", "y", 2), ("es", "", 3), ("s", "", 3), ("ly", "", 3), ("ment", "", 3),
    ("ness", "", 3), ("tion", "t", 3),
]

# Forms and their dictionary lemmas.
LEMMAS = [
    ("meetings", "meeting"), ("servers", "server"), ("patches", "patch"), ("incidents", "incident"),
    ("deployed", "deploy"), ("deploying", "deploy"), ("was", "be"), ("were", "be"), ("is", "be"),
    ("are", "be"), ("better", "good"), ("best", "good"), ("worse", "bad"), ("worst", "bad"),
    ("teams", "team"), ("weeks", "week"), ("minutes", "minute"), ("invoices", "invoice"),
]


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)
