"""Saved API responses ``(response_id, endpoint, query, fetched_at, http_status,
body)`` flattened into typed rows.  Bodies that are not valid JSON of the expected
shape (truncated, rate-limit errors) give no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textweave.functions.clean import parse_timestamp

TIMELINE_SCHEMA = (
    "struct<timeline: array<struct<id: bigint, text: string, "
    "user_info: struct<screen_name: string>, created_at: string, lang: string, "
    "metrics: struct<likes: bigint, reposts: bigint>>>>"
)
LISTING_SCHEMA = (
    "struct<data: struct<children: array<struct<data: struct<"
    "title: string, url: string, selftext: string>>>>>"
)
TRENDS_SCHEMA = "array<struct<trends: array<struct<name: string, volume: bigint>>, as_of: string>>"


def _parsed(responses: DataFrame, endpoint: str, schema: str) -> DataFrame:
    # try_parse_json rejects truncated bodies that from_json would half-read.
    ok = responses.filter((F.col("endpoint") == endpoint) & F.try_parse_json("body").isNotNull())
    return ok.select("response_id", F.from_json("body", schema, {"mode": "PERMISSIVE"}).alias("j"))


def flatten_posts(responses: DataFrame) -> DataFrame:
    """Search responses to one row per timeline element: user (screen name, or
    'Unknown User'), text (or 'No Text'), created time and likes."""
    items = _parsed(responses, "timeline_search", TIMELINE_SCHEMA) \
        .select("response_id", F.posexplode("j.timeline").alias("pos", "t"))
    return items.select(
        "response_id", F.col("pos").cast("int"),
        F.coalesce(F.col("t.user_info.screen_name"), F.lit("Unknown User")).alias("user"),
        F.coalesce(F.col("t.text"), F.lit("No Text")).alias("text"),
        parse_timestamp(F.col("t.created_at"), ("yyyy-MM-dd'T'HH:mm:ss'Z'", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
                                                  "yyyy-MM-dd HH:mm:ss")).alias("created_at"),
        F.col("t.metrics.likes").cast("bigint").alias("likes"))


def flatten_forum_listing(responses: DataFrame, limit: int = 5) -> DataFrame:
    """The first ``limit`` entries of each saved listing as (title, url, selftext)."""
    items = _parsed(responses, "forum_hot", LISTING_SCHEMA) \
        .select("response_id", F.posexplode("j.data.children").alias("pos", "c"))
    return items.filter(F.col("pos") < limit).select(
        "response_id", F.col("pos").cast("int"), F.col("c.data.title").alias("title"),
        F.col("c.data.url").alias("url"), F.col("c.data.selftext").alias("selftext"))


def trend_entries(responses: DataFrame) -> DataFrame:
    """Every (name, volume) entry of the saved trend responses."""
    arrays = responses.filter(F.ltrim("body").startswith("["))
    lists = _parsed(arrays, "trends_place", TRENDS_SCHEMA) \
        .select("response_id", F.explode("j").alias("place"))
    return lists.select("response_id", F.explode("place.trends").alias("t")) \
        .select("response_id", F.col("t.name").alias("name"), F.col("t.volume").alias("volume"))


def trend_volumes(responses: DataFrame) -> DataFrame:
    """Per trend name (case-sensitive): number of reports and total non-null volume
    (NULL if every volume is null)."""
    return trend_entries(responses).groupBy("name").agg(
        F.count("*").cast("bigint").alias("n_reports"),
        F.sum("volume").cast("bigint").alias("total_volume"))
