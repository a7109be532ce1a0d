"""Streaming jobs over the stored tables: the message table and the hourly hashtag
counts maintained incrementally from the export files.

Each run keeps its output and progress in a fresh folder under the session's
checkpoint folder (``spark.checkpoint.dir`` on a cluster), so the result is the
table the stream has built from the files present at start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textweave.session import run_folder
from textweave.streaming import ingest


def mail_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """The mail export read as a stream and upserted by email_id into the message
    table; equal to the batch message table once the stream has caught up."""
    base = run_folder(spark, "mail_ingest")
    return ingest.ingest_messages(spark, ingest.table_source_pattern(root, "mail_messages"),
                                  f"{base}/messages", f"{base}/checkpoint")


def hashtags_by_hour_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly hashtag counts maintained from the post stream, late posts included."""
    base = run_folder(spark, "hashtags_by_hour")
    return ingest.stream_hourly_hashtags(spark, ingest.table_source_pattern(root, "social_posts"),
                                         f"{base}/changelog", f"{base}/checkpoint")
