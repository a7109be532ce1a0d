"""Structured Streaming versions of two batch jobs: the clean message table and the
hourly hashtag counts, kept up to date as new export files land.

Both read a table folder (or a single stored file) as a file stream in arrival
order and survive restarts through their checkpoint folder:

- Repeats are removed with streaming ``dropDuplicates`` on the key.  Its state (every
  key seen so far) lives in the state store and is checkpointed with the offsets, so a
  restarted query still knows what it has written.  There is no watermark: late rows
  are never dropped, and the state grows with the number of distinct keys, which the
  RocksDB state store keeps on executor disk rather than in memory.
- Messages go to a Parquet file sink.  The sink's commit log makes each micro-batch
  visible exactly once, even if a batch is re-run after a failure.
- Hourly counts are an update-mode aggregation.  Each micro-batch appends the groups
  it changed, tagged with its batch id, to a changelog folder; the current table is
  the latest row per (hour, hashtag).  A batch re-run after a failure appends the same
  rows again under the same batch id, which the latest-row view absorbs, so nothing is
  ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textweave.functions import patterns as P
from textweave.operators.messages import load_messages
from textweave.sources.tables import table_path

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_source_pattern(root: str, name: str) -> str:
    """A path pattern matching exactly the stored table ``<root>/<name>.parquet``.

    A file stream source needs a folder or a glob; the pattern matches the table
    whether it is one Parquet file or a folder of part files."""
    p = table_path(root, name)
    return f"{p[:-1]}[{p[-1]}]"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already names a provider;
    deduplication state grows with the number of distinct keys."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def ingest_messages(spark: SparkSession, source: str, target: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Add every message of the export files under ``source`` that the table at
    ``target`` does not hold yet, then return the table.

    Rows are cleaned exactly as the batch loader does; a message whose email_id was
    already written is skipped (repeats are identical copies, so this is an upsert
    that never has to replace a row).  Runs until the files present at start are
    consumed; calling it again with the same ``checkpoint`` resumes where the last
    run stopped."""
    prefer_rocksdb_state(spark)
    messages = load_messages(_stream(spark, source, max_files_per_trigger))
    query = (messages.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target))
    query.awaitTermination()
    return spark.read.parquet(target)


def _post_hashtag_counts(posts: DataFrame) -> DataFrame:
    """One row per (original post, distinct lower-cased hashtag) with the number of
    times the tag occurs in the post, so one aggregation gives both counts."""
    originals = posts.filter(F.col("repost_of").isNull()
                             & ~F.coalesce(F.col("text"), F.lit("")).startswith("RT @"))
    tags = F.transform(P.find_all("text", P.HASHTAG), lambda t: F.lower(t))
    per_tag = F.transform(F.array_distinct(tags), lambda t: F.struct(
        t.alias("hashtag"), F.size(F.filter(tags, lambda x: x == t)).alias("occ")))
    return originals.select(F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("hour"),
                            F.explode(per_tag).alias("t")) \
        .select("hour", "t.hashtag", "t.occ")


CHANGELOG_SCHEMA = "hour timestamp_ntz, hashtag string, n bigint, n_posts bigint, batch_id bigint"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def hashtag_changelog_view(spark: SparkSession, changelog: str) -> DataFrame:
    """The current hourly counts: the latest changelog row of each (hour, hashtag)."""
    if _exists(spark, changelog):
        log = spark.read.schema(CHANGELOG_SCHEMA).parquet(changelog)
    else:
        log = spark.createDataFrame([], CHANGELOG_SCHEMA)
    latest = log.groupBy("hour", "hashtag").agg(F.max_by(F.struct("n", "n_posts"), "batch_id").alias("v"))
    return latest.select("hour", "hashtag", F.col("v.n").alias("n"), F.col("v.n_posts").alias("n_posts"))


def stream_hourly_hashtags(spark: SparkSession, source: str, changelog: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep hourly hashtag counts of the post files under ``source`` up to date and
    return the current counts.

    Posts are deduplicated by post_id across all runs, reposts are left out, and a
    post counts in the hour of its created_at however late it arrives."""
    prefer_rocksdb_state(spark)
    posts = _stream(spark, source, max_files_per_trigger).dropDuplicates(["post_id"])
    counts = _post_hashtag_counts(posts).groupBy("hour", "hashtag").agg(
        F.sum("occ").cast("bigint").alias("n"), F.count("*").cast("bigint").alias("n_posts"))

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(changelog)

    query = (counts.writeStream.outputMode("update").foreachBatch(append_changes)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return hashtag_changelog_view(spark, changelog)
