"""The corpus jobs: each takes (spark, root), applies an operator to the whole stored
``documents`` table and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textweave.llm.alignment import align_tokens, rate_links
from textweave.llm.decontaminate import find_contamination
from textweave.llm.licenses import scan_licenses
from textweave.llm.line_dedup import drop_shared_lines, text_sha256
from textweave.llm.mixing import mix_sources
from textweave.llm.quality import judge_quality
from textweave.llm.repeated_spans import remove_repeated_spans
from textweave.llm.secrets import find_secrets
from textweave.llm.similarity_join import similar_documents
from textweave.llm.tables import new_folder
from textweave.llm.token_files import read_token_files, write_token_files
from textweave.llm.toxicity import score_toxicity, train_toxicity
from textweave.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other, by their sets of three consecutive words."""
    return similar_documents(read_table(spark, root, "documents"), n=3, percent=90)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Which licence notices stand in each document, and where."""
    return scan_licenses(read_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat ten consecutive words of a benchmark item, and how many of their
    words that concerns."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), window=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"), "spans")


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    kept = drop_shared_lines(read_table(spark, root, "documents"), min_documents=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", text_sha256("text").alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds."""
    kept = remove_repeated_spans(read_table(spark, root, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", text_sha256("text").alias("kept_sha256"), "spans")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are good enough to train on, by base rules and by what is usual for
    their language and source."""
    return judge_quality(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources at their target weights takes."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    pieces, sources = mix_sources(docs)
    taken = pieces.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    known = sources.withColumnRenamed("source", "name")
    return (docs.join(taken, "doc_id", "left").join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name")), "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and report from them where each document's ids lie."""
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, by a model that learns from two thirds of the labels; the
    other documents are marked as held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the longest one, and checksums of all runs
    and of the text without their repeats."""
    longest = F.reduce("runs", F.try_element_at("runs", F.lit(1)), lambda best, r: F.when(r["length"] > best["length"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), text_sha256("text").alias("collapsed_sha256"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Which passwords, keys and other random-looking strings stand in each document, and where."""
    found = find_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "entropy")).cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common its pairs of tokens are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return rate_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
