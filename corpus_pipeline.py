"""From raw documents to token files in five stages.

Each stage takes (spark, docs, root), where docs has the columns of ``documents`` and root is
the folder of the stored tables.  ``run`` writes every stage's result as Parquet into the
cluster's shared folder, and the next stage reads it from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textweave.llm.decontaminate import find_contamination
from textweave.llm.mixing import mix_sources, mixed_texts
from textweave.llm.quality import judge_quality
from textweave.llm.queries import WORD
from textweave.llm.similarity_join import similar_documents
from textweave.llm.tables import new_folder, stored
from textweave.llm.token_files import read_token_files, write_token_files
from textweave.sources.tables import read_table


def with_row_ids(docs: DataFrame) -> DataFrame:
    """docs with a row_id that no two rows share. It is the doc_id, except that of several rows
    with one doc_id all but the first have numbers above every doc_id. Only such rows are
    stored, so that they keep their numbers."""
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"))
    repeated = stored(ids.where("n > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs.withColumn("row_id", F.col("doc_id"))
    top = docs.agg(F.max("doc_id")).first()[0]
    turn = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64(*docs.columns)))
    rows = docs.join(repeated, "doc_id", "left_semi").select(*docs.columns, turn.alias("turn")).withColumn(
        "row_id", F.when(F.col("turn") == 1, F.col("doc_id")).otherwise(F.monotonically_increasing_id() + 1 + F.lit(top)))
    single = docs.join(repeated, "doc_id", "left_anti").withColumn("row_id", F.col("doc_id"))
    return single.unionByName(stored(rows.drop("turn"), "repeated-rows"))


def with_text(rows: DataFrame, changed: DataFrame) -> DataFrame:
    """The documents of rows, which have a row_id, with the texts of changed, whose doc_id is that row_id."""
    texts = changed.select(F.col("doc_id").alias("row_id"), "text")
    return (rows.drop("text", "n_chars").join(texts, "row_id").withColumn("n_chars", F.length("text").cast("long"))
            .select(*[c for c in rows.columns if c != "row_id"]))


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    rows = with_row_ids(docs)
    kept = judge_quality(rows, id_col="row_id").where("kept").select(F.col("doc_id").alias("row_id"))
    return rows.join(kept, "row_id", "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word shingles."""
    rows = with_row_ids(docs)
    first = similar_documents(rows, n=5, percent=80, id_col="row_id").where("doc_id = component_id")
    return rows.join(first.select(F.col("doc_id").alias("row_id")), "row_id", "left_semi").select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages that repeat ten words of a benchmark item."""
    rows = with_row_ids(docs)
    return with_text(rows, find_contamination(rows, read_table(spark, root, "benchmark"), window=10, cut=True, id_col="row_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """What a mix of the sources at their target weights takes of each document. A document
    that is taken again has another row."""
    rows = with_row_ids(docs)
    sizes = rows.select("row_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size"))
    return with_text(rows, mixed_texts(rows, mix_sources(sizes, id_col="row_id")[0], id_col="row_id"))


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of all texts, and where each document's ids lie in them."""
    path = new_folder(spark, "token-files")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("source mixing", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
