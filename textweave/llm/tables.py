"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textweave.session import ensure_checkpoint_dir, ship_with_tasks


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh path under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back, so that a lost
    executor costs no recomputation and later steps read only the columns they need."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns the operators read, as (doc_id, text); rows without an id, which no
    result could name, are left out."""
    ship_with_tasks()
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text")).where("doc_id is not null")


def with_version(docs: DataFrame) -> DataFrame:
    """docs with a hash of the text, which tells rows that share an id apart; equal rows need no
    telling apart."""
    return docs.withColumn("version", F.xxhash64("text"))
