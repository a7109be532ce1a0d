"""Token counts of flat token files, found by scanning for the end-of-document id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textweave.session import ship_with_tasks


def count_document_tokens(spark: SparkSession, path: str, end_id: int, id_bytes: int = 2,
                          block_tokens: int = 1 << 20) -> DataFrame:
    """Documents of the flat token files under ``path``: little-endian ids of ``id_bytes``
    bytes with ``end_id`` after each document and no index.

    Every block of ``block_tokens`` ids is searched on its own; a running maximum and a
    running count over the blocks of a file then join documents that cross blocks.
    Returns file, doc_index (from 0), start (its first id's place in the file), n_tokens
    (without the end id) and complete (false for ids after a file's last end id).  An
    empty file gives no row.  A file must be under 2 GB, the most that Spark reads as one
    value.
    """
    ship_with_tasks()
    kind = np.dtype(f"<u{id_bytes}")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(raw.as_buffer(), dtype=kind)
                for block, at in enumerate(range(0, len(ids), block_tokens)):
                    part = ids[at:at + block_tokens]
                    ends = np.flatnonzero(part == end_id) + at
                    last = at + len(part) == len(ids)
                    open_end = last and (not len(ends) or ends[-1] != len(ids) - 1)
                    yield pa.RecordBatch.from_pydict({
                        "file": pa.array([name]), "block": pa.array([block], pa.int64()),
                        "ends": pa.array([np.append(ends, len(ids)) if open_end else ends], pa.list_(pa.int64())),
                        "file_tokens": pa.array([len(ids)], pa.int64())})

    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (spark.read.format("binaryFile").load(path).select("path", "content")
              .mapInArrow(scan, "file string, block long, ends array<long>, file_tokens long")
              .withColumn("open_start", F.coalesce(F.max(F.array_max("ends")).over(before) + 1, F.lit(0)))
              .withColumn("first_index", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0))))
    starts = F.concat(F.array("open_start"), F.transform("ends", lambda x: x + 1))
    return (blocks.select("file", "file_tokens", "first_index", F.posexplode(F.arrays_zip(
                F.slice(starts, F.lit(1), F.size("ends")).alias("start"), F.col("ends").alias("end"))))
            .select("file", (F.col("first_index") + F.col("pos")).alias("doc_index"), F.col("col.start").alias("start"),
                    (F.col("col.end") - F.col("col.start")).alias("n_tokens"),
                    (F.col("col.end") < F.col("file_tokens")).alias("complete")))
