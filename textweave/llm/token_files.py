"""Token files: documents as token ids in wavelet matrices, one compressed file per shard."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textweave.llm.encode import with_end, worker_encoder
from textweave.llm.tables import texts
from textweave.llm.wavelet import WaveletMatrix
from textweave.llm.words import text_slices

FILE_SCHEMA = ("shard int, shard_start long, n_tokens long, digits int, doc_ids array<long>, "
               "lengths array<long>, planes binary")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", slice_bytes: int = 1 << 20) -> None:
    """Encode every text, add ``end_id`` to each and write the ids under ``path`` in
    ascending id order.

    tokenizer: path of a tokenizer file whose ids fit 16 bits.  Each output file holds one
    range of document ids as a few wavelet matrices of about ``slice_bytes`` of text each; a
    matrix row also lists its documents and their lengths.  A null or empty text is written
    as ``end_id`` alone; rows without an id are left out; repeated ids stay as they are.
    """
    with open(tokenizer, encoding="utf-8") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = worker_encoder(model), 0
        for batch in batches:
            for row, end, data, bounds in text_slices(batch.column(1), limit=slice_bytes):
                ids, bounds = with_end(*encoder.encode(data, bounds), end_id)
                matrix = WaveletMatrix.build(ids, 16)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "shard_start": pa.array([before], pa.int64()),
                    "n_tokens": pa.array([len(ids)], pa.int64()),
                    "digits": pa.array([matrix.digits], pa.int32()),
                    "doc_ids": pa.array([batch.column(0)[row:end].to_numpy()], pa.list_(pa.int64())),
                    "lengths": pa.array([np.diff(bounds)], pa.list_(pa.int64())),
                    "planes": pa.array([matrix.to_bytes()], pa.binary()),
                })
                before += len(ids)

    (texts(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, FILE_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files: doc_id, start (ids of all documents before
    it), n_tokens and ids_crc32, the checksum of its ids as little-endian 32-bit integers."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids = WaveletMatrix.from_bytes(r["planes"], r["n_tokens"], r["digits"]).decode().astype("<u4")
                ends = np.append(0, np.cumsum(r["lengths"])).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(np.full(len(r["doc_ids"]), r["shard"], dtype=np.int32)),
                    "doc_id": pa.array(r["doc_ids"], pa.int64()),
                    "start": pa.array(r["shard_start"] + ends[:-1]),
                    "n_tokens": pa.array(np.diff(ends)),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends, ends[1:])], pa.int64()),
                })

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    shards = (files.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
              .select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before")))
    return (files.mapInArrow(decode, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
            .join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
