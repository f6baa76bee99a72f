"""Token id files: ORC tables in document order that can be read stripe by stripe.

ORC stores the ids as run-length encoded integers and keeps row indexes and a
Bloom filter of the document ids, so a reader fetches single documents by
metadata and a training job reads stripes in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecast.llm.tokens import word_ids

LAYOUT = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "10000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids in ascending ``doc_id`` order.

    Each row holds ``doc_id``, ``ids`` (with ``end_id`` last), ``file`` and
    ``next``, the count of ids in its file up to its end; files follow each
    other by number.  A null or empty text is just ``end_id``, a null
    ``doc_id`` comes first, and repeated rows are kept.  The text, not the
    longer list of ids, is what the sort moves.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end, done = word_ids(tokenizer), end_id.to_bytes(4, "little"), 0
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).to_pylist()
            rows = [known.encode(text or b"") + end for text in texts]
            offsets = np.cumsum([0, *(len(r) // 4 for r in rows)])
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))
            yield pa.record_batch([batch.column(0), ids, pa.array(done + offsets[1:])], names=["doc_id", "ids", "next"])
            done += int(offsets[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, next long")
    encoded.withColumn("file", F.spark_partition_id()).write.options(**LAYOUT).orc(path)


def read_token_files(spark: SparkSession, path: str, only: Column | None = None) -> DataFrame:
    """Rows of token files; a condition on ``doc_id`` skips stripes by their indexes and Bloom filters."""
    rows = spark.read.orc(path)
    return rows if only is None else rows.where(only)


def token_positions(files: DataFrame) -> DataFrame:
    """Where each document starts in the whole id sequence: doc_id, start, n_tokens, ids_crc32.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.record_batch([*batch.columns[:3], pa.array(np.diff(offsets), pa.int64()), pa.array(sums, pa.int64())],
                                  names=["doc_id", "file", "next", "n_tokens", "ids_crc32"])

    kind = files.schema["doc_id"].dataType.simpleString()
    rows = files.select("doc_id", "file", "next", "ids").mapInArrow(
        checked, f"doc_id {kind}, file int, next long, n_tokens long, ids_crc32 long")
    # One row per file, so this window stays small.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.groupBy("file").agg(F.max("next").alias("ids_in_file"))
    offsets = sizes.select("file", F.coalesce(F.sum("ids_in_file").over(before), F.lit(0)).alias("offset"))
    return rows.join(offsets, "file").select("doc_id", (F.col("offset") + F.col("next") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
