"""Lines that repeat across documents, found without moving or comparing texts.

Hashes of all lines are sorted over the whole cluster, those of a line by
document and place.  One pass over them sees the first document of each line,
which keeps it; all others lose theirs.  What comes back per document is a
compressed bitmap of the lines to keep.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.storage import written
from pricecast.llm.words import WHITE_SPACE, small_batches

#: Stands for a missing id: rows without one count as one document, after all others.
NO_ID = (1 << 63) - 1


def _identity(docs: DataFrame) -> list:
    """A document's id, and a hash that tells apart the texts of rows that share one."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("version")]


def line_key(line: bytes) -> bytes:
    """What lines must have in common to be repeats: white space around them and the case of A-Z don't count."""
    return line.strip(WHITE_SPACE).lower()


def _line_hashes(least_chars: int):
    """Hashes of the lines of at least ``least_chars`` characters, with their documents and places."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            digests, rows, lines = [], [], []
            for row, text in enumerate(batch.column(2).cast(pa.binary()).to_pylist()):
                for at, line in enumerate((text or b"").split(b"\n")):
                    key = line_key(line)
                    if len(key) >= least_chars and (len(key) >= 4 * least_chars or len(key.decode()) >= least_chars):
                        digests.append(blake2b(key, digest_size=16).digest())
                        rows.append(row)
                        lines.append(at)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            rows = pa.array(rows, pa.int64())
            yield pa.record_batch([pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column(0).take(rows), batch.column(1).take(rows),
                                   pa.array(lines, pa.int32())], names=["high", "low", "doc", "version", "line"])
    return hashes


def _later_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted line hashes, those outside the first document of their line.

    The first and last line of a partition may go on in its neighbours.  Their
    first documents are returned along with their hashes, to be settled later.
    """
    names = ["doc", "version", "line", "high", "low"]
    leading = current = None  # (high, low, first document) of the partition's first line and of the latest one
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc, version, line = (c.to_numpy() for c in batch.columns)
        if current is None:
            leading = current = high[0], low[0], doc[0]
        new = np.concatenate(([(high[0], low[0]) != current[:2]], (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
        first = np.concatenate(([current[2]], doc[new]))[np.cumsum(new)]
        current = high[-1], low[-1], first[-1]
        unsettled = (high == leading[0]) & (low == leading[1]) & (doc == leading[2])
        out = np.flatnonzero((doc != first) | unsettled)
        settled = ~unsettled[out]
        yield pa.record_batch([pa.array(doc[out]), pa.array(version[out]), pa.array(line[out]), pa.array(high[out], mask=settled),
                               pa.array(low[out], mask=settled)], names=names)
    if current:
        yield pa.record_batch([pa.array([current[2]], pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()),
                               pa.array([current[0]], pa.int64()), pa.array([current[1]], pa.int64())], names=names)


def pack_lines(dropped: list[int]) -> bytes:
    """A compressed bitmap of the lines to keep; all lines after its end stay."""
    keep = np.ones(max(dropped) // 8 * 8 + 8, bool)  # whole bytes, so that no padding is read as a line
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes(), 1)


def unpack_lines(packed: bytes | None, n_lines: int) -> np.ndarray:
    """Which of a text's lines stay, from its bitmap; without one all do."""
    keep = np.ones(n_lines, bool)
    if packed:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8)).astype(bool)[:n_lines]
        keep[:len(bits)] = bits
    return keep


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [pack_lines(lines) for lines in batch.column(2).to_pylist()]
        yield pa.record_batch([*batch.columns[:2], pa.array(packed, pa.binary())], names=["doc", "version", "keep"])


def keep_bitmaps(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """Bitmaps of the lines that stay, for the documents that lose some: ``doc``, ``version``, ``keep``.

    A line of at least ``least_chars`` characters that several documents hold
    stays in the one with the smallest ``doc_id`` alone, however often it is
    there.  ``version`` is a hash of the text.  Rows with equal ids are one
    document; those without an id are one together, after all others.
    """
    hashes = docs.select(*_identity(docs), "text").mapInArrow(_line_hashes(least_chars), "high long, low long, doc long, version long, line int")
    # The range covers documents too, so a line that is everywhere is spread over many tasks.
    order = ["high", "low", "doc", "version", "line"]
    found = written(hashes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _later_occurrences, "doc long, version long, line int, high long, low long"), "repeated-lines")
    unsettled = found.where("high IS NOT NULL")
    first = unsettled.groupBy("high", "low").agg(F.min("doc").alias("first"))
    late = unsettled.join(first, ["high", "low"]).where("doc > first AND line IS NOT NULL")
    dropped = found.where("high IS NULL").select("doc", "version", "line").union(late.select("doc", "version", "line"))
    return dropped.groupBy("doc", "version").agg(F.collect_set("line").alias("lines")).mapInArrow(_pack, "doc long, version long, keep binary")


def without_repeated_lines(docs: DataFrame, least_chars: int = 10, into: str = "lines") -> DataFrame:
    """``docs`` without the lines that documents with smaller ids hold too; see ``keep_bitmaps``.

    Adds the column ``into``: a struct of ``n_lines``, counted before, and
    ``n_dropped``.  A column of that name is replaced.  A null or empty text is
    one empty line.  Repeated rows lose the same lines.
    """
    others = [c for c in docs.columns if c not in ("text", into)]
    rows = docs.select(*_identity(docs), F.struct(*others).alias("row"), "text")
    marked = rows.join(written(keep_bitmaps(docs, least_chars), "keep-bitmaps"), ["doc", "version"], "left").select("row", "text", "keep")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts, total, dropped = [], [], []
            for text, packed in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                lines = (text or "").split("\n")
                if packed:
                    kept = [line for line, stays in zip(lines, unpack_lines(packed, len(lines)).tolist(), strict=True) if stays]
                    text = "\n".join(kept)
                texts.append(text or "")
                total.append(len(lines))
                dropped.append(len(lines) - len(kept) if packed else 0)
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(dropped, pa.int64())],
                                  names=["row", "text", "n_lines", "n_dropped"])

    row = marked.schema["row"].dataType.simpleString()
    kept = marked.mapInArrow(apply, f"row {row}, text string, n_lines long, n_dropped long")
    return kept.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != into),
                       F.struct("n_lines", "n_dropped").alias(into))
