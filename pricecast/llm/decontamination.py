"""Find and remove benchmark passages in training texts.

A test item is searched as all its runs of ten words, or whole if it is
shorter.  Each shard of documents gets a full-text index that is searched for
all these phrases together.  Words that no item has can't belong to a hit, so
the index leaves them out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from pricecast.llm.fm_index import FMIndex
from pricecast.llm.words import NOT_ALPHANUMERIC, large_batches, text_bytes, words_of

WINDOW = 10
#: Most bytes of item texts sent to the tasks at once; a larger benchmark is searched in several passes.
ITEM_BYTES = 8 << 20
#: Most bytes of document texts under one index; a partition with more gets several.
SHARD_BYTES = 8 << 20

RANGE = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))


class Phrases:
    """The distinct phrases of some items, over a vocabulary of their words."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        words = words_of(texts, NOT_ALPHANUMERIC)
        self.ids = ids
        self.vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
        found: dict[tuple[int, ...], set[int]] = {}
        for item, (a, b) in enumerate(zip(words.firsts[:-1], words.firsts[1:], strict=True)):
            own = (symbols[a:b] + 1).tolist()
            for i in range(max(1, len(own) - WINDOW + 1) if own else 0):
                found.setdefault(tuple(own[i:i + WINDOW]), set()).add(item)
        self.lengths = np.array([len(p) for p in found], np.int64)
        self.padded = np.array([(0,) * (WINDOW - len(p)) + p for p in found], np.int64).reshape(-1, WINDOW)
        self.items = [sorted(s) for s in found.values()]

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words from 1, and 0 for those that no item has."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def occurrences(self, symbols: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions where phrases occur within a row, and the phrase of each."""
        known = symbols > 0
        new = known & np.concatenate(([True], ~known[:-1] | (rows[1:] != rows[:-1])))
        run = np.cumsum(new)
        size = np.bincount(run[known], minlength=int(run[-1]) + 1)
        at = np.flatnonzero(known & (size[run] >= self.lengths.min()))
        if not len(at):
            return at, at
        # A 0 closes each run of known words; ``where`` maps index positions back to words.
        gaps = np.flatnonzero(np.diff(run[at])) + 1
        where = np.append(np.insert(at, gaps, -1), -1)
        index = FMIndex(np.append(np.insert(symbols[at], gaps, 0), 0))
        first, end = index.search(self.padded)
        count = end - first
        phrase = np.repeat(np.arange(len(count)), count)
        hits = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[phrase]
        return where[index.locate(hits)], phrase


def mark_passages(docs: DataFrame, items: DataFrame, into: str = "found") -> DataFrame:
    """Find the passages of ``items`` (item_id, text) in ``docs``.

    Adds the column ``into``: a struct of ``n_words``, ``n_hit``, ``items``
    (the distinct items found) and ``passages``, the byte ranges that hits
    cover, merged.  A column of that name is replaced.  Null or empty texts
    have no words; items without words are never found; items with equal
    texts are all named.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = StructType([StructField("n_words", LongType()), StructField("n_hit", LongType()),
                        StructField("items", ArrayType(items.schema["item_id"].dataType)), StructField("passages", RANGE)])
    docs, passes = docs.withColumn(into, F.lit(None).cast(found)), size // ITEM_BYTES + 1
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).select("item_id", "text").toArrow()
        docs = _mark(docs, Phrases(part["item_id"].combine_chunks(), part["text"].combine_chunks()), into)
    return docs


def _mark(docs: DataFrame, phrases: Phrases, into: str) -> DataFrame:
    """One pass over ``docs``: adds what ``phrases`` hit to what earlier passes found."""
    names = docs.columns
    text, last = names.index("text"), names.index(into)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in large_batches(batches, "text", SHARD_BYTES):
            words, offsets = words_of(batch.column(text), NOT_ALPHANUMERIC), text_bytes(batch.column(text))[1]
            rows, old = words.rows(), batch.column(last)
            change = np.zeros(len(rows) + 1, np.int32)
            items: dict[int, set] = {}
            if len(rows) and len(phrases.lengths):
                at, phrase = phrases.occurrences(phrases.symbols(words.hashes), rows)
                np.add.at(change, at, 1)
                np.add.at(change, at + phrases.lengths[phrase], -1)
                for key in np.unique(rows[at] * len(phrases.lengths) + phrase).tolist():
                    row, p = divmod(key, len(phrases.lengths))
                    items.setdefault(row, set()).update(phrases.ids[i].as_py() for i in phrases.items[p])
            for row in np.flatnonzero(old.is_valid().to_numpy(zero_copy_only=False)).tolist():
                before = old[row].as_py()
                items.setdefault(row, set()).update(before["items"])
                for p in before["passages"]:
                    change[np.searchsorted(words.starts, offsets[row] + p["start"])] += 1
                    change[np.searchsorted(words.starts, offsets[row] + p["end"])] -= 1
            hit = np.cumsum(change[:-1]) > 0
            # A passage begins and ends with its hits, and at the bounds of its row.
            apart = ~hit[:-1] | ~hit[1:] | (rows[1:] != rows[:-1])
            edge = np.ones(min(1, len(hit)), bool)
            opens, closes = np.flatnonzero(hit & np.concatenate((edge, apart))), np.flatnonzero(hit & np.concatenate((apart, edge)))
            ranges = pa.StructArray.from_arrays(
                [pa.array(words.starts[opens] - offsets[rows[opens]], pa.int32()), pa.array(words.ends[closes] - offsets[rows[closes]], pa.int32())],
                names=["start", "end"])
            found = pa.StructArray.from_arrays([
                pa.array(np.diff(words.firsts)),
                pa.array(np.bincount(rows[hit], minlength=batch.num_rows)),
                pa.array([sorted(items.get(r, ()), key=lambda i: (i is None, i)) for r in range(batch.num_rows)], old.type.field("items").type),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[opens], np.arange(batch.num_rows + 1)), pa.int32()), ranges),
            ], names=["n_words", "n_hit", "items", "passages"])
            yield pa.record_batch([*batch.columns[:last], found, *batch.columns[last + 1:]], names=names)

    return docs.mapInArrow(marked, docs.schema)


def without_passages(text, passages):
    """``text`` with the byte ranges of ``passages`` cut out, as a column."""
    data, start = F.coalesce(text, F.lit("")).cast("binary"), F.lit(0)
    kept = F.aggregate(
        passages, F.struct(F.lit(bytearray()).alias("kept"), start.alias("at")),
        lambda done, p: F.struct(F.concat(done["kept"], F.substring(data, done["at"] + 1, p["start"] - done["at"])).alias("kept"), p["end"].alias("at")))
    whole = F.concat(kept["kept"], F.substring(data, kept["at"] + 1, F.length(data))).cast("string")
    return F.when(F.size(passages) == 0, text).otherwise(whole)
