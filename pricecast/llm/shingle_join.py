"""Near-duplicate texts: an exact join on the Jaccard similarity of word shingles.

Two similar sets, sorted alike with the rarest shingles first, share some of
their first ones.  Only those prefixes are shuffled.  A document whose prefix
has frequent shingles gets a longer one, and partners must then share more of
it before their whole sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.llm.components import connected_components
from pricecast.llm.storage import written
from pricecast.llm.words import WHITE_SPACE, scrambled, small_batches, words_of

WORDS = 5
#: Shingles are counted in 2**COUNT_BITS cells, so the table sent to the tasks has the same size for any corpus.
COUNT_BITS = 20
#: Bits of the filter for documents that may have partners.
_FILTER_BITS = 22
_MOST_SHARED = 8
#: Tasks over which the copies of one text are spread.
_SALTS = 16
#: Comparing two whole sets costs as much as reading so many entries of a shingle's document list.
_COMPARE = 20


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of five words, and where the rows begin; a shorter text is one run."""
    words = words_of(column, WHITE_SPACE)
    counts = np.diff(words.firsts)
    end, first = np.repeat(words.firsts[1:], counts), np.repeat(words.firsts[:-1], counts)
    at = np.arange(len(words.hashes))
    sums = np.zeros(len(at), np.uint64)
    for k in range(WORDS):
        ahead = words.hashes[k:] * np.uint64(2 * k + 3)
        sums[:len(ahead)] += np.where(at[k:] < end[:len(ahead)], ahead, np.uint64(0))
    begins = (at + WORDS <= end) | (at == first)
    return scrambled(sums[begins]), np.concatenate(([0], np.cumsum(begins)))[words.firsts]


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall into each cell, by the first bits of their hash."""
    parts = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in small_batches(batches, "text"):
            cells += np.bincount(shingles(batch.column(0))[0] >> np.uint64(64 - COUNT_BITS), minlength=len(cells))
        yield pa.record_batch([pa.array(range(parts)), pa.array([c.tobytes() for c in np.split(cells, parts)])], names=["part", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(cells, np.int64)
        yield pa.record_batch([pa.array(sums, pa.int64()), pa.array([c.tobytes() for c in sums.values()], pa.binary())], names=["part", "cells"])

    schema = "part long, cells binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    cells = np.zeros(1 << COUNT_BITS, np.int64)
    for part, data in rows:
        cells.reshape(parts, -1)[part] = np.frombuffer(data, np.int64)
    return cells


class RareFirst:
    """Sorts shingles by how frequent they are, in powers of two, then by hash."""

    def __init__(self, counts: np.ndarray):
        self.order = np.log2(np.maximum(counts, 1)).astype(np.uint64) << np.uint64(58)
        #: Other documents to expect for each: those beyond what chance puts into a cell, and a few unseen ones.
        self.listed = np.maximum(0, counts - 2 * counts.mean() - 1) + 0.1

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return self.order[hashes >> np.uint64(64 - COUNT_BITS)] | hashes & np.uint64((1 << 58) - 1)

    def shared(self, hashes: np.ndarray, prefix: int) -> int:
        """How many shingles partners must share, for the least cost; each more needs one more in the prefix.

        ``hashes`` are in sorted order.  At most 1/n of the listed documents can share n of them.
        """
        most = min(_MOST_SHARED, len(hashes) - prefix + 1)
        listed = np.cumsum(self.listed[hashes[:prefix + most - 1] >> np.uint64(64 - COUNT_BITS)])[prefix - 1:]
        n = np.arange(1, most + 1)
        return int(np.argmin(listed * (1 + _COMPARE / n) + n)) + 1


def _prefixes(docs: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """Per document: its set's size and checksum, its prefix and how much of it partners must share."""
    sent = docs.sparkSession.sparkContext.broadcast(counts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare_first = RareFirst(sent.value)
        for batch in small_batches(batches, "text"):
            hashes, firsts = shingles(batch.column(1))
            keys = rare_first.keys(hashes)
            sizes, sums, needs, prefixes = [], [], [], []
            for a, b in zip(firsts[:-1], firsts[1:], strict=True):
                own, at = np.unique(keys[a:b], return_index=True)
                need, prefix = 1, len(own) + (-percent * len(own) // 100) + 1
                if len(own):
                    same_size = len(own) + (-2 * percent * len(own) // (100 + percent)) + 1  # most partners' prefix is no longer
                    need = rare_first.shared(hashes[a:b][at], same_size)
                sizes.append(len(own))
                sums.append(int(scrambled(own).sum().astype(np.int64)))
                needs.append(need)
                prefixes.append(own[:prefix + need - 1].astype(np.int64) if len(own) else own.astype(np.int64))
            ends = np.cumsum([0, *map(len, prefixes)])
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int32()), pa.array(sums, pa.int64()), pa.array(needs, pa.int32()),
                                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes)))],
                                  names=["doc_id", "size", "checksum", "need", "prefix"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, size int, checksum long, need int, prefix array<long>")


def _sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Whole shingle sets of the documents in ``ids``, and of a few others that its fixed-size filter lets pass."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(1 << _FILTER_BITS))
    on = np.zeros(1 << _FILTER_BITS, bool)
    on[ids.select(bit.alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    sent = docs.sparkSession.sparkContext.broadcast(np.packbits(on))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        on = np.unpackbits(sent.value).astype(bool)
        for batch in small_batches((b.filter(pa.array(on[b.column(2).to_numpy()])) for b in batches), "text"):
            hashes, firsts = shingles(batch.column(1))
            sets = [np.unique(hashes[a:b]).astype(np.int64) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
            ends = np.cumsum([0, *map(len, sets)])
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets)))],
                                  names=["doc_id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return written(docs.select("doc_id", "text", bit.alias("bit")).mapInArrow(whole, f"doc_id {kind}, shingles array<long>"), "shingle-sets")


def _similar(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) of ``docs`` whose whole sets are similar."""
    pairs = written(pairs, "shingle-pairs")
    sets = _sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    side = lambda n: sets.select(F.col("doc_id").alias(n), F.col("shingles").alias(f"set_{n}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        both * (100 + percent) >= percent * (F.size("set_a") + F.size("set_b"))).select("a", "b")


def _size_class(size: Column) -> Column:
    """Sets of one class differ in size by at most a twentieth."""
    return F.floor(F.log(size.cast("double")) * 20)


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id
    that a document reaches over similar ones, itself included.  Texts
    without words, nulls among them, are similar to none.  Rows with one id
    are one document; rows without an id get no component.

    Equal sets are one document from the start.  Near copies then join the
    first document of the lists they share most, so large groups don't make
    all their pairs.  After that only documents of different groups are
    paired, and all of those that could be similar.
    """
    # Repeated use of the texts reads the source again; only prefixes and found documents are stored.
    all_sets = written(_prefixes(docs, shingle_counts(docs), percent), "shingle-prefixes")
    filled = all_sets.where("size > 0 AND doc_id IS NOT NULL")
    equal = filled.groupBy("checksum", "size").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # A group of copies may hold a large part of all documents, so each is met in several tasks.
    spread = equal.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    salted = filled.select("doc_id", "checksum", "size", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS)).cast("int").alias("salt"))
    copies = written(salted.join(spread, ["checksum", "size", "salt"])
                     .where("doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")), "equal-sets")
    single = filled.join(copies, filled["doc_id"] == copies["a"], "left_anti")
    listed = single.select(F.posexplode("prefix").alias("place", "shingle"), "doc_id", "size", "need")
    by_shingle = Window.partitionBy("shingle")
    lists = written(listed.select("*", F.min("doc_id").over(by_shingle).alias("head"), F.max("doc_id").over(by_shingle).alias("tail"))
                    .where("head < tail").drop("tail"), "shingle-lists")

    # Near copies share most of their prefixes: half of one is an eighth of its set.
    best = lists.where("doc_id > head").groupBy("doc_id", "head").agg(F.count("*").alias("shared"), F.first("size").alias("size"))
    best = best.where("shared * 8 >= size").groupBy("doc_id").agg(F.max_by("head", F.struct("shared", -F.col("head"))).alias("b"))
    near = written(_similar(docs, best.select(F.col("doc_id").alias("a"), "b"), percent), "near-copies")

    groups = connected_components(near)
    grouped = lists.drop("head").join(groups, lists["doc_id"] == groups["node"], "left").select(
        "shingle", "place", "doc_id", "size", "need", F.coalesce("component", "doc_id").alias("group"))
    mixed = grouped.select("*", F.min("group").over(by_shingle).alias("low"), F.max("group").over(by_shingle).alias("high")).where("low < high")

    # The later a shingle stands in a set, the smaller must be a partner that shares none before: each place admits a range of sizes.
    largest = F.least(F.expr(f"size * 100 div {percent}"), F.expr(f"(size - place + need - 1) * {100 + percent} div {percent} - size"))
    smallest = F.expr(f"(size * {percent} + 99) div 100")
    own, other = _size_class(F.col("size")), F.col("other")
    sized = (mixed.withColumn("smallest", smallest).withColumn("largest", largest).where("smallest <= largest")
             .select("shingle", "place", "doc_id", "size", "need", "group", own.alias("own"),
                     F.explode(F.sequence(_size_class(F.col("smallest")), _size_class(F.col("largest")))).alias("other"))
             .withColumn("lesser", F.least("own", other)).withColumn("greater", F.greatest("own", other)))
    met = Window.partitionBy("shingle", "lesser", "greater")
    ends = lambda c: F.struct(F.min(c).over(met).alias("low"), F.max(c).over(met).alias("high"))
    sized = written(sized.select("*", ends("group").alias("groups"), ends("own").alias("classes"))
                    .where("groups.low < groups.high AND classes.low = lesser AND classes.high = greater").drop("groups", "classes", "other"), "sized-lists")
    side = lambda n: sized.select("shingle", "lesser", "greater", *(F.col(c).alias(f"{c}_{n}") for c in ("doc_id", "place", "size", "need", "group", "own")))
    # Sets that are sorted alike share nothing more before the last place they share, and at most all that comes after it.
    after = F.least(F.first("size_a") - F.max("place_a"), F.first("size_b") - F.max("place_b")) - 1
    rest = "least(need_a, need_b) - 1 + least(size_a - place_a, size_b - place_b)"
    pairs = (side("a").join(side("b"), ["shingle", "lesser", "greater"])
             .where("group_a != group_b AND (own_a < own_b OR own_a = own_b AND doc_id_a < doc_id_b)")
             .where(f"({rest}) * {100 + percent} >= (size_a + size_b) * {percent}")
             .groupBy(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
             .agg(F.count("*").alias("shared"), F.min(F.least("need_a", "need_b")).alias("need"), after.alias("after"),
                  (F.first("size_a") + F.first("size_b")).alias("sizes"))
             .where(f"shared >= need AND (shared + after) * {100 + percent} >= sizes * {percent}"))
    links = copies.union(near).union(_similar(docs, pairs.select("a", "b"), percent))
    found = connected_components(links)
    return all_sets.join(found, all_sets["doc_id"] == found["node"], "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
