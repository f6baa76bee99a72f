"""Near-duplicate vectors by counting collisions in sorted projections.

Close vectors are close on every line they are projected on.  Each of many
lines is sorted, and vectors within a window around each other collide.
Pairs that collide often enough are compared in full.  As one line alone
tells little, each is sorted within cells given by the signs of some more
projections; the number of lines follows from the recall that is asked for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.components import connected_components
from pricecast.llm.storage import written

#: Collisions that make a pair worth comparing.
COLLISIONS = 2
#: Width of a window in standard deviations of the distance between vectors at the threshold.
_WIDTH = 2.0
_PAIRS_AT_ONCE = 1 << 20


def lines_needed(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Signs per cell and lines, so that a pair at the threshold is compared with the probability ``recall``."""
    signs = max(1, math.ceil(math.log2(max(2, vectors))) - 4)
    hit = (1 - math.acos(cosine) / math.pi) ** signs * math.erf(_WIDTH / math.sqrt(2))
    lines = COLLISIONS
    while sum(math.comb(lines, i) * hit**i * (1 - hit) ** (lines - i) for i in range(COLLISIONS)) > 1 - recall:
        lines += 1
    return signs, lines


def _collisions(vectors: DataFrame, cosine: float, recall: float, seed: int) -> DataFrame:
    """Pairs of vectors (a, b) that collide on ``COLLISIONS`` lines or more."""
    signs, lines = lines_needed(vectors.count(), cosine, recall)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch.column(1).offsets.to_numpy()
            sizes, values = np.diff(offsets), batch.column(1).values.to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():  # vectors of other lengths never meet
                rows = np.flatnonzero(sizes == size)
                unit = values[offsets[rows][:, None] + np.arange(size)]
                for line in range(lines):
                    axes = np.random.default_rng([seed, size, line]).normal(size=(size, signs + 1))
                    on = unit @ (axes / np.linalg.norm(axes, axis=0))
                    cell = (on[:, 1:] > 0) @ (1 << np.arange(signs)) * lines + line
                    yield pa.record_batch([pa.array(np.full(len(rows), size)), pa.array(cell), pa.array(on[:, 0] * math.sqrt(size)),
                                           batch.column(0).take(pa.array(rows))], names=["size", "cell", "place", "id"])

    # Places are scaled so that a pair at distance d differs by d on average.
    width = _WIDTH * math.sqrt(2 - 2 * cosine)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old = None
        for batch in batches:
            size, cell, place, ids = (c.to_numpy() for c in batch.columns)
            if old is not None:
                size, cell, place, ids = map(np.concatenate, zip(old, (size, cell, place, ids), strict=True))
            fresh = len(ids) - batch.num_rows
            new = np.concatenate(([0], np.cumsum((np.diff(cell) != 0) | (np.diff(size) != 0))))
            # Cells follow each other on one axis, farther apart than any window.
            axis = place + new * (4 * width + 4 * math.sqrt(size.max(initial=1)))
            end = np.searchsorted(axis, axis + width, "right")
            begin = np.maximum(np.arange(len(ids)) + 1, fresh)
            count = np.maximum(0, end - begin)
            first = 0
            upto = np.cumsum(count)
            while first < len(ids):
                last = max(first + 1, int(np.searchsorted(upto, (upto[first - 1] if first else 0) + _PAIRS_AT_ONCE, "right")))
                n = count[first:last]
                left = np.repeat(np.arange(first, last), n)
                right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begin[first:last], n)
                yield pa.record_batch([pa.array(np.minimum(ids[left], ids[right])), pa.array(np.maximum(ids[left], ids[right]))], names=["a", "b"])
                first = last
            if len(ids):
                near = slice(int(np.searchsorted(axis, axis[-1] - width)), None)
                old = size[near], cell[near], place[near], ids[near]

    placed = vectors.select("id", "unit").mapInArrow(project, "size long, cell long, place double, id long")
    pairs = placed.repartition("size", "cell").sortWithinPartitions("size", "cell", "place").mapInArrow(meet, "a long, b long")
    return pairs.groupBy("a", "b").count().where(F.col("count") >= COLLISIONS).select("a", "b")


def joined_links(a: np.ndarray, b: np.ndarray, copies_a: np.ndarray, copies_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row for each vector of some links, however many links it has: its id, the smallest id it reaches, and its links."""
    ids, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = np.split(ends, 2)
    root = np.arange(len(ids))
    while True:
        # Both ends of a link turn to the lesser of their roots; then all skip to the root of their root.
        least, new = np.minimum(root[left], root[right]), root.copy()
        np.minimum.at(new, root[left], least)
        np.minimum.at(new, root[right], least)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            links = np.zeros(len(ids), np.int64)
            np.add.at(links, ends, np.concatenate((copies_b, copies_a)))
            return ids, ids[root], links
        root = new


def near_vectors(rows: DataFrame, cosine: float = 0.9, recall: float = 0.98, seed: int = 0) -> DataFrame:
    """Link ``rows`` (vec_id, embedding) with a cosine of at least ``cosine``, in double precision.

    Returns vec_id, ``n_links`` (other vectors linked directly) and
    ``component_id`` (the smallest vec_id reachable by links).  Every link
    returned is exact; of the pairs just at the threshold about ``recall``
    are found, of closer ones more.  Vectors that are null, empty or zero,
    or that hold null or non-finite numbers, link with nothing, and neither
    do vectors of different lengths.  Equal vectors are compared once and
    count as links of each other.
    """
    rows = rows.select("vec_id", "embedding")

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch.column(1).offsets.to_numpy()
            values = batch.column(1).values.to_numpy(zero_copy_only=False).astype(np.float64)
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                values[a:b] /= np.abs(values[a:b]).max()
                values[a:b] /= np.linalg.norm(values[a:b])
            unit = pa.ListArray.from_arrays(batch.column(1).offsets, pa.array(values))
            yield pa.record_batch([batch.column(0), unit, batch.column(2)], names=["id", "unit", "copies"])

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    groups = usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    vectors = written(groups.select("id", "embedding", "copies").mapInArrow(scale, "id long, unit array<double>, copies long"), "unit-vectors")

    side = lambda n: vectors.select(F.col("id").alias(n), F.col("unit").alias(f"unit_{n}"), F.col("copies").alias(f"copies_{n}"))
    pairs = _collisions(vectors, cosine, recall, seed).join(side("a"), "a").join(side("b"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> pa.RecordBatch:
            return pa.record_batch(list(map(pa.array, joined_links(*map(np.concatenate, zip(*found, strict=True))))), names=["id", "root", "n"])

        found, waiting = [], 0
        for batch in batches:
            a, b = batch.column(4), batch.column(5)
            same = np.add.reduceat(a.values.to_numpy() * b.values.to_numpy(), a.offsets.to_numpy()[:-1]) if batch.num_rows else np.zeros(0)
            found.append([c.to_numpy()[same >= cosine] for c in batch.columns[:4]])
            waiting += len(found[-1][0])
            if waiting >= _PAIRS_AT_ONCE:
                yield links()
                found, waiting = [], 0
        if waiting:
            yield links()

    # The vectors of a close group are all linked with each other, so only their sums are stored.
    links = written(pairs.select("a", "b", "copies_a", "copies_b", "unit_a", "unit_b").mapInArrow(compare, "id long, root long, n long"), "vector-links")
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    found = vectors.join(counts, "id", "left").join(connected_components(links.select("id", "root")).withColumnRenamed("node", "id"), "id", "left")
    found = written(found.select("id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                 F.coalesce("component", "id").alias("component_id")), "vector-groups")
    first = usable.join(groups.select("embedding", "id"), "embedding").select("vec_id", "id")
    linked = first.join(found, "id").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) | F.col("vec_id").isNull())
    return linked.union(alone.select("vec_id", F.lit(0).cast("long"), "vec_id"))
