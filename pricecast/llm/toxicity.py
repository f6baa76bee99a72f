"""Toxicity scores from a sparse logistic regression over hashed word pairs.

Training follows the regularized leader (FTRL-proximal): each weight has its
own learning rate, and an L1 penalty keeps most weights at zero, so the model
is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pricecast.llm.words import NOT_ALPHANUMERIC, scrambled, small_batches, words_of

BITS = 20
#: A word alone, with the next word, and with the one after next.
_GAPS = (0, 1, 2)


def hashed_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers below 2**BITS of all words, pairs and skip-pairs, and the row of each; 0 is for the constant."""
    words = words_of(column, NOT_ALPHANUMERIC)
    rows = words.rows()
    features, owners = [], []
    for gap in _GAPS:
        n = max(0, len(rows) - gap)
        same = rows[:n] == rows[gap:]
        pair = words.hashes if not gap else scrambled(words.hashes[:n] * np.uint64(2 * gap + 1) + words.hashes[gap:])
        features.append((pair[same] >> np.uint64(64 - BITS)).astype(np.int64))
        owners.append(rows[:n][same])
    return np.concatenate(features), np.concatenate(owners)


def fit(examples: list[tuple[np.ndarray, int]], epochs: int = 3, alpha: float = 1.0, beta: float = 1.0,
        l1: float = 8.0, l2: float = 0.1) -> np.ndarray:
    """Weights learned from (distinct features, label) pairs in their order."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at) -> np.ndarray:
        lead = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) > l1, lead / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    for _ in range(epochs):
        for at, label in examples:
            now = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(now.sum(), -30, 30))) - label
            root = np.sqrt(n[at])
            n[at] += slope * slope
            z[at] += slope - (np.sqrt(n[at]) - root) / alpha * now
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, most_examples: int = 20_000) -> np.ndarray:
    """Fit on the labelled documents; ``labels`` has doc_id and label (0 or 1).

    At most ``most_examples`` labels count, taken in the order of a hash, so
    one task can hold them.  Rows without a label are left out.  Without any
    example, all weights are zero.
    """
    order = F.xxhash64(F.lit("order"), "doc_id")
    some = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("_label"))
    some = some.orderBy(order, "doc_id", "_label").limit(most_examples)
    # ``most_examples`` bounds what is broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select(order.alias("order"), "_label", "text")

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in small_batches(batches, "text"):
            features, owners = hashed_features(batch.column(2))
            features = features[np.argsort(owners, kind="stable")]
            ends = np.cumsum(np.bincount(owners, minlength=batch.num_rows))
            distinct = [np.unique(np.append(own, 0)) for own in np.split(features, ends[:-1])]
            # One array for the batch, not one for each text: the worker can give it back in full.
            together = np.concatenate(distinct).astype(np.int32)
            parts = np.split(together, np.cumsum([len(d) for d in distinct])[:-1])
            examples.extend(zip(parts, batch.column(1).to_pylist(), strict=True))
        found = fit(examples)
        at = np.flatnonzero(found)
        yield pa.record_batch([pa.array(at), pa.array(found[at])], names=["feature", "weight"])

    model = rows.repartition(1).sortWithinPartitions("order", "_label", "text").mapInArrow(fitted, "feature long, weight double").toArrow()
    weights = np.zeros(1 << BITS, np.float32)
    weights[model["feature"].to_numpy()] = model["weight"].to_numpy()
    return weights


def score(docs: DataFrame, weights: np.ndarray, into: str = "score") -> DataFrame:
    """Add the column ``into`` to ``docs``: the probability of label 1 by the whole text.

    An empty or null text gets the score of the constant alone.  A column
    of that name is replaced.
    """
    docs = docs.drop(into)
    at = np.flatnonzero(weights)
    shared = docs.sparkSession.sparkContext.broadcast((at, weights[at]))
    text = docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS, np.float32)
        table[shared.value[0]] = shared.value[1]
        for batch in small_batches(batches, "text"):
            features, owners = hashed_features(batch.column(text))
            counted = np.flatnonzero(table[features])
            seen = np.unique(owners[counted] << BITS | features[counted])  # each feature counts once
            sums = np.bincount(seen >> BITS, table[seen & ((1 << BITS) - 1)], batch.num_rows) + table[0]
            yield pa.record_batch([*batch.columns, pa.array(1 / (1 + np.exp(-sums)))], names=[*batch.schema.names, into])

    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField(into, DoubleType())]))
