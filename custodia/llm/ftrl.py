"""Sparse linear classifiers trained with follow-the-regularised-leader updates.

Each shard of a bounded training sample trains its own weights, one text at a time; the weights are then
averaged.  What reaches the driver is one weight matrix per shard, whatever the number of texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARDS = 4
ROW = "label int, shard int, index binary, value binary"


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -40, 40)))


def train(labels, indexes, values, size: int, classes: int, epochs: int, rate: float, l1: float, l2: float) -> np.ndarray:
    """Weights of shape ``(size, classes)``; with one class, of a logistic model for label 1.
    ``l1`` and ``l2`` are the parts of the elastic-net penalty; feature 0 is free of both."""
    lead, seen = np.zeros((size, classes)), np.zeros((size, classes))

    def weights(z, n, free):
        w = -np.sign(z) * np.maximum(np.abs(z) - np.where(free, 0, l1), 0)
        return w / ((1 + np.sqrt(n)) / rate + np.where(free, 0, l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(labels)):
            at, x = indexes[i], values[i]
            z, n, free = lead[at], seen[at], (at == 0)[:, None]
            w = weights(z, n, free)
            score = x @ w
            if classes == 1:
                error = sigmoid(score) - labels[i]
            else:
                error = softmax(score)
                error[labels[i]] -= 1
            slope = x[:, None] * error
            more = n + slope ** 2
            lead[at] = z + slope - (np.sqrt(more) - np.sqrt(n)) / rate * w
            seen[at] = more
    return weights(lead, seen, (np.arange(size) == 0)[:, None])


def fit(rows: DataFrame, size: int, classes: int, epochs: int = 3, rate: float = 0.5, l1: float = 1e-3,
        l2: float = 1e-3) -> np.ndarray:
    """Train on ``rows`` (``label``, ``shard`` and packed sparse features) and average over the shards.
    Zero weights if there are no rows."""
    def task(table: pa.Table) -> pa.Table:
        table = table.take(pa.compute.sort_indices(table, [("label", "ascending"), ("index", "ascending"), ("value", "ascending")]))
        found = train(table["label"].to_pylist(), [np.frombuffer(x, np.int32) for x in table["index"].to_pylist()],
                      [np.frombuffer(x, np.float32) for x in table["value"].to_pylist()], size, classes, epochs, rate, l1, l2)
        return pa.table({"rows": [table.num_rows], "weights": [found.astype(np.float32).tobytes()]})

    parts = rows.groupBy("shard").applyInArrow(task, "rows long, weights binary").collect()
    total = sum(part.rows for part in parts)
    return sum((part.rows / total * np.frombuffer(part.weights, np.float32) for part in parts),
               np.zeros(size * classes, np.float32)).astype(np.float32).reshape(size, classes)


def bounded_sample(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label at most, chosen by a hash of ``key``; labels are few."""
    counts = {row[0]: row[1] for row in rows.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == value, F.lit(min(1.0, most / count))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < share * 1_000_000)


def sparse_rows(doc: np.ndarray, feature: np.ndarray, texts: int, size: int):
    """Distinct features of each text with their counts: text, feature, count."""
    pairs, counts = np.unique(doc.astype(np.int64) * size + feature, return_counts=True)
    return pairs // size, (pairs % size).astype(np.int32), counts
