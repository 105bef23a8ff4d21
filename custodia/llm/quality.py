"""Text quality from a logistic model over hashed word n-grams.

Words, and runs of symbols between them, are hashed alone and in pairs.  The same is done with each
word's shape (case, symbols, length, or a repeat of the word before), in runs of up to three, because the
words of bad texts are often new while their shapes are not.  A text's score is the mean weight of its
n-grams, a sparse dot product.  The model is trained by follow-the-regularised-leader updates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.arrays import BASE, BYTE_VALUES, byte_class, mix, prefix_sums, span_hashes, text_slices, word_spans
from custodia.llm.ftrl import ROW, SHARDS, bounded_sample, fit, sigmoid, sparse_rows
from custodia.sources.tables import read_table

FEATURES = 1 << 18
#: Texts of each label, at most, that the model learns from.
SAMPLE_PER_LABEL = 6_000
#: Mean weights are small numbers, so they are scaled up before the logistic function.
SCALE = np.float32(20)

LETTERS = byte_class([*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)])
SYMBOLS = byte_class(set(range(33, 127)) - set(np.flatnonzero(LETTERS).tolist()))
CAPITALS, SMALL = byte_class(range(65, 91)), byte_class(range(97, 123))


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hashed feature of every n-gram; feature 0 is left to the intercept."""
    spans = [word_spans(data, offsets, kind)[:2] for kind in (LETTERS, SYMBOLS)]
    starts, stops = (np.concatenate(x) for x in zip(*spans))
    symbol = np.repeat([False, True], [len(s) for s, _ in spans])
    order = np.argsort(starts, kind="stable")
    starts, stops, symbol = starts[order], stops[order], symbol[order]
    doc = np.searchsorted(offsets, starts, "right") - 1
    words = span_hashes(prefix_sums(BYTE_VALUES[data]), starts, stops)
    capitals, small = (np.append(0, np.cumsum(kind[data]))[[starts, stops]] for kind in (CAPITALS, SMALL))
    capitals, small = capitals[1] - capitals[0], small[1] - small[0]
    repeat = np.zeros(len(words), bool)
    repeat[1:] = (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])
    size = np.minimum(stops - starts, 15) // 4
    shapes = 1 + symbol + 2 * (capitals > 0) + 4 * (small > 0) + 8 * repeat + 16 * size
    shapes = np.where(symbol, words, mix(shapes.astype(np.uint64) * BASE))
    docs, features = [doc], [words]
    for tokens, sizes in ((words, (2,)), (shapes, (1, 2, 3))):
        for n in sizes:
            if len(doc) < n:
                continue
            hashes = np.full(len(doc) - n + 1, n, np.uint64)
            for i in range(n):
                hashes = hashes * BASE + tokens[i:len(doc) - n + 1 + i]
            here = doc[:len(hashes)] == doc[n - 1:]
            docs.append(doc[:len(hashes)][here])
            features.append(mix(hashes[here]))
    return np.concatenate(docs), (np.concatenate(features) % np.uint64(FEATURES - 1)).astype(np.int32) + 1


def train_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  most: int = SAMPLE_PER_LABEL) -> np.ndarray:
    """Weights learnt from the texts of at most about ``most`` rows of ``labels`` for each label (0 or 1;
    others and nulls are left out).  Without labelled texts every weight is 0 and every score 0.5."""
    def task(batches):
        for batch in batches:
            labels, shards = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, last, data, offsets in text_slices(batch.column(2)):
                doc, feature = _grams(data, offsets)
                total = np.bincount(doc, minlength=last - first)
                doc, feature, count = sparse_rows(doc, feature, last - first, FEATURES)
                value = (SCALE * count / total[doc]).astype(np.float32)
                ends = np.searchsorted(doc, np.arange(last - first + 1))
                rows = [{"label": int(labels[first + i]), "shard": int(shards[first + i]),
                         "index": np.append(np.int32(0), feature[a:b]).astype(np.int32).tobytes(),
                         "value": np.append(np.float32(1), value[a:b]).astype(np.float32).tobytes()}
                        for i, (a, b) in enumerate(zip(ends, ends[1:]))]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("label", pa.int32()), ("shard", pa.int32()),
                                                                  ("index", pa.binary()), ("value", pa.binary())]))

    sample = bounded_sample(labels.where(F.col(label).isin(0, 1)), key, label, most).select(
        F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    shard = F.pmod(F.xxhash64("_key"), F.lit(SHARDS)).cast("int")
    # The sample is bounded, so it goes to the texts and not they to it.
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(sample), "_key")
    return fit(rows.select("_label", shard, "_text").mapInArrow(task, ROW), FEATURES, 1)[:, 0]


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 in ``output``, which replaces a column of that name.
    Null texts score like empty ones."""
    docs = docs.drop(output) if output != text else docs
    names = [f"_{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text)

    def task(batches):
        for batch in batches:
            scores = []
            for first, last, data, offsets in text_slices(batch.column(at)):
                doc, feature = _grams(data, offsets)
                total = np.bincount(doc, minlength=last - first)
                found = np.bincount(doc, weights[feature], minlength=last - first)
                scores.append(sigmoid(weights[0] + SCALE * found / np.maximum(total, 1)))
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores.astype(np.float64))], [*names, "_score"])

    schema = ", ".join(f"{name} {field.dataType.simpleString()}" for name, field in zip(names, docs.schema.fields))
    return docs.toDF(*names).mapInArrow(task, f"{schema}, _score double").toDF(*docs.columns, output)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its quality score, learnt without the third of the documents marked ``held_out``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, root, "labels").select("doc_id", "quality").where(~held_out)
    scored = score_quality(docs, train_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
