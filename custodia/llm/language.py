"""Language of a text from a multinomial model over TF-IDF character n-grams.

Letters are lower-cased and everything else reads as a blank; runs of one to three characters are hashed
into a fixed number of features.  Document frequencies are counted over all texts given for learning.  The
sparse model is trained by follow-the-regularised-leader updates with an elastic-net penalty on a bounded
sample of each language; a temperature fitted on sampled texts that it did not see makes its largest
probability an honest score.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.arrays import BASE, mix, text_slices
from custodia.llm.ftrl import ROW, SHARDS, bounded_sample, fit, softmax
from custodia.sources.tables import read_table

FEATURES = 1 << 14
SIZES = (1, 2, 3)
#: Texts of each language, at most, that the model learns from; one in ``CALIBRATED`` fits the temperature.
SAMPLE_PER_LANGUAGE = 2_000
CALIBRATED = 5
UNKNOWN = "und"
#: Texts counted together: their counts are a dense matrix.
TOGETHER = 256


@cache
def _letters() -> np.ndarray:
    """Every code point as its small letter, or as a blank."""
    table = np.full(sys.maxunicode + 1, ord(" "), np.uint32)
    for code in range(sys.maxunicode + 1):
        if (letter := chr(code)).isalpha():
            small = letter.lower()
            table[code] = ord(small) if len(small) == 1 else code
    return table


def _counts(column: pa.Array):
    """For runs of up to ``TOGETHER`` texts: the first, their n-gram counts, and which hold a letter."""
    for first in range(0, len(column), TOGETHER):
        for start, stop, data, offsets in text_slices(column.slice(first, TOGETHER)):
            codes = _letters()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
            places = np.append(0, np.cumsum(data & 0xC0 != 0x80))[offsets]
            doc = np.repeat(np.arange(stop - start), np.diff(places))
            features = []
            hashes = np.zeros(len(codes), np.uint64)
            for size in range(1, max(SIZES) + 1):
                n = max(0, len(codes) - size + 1)
                hashes = hashes[:n] * BASE + codes[size - 1:size - 1 + n]
                here = doc[:n] == doc[size - 1:size - 1 + n]
                features.append(doc[:n][here] * FEATURES + (mix(hashes[here]) % np.uint64(FEATURES - 1)).astype(np.int64) + 1)
            counts = np.bincount(np.concatenate(features), minlength=(stop - start) * FEATURES)
            lettered = np.bincount(doc, codes != ord(" "), minlength=stop - start) > 0
            yield first + start, counts.reshape(-1, FEATURES), lettered


def _weighed(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF values of unit length; feature 0 is the intercept."""
    values = np.log1p(counts.astype(np.float32)) * rarity
    values /= np.maximum(np.sqrt((values ** 2).sum(axis=1, keepdims=True)), 1e-9)
    values[:, 0] = 1
    return values


def text_frequencies(texts: DataFrame, text: str) -> np.ndarray:
    """Inverse document frequency of every feature over all ``texts``."""
    def task(batches):
        total, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for _, counts, _ in _counts(batch.column(0)):
                total += (counts > 0).sum(axis=0)
                rows += len(counts)
        total[0] = rows
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["feature", "texts"])

    table = np.zeros(FEATURES)
    for feature, count in texts.select(text).mapInArrow(task, "feature long, texts long").groupBy("feature").sum("texts").collect():
        table[feature] = count
    return np.log((1 + table[0]) / (1 + table)).astype(np.float32) + 1


class LanguageModel:
    """What scoring needs: languages, inverse document frequencies, weights and temperature."""

    def __init__(self, languages: list[str], rarity: np.ndarray, weights: np.ndarray, temperature: float = 1.0):
        self.languages, self.rarity, self.weights, self.temperature = languages, rarity, weights, temperature


def train_language(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                   most: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model of the languages in ``label``.  Rows without a language teach nothing; without any row the
    model knows no language."""
    docs = docs.where(F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.col(label).alias("_lang"))
    rarity = text_frequencies(docs, "_text")
    sample = bounded_sample(docs, "_key", "_lang", most)
    languages = sorted(row[0] for row in docs.select("_lang").distinct().collect())
    if not languages:
        return LanguageModel([], rarity, np.zeros((FEATURES, 0), np.float32))
    kept_back = F.pmod(F.xxhash64(F.lit("calibrate"), "_key"), F.lit(CALIBRATED)) == 0

    def task(batches):
        for batch in batches:
            labels, shards = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, counts, _ in _counts(batch.column(2)):
                values = _weighed(counts, rarity)
                at = [np.flatnonzero(row).astype(np.int32) for row in values]
                yield pa.RecordBatch.from_arrays([
                    pa.array([languages.index(x) for x in labels[first:first + len(counts)]], pa.int32()),
                    pa.array(shards[first:first + len(counts)], pa.int32()), pa.array([x.tobytes() for x in at], pa.binary()),
                    pa.array([row[x].tobytes() for x, row in zip(at, values)], pa.binary())], ["label", "shard", "index", "value"])

    shard = F.pmod(F.xxhash64("_key"), F.lit(SHARDS)).cast("int")
    rows = sample.where(~kept_back).select("_lang", shard, "_text").mapInArrow(task, ROW)
    model = LanguageModel(languages, rarity, fit(rows, FEATURES, len(languages), epochs=2, l1=1e-4))
    # The sample bounds what reaches the driver: a few probabilities a text.
    unseen = predict_language(sample.where(kept_back), model, "_text", all_scores=True).select("_lang", "_all").collect()
    if unseen:
        scores = np.array([row["_all"] for row in unseen])
        right = np.array([languages.index(row["_lang"]) for row in unseen])
        loss = {t: -np.log(softmax(scores / t)[np.arange(len(right)), right] + 1e-12).mean() for t in np.geomspace(0.05, 20, 60)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text", all_scores: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``, which replace columns of these names.
    A text that is null or has no letter is ``und`` with score 0, as is every text if the model knows no
    language.  ``all_scores`` adds the unscaled scores as ``_all``."""
    docs = docs.drop("lang_pred", "score")
    names = [f"_{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text)

    def task(batches):
        for batch in batches:
            found, score, every = [], [], []
            for _, counts, lettered in _counts(batch.column(at)):
                if not model.languages:
                    found += [UNKNOWN] * len(counts)
                    score += [0.0] * len(counts)
                    every += [[]] * len(counts)
                    continue
                raw = (_weighed(counts, model.rarity) @ model.weights).astype(np.float64)
                chance = softmax(raw / model.temperature)
                found += [model.languages[i] if known else UNKNOWN for i, known in zip(chance.argmax(axis=1), lettered)]
                score += np.where(lettered, chance.max(axis=1), 0).tolist()
                every += raw.tolist() if all_scores else []
            columns = [*batch.columns, pa.array(found, pa.string()), pa.array(score, pa.float64())]
            columns += [pa.array(every, pa.list_(pa.float64()))] if all_scores else []
            yield pa.RecordBatch.from_arrays(columns, [*names, *more])

    more = ["_pred", "_score", "_every"][:2 + all_scores]
    schema = ", ".join([f"{name} {field.dataType.simpleString()}" for name, field in zip(names, docs.schema.fields)]
                       + ["_pred string", "_score double", "_every array<double>"][:2 + all_scores])
    return docs.toDF(*names).mapInArrow(task, schema).toDF(*docs.columns, "lang_pred", "score", *["_all"] * all_scores)


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its language, learnt without the quarter of the documents marked ``held_out``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = predict_language(docs.select("doc_id", "text"), train_language(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
