"""Held-out accuracy of the classifiers, and their defined results on odd rows made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F


@pytest.fixture
def odd_rows(spark):
    return spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "123 ?!", 5), (None, "the words of it", 5), (2, "", 5)],
                                 "doc_id long, text string, score int")


def test_quality_is_right_on_held_out_texts(spark, sf001):
    from custodia.llm.quality import document_quality

    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = document_quality(spark, sf001).where("held_out").join(labels, "doc_id").groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))).collect()
    assert len(found) == 2 and all(share > 0.9 for _, share in found)


def test_quality_of_odd_rows(spark, odd_rows):
    import numpy as np

    from custodia.llm.quality import FEATURES, score_quality, train_quality

    nothing = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert not train_quality(odd_rows, nothing).any()
    weights = np.linspace(-1, 1, FEATURES).astype(np.float32)
    rows = score_quality(odd_rows, weights).collect()
    assert len(rows) == 5 and rows[0].score == rows[1].score and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(odd_rows.limit(0), weights).collect() == []


def test_language_is_right_on_held_out_texts(spark, sf001):
    from custodia.llm.language import document_language

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = document_language(spark, sf001).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    assert found.agg(F.min("score"), F.max("score")).first()[0] > 0.25


def test_language_of_odd_rows(spark, odd_rows):
    from custodia.llm.language import predict_language, train_language

    taught = spark.createDataFrame([(i, t, k) for i in range(20) for t, k in [("the words of this text", "en"), ("les mots du texte", "fr")]]
                                   + [(1, None, "en"), (2, "nothing", None)], "doc_id long, text string, lang string")
    rows = predict_language(odd_rows, train_language(taught)).collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "und", "en", "und"]
    assert {r.lang_pred for r in predict_language(odd_rows, train_language(taught.limit(0))).collect()} == {"und"}
