"""Columns of the caller that are named like internal or added ones pass through every operator unchanged."""

from __future__ import annotations

import pytest

TAKEN = ["_row", "row", "_turn", "cost", "class_id", "n_words", "n_removed", "n_hit", "kept", "set_id", "lang_pred", "_0", "key"]


@pytest.fixture(scope="module")
def docs(spark, sf001):
    """Documents with a value of its own in every taken column."""
    rows = spark.read.parquet(f"{sf001}/documents.parquet").limit(200)
    return rows.selectExpr("*", *[f"concat(doc_id, '{name}') as {name}" for name in TAKEN])


def unchanged(found, names):
    rows = found.select("doc_id", *names).collect()
    return rows and all(row[name] == f"{row.doc_id}{name}" for row in rows for name in names)


def test_operators_keep_the_callers_columns(spark, sf001, docs):
    from custodia.llm.overlap import mark_overlap
    from custodia.llm.similar import drop_similar, link_similar

    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    assert unchanged(mark_overlap(docs, items), [name for name in TAKEN if name not in ("n_words", "n_hit")])
    assert unchanged(link_similar(docs), [name for name in TAKEN if name != "class_id"])
    assert drop_similar(docs).columns == docs.columns and unchanged(drop_similar(docs), TAKEN)


def test_stages_keep_the_callers_columns(spark, sf001, docs):
    import corpus_pipeline

    for _, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, sf001)
        assert found.columns[:len(docs.columns)] == docs.columns and unchanged(found, TAKEN)


def test_replies_keep_the_callers_columns(spark):
    from custodia.llm.quotations import order_replies

    # Messages made up for the test.
    rows = spark.createDataFrame([(1, 1, "Shall we meet on Monday at noon then?"), (1, 2, "> Shall we meet on Monday at noon then?\nYes, gladly.")],
                                 "conv_id long, turn int, text string").selectExpr("*", "turn + 5 as _turn", "'x' as source", "'y' as conversation")
    found = order_replies(rows).collect()
    assert [(row.turn, row._turn, row.source, row.conversation, row.reply_to) for row in found] == [(1, 6, "x", "y", None), (2, 7, "x", "y", 1)]
