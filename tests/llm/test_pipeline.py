"""The stages in order over a small table: what each keeps, and columns that stay."""

from __future__ import annotations


def test_stages_keep_columns_and_good_documents(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == [*columns, "pieces"]
    kept = {row.doc_id for row in out.select("doc_id").collect()}
    bad = {row.doc_id for row in spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 0").collect()}
    assert 0.4 * before < len(kept) <= before and len(kept & bad) < 0.2 * len(bad)
    assert out.where("size(pieces) = 0 or text is null").isEmpty()
