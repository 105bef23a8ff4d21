"""From raw documents to training pieces: rules, similar documents, repeated passages, benchmarks, subwords.

    run(spark, "/data/corpus")      # the folder that holds documents.parquet and benchmark.parquet

Each stage takes the documents that the one before it kept.  Between stages they are written as Parquet in
the shared checkpoint folder, so that a lost executor costs one stage's tasks and not the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.columns import numbered
from custodia.llm.overlap import drop_overlap
from custodia.llm.passages import cut_repeated_passages
from custodia.llm.perplexity import rate_texts
from custodia.llm.pieces import encode, read_model
from custodia.llm.similar import drop_similar
from custodia.session import scratch_dir
from custodia.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text rules and lie in their language's perplexity band."""
    plain, (text, lang) = numbered(docs, "text", "lang")
    return rate_texts(plain, text, lang).where("kept").select(plain.columns).toDF(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the least id, of each class of similar ones."""
    return drop_similar(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stood earlier in the corpus; those left without a word go."""
    plain, (key, text) = numbered(docs, "doc_id", "text")
    cut = cut_repeated_passages(plain, key, text).where("n_removed = 0 or n_removed < n_words")
    return cut.select(plain.columns).toDF(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_overlap(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their subword pieces, segmented with merge dropout."""
    return encode(docs, read_model())


STAGES = [
    ("quality rules", keep_good),
    ("n-gram jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over ``documents``; the result is read from where the last one wrote it."""
    folder = scratch_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
