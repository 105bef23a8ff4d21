"""Connected components of a link table, as Spark joins whose state is written between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a``, ``b``, longs): connected nodes share a ``root``.

    Each step merges every node into its least neighbour, or itself, and goes on with the links between
    what is left.  Nodes should be hashes: then a fair part of them goes in every step, whatever the shape
    of the links.  Steps are written below ``folder``, which cuts the lineage.
    """
    spark, step, labels = links.sparkSession, 0, None

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}{step}")
        return spark.read.parquet(f"{folder}/{name}{step}")

    while True:
        links = written(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        if labels is not None and links.isEmpty():
            return labels
        both = links.union(links.select("b", "a"))
        merged = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("into")), "merged")
        if labels is None:
            labels = merged.withColumnRenamed("into", "root")
        else:
            labels = labels.join(merged.withColumnRenamed("node", "root"), "root", "left").select("node", F.coalesce("into", "root").alias("root"))
            labels = written(labels, "labels")
        for end in ("a", "b"):
            links = links.join(merged.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("into", end)
        step += 1
