"""Audit of a set of document filters: what each removes first, again, or alone, in every order of application.

Documents with the same outcome under all filters count together, so a corpus shrinks to one row for each part and
outcome.  In the min-plus algebra a filter that a document fails costs nothing and one that it passes costs
infinity.  The product of that matrix of outcomes with the matrix of each filter's place in every order is the step
that removes the document: the least place among the filters that it fails.  Weighted counts scattered over those
steps give what is kept, removed and redundant after each.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.sources.tables import read_table

COUNTS = ["kept", "removed", "redundant", "unique_fails"]
FEWEST_WORDS, LEAST_VARIETY, MOST_CAPITALS = 200, 50, 2


def removal_steps(fails: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Min-plus product: for each row of ``fails`` and order in ``places``, the place of the first filter that
    removes the row, or the number of filters if none does."""
    steps = np.full((len(fails), len(places)), places.shape[1])
    for filter_at in range(places.shape[1]):
        cost = np.where(fails[:, filter_at], 0, places.shape[1])
        steps = np.minimum(steps, cost[:, None] + places[None, :, filter_at])
    return steps


def audit_filters(docs: DataFrame, failures: dict[str, Column], part: Column, losses: dict[str, Column] | None = None,
                  weight: Column | None = None) -> DataFrame:
    """One row for each ``part``, order of the filters and ``step`` (from 1) in it.

    ``failures`` gives for each filter, named by one letter, when a document fails it; null counts as passed.  All orders
    are listed, so use it for six filters or fewer.  A row counts as ``weight`` documents, or as one.  Columns: ``part``
    (text; a null is an empty one), ``filter_order``, ``step``, ``kept`` (documents after this step), ``removed`` (by it),
    ``redundant`` (fail its filter but were removed earlier), ``unique_fails`` (fail no other filter), for each of
    ``losses`` how many of the documents removed here it is true for, and ``shapley`` (removed by its filter, summed over
    all orders).  Repeated rows count as often as they occur; without rows the result is empty.
    """
    names, losses = list(failures), losses or {}
    lost_names = list(losses)
    orders = ["".join(order) for order in permutations(names)]
    places = np.array([[order.index(name) for name in names] for order in orders])

    flags = [F.coalesce(fails, F.lit(False)) for fails in failures.values()]
    outcome = sum((F.when(flag, F.lit(1 << i)).otherwise(F.lit(0)) for i, flag in enumerate(flags)), F.lit(0))
    weight = (F.lit(1) if weight is None else weight).cast("long")
    weights = [F.sum(weight).alias("n"), *(F.sum(F.when(lost, weight).otherwise(0)).alias(f"lost_{i}") for i, lost in enumerate(losses.values()))]
    classes = docs.groupBy(F.coalesce(part.cast("string"), F.lit("")).alias("part"), outcome.alias("outcome")).agg(*weights)

    def task(table: pa.Table) -> pa.Table:
        fails = (table["outcome"].to_numpy()[:, None] >> np.arange(len(names)) & 1).astype(bool)
        steps = removal_steps(fails, places)
        at_order = np.broadcast_to(np.arange(len(orders)), steps.shape)

        def scattered(weight: np.ndarray) -> np.ndarray:
            """Weights of the classes by order and the step that removes them; the last column is never removed."""
            counts = np.zeros((len(orders), len(names) + 1), np.int64)
            np.add.at(counts, (at_order, steps), weight[:, None])
            return counts

        n = table["n"].to_numpy()
        removed = scattered(n)
        acting = np.argsort(places, axis=1)  # the filter at each step
        failed = n @ fails
        alone = n @ (fails & (fails.sum(axis=1, keepdims=True) == 1))
        share = np.zeros(len(names), np.int64)
        np.add.at(share, acting, removed[:, :-1])
        columns = {
            "part": pa.array([table["part"][0].as_py()] * places.size), "filter_order": pa.array(np.repeat(orders, len(names))),
            "step": pa.array(np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders)))}
        found = {"kept": n.sum() - np.cumsum(removed[:, :-1], axis=1), "removed": removed[:, :-1],
                 "redundant": failed[acting] - removed[:, :-1], "unique_fails": alone[acting],
                 **{name: scattered(table[f"lost_{i}"].to_numpy())[:, :-1] for i, name in enumerate(lost_names)}, "shapley": share[acting]}
        return pa.table(columns | {name: pa.array(values.ravel()) for name, values in found.items()})

    schema = ", ".join(["part string, filter_order string, step int", *(f"`{name}` long" for name in [*COUNTS, *lost_names, "shapley"])])
    return classes.groupBy("part").applyInArrow(task, schema)


def count_copies(docs: DataFrame, key: str, same: str, group: list[str]) -> DataFrame:
    """``(*group, copy, n)``: how many rows have an equal ``same`` under a smaller ``key`` (``copy``), and how many don't.

    Rows are counted by ``same``, key and group, then without the key, so that a text with very many copies has shrunk
    before its rows meet.  A null key is neither smaller nor larger than another.
    """
    rows = docs.groupBy(same, F.col(key).alias("_key"), *group).agg(F.count("*").alias("_n"))
    known = F.when(F.col("_key").isNotNull(), F.struct("_key", "_n"))
    parts = rows.groupBy(same, *group).agg(
        F.sum("_n").alias("_all"), F.sum(F.when(F.col("_key").isNotNull(), F.col("_n")).otherwise(0)).alias("_known"), F.min(known).alias("_first"))
    least = parts.groupBy(same).agg(F.min("_first._key").alias("_least"))
    leading = F.when(F.col("_first._key") == F.col("_least"), F.col("_first._n")).otherwise(0)
    counted = parts.join(least, same).withColumn("_copies", F.col("_known") - leading)
    both = F.array(F.struct(F.lit(True).alias("copy"), F.col("_copies").alias("n")),
                   F.struct(F.lit(False).alias("copy"), (F.col("_all") - F.col("_copies")).alias("n")))
    return counted.select(*group, F.inline(both)).where("n > 0").groupBy(*group, "copy").agg(F.sum("n").alias("n"))


def document_filters(spark: SparkSession, root: str) -> DataFrame:
    """Audit of five common filters for each source: A few words, B little variety, C many capitals, D mark-up signs,
    E a copy of an earlier document.  ``good_lost`` and ``toxic_lost`` count removed documents with those labels."""
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all("_text", F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(1))
    texts = read_table(spark, root, "documents").select("doc_id", "source", text.alias("_text"))
    rated = texts.withColumn("_words", words).select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.md5("_text")).alias("digest"),
        (F.size("_words") < FEWEST_WORDS).alias("A"),
        (100 * F.size(F.array_distinct("_words")) < LEAST_VARIETY * F.size("_words")).alias("B"),
        (100 * (F.length("_text") - F.length(F.regexp_replace("_text", "[A-Z]+", ""))) > MOST_CAPITALS * F.length("_text")).alias("C"),
        F.col("_text").rlike(r"[#$%&*|]").alias("D"))
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    group = ["part", "A", "B", "C", "D", "good", "toxic"]
    counted = count_copies(rated.join(labels, "doc_id", "left"), "doc_id", "digest", group)
    return audit_filters(counted, {name: F.col(name) for name in "ABCD"} | {"E": F.col("copy")}, F.col("part"),
                         {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}, F.col("n"))
