"""Set operations: labelled unions and value-set comparisons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_labelled(frames: dict[str, DataFrame], label_col: str | None = "source") -> DataFrame:
    """Union by column name; columns absent from a frame are null; optional source label."""
    labelled = [df.withColumn(label_col, F.lit(name)) if label_col else df for name, df in frames.items()]
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)
    if label_col:
        out = out.select(label_col, *[c for c in out.columns if c != label_col])
    return out


def value_set_difference(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct non-null values present in only one of columns ``a`` and ``b``;
    ``side`` is ``only_a`` or ``only_b``.  No rows means the sets are equal."""
    va = df.where(F.col(a).isNotNull()).select(F.col(a).cast("string").alias("value")).distinct()
    vb = df.where(F.col(b).isNotNull()).select(F.col(b).cast("string").alias("value")).distinct()
    only_a = va.join(vb, "value", "left_anti").withColumn("side", F.lit("only_a"))
    only_b = vb.join(va, "value", "left_anti").withColumn("side", F.lit("only_b"))
    return only_a.unionByName(only_b)
