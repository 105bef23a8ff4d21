"""Group facts written back onto rows, and first/last rows per key.

Windows partitioned by a key put every row of that key into one task, so a key holding a
large share of the table becomes a straggler.  These helpers instead aggregate (with
map-side partial aggregation) and join the small per-key result back to the rows; adaptive
execution can then split a hot key's rows across several join tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "left",
                   suffix: str = "__g") -> DataFrame:
    """Join ``right`` (which holds ``keys`` plus extra columns) to ``left`` with null-safe key
    equality; the keys are taken from ``left``."""
    renamed = right.select(*[F.col(k).alias(k + suffix) for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[k + suffix]) for k in keys])
    joined = left.join(renamed, cond, how)
    return joined.drop(*[k + suffix for k in keys])


def with_group_aggs(df: DataFrame, keys, aggs: dict[str, Column], where: Column | None = None) -> DataFrame:
    """Add per-group aggregates to every row; rows outside ``where`` get nulls."""
    source = df if where is None else df.where(where)
    grouped = source.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])
    return null_safe_join(df, grouped, list(keys), "left")


def order_struct(*cols: Column) -> Column:
    """A struct to compare rows by; null fields sort first, as in an ascending nulls-first sort."""
    return F.struct(*[c.alias(f"k{i}") for i, c in enumerate(cols)])


def first_per_key(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """Keep the first whole row per key under ``order`` (ascending, nulls first)."""
    payload = F.struct(*[F.col(c) for c in df.columns])
    picked = df.groupBy(*keys).agg(F.min_by(payload, order_struct(*order)).alias("_row"))
    return picked.select("_row.*")


def last_per_key(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """Keep the last whole row per key under ``order`` (ascending, nulls first)."""
    payload = F.struct(*[F.col(c) for c in df.columns])
    picked = df.groupBy(*keys).agg(F.max_by(payload, order_struct(*order)).alias("_row"))
    return picked.select("_row.*")


def distinct_keys(df: DataFrame, keys) -> DataFrame:
    """Distinct key list."""
    return df.select(*keys).distinct()


def flag_membership(df: DataFrame, kept: DataFrame, on, out: str = "is_member") -> DataFrame:
    """Mark rows whose key appears in ``kept`` (left join to its distinct keys, null-safe);
    use ``join(kept, on, "left_semi" | "left_anti")`` to filter instead of flagging."""
    keys = list(on)
    marks = kept.select(*keys).distinct().withColumn(out, F.lit(True))
    joined = null_safe_join(df, marks, keys, "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(False)))
