"""Order-sensitive duplicate flags that keep every row.

"Keep the first (or last) row of each group" is a ``row_number`` window partitioned by the
group and ordered by a total order, so the table flows through one shuffle per step with no
join back to itself.  The groups these jobs use are fine-grained (a booking, a row's full
content, a person's day at a facility), so no group holds a large share of the table.  Rows
outside the flagged subset (unknown persons, whose keys are null) would otherwise form one
large null-key group; they get a ``spread`` value unique to the row, which scatters them over
tasks while their results are discarded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPREAD = "_spread"


def spread_key(within: Column, identity: list[Column]) -> Column:
    """0 for rows inside ``within``; a hash of the row's identity for the rest, so that rows
    whose group does not matter never pile into one task."""
    return F.when(F.coalesce(within, F.lit(False)), F.lit(0)).otherwise(F.xxhash64(*identity))


def descending(order: list[Column]) -> list[Column]:
    """The reverse of an ascending nulls-first order (nulls come last)."""
    return [c.desc_nulls_last() for c in order]


def flag_not_kept(df: DataFrame, group, order: list[Column], out: str, identity: list[Column],
                  last: bool = False, where: Column | None = None) -> DataFrame:
    """``out`` is true for rows (within ``where``) that are not the first (or, with ``last``,
    the last) row of their group under ``order`` (ascending, nulls first); false otherwise.
    Null group values compare equal, as in ``groupBy``."""
    inside = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    keyed = df.withColumn(SPREAD, spread_key(inside, identity))
    sort = descending(order) if last else [c.asc_nulls_first() for c in order]
    w = Window.partitionBy(*group, inside, F.col(SPREAD)).orderBy(*sort)
    return keyed.withColumn(out, inside & (F.row_number().over(w) > 1)).drop(SPREAD)


def exact_repeat_groups(df: DataFrame, ignore, provenance) -> DataFrame:
    """Groups of two or more rows equal on every column except ``ignore``: the earliest copy's
    provenance and the number of copies (one aggregate with partial aggregation)."""
    cols = [c for c in df.columns if c not in set(ignore)]
    first = F.min(F.struct(*[F.col(p) for p in provenance]))
    return (
        df.groupBy(*cols)
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
        .select(*[F.col(f"_first.{p}").alias(a) for p, a in zip(provenance, ["first_file", "first_sheet", "first_row"])],
                "n_copies")
    )
