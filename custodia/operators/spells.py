"""Rolling intervals (stints) up into spells (stays).

Everything a stay needs - counts, the ordered code list, minima, the last row's values and
the first, longest and last stint - comes out of one ``groupBy(spell).agg``, which lists each
stint's order and facts once and takes the last row's values by ``max_by``.  Stint-level flags
are ``row_number`` windows over the spell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia.functions.timecalc import micros_between, ts_literal
from custodia.operators.grouping import order_struct
from custodia.session import scratch_dir
from custodia.sources.writers import write_parquet

# Open stints end here when ranking stint length (the published book-out stays null).
CENSOR_AT = "2026-03-10 23:59:59"


def stint_order(start: str, end: str, provenance) -> list[Column]:
    """Book-in then book-out (nulls first), then provenance (unique per row)."""
    return [F.col(start), F.col(end), *[F.col(p) for p in provenance]]


def stint_length(start: str, end: str, censor_at: str = CENSOR_AT) -> Column:
    """Microseconds from start to end, an open stint ending at ``censor_at``."""
    return micros_between(F.col(start), F.coalesce(F.col(end), ts_literal(censor_at)))


def flag_first_last_longest(stints: DataFrame, spell: str, start: str, end: str, provenance,
                            censor_at: str = CENSOR_AT) -> DataFrame:
    """Add ``first_stint``, ``last_stint`` and ``longest_stint`` to every stint.

    Longest is the greatest length (open stints end at ``censor_at``), ties to the later stint;
    a spell with no computable length has no longest stint."""
    order = stint_order(start, end, provenance)
    length = stint_length(start, end, censor_at)
    w = Window.partitionBy(spell)
    ascending = w.orderBy(*[c.asc_nulls_first() for c in order])
    descending = w.orderBy(*[c.desc_nulls_last() for c in order])
    by_length = w.orderBy(length.desc_nulls_last(), *[c.desc_nulls_last() for c in order])
    return stints.withColumns({
        "first_stint": F.row_number().over(ascending) == 1,
        "last_stint": F.row_number().over(descending) == 1,
        "longest_stint": length.isNotNull() & (F.row_number().over(by_length) == 1),
    })


def rollup_spells(stints: DataFrame, spell: str, entity: str | None, start: str, end: str, provenance,
                  stint_cols, carry_exclude=(), min_cols=(), code: str = "detention_facility_code",
                  censor_at: str = CENSOR_AT, carry_last: bool = True) -> DataFrame:
    """One row per spell.

    ``n_stints``; ``detention_facility_codes_all`` (codes in stint order, ``; ``-joined, null
    if any is null); minima of ``min_cols`` ignoring nulls; every other column not in
    ``stint_cols``/``carry_exclude`` takes the last stint's value, nulls included (or the
    lowest-bond survivor's values when the caller has already filtered); and ``stint_cols``
    of the first, longest and last stint with suffixes ``_first``, ``_longest``, ``_last``.
    ``n_stays`` counts the entity's distinct spells; it is left out without an ``entity``.
    """
    order = order_struct(*stint_order(start, end, provenance))
    facts = F.struct(*[F.col(c) for c in dict.fromkeys([*stint_cols, code])])
    skip = {spell, *provenance, *stint_cols, *carry_exclude, *min_cols}
    carried = [c for c in stints.columns if c not in skip]
    # Each stint's order and facts are shuffled once; the sequence and the first, longest and last stint are read off the list.
    aggs = [F.collect_list(F.struct(order.alias("o"), stint_length(start, end, censor_at).alias("l"), facts.alias("f"))).alias("_stints"),
            *[F.min(c).alias(c) for c in min_cols]]
    if carried:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in carried]), order).alias("_carry"))
    spells = stints.groupBy(spell).agg(*aggs).withColumn("_stints", F.array_sort("_stints"))
    timed = F.filter("_stints", lambda x: x["l"].isNotNull())
    spells = spells.withColumns({
        "_first": F.get("_stints", F.lit(0))["f"],
        "_longest": F.array_max(F.transform(timed, lambda x: F.struct(x["l"].alias("l"), x["o"].alias("o"), x["f"].alias("f"))))["f"],
        "_last": F.element_at("_stints", -1)["f"],
    })
    codes = F.transform("_stints", lambda x: x["f"][code])
    cols = [F.col(spell)]
    cols += [F.col(f"_carry.{c}").alias(c) for c in carried]
    cols += [F.size("_stints").cast("long").alias("n_stints"),
             F.when(~F.exists(codes, lambda x: x.isNull()), F.array_join(codes, "; ")).alias("detention_facility_codes_all")]
    cols += [F.col(c) for c in min_cols]
    for tag in ("first", "longest", "last"):
        cols += [F.col(f"_{tag}.{c}").alias(f"{c}_{tag}") for c in stint_cols]
    out = spells.select(*cols)
    if entity in carried:
        # Spells are aggregated once and read back for the count, whose partial sums keep an entity with very many
        # spells out of any single task.
        path = scratch_dir(stints.sparkSession, "spells")
        write_parquet(out, path)
        out = stints.sparkSession.read.parquet(path)
        per_entity = out.groupBy(F.col(entity).alias("_entity")).agg(F.count(spell).alias("n_stays"))
        out = out.join(per_entity, F.col(entity).eqNullSafe(F.col("_entity")), "left").drop("_entity")
    return out
