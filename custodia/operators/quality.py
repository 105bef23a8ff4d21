"""Data-quality rules graded pass, warn or stop.

A rule set is data: a list of :class:`Rule` values.  Every row-level rule becomes two
``count_if`` aggregates (rows it applies to, rows that fail), and all of them run in a single
aggregate, which :func:`write_graded` gathers while the table is written.  Key-uniqueness rules are one
``groupBy`` for each key.  The report is a DataFrame ``(rule, units, failed, fraction, status)``;
:func:`enforce` collects it (one row per rule) and raises when any rule reaches its stop level.

Levels follow one convention: a level below 1 is a failing fraction, a level of 1 or more is
a count of failing units; reaching a level is inclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from custodia.functions.text import is_redacted
from custodia.sources.writers import write_parquet

REPORT_COLUMNS = ["rule", "units", "failed", "fraction", "status"]


@dataclass(frozen=True)
class Rule:
    """One check.  ``fails`` builds, for a table, a boolean column that is true on failing rows
    (null results are resolved by the constructors below); ``applies`` limits the rule and its
    denominator to a subset.  ``needs`` lists the columns the rule reads; when one is absent
    the rule is reported as ``skipped``.  ``keys`` makes it a uniqueness rule instead, and ``counts``
    one over the whole table: it returns one row ``(units, failed)``.  A table that breaks a
    ``structural`` rule is wrong however it is used, so such a failure can't be accepted."""

    name: str
    warn: float
    stop: float
    fails: Callable[[DataFrame], Column] | None = None
    applies: Callable[[DataFrame], Column] | None = None
    needs: tuple[str, ...] = ()
    keys: tuple = ()
    required: tuple[str, ...] = field(default=())
    counts: Callable[[DataFrame], DataFrame] | None = None
    structural: bool = False


class RuleStop(RuntimeError):
    """Raised by :func:`enforce` when a rule reaches its stop level."""


def _lit_or_col(v):
    return v if isinstance(v, Column) else F.lit(v)


# ---------------------------------------------------------------- rule constructors

def not_null(col: str, warn: float, stop: float, where: Callable | None = None, name: str | None = None) -> Rule:
    return Rule(name or f"{col} not null", warn, stop, lambda df: F.col(col).isNull(), where, (col,))


def between(col: str, lo, hi, warn: float, stop: float, null_ok: bool = True, name: str | None = None,
            as_date: bool = False) -> Rule:
    """Closed range; ``lo``/``hi`` may be literals or columns (e.g. ``current_date()``)."""
    def fails(df):
        c = F.to_date(F.col(col)) if as_date else F.col(col)
        ok = c.between(_lit_or_col(lo), _lit_or_col(hi))
        return ~F.coalesce(ok, F.lit(null_ok))
    return Rule(name or f"{col} between {lo} and {hi}", warn, stop, fails, None, (col,))


def at_least(col: str, lo, warn: float, stop: float, null_ok: bool = True, name: str | None = None) -> Rule:
    return Rule(name or f"{col} at least {lo}", warn, stop,
                lambda df: ~F.coalesce(F.col(col) >= _lit_or_col(lo), F.lit(null_ok)), None, (col,))


def in_set(col: str, values: Sequence, warn: float, stop: float, null_ok: bool = True, name: str | None = None) -> Rule:
    """Domain membership; a null passes only when ``null_ok``.  Nulls are tested separately
    because ``x IN (..)`` is null for a null ``x``."""
    def fails(df):
        c = F.col(col)
        return F.when(c.isNull(), F.lit(not null_ok)).otherwise(~c.isin(*values))
    return Rule(name or f"{col} in set", warn, stop, fails, None, (col,))


def expr_rule(name: str, cond: Callable[[DataFrame], Column], needs: Sequence[str], warn: float, stop: float,
              null_ok: bool = False, where: Callable | None = None, structural: bool = False) -> Rule:
    """Cross-column rule; a null result fails unless ``null_ok``."""
    return Rule(name, warn, stop, lambda df: ~F.coalesce(cond(df), F.lit(null_ok)), where, tuple(needs), structural=structural)


def fills_more(filled: str, original: str, name: str) -> Rule:
    """``filled`` has more values than ``original``."""
    return Rule(name, 1, 1, needs=(filled, original), counts=lambda df: df.agg(
        F.lit(1).alias("units"), (F.count(filled) <= F.count(original)).cast("long").alias("failed")))


def same_values(a: str, b: str, name: str, structural: bool = False) -> Rule:
    """Both columns hold the same values; units are the values, failures those in one column only."""
    def counts(df):
        sides = F.array(F.struct(F.col(a).alias("value"), F.lit(1).alias("side")), F.struct(F.col(b).alias("value"), F.lit(2).alias("side")))
        values = df.select(F.inline(sides)).where("value is not null").groupBy("value").agg((F.min("side") == F.max("side")).alias("alone"))
        return values.agg(F.count("*").alias("units"), F.count_if("alone").alias("failed"))
    return Rule(name, 1, 1, needs=(a, b), counts=counts, structural=structural)


def unique(keys: Sequence, warn: float, stop: float, where: Callable | None = None, name: str | None = None,
           structural: bool = False) -> Rule:
    """Key uniqueness: every row of a repeated key fails; null keys form one group."""
    names = [k if isinstance(k, str) else str(k) for k in keys]
    return Rule(name or f"unique {', '.join(names)}", warn, stop, None, where,
                tuple(k for k in keys if isinstance(k, str)), tuple(keys), structural=structural)


def columns_exist(cols: Sequence[str], name: str | None = None) -> Rule:
    """Required columns: units are the names, failures the absent ones; any absence stops."""
    return Rule(name or "required columns", 1, 1, required=tuple(cols), structural=True)


def no_redactions(warn: float = 1, stop: float = 1, name: str = "no redaction markers") -> Rule:
    """No text cell of the row still looks redacted."""
    def fails(df):
        text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        if not text:
            return F.lit(False)
        return reduce(lambda a, b: a | b, [F.coalesce(is_redacted(F.col(c)), F.lit(False)) for c in text])
    return Rule(name, warn, stop, fails)


# ---------------------------------------------------------------- compiling and grading

def grade(units: Column, failed: Column, warn: Column, stop: Column) -> Column:
    fraction = F.when(units > 0, failed / units).otherwise(F.lit(0.0))

    def reached(level):
        return F.when(level < 1, fraction >= level).otherwise(failed >= level)

    return F.when(reached(stop), "stop").when(reached(warn), "warn").otherwise("pass")


def finish_report(report: DataFrame) -> DataFrame:
    units, failed = F.col("units").cast("long"), F.col("failed").cast("long")
    fraction = F.when(units > 0, failed / units).otherwise(F.lit(0.0)).cast("double")
    status = F.when(F.col("status").isNotNull(), F.col("status")).otherwise(
        grade(units, failed, F.col("warn"), F.col("stop")))
    return report.select("rule", units.alias("units"), failed.alias("failed"), fraction.alias("fraction"),
                         status.alias("status"))


def _row_counts(df: DataFrame, rules: Sequence[Rule]) -> list[Column]:
    """Two aggregates for each row rule: the rows it applies to, and those of them that fail."""
    out = []
    for i, r in enumerate(rules):
        applies = F.lit(True) if r.applies is None else F.coalesce(r.applies(df), F.lit(False))
        out += [F.count_if(applies).alias(f"u{i}"), F.count_if(applies & r.fails(df)).alias(f"f{i}")]
    return out


def _is_row_rule(df: DataFrame, r: Rule) -> bool:
    return r.fails is not None and set(r.needs) <= set(df.columns)


def _repeated_keys(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Counts of uniqueness rules with equal keys, in one pass: a row fails if its key occurs more than once among
    the rows that its rule applies to."""
    applies = [F.lit(True) if r.applies is None else F.coalesce(r.applies(df), F.lit(False)) for r in rules]
    counts = df.groupBy(*[F.col(k) if isinstance(k, str) else k for k in rules[0].keys]).agg(
        *[F.count_if(a).alias(f"n{i}") for i, a in enumerate(applies)])
    rows = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(f"u{i}").alias("units"), F.col(f"f{i}").alias("failed"))
                     for i, r in enumerate(rules)])
    return counts.agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"u{i}") for i in range(len(rules))],
                      *[F.coalesce(F.sum(F.when(F.col(f"n{i}") > 1, F.col(f"n{i}"))), F.lit(0)).alias(f"f{i}") for i in range(len(rules))]
                      ).select(F.inline(rows))


def validate(df: DataFrame, rules: Sequence[Rule], counted: Mapping[str, int] | None = None) -> DataFrame:
    """The report of ``rules`` over ``df``: one aggregate for every row rule, one ``groupBy`` for all uniqueness rules
    with the same key, and schema checks without a job.  Each reads ``df`` again, so give it a written table.
    ``counted`` has the counts of the row rules if they are known already."""
    spark = df.sparkSession
    known: list[tuple] = []
    parts: list[DataFrame] = []
    row_rules = [r for r in rules if _is_row_rule(df, r)]
    by_key: dict[str, list[Rule]] = {}
    for r in rules:
        if r.required:
            known.append((r.name, len(r.required), len(set(r.required) - set(df.columns)), None))
        elif not set(r.needs) <= set(df.columns):
            known.append((r.name, 0, 0, "skipped"))
        elif r.counts:
            parts.append(r.counts(df).select(F.lit(r.name).alias("rule"), "units", "failed"))
        elif r.keys:
            by_key.setdefault(str(r.keys), []).append(r)
    parts += [_repeated_keys(df, same) for same in by_key.values()]
    if counted is not None:
        known += [(r.name, counted[f"u{i}"], counted[f"f{i}"], None) for i, r in enumerate(row_rules)]
    elif row_rules:
        rows = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(f"u{i}").alias("units"), F.col(f"f{i}").alias("failed"))
                         for i, r in enumerate(row_rules)])
        parts.append(df.agg(*_row_counts(df, row_rules)).select(F.inline(rows)))
    found = spark.createDataFrame(known, "rule string, units long, failed long, status string")
    for part in parts:
        found = found.unionByName(part.select("rule", F.col("units").cast("long").alias("units"), F.col("failed").cast("long").alias("failed"),
                                              F.lit(None).cast("string").alias("status")))
    levels = spark.createDataFrame([(r.name, float(r.warn), float(r.stop)) for r in rules], "rule string, warn double, stop double")
    return finish_report(found.join(F.broadcast(levels.dropDuplicates(["rule"])), "rule"))


def enforce(report: DataFrame, accepted: Mapping[str, float] | None = None) -> list:
    """Collect the (small) report; raise :class:`RuleStop` if a rule stops, unless ``accepted`` names it.

    ``accepted`` gives the highest share of failing units that may be published for each rule whose failure is known."""
    rows, accepted = report.collect(), accepted or {}
    stopped = [r for r in rows if r["status"] == "stop" and r["fraction"] > accepted.get(r["rule"], -1.0)]
    if stopped:
        raise RuleStop("; ".join(f"{r['rule']}: {r['failed']} of {r['units']}" for r in stopped))
    return rows


def write_graded(df: DataFrame, path: str, rules: Sequence[Rule], accepted: Mapping[str, float] | None = None,
                 more: DataFrame | None = None) -> DataFrame:
    """``df`` written to ``path``, graded and read back; the report lies in ``path`` + ``.rules``.

    Row rules are counted while the table is written, so they cost no scan; the others read the written table.
    ``more`` is a finished report, of the inputs for example, to go with it.  A rule that stops raises :class:`RuleStop`,
    unless ``accepted`` names it and no more than that share fails; structural rules can't be accepted.
    """
    spark, row_rules = df.sparkSession, [r for r in rules if _is_row_rule(df, r)]
    counted = Observation() if row_rules else None
    write_parquet(df.observe(counted, *_row_counts(df, row_rules)) if row_rules else df, path)
    table = spark.read.parquet(path)
    report = validate(table, rules, counted.get if row_rules else None)
    report = report if more is None else report.unionByName(more)
    report.coalesce(1).write.parquet(f"{path}.rules")
    structural = {r.name for r in rules if r.structural}
    enforce(spark.read.parquet(f"{path}.rules"), {name: share for name, share in (accepted or {}).items() if name not in structural})
    return table
