"""Cleaning whose output schema depends on the data.

Which columns survive, and whether a timestamp column is published as a date, depends on
every row.  Both questions are answered by one aggregate job over the table (a single row
comes back to the driver), after which the projection is an ordinary ``select``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.functions.text import EXACT_MARKERS, is_uninformative, null_markers
from custodia.functions.timecalc import is_midnight


def _is_string(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.StringType, T.VarcharType, T.CharType))


def _is_timestamp(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType))


def informative_exprs(df: DataFrame) -> list[Column]:
    """One boolean aggregate per column: does any cell carry information?"""
    return [
        F.coalesce(F.max((~is_uninformative(F.col(f.name), _is_string(f))).cast("int")), F.lit(0))
        .cast("boolean").alias(f.name)
        for f in df.schema.fields
    ]


def non_midnight_exprs(df: DataFrame) -> list[Column]:
    """One count per timestamp column: values that carry a time of day."""
    return [
        F.count_if(~is_midnight(F.col(f.name))).alias(f.name)
        for f in df.schema.fields
        if _is_timestamp(f)
    ]


@dataclass(frozen=True)
class Profile:
    informative: dict[str, bool]
    non_midnight: dict[str, int]


def profile(df: DataFrame) -> Profile:
    """Run the single profiling job: informative flags and non-midnight counts per column."""
    info = informative_exprs(df)
    times = non_midnight_exprs(df)
    packed = [F.struct(*info).alias("i")]
    if times:
        packed.append(F.struct(*times).alias("t"))
    row = df.agg(*packed).first()
    informative = row["i"].asDict()
    non_midnight = row["t"].asDict() if times else {}
    return Profile(informative, non_midnight)


def open_columns(df: DataFrame, first_rows: int) -> list[str]:
    """The columns of which the first rows don't tell how they are cleaned.

    One informative cell keeps a column, and one time of day keeps its timestamps, so columns that have them need no look at the other rows."""
    tells = [~is_midnight(F.col(f.name)) if _is_timestamp(f) else ~is_uninformative(F.col(f.name), _is_string(f)) for f in df.schema.fields]
    rows = df.select(F.array(*tells)).take(first_rows)
    return [c for i, c in enumerate(df.columns) if not any(row[0][i] for row in rows)]


def drop_blank_columns(df: DataFrame, protect=(), prof: Profile | None = None) -> DataFrame:
    """Drop every column whose cells are all null, blank, ``NA`` or redacted."""
    prof = prof or profile(df)
    keep = [c for c in df.columns if prof.informative.get(c, True) or c in protect]
    return df.select(*keep)


def narrow_timestamps(df: DataFrame, prof: Profile | None = None, never=()) -> DataFrame:
    """Turn timestamp columns whose every non-null value is midnight into dates
    (except the columns in ``never``)."""
    prof = prof or profile(df)
    cols = []
    for f in df.schema.fields:
        if _is_timestamp(f) and f.name not in never and prof.non_midnight.get(f.name, 1) == 0:
            cols.append(F.to_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def null_sentinels(df: DataFrame, markers=EXACT_MARKERS) -> DataFrame:
    """In every text column, null the cells equal to one of the exact markers."""
    return df.select(
        *[null_markers(F.col(f.name), markers).alias(f.name) if _is_string(f) else F.col(f.name)
          for f in df.schema.fields]
    )


def clean_release(df: DataFrame, protect=(), null_exact_markers: bool = True,
                  never_narrow=(), first_rows: int = 0) -> DataFrame:
    """Drop uninformative columns and narrow all-midnight timestamps with one profiling job,
    then (optionally) null the exact markers.  ``protect`` columns are never dropped and
    ``never_narrow`` columns stay timestamps.  With ``first_rows``, for a table whose first rows are quickly read, that job
    reads only the columns that these rows leave open."""
    unsettled = open_columns(df, first_rows) if first_rows else df.columns
    prof = profile(df.select(*unsettled)) if unsettled else Profile({}, {})
    out = drop_blank_columns(df, protect, prof)
    out = narrow_timestamps(out, prof, never_narrow)
    if null_exact_markers:
        out = null_sentinels(out)
    return out


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns that are present; absent ones are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def relocate(df: DataFrame, cols, before: str | None = None, after: str | None = None,
             to_end: bool = False) -> DataFrame:
    """Move ``cols`` before or after an anchor column, or to the end."""
    cols = [c for c in cols if c in df.columns]
    rest = [c for c in df.columns if c not in cols]
    if to_end:
        order = rest + cols
    elif before is not None and before in rest:
        i = rest.index(before)
        order = rest[:i] + cols + rest[i:]
    elif after is not None and after in rest:
        i = rest.index(after) + 1
        order = rest[:i] + cols + rest[i:]
    else:
        order = cols + rest
    return df.select(*order)


def affix_columns(df: DataFrame, prefix: str = "", suffix: str = "", cols=None,
                  exclude=()) -> DataFrame:
    """Add a prefix and/or suffix to the chosen columns (all but ``exclude`` by default)."""
    chosen = set(cols if cols is not None else df.columns) - set(exclude)
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") if c in chosen else F.col(c)
                       for c in df.columns])


def truncate_to_int(df: DataFrame, cols) -> DataFrame:
    """Double to integer by truncation; values out of range become null."""
    return df.withColumns({c: F.col(c).try_cast("int") if hasattr(F.col(c), "try_cast")
                           else F.expr(f"try_cast(`{c}` as int)") for c in cols if c in df.columns})


def clean_names(df: DataFrame) -> DataFrame:
    """Headers to unique snake_case names; repeats get ``_2``, ``_3`` in column order."""
    from custodia.functions.names import snake_case, unique_names
    return df.toDF(*unique_names([snake_case(c) for c in df.columns]))


def tag_source(df: DataFrame, file: str | Column | None = None, sheet: str | Column | None = None,
               file_col: str = "file_original", sheet_col: str = "sheet_original") -> DataFrame:
    """Provenance columns: the given file and sheet (text or columns), or the base name of the
    file each row was read from when ``file`` is not given (the scan must be a file source)."""
    def as_col(v):
        return v if isinstance(v, Column) else F.lit(v)

    source = as_col(file) if file is not None else F.regexp_extract(F.col("_metadata.file_name"), r"([^/]*)$", 1)
    out = df.withColumn(file_col, source)
    return out.withColumn(sheet_col, as_col(sheet)) if sheet is not None else out


def select_columns(df: DataFrame, keep=None, drop=(), drop_prefix: str | None = None) -> DataFrame:
    """Keep (in order, renaming with ``{new: old}`` pairs allowed), then drop by name if
    present and by prefix."""
    out = df
    if keep is not None:
        cols = []
        for k in keep:
            if isinstance(k, dict):
                cols += [F.col(old).alias(new) for new, old in k.items()]
            else:
                cols.append(F.col(k))
        out = out.select(*cols)
    gone = [c for c in out.columns if c in set(drop) or (drop_prefix and c.startswith(drop_prefix))]
    return out.drop(*gone)


def filter_rows(df: DataFrame, *conditions: Column) -> DataFrame:
    """Rows for which every condition is true; a null condition drops the row."""
    out = df
    for c in conditions:
        out = out.where(F.coalesce(c, F.lit(False)))
    return out


def sort_rows(df: DataFrame, keys, nulls_first: bool = True) -> DataFrame:
    """Total sort on ``keys`` (ascending) with nulls first or last; range-partitioned, so
    no single task sorts the table."""
    order = [(F.col(k) if isinstance(k, str) else k) for k in keys]
    order = [c.asc_nulls_first() if nulls_first else c.asc_nulls_last() for c in order]
    return df.orderBy(*order)
