"""One table in the formats it is published in, graded before anything is made of it."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.functions.names import shorten_names
from custodia.operators import quality as q
from custodia.session import scratch_dir
from custodia.sources.writers import write_arrow_ipc, write_sheets

FORMATS = ("parquet", "arrow", "sheets")
MANIFEST_SCHEMA = "table_name string, format string, path string, rows long"
RUN_PREFIX = "run="


def new_run_folder(out: str) -> str:
    """A new folder for this run under ``out``; names sort by start time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(out, f"{RUN_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}")


def publish(df: DataFrame, base: str, name: str, formats=FORMATS, order: list[Column] | None = None,
            sheet_rows: int = 1_000_000, rules: Sequence[q.Rule] = (), accepted: Mapping[str, float] | None = None,
            more: DataFrame | None = None) -> DataFrame:
    """Write ``df`` under ``base/<name>.<format>`` in each format; Parquet always, as the others are made from it.

    The written Parquet is graded by ``rules`` before anything else is made of it, and
    :class:`~custodia.operators.quality.RuleStop` is raised for a rule that stops and isn't ``accepted``.

    The workbook export uses shortened, unique column names (at most 32 characters), which
    formats with name limits need; Parquet and Arrow keep the full names.  Returns the manifest
    ``(table_name, format, path, rows)``: one row per file written.
    """
    table = q.write_graded(df, os.path.join(base, f"{name}.parquet"), rules, accepted or {}, more)
    return df.sparkSession.createDataFrame(write_copies(table, base, name, formats, order, sheet_rows), MANIFEST_SCHEMA)


def write_copies(table: DataFrame, base: str, name: str, formats=FORMATS, order: list[Column] | None = None,
                 sheet_rows: int = 1_000_000) -> list[tuple]:
    """Make the other formats of ``table``, the written ``base/<name>.parquet``; gives the rows of the manifest of :func:`publish`."""
    return [(name, "parquet", os.path.join(base, f"{name}.parquet"), table.count()), *_write_others(table, base, name, formats, order, sheet_rows)]


def _write_others(table: DataFrame, base: str, name: str, formats: Sequence[str], order: list[Column] | None, sheet_rows: int = 1_000_000) -> list[tuple]:
    entries = []
    if "arrow" in formats:
        for r in write_arrow_ipc(table, os.path.join(base, f"{name}.arrow")).collect():
            entries.append((name, "arrow", r["path"], r["rows"]))
    if "sheets" in formats:
        short = table.toDF(*shorten_names(table.columns))
        order = order or [F.col(c) for c in short.columns]
        for r in write_sheets(short, os.path.join(base, f"{name}.xlsx"), order, sheet_rows).collect():
            entries.append((name, "sheets", r["path"], r["rows"]))
    return entries


def published(df: DataFrame, name: str, formats: Sequence[str] = (), order: Sequence[str] = (), out: str | None = None,
              rules: Sequence[q.Rule] = (), **grading) -> DataFrame:
    """``df`` as :func:`publish` writes it, in a new run folder under ``out`` (the checkpoint folder by default).

    There is no manifest, so the written rows aren't read again to be counted."""
    run = new_run_folder(out or scratch_dir(df.sparkSession, name))
    table = q.write_graded(df, os.path.join(run, f"{name}.parquet"), rules, **grading)
    _write_others(table, run, name, formats, [F.col(c).asc_nulls_last() for c in order] or None)
    return table
