"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["arrest_records", "detention_stints", "detainer_records", "encounter_records", "removal_records",
          "arrests_history", "risk_assessments", "listing_pages", "sheet_rows", "facility_codes",
          "facility_history"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    return v


def _sort_text(x) -> str:
    return f"{x:.4f}" if isinstance(x, float) else str(x)


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, _sort_text(x)) for x in r))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df, columns):
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    records = [dict(zip(names, r)) for r in rel.fetchall()]
    return rows_of(records, columns)


def assert_same(df, con, sql, columns=None):
    columns = columns or con.sql(sql).columns
    got, want = spark_rows(df, columns), duck_rows(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), \
            f"row {i} differs:\n spark {g}\n sql   {w}"
