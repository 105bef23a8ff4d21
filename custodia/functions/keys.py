"""Composite and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def ts_text(c: Column) -> Column:
    """Timestamp written as ``yyyy-MM-dd HH:mm:ss`` for use inside keys."""
    return F.date_format(c, KEY_TIME_FORMAT)


def composite_key(*parts: Column, sep: str = "_") -> Column:
    """Join the parts with ``sep``; null if any part is null (unlike ``concat_ws``)."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(p.cast("string"))
    return F.concat(*pieces)


def fill_key(person: Column, row_number: Column, prefix: str = "noid_") -> Column:
    """A known person keeps its key; an unknown one gets ``prefix`` plus a number unique to its row."""
    return F.coalesce(person, F.concat(F.lit(prefix), row_number.cast("string")))
