"""Columns of the caller kept apart from those that an operator adds."""

from __future__ import annotations

from pyspark.sql import DataFrame


def numbered(docs: DataFrame, *columns: str) -> tuple[DataFrame, list[str]]:
    """``docs`` with its columns named ``_0``, ``_1`` and so on, and the names that ``columns`` have there.  No operator adds
    a column of such a name, so ``toDF`` can give the old names back afterwards."""
    return docs.toDF(*[f"_{i}" for i in range(len(docs.columns))]), [f"_{docs.columns.index(column)}" for column in columns]
