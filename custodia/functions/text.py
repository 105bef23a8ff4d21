"""Text tests for blank and redacted cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell looks redacted when, in any case, it contains "(b)" or "b(<digit>)".
REDACTION_PATTERN = r"(?i)\(b\)|b\([0-9]\)"

# The two exact redaction markers that cleaning replaces with null.
EXACT_MARKERS = ("b(6), b(7)c", "b(6), b(7)C")


def squish(c: Column) -> Column:
    """Collapse every run of white space (non-breaking included) to one space and trim."""
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


# Empty or exactly NA once white space (non-breaking included) is collapsed and trimmed.
BLANK_PATTERN = r"(?U)^\s*(NA)?\s*$"


def is_redacted(c: Column) -> Column:
    """True when the text, white space collapsed, contains a redaction pattern; null for a
    null cell.  Collapsing white space cannot create or remove ``(b)`` or ``b(<digit>)``, so
    the pattern is tested on the cell as it is."""
    return c.rlike(REDACTION_PATTERN)


def is_blank(c: Column) -> Column:
    """True for null, empty after collapsing white space and trimming, or exactly ``NA``."""
    return c.isNull() | c.rlike(BLANK_PATTERN)


def is_uninformative(c: Column, is_string: bool) -> Column:
    """A text cell is uninformative if blank or redacted; other types only when null."""
    if not is_string:
        return c.isNull()
    return is_blank(c) | F.coalesce(is_redacted(c), F.lit(False))


def null_markers(c: Column, markers=EXACT_MARKERS) -> Column:
    """Null the cell when it equals one of the exact markers, byte for byte."""
    return F.when(~c.isin(*markers) | c.isNull(), c)
