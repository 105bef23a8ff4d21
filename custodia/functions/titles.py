"""Parsing listing titles and lenient month-day-year dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from custodia.functions.text import squish


def _substr(c: Column, pattern: str, group: int) -> Column:
    """Captured group, or null when the pattern does not match (``regexp_extract`` gives '')."""
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


#: A month's usual abbreviation or its full name.
_MONTH = ("Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?|Sept?(?:ember)?|Oct(?:ober)?"
          "|Nov(?:ember)?|Dec(?:ember)?")


def parse_month_day_year(month_day: Column, year: Column | None = None) -> Column:
    """Date from ``Mon D[, YYYY]`` text, where ``Mon`` is a month's abbreviation (``Sept.`` too) or
    full name.  Null when it does not parse."""
    text = squish(month_day if year is None else F.concat_ws(" ", month_day, year))
    pattern = rf"^(?i)({_MONTH})\.?\s*(\d{{1,2}}),?\s+(\d{{4}})$"
    month = F.initcap(F.substring(F.regexp_extract(text, pattern, 1), 1, 3))
    day = F.regexp_extract(text, pattern, 2)
    yr = F.regexp_extract(text, pattern, 3)
    cleaned = F.concat_ws(" ", month, day, yr)
    return F.when(text.rlike(pattern), F.try_to_date(cleaned, "MMM d yyyy"))


def parse_slash_date(text: Column) -> Column:
    """Date from ``M/D/YYYY`` text with one- or two-digit month and day; null if invalid."""
    s = F.trim(text)
    pattern = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    return F.when(
        s.rlike(pattern),
        F.try_make_date(
            F.regexp_extract(s, pattern, 3).cast("int"),
            F.regexp_extract(s, pattern, 1).cast("int"),
            F.regexp_extract(s, pattern, 2).cast("int"),
        ) if hasattr(F, "try_make_date") else F.try_to_date(
            F.concat_ws("-", F.regexp_extract(s, pattern, 3),
                        F.lpad(F.regexp_extract(s, pattern, 1), 2, "0"),
                        F.lpad(F.regexp_extract(s, pattern, 2), 2, "0")),
            "yyyy-MM-dd",
        ),
    )


def parse_contract_title(title: Column) -> dict[str, Column]:
    """Facility, city and state from ``Name - City, ST``.

    No trailing ``, ST`` means no state and no city, and the facility is the whole title.
    Otherwise the facility is the text before the first hyphen (so a hyphen inside a name
    truncates it) and the city is the text between the last `` - `` and the final comma.
    """
    t = squish(title)
    state = _substr(t, r", ([A-Z]{2})$", 1)
    facility = F.when(state.isNull(), t).otherwise(F.trim(F.regexp_extract(t, r"^([^-]*)", 1)))
    city = F.when(state.isNotNull(), F.trim(_substr(t, r"^.* - (.*), [A-Z]{2}$", 1)))
    return {"facility": facility, "city": city, "state": state}


_INSPECTION = r"^\d{4} ([^,]+), ([^,]+), ([A-Z]{2}) - (.+)$"


def parse_inspection_title(title: Column) -> dict[str, Column]:
    """Facility, city, state and date from ``YYYY Name, City, ST - Mon. D-D, YYYY``.

    A day range keeps its first day.  A title that does not follow the pattern gives nulls.
    """
    t = squish(title)
    facility = F.trim(_substr(t, _INSPECTION, 1))
    city = F.trim(_substr(t, _INSPECTION, 2))
    state = _substr(t, _INSPECTION, 3)
    when_text = F.regexp_replace(_substr(t, _INSPECTION, 4), r"(\d{1,2})\s*-\s*\d{1,2}", "$1")
    return {"facility": facility, "city": city, "state": state, "date": parse_month_day_year(when_text)}
