"""Saved listing pages of facility contracts and inspections, turned into rows.

HTML is parsed on executors, one page per call of a small parser, inside an Arrow-batched
pandas UDF; Spark spreads the pages over tasks and explodes each page's items into rows.
Titles and dates are then split with built-in column expressions.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.functions.text import squish
from custodia.functions.titles import parse_contract_title, parse_inspection_title, parse_month_day_year

ITEM_CLASS = "usa-collection__item"
HEADING_CLASS = "usa-collection__heading"
MONTH_CLASS = "calendar-date-month"
YEAR_CLASS = "calendar-date-day"

ITEM_SCHEMA = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in ("title", "link", "month_day", "year")]))

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_SPACE = re.compile(r"\s+")


class _ItemParser(HTMLParser):
    """Collects, per listing item, the first heading's text and link and the first calendar
    month and year texts."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.items: list[dict] = []
        self.stack: list[tuple[str, set[str]]] = []
        self.item_depth: int | None = None
        self.capture: tuple[str, int] | None = None
        self.buffer: list[str] = []

    def _classes(self, attrs) -> set[str]:
        for k, v in attrs:
            if k == "class" and v:
                return set(v.split())
        return set()

    def handle_starttag(self, tag, attrs):
        if tag in _VOID:
            return
        if tag == "li":  # a list item may end without its tag, where the next one of the same list starts
            inner = next((name for name, _ in reversed(self.stack) if name in ("li", "ul", "ol")), None)
            if inner == "li":
                self.handle_endtag("li")
        classes = self._classes(attrs)
        self.stack.append((tag, classes))
        depth = len(self.stack)
        if ITEM_CLASS in classes and self.item_depth is None:
            self.item_depth = depth
            self.items.append({"title": None, "link": None, "month_day": None, "year": None, "_heading": False})
            return
        if self.item_depth is None:
            return
        item = self.items[-1]
        if self.capture is None:
            for cls, field in ((HEADING_CLASS, "title"), (MONTH_CLASS, "month_day"), (YEAR_CLASS, "year")):
                if cls in classes and not item.get("_seen_" + field):
                    item["_seen_" + field] = True
                    self.capture = (field, depth)
                    self.buffer = []
                    break
        if tag == "a" and self.capture is not None and self.capture[0] == "title" and not item["_heading"]:
            item["_heading"] = True
            item["link"] = dict(attrs).get("href")

    def handle_endtag(self, tag):
        if tag in _VOID:
            return
        # Pop to the matching open tag (tolerates unclosed children).
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                depth = i + 1
                if self.capture is not None and depth <= self.capture[1]:
                    self._finish_capture()
                if self.item_depth is not None and depth <= self.item_depth:
                    self.item_depth = None
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.capture is not None:
            self.buffer.append(data)

    def _finish_capture(self):
        field, _ = self.capture
        text = _SPACE.sub(" ", "".join(self.buffer)).strip()
        self.items[-1][field] = text
        self.capture = None
        self.buffer = []

    def close(self):
        super().close()
        if self.capture is not None:
            self._finish_capture()


def parse_listing(page: str | None) -> list[dict]:
    """Items of one saved page, in page order."""
    if page is None:
        return []
    parser = _ItemParser()
    parser.feed(page)
    parser.close()
    return [{k: v for k, v in it.items() if not k.startswith("_")} for it in parser.items]


@F.pandas_udf(ITEM_SCHEMA)
def listing_items_udf(pages: pd.Series) -> pd.Series:
    return pages.map(parse_listing)


def extract_listing_items(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """One row per listing item of every page, numbered from 1 per url in page order."""
    parsed = pages.select(F.col(url).alias("url"), listing_items_udf(F.col(page)).alias("_items"))
    items = parsed.select("url", F.posexplode("_items").alias("_pos", "_item"))
    return items.select(
        "url", (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_item.title").alias("title"), F.col("_item.link").alias("link"),
        F.col("_item.month_day").alias("month_day"), F.col("_item.year").alias("year"),
    )


def agency_of(url_col) -> F.Column:
    """``contracts`` or ``inspections`` from the page address."""
    return (F.when(url_col.contains("/contracts"), F.lit("contracts"))
            .when(url_col.contains("/inspections"), F.lit("inspections")))


def contract_titles(items: DataFrame) -> DataFrame:
    """Facility, city and state of contract items."""
    c = items.where(agency_of(F.col("url")) == "contracts")
    parts = parse_contract_title(F.col("title"))
    return c.select("url", "position", "title", parts["facility"].alias("facility"),
                    parts["city"].alias("city"), parts["state"].alias("state"))


def inspection_titles(items: DataFrame) -> DataFrame:
    """Facility, city, state and date of inspection items."""
    i = items.where(agency_of(F.col("url")) == "inspections")
    parts = parse_inspection_title(F.col("title"))
    return i.select("url", "position", "title", parts["facility"].alias("facility"), parts["city"].alias("city"),
                    parts["state"].alias("state"), parts["date"].alias("date"))


def facility_documents(items: DataFrame) -> DataFrame:
    """One typed row per listed document: date, title, facility, city, state, agency, link."""
    agency = agency_of(F.col("url"))
    contract = parse_contract_title(F.col("title"))
    inspection = parse_inspection_title(F.col("title"))
    is_contract = agency == "contracts"
    contract_date = parse_month_day_year(F.col("month_day"), F.col("year"))

    def pick(name):
        return F.when(is_contract, contract[name]).otherwise(inspection[name])

    return items.select(
        F.when(is_contract, contract_date).otherwise(inspection["date"]).alias("date"),
        squish(F.col("title")).alias("title"), pick("facility").alias("facility"), pick("city").alias("city"),
        pick("state").alias("state"), agency.alias("agency"), F.col("link"),
    )
