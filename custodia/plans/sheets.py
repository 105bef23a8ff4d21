"""Jobs over decoded workbook cells (the ``sheet_rows`` table) and saved listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodia.plans.outputs import published
from custodia.sources import listings, workbooks
from custodia.sources.tables import read_table

DETAINER_FILES = r"^detainers.*\.xlsx$"


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_rows")


def select_release_files(spark: SparkSession, root: str, pattern: str = DETAINER_FILES) -> DataFrame:
    return workbooks.select_release_files(_cells(spark, root), pattern)


def decode_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    return workbooks.decode_sheet_rows(_cells(spark, root))


def resolve_detainer_layout(spark: SparkSession, root: str) -> DataFrame:
    return workbooks.resolve_layout(_cells(spark, root))


def list_sheet_headers(spark: SparkSession, root: str) -> DataFrame:
    return workbooks.list_sheet_headers(_cells(spark, root))


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    return workbooks.infer_column_types(_cells(spark, root))


def clean_column_names(spark: SparkSession, root: str) -> DataFrame:
    return workbooks.clean_column_names(_cells(spark, root))


def _items(spark: SparkSession, root: str) -> DataFrame:
    return listings.extract_listing_items(read_table(spark, root, "listing_pages"))


def extract_listing_items(spark: SparkSession, root: str) -> DataFrame:
    return _items(spark, root)


def parse_contract_titles(spark: SparkSession, root: str) -> DataFrame:
    return listings.contract_titles(_items(spark, root))


def parse_inspection_titles(spark: SparkSession, root: str) -> DataFrame:
    return listings.inspection_titles(_items(spark, root))


def build_facility_documents(spark: SparkSession, root: str) -> DataFrame:
    """Listed contracts and inspections, as Parquet and Arrow IPC."""
    return published(listings.facility_documents(_items(spark, root)), "facility_documents", ("arrow",))


# ---------------------------------------------------------------- the same results in SQL (DuckDB)

SELECT_RELEASE_FILES_SQL = r"""
SELECT DISTINCT file_name, regexp_replace(file_name, '\.[^.]*$', '') AS label
FROM sheet_rows
WHERE regexp_matches(file_name, '^detainers.*\.xlsx$') AND NOT starts_with(file_name, '~')
"""

LIST_SHEET_HEADERS_SQL = """
SELECT file_name, sheet_name, CAST(i AS INTEGER) AS position, cells[i] AS name
FROM sheet_rows, range(1, len(cells) + 1) t(i)
WHERE row_number = 7
"""

RESOLVE_DETAINER_LAYOUT_SQL = """
WITH h AS (SELECT file_name, sheet_name, cells FROM sheet_rows WHERE row_number = 7 AND NOT starts_with(file_name, '~'))
SELECT file_name, sheet_name, CAST(len(cells) AS INTEGER) AS width,
       CASE len(cells) WHEN 25 THEN 'current' WHEN 24 THEN 'older' END AS layout,
       list_filter(['Detainer Prepare Date', 'Facility State', 'Facility AOR', 'Departure Country', 'Departed Date',
                    'Case Status', 'Detainer Criminality', 'Detainer Facility', 'Detainer Facility Code',
                    'Facility City', 'Detainer Threat Level', 'Gender', 'Citizenship Country', 'Birth Country',
                    'Birth Date', 'Birth Year', 'Entry Status', 'MSC Charge', 'MSC Sentence Days', 'Case Category',
                    'Apprehension Date', 'Prior Felony Yes No', 'Visa Yes No', 'Detainer Type', 'Unique Identifier'],
                   lambda x: NOT list_contains(cells, x)) AS missing
FROM h
"""

INFER_COLUMN_TYPES_SQL = r"""
WITH h AS (
  SELECT file_name, sheet_name, i, cells[i] AS name
  FROM sheet_rows, range(1, len(cells) + 1) t(i)
  WHERE row_number = 7 AND NOT starts_with(file_name, '~')
), c AS (
  SELECT file_name, sheet_name, i,
         max(CASE WHEN regexp_matches(cells[i], '^(TRUE|FALSE)$') THEN 2
                  WHEN regexp_matches(cells[i], '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN 3
                  WHEN regexp_matches(cells[i], '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$') THEN 4
                  ELSE 5 END) AS rank
  FROM sheet_rows, range(1, len(cells) + 1) t(i)
  WHERE row_number > 7 AND NOT starts_with(file_name, '~') AND cells[i] IS NOT NULL
  GROUP BY ALL
), s AS (
  SELECT h.name, h.file_name, h.sheet_name, coalesce(c.rank, 1) AS rank
  FROM h LEFT JOIN c USING (file_name, sheet_name, i)
)
SELECT name, ['blank', 'logical', 'numeric', 'date', 'text'][max(rank)] AS type,
       count(DISTINCT (file_name, sheet_name)) AS n_sheets
FROM s GROUP BY name
"""
