"""Sheets with repeated, clashing and missing headers keep every cell."""

from __future__ import annotations

import re

from custodia.functions.names import unique_names

CELLS = "file_name string, sheet_name string, sheet_index int, row_number int, cells array<string>"
# Rows made up for the test: "A" comes before "B" in the workbook, though not by name.
ROWS = [
    ("f.xlsx", "Z", 0, 7, ["Case ID", "Note", "Note", None, "Case-ID", " ", "File Original"]),
    ("f.xlsx", "Z", 0, 8, ["1", "a", "b", "c", "2", None, "own"]),
    ("f.xlsx", "Z", 0, 9, ["3", None, "d", None, None, None, None, None, "beyond"]),
    ("f.xlsx", "A", 1, 7, ["Note", "Case_ID", "Note...3", "Case ID"]),
    ("f.xlsx", "A", 1, 8, ["e", "4", "f", "5"]),
    ("g.xlsx", "Empty", 0, 7, []),
    ("g.xlsx", "Empty", 0, 8, ["6"]),
    ("g.xlsx", "Empty", 0, 9, []),
]


def test_names_are_numbered_until_unique():
    assert unique_names(["a", "a", "a_2"]) == ["a", "a_2", "a_2_2"]
    assert unique_names(["a", "a_2", "a", "a"]) == ["a", "a_2", "a_2_2", "a_3"]
    assert unique_names([]) == []


def test_drifting_headers_of_risk_assessments(spark, sf001):
    """Every informative cell of the workbooks stands in the table, once."""
    from custodia.plans.bundles import RISK_COLUMNS, build_historical_risk_assessments, sent_workbooks
    from custodia.sources.xlsx import workbook_cells

    files = spark.read.parquet(f"{sf001}/history_workbooks.parquet").where("file_name like 'risk%'")
    cells = {(row.file_name, row.sheet_name, row.row_number): row.cells for row in workbook_cells(sent_workbooks(files), plain_numbers=True).collect()
             if row.row_number > 6}
    table = build_historical_risk_assessments(spark, sf001)
    assert table.columns == [*RISK_COLUMNS, "file", "sheet", "row"]
    rows = table.collect()
    assert len(rows) == len(cells) > 200
    number = re.compile(r"[\d.]+$")
    for row in rows:
        sent = [x for x in cells[row.file, row.sheet, row.row] if x and not re.search(r"\(b\)|b\(\d\)|^unknown$", x)]
        kept = [x for x in row[:-3] if x is not None]
        assert len(sent) == len(kept)
        assert sorted(x for x in sent if not number.match(x)) == sorted(x for x in kept if isinstance(x, str) and not number.match(x))
