"""Workbooks, plain and bundled, to one typed table."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pandas as pd

from custodia.plans.bundles import history_table
from custodia.sources.writers import write_workbook
from custodia.sources.xlsx import plain_number


def test_plain_and_bundled_workbooks_become_one_typed_table(spark, tmp_path):
    # A sheet made up for the test: five rows of preamble, the header and two records.
    header = ["Case ID", "Book In Date", "Birth Date", "Birth Year", "Bond Amount", "Remark"]
    rows = [[None] * 6] * 4 + [
        header,
        [123456789012.0, 41000.5, "(b)(6)", 1980, 500.5, "(b)(7)"],
        ["1E5", "unknown", None, "unknown", None, None],
    ]
    path = tmp_path / "one.xlsx"
    write_workbook(pd.DataFrame(rows, columns=list("abcdef"), dtype=object), str(path), "FY2012")
    bundle = io.BytesIO()
    with zipfile.ZipFile(bundle, "w") as z:
        z.writestr("two.xlsx", path.read_bytes())
        z.writestr("notes.txt", "a note")
        z.writestr("__MACOSX/two.xlsx", "not a workbook")
    files = spark.createDataFrame([("one.xlsx", bytearray(path.read_bytes())), ("both.zip", bytearray(bundle.getvalue()))],
                                  "file_name string, content binary")

    table = history_table(files)

    assert table.columns == ["case_id", "book_in_date", "birth_year", "bond_amount", "file", "sheet", "row"]
    records = [("123456789012", dt.datetime(2012, 4, 1, 12), 1980.0, 500.5), ("1E5", None, None, None)]
    assert sorted(map(tuple, table.collect()), key=lambda r: (r[4], r[6])) == [
        (*record, file, "FY2012", row) for file in ("one.xlsx", "two.xlsx") for record, row in zip(records, (7, 8))]


def test_number_cells_are_written_in_plain_digits():
    assert [plain_number(t) for t in ("7", "7.0", "1.2E3", "-0.5", "0.10000000000000001", "2.0E-3")] == [
        "7", "7", "1200", "-0.5", "0.1", "0.002"]
