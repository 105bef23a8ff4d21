"""Workbook files (.xlsx) read into decoded cells on executors.

Two stages, both Arrow-batched Python on executors:

1. every workbook file becomes one row per sheet: the sheet's name, its XML part (compressed) and the
   workbook's shared strings (a workbook is read whole by one task, since a zip archive cannot
   be split);
2. rows are repartitioned by (file, sheet), and each sheet's XML is streamed with
   ``iterparse`` into one row per spreadsheet row: ``(file_name, sheet_name, row_number,
   cells)``, the shape :mod:`custodia.sources.workbooks` decodes.

Cells are text as the workbook stores them: shared and inline strings, numbers as written
(dates are serial day numbers), booleans as ``TRUE``/``FALSE``; skipped cells are null and
trailing empty cells are omitted.  ``epoch_1904`` tells the decoder which date system the
workbook uses.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_REL = "http://schemas.openxmlformats.org/package/2006/relationships"

SHEET_PARTS = "file_name string, sheet_name string, sheet_index int, xml binary, shared array<string>, epoch_1904 boolean"
SHEET_ROWS = "file_name string, sheet_name string, sheet_index int, row_number int, cells array<string>, epoch_1904 boolean"

_COLUMN = re.compile(r"^([A-Z]+)(\d+)$")


def _text(element) -> str:
    """All text of the ``t`` elements under ``element`` (plain or rich text)."""
    return "".join(t.text or "" for t in element.iter(f"{{{MAIN}}}t"))


def sheet_parts(name: str, content: bytes) -> list[dict]:
    """One entry per sheet of a workbook: name, position, XML part and shared strings."""
    import io
    import posixpath
    import zipfile
    from xml.etree import ElementTree as ET

    with zipfile.ZipFile(io.BytesIO(content)) as z:
        members = set(z.namelist())
        workbook = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{PACKAGE_REL}}}Relationship")}
        props = workbook.find(f"{{{MAIN}}}workbookPr")
        epoch_1904 = props is not None and props.get("date1904") in ("1", "true")
        shared = []
        if "xl/sharedStrings.xml" in members:
            strings = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in strings.iter(f"{{{MAIN}}}si")]
        out = []
        for i, sheet in enumerate(workbook.iter(f"{{{MAIN}}}sheet")):
            target = targets.get(sheet.get(f"{{{OFFICE_REL}}}id"), "")
            part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            out.append({"file_name": name, "sheet_name": sheet.get("name"), "sheet_index": i,
                        "xml": z.read(part), "shared": shared, "epoch_1904": epoch_1904})
        return out


def _column_index(ref: str | None) -> int | None:
    if not ref:
        return None
    m = _COLUMN.match(ref)
    if not m:
        return None
    n = 0
    for ch in m.group(1):
        n = n * 26 + (ord(ch) - 64)
    return n


def plain_number(text: str) -> str:
    """A number cell in plain digits: ``1.2E3`` is ``1200`` and ``7.0`` is ``7``."""
    from decimal import Decimal

    text = text.strip()
    if text.lstrip("-").isdigit():
        return text
    digits = format(Decimal(repr(float(text))), "f")
    return digits.rstrip("0").rstrip(".") if "." in digits else digits


def sheet_rows(xml: bytes, shared: list[str], plain_numbers: bool = False):
    """(row number, cells) for every row element of a sheet, streamed."""
    import io
    from xml.etree import ElementTree as ET

    row_tag, cell_tag, value_tag, inline_tag = (f"{{{MAIN}}}{t}" for t in ("row", "c", "v", "is"))
    last_row = 0
    for _, element in ET.iterparse(io.BytesIO(xml), events=("end",)):
        if element.tag != row_tag:
            continue
        number = int(element.get("r")) if element.get("r") else last_row + 1
        last_row = number
        cells: list[str | None] = []
        for cell in element.iter(cell_tag):
            position = _column_index(cell.get("r")) or len(cells) + 1
            kind = cell.get("t")
            value = cell.find(value_tag)
            if kind == "inlineStr":
                inline = cell.find(inline_tag)
                text = _text(inline) if inline is not None else None
            elif value is None or value.text is None:
                text = None
            elif kind == "s":
                text = shared[int(value.text)]
            elif kind == "b":
                text = "TRUE" if value.text.strip() in ("1", "true") else "FALSE"
            elif plain_numbers and kind in (None, "n"):
                text = plain_number(value.text)
            else:
                text = value.text
            while len(cells) < position - 1:
                cells.append(None)
            cells.append(text)
        while cells and cells[-1] is None:
            cells.pop()
        element.clear()
        yield number, cells


def read_workbooks(spark: SparkSession, folder: str, name_pattern: str = r"\.xlsx$") -> DataFrame:
    """Decoded cells of every sheet of every workbook under ``folder`` whose base name matches
    ``name_pattern`` (lock files ``~$...`` skipped)."""
    base = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .where(base.rlike(name_pattern) & ~base.startswith("~")).select("path", "content"))
    return workbook_cells(files)


def one_by_one(batches) -> Iterator[dict]:
    """The rows of Arrow batches, of which only one at a time is turned into Python values: a batch may hold hundreds of
    files or sheets, whose texts take many times as much memory as Python strings."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def workbook_cells(files: DataFrame, plain_numbers: bool = False) -> DataFrame:
    """Decoded cells of every sheet of the workbooks in ``files`` (``path``, ``content``); with
    ``plain_numbers`` number cells are rewritten in plain digits."""
    def parts(batches):
        import pyarrow as pa

        schema = pa.schema([("file_name", pa.string()), ("sheet_name", pa.string()), ("sheet_index", pa.int32()),
                            ("xml", pa.binary()), ("shared", pa.list_(pa.string())), ("epoch_1904", pa.bool_())])
        for file in one_by_one(batches):
            for entry in sheet_parts(file["path"].rsplit("/", 1)[-1], file["content"]):
                yield pa.RecordBatch.from_pylist([entry | {"xml": zlib.compress(entry["xml"], 1)}], schema=schema)

    def rows(batches):
        import pyarrow as pa

        schema = pa.schema([("file_name", pa.string()), ("sheet_name", pa.string()), ("sheet_index", pa.int32()), ("row_number", pa.int32()),
                            ("cells", pa.list_(pa.string())), ("epoch_1904", pa.bool_())])
        for entry in one_by_one(batches):
            out = {k: [] for k in schema.names}
            for number, cells in sheet_rows(zlib.decompress(entry["xml"]), entry["shared"] or [], plain_numbers):
                out["file_name"].append(entry["file_name"])
                out["sheet_name"].append(entry["sheet_name"])
                out["sheet_index"].append(entry["sheet_index"])
                out["row_number"].append(number)
                out["cells"].append(cells)
                out["epoch_1904"].append(entry["epoch_1904"])
                if len(out["row_number"]) >= 10_000:
                    yield pa.RecordBatch.from_pydict(out, schema=schema)
                    out = {k: [] for k in schema.names}
            if out["row_number"]:
                yield pa.RecordBatch.from_pydict(out, schema=schema)

    sheets = files.select("path", "content").mapInArrow(parts, SHEET_PARTS)
    return sheets.repartition("file_name", "sheet_name").mapInArrow(rows, SHEET_ROWS)
