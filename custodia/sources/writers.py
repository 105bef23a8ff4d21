"""Writers of published tables: Zstandard Parquet, Arrow IPC files and numbered workbooks.

All encoding runs on executors.  Arrow IPC is written one file per partition by
``mapInArrow``; workbooks are written one per chunk of at most ``rows`` rows, which are read in order from
sorted files and streamed into the workbook.  Both return a manifest of the files written, so the only
thing the driver receives is one small row per file.  File names depend only on the partition
or chunk number and a token of the run, so a retried task rewrites its own file.
"""

from __future__ import annotations

import re
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.operators.numbering import stage_in_order
from custodia.sources.paths import file_system, open_seekable, qualified

MANIFEST = T.StructType([T.StructField("path", T.StringType()), T.StructField("rows", T.LongType())])


def _join(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name


def write_parquet(df: DataFrame, path: str, level: int | None = None) -> None:
    """Zstandard Parquet at ``path``, which must not exist yet (nothing is ever deleted);
    ``level`` sets the Zstandard level."""
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if level is not None:
        writer = writer.option("parquet.compression.codec.zstd.level", str(level))
    writer.parquet(path)


def write_arrow_ipc(df: DataFrame, folder: str) -> DataFrame:
    """Arrow IPC (Feather v2) files, one per partition, under ``folder``; lazily returns the
    manifest ``(path, rows)`` (run an action on it to write)."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(df.schema)
    token = uuid.uuid4().hex[:12]
    target = qualified(df.sparkSession, folder)

    def write(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{token}.arrow"
        fs, inner = file_system(_join(target, name))
        fs.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        rows = 0
        with fs.open_output_stream(inner) as sink, pa.ipc.new_file(sink, schema) as out:
            for batch in batches:
                out.write_batch(batch.cast(schema) if batch.schema != schema else batch)
                rows += batch.num_rows
        yield pa.RecordBatch.from_pydict({"path": [_join(folder, name)], "rows": [rows]},
                                         schema=pa.schema([("path", pa.string()), ("rows", pa.int64())]))

    return df.mapInArrow(write, MANIFEST)


# ---------------------------------------------------------------- workbooks

#: Rows put into their sheet form together, which is many times as long as the rows.
ROWS_AT_ONCE = 2_000

_ILLEGAL_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f]")

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '</Types>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>')
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>')


def _workbook_xml(sheet: str) -> str:
    return ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f'<sheets><sheet name="{escape(sheet[:31])}" sheetId="1" r:id="rId1"/></sheets></workbook>')


def _cell(value) -> str:
    if value is None or (isinstance(value, float) and value != value) or value is pd.NaT:
        return "<c/>"
    if isinstance(value, bool):
        return f'<c t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f"<c><v>{value!r}</v></c>"
    text = _ILLEGAL_XML.sub("", str(value))
    return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


def _row(values: Sequence) -> bytes:
    return ("<row>" + "".join(map(_cell, values)) + "</row>").encode()


def _text(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())


def _text_cells(values: pa.Array) -> pa.Array:
    """What :func:`_cell` makes of each of the texts."""
    found = pc.replace_substring_regex(values.cast(pa.large_string()), _ILLEGAL_XML.pattern, "")
    for sign, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        found = pc.replace_substring(found, sign, name)
    return pc.fill_null(pc.binary_join_element_wise(_text('<c t="inlineStr"><is><t xml:space="preserve">'), found, _text("</t></is></c>"), _text("")), _text("<c/>"))


def _rows(batch: pa.RecordBatch) -> pa.Buffer:
    """The rows of ``batch``: each distinct value of a column is put into its cell form once."""
    cells = []
    for column in batch.columns:
        if pa.types.is_nested(column.type):
            cells.append(pa.array(map(_cell, column.to_pylist()), pa.large_string()))
            continue
        coded = column.dictionary_encode(null_encoding="encode")
        values = coded.dictionary
        found = _text_cells(values) if pa.types.is_string(values.type) else pa.array(map(_cell, values.to_pylist()), pa.large_string())
        cells.append(found.take(coded.indices))
    rows = pc.binary_join_element_wise(_text("<row>"), *cells, _text("</row>"), _text(""))
    return pc.binary_join(pa.ListArray.from_arrays([0, len(rows)], rows), _text(""))[0].as_buffer()


@contextmanager
def open_workbook(path: str, sheet: str, header: Sequence[str]) -> Iterator[Callable[[bytes | pa.Buffer], int]]:
    """A new workbook with one sheet; gives a function that appends rows in their sheet form.

    Text is inline, numbers and booleans typed, dates and times written as ISO text.  Rows go straight into the
    archive, through the file system of ``path`` (a local path or a URI), so none is held."""
    fs, inner = file_system(path)
    fs.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    # Sheets repeat so much text that the fastest level packs them well.
    with fs.open_output_stream(inner) as sink, zipfile.ZipFile(sink, "w", compression=zipfile.ZIP_DEFLATED, compresslevel=1) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", _workbook_xml(sheet))
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        with z.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as out:
            out.write(b'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                      b'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
            out.write(_row(header))
            yield out.write
            out.write(b"</sheetData></worksheet>")


def write_workbook(frame: pd.DataFrame, path: str, sheet: str) -> None:
    """The rows of ``frame`` as a workbook of one sheet."""
    with open_workbook(path, sheet, list(frame.columns)) as add:
        for row in frame.itertuples(index=False, name=None):
            add(_row(row))


def _stored_rows(path: str, skip: int, take: int) -> Iterator[pa.RecordBatch]:
    """``take`` rows of a Parquet file from row ``skip`` on, a few at a time."""
    with open_seekable(path) as source:
        file = pq.ParquetFile(source)
        for group in range(file.num_row_groups):
            size = file.metadata.row_group(group).num_rows
            if skip >= size:
                skip -= size
                continue
            for batch in file.iter_batches(ROWS_AT_ONCE, row_groups=[group]):
                part = batch.slice(min(skip, batch.num_rows), take)
                skip, take = max(0, skip - batch.num_rows), take - part.num_rows
                if part.num_rows:
                    yield part
                if not take:
                    return


def cut_files(files: Sequence[tuple[str, int]], rows: int) -> dict[int, list[tuple[str, int, int]]]:
    """For each chunk of ``rows`` rows, counted from 1 over ``files`` (name and rows), its parts: file, first row and number of rows."""
    parts: dict[int, list[tuple[str, int, int]]] = {}
    position = 0
    for name, count in files:
        first = 0
        while first < count:
            chunk, used = divmod(position, rows)
            size = min(rows - used, count - first)
            parts.setdefault(chunk + 1, []).append((name, first, size))
            first, position = first + size, position + size
    return parts


def write_sheets(df: DataFrame, folder: str, order: list[Column], rows: int = 1_000_000,
                 label_prefix: str = "Sheet ") -> DataFrame:
    """Numbered workbooks of at most ``rows`` rows each, in ``order``; lazily returns the
    manifest ``(path, rows)``.

    The rows are sorted once into files.  One task for each chunk then streams its parts of these files into the workbook, so
    rows are shuffled once and a task's memory doesn't depend on ``rows``."""
    cols, spark = df.columns, df.sparkSession
    texts = [F.col(c).cast("string").alias(c) if isinstance(df.schema[c].dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))
             else F.col(c) for c in cols]
    staged = stage_in_order(df, order, texts)
    # One row for each file, of which there are as many as partitions.
    files = spark.read.parquet(staged).groupBy(F.col("_metadata.file_name").alias("name")).agg(
        F.count("*").alias("rows"), F.min("_mid").alias("first")).orderBy("first").collect()
    chunks = cut_files([(r["name"], r["rows"]) for r in files], rows)
    token = uuid.uuid4().hex[:12]
    source, target = qualified(spark, staged), qualified(spark, folder)

    def write(batches):
        for batch in batches:
            for chunk in batch.column(0).to_pylist():
                name = f"chunk-{chunk:05d}-{token}.xlsx"
                with open_workbook(_join(target, name), f"{label_prefix}{chunk}", cols) as add:
                    for file, first, size in chunks[chunk]:
                        for part in _stored_rows(_join(source, file), first, size):
                            add(_rows(part.select(range(len(cols)))))
                yield pa.RecordBatch.from_pydict({"path": [_join(folder, name)], "rows": [sum(size for _, _, size in chunks[chunk])]},
                                                 schema=pa.schema([("path", pa.string()), ("rows", pa.int64())]))

    return spark.range(1, len(chunks) + 1, numPartitions=max(1, len(chunks))).mapInArrow(write, MANIFEST)
