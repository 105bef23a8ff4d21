"""Large files are read in parts, by several tasks."""

from __future__ import annotations

import os
import tempfile
import tracemalloc
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from custodia.sources.tables import read_arrow_ipc, scan_zip_members
from custodia.sources.xlsx import one_by_one


def _arrow_file(folder, name, batches):
    schema = pa.schema([("n", pa.int64()), ("word", pa.string())])
    with pa.ipc.new_file(os.path.join(folder, name), schema) as out:
        for start, size in batches:
            out.write_batch(pa.record_batch([pa.array(range(start, start + size)), pa.array(["é" * (i % 3) or None for i in range(size)])], schema=schema))


def test_record_batches_of_one_file_go_to_several_tasks(spark):
    folder = tempfile.mkdtemp(prefix="custodia-arrow-")
    _arrow_file(folder, "one file.arrow", [(0, 10), (10, 1), (11, 500), (511, 0), (511, 9)])
    _arrow_file(folder, "empty.arrow", [])
    rows = read_arrow_ipc(spark, folder, "n long, word string")
    assert sorted(row.n for row in rows.collect()) == list(range(520))
    assert rows.where("n < 10").select("word").distinct().count() == 3
    assert rows.groupBy(F.spark_partition_id()).count().count() > 1


def test_a_folder_of_empty_arrow_files_has_no_rows(spark):
    folder = tempfile.mkdtemp(prefix="custodia-arrow-")
    _arrow_file(folder, "empty.arrow", [])
    assert read_arrow_ipc(spark, folder, "n long, word string").count() == 0


def test_members_of_one_bundle_go_to_several_tasks(spark):
    folder = tempfile.mkdtemp(prefix="custodia-zip-")
    # Made-up members; two have the same name, as bundles may hold.
    members = [("a/x.xlsx", b"first"), ("b/x.xlsx", b""), ("c.xlsx", b"third" * 1000), ("notes.txt", b"text")]
    with zipfile.ZipFile(os.path.join(folder, "bundle.zip"), "w", zipfile.ZIP_DEFLATED) as bundle:
        for name, content in members:
            bundle.writestr(name, content)
    rows = scan_zip_members(spark, folder)
    assert sorted((row.member, bytes(row.content)) for row in rows.collect()) == members[:3]
    assert rows.groupBy(F.spark_partition_id()).count().count() == 3


def test_only_one_sheet_of_a_batch_is_held_as_python_values():
    # Sheets made up for this test: 200 of them with 2,000 shared strings each.
    shared = pa.array([[f"text {i} of sheet {n}" for i in range(2_000)] for n in range(200)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(200)), shared], ["sheet", "shared"])
    tracemalloc.start()
    try:
        found = sum(len(sheet["shared"]) for sheet in one_by_one([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 400_000
    assert peak < 5_000_000  # all of them take about 30 MB
