"""Release tables stored as one Parquet dataset per table under a root folder."""

from __future__ import annotations

import io
import re
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.sources.paths import open_seekable

#: What a task reads of files that are split here, as much as Spark's own scans give one by default.
TASK_BYTES = 128 << 20
MEMBERS = "bundle string, member string, content binary"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections reach the Parquet scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_table_in_stored_order(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with ``_file`` and ``_row_index`` columns giving each row's stored position,
    so that "first row in the file" is a total order without a single-task sort."""
    return read_table(spark, root, name).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row_index")
    )


def list_release_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Files under ``folder`` whose base name matches ``pattern`` (lock files ``~...`` skipped),
    with ``label`` (base name without extension).  Only file metadata is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select("path", "length", "modificationTime"))
    base = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    return files.where(base.rlike(pattern) & ~base.startswith("~")).select(
        "path", base.alias("file_name"), F.regexp_replace(base, r"\.[^.]*$", "").alias("label"), "length")


def _spread(parts: DataFrame, size: str) -> DataFrame:
    """``parts`` of files dealt out evenly to tasks of about ``TASK_BYTES`` each, at most one task a part."""
    spark = parts.sparkSession
    # A plan that is run for the total and again for the rows reads only the directories of the files twice.
    parts_in_all, total = parts.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    tasks = max(total // TASK_BYTES + 1, spark.sparkContext.defaultParallelism)
    return parts.repartition(max(1, min(parts_in_all, tasks)))


def read_arrow_ipc(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Arrow IPC (Feather v2) files under ``folder``; ``schema`` is the Spark schema of the rows.

    The footer of a file says where its record batches are.  They are shared out over tasks, which each read only
    their own, so a file may be larger than a task's memory.
    """
    def batches_of(files):
        import pyarrow as pa
        import pyarrow.ipc as ipc

        for batch in files:
            for path, length in zip(batch.column("path").to_pylist(), batch.column("length").to_pylist()):
                with open_seekable(path) as source:
                    n = ipc.open_file(source).num_record_batches
                yield pa.RecordBatch.from_arrays([pa.array([path] * n, pa.string()), pa.array(range(n), pa.int32()),
                                                  pa.array([length // max(n, 1)] * n, pa.int64())], ["path", "number", "bytes"])

    def decode(parts):
        import pyarrow.ipc as ipc

        for part in parts:
            for path, number in zip(part.column("path").to_pylist(), part.column("number").to_pylist()):
                with open_seekable(path) as source:
                    yield ipc.open_file(source).get_batch(number)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.arrow").load(folder).select("path", "length")
    parts = files.mapInArrow(batches_of, "path string, number int, bytes long")
    return _spread(parts, "bytes").mapInArrow(decode, schema)


def _wanted(info, pattern: str) -> bool:
    """Whether a member of a bundle is a file whose base name matches ``pattern`` and no lock file."""
    name = info.filename.rsplit("/", 1)[-1]
    return not info.is_dir() and not name.startswith("~") and re.search(pattern, name) is not None


def scan_zip_members(spark: SparkSession, folder: str, member_pattern: str = r"\.xlsx$",
                     bundle_glob: str = "*.zip") -> DataFrame:
    """Members of the zip bundles under ``folder`` whose name matches ``member_pattern``:
    ``(bundle, member, content)``.

    The members that a bundle's directory lists are shared out over tasks, which each read only their own.
    """
    def members_of(files):
        import pyarrow as pa

        for batch in files:
            for path in batch.column("path").to_pylist():
                with open_seekable(path) as source, zipfile.ZipFile(source) as bundle:
                    found = [(i, info.file_size) for i, info in enumerate(bundle.infolist()) if _wanted(info, member_pattern)]
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(found), pa.string()), pa.array([i for i, _ in found], pa.int32()),
                                                  pa.array([size for _, size in found], pa.int64())], ["path", "number", "bytes"])

    def unpack(parts):
        for part in parts:
            for path, number in zip(part.column("path").to_pylist(), part.column("number").to_pylist()):
                with open_seekable(path) as source, zipfile.ZipFile(source) as bundle:
                    info = bundle.infolist()[number]
                    yield _member(path, info.filename, bundle.read(info))

    files = (spark.read.format("binaryFile").option("pathGlobFilter", bundle_glob)
             .option("recursiveFileLookup", "true").load(folder)).select("path")
    parts = files.mapInArrow(members_of, "path string, number int, bytes long")
    return _spread(parts, "bytes").mapInArrow(unpack, MEMBERS)


def _member(bundle: str, name: str, content: bytes):
    import pyarrow as pa

    return pa.RecordBatch.from_arrays([pa.array([bundle]), pa.array([name]), pa.array([content], pa.binary())], ["bundle", "member", "content"])


def zip_members(files: DataFrame, member_pattern: str = r"\.xlsx$") -> DataFrame:
    """The same members of bundles that are stored in a table, as rows of ``files`` (``path``, ``content``)."""
    def expand(batches):
        for batch in batches:
            # Only one bundle at a time is copied out of the batch, which may hold hundreds.
            for path, content in zip(batch.column("path"), batch.column("content")):
                with zipfile.ZipFile(io.BytesIO(content.as_py())) as bundle:
                    for info in bundle.infolist():
                        if _wanted(info, member_pattern):
                            yield _member(path.as_py(), info.filename, bundle.read(info))

    return files.select("path", "content").mapInArrow(expand, MEMBERS)
