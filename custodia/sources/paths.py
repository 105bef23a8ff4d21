"""Files as Spark names them, opened by tasks where Spark finds them."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def file_system(path: str):
    """The Arrow file system and inner path for a local path or a URI (``file:``, ``hdfs://``,
    ``s3://`` and the other schemes Arrow knows), so tasks read and write where Spark does."""
    import pyarrow.fs as pafs

    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return pafs.LocalFileSystem(), os.path.abspath(path)


def open_seekable(path: str):
    """``path`` open for reading at any place, so that a task loads only its part of a file."""
    fs, inner = file_system(path)
    return fs.open_input_file(inner)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme: without one it is in Spark's default file system, for tasks as well."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(found).toString()
