"""Per-person results kept current while records arrive as a stream.

Episode numbers and same-day flags of a person depend on all of that person's records, and a
late record can change flags already published.  The stream therefore keeps two append-only
tables and never deletes anything:

* ``raw``: every arrived row, written by ``foreachBatch`` to
  ``raw/batch_id=<n>/attempt=<id>/<bucket>``.  Rows carry a bucket number (a hash of the
  person key, or of the row's provenance for an unknown person).  If a batch is replayed after
  a restart, its second attempt lands in a new folder and readers keep only the first attempt
  that committed (the one with a ``_SUCCESS`` marker), so no row is lost or counted twice.
* ``result``: each micro-batch recomputes only the buckets it touched, reading them from
  ``raw`` with partition pruning, and appends the batch operator's output for those buckets as
  ``result/version=<n>/attempt=<id>/<bucket>``.  The current result of a bucket is its newest
  version.

The result after any sequence of batches equals the batch operator over all rows seen, in any
arrival order and batch split.  The work of a batch is bounded by the buckets it touches, and
the bucket count is a parameter sized to the data.  Folder listings (one entry per batch and
bucket) are the only thing the driver reads.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.session import scratch_dir

BUCKET = "_key_bucket"
BATCH = "batch_id"
VERSION = "version"
ATTEMPT = "attempt"


def person_bucket(person: Column, fallback: list[Column], buckets: int) -> Column:
    """Bucket of a row: by person, or by the row's own identity when the person is unknown."""
    return F.when(person.isNotNull(), F.pmod(F.xxhash64(person), F.lit(buckets))).otherwise(
        F.pmod(F.xxhash64(*fallback), F.lit(buckets))).cast("int")


class _Folders:
    """Small listings of the store through the Hadoop file system of the session."""

    def __init__(self, spark: SparkSession, root: str):
        self.jvm = spark.sparkContext._jvm
        path = self.jvm.org.apache.hadoop.fs.Path(root)
        self.fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def children(self, folder: str, prefix: str) -> list[str]:
        path = self._path(folder)
        if not self.fs.exists(path):
            return []
        return sorted(str(st.getPath().getName()) for st in self.fs.listStatus(path)
                      if st.isDirectory() and str(st.getPath().getName()).startswith(prefix))

    def committed_attempt(self, folder: str) -> str | None:
        """The first attempt under ``folder`` (by name) whose write committed."""
        for name in self.children(folder, f"{ATTEMPT}="):
            if self.fs.exists(self._path(os.path.join(folder, name, "_SUCCESS"))):
                return os.path.join(folder, name)
        return None


def _number(name: str) -> int:
    return int(name.split("=", 1)[1])


class BucketedRecompute:
    """``foreachBatch`` handler that keeps the current result equal to
    ``transform(all raw rows)``.

    ``transform`` must be local to a person: its output rows for a person depend only on that
    person's input rows (true for episodes and same-key flags), and it must keep the bucket
    column.
    """

    def __init__(self, store: str, transform: Callable[[DataFrame], DataFrame], bucket_of: Callable[[DataFrame], Column]):
        self.raw = os.path.join(store, "raw")
        self.result = os.path.join(store, "result")
        self.transform = transform
        self.bucket_of = bucket_of

    def raw_paths(self, spark: SparkSession) -> list[str]:
        """One committed attempt folder per batch."""
        folders = _Folders(spark, self.raw)
        paths = [folders.committed_attempt(os.path.join(self.raw, b)) for b in folders.children(self.raw, f"{BATCH}=")]
        return [p for p in paths if p]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn(BUCKET, self.bucket_of(batch))
        attempt = f"{ATTEMPT}={uuid.uuid4().hex}"
        rows.write.mode("errorifexists").partitionBy(BUCKET).parquet(
            os.path.join(self.raw, f"{BATCH}={batch_id}", attempt))
        touched = [r[BUCKET] for r in rows.select(BUCKET).distinct().collect()]
        if not touched:
            return
        seen = (spark.read.option("basePath", self.raw).parquet(*self.raw_paths(spark))
                .where(F.col(BUCKET).isin(touched)).drop(BATCH, ATTEMPT))
        out = self.transform(seen)
        out.write.mode("errorifexists").partitionBy(BUCKET).parquet(
            os.path.join(self.result, f"{VERSION}={batch_id}", attempt))

    def current(self, spark: SparkSession) -> DataFrame | None:
        """The newest committed version of every bucket."""
        folders = _Folders(spark, self.result)
        newest: dict[str, str] = {}
        for version in sorted(folders.children(self.result, f"{VERSION}="), key=_number):
            chosen = folders.committed_attempt(os.path.join(self.result, version))
            if chosen:
                for bucket in folders.children(chosen, f"{BUCKET}="):
                    newest[bucket] = os.path.join(chosen, bucket)
        if not newest:
            return None
        return spark.read.option("basePath", self.result).parquet(*newest.values()).drop(VERSION, ATTEMPT, BUCKET)


def run_incremental(spark: SparkSession, source: str, transform: Callable[[DataFrame], DataFrame],
                    bucket_of: Callable[[DataFrame], Column], store: str | None = None,
                    checkpoint: str | None = None, files_per_batch: int | None = None,
                    name_glob: str | None = None) -> DataFrame:
    """Stream the Parquet files in the folder ``source`` (only those whose name matches
    ``name_glob``, when given) through :class:`BucketedRecompute` until no input is left
    (``availableNow``), then return the current result.

    ``store`` and ``checkpoint`` default to fresh folders under the session's checkpoint
    folder; passing the same ones again resumes where the last run stopped.
    """
    store = store or scratch_dir(spark, "stream-store")
    checkpoint = checkpoint or os.path.join(store, "_checkpoint")
    batch_reader = spark.read if name_glob is None else spark.read.option("pathGlobFilter", name_glob)
    schema = batch_reader.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if name_glob is not None:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    handler = BucketedRecompute(store, transform, bucket_of)
    query = (reader.parquet(source).writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    current = handler.current(spark)
    if current is None:
        raise ValueError(f"no rows arrived from {source}")
    return current
