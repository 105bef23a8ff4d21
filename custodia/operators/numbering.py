"""Dense table-wide numbering and fixed-size chunks without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia.session import scratch_dir


def stage_in_order(df: DataFrame, order: list[Column], columns: list[Column] | None = None, partitions: int | None = None) -> str:
    """The folder where the rows lie as Parquet, sorted by ``order`` over all files and within each, with ``columns`` (all by default).

    Rows are range-partitioned and sorted inside each partition, and written once under the checkpoint folder, because range
    bounds come from sampling and must not change between the job that counts rows and the job that uses their places.
    ``_part`` is the partition of a row and ``_mid`` rises over all rows, by one inside a partition.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "numbered")
    (df.repartitionByRange(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
     .sortWithinPartitions(*order)
     .select(*(columns or ["*"]), F.monotonically_increasing_id().alias("_mid"), F.spark_partition_id().alias("_part"))
     .write.parquet(path))
    return path


def global_row_id(df: DataFrame, order: list[Column], out: str = "row_id", partitions: int | None = None) -> DataFrame:
    """Number rows 1..N in ``order`` (which must be total) with no gaps.

    Partition sizes of the staged rows (one row per partition, a table bounded by the partition
    count) give each partition's offset, which is broadcast back.
    """
    staged = df.sparkSession.read.parquet(stage_in_order(df, order, partitions=partitions))
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_base", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    numbered = staged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, (F.col("_offset") + F.col("_mid") - F.col("_base") + 1).cast("long")).drop(
        "_mid", "_part", "_base", "_offset")


def assign_chunks(df: DataFrame, order: list[Column], rows: int = 1_000_000, label_prefix: str = "Sheet ") -> DataFrame:
    """Cut ordered rows into numbered chunks of at most ``rows`` rows with a label."""
    numbered = global_row_id(df, order, "_pos")
    chunk = F.ceil(F.col("_pos") / F.lit(rows)).cast("int")
    return numbered.withColumn("chunk", chunk).withColumn(
        "sheet_label", F.concat(F.lit(label_prefix), F.col("chunk").cast("string"))).drop("_pos")


def number_source_rows(df: DataFrame, order: list[Column], by=("file_original", "sheet_original"),
                       offset: int = 7, out: str = "row_original") -> DataFrame:
    """Spreadsheet row number of each row: its position within (file, sheet) in ``order`` plus
    the preamble and header rows.  One sheet holds at most about a million rows, which bounds
    each window partition."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(out, (F.row_number().over(w) + F.lit(offset)).cast("int"))
