"""Ordered per-person operators: neighbour times, 24-hour episodes, same-key flags.

Episodes are numbered from one short row per person and time bucket.  The previous and next record of a person
are found without a window over the whole person as well: rows are cut into (person, time bucket) groups, the window runs inside each bucket, and the
first and last row of a bucket look up the neighbouring non-empty bucket's extreme times in
a small per-bucket table.  A heavy person is therefore spread over many tasks, and the
result is exact whatever the bucket width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia.functions.timecalc import MICROS_PER_HOUR, micros_between, micros_since_epoch
from custodia.operators.dedupe import spread_key


# Bucket of rows without a time: after every timed bucket, so "nulls last" holds and joins on
# the bucket stay plain equi-joins (a null-safe key would force the rows to be shuffled again).
NO_TIME_BUCKET = 2**62


def _bucket(ts: Column, bucket_micros: int) -> Column:
    return F.coalesce(F.floor(micros_since_epoch(ts) / F.lit(bucket_micros)), F.lit(NO_TIME_BUCKET))


def neighbour_times(df: DataFrame, key: str, ts: str, order: list[Column],
                    bucket_hours: float = 24.0) -> DataFrame:
    """Add ``_prev_ts`` and ``_next_ts``: the times of the previous and next row of the same
    ``key`` in the order (``ts`` ascending nulls last, then ``order``), plus ``_bucket``
    and ``_pos`` (position inside the bucket).  Rows with a null time get null neighbours;
    rows with a null key are not expected here."""
    bucket_micros = int(bucket_hours * MICROS_PER_HOUR)
    rows = df.withColumn("_bucket", _bucket(F.col(ts), bucket_micros))
    per_bucket = (
        rows.where(F.col(ts).isNotNull())
        .groupBy(key, "_bucket")
        .agg(F.min(ts).alias("_bmin"), F.max(ts).alias("_bmax"))
    )
    across = Window.partitionBy(key).orderBy("_bucket")
    per_bucket = per_bucket.select(
        key, "_bucket",
        F.lag("_bmax").over(across).alias("_prev_max"),
        F.lead("_bmin").over(across).alias("_next_min"),
    )
    rows = rows.join(per_bucket, [key, "_bucket"], "left")
    inside = Window.partitionBy(key, "_bucket").orderBy(F.col(ts).asc_nulls_last(), *order)
    return (
        rows.withColumn("_pos", F.row_number().over(inside))
        .withColumn("_prev_ts", F.when(F.col(ts).isNotNull(),
                                       F.coalesce(F.lag(ts).over(inside), F.col("_prev_max"))))
        .withColumn("_next_ts", F.when(F.col(ts).isNotNull(),
                                       F.coalesce(F.lead(ts).over(inside), F.col("_next_min"))))
        .drop("_prev_max", "_next_min")
    )


def sessionize(df: DataFrame, key: str, ts: str, order: list[Column], gap_hours: float = 24.0) -> DataFrame:
    """Number each key's episodes in order; a row opens an episode when its time or the
    previous row's is null or the gap exceeds ``gap_hours`` strictly (to the microsecond).

    Adds ``_episode`` (from 1 per key), ``_first`` (opens its episode) and ``_multi``
    (its episode has more than one row); they have no meaning for a null key.

    Rows of one key within ``gap_hours`` are a bucket.  Only a bucket's first row can open an episode, so a
    scan over one short row per key and bucket numbers them all, and no window holds a whole key.
    """
    gap = int(gap_hours * MICROS_PER_HOUR)
    rows = df.withColumn("_bucket", _bucket(F.col(ts), gap))
    buckets = rows.where(F.col(key).isNotNull()).groupBy(key, "_bucket").agg(
        F.min(ts).alias("_from"), F.max(ts).alias("_to"), F.count(F.lit(1)).alias("_n"))
    along = Window.partitionBy(key).orderBy("_bucket")
    apart = micros_between(F.lag("_to").over(along), F.col("_from")) > gap
    # Rows without a time are the last bucket, which opens nothing.
    buckets = buckets.withColumn("_opens", F.when(F.col("_from").isNotNull(), F.coalesce(apart, F.lit(True))))
    buckets = buckets.select(key, "_bucket", "_opens", F.coalesce(F.sum(F.col("_opens").cast("int")).over(along), F.lit(0)).alias("_number"),
                             ((F.col("_n") > 1) | ~F.col("_opens") | ~F.coalesce(F.lead("_opens").over(along), F.lit(True))).alias("_more"))
    inside = Window.partitionBy(key, "_bucket").orderBy(F.col(ts).asc_nulls_last(), *order)
    timed = F.col(ts).isNotNull()
    return rows.join(buckets, [key, "_bucket"], "left").withColumn("_pos", F.row_number().over(inside)).select(
        *df.columns,
        F.when(timed, F.col("_number")).otherwise(F.col("_number") + F.col("_pos")).cast("int").alias("_episode"),
        F.when(timed, F.col("_opens") & (F.col("_pos") == 1)).otherwise(F.lit(True)).alias("_first"),
        F.when(timed, F.col("_more")).otherwise(F.lit(False)).alias("_multi"))


def flag_episodes(df: DataFrame, person: str, ts: str, order: list[Column], gap_hours: float = 24.0,
                  prefix: str = "duplicate_") -> DataFrame:
    """Episode numbers and duplicate flags per person.

    ``<prefix>episode_identifier`` numbers episodes from 1; ``<prefix>episode_first`` marks
    the first row of each; ``<prefix>likely`` is true for every row of a multi-row episode
    and null for an unknown person, each of whose rows is its own episode;
    ``<prefix>drop_row`` is likely and not first (false for unknown persons).
    """
    known = F.col(person).isNotNull()
    return sessionize(df, person, ts, order, gap_hours).select(
        *df.columns,
        F.when(known, F.col("_episode")).otherwise(F.lit(1)).alias(f"{prefix}episode_identifier"),
        (~known | F.col("_first")).alias(f"{prefix}episode_first"),
        F.when(known, F.col("_multi")).alias(f"{prefix}likely"),
        (known & F.col("_multi") & ~F.col("_first")).alias(f"{prefix}drop_row"),
    )


def flag_near_neighbours(df: DataFrame, person: str, ts: str, order: list[Column], hours: float = 24.0,
                         out: str = "duplicate_likely") -> DataFrame:
    """True when the same person's previous or next row is at most ``hours`` away (inclusive);
    false when the row's or the neighbour's time is null; null for an unknown person."""
    limit = int(hours * MICROS_PER_HOUR)
    known = neighbour_times(df.where(F.col(person).isNotNull()), person, ts, order, hours)
    t = F.col(ts)
    near_prev = F.coalesce(micros_between(F.col("_prev_ts"), t) <= limit, F.lit(False))
    near_next = F.coalesce(micros_between(t, F.col("_next_ts")) <= limit, F.lit(False))
    known = known.select(*df.columns, (near_prev | near_next).alias(out))
    unknown = df.where(F.col(person).isNull()).withColumn(out, F.lit(None).cast("boolean"))
    return known.unionByName(unknown)


def flag_same_key(df: DataFrame, person: str, keys, out: str = "duplicate_likely") -> DataFrame:
    """True for every row whose (keys, person) occurs more than once, the first included;
    null for an unknown person.  Null values in ``keys`` group together.

    One count window over (keys, person): a person's day, never a whole person; rows of
    unknown persons are scattered by a hash of their content instead of forming one group."""
    known = F.col(person).isNotNull()
    spread = spread_key(known, [F.col(c) for c in df.columns])
    w = Window.partitionBy(*[F.col(k) if isinstance(k, str) else k for k in keys], F.col(person), spread)
    return df.withColumn(out, F.when(known, F.count(F.lit(1)).over(w) > 1))
