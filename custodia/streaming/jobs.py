"""Streaming jobs: arrest episodes and same-day encounter flags kept current as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators.episodes import flag_same_key
from custodia.plans.arrests import PROVENANCE, with_episodes
from custodia.streaming.incremental import BUCKET, person_bucket, run_incremental

# Hash buckets of person keys; each micro-batch recomputes only the buckets it touched.
DEFAULT_BUCKETS = 64


def arrest_episode_stream(spark: SparkSession, source: str, buckets: int = DEFAULT_BUCKETS,
                          store: str | None = None, files_per_batch: int | None = None,
                          name_glob: str | None = None) -> DataFrame:
    """Episodes and duplicate flags of arrest rows streamed from the Parquet files in the
    folder ``source``."""
    def bucket_of(df):
        return person_bucket(F.col("anonymized_identifier"), [F.col(c) for c in PROVENANCE], buckets)

    def transform(df):
        return with_episodes(df).select(
            F.col("anonymized_identifier").alias("unique_identifier"), "duplicate_episode_identifier",
            "duplicate_episode_first", "duplicate_likely", "duplicate_drop_row", *PROVENANCE, BUCKET)

    return run_incremental(spark, source, transform, bucket_of, store, files_per_batch=files_per_batch,
                           name_glob=name_glob)


def same_day_encounter_stream(spark: SparkSession, source: str, buckets: int = DEFAULT_BUCKETS,
                              store: str | None = None, files_per_batch: int | None = None,
                              name_glob: str | None = None) -> DataFrame:
    """Same-day repeat flags of encounter rows streamed from the Parquet files in the folder
    ``source``."""
    def bucket_of(df):
        return person_bucket(F.col("unique_identifier"), [F.col(c) for c in PROVENANCE], buckets)

    def transform(df):
        flagged = flag_same_key(df, "unique_identifier", ["event_date"], out="repeated")
        return flagged.select(*PROVENANCE, "repeated", BUCKET)

    return run_incremental(spark, source, transform, bucket_of, store, files_per_batch=files_per_batch,
                           name_glob=name_glob)


def stored_table(root: str, name: str) -> str:
    """Where the files of a table lie, be it one file or a folder of them: Spark streams a single file only if a pattern finds it."""
    return f"{root.rstrip('/')}/{name}.{{parquet}}"


def streaming_arrest_episodes(spark: SparkSession, root: str) -> DataFrame:
    return arrest_episode_stream(spark, stored_table(root, "arrest_records"))


def streaming_same_day_encounters(spark: SparkSession, root: str) -> DataFrame:
    return same_day_encounter_stream(spark, stored_table(root, "encounter_records"))


# ---------------------------------------------------------------- the same results in SQL (DuckDB)
# After all input has arrived, the streamed results equal the batch results over the table.

def _streaming_sql():
    from custodia.plans.arrests import ARREST_EPISODES_SQL
    from custodia.plans.releases import SAME_DAY_REPEATS_SQL
    episodes = f"""
SELECT unique_identifier, duplicate_episode_identifier, duplicate_episode_first, duplicate_likely,
       duplicate_drop_row, file_original, sheet_original, row_original
FROM ({ARREST_EPISODES_SQL})
"""
    same_day = f"""
SELECT file AS file_original, sheet AS sheet_original, row AS row_original, repeated
FROM ({SAME_DAY_REPEATS_SQL}) WHERE source = 'encounter_records'
"""
    return episodes, same_day


STREAMING_ARREST_EPISODES_SQL, STREAMING_SAME_DAY_ENCOUNTERS_SQL = _streaming_sql()
