"""Arrest release: episodes, imputed state, cleaning and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.keys import fill_key
from custodia.functions.states import impute_state
from custodia.functions.timecalc import month_start
from custodia.operators.episodes import flag_episodes, flag_near_neighbours
from custodia.sources.tables import read_table

PROVENANCE = ["file_original", "sheet_original", "row_original"]
REPROCESSED_METHOD = "ERO Reprocessed Arrest"


def episode_order() -> list:
    """Tie-breakers after the time: re-entered records last, then provenance, nulls last."""
    return [
        (F.col("apprehension_method") == F.lit(REPROCESSED_METHOD)).asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in PROVENANCE],
    ]


def with_episodes(arrests: DataFrame, person: str = "anonymized_identifier",
                  ts: str = "apprehension_date") -> DataFrame:
    """Add episode number and duplicate flags to arrest rows (24-hour gap rule)."""
    return flag_episodes(arrests, person, ts, episode_order(), gap_hours=24.0)


def arrest_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each arrest row with its person's episode number and duplicate flags."""
    a = read_table(spark, root, "arrest_records").select(
        "anonymized_identifier", "apprehension_date", "apprehension_method", *PROVENANCE)
    return with_episodes(a).select(
        F.col("anonymized_identifier").alias("unique_identifier"), "apprehension_date",
        "duplicate_episode_identifier", "duplicate_episode_first", "duplicate_likely",
        "duplicate_drop_row", *PROVENANCE)


def episode_counts_per_person(spark: SparkSession, root: str) -> DataFrame:
    """Per known person: records, distinct episodes and repeats (records = episodes + repeats)."""
    e = arrest_episodes(spark, root).where(F.col("unique_identifier").isNotNull())
    return e.groupBy("unique_identifier").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("duplicate_episode_identifier").alias("n_episodes"),
        F.count_if("duplicate_drop_row").alias("n_repeats"),
    )


def monthly_arrests_by_program(spark: SparkSession, root: str) -> DataFrame:
    """Arrests per month and program after removing likely repeats."""
    a = read_table(spark, root, "arrest_records").select(
        "anonymized_identifier", "apprehension_date", "apprehension_method",
        "apprehension_final_program", *PROVENANCE)
    kept = with_episodes(a).where(~F.col("duplicate_drop_row") & F.col("apprehension_date").isNotNull())
    return kept.groupBy(month_start(F.col("apprehension_date")).alias("month"), "apprehension_final_program").agg(
        F.count(F.lit(1)).alias("n_arrests"),
        F.count_distinct("anonymized_identifier").alias("n_persons"),
    )


def fill_unknown_person_keys(spark: SparkSession, root: str) -> DataFrame:
    """A person key for every row: the identifier, or ``noid_<n>`` unique to the row."""
    a = read_table(spark, root, "arrest_records").select("anonymized_identifier", *PROVENANCE)
    return a.select(
        fill_key(F.col("anonymized_identifier"), F.monotonically_increasing_id()).alias("person_key"),
        *PROVENANCE)


def impute_apprehension_state(spark: SparkSession, root: str) -> DataFrame:
    """The recorded state, or one read from the duty-site text."""
    a = read_table(spark, root, "arrest_records").select("state", "toa_current_duty_site", *PROVENANCE)
    return a.select("state", "toa_current_duty_site",
                    impute_state(F.col("state"), F.col("toa_current_duty_site")).alias("apprehension_state_filled_in"),
                    *PROVENANCE)


def imputation_value_check(spark: SparkSession, root: str) -> DataFrame:
    """One row: how many states were filled, overwritten, and which filled values are new.

    A single aggregate; the value sets hold distinct state names (a small domain) and are
    merged map-side.
    """
    imp = impute_apprehension_state(spark, root)
    state, filled = F.col("state"), F.col("apprehension_state_filled_in")
    agg = imp.agg(
        F.count_if(state.isNull() & filled.isNotNull()).alias("n_filled"),
        F.count_if(state.isNotNull() & ~state.eqNullSafe(filled)).alias("n_overwritten"),
        F.collect_set("state").alias("_orig"),
        F.collect_set("apprehension_state_filled_in").alias("_filled"),
    )
    return agg.select(
        "n_filled", "n_overwritten",
        F.sort_array(F.array_except("_filled", "_orig")).alias("new_values"),
    ).select(
        "n_filled", "n_overwritten", "new_values",
        ((F.col("n_filled") > 0) & (F.col("n_overwritten") == 0) & (F.size("new_values") == 0)).alias("ok"),
    )


def value_set_difference(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null values found in only one of state and the filled state."""
    from custodia.operators.setops import value_set_difference as diff
    imp = impute_apprehension_state(spark, root)
    return diff(imp, "state", "apprehension_state_filled_in")


def build_legacy_arrests(spark: SparkSession, root: str) -> DataFrame:
    """Older rule: a record is a likely duplicate when the same person's previous or next
    record lies within 24 hours."""
    a = read_table(spark, root, "arrest_records").select("anonymized_identifier", "apprehension_date", *PROVENANCE)
    flagged = flag_near_neighbours(a, "anonymized_identifier", "apprehension_date",
                                   [F.col(c).asc_nulls_last() for c in PROVENANCE], hours=24.0)
    return flagged.select(F.col("anonymized_identifier").alias("unique_identifier"), "apprehension_date",
                          "duplicate_likely", *PROVENANCE)


# ---------------------------------------------------------------- the same results in SQL (DuckDB)
# Independent formulations of the queries above over the raw tables, registered as views
# under their table names; the tests compare each query with its SQL.

ARREST_EPISODES_SQL = """
WITH a AS (
  SELECT anonymized_identifier AS uid, apprehension_date AS ts,
         apprehension_method = 'ERO Reprocessed Arrest' AS rep,
         file_original, sheet_original, row_original
  FROM arrest_records
), known AS (
  SELECT *, lag(ts) OVER w AS prev_ts
  FROM a WHERE uid IS NOT NULL
  WINDOW w AS (PARTITION BY uid ORDER BY ts ASC NULLS LAST, rep ASC NULLS LAST, file_original ASC NULLS LAST,
                                         sheet_original ASC NULLS LAST, row_original ASC NULLS LAST)
), opened AS (
  SELECT *, (prev_ts IS NULL OR ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 86400000000) AS opens
  FROM known
), numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (
           PARTITION BY uid ORDER BY ts ASC NULLS LAST, rep ASC NULLS LAST, file_original ASC NULLS LAST,
                                      sheet_original ASC NULLS LAST, row_original ASC NULLS LAST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM opened
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY uid, ep) AS n FROM numbered
)
SELECT uid AS unique_identifier, ts AS apprehension_date, CAST(ep AS INTEGER) AS duplicate_episode_identifier,
       opens AS duplicate_episode_first, n > 1 AS duplicate_likely, n > 1 AND NOT opens AS duplicate_drop_row,
       file_original, sheet_original, row_original
FROM sized
UNION ALL
SELECT NULL, ts, 1, TRUE, CAST(NULL AS BOOLEAN), FALSE, file_original, sheet_original, row_original
FROM a WHERE uid IS NULL
"""

EPISODE_COUNTS_PER_PERSON_SQL = f"""
WITH e AS ({ARREST_EPISODES_SQL})
SELECT unique_identifier, count(*) AS n_records, count(DISTINCT duplicate_episode_identifier) AS n_episodes,
       count(*) FILTER (WHERE duplicate_drop_row) AS n_repeats
FROM e WHERE unique_identifier IS NOT NULL GROUP BY unique_identifier
"""

MONTHLY_ARRESTS_BY_PROGRAM_SQL = f"""
WITH e AS ({ARREST_EPISODES_SQL}),
r AS (SELECT e.*, a.apprehension_final_program FROM e JOIN arrest_records a
      USING (file_original, sheet_original, row_original))
SELECT CAST(date_trunc('month', apprehension_date) AS DATE) AS month, apprehension_final_program,
       count(*) AS n_arrests, count(DISTINCT unique_identifier) AS n_persons
FROM r WHERE NOT duplicate_drop_row AND apprehension_date IS NOT NULL
GROUP BY ALL
"""

BUILD_LEGACY_ARRESTS_SQL = """
WITH o AS (
  SELECT anonymized_identifier AS uid, apprehension_date AS ts, file_original, sheet_original, row_original,
         lag(apprehension_date) OVER w AS prev_ts, lead(apprehension_date) OVER w AS next_ts
  FROM arrest_records
  WINDOW w AS (PARTITION BY anonymized_identifier ORDER BY apprehension_date ASC NULLS LAST,
               file_original, sheet_original, row_original)
)
SELECT uid AS unique_identifier, ts AS apprehension_date,
       CASE WHEN uid IS NULL THEN NULL
            ELSE coalesce(epoch_us(ts) - epoch_us(prev_ts) <= 86400000000, FALSE)
              OR coalesce(epoch_us(next_ts) - epoch_us(ts) <= 86400000000, FALSE) END AS duplicate_likely,
       file_original, sheet_original, row_original
FROM o
"""


def _state_case(expr: str) -> str:
    from custodia.functions.states import STATES
    whens = " ".join(f"WHEN '{a}' THEN '{n.upper()}'" for a, n in STATES)
    return f"CASE {expr} {whens} END"


def _impute_sql() -> str:
    from custodia.functions.states import STATES
    abbreviations = "|".join(a for a, _ in STATES)
    names = "|".join(n.upper() for _, n in STATES)
    site = "upper(toa_current_duty_site)"
    by_abbreviation = _state_case(
        f"nullif(regexp_extract({site}, '(?:^|[^\\pL\\pN])({abbreviations})(?:[^\\pL\\pN]|$)', 1), '')")
    by_name = f"nullif(regexp_extract({site}, '(?:^|[^\\pL\\pN])({names})(?:[^\\pL\\pN]|$)', 1), '')"
    return f"""
SELECT state, toa_current_duty_site, coalesce(state, {by_abbreviation}, {by_name}) AS apprehension_state_filled_in,
       file_original, sheet_original, row_original
FROM arrest_records
"""


IMPUTE_APPREHENSION_STATE_SQL = _impute_sql()

IMPUTATION_VALUE_CHECK_SQL = f"""
WITH i AS ({IMPUTE_APPREHENSION_STATE_SQL}),
c AS (
  SELECT count(*) FILTER (WHERE state IS NULL AND apprehension_state_filled_in IS NOT NULL) AS n_filled,
         count(*) FILTER (WHERE state IS NOT NULL AND state IS DISTINCT FROM apprehension_state_filled_in)
           AS n_overwritten
  FROM i
), n AS (
  SELECT coalesce(list_sort(list(DISTINCT apprehension_state_filled_in)), []) AS new_values
  FROM i WHERE apprehension_state_filled_in IS NOT NULL
    AND apprehension_state_filled_in NOT IN (SELECT state FROM i WHERE state IS NOT NULL)
)
SELECT n_filled, n_overwritten, new_values, n_filled > 0 AND n_overwritten = 0 AND len(new_values) = 0 AS ok
FROM c, n
"""

VALUE_SET_DIFFERENCE_SQL = f"""
WITH i AS ({IMPUTE_APPREHENSION_STATE_SQL}),
a AS (SELECT DISTINCT state AS value FROM i WHERE state IS NOT NULL),
b AS (SELECT DISTINCT apprehension_state_filled_in AS value FROM i WHERE apprehension_state_filled_in IS NOT NULL)
SELECT value, 'only_a' AS side FROM (SELECT value FROM a EXCEPT SELECT value FROM b)
UNION ALL
SELECT value, 'only_b' AS side FROM (SELECT value FROM b EXCEPT SELECT value FROM a)
"""
