"""Published release tables: arrests, detainers, encounters, removals, historical arrests,
risk assessments, and the older (legacy) rules for arrests and detainers.

Every builder is a function of input DataFrames, so the same code serves a table read from
Parquet, a decoded workbook, or rows made by a test.  Cleaning is one profiling job (which
columns carry information, which timestamps are all midnight) followed by one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.states import impute_state
from custodia.operators.clean import clean_release, relocate, rename_columns, truncate_to_int
from custodia.operators.episodes import flag_episodes, flag_same_key
from custodia.operators.setops import union_labelled
from custodia.plans.arrests import PROVENANCE, episode_order
from custodia.plans.outputs import published
from custodia.plans.rules import KNOWN_FAILURES, arrest_rules, detainer_rules
from custodia.sources.tables import read_table
from custodia.sources.workbooks import decode_sheet_rows, resolve_layout

HISTORY_PROVENANCE = ["file", "sheet", "row"]

# Arrest columns renamed to the names of the earlier published release.
ARREST_RENAMES = {
    "state": "apprehension_state_original",
    "toa_current_duty_aor": "apprehension_aor",
    "apprehension_final_program": "final_program",
    "anonymized_identifier": "unique_identifier",
}

# Older detainer release: three columns carried earlier names.
LEGACY_DETAINER_RENAMES = {
    "detainer_criminality": "detainer_prepared_criminality",
    "detainer_threat_level": "detainer_prep_threat_level",
    "detainer_facility": "detention_facility",
}


def provenance_last(df: DataFrame, provenance=PROVENANCE) -> DataFrame:
    return relocate(df, provenance, to_end=True)


# ---------------------------------------------------------------- arrests

def build_arrests_frame(raw: DataFrame) -> DataFrame:
    """Clean arrests, impute the state, number 24-hour episodes and flag likely duplicates.

    ``apprehension_date_time`` keeps the raw time and ``apprehension_date`` becomes its date;
    the columns the later steps read are protected from the blank-column drop.
    """
    needed = [*PROVENANCE, "anonymized_identifier", "apprehension_date", "apprehension_method",
              "state", "toa_current_duty_site", "birth_year"]
    raw = raw.withColumn("apprehension_date_time", F.col("apprehension_date"))
    cleaned = clean_release(raw, protect=[*needed, "apprehension_date_time"], never_narrow=["apprehension_date_time"])
    cleaned = truncate_to_int(cleaned, ["birth_year"])
    cleaned = cleaned.withColumns({
        "apprehension_date": F.to_date("apprehension_date_time"),
        "apprehension_state_filled_in": impute_state(F.col("state"), F.col("toa_current_duty_site")),
    })
    flagged = flag_episodes(cleaned, "anonymized_identifier", "apprehension_date_time",
                            episode_order(), gap_hours=24.0)
    out = rename_columns(flagged, ARREST_RENAMES)
    out = relocate(out, ["apprehension_state_filled_in"], before="apprehension_state_original")
    return provenance_last(out)


def build_arrests(spark: SparkSession, root: str) -> DataFrame:
    """The published arrest table; a rule that stops ends the job."""
    return published(build_arrests_frame(read_table(spark, root, "arrest_records")), "arrests", rules=arrest_rules(), accepted=KNOWN_FAILURES)


# ---------------------------------------------------------------- same-day releases

def build_detainers_frame(raw: DataFrame) -> DataFrame:
    """Clean detainers (markers nulled) and flag repeated (prepare date, person) requests."""
    needed = [*PROVENANCE, "anonymized_identifier", "detainer_prepare_date", "birth_year"]
    cleaned = truncate_to_int(clean_release(raw, protect=needed), ["birth_year"])
    flagged = flag_same_key(cleaned, "anonymized_identifier", ["detainer_prepare_date"])
    out = rename_columns(flagged, {"anonymized_identifier": "unique_identifier"})
    return provenance_last(out)


def build_detainers(spark: SparkSession, root: str) -> DataFrame:
    """The published detainer table; a rule that stops ends the job."""
    return published(build_detainers_frame(read_table(spark, root, "detainer_records")), "detainers", rules=detainer_rules(), accepted=KNOWN_FAILURES)


# Shares of failing rows accepted in workbooks as they were typed: dates that can't be read, missing codes, other words for gender.
TYPED_FAILURES = KNOWN_FAILURES | {
    "prepare date read": 0.25, "detainer_prepare_date not null": 0.25, "detainer_facility_code not null": 0.12, "gender in domain": 1.0}


def build_detainers_from_cells(rows: DataFrame) -> DataFrame:
    """The published detainer table from decoded workbook cells.  Every sheet needs the width of a known layout, or the job
    fails; a column that the older layout lacks is null in its rows."""
    layouts = resolve_layout(rows).select(F.col("file_name"), F.col("sheet_name"))
    typed = decode_sheet_rows(rows.join(F.broadcast(layouts), ["file_name", "sheet_name"], "left_semi"))
    named = typed.withColumnRenamed("unique_identifier", "anonymized_identifier")
    return published(build_detainers_frame(named), "detainers", rules=detainer_rules(), accepted=TYPED_FAILURES)


def build_detainers_from_sheets(spark: SparkSession, root: str) -> DataFrame:
    """The published detainer table from the cells of workbooks in both layouts."""
    return build_detainers_from_cells(read_table(spark, root, "sheet_rows"))


def build_legacy_detainers(spark: SparkSession, root: str) -> DataFrame:
    """Detainers under the older rule and column names."""
    out = build_detainers(spark, root)
    return rename_columns(out, LEGACY_DETAINER_RENAMES)


def build_encounters_frame(raw: DataFrame) -> DataFrame:
    """Clean encounters (markers kept) and flag repeated (event date, person) events."""
    needed = [*PROVENANCE, "unique_identifier", "event_date"]
    cleaned = clean_release(raw, protect=needed, null_exact_markers=False)
    flagged = flag_same_key(cleaned, "unique_identifier", ["event_date"])
    return provenance_last(flagged)


def build_encounters(spark: SparkSession, root: str) -> DataFrame:
    """The published encounter table, as Parquet and Arrow IPC."""
    return published(build_encounters_frame(read_table(spark, root, "encounter_records")), "encounters", ("arrow",))


def build_removals_frame(raw: DataFrame) -> DataFrame:
    """Clean removals (markers kept), truncate birth year, flag repeated (departure date, person)."""
    needed = [*PROVENANCE, "unique_identifier", "departed_date", "birth_year"]
    cleaned = truncate_to_int(clean_release(raw, protect=needed, null_exact_markers=False), ["birth_year"])
    flagged = flag_same_key(cleaned, "unique_identifier", ["departed_date"])
    return provenance_last(flagged)


def build_removals(spark: SparkSession, root: str) -> DataFrame:
    """The published removal table, as Parquet and in numbered sheets with short names."""
    return published(build_removals_frame(read_table(spark, root, "removal_records")), "removals", ("sheets",), ["departed_date", *PROVENANCE])


def build_historical_arrests_frame(raw: DataFrame) -> DataFrame:
    """Yearly arrest sheets: clean and flag repeated (calendar day, person) arrests."""
    needed = [*HISTORY_PROVENANCE, "unique_identifier", "apprehension_date"]
    cleaned = clean_release(raw, protect=needed, null_exact_markers=False)
    keyed = cleaned.withColumn("_day", F.to_date("apprehension_date"))
    flagged = flag_same_key(keyed, "unique_identifier", ["_day"], out="dupe_flag_day").drop("_day")
    return provenance_last(flagged, HISTORY_PROVENANCE)


def build_historical_arrests(spark: SparkSession, root: str) -> DataFrame:
    """The published 2012-2023 arrest table, as Parquet and Arrow IPC."""
    return published(build_historical_arrests_frame(read_table(spark, root, "arrests_history")), "arrests_history", ("arrow",))


def build_risk_assessments_frame(raw: DataFrame) -> DataFrame:
    """Risk-assessment decisions with uninformative columns dropped; text untouched."""
    cleaned = clean_release(raw, protect=PROVENANCE, null_exact_markers=False)
    return provenance_last(cleaned)


def build_risk_assessments(spark: SparkSession, root: str) -> DataFrame:
    """The published (cleaned) risk-assessment table."""
    return published(build_risk_assessments_frame(read_table(spark, root, "risk_assessments")), "risk_assessments")


# ---------------------------------------------------------------- cross-release reports

SAME_DAY_SOURCES = {
    # table: (date column, person column, provenance, compare calendar day only)
    "encounter_records": ("event_date", "unique_identifier", PROVENANCE, False),
    "detainer_records": ("detainer_prepare_date", "anonymized_identifier", PROVENANCE, False),
    "removal_records": ("departed_date", "unique_identifier", PROVENANCE, False),
    "arrests_history": ("apprehension_date", "unique_identifier", HISTORY_PROVENANCE, True),
}


def same_day_rows(df: DataFrame, source: str, date_col: str, person: str, provenance, by_day: bool) -> DataFrame:
    """Every row with ``repeated``: its (date, person) occurs more than once; null for an
    unknown person.  Provenance is published as ``file``, ``sheet``, ``row``."""
    day = F.to_date(date_col) if by_day else F.col(date_col)
    keyed = df.select(day.alias("_day"), F.col(person).alias("_person"),
                      *[F.col(p).alias(a) for p, a in zip(provenance, HISTORY_PROVENANCE)])
    flagged = flag_same_key(keyed, "_person", ["_day"], out="repeated")
    return flagged.select(F.lit(source).alias("source"), *HISTORY_PROVENANCE, "repeated")


def same_day_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Same-day repeat flags of the four release kinds that use the (date, person) rule."""
    frames = [same_day_rows(read_table(spark, root, t), t, d, p, prov, by_day)
              for t, (d, p, prov, by_day) in SAME_DAY_SOURCES.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def union_release_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Encounters and removals in one table by column name, labelled by source."""
    return union_labelled({
        "encounters": read_table(spark, root, "encounter_records"),
        "removals": read_table(spark, root, "removal_records"),
    }, "source")


# ---------------------------------------------------------------- the same results in SQL (DuckDB)

SAME_DAY_REPEATS_SQL = """
WITH r AS (
  SELECT 'encounter_records' AS source, event_date AS d, unique_identifier AS p,
         file_original AS file, sheet_original AS sheet, row_original AS row FROM encounter_records
  UNION ALL
  SELECT 'detainer_records', detainer_prepare_date, anonymized_identifier, file_original, sheet_original,
         row_original FROM detainer_records
  UNION ALL
  SELECT 'removal_records', departed_date, unique_identifier, file_original, sheet_original, row_original
  FROM removal_records
  UNION ALL
  SELECT 'arrests_history', CAST(CAST(apprehension_date AS DATE) AS TIMESTAMP), unique_identifier, file, sheet, row
  FROM arrests_history
)
SELECT source, file, sheet, row,
       CASE WHEN p IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY source, d, p) > 1 END AS repeated
FROM r
"""

UNION_RELEASE_WORKBOOKS_SQL = """
SELECT 'encounters' AS source, * FROM encounter_records
UNION ALL BY NAME
SELECT 'removals' AS source, * FROM removal_records
"""


def _nulled(col: str) -> str:
    return f"CASE WHEN {col} IN ('b(6), b(7)c', 'b(6), b(7)C') THEN NULL ELSE {col} END"


def _same_day_sql(table: str, date_expr: str, person: str, out: str, extra: str, provenance: str) -> str:
    return f"""
SELECT {extra}
       CASE WHEN {person} IS NULL THEN NULL
            ELSE count(*) OVER (PARTITION BY {date_expr}, {person}) > 1 END AS {out},
       {provenance}
FROM {table}
"""


BUILD_ENCOUNTERS_SQL = _same_day_sql(
    "encounter_records", "event_date", "unique_identifier", "duplicate_likely",
    "CAST(event_date AS DATE) AS event_date, unique_identifier,", "file_original, sheet_original, row_original")

BUILD_REMOVALS_SQL = _same_day_sql(
    "removal_records", "departed_date", "unique_identifier", "duplicate_likely",
    "CAST(departed_date AS DATE) AS departed_date, unique_identifier, CAST(trunc(birth_year) AS INTEGER) AS birth_year,",
    "file_original, sheet_original, row_original")

BUILD_HISTORICAL_ARRESTS_SQL = _same_day_sql(
    "arrests_history", "CAST(apprehension_date AS DATE)", "unique_identifier", "dupe_flag_day",
    "apprehension_date, unique_identifier, case_id,", "file, sheet, row")

BUILD_DETAINERS_SQL = f"""
WITH d AS (
  SELECT detainer_prepare_date, {_nulled('anonymized_identifier')} AS unique_identifier, birth_year,
         file_original, sheet_original, row_original
  FROM detainer_records
)
SELECT detainer_prepare_date, unique_identifier, CAST(trunc(birth_year) AS INTEGER) AS birth_year,
       CASE WHEN unique_identifier IS NULL THEN NULL
            ELSE count(*) OVER (PARTITION BY detainer_prepare_date, unique_identifier) > 1 END AS duplicate_likely,
       file_original, sheet_original, row_original
FROM d
"""

BUILD_LEGACY_DETAINERS_SQL = f"""
WITH d AS (
  SELECT {_nulled('detainer_criminality')} AS detainer_prepared_criminality,
         {_nulled('detainer_threat_level')} AS detainer_prep_threat_level,
         {_nulled('detainer_facility')} AS detention_facility,
         detainer_prepare_date, {_nulled('anonymized_identifier')} AS person,
         file_original, sheet_original, row_original
  FROM detainer_records
)
SELECT detainer_prepared_criminality, detainer_prep_threat_level, detention_facility,
       CASE WHEN person IS NULL THEN NULL
            ELSE count(*) OVER (PARTITION BY detainer_prepare_date, person) > 1 END AS duplicate_likely,
       file_original, sheet_original, row_original
FROM d
"""


def _build_arrests_sql() -> str:
    from custodia.plans.arrests import ARREST_EPISODES_SQL, IMPUTE_APPREHENSION_STATE_SQL
    imputed = IMPUTE_APPREHENSION_STATE_SQL.replace(
        "FROM arrest_records",
        "FROM (SELECT * REPLACE (" + ", ".join(f"{_nulled(c)} AS {c}" for c in ("state", "toa_current_duty_site"))
        + ") FROM arrest_records)")
    return f"""
WITH e AS ({ARREST_EPISODES_SQL}),
i AS ({imputed})
SELECT CAST(a.apprehension_date AS DATE) AS apprehension_date, a.apprehension_date AS apprehension_date_time,
       i.apprehension_state_filled_in, i.state AS apprehension_state_original,
       {_nulled('a.toa_current_duty_aor')} AS apprehension_aor,
       {_nulled('a.apprehension_final_program')} AS final_program,
       CAST(trunc(a.birth_year) AS INTEGER) AS birth_year, e.unique_identifier,
       e.duplicate_episode_identifier, e.duplicate_episode_first, e.duplicate_likely, e.duplicate_drop_row,
       a.file_original, a.sheet_original, a.row_original
FROM arrest_records a
JOIN e USING (file_original, sheet_original, row_original)
JOIN i USING (file_original, sheet_original, row_original)
"""


BUILD_ARRESTS_SQL = _build_arrests_sql()
