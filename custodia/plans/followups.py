"""What followed an arrest, where arrests surged, and who could be recognised in published records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.operators.setops import union_labelled
from custodia.plans import arrests as arr
from custodia.plans import detention as det
from custodia.plans import linkage
from custodia.plans.arrests import PROVENANCE
from custodia.session import scratch_dir
from custodia.sources.tables import read_table

# ---------------------------------------------------------------- recognisable people

# Person and date columns of each release.
RELEASES = {
    "arrest_records": ("anonymized_identifier", "apprehension_date"),
    "detention_stints": ("anonymized_identifier", "book_in_date_time"),
    "detainer_records": ("anonymized_identifier", "detainer_prepare_date"),
    "encounter_records": ("unique_identifier", "event_date"),
    "removal_records": ("unique_identifier", "departed_date"),
}


def disclosure_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Per release, how many profiles of birth year, gender, citizenship and month fit so many people, and how many records
    those have.  The rows with one person show who could be recognised; each record of an unknown person counts as one."""
    profile = ["table_name", "birth_year", "gender", "citizenship_country", "month"]
    rows = union_labelled({name: read_table(spark, root, name).select(
        "birth_year", "gender", "citizenship_country", F.trunc(date, "month").alias("month"), F.col(person).alias("person"))
        for name, (person, date) in RELEASES.items()}, "table_name")
    # Records of a person are counted first, so that no profile gathers its rows in one task.
    persons = rows.groupBy(*profile, "person").agg(F.count("*").alias("n"))
    people = F.sum(F.when(F.col("person").isNull(), F.col("n")).otherwise(1)).alias("people")
    profiles = persons.groupBy(*profile).agg(people, F.sum("n").alias("n"))
    return profiles.groupBy("table_name", "people").agg(F.count("*").alias("n_profiles"), F.sum("n").alias("n_records"))


DISCLOSURE_RISK_REPORT_SQL = f"""
WITH r AS ({" UNION ALL ".join(f'''
  SELECT '{name}' AS table_name, birth_year, gender, citizenship_country, date_trunc('month', {date}) AS month, {person} AS person
  FROM {name}''' for name, (person, date) in RELEASES.items())}
), p AS (
  SELECT table_name, count(DISTINCT person) + count(*) FILTER (WHERE person IS NULL) AS people, count(*) AS n
  FROM r GROUP BY table_name, birth_year, gender, citizenship_country, month
)
SELECT table_name, people, count(*) AS n_profiles, CAST(sum(n) AS BIGINT) AS n_records FROM p GROUP BY ALL
"""

# ---------------------------------------------------------------- surges

FIRST_DAY, LAST_DAY, USUAL_DAYS = "2023-10-01", "2026-03-10", 56


def arrest_surges(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days on which an area's arrests exceed its daily mean of the 56 days before by over three times that mean's root.

    Arrests are first records of episodes.  Areas have one row per day of the period, which bounds the windows over an area."""
    raw = read_table(spark, root, "arrest_records").select(
        "anonymized_identifier", "apprehension_date", "apprehension_method", "toa_current_duty_aor", *PROVENANCE)
    # A null area is one of its own; the flag keeps it apart from every text.
    area = [F.col("toa_current_duty_aor").alias("apprehension_aor"), F.col("toa_current_duty_aor").isNull().alias("nameless")]
    key = [F.coalesce("apprehension_aor", F.lit("")).alias("name"), "nameless"]
    counts = arr.with_episodes(raw).where("duplicate_episode_first").select(*area, F.to_date("apprehension_date").alias("day")).where(
        F.col("day").between(FIRST_DAY, LAST_DAY)).select(*key, "day").groupBy("name", "nameless", "day").agg(F.count("*").alias("n"))
    calendar = raw.select(*area).distinct().select(*key, F.explode(F.sequence(F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date"))).alias("day"))
    along = Window.partitionBy("name", "nameless").orderBy("day")
    days = calendar.join(counts, ["name", "nameless", "day"], "left").fillna(0, ["n"]).withColumns(
        {"before": F.sum("n").over(along.rowsBetween(-USUAL_DAYS, -1)), "place": F.row_number().over(along)})
    # n > m + 3 * sqrt(m) with m = before / 56, in whole numbers.
    above = USUAL_DAYS * F.col("n") - F.col("before")
    surging = days.where((F.col("place") > USUAL_DAYS) & (above > 0) & (above * above > 9 * USUAL_DAYS * F.col("before")))
    runs = surging.withColumn("run", F.col("place") - F.row_number().over(along))
    return runs.groupBy("name", "nameless", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").alias("n_arrests"),
        (F.sum("before") / USUAL_DAYS).alias("expected")).select(
        F.when(~F.col("nameless"), F.col("name")).alias("apprehension_aor"), "first_day", "last_day", "n_arrests", "expected")


ARREST_SURGES_SQL = f"""
WITH e AS ({arr.ARREST_EPISODES_SQL}),
a AS (
  SELECT r.toa_current_duty_aor AS area, CAST(r.apprehension_date AS DATE) AS day, count(*) AS n
  FROM e JOIN arrest_records r USING (file_original, sheet_original, row_original) WHERE e.duplicate_episode_first GROUP BY ALL
), c AS (
  SELECT area, CAST(d AS DATE) AS day
  FROM (SELECT DISTINCT toa_current_duty_aor AS area FROM arrest_records), range(DATE '{FIRST_DAY}', DATE '{LAST_DAY}' + 1, INTERVAL 1 DAY) t(d)
), s AS (
  SELECT c.area, c.day, coalesce(a.n, 0) AS n,
         sum(coalesce(a.n, 0)) OVER (PARTITION BY c.area ORDER BY c.day ROWS BETWEEN {USUAL_DAYS} PRECEDING AND 1 PRECEDING) / {USUAL_DAYS}.0 AS m
  FROM c LEFT JOIN a ON c.area IS NOT DISTINCT FROM a.area AND c.day = a.day
), h AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY area ORDER BY day) AS INTEGER) AS run
  FROM s WHERE day >= DATE '{FIRST_DAY}' + {USUAL_DAYS} AND n > m + 3 * sqrt(m)
)
SELECT area AS apprehension_aor, min(day) AS first_day, max(day) AS last_day, CAST(sum(n) AS BIGINT) AS n_arrests, sum(m) AS expected
FROM h GROUP BY area, run
"""

# ---------------------------------------------------------------- outcomes of arrests


def arrest_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each known person's arrests with what came of them: ``departed``, ``left detention``, ``held`` or ``unknown``.

    A departure belongs to the person's last arrest on or before that day.  Arrests and departures are reduced to one row per
    person and day, and each arrest looks only at the next of these."""
    folder = scratch_dir(spark, "outcomes")
    arr.arrest_episodes(spark, root).where("duplicate_episode_first and unique_identifier is not null").write.parquet(f"{folder}/arrests")
    arrests = spark.read.parquet(f"{folder}/arrests").withColumn("day", F.to_date("apprehension_date"))
    person = F.col("unique_identifier").alias("person")
    departures = read_table(spark, root, "removal_records").select(person, F.to_date("departed_date").alias("day"), F.lit(False).alias("arrest"))
    both = arrests.select(person, "day", F.lit(True).alias("arrest")).unionByName(departures).where("person is not null and day is not null")
    days = both.groupBy("person", "day").agg(F.max("arrest").alias("arrested"), F.min("arrest").alias("only_arrest"))
    along = Window.partitionBy("person").orderBy("day")
    following = F.when(~F.lead("arrested").over(along), F.lead("day").over(along))
    departed = days.withColumn("departure", F.when(~F.col("only_arrest"), F.col("day")).otherwise(following)).where(
        "arrested and departure is not null").select(F.col("person").alias("unique_identifier"), "day", "departure")
    stays = det.stay_times(spark, root)
    candidates = linkage.candidates_from(arrests.select(person, F.col("apprehension_date").alias("arrest_time"), *PROVENANCE), stays.select(
        person, "stay_ID", F.col("book_in_date_time_first").alias("stay_time")))
    matched = linkage.matches_from(candidates).select(*PROVENANCE, "stay_ID").join(
        stays.select("stay_ID", F.to_date("book_out_date_time_last").alias("left_day")), "stay_ID")
    out = arrests.join(departed, ["unique_identifier", "day"], "left").join(matched, PROVENANCE, "left")
    outcome = (F.when(F.col("day").isNull(), "unknown").when(F.col("departure").isNotNull(), "departed").when(F.col("stay_ID").isNull(), "unknown")
               .when(F.col("left_day").isNull(), "held").otherwise("left detention"))
    when = F.when(F.col("outcome") == "departed", F.col("departure")).when(F.col("outcome") == "left detention", F.col("left_day"))
    return out.withColumn("outcome", outcome).withColumn("outcome_date", when).select(
        "unique_identifier", "apprehension_date", "stay_ID", "outcome", "outcome_date",
        F.date_diff("outcome_date", "day").alias("days_to_outcome"), *PROVENANCE)


ARREST_OUTCOMES_SQL = f"""
WITH {linkage._PAIRS_CTE},
a AS (
  SELECT f.*, CAST(apprehension_date AS DATE) AS day,
         lead(CAST(apprehension_date AS DATE)) OVER (PARTITION BY unique_identifier ORDER BY apprehension_date NULLS LAST) AS next_day
  FROM firsts f WHERE unique_identifier IS NOT NULL
), o AS (
  SELECT a.*, p.stay_ID, CAST(s.book_out_date_time_last AS DATE) AS left_day,
         (SELECT min(CAST(r.departed_date AS DATE)) FROM removal_records r WHERE r.unique_identifier = a.unique_identifier
            AND CAST(r.departed_date AS DATE) >= a.day AND (a.next_day IS NULL OR CAST(r.departed_date AS DATE) < a.next_day)) AS departure
  FROM a LEFT JOIN pass2 p USING (file_original, sheet_original, row_original) LEFT JOIN stays_n s ON s.stay_ID = p.stay_ID
), x AS (
  SELECT *, CASE WHEN day IS NULL THEN 'unknown' WHEN departure IS NOT NULL THEN 'departed' WHEN stay_ID IS NULL THEN 'unknown'
                 WHEN left_day IS NULL THEN 'held' ELSE 'left detention' END AS outcome
  FROM o
), y AS (
  SELECT *, CASE outcome WHEN 'departed' THEN departure WHEN 'left detention' THEN left_day END AS outcome_date FROM x
)
SELECT unique_identifier, apprehension_date, stay_ID, outcome, outcome_date, CAST(outcome_date - day AS INTEGER) AS days_to_outcome,
       file_original, sheet_original, row_original
FROM y
"""
