"""Histories across releases: event logs, lengths of stay, office populations, decisions during stays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.functions.timecalc import micros_since_epoch, month_start, ts_literal
from custodia.plans import detention as det
from custodia.plans.arrests import ARREST_EPISODES_SQL
from custodia.plans.linkage import first_of_episode_arrests
from custodia.session import scratch_dir
from custodia.sources.tables import read_table

LAST_DAY = "2026-03-10"
POPULATION_FROM = "2023-10-01"


def known_stays(spark: SparkSession, root: str) -> DataFrame:
    """Stays with a key: person, first book-in, last book-out and the last stint's release reason."""
    return det.keyed_stay_times(spark, root).select(
        "stay_ID", "unique_identifier", F.col("book_in_date_time_first").alias("started"),
        F.col("book_out_date_time_last").alias("ended"), "stay_release_reason")


# ---------------------------------------------------------------- event log

# Order of events at one time.  Encounters and removals carry no time of day, so they open and close their day.
EVENTS = ["encounter", "detainer", "arrest", "book_in", "book_out", "removal"]


def number_events(events: DataFrame) -> DataFrame:
    """Events (``unique_identifier``, ``event``, ``event_time``) numbered per person, with the event before.

    Windows run inside a person's month; a small table with one row per person and month carries the count and
    the last event of the months before, so no task holds the whole history of a person with very many events.
    ``events`` is read twice."""
    place = F.array_position(F.array(*map(F.lit, EVENTS)), F.col("event"))
    part_of_day = F.when(F.col("event") == "encounter", 0).when(F.col("event") == "removal", 2).otherwise(1)
    rows = events.select("*", F.to_date("event_time").alias("_day"), month_start(F.col("event_time")).alias("_month"),
                         F.struct(F.to_date("event_time").alias("d"), part_of_day.alias("p"),
                                  F.col("event_time").alias("t"), place.alias("e")).alias("_order"))
    event = F.struct("event", "_day")
    months = rows.groupBy("unique_identifier", "_month").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by(event, "_order").alias("_last"))
    across = Window.partitionBy("unique_identifier").orderBy("_month")
    months = months.select(
        "unique_identifier", "_month", F.lag("_last").over(across).alias("_before"),
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("unique_identifier", "_month").orderBy("_order")
    numbered = rows.join(months, ["unique_identifier", "_month"]).select(
        "*", F.row_number().over(inside).alias("_at"),
        F.coalesce(F.lag(event).over(inside), F.col("_before")).alias("_previous"))
    return numbered.select(
        "unique_identifier", (F.col("_offset") + F.col("_at")).cast("int").alias("event_number"), "event", "event_time",
        F.col("_previous.event").alias("previous_event"),
        F.date_diff("_day", F.col("_previous._day")).alias("days_since_previous"))


def person_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Each known person's encounters, detainer requests, arrests, stays and removals in order."""
    def at(rows: DataFrame, event: str, person: str, time: str) -> DataFrame:
        return rows.select(F.col(person).alias("unique_identifier"), F.lit(event).alias("event"),
                           F.col(time).cast("timestamp_ntz").alias("event_time"))

    ends = F.create_map(F.lit("book_in"), F.col("started"), F.lit("book_out"), F.col("ended"))
    stays = known_stays(spark, root).select("unique_identifier", F.explode(ends).alias("event", "event_time"))
    kinds = [
        at(read_table(spark, root, "encounter_records"), "encounter", "unique_identifier", "event_date"),
        at(read_table(spark, root, "detainer_records"), "detainer", "anonymized_identifier", "detainer_prepare_date"),
        at(first_of_episode_arrests(spark, root), "arrest", "anonymized_identifier", "apprehension_date"),
        at(read_table(spark, root, "removal_records"), "removal", "unique_identifier", "departed_date"),
        stays,
    ]
    events = reduce(DataFrame.unionByName, kinds).where("unique_identifier is not null and event_time is not null")
    path = scratch_dir(spark, "events")
    events.distinct().write.parquet(path)
    return number_events(spark.read.parquet(path))


# ---------------------------------------------------------------- survival

def stay_length_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of people still held after each number of days, per year of book-in (Kaplan-Meier).

    Open stays count as held until the last day of the release.  Stays are counted per year and length first,
    so the windows see one row per day of length."""
    stays = known_stays(spark, root).where(F.col("started").isNotNull())
    until = F.coalesce(F.to_date("ended"), F.to_date(F.lit(LAST_DAY)))
    lengths = stays.select(F.year("started").alias("book_in_year"), F.date_diff(until, F.to_date("started")).alias("day"),
                           F.col("ended").isNotNull().alias("closed")).where("day >= 0")
    days = lengths.groupBy("book_in_year", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("closed").alias("released"))
    year = Window.partitionBy("book_in_year")
    days = days.withColumn("at_risk", F.sum("n").over(year.orderBy(F.desc("day"))))
    held = F.product(1 - F.col("released") / F.col("at_risk")).over(year.orderBy("day"))
    return days.select("book_in_year", "day", "at_risk", "released", held.alias("share_still_held")).where("released > 0")


# ---------------------------------------------------------------- offices

def office_of_day(population: DataFrame, history: DataFrame) -> DataFrame:
    """``population`` per facility code and day with the region and field office in force on that day.

    Of overlapping periods the one that began last counts, then the lowest office and region, nulls last."""
    periods = history.select(F.col("detention_facility_code").alias("_code"), "valid_from", "valid_to", "region", "field_office")
    in_force = (F.col("detention_facility_code") == F.col("_code")) & (F.col("valid_from") <= F.col("day")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("day")))
    rank = F.struct(-F.unix_date("valid_from"), F.col("field_office").isNull(), F.col("field_office"),
                    F.col("region").isNull(), F.col("region"))
    return population.join(periods, in_force, "left").groupBy("detention_facility_code", "day", "population").agg(
        F.min_by(F.struct("region", "field_office"), rank).alias("_o")).select(
        "day", "population", "_o.region", "_o.field_office")


def office_average_daily_population(spark: SparkSession, root: str) -> DataFrame:
    """Average number of people held per month, region and field office."""
    first, last = F.to_date(F.lit(POPULATION_FROM)), F.to_date(F.lit(LAST_DAY))
    population = det.facility_daily_population(spark, root, POPULATION_FROM, LAST_DAY)
    months = office_of_day(population, read_table(spark, root, "facility_history")).groupBy(
        F.trunc("day", "month").alias("month"), "region", "field_office").agg(F.sum("population").alias("person_days"))
    n_days = F.date_diff(F.least(F.last_day("month"), last), F.greatest("month", first)) + 1
    return months.withColumn("average_population", F.col("person_days") / n_days)


# ---------------------------------------------------------------- risk decisions

BUCKET_DAYS = 30


def stays_at(moments: DataFrame, stays: DataFrame) -> DataFrame:
    """For each distinct (``person``, ``moment``) the stay it fell into: the latest begun, then the least key.

    Stays are dealt to the 30-day buckets that they cover, up to the last moment asked for, so a person's moments
    meet only stays of their own time.  Moments outside every stay have no row."""
    def bucket(time: Column) -> Column:
        return F.floor(F.unix_date(F.to_date(time)) / BUCKET_DAYS)

    asked = moments.where("person is not null and moment is not null").distinct()
    last = ts_literal(str(asked.agg(F.max("moment")).first()[0] or det.CENSOR_AT))
    until = F.least(F.coalesce("ended", last), last)
    covered = stays.where(F.col("started") <= until).withColumn(
        "bucket", F.explode(F.sequence(bucket(F.col("started")), bucket(until))))
    found = asked.withColumn("bucket", bucket(F.col("moment"))).join(
        covered.withColumnRenamed("unique_identifier", "person"), ["person", "bucket"]).where(
        "started <= moment and (ended is null or ended >= moment)")
    latest = F.struct(-micros_since_epoch(F.col("started")), F.col("stay_ID"))
    return found.groupBy("person", "moment").agg(
        F.min_by(F.struct("stay_ID", "started", "ended", "stay_release_reason"), latest).alias("stay"))


def link_risk_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Each custody risk decision with the stay it was made in, and the days held before and after it."""
    decisions = read_table(spark, root, "risk_assessments").select(
        F.col("anonymized_identifier").alias("person"), F.col("rca_decision_date").cast("timestamp_ntz").alias("moment"),
        "rca_final_decision", *det.PROVENANCE)
    linked = decisions.join(stays_at(decisions.select("person", "moment"), known_stays(spark, root)),
                            ["person", "moment"], "left")
    return linked.select(
        "rca_final_decision", "stay.stay_ID",
        F.date_diff("moment", "stay.started").alias("days_held_before"),
        F.date_diff("stay.ended", "moment").alias("days_held_after"), "stay.stay_release_reason", *det.PROVENANCE)


# ---------------------------------------------------------------- the same results in SQL (DuckDB)

PERSON_EVENT_LOG_SQL = f"""
WITH {det.STAY_ROLLUP_CTE},
episodes AS ({ARREST_EPISODES_SQL}),
e AS (
  SELECT unique_identifier AS p, 'encounter' AS event, event_date AS t, 0 AS part, 0 AS tie FROM encounter_records
  UNION SELECT anonymized_identifier, 'detainer', detainer_prepare_date, 1, 1 FROM detainer_records
  UNION SELECT unique_identifier, 'arrest', apprehension_date, 1, 2 FROM episodes WHERE duplicate_episode_first
  UNION SELECT unique_identifier, 'book_in', book_in_date_time_first, 1, 3 FROM stays_n WHERE stay_ID IS NOT NULL
  UNION SELECT unique_identifier, 'book_out', book_out_date_time_last, 1, 4 FROM stays_n WHERE stay_ID IS NOT NULL
  UNION SELECT unique_identifier, 'removal', departed_date, 2, 5 FROM removal_records
)
SELECT p AS unique_identifier, row_number() OVER w AS event_number, event, t AS event_time,
       lag(event) OVER w AS previous_event,
       date_diff('day', CAST(lag(t) OVER w AS DATE), CAST(t AS DATE)) AS days_since_previous
FROM e WHERE p IS NOT NULL AND t IS NOT NULL
WINDOW w AS (PARTITION BY p ORDER BY CAST(t AS DATE), part, t, tie)
"""

STAY_LENGTH_SURVIVAL_SQL = f"""
WITH {det.STAY_ROLLUP_CTE},
s AS (
  SELECT year(book_in_date_time_first) AS y, book_out_date_time_last IS NOT NULL AS closed,
         date_diff('day', CAST(book_in_date_time_first AS DATE),
                   coalesce(CAST(book_out_date_time_last AS DATE), DATE '2026-03-10')) AS d
  FROM stays_n WHERE stay_ID IS NOT NULL AND book_in_date_time_first IS NOT NULL
),
g AS (SELECT y, d, count(*) AS released FROM s WHERE closed AND d >= 0 GROUP BY y, d),
r AS (SELECT g.y, g.d, any_value(g.released) AS released, count(*) AS at_risk
      FROM g JOIN s ON s.y = g.y AND s.d >= g.d GROUP BY g.y, g.d)
SELECT y AS book_in_year, d AS day, at_risk, released,
       product(1 - released / at_risk) OVER (PARTITION BY y ORDER BY d) AS share_still_held
FROM r
"""

OFFICE_AVERAGE_DAILY_POPULATION_SQL = f"""
WITH population AS ({det.FACILITY_DAILY_POPULATION_SQL}),
o AS (
  SELECT p.day, p.population, h.region, h.field_office, CAST(date_trunc('month', p.day) AS DATE) AS month,
         row_number() OVER (PARTITION BY p.detention_facility_code, p.day
                            ORDER BY h.valid_from DESC NULLS LAST, h.field_office NULLS LAST, h.region NULLS LAST) AS r
  FROM population p LEFT JOIN facility_history h
    ON h.detention_facility_code = p.detention_facility_code AND h.valid_from <= p.day
   AND (h.valid_to IS NULL OR h.valid_to > p.day)
)
SELECT month, region, field_office, CAST(sum(population) AS BIGINT) AS person_days,
       sum(population) / (date_diff('day', month, least(last_day(month), DATE '2026-03-10')) + 1) AS average_population
FROM o WHERE r = 1 GROUP BY month, region, field_office
"""

LINK_RISK_DECISIONS_SQL = f"""
WITH {det.STAY_ROLLUP_CTE},
c AS (
  SELECT a.rca_final_decision, s.stay_ID, s.stay_release_reason, a.file_original, a.sheet_original, a.row_original,
         date_diff('day', CAST(s.book_in_date_time_first AS DATE), CAST(a.rca_decision_date AS DATE)) AS days_held_before,
         date_diff('day', CAST(a.rca_decision_date AS DATE), CAST(s.book_out_date_time_last AS DATE)) AS days_held_after,
         row_number() OVER (PARTITION BY a.file_original, a.sheet_original, a.row_original
                            ORDER BY s.book_in_date_time_first DESC NULLS LAST, s.stay_ID) AS r
  FROM risk_assessments a LEFT JOIN stays_n s
    ON s.unique_identifier = a.anonymized_identifier AND s.stay_ID IS NOT NULL
   AND s.book_in_date_time_first <= a.rca_decision_date
   AND (s.book_out_date_time_last IS NULL OR s.book_out_date_time_last >= a.rca_decision_date)
)
SELECT * EXCLUDE (r) FROM c WHERE r = 1
"""
