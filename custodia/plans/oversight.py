"""Facility inspections beside the people held there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.functions.text import squish
from custodia.plans.detention import FIRST_DAY, LAST_DAY, STINT_FLAGS_CTE, daily_population, surviving_stints
from custodia.plans.sheets import parse_inspection_titles


def facility_key(name: Column) -> Column:
    """The same for names that differ only in case and white space."""
    return F.lower(squish(name))


def with_population(inspections: DataFrame, stints: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """``inspections`` (``facility``, ``date``) with ``population``, ``previous_date`` and ``days_since_previous``.

    ``population`` is the number of people that ``stints`` show in facilities of that name at the end of the day, and null
    outside the days that they cover.  An inspection that is listed twice isn't its own predecessor.
    """
    keyed = inspections.withColumn("_facility", facility_key(F.col("facility")))
    visits = keyed.where("_facility is not null and date is not null").select("_facility", "date").distinct()
    visits = visits.withColumn("previous_date", F.lag("date").over(Window.partitionBy("_facility").orderBy("date")))
    # Only facilities with an inspection are counted, which spares most of the work.
    named = stints.withColumn("_facility", facility_key(F.col("detention_facility")))
    held = daily_population(named.join(visits.select("_facility").distinct(), "_facility", "left_semi"), "_facility", first_day, last_day)
    visits = visits.join(held.withColumnRenamed("day", "date"), ["_facility", "date"], "left")
    covered = F.col("_visited") & F.col("date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    return keyed.join(visits.withColumn("_visited", F.lit(True)), ["_facility", "date"], "left").select(
        *inspections.columns,
        F.when(covered, F.coalesce("population", F.lit(0))).cast("long").alias("population"), "previous_date",
        F.date_diff("date", "previous_date").alias("days_since_previous"))


def inspection_populations(spark: SparkSession, root: str) -> DataFrame:
    """Each listed inspection with the people held there that day and the time since the inspection before it."""
    inspections = parse_inspection_titles(spark, root).select("url", "position", "facility", "date")
    return with_population(inspections, surviving_stints(spark, root))


# The same in SQL over a table ``inspections`` of parsed titles (DuckDB).
INSPECTION_POPULATIONS_SQL = f"""
WITH {STINT_FLAGS_CTE},
i AS (SELECT *, lower(trim(regexp_replace(facility, '\\s+', ' ', 'g'))) AS f FROM inspections),
s AS (SELECT *, lower(trim(regexp_replace(detention_facility, '\\s+', ' ', 'g'))) AS f FROM surv),
p AS (SELECT i.*, (SELECT max(o.date) FROM i o WHERE o.f = i.f AND o.date < i.date) AS previous_date FROM i)
SELECT url, position, facility, date,
       CASE WHEN f IS NOT NULL AND date BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}' THEN (
         SELECT count(DISTINCT anonymized_identifier) FROM s
         WHERE s.f = p.f AND book_in_date_time <= CAST(p.date AS TIMESTAMP) + INTERVAL '23:59:59'
           AND (book_out_date_time IS NULL OR book_out_date_time > CAST(p.date AS TIMESTAMP) + INTERVAL '23:59:59')) END AS population,
       previous_date, CAST(date - previous_date AS INTEGER) AS days_since_previous
FROM p
"""
