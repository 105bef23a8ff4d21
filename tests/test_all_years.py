"""Arrests of all years counted once, and inspections beside the people held."""

from __future__ import annotations

import datetime as dt

from compare import assert_same, duck

from custodia.plans import bundles, oversight, sheets

RECORD = "apprehension_date timestamp_ntz, apprehension_method string, unique_identifier string, file string, sheet string, row int"


def _day(text):
    return dt.datetime.fromisoformat(text)


def test_an_arrest_counts_once_over_both_releases(spark):
    current = spark.createDataFrame([
        (_day("2023-10-02T09:00"), "a", "P1", "c", "s", 1), (_day("2023-10-02T08:00"), "a", "P1", "c", "s", 2),
        (_day("2023-10-02T08:00"), "a", None, "c", "s", 3), (None, "a", "P1", "c", "s", 4), (None, "a", None, "c", "s", 5)], RECORD)
    history = spark.createDataFrame([
        (_day("2023-10-02T01:00"), "a", "P1", "h", "s", 7), (_day("2023-10-01T23:59"), "a", "P1", "h", "s", 8),
        (_day("2023-10-01T23:59"), "a", "P1", "h", "s", 9), (_day("2023-10-01T23:59"), "a", None, "h", "s", 10),
        (_day("2023-10-02T00:00"), "a", None, "h", "s", 11), (_day("2023-10-03T00:00"), "a", "p1", "h", "s", 12)], RECORD)
    rows = bundles.count_arrests_once(history, current)
    assert rows.count() == 11
    assert {row.row for row in rows.where("counted").collect()} == {2, 3, 8, 10, 12}
    alone = bundles.count_arrests_once(history, current.limit(0))
    assert {row.row for row in alone.where("counted").collect()} == {7, 8, 10, 11, 12}


def test_all_years_against_a_plain_count(spark, sf001):
    rows = bundles.build_arrests_since_2012(spark, sf001)
    found = [row.asDict() for row in rows.collect()]
    assert {row["release"] for row in found} == {"current", "history"}
    begins = min(row["apprehension_date"] for row in found if row["release"] == "current" and row["apprehension_date"]).date()
    first: dict = {}
    place = lambda row: (row["release"], row["apprehension_date"], row["file"], row["sheet"], row["row"])
    for row in sorted((row for row in found if row["apprehension_date"]), key=place):
        first.setdefault((row["unique_identifier"], row["apprehension_date"].date()), place(row))
    for row in found:
        date, person = row["apprehension_date"], row["unique_identifier"]
        if date is None:
            expected = False
        elif person is None:
            expected = row["release"] == "current" or date.date() < begins
        else:
            expected = first[person, date.date()] == place(row)
        assert row["counted"] == expected, row


def test_inspections_against_sql(spark, sf001, odd):
    for root in (sf001, odd):
        con = duck(root)
        con.register("inspections", sheets.parse_inspection_titles(spark, root).select("url", "position", "facility", "date").toArrow())
        assert_same(oversight.inspection_populations(spark, root), con, oversight.INSPECTION_POPULATIONS_SQL)


def test_inspections_of_one_facility(spark):
    inspections = spark.createDataFrame([
        (1, "North  Hall", dt.date(2024, 1, 5)), (2, "NORTH HALL ", dt.date(2024, 1, 9)), (3, "North Hall", dt.date(2024, 1, 9)),
        (4, "North Hall", dt.date(2020, 1, 1)), (5, None, dt.date(2024, 1, 9)), (6, "North Hall", None), (7, "South", dt.date(2024, 1, 9))],
        "n int, facility string, date date")
    stints = spark.createDataFrame([
        ("P1", "north hall", _day("2024-01-01"), _day("2024-01-09T12:00")), ("P2", "North Hall", _day("2024-01-05"), None),
        ("P2", "North Hall", _day("2024-01-06"), None), ("P3", None, _day("2024-01-01"), None)],
        "anonymized_identifier string, detention_facility string, book_in_date_time timestamp_ntz, book_out_date_time timestamp_ntz")
    rows = oversight.with_population(inspections, stints).orderBy("n")
    assert [(row.population, row.days_since_previous) for row in rows.collect()] == [
        (2, 1465), (1, 4), (1, 4), (None, None), (None, None), (None, None), (0, None)]
