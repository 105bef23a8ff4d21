"""Names, months, list items, headerless sheets and empty tables at their edges; texts are made up for the tests."""

from __future__ import annotations

import datetime

import pytest


@pytest.mark.parametrize("header, name", [("Case–ID", "case_id"), ("Ωmega", "omegamega"), ("имя", "iemya"), ("Crème Brûlée", "creme_brulee"), ("??", "x")])
def test_header_names_lose_no_letter(header, name):
    from custodia.functions.names import snake_case

    assert snake_case(header) == name


def test_only_real_months_parse(spark):
    from pyspark.sql import functions as F

    from custodia.functions.titles import parse_month_day_year

    texts = {"Junk 5, 2021": None, "Marvel 3, 2020": None, "Sept. 5, 2021": datetime.date(2021, 9, 5), "June 5, 2021": datetime.date(2021, 6, 5),
             "december 31, 2020": datetime.date(2020, 12, 31), "Feb. 30, 2021": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_month_day_year(F.col("t"))).collect()
    assert dict(map(tuple, rows)) == texts


def test_items_without_an_end_tag_all_count():
    from custodia.sources.listings import ITEM_CLASS, parse_listing

    item = f'<li class="{ITEM_CLASS}">'
    assert len(parse_listing(f"<ul>{item}a{item}b<ul><li>inner</ul>{item}c</ul>")) == 3


def test_a_path_without_scheme_is_in_the_default_file_system(spark):
    from custodia.sources.paths import qualified

    assert qualified(spark, "/data/out").startswith("file:/")
    assert qualified(spark, "file:///data/out").startswith("file:/")


def test_distinct_persons_stay_within_five_percent(spark, data_dir):
    from pyspark.sql import functions as F

    from custodia.plans.detention import distinct_persons_per_facility

    root = f"{data_dir}/sf0.1"
    stints = spark.read.parquet(f"{root}/detention_stints.parquet").where("anonymized_identifier is not null")
    exact = stints.groupBy("detention_facility_code", F.trunc("book_in_date_time", "month").alias("month")).agg(F.countDistinct("anonymized_identifier").alias("n"))
    found = distinct_persons_per_facility(spark, root).join(exact, ["detention_facility_code", "month"])
    assert found.count() > 1000 and found.where("abs(persons - n) > 0.05 * n").isEmpty()
