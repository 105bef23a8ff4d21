"""A fault planted in each gate stops its job; outputs can be read back; rule counts cost no scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from custodia.operators.quality import RuleStop
from custodia.plans import releases
from custodia.plans.outputs import published
from custodia.plans.rules import KNOWN_FAILURES, arrest_rules, arrest_stay_rules, detainer_rules, stay_rules


@pytest.fixture(scope="module")
def arrests(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("gates") / "arrests")
    releases.build_arrests_frame(spark.read.parquet(f"{sf001}/arrest_records.parquet")).write.parquet(path)
    return spark.read.parquet(path)


def stopped(df, rules):
    with pytest.raises(RuleStop) as stop:
        published(df, "faulty", rules=rules, accepted=KNOWN_FAILURES)
    return str(stop.value)


def test_faults_in_arrests(arrests):
    half = F.pmod(F.xxhash64("row_original"), F.lit(2)) == 0
    filled = "apprehension_state_filled_in"
    assert "columns cleaned" in stopped(arrests.drop("birth_year"), arrest_rules())
    undated = arrests.withColumn("apprehension_date_time", F.when(half, F.col("apprehension_date_time")))
    assert "apprehension time read" in stopped(undated, arrest_rules())
    assert "imputation never overwrites" in stopped(arrests.withColumn(filled, F.when(half, F.lit("TEXAS")).otherwise(F.col(filled))), arrest_rules())
    assert "imputation adds no new state" in stopped(
        arrests.withColumn(filled, F.when(F.col("apprehension_state_original").isNull(), "ATLANTIS").otherwise(F.col(filled))), arrest_rules())


def test_faults_in_the_other_tables(spark):
    # Rows made up for the test.
    detainers = spark.range(100).selectExpr("if(id < 75, string(id), null) as unique_identifier", "date'2025-01-01' as detainer_prepare_date")
    assert "unknown persons: 25 of 100" in stopped(detainers, detainer_rules())
    stays = spark.range(100).selectExpr("string(id % 99) as stay_ID", "timestamp_ntz'2025-01-01 00:00:00' as stay_book_in_date_time",
                                        "timestamp_ntz'2025-01-01 00:00:00' + make_interval(0,0,0,if(id < 50, 1, 0)) as book_in_date_time_first")
    found = stopped(stays, stay_rules())
    assert "stay_ID unique: 2 of 100" in found and "book_in_date_time_first equals stay_book_in_date_time: 50 of 100" in found
    linked = spark.range(10).selectExpr("string(id) as stay_ID", "if(id < 5, '(b)(6)', 'x') as case_status", "true as has_detention_stay")
    assert "no redaction markers: 5 of 10" in stopped(linked, arrest_stay_rules())


def test_row_rules_are_counted_while_writing(spark):
    """The rows are evaluated once, though rules are graded."""
    from custodia.operators.quality import at_least, not_null

    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(50).mapInArrow(count, "id long")
    published(rows, "counted", rules=[not_null("id", 1, 1), at_least("id", 5, 10, 20)])
    assert seen.value == 50


def test_a_built_table_is_not_read_again_to_be_counted(spark, monkeypatch, tmp_path):
    rows = spark.range(5)

    def count(_):
        raise AssertionError("counted")

    with monkeypatch.context() as patched:
        patched.setattr(type(rows), "count", count)
        table = published(rows, "plain", ("sheets",), ["id"], str(tmp_path))
    assert sorted(table.collect()) == sorted(rows.collect())
    assert len(list(tmp_path.glob("run=*/plain.xlsx/*.xlsx"))) == 1


def test_outputs_of_the_jobs_can_be_read_back(spark, sf001, tmp_path):
    from custodia.sources.xlsx import read_workbooks

    raw = spark.read.parquet(f"{sf001}/removal_records.parquet")
    table = published(releases.build_removals_frame(raw), "removals", ("arrow", "sheets"), ["departed_date", "file_original", "row_original"], str(tmp_path))
    folder = next(tmp_path.glob("run=*"))
    from custodia.sources.tables import read_arrow_ipc
    assert read_arrow_ipc(spark, str(folder / "removals.arrow"), table.schema).exceptAll(table).isEmpty()
    cells = {row.row_number: row.cells for row in read_workbooks(spark, str(folder / "removals.xlsx")).collect()}
    assert len(cells) == table.count() + 1 and all(len(name) <= 32 for name in cells[1])
    dates = [cells[i][cells[1].index("departed_date")] for i in range(2, len(cells) + 1)]
    assert [x for x in dates if x] == sorted(x for x in dates if x)
