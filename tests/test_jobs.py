"""Jobs over the generated tables: laws, tolerances, round trips, streaming and plan shape."""

from __future__ import annotations

import datetime as dt
import os
import re
import random
import tempfile
import threading
import zipfile

import pyarrow.ipc as ipc
import pytest
from pyspark.sql import functions as F

from custodia.operators import quality as q
from custodia.plans import arrests, detention, histories, rules, sheets
from custodia.sources.tables import read_table
from custodia.streaming.jobs import arrest_episode_stream, same_day_encounter_stream


def test_private_keys_follow_their_laws(spark, sf001):
    out = arrests.fill_unknown_person_keys(spark, sf001)
    raw = read_table(spark, sf001, "arrest_records")
    joined = out.join(raw, ["file_original", "sheet_original", "row_original"])
    assert joined.where(F.col("anonymized_identifier").isNotNull()
                        & (F.col("person_key") != F.col("anonymized_identifier"))).count() == 0
    private = joined.where(F.col("anonymized_identifier").isNull())
    assert private.select("person_key").distinct().count() == private.count()
    real = raw.select(F.col("anonymized_identifier").alias("person_key")).distinct()
    assert private.join(real, "person_key").count() == 0


def test_distinct_persons_within_five_percent(spark, sf001):
    approx = detention.distinct_persons_per_facility(spark, sf001)
    s = read_table(spark, sf001, "detention_stints").where(F.col("anonymized_identifier").isNotNull())
    exact = s.groupBy("detention_facility_code", F.trunc(F.to_date("book_in_date_time"), "month").alias("month")).agg(
        F.count_distinct("anonymized_identifier").alias("exact"), F.count(F.lit(1)).alias("n"))
    j = approx.join(exact, [approx["detention_facility_code"].eqNullSafe(exact["detention_facility_code"]),
                            approx["month"].eqNullSafe(exact["month"])])
    assert j.count() == exact.count() == approx.count()
    assert j.where(F.abs(F.col("persons") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    assert j.where(F.col("n_stints") != F.col("n")).count() == 0


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    q = {r["detention_facility_code_first"]: r for r in detention.length_of_stay_quantiles(spark, sf001).collect()}
    stays = detention._completed_stays(spark, sf001).select("detention_facility_code_first", "length_days").collect()
    by_code: dict = {}
    for r in stays:
        by_code.setdefault(r[0], []).append(r[1])
    for code, values in by_code.items():
        values.sort()
        n = len(values)
        assert q[code]["n_stays"] == n
        for p, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            got = q[code][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (code, col)
            assert min(abs(r - p * n) for r in ranks) <= max(1.0, 0.01 * n) + 1


def _split_shuffled(spark, root, table, parts):
    folder = tempfile.mkdtemp(prefix="custodia-stream-src-")
    df = read_table(spark, root, table).withColumn("_part", (F.rand(7) * parts).cast("int"))
    order = list(range(parts))
    random.Random(3).shuffle(order)
    for i, p in enumerate(order):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"in-{i:03d}"))
    flat = tempfile.mkdtemp(prefix="custodia-stream-flat-")
    for i in range(parts):
        sub = os.path.join(folder, f"in-{i:03d}")
        for name in sorted(os.listdir(sub)):
            if name.endswith(".parquet"):
                os.link(os.path.join(sub, name), os.path.join(flat, f"{i:03d}-{name}"))
    return flat


def test_streamed_episodes_equal_the_batch_result(spark, sf001):
    source = _split_shuffled(spark, sf001, "arrest_records", 4)
    store = tempfile.mkdtemp(prefix="custodia-stream-store-")
    cols = ["unique_identifier", "duplicate_episode_identifier", "duplicate_episode_first", "duplicate_likely",
            "duplicate_drop_row", "file_original", "sheet_original", "row_original"]
    streamed = arrest_episode_stream(spark, source, buckets=8, store=store, files_per_batch=1)
    batch = arrests.arrest_episodes(spark, sf001).select(*cols)
    assert streamed.select(*cols).exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed.select(*cols)).count() == 0
    again = arrest_episode_stream(spark, source, buckets=8, store=store, files_per_batch=1)
    assert again.count() == batch.count()


def test_streamed_same_day_flags_equal_the_batch_result(spark, sf001):
    from custodia.plans.releases import same_day_repeats

    source = _split_shuffled(spark, sf001, "encounter_records", 3)
    streamed = same_day_encounter_stream(spark, source, buckets=4, files_per_batch=1)
    batch = same_day_repeats(spark, sf001).where(F.col("source") == "encounter_records").select(
        F.col("file").alias("file_original"), F.col("sheet").alias("sheet_original"),
        F.col("row").alias("row_original"), "repeated")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def _in_folders(spark, root, *tables):
    """Copies of tables of which each is a folder of several files."""
    folder = tempfile.mkdtemp(prefix="custodia-folders-")
    for table in tables:
        read_table(spark, root, table).repartition(3).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_arrests_stream_from_a_table_of_several_files(spark, sf001):
    from custodia.streaming.jobs import streaming_arrest_episodes

    streamed = streaming_arrest_episodes(spark, _in_folders(spark, sf001, "arrest_records"))
    batch = arrests.arrest_episodes(spark, sf001).select(*streamed.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_encounters_stream_from_a_table_of_several_files(spark, sf001):
    from custodia.plans.releases import same_day_repeats
    from custodia.streaming.jobs import streaming_same_day_encounters

    streamed = streaming_same_day_encounters(spark, _in_folders(spark, sf001, "encounter_records"))
    batch = same_day_repeats(spark, sf001).where("source = 'encounter_records'").selectExpr(
        "file as file_original", "sheet as sheet_original", "row as row_original", "repeated")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_export_chunks_cut_at_the_row_limit(spark, sf001):
    from custodia.operators.numbering import assign_chunks

    s = read_table(spark, sf001, "detention_stints")
    order = [F.col(c) for c in ("file_original", "sheet_original", "row_original")]
    counts = {r["chunk"]: r["count"] for r in assign_chunks(s, order, rows=1000).groupBy("chunk").count().collect()}
    n = s.count()
    assert sum(counts.values()) == n
    assert all(v == 1000 for k, v in counts.items() if k < max(counts))
    assert max(counts) == -(-n // 1000)


def test_listing_items_keep_repeats_and_missing_links(spark, sf001):
    items = sheets.extract_listing_items(spark, sf001)
    pages = read_table(spark, sf001, "listing_pages").select("url", "html").collect()
    expected = sum(p["html"].count('class="usa-collection__item"') for p in pages)
    assert items.count() == expected
    assert items.where(F.col("title").isNull()).count() == 0


def test_plans_avoid_cartesian_products_and_python_in_hot_paths(spark, sf001):
    for q in (arrests.arrest_episodes, detention.stint_duplicate_flags, detention.stay_rollup):
        plan = q(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_arrow_ipc_round_trip_and_file_listing(spark, data_dir):
    from custodia.sources.tables import list_release_files, read_arrow_ipc
    from custodia.sources.writers import write_arrow_ipc

    root = os.path.join(data_dir, "sf0.001")
    df = read_table(spark, root, "encounter_records")
    folder = tempfile.mkdtemp(prefix="custodia-ipc-")
    written = write_arrow_ipc(df.repartition(3), folder).collect()
    assert sum(r["rows"] for r in written) == df.count()
    back = read_arrow_ipc(spark, folder, df.schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    listed = list_release_files(spark, folder, r"^part-.*\.arrow$").collect()
    assert len(listed) == len(written)
    assert all(r["label"] == r["file_name"][:-len(".arrow")] for r in listed)


def test_small_column_operators(spark):
    from custodia.operators.clean import clean_names, filter_rows, select_columns, sort_rows, tag_source
    from custodia.operators.grouping import flag_membership
    from custodia.operators.numbering import number_source_rows

    df = spark.createDataFrame([(1, "a", None), (2, "b", True), (3, None, False)], "`Row ID` int, `Row-ID` string, ok boolean")
    named = clean_names(df)
    assert named.columns == ["row_id", "row_id_2", "ok"]
    assert filter_rows(named, F.col("ok")).count() == 1
    assert select_columns(named, keep=["row_id", {"name": "row_id_2"}], drop_prefix="row").columns == ["name"]
    assert [r[0] for r in sort_rows(named, ["row_id_2"]).collect()] == [3, 1, 2]
    tagged = tag_source(named, "f.xlsx", "S1")
    numbered = number_source_rows(tagged, [F.col("row_id")])
    assert [r["row_original"] for r in numbered.orderBy("row_id").collect()] == [8, 9, 10]
    kept = spark.createDataFrame([("a",), (None,)], "row_id_2 string")
    flags = {r["row_id"]: r["is_member"] for r in flag_membership(named, kept, ["row_id_2"]).collect()}
    assert flags == {1: True, 2: False, 3: True}


def test_a_replayed_batch_adds_no_rows(spark, sf001):
    from custodia.operators.episodes import flag_same_key
    from custodia.streaming.incremental import BUCKET, BucketedRecompute, person_bucket

    prov = ["file_original", "sheet_original", "row_original"]

    def bucket_of(df):
        return person_bucket(F.col("unique_identifier"), [F.col(c) for c in prov], 4)

    def transform(df):
        return flag_same_key(df, "unique_identifier", ["event_date"], out="repeated").select(*prov, "repeated", BUCKET)

    rows = read_table(spark, sf001, "encounter_records")
    handler = BucketedRecompute(tempfile.mkdtemp(prefix="custodia-replay-"), transform, bucket_of)
    handler(rows, 0)
    handler(rows, 0)
    current = handler.current(spark)
    assert current.count() == rows.count()
    assert current.select(*prov).distinct().count() == rows.count()


def test_zip_members_are_expanded(spark):
    from custodia.sources.tables import scan_zip_members

    folder = tempfile.mkdtemp(prefix="custodia-zip-")
    # A made-up bundle: two workbook members, a lock file and a text file.
    with zipfile.ZipFile(os.path.join(folder, "bundle.zip"), "w") as z:
        z.writestr("fy2012/arrests-a.xlsx", b"first")
        z.writestr("fy2013/arrests-b.xlsx", b"second")
        z.writestr("fy2013/~$arrests-b.xlsx", b"lock")
        z.writestr("readme.txt", b"text")
    rows = sorted((r["member"], bytes(r["content"])) for r in scan_zip_members(spark, folder).collect())
    assert rows == [("fy2012/arrests-a.xlsx", b"first"), ("fy2013/arrests-b.xlsx", b"second")]


def _workbook_with_shared_strings(path):
    """A made-up workbook written by hand: shared strings, a skipped cell, a boolean, a serial
    date and a second sheet, in the 1904 date system."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><workbookPr date1904="1"/>'
                   '<sheets><sheet name="First" sheetId="1" r:id="rId1"/><sheet name="Second" sheetId="2" '
                   'r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>Name</t></si><si><r><t>Ri</t></r>'
                   '<r><t>ch</t></r></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
                   '<row r="3"><c r="A3" t="b"><v>1</v></c><c r="B3"><v>45207.5</v></c>'
                   '<c r="D3" t="inlineStr"><is><t>x &amp; y</t></is></c><c r="E3"/></row>'
                   '</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData><row r="2">'
                   '<c r="B2" t="str"><v>only</v></c></row></sheetData></worksheet>')


def test_workbooks_read_back_as_cells(spark):
    import pandas as pd

    from custodia.sources.writers import write_workbook
    from custodia.sources.xlsx import read_workbooks

    folder = tempfile.mkdtemp(prefix="custodia-xlsx-")
    frame = pd.DataFrame({"Case ID": ["000123", None, "b(6), b(7)c"], "Amount": [1.5, None, 7.0],
                          "Flag": [True, False, None]})
    write_workbook(frame, os.path.join(folder, "written.xlsx"), "Sheet 1")
    _workbook_with_shared_strings(os.path.join(folder, "handmade.xlsx"))
    with open(os.path.join(folder, "~$written.xlsx"), "wb") as fh:
        fh.write(b"lock")
    got = {(r["file_name"], r["sheet_name"], r["row_number"]): (r["cells"], r["epoch_1904"])
           for r in read_workbooks(spark, folder).collect()}
    assert got[("written.xlsx", "Sheet 1", 1)] == (["Case ID", "Amount", "Flag"], False)
    assert got[("written.xlsx", "Sheet 1", 2)][0] == ["000123", "1.5", "TRUE"]
    assert got[("written.xlsx", "Sheet 1", 3)][0] == [None, None, "FALSE"]
    assert got[("written.xlsx", "Sheet 1", 4)][0] == ["b(6), b(7)c", "7.0"]
    assert got[("handmade.xlsx", "First", 1)] == (["Name", None, "Rich"], True)
    assert got[("handmade.xlsx", "First", 3)][0] == ["TRUE", "45207.5", None, "x & y"]
    assert got[("handmade.xlsx", "Second", 2)][0] == [None, "only"]
    assert len(got) == 7


def test_rows_are_put_into_cells_by_distinct_value(monkeypatch):
    import pyarrow as pa

    from custodia.sources import writers

    columns = {"n": [1, None, 1, 1] * 50, "x": [0.5, float("nan"), None, 0.5] * 50, "t": ["a & <b>", None, " c\x01", ""] * 50,
               "b": [True, None, False, True] * 50, "l": [[1], None, [], [2]] * 50}
    batch = pa.RecordBatch.from_pydict(columns)
    expected = b"".join(map(writers._row, zip(*(column.to_pylist() for column in batch.columns))))
    made, cell = [], writers._cell
    monkeypatch.setattr(writers, "_cell", lambda value: made.append(value) or cell(value))
    assert writers._rows(batch.select(range(4))).to_pybytes().count(b"<row>") == 200 and len(made) < 20
    assert writers._rows(batch).to_pybytes() == expected


def test_writers_accept_file_uris(spark, data_dir):
    from custodia.sources.writers import write_arrow_ipc, write_sheets

    root = os.path.join(data_dir, "sf0.001")
    df = read_table(spark, root, "removal_records")
    folder = tempfile.mkdtemp(prefix="custodia-uri-")
    uri = "file:" + folder
    arrow = write_arrow_ipc(df, uri + "/ipc").collect()
    sheets_written = write_sheets(df, uri + "/xlsx", [F.col("row_original")], rows=100).collect()
    assert all(r["path"].startswith(uri) for r in arrow + sheets_written)
    assert sum(r["rows"] for r in arrow) == sum(r["rows"] for r in sheets_written) == df.count()
    assert len(os.listdir(os.path.join(folder, "ipc"))) == len(arrow)
    assert len(os.listdir(os.path.join(folder, "xlsx"))) == len(sheets_written)
    assert not os.path.exists("file:")


def test_structural_failures_cannot_be_accepted(spark):
    rows = spark.createDataFrame([("a", 1), ("a", None)], "stay_ID string, n int")
    folder = tempfile.mkdtemp(prefix="custodia-structure-")
    rules = [q.unique(["stay_ID"], 0.1, 0.2, name="one row per stay", structural=True), q.not_null("n", 0.1, 0.2)]
    with pytest.raises(q.RuleStop, match="one row per stay"):
        q.write_graded(rows, f"{folder}/a", rules, accepted={"one row per stay": 1.0, "n not null": 1.0})
    assert q.write_graded(rows, f"{folder}/b", rules[1:], accepted={"n not null": 0.5}).count() == 2
    for name, accepted in (("c", {}), ("d", {"n not null": 0.4}), ("e", None)):
        with pytest.raises(q.RuleStop, match="n not null"):
            q.write_graded(rows, f"{folder}/{name}", rules[1:], accepted=accepted)
    statuses = {r["rule"]: r["status"] for r in spark.read.parquet(f"{folder}/a.rules").collect()}
    assert statuses == {"one row per stay": "stop", "n not null": "stop"}


def test_imputation_rules_compare_value_sets(spark):
    states = spark.createDataFrame([("OHIO", "OHIO"), (None, "TEXAS"), (None, None)], "state string, filled string")
    report = q.validate(states, [q.fills_more("filled", "state", "fills"), q.same_values("filled", "state", "no new")]).collect()
    assert {r["rule"]: (r["units"], r["failed"], r["status"]) for r in report} == {"fills": (1, 0, "pass"), "no new": (2, 1, "stop")}


def test_rule_sets_find_planted_faults(spark, sf001):
    stints = detention.build_stints(spark, sf001)
    broken = stints.withColumn("book_out_date_time", F.col("book_in_date_time") - F.expr("INTERVAL 1 HOUR"))
    status = {r["rule"]: r["status"] for r in q.validate(broken, rules.stint_rules()).collect()}
    assert len(status) == 46 and status["book_in_date_time <= book_out_date_time"] == "stop"
    stays = detention.build_stays(spark, sf001)
    status = {r["rule"]: r["status"] for r in q.validate(stays.unionByName(stays), rules.stay_rules()).collect()}
    assert status["stay_ID unique"] == "stop" and status["n_stints at least 1"] == "pass"


def test_stints_pass_one_shuffle_for_minima_and_flags(spark, sf001):
    flagged = detention.flagged_stints(spark, sf001)
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_sheets_are_cut_from_sorted_files(spark):
    from custodia.sources.writers import cut_files, write_sheets

    assert cut_files([("a", 5), ("b", 1), ("c", 4)], 4) == {
        1: [("a", 0, 4)], 2: [("a", 4, 1), ("b", 0, 1), ("c", 0, 2)], 3: [("c", 2, 2)]}
    rows = spark.range(9_000).select((F.col("id") * 7 % 9_000).alias("n"), F.timestamp_seconds("id").alias("at"))
    written = write_sheets(rows, tempfile.mkdtemp(prefix="custodia-sheets-"), [F.col("n").desc()], rows=4_000)
    assert "Exchange" not in written._jdf.queryExecution().executedPlan().toString()
    found, sizes = [], []
    for r in sorted(written.collect()):
        with zipfile.ZipFile(r["path"]) as z:
            numbers = re.findall(rb"<row><c><v>(\d+)</v>", z.read("xl/worksheets/sheet1.xml"))
        found += map(int, numbers)
        sizes.append((len(numbers), r["rows"]))
    assert sizes == [(4_000, 4_000), (4_000, 4_000), (1_000, 1_000)] and found == list(range(8_999, -1, -1))
    assert write_sheets(rows.limit(0), tempfile.mkdtemp(prefix="custodia-sheets-"), [F.col("n")]).collect() == []


def test_stays_with_a_key_come_from_one_shuffle(spark, data_dir):
    stays = histories.known_stays(spark, os.path.join(data_dir, "sf0.001"))
    plan = stays._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange (\w+\(\w+)", plan) == ["hashpartitioning(stay_ID"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stays_with_a_key_are_those_of_the_rollup(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    stays = detention.keyed_stay_times(spark, root)
    rolled_up = detention.stay_rollup(spark, root).where("stay_ID is not null").select(*stays.columns)
    assert stays.count() == rolled_up.count() and stays.exceptAll(rolled_up).count() == 0


def test_stints_of_a_person_and_month_are_dealt_to_one_task(spark):
    times = [dt.datetime(2024, 3, day, 8) for day in range(1, 21)]
    rows = [("p1", t, f"F{t.day}", f"p1_{t}_F{t.day}", "f", "s", t.day) for t in times]
    stints = spark.createDataFrame(rows, "anonymized_identifier string, book_in_date_time timestamp_ntz, detention_facility_code string, "
                                         "stint_ID string, file_original string, sheet_original string, row_original int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # which would join such small partitions
    try:
        assert detention.gather_bookings(stints).select(F.spark_partition_id()).distinct().count() == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
