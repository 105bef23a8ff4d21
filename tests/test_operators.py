"""Hand-built boundary cases for the operators, independent of the generated tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from custodia.functions.names import shorten_names, snake_case
from custodia.functions.titles import parse_contract_title, parse_inspection_title, parse_slash_date
from custodia.operators import quality as q
from custodia.operators.episodes import flag_episodes, flag_near_neighbours, flag_same_key

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)
H = dt.timedelta(hours=1)
US = dt.timedelta(microseconds=1)
EVENTS = "person string, ts timestamp_ntz, row int"


def _episodes(spark, rows, bucket_hours=None):
    df = spark.createDataFrame(rows, EVENTS)
    out = flag_episodes(df, "person", "ts", [F.col("row")], 24.0)
    return {r["row"]: (r["duplicate_episode_identifier"], r["duplicate_episode_first"], r["duplicate_likely"],
                       r["duplicate_drop_row"]) for r in out.collect()}


def test_episode_gap_is_strictly_over_24_hours(spark):
    rows = [("a", T0, 1), ("a", T0 + 24 * H, 2), ("a", T0 + 48 * H + US, 3), ("a", None, 4), ("a", None, 5)]
    got = _episodes(spark, rows)
    assert got[1] == (1, True, True, False)
    assert got[2] == (1, False, True, True)       # exactly 24 h later: same episode
    assert got[3] == (2, True, False, False)      # 24 h and 1 microsecond: a new episode
    assert got[4] == (3, True, False, False)      # a null time opens its own episode
    assert got[5] == (4, True, False, False)


def test_episodes_chain_past_a_day_and_unknown_persons_stand_alone(spark):
    rows = [("b", T0 + i * 20 * H, i) for i in range(5)] + [(None, T0, 10), (None, T0, 11)]
    got = _episodes(spark, rows)
    assert {got[i][0] for i in range(5)} == {1}
    assert [got[i][1] for i in range(5)] == [True, False, False, False, False]
    assert got[10] == (1, True, None, False) and got[11] == (1, True, None, False)


def test_episodes_do_not_depend_on_where_buckets_begin(spark):
    """Gaps of 7, 24 and over 24 hours, numbered alike wherever they fall in the day."""
    from custodia.operators.episodes import sessionize

    hours = [7 * i for i in range(40)] + [303, 327, 351.5, 400, 400, 424]
    keyed = [(f"c{shift}", T0 + (h + shift) * H, i) for shift in range(0, 24, 5) for i, h in enumerate(hours)]
    out = sessionize(spark.createDataFrame(keyed, EVENTS), "person", "ts", [F.col("row")], 24.0)
    found: dict = {}
    for r in out.collect():
        found.setdefault(r["person"], []).append((r["row"], r["_episode"], r["_first"], r["_multi"]))
    firsts = {0: 1, 40: 2, 42: 3, 43: 4}  # row -> episode that it opens
    expected = [(i, sum(row <= i for row in firsts), i in firsts, i != 42) for i in range(len(hours))]
    assert len(found) == 5 and all(sorted(rows) == expected for rows in found.values())


def test_episode_plan_reads_rows_twice(spark, sf001):
    from custodia.plans.arrests import arrest_episodes

    plan = arrest_episodes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") <= 3 and plan.count("Exchange ") <= 4


def test_no_window_holds_a_whole_person(spark):
    """Stays of one person are counted with partial sums."""
    from custodia.operators.spells import rollup_spells

    rows = [(f"s{i % 20}", "p", T0 + i * H, None, "F", i) for i in range(40)] + [("s99", None, T0, None, "F", 99)]
    stints = spark.createDataFrame(rows, "stay string, person string, start timestamp_ntz, end timestamp_ntz, code string, row int")
    out = rollup_spells(stints, "stay", "person", "start", "end", ["row"], ["start"], code="code", carry_exclude=["end", "code"])
    assert "Window" not in out._jdf.queryExecution().executedPlan().toString()
    assert {(r["stay"], r["person"], r["n_stints"], r["n_stays"]) for r in out.collect()} == {
        *[(f"s{i}", "p", 2, 20) for i in range(20)], ("s99", None, 1, 1)}


def test_near_neighbours_are_inclusive(spark):
    rows = [("a", T0, 1), ("a", T0 + 24 * H, 2), ("a", T0 + 60 * H, 3), ("a", None, 4), (None, T0, 5)]
    df = spark.createDataFrame(rows, EVENTS)
    got = {r["row"]: r["duplicate_likely"] for r in
           flag_near_neighbours(df, "person", "ts", [F.col("row")], 24.0).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: None}


def test_same_key_flags_every_row_of_a_repeat(spark):
    rows = [("a", T0, 1), ("a", T0, 2), ("a", T0 + H, 3), ("a", None, 4), ("a", None, 5), (None, T0, 6), (None, T0, 7)]
    df = spark.createDataFrame(rows, EVENTS)
    got = {r["row"]: r["repeated"] for r in flag_same_key(df, "person", ["ts"], out="repeated").collect()}
    assert got == {1: True, 2: True, 3: False, 4: True, 5: True, 6: None, 7: None}


def test_titles_and_dates(spark):
    # Titles below are made up for the test.
    df = spark.createDataFrame([("Tri-County Jail - Elmtown, TX",), ("  Plain   Name  ",),
                                ("2021 North Hold, Elm City, OR - Sept. 5-7, 2021",), ("no pattern",)], "t string")
    c = parse_contract_title(F.col("t"))
    i = parse_inspection_title(F.col("t"))
    rows = df.select(c["facility"].alias("f"), c["city"].alias("c"), c["state"].alias("s"),
                     i["facility"].alias("i_f"), i["date"].alias("i_d")).collect()
    assert (rows[0]["f"], rows[0]["c"], rows[0]["s"]) == ("Tri", "Elmtown", "TX")
    assert (rows[1]["f"], rows[1]["c"], rows[1]["s"]) == ("Plain Name", None, None)
    assert (rows[2]["i_f"], rows[2]["i_d"]) == ("North Hold", dt.date(2021, 9, 5))
    assert rows[3]["i_f"] is None and rows[3]["i_d"] is None


def test_slash_dates_are_lenient(spark):
    df = spark.createDataFrame([(" 3/4/2024 ",), ("12/31/2023",), ("2/30/2024",), ("junk",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_slash_date(F.col("t"))).collect()]
    assert got == [dt.date(2024, 3, 4), dt.date(2023, 12, 31), None, None, None]


def test_rule_levels_fraction_and_count(spark):
    df = spark.createDataFrame([(i, "x" if i < 3 else "ok") for i in range(1000)], "i int, v string")
    rules = [q.in_set("v", ["ok"], 0.001, 0.01, name="fraction"), q.in_set("v", ["ok"], 1, 5, name="count"),
             q.in_set("v", ["ok"], 1, 3, name="count stop"), q.not_null("missing_column", 0.1, 0.2),
             q.unique(["v"], 1, 1001, name="unique")]
    got = {r["rule"]: (r["units"], r["failed"], r["status"]) for r in q.validate(df, rules).collect()}
    assert got["fraction"] == (1000, 3, "warn")
    assert got["count"] == (1000, 3, "warn")
    assert got["count stop"] == (1000, 3, "stop")
    assert got["missing_column not null"] == (0, 0, "skipped")
    assert got["unique"] == (1000, 1000, "warn")


def test_names():
    assert snake_case("Detainer Prepare Date") == "detainer_prepare_date"
    assert snake_case("Año  de Nacimiento") == "ano_de_nacimiento"
    assert snake_case("2nd Try!") == "x2nd_try"
    assert snake_case("***") == "x"
    names = ["initial_bond_set_amount_lowest_seen", "initial_bond_set_amount_lowest_seen_2",
             "a" * 40, "A" * 40, "short"]
    short = shorten_names(names)
    assert all(len(s) <= 32 for s in short)
    assert len({s.lower() for s in short}) == len(short)
    assert short[-1] == "short"


def test_blank_and_redacted_cells(spark):
    from custodia.functions.text import is_blank, is_redacted, is_uninformative

    # Cell values below are made up for the test, including redaction-like markers.
    cells = [None, "", "   ", " NA ", "\u00a0NA\u00a0\t", "na", "N A", "(B)(6)", "b(7)C", "x b( 6)", "B(x)", "Texas"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = df.select(is_blank(F.col("c")).alias("b"), F.coalesce(is_redacted(F.col("c")), F.lit(False)).alias("r"),
                    is_uninformative(F.col("c"), True).alias("u")).collect()
    assert [r["b"] for r in got] == [True, True, True, True, True, False, False, False, False, False, False, False]
    assert [r["r"] for r in got] == [False, False, False, False, False, False, False, True, True, False, False, False]
    assert [r["u"] for r in got] == [True] * 5 + [False, False, True, True, False, False, False]


def test_stays_shuffle_the_order_of_a_stint_twice_at_most(spark):
    from custodia.operators.spells import rollup_spells

    stints = spark.createDataFrame(
        [("s", "p", 1, "2024-01-01 00:00:00", "2024-01-03 00:00:00", "A", "x"), ("s", "p", 2, "2024-01-03 00:00:00", "2024-01-09 00:00:00", "B", None),
         ("s", "p", 3, "2024-01-09 00:00:00", "2024-01-10 00:00:00", "A", None), ("t", "p", 4, None, None, None, "y")],
        "stay string, person string, row int, start string, end string, code string, note string")
    stints = stints.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("start", "end")})
    out = rollup_spells(stints, "stay", "person", "start", "end", ["row"], ["code"], carry_exclude=["start", "end"], code="code", min_cols=[])
    found = {r["stay"]: (r["note"], r["n_stints"], r["n_stays"], r["detention_facility_codes_all"], r["code_first"], r["code_longest"], r["code_last"])
             for r in out.collect()}
    assert found == {"s": (None, 3, 2, "A; B; A", "A", "B", "A"), "t": ("y", 1, 2, None, None, None, None)}
    narrow = rollup_spells(stints.drop("person", "note"), "stay", "person", "start", "end", ["row"], ["code"], carry_exclude=["start", "end"], code="code")
    plan = narrow._jdf.queryExecution().executedPlan().toString()
    assert "partial_collect_list" in plan and "partial_m" not in plan


def test_first_rows_settle_only_what_one_cell_can(spark):
    from custodia.operators.clean import clean_release, open_columns

    # Rows made up for the test: blank, redacted, null and midnight cells at first, and others that only the last row has.
    late = "if(id = 99, {}, {})"
    rows = spark.range(0, 100, 1, 4).selectExpr(
        "id", "'x' as told", "'b(6), b(7)c' as redacted", "cast(null as double) as missing", late.format("'x'", "' NA '") + " as late_text",
        "timestamp_ntz'2024-01-01 08:00:00' as timed", "if(id = 0, null, timestamp_ntz'2024-01-01 00:00:00') as day",
        late.format("timestamp_ntz'2024-01-01 08:00:00'", "timestamp_ntz'2024-01-01 00:00:00'") + " as late_time",
        "cast(null as timestamp_ntz) as no_time", late.format("1", "null") + " as late_number")
    assert open_columns(rows, 10) == ["redacted", "missing", "late_text", "day", "late_time", "no_time", "late_number"]
    assert open_columns(rows.limit(0), 10) == rows.columns
    for df in (rows, rows.limit(0), rows.select("id", "told")):
        whole, quick = clean_release(df, protect=["no_time"]), clean_release(df, protect=["no_time"], first_rows=10)
        assert quick.schema == whole.schema and quick.collect() == whole.collect()
