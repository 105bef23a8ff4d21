"""Properties over random inputs: episodes against a plain-Python brute force, and results
that do not depend on how the input is ordered or partitioned."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from custodia.operators.episodes import flag_episodes

T0 = dt.datetime(2024, 3, 1)
GAP = dt.timedelta(hours=24)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["p1", "p2", "p3", None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=24 * 60 * 8).map(lambda m: T0 + dt.timedelta(minutes=m))),
    ),
    min_size=1, max_size=40,
)


def brute_force(rows):
    """Episodes by walking each person's rows in order."""
    out = {}
    persons = {p for p, _, _ in rows if p is not None}
    for p in persons:
        mine = sorted([r for r in rows if r[0] == p], key=lambda r: (r[1] is None, r[1] or T0, r[2]))
        episode, prev, members = 0, None, []
        for _, ts, rid in mine:
            opens = prev is None or ts is None or prev[0] is None or ts - prev[0] > GAP
            if opens:
                episode += 1
            members.append((rid, episode, opens))
            prev = (ts,)
        sizes = {}
        for _, e, _ in members:
            sizes[e] = sizes.get(e, 0) + 1
        for rid, e, opens in members:
            likely = sizes[e] > 1
            out[rid] = (e, opens, likely, likely and not opens)
    for p, _, rid in rows:
        if p is None:
            out[rid] = (1, True, None, False)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy)
def test_episodes_match_brute_force_in_any_order(spark, raw):
    rows = [(p, ts, i) for i, (p, ts) in enumerate(raw)]
    df = spark.createDataFrame(rows, "person string, ts timestamp_ntz, rid int")
    want = brute_force(rows)
    for frame in (df, df.repartition(3).orderBy(F.rand(1))):
        got = {r["rid"]: (r["duplicate_episode_identifier"], r["duplicate_episode_first"], r["duplicate_likely"],
                          r["duplicate_drop_row"])
               for r in flag_episodes(frame, "person", "ts", [F.col("rid")], 24.0).collect()}
        assert got == want


def test_reports_on_stays_carry_only_the_columns_they_use(spark, sf001):
    from custodia.plans import detention

    narrow, whole = detention.stay_times(spark, sf001), detention.stay_rollup(spark, sf001)
    assert "religion" in whole.columns and "religion" not in narrow.columns
    assert narrow.exceptAll(whole.select(narrow.columns)).count() == 0 and narrow.count() == whole.count()


def test_outcomes_of_arrests_roll_stays_up_once(spark, sf001, monkeypatch):
    from custodia.plans import detention, followups

    calls, rollup = [], detention.rollup
    monkeypatch.setattr(detention, "rollup", lambda *args, **named: calls.append(1) or rollup(*args, **named))
    assert followups.arrest_outcomes(spark, sf001).where("stay_ID is not null").count() > 0
    assert len(calls) == 1


def test_histories_use_the_narrow_stays(spark, sf001, monkeypatch):
    from custodia.plans import detention, histories

    monkeypatch.delattr(detention, "stay_rollup")
    assert histories.known_stays(spark, sf001).columns == ["stay_ID", "unique_identifier", "started", "ended", "stay_release_reason"]
