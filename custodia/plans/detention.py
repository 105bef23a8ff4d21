"""Detention stints and stays: keys, bond minima, duplicate flags, roll-up and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.functions.keys import composite_key, ts_text
from custodia.functions.timecalc import MICROS_PER_DAY, micros_between, month_start
from custodia.operators import quality as q
from custodia.operators.clean import clean_release, null_sentinels, truncate_to_int
from custodia.operators.dedupe import SPREAD, descending, exact_repeat_groups, flag_not_kept, spread_key
from custodia.operators.lookup import conflicting_keys, first_rows_in_stored_order, lookup_join
from custodia.operators.numbering import assign_chunks, global_row_id
from custodia.operators.spells import CENSOR_AT, flag_first_last_longest, rollup_spells
from custodia.plans.outputs import published
from custodia.plans.rules import KNOWN_FAILURES, stay_input_rules, stay_rules, stint_rules
from custodia.sources.tables import read_table, read_table_in_stored_order

PROVENANCE = ["file_original", "sheet_original", "row_original"]
PERSON = "anonymized_identifier"
BOND_COLUMNS = ["initial_bond_set_amount", "initial_bond_set_date", "bond_posted_amount", "bond_posted_date"]
MINIMA = {
    "initial_bond_set_amount": "initial_bond_set_amount_lowest_seen",
    "initial_bond_set_date": "initial_bond_set_date_earliest_seen",
    "bond_posted_amount": "bond_posted_amount_lowest_seen",
    "bond_posted_date": "bond_posted_date_earliest_seen",
}
# Sort keys of the two-stage de-duplication, in order (nulls first, then provenance).
DEDUPE_ORDER = [
    "anonymized_identifier", "book_in_date_time", "detention_facility_code", "detention_release_reason",
    "stay_book_out_date", "stay_release_reason", "religion", "gender", "marital_status", "birth_year",
    "ethnicity", "entry_status", "aggravated_felon_yes_no", "bond_posted_date", "bond_posted_amount",
    "case_status", "case_category", "final_order_yes_no", "final_order_date", "case_threat_level",
    "book_in_criminality", "departed_date", "departure_country", "citizenship_country",
    "apprehension_final_program", "msc_charge",
]
# Columns that describe one stint rather than the stay or the person.
STINT_FACTS = ["detention_facility", "detention_facility_code", "book_in_date_time", "book_out_date_time"]
STINT_ONLY = ["detention_release_reason", "book_in_site", "book_in_aor", "stint_ID"]
LOCATION = ["city", "state", "county"]
GATHERED, DEALT = "_gathered", "_dealt"
# So many stints show of most columns that they are informative.
FIRST_ROWS = 1_000


# ---------------------------------------------------------------- keys, minima, flags

def with_keys(stints: DataFrame, person: str = PERSON) -> DataFrame:
    """``stay_ID`` = person_stay-book-in; ``stint_ID`` = person_book-in_facility-code;
    times as ``yyyy-MM-dd HH:mm:ss``; null when any part is null."""
    return stints.withColumns({
        "stay_ID": composite_key(F.col(person), ts_text(F.col("stay_book_in_date_time"))),
        "stint_ID": composite_key(F.col(person), ts_text(F.col("book_in_date_time")),
                                  F.col("detention_facility_code")),
    })


def _identity() -> list[Column]:
    return [F.col(p) for p in PROVENANCE]


def gather_bookings(stints: DataFrame, person: str = PERSON) -> DataFrame:
    """Bring together a person's bookings of a month, with the added key ``GATHERED`` of their day and facility.

    Equal bookings, exact copies and same-day rebookings all lie within such a group, so the windows that
    look for them need no shuffle of their own.  Most stints of a stay do as well, so a roll-up sums them up before it
    shuffles them.  Bookings without a stint_ID stay with their person, and rows
    of unknown persons, which are compared with no other, are spread out."""
    keyed = F.col("stint_ID").isNotNull()
    apart = spread_key(F.col(person).isNotNull(), _identity())
    day = F.to_date("book_in_date_time")
    month = F.xxhash64(person, F.when(keyed, F.trunc(day, "month")), apart)
    booking = F.xxhash64(person, F.when(keyed, F.col("detention_facility_code")), F.when(keyed, day), apart)
    return stints.withColumn(DEALT, month).repartition(DEALT).withColumn(GATHERED, booking)


def gather_stays(stints: DataFrame, person: str = PERSON) -> DataFrame:
    """Bring together the stints of each stay, with the key ``GATHERED`` of their bookings.

    Exact copies and same-day rebookings are of one stay, so neither the windows that look for them nor the roll-up needs a
    shuffle of its own.  Stints without a stay_ID would all meet in one task, so leave them out first."""
    return stints.repartition("stay_ID").withColumn(GATHERED, F.xxhash64(person, "detention_facility_code", F.to_date("book_in_date_time")))


def gathered(stints: DataFrame) -> list[str]:
    """The keys of :func:`gather_bookings` or :func:`gather_stays`, if there are any: first a number that differs between most
    bookings, so that sorting by it first is quick."""
    return [c for c in (GATHERED, DEALT) if c in stints.columns]


def with_minima_and_flags(stints: DataFrame) -> DataFrame:
    """Bond minima and duplicate flags of keyed stints, in one shuffle."""
    return with_duplicate_flags(with_bond_minima(gather_bookings(stints))).drop(GATHERED, DEALT)


def with_bond_minima(stints: DataFrame, person: str = PERSON) -> DataFrame:
    """Lowest bond amounts and earliest bond dates per (person, stint_ID) on each row of a
    known person; unknown persons get nulls.  A null stint_ID groups on the person alone.

    One window over (person, stint_ID): a booking's rows, never a whole person."""
    present = {c: m for c, m in MINIMA.items() if c in stints.columns}
    known = F.col(person).isNotNull()
    keyed = stints.withColumn(SPREAD, spread_key(known, _identity()))
    w = Window.partitionBy(*gathered(stints), person, "stint_ID", SPREAD)
    return keyed.withColumns({m: F.when(known, F.min(c).over(w)) for c, m in present.items()}).drop(SPREAD)


def dedupe_order(df: DataFrame) -> list[Column]:
    return [F.col(c) for c in DEDUPE_ORDER if c in df.columns] + [F.col(p) for p in PROVENANCE]


def with_duplicate_flags(stints: DataFrame, person: str = PERSON, packed: bool = True) -> DataFrame:
    """Two-stage flags for known persons (rows are kept):

    1. among rows equal on everything but provenance and the raw bond columns, all but the
       first get ``duplicate_likely_bond``;
    2. among the survivors, per (person, facility, book-in day, stay), all but the last get
       ``duplicate_likely_sameday``.

    ``duplicate_drop_row`` is either flag and ``duplicate_likely`` equals it; for unknown
    persons the three flags are false and ``duplicate_likely`` is null.  Each stage is one window on
    fine-grained keys.  With ``packed`` the last one leaves rows of a person together, which packs them well where they are
    written; without it gathered rows are hardly sorted again.
    """
    known = F.col(person).isNotNull()
    ignore = set(PROVENANCE) | set(BOND_COLUMNS) | {"stay_ID", "stint_ID", *MINIMA.values()}
    # Person and book-in of the stay make its key, which tells nothing apart here, but names what :func:`gather_stays` deals by.
    group1 = [*gathered(stints), *(["stay_ID"] if gathered(stints) else []), *[c for c in stints.columns if c not in {*ignore, GATHERED, DEALT}]]
    order = dedupe_order(stints)
    flagged = flag_not_kept(stints, group1, order, "duplicate_likely_bond", _identity(), where=known)
    survivor = known & ~F.col("duplicate_likely_bond")
    group2 = [F.col(person), F.col("detention_facility_code"), F.to_date("book_in_date_time"), F.col("stay_ID")]
    group2 = [*group2, *gathered(stints)] if packed else [*gathered(stints), *group2]
    flagged = flag_not_kept(flagged, group2, order, "duplicate_likely_sameday", _identity(), last=True,
                            where=survivor)
    drop = F.col("duplicate_likely_bond") | F.col("duplicate_likely_sameday")
    return flagged.withColumns({
        "duplicate_drop_row": drop,
        "duplicate_likely": F.when(known, drop),
    })


def _raw_stints(spark: SparkSession, root: str) -> DataFrame:
    """Stints with the exact markers nulled and their stay and stint keys."""
    return with_keys(null_sentinels(read_table(spark, root, "detention_stints")))


def flagged_stints(spark: SparkSession, root: str) -> DataFrame:
    """Raw stints with keys, bond minima and the two-stage duplicate flags."""
    return with_minima_and_flags(_raw_stints(spark, root))


def surviving_stints(spark: SparkSession, root: str) -> DataFrame:
    """Stints of known persons that are not flagged for dropping: the input of every stay."""
    s = flagged_stints(spark, root)
    return s.where(F.col(PERSON).isNotNull() & ~F.col("duplicate_drop_row"))


def stint_and_stay_keys(spark: SparkSession, root: str) -> DataFrame:
    """Composite stay and stint keys for every stint."""
    return _raw_stints(spark, root).select("stay_ID", "stint_ID", *PROVENANCE)


def stint_bond_minima(spark: SparkSession, root: str) -> DataFrame:
    """Lowest bond amounts and earliest bond dates per stint key, on each row."""
    s = with_bond_minima(_raw_stints(spark, root))
    return s.select("stint_ID", *MINIMA.values(), *PROVENANCE)


def stint_duplicate_flags(spark: SparkSession, root: str) -> DataFrame:
    """Bond-only repeats and same-day rebookings, flagged without dropping."""
    return flagged_stints(spark, root).select(
        "duplicate_likely_bond", "duplicate_likely_sameday", "duplicate_drop_row", "duplicate_likely", *PROVENANCE)


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Surviving stint keys that occur more than once (null keys are one group)."""
    s = surviving_stints(spark, root)
    return s.groupBy("stint_ID").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)


def exact_repeat_rows(spark: SparkSession, root: str) -> DataFrame:
    """Groups of stints equal in every column but provenance, with the earliest copy."""
    s = read_table(spark, root, "detention_stints")
    return exact_repeat_groups(s, PROVENANCE, PROVENANCE)


def global_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense 1..N numbering of stints by provenance."""
    s = read_table(spark, root, "detention_stints").select(*PROVENANCE)
    return global_row_id(s, [F.col(c) for c in PROVENANCE]).select("row_id", *PROVENANCE)


def export_chunks(spark: SparkSession, root: str, rows: int = 1_000_000) -> DataFrame:
    """Chunk number and sheet label of every stint for workbook export (ordered by person,
    book-in with nulls last, then provenance)."""
    s = read_table(spark, root, "detention_stints").select(PERSON, "book_in_date_time", *PROVENANCE)
    order = [F.col(PERSON).asc_nulls_last(), F.col("book_in_date_time").asc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in PROVENANCE]]
    return assign_chunks(s, order, rows).select(*PROVENANCE, "chunk", "sheet_label")


# ---------------------------------------------------------------- facilities

def facilities_in_order(spark: SparkSession, root: str) -> DataFrame:
    return read_table_in_stored_order(spark, root, "facility_codes")


def facility_first_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first facility row per code in stored order (field office not carried)."""
    firsts = first_rows_in_stored_order(facilities_in_order(spark, root), "detention_facility_code")
    return firsts.select("detention_facility_code", "detention_facility", "city", "state", "county", "facility_type")


def facility_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Facility codes listed more than once, with the number of distinct attribute sets."""
    dim = read_table(spark, root, "facility_codes")
    return conflicting_keys(dim, "detention_facility_code", ["detention_facility", "city", "state", "county"])


def with_location(stints: DataFrame, facilities: DataFrame) -> DataFrame:
    """Attach city, state and county of each stint's facility (many-to-one lookup)."""
    return lookup_join(stints, facilities, "detention_facility_code", LOCATION)


def stints_with_location(spark: SparkSession, root: str) -> DataFrame:
    """Every stint once, with its facility's location."""
    s = read_table(spark, root, "detention_stints").select("detention_facility_code", *PROVENANCE)
    out = with_location(s, facility_first_rows(spark, root))
    return out.select("detention_facility_code", *LOCATION, *PROVENANCE)


def check_join_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Stint count before and after the facility lookup, counted in one job."""
    before = read_table(spark, root, "detention_stints").select(F.lit(1).alias("b"), F.lit(0).alias("a"))
    after = stints_with_location(spark, root).select(F.lit(0).alias("b"), F.lit(1).alias("a"))
    counts = before.unionByName(after).agg(F.sum("b").cast("long").alias("rows_before"),
                                           F.sum("a").cast("long").alias("rows_after"))
    return counts.withColumn("ok", F.col("rows_before") == F.col("rows_after"))


# ---------------------------------------------------------------- stays

def _stay_rows(spark: SparkSession, root: str) -> DataFrame:
    return surviving_stints(spark, root)


def first_last_stints(spark: SparkSession, root: str) -> DataFrame:
    """First and last stint of every stay."""
    s = flag_first_last_longest(_stay_rows(spark, root), "stay_ID", "book_in_date_time", "book_out_date_time",
                                PROVENANCE)
    return s.select("stay_ID", "first_stint", "last_stint", *PROVENANCE)


def longest_stint_per_stay(spark: SparkSession, root: str) -> DataFrame:
    """Longest stint of every stay (open stints end at the cut-off; ties to the later)."""
    s = flag_first_last_longest(_stay_rows(spark, root), "stay_ID", "book_in_date_time", "book_out_date_time",
                                PROVENANCE)
    return s.select("stay_ID", "longest_stint", *PROVENANCE)


def rollup(stints: DataFrame, censor_at: str = CENSOR_AT, person: str = PERSON, with_minima: bool = True,
           count_stays: bool = True) -> DataFrame:
    """Stay rows from surviving stints: counts, code sequence, bond minima over the stay,
    the last stint's person-level values and the first, longest and last stint facts.
    Without ``count_stays`` there is no ``n_stays``, for which stays are written and read again."""
    present_bonds = [c for c in BOND_COLUMNS if c in stints.columns]
    present_lowest = [m for m in MINIMA.values() if m in stints.columns]
    drop = [c for c in stints.columns if c.startswith("duplicate_") or c in LOCATION]
    s = stints.drop(*drop).withColumnRenamed(person, "unique_identifier")
    return rollup_spells(
        s, "stay_ID", "unique_identifier" if count_stays else None, "book_in_date_time", "book_out_date_time", PROVENANCE,
        stint_cols=[c for c in STINT_FACTS if c in s.columns], carry_exclude=STINT_ONLY,
        min_cols=(present_bonds + present_lowest) if with_minima else (), censor_at=censor_at,
    )


def stay_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One row per stay rolled up from its surviving stints."""
    return rollup(_stay_rows(spark, root))


STAY_TIMES = [PERSON, "stay_ID", "detention_facility_code", "book_in_date_time", "book_out_date_time", "stay_release_reason", *PROVENANCE]


def stay_times(spark: SparkSession, root: str) -> DataFrame:
    """The stays of :func:`stay_rollup` with only their times, facilities and release reason, so that reports on these carry nothing else."""
    return rollup(_stay_rows(spark, root).select(*STAY_TIMES))


def keyed_stay_times(spark: SparkSession, root: str) -> DataFrame:
    """The rows of :func:`stay_times` that have a ``stay_ID``, without ``n_stays``, from one shuffle of the stints."""
    stints = _raw_stints(spark, root).where(F.col(PERSON).isNotNull() & F.col("stay_ID").isNotNull())
    return rollup(with_duplicate_flags(gather_stays(stints), packed=False).where(~F.col("duplicate_drop_row")).select(*STAY_TIMES), count_stays=False)


def stay_facility_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each stay's facility codes in stint order, repeats kept."""
    return stay_times(spark, root).select("stay_ID", "detention_facility_codes_all")


def stints_per_stay_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stints per stay and stays per person."""
    return stay_times(spark, root).select("stay_ID", "unique_identifier", "n_stints", "n_stays")


# ---------------------------------------------------------------- published tables

def build_stints_frame(stints: DataFrame, facilities: DataFrame) -> DataFrame:
    """The published stint table from raw stints and the facility dimension (stored order)."""
    cleaned = clean_release(stints, protect=PROVENANCE + [PERSON, "book_in_date_time", "stay_book_in_date_time",
                                                          "detention_facility_code"], first_rows=FIRST_ROWS)
    cleaned = truncate_to_int(cleaned, ["birth_year"])
    keyed = with_keys(cleaned)
    flagged = with_minima_and_flags(keyed)
    firsts = first_rows_in_stored_order(facilities, "detention_facility_code")
    located = with_location(flagged, firsts)
    front = [c for c in located.columns if c not in PROVENANCE]
    return located.select(*front, *PROVENANCE)


def build_stints(spark: SparkSession, root: str, formats=("sheets",)) -> DataFrame:
    """The published stint table with keys, bond minima, duplicate flags and facility location, as Parquet and in numbered
    sheets; a rule that stops ends the job."""
    stints = build_stints_frame(read_table(spark, root, "detention_stints"), facilities_in_order(spark, root))
    return published(stints, "detention_stints", formats, ["book_in_date_time", *PROVENANCE], rules=stint_rules(), accepted=KNOWN_FAILURES)


def build_stays_frame(published_stints: DataFrame, facilities: DataFrame, count_stays: bool = True) -> DataFrame:
    """The published stay table: roll-up of surviving stints plus location of the first,
    longest and last stint's facility.  Without ``count_stays`` there is no ``n_stays``, as in :func:`rollup`."""
    s = published_stints.where(F.col(PERSON).isNotNull() & ~F.col("duplicate_drop_row"))
    stays = rollup(s, count_stays=count_stays)
    firsts = first_rows_in_stored_order(facilities, "detention_facility_code")
    for tag in ("first", "longest", "last"):
        code = f"detention_facility_code_{tag}"
        side = firsts.select(F.col("detention_facility_code").alias(code), *[F.col(c).alias(f"{c}_{tag}") for c in LOCATION])
        stays = lookup_join(stays.withColumn("_code", F.col(code)), side.withColumnRenamed(code, "_code"), "_code",
                            [f"{c}_{tag}" for c in LOCATION]).drop("_code")
    return stays


def build_stays(spark: SparkSession, root: str) -> DataFrame:
    """One row per stay with first, longest and last stint facts and locations, from the written stints, as Parquet and in
    numbered sheets; a rule that stops ends the job."""
    stints = build_stints(spark, root, ())
    return published(build_stays_frame(stints, facilities_in_order(spark, root)), "detention_stays", ("sheets",), ["stay_book_in_date_time", "stay_ID"],
                     rules=stay_rules(), accepted=KNOWN_FAILURES, more=q.validate(stints, stay_input_rules()))


# ---------------------------------------------------------------- analytics over stays

FIRST_DAY, LAST_DAY = "2023-10-01", "2026-03-10"


def daily_population(stints: DataFrame, place: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Distinct people held at each value of ``place`` at the end of each day: ``(place, day, population)``, without zeros.

    A stint counts on day D when it started by D 23:59:59 and had not ended by then.  Each
    person's day ranges at a place are merged first, so that population is a sum of +1/-1
    changes; the changes per (place, day) form a small table whose running sum gives the
    population, and each constant run is expanded only into the days it covers.
    """
    s = stints.select(PERSON, place, "book_in_date_time", "book_out_date_time")
    end_of_day = F.expr("INTERVAL '23:59:59' HOUR TO SECOND")
    lo, hi = F.to_date(F.lit(first_day)), F.date_add(F.to_date(F.lit(last_day)), 1)

    def first_day_on_or_after(ts: Column) -> Column:
        shifted = ts - end_of_day
        d = F.to_date(shifted)
        return F.when(shifted == d.cast("timestamp_ntz"), d).otherwise(F.date_add(d, 1))

    start = F.greatest(first_day_on_or_after(F.col("book_in_date_time")), lo)
    stop = F.least(F.coalesce(first_day_on_or_after(F.col("book_out_date_time")), hi), hi)
    ranges = s.where(F.col("book_in_date_time").isNotNull()).select(
        PERSON, place, start.alias("d0"), stop.alias("d1")).where(F.col("d0") < F.col("d1"))
    # merge overlapping ranges of one person at one facility
    w = Window.partitionBy(PERSON, place).orderBy("d0", "d1")
    prior_end = F.max("d1").over(w.rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.withColumn("_new", F.coalesce(F.col("d0") > prior_end, F.lit(True)))
    ranges = ranges.withColumn("_grp", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = ranges.groupBy(PERSON, place, "_grp").agg(F.min("d0").alias("d0"), F.max("d1").alias("d1"))
    changes = merged.select(place, F.col("d0").alias("day"), F.lit(1).alias("delta")).unionByName(
        merged.select(place, F.col("d1").alias("day"), F.lit(-1).alias("delta")))
    per_day = changes.groupBy(place, "day").agg(F.sum("delta").alias("delta"))
    wf = Window.partitionBy(place).orderBy("day")
    runs = per_day.select(
        place, "day",
        F.sum("delta").over(wf.rowsBetween(Window.unboundedPreceding, 0)).alias("population"),
        F.lead("day").over(wf).alias("next_day"),
    ).where((F.col("population") > 0) & F.col("next_day").isNotNull())
    days = runs.select(place, "population",
                       F.explode(F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1))).alias("day"))
    return days.select(place, "day", F.col("population").cast("long").alias("population"))


def facility_daily_population(spark: SparkSession, root: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Distinct people held at each facility code at the end of each day."""
    return daily_population(_stay_rows(spark, root), "detention_facility_code", first_day, last_day)


def facility_transfer_flows(spark: SparkSession, root: str) -> DataFrame:
    """Moves between consecutive facilities within stays, counted per (from, to) pair."""
    s = _stay_rows(spark, root).select("stay_ID", PERSON, "detention_facility_code", "book_in_date_time",
                                        "book_out_date_time", *PROVENANCE)
    w = Window.partitionBy("stay_ID").orderBy("book_in_date_time", "book_out_date_time", *PROVENANCE)
    moves = s.select(PERSON, F.col("detention_facility_code").alias("to_code"),
                     F.lag("detention_facility_code").over(w).alias("from_code"),
                     F.row_number().over(w).alias("_pos")).where(F.col("_pos") > 1)
    return moves.groupBy("from_code", "to_code").agg(
        F.count(F.lit(1)).alias("n_moves"), F.count_distinct(PERSON).alias("n_persons"))


def _completed_stays(spark: SparkSession, root: str) -> DataFrame:
    st = stay_times(spark, root).where(F.col("book_out_date_time_last").isNotNull())
    days = micros_between(F.col("book_in_date_time_first"), F.col("book_out_date_time_last")) / F.lit(float(MICROS_PER_DAY))
    return st.withColumn("length_days", days)


def length_of_stay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of completed stay length per first facility."""
    st = _completed_stays(spark, root)
    return st.groupBy("detention_facility_code_first").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.percentile_approx("length_days", 0.5, 10000).alias("p50_days"),
        F.percentile_approx("length_days", 0.9, 10000).alias("p90_days"),
    )


def release_reasons_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Stays ended per month by the last stint's release reason, with mean length."""
    st = _completed_stays(spark, root)
    return st.groupBy(month_start(F.col("book_out_date_time_last")).alias("month"), "stay_release_reason").agg(
        F.count(F.lit(1)).alias("n_stays"), F.avg("length_days").alias("mean_days"))


def distinct_persons_per_facility(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct people booked into each facility per month, from HyperLogLog sketches that count small groups exactly."""
    s = read_table(spark, root, "detention_stints").select(PERSON, "detention_facility_code", "book_in_date_time")
    s = s.where(F.col(PERSON).isNotNull())
    return s.groupBy("detention_facility_code", month_start(F.col("book_in_date_time")).alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(PERSON, 14)).alias("persons"), F.count(F.lit(1)).alias("n_stints"))


# ---------------------------------------------------------------- older (legacy) rules

LEGACY_CENSOR_AT = "2025-07-28 23:59:59"


def with_lowest_bond_survivor(stints: DataFrame, person: str = PERSON, out: str = "likely_duplicate") -> DataFrame:
    """Older rule, per (person, stint_ID): the survivor is the last row holding the lowest
    non-null initial bond, or the last row when no bond is recorded; the others are flagged.
    Null for an unknown person.  One window over the booking's rows."""
    known = F.col(person).isNotNull()
    order = [F.col(c) for c in (person, "book_in_date_time", "detention_facility_code", *PROVENANCE)]
    keyed = stints.withColumn(SPREAD, spread_key(known, _identity()))
    w = Window.partitionBy(person, "stint_ID", SPREAD).orderBy(
        F.col("initial_bond_set_amount").asc_nulls_last(), *descending(order))
    return keyed.withColumn(out, F.when(known, F.row_number().over(w) > 1)).drop(SPREAD)


def build_legacy_stints(spark: SparkSession, root: str) -> DataFrame:
    """Stints flagged by the older lowest-bond rule."""
    s = with_lowest_bond_survivor(_raw_stints(spark, root))
    return s.select("stint_ID", "likely_duplicate", *PROVENANCE)


def build_legacy_stays(spark: SparkSession, root: str) -> DataFrame:
    """Older stay roll-up: lowest-bond survivors, facility code in the stint order, the last
    stint's bond values, and the 2025-07-28 cut-off for ranking open stints."""
    s = with_lowest_bond_survivor(_raw_stints(spark, root)).where(F.col("likely_duplicate") == F.lit(False))
    s = s.drop("likely_duplicate").withColumnRenamed(PERSON, "unique_identifier")
    return rollup_spells(
        s, "stay_ID", "unique_identifier", "book_in_date_time", "book_out_date_time",
        ["detention_facility_code", *PROVENANCE], stint_cols=STINT_FACTS, carry_exclude=STINT_ONLY,
        censor_at=LEGACY_CENSOR_AT,
    )


# ---------------------------------------------------------------- the same results in SQL (DuckDB)
# Independent formulations over the raw tables (registered as views under their names).

# Columns of the stint release, in file order.
STINT_COLUMNS = [
    "stay_book_in_date_time", "book_in_date_time", "detention_facility", "book_out_date_time",
    "stay_book_out_date_time", "detention_release_reason", "stay_book_out_date", "stay_release_reason", "religion",
    "gender", "marital_status", "ethnicity", "birth_country", "citizenship_country", "entry_status",
    "known_terrorist_yes_no", "msc_charge", "msc_sentence_days", "aggravated_felon_yes_no", "bond_posted_date",
    "bond_posted_amount", "case_status", "case_category", "final_order_yes_no", "case_threat_level",
    "departed_date", "departure_country", "initial_bond_set_amount", "initial_bond_set_date",
    "detention_facility_code", "birth_date", "birth_year", "book_in_criminality", "apprehension_final_program",
    "book_in_aor", "anonymized_identifier", "file_original", "sheet_original", "row_original",
]
_NUMERIC_OR_TIME = {"stay_book_in_date_time", "book_in_date_time", "book_out_date_time", "stay_book_out_date_time",
                    "stay_book_out_date", "msc_sentence_days", "bond_posted_date", "bond_posted_amount",
                    "departed_date", "initial_bond_set_amount", "initial_bond_set_date", "birth_year", "row_original"}
_TEXT = [c for c in STINT_COLUMNS if c not in _NUMERIC_OR_TIME]
_NULLED = ", ".join(f"CASE WHEN {c} IN ('b(6), b(7)c', 'b(6), b(7)C') THEN NULL ELSE {c} END AS {c}" for c in _TEXT)
_STAGE1 = ", ".join(c for c in STINT_COLUMNS if c not in set(PROVENANCE) | set(BOND_COLUMNS))
_ORDER_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in DEDUPE_ORDER if c in STINT_COLUMNS) + \
    ", file_original ASC NULLS FIRST, sheet_original ASC NULLS FIRST, row_original ASC NULLS FIRST"
_ORDER_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in DEDUPE_ORDER if c in STINT_COLUMNS) + \
    ", file_original DESC NULLS LAST, sheet_original DESC NULLS LAST, row_original DESC NULLS LAST"

STINT_KEYS_CTE = f"""
clean AS (SELECT * REPLACE ({_NULLED}) FROM detention_stints),
keyed AS (
  SELECT *,
    anonymized_identifier || '_' || strftime(stay_book_in_date_time, '%Y-%m-%d %H:%M:%S') AS stay_ID,
    anonymized_identifier || '_' || strftime(book_in_date_time, '%Y-%m-%d %H:%M:%S') || '_'
      || detention_facility_code AS stint_ID
  FROM clean
)"""

STINT_FLAGS_CTE = STINT_KEYS_CTE + f""",
s1 AS (SELECT *, row_number() OVER (PARTITION BY {_STAGE1} ORDER BY {_ORDER_ASC}) AS rn1 FROM keyed),
s2 AS (
  SELECT *, row_number() OVER (
      PARTITION BY anonymized_identifier, detention_facility_code, CAST(book_in_date_time AS DATE), stay_ID,
                   (anonymized_identifier IS NOT NULL AND rn1 = 1)
      ORDER BY {_ORDER_DESC}) AS rn2
  FROM s1
),
flags AS (
  SELECT *,
    anonymized_identifier IS NOT NULL AND rn1 > 1 AS duplicate_likely_bond,
    anonymized_identifier IS NOT NULL AND rn1 = 1 AND rn2 > 1 AS duplicate_likely_sameday
  FROM s2
),
surv AS (
  SELECT * FROM flags
  WHERE anonymized_identifier IS NOT NULL AND NOT duplicate_likely_bond AND NOT duplicate_likely_sameday
),
ord AS (
  SELECT *,
    row_number() OVER (PARTITION BY stay_ID ORDER BY book_in_date_time ASC NULLS FIRST,
                       book_out_date_time ASC NULLS FIRST, file_original, sheet_original, row_original) AS pos,
    count(*) OVER (PARTITION BY stay_ID) AS n,
    epoch_us(coalesce(book_out_date_time, TIMESTAMP '2026-03-10 23:59:59')) - epoch_us(book_in_date_time) AS len
  FROM surv
),
lng AS (
  SELECT stay_ID, pos AS longest_pos FROM (
    SELECT stay_ID, pos, row_number() OVER (PARTITION BY stay_ID ORDER BY len DESC, pos DESC) AS r
    FROM ord WHERE len IS NOT NULL) WHERE r = 1
)"""

STINT_AND_STAY_KEYS_SQL = f"WITH {STINT_KEYS_CTE} SELECT stay_ID, stint_ID, file_original, sheet_original, row_original FROM keyed"

STINT_BOND_MINIMA_SQL = f"""
WITH {STINT_KEYS_CTE}
SELECT stint_ID,
  CASE WHEN anonymized_identifier IS NOT NULL THEN min(initial_bond_set_amount) OVER w END
    AS initial_bond_set_amount_lowest_seen,
  CASE WHEN anonymized_identifier IS NOT NULL THEN min(initial_bond_set_date) OVER w END
    AS initial_bond_set_date_earliest_seen,
  CASE WHEN anonymized_identifier IS NOT NULL THEN min(bond_posted_amount) OVER w END
    AS bond_posted_amount_lowest_seen,
  CASE WHEN anonymized_identifier IS NOT NULL THEN min(bond_posted_date) OVER w END
    AS bond_posted_date_earliest_seen,
  file_original, sheet_original, row_original
FROM keyed WINDOW w AS (PARTITION BY anonymized_identifier, stint_ID)
"""

STINT_DUPLICATE_FLAGS_SQL = f"""
WITH {STINT_FLAGS_CTE}
SELECT duplicate_likely_bond, duplicate_likely_sameday,
  duplicate_likely_bond OR duplicate_likely_sameday AS duplicate_drop_row,
  CASE WHEN anonymized_identifier IS NULL THEN NULL ELSE duplicate_likely_bond OR duplicate_likely_sameday END
    AS duplicate_likely,
  file_original, sheet_original, row_original
FROM flags
"""

CHECK_UNIQUE_KEYS_SQL = f"""
WITH {STINT_FLAGS_CTE}
SELECT stint_ID, count(*) AS n_rows FROM surv GROUP BY stint_ID HAVING count(*) >= 2
"""

FIRST_LAST_STINTS_SQL = f"""
WITH {STINT_FLAGS_CTE}
SELECT stay_ID, pos = 1 AS first_stint, pos = n AS last_stint, file_original, sheet_original, row_original FROM ord
"""

LONGEST_STINT_PER_STAY_SQL = f"""
WITH {STINT_FLAGS_CTE}
SELECT ord.stay_ID, coalesce(ord.pos = lng.longest_pos, FALSE) AS longest_stint,
       file_original, sheet_original, row_original
FROM ord LEFT JOIN lng ON ord.stay_ID IS NOT DISTINCT FROM lng.stay_ID
"""

STAY_FACILITY_SEQUENCE_SQL = f"""
WITH {STINT_FLAGS_CTE}
SELECT stay_ID,
  CASE WHEN count(detention_facility_code) = count(*)
       THEN string_agg(detention_facility_code, '; ' ORDER BY pos) END AS detention_facility_codes_all
FROM ord GROUP BY stay_ID
"""

STAY_ROLLUP_CTE = STINT_FLAGS_CTE + """,
stays AS (
  SELECT o.stay_ID,
    max(CASE WHEN o.pos = o.n THEN o.anonymized_identifier END) AS unique_identifier,
    count(*) AS n_stints,
    CASE WHEN count(o.detention_facility_code) = count(*)
         THEN string_agg(o.detention_facility_code, '; ' ORDER BY o.pos) END AS detention_facility_codes_all,
    min(o.initial_bond_set_amount) AS initial_bond_set_amount,
    max(CASE WHEN o.pos = o.n THEN o.case_status END) AS case_status,
    max(CASE WHEN o.pos = o.n THEN o.gender END) AS gender,
    max(CASE WHEN o.pos = o.n THEN o.birth_year END) AS birth_year,
    max(CASE WHEN o.pos = o.n THEN o.stay_release_reason END) AS stay_release_reason,
    max(CASE WHEN o.pos = 1 THEN o.detention_facility_code END) AS detention_facility_code_first,
    max(CASE WHEN o.pos = l.longest_pos THEN o.detention_facility_code END) AS detention_facility_code_longest,
    max(CASE WHEN o.pos = o.n THEN o.detention_facility_code END) AS detention_facility_code_last,
    max(CASE WHEN o.pos = 1 THEN o.book_in_date_time END) AS book_in_date_time_first,
    max(CASE WHEN o.pos = l.longest_pos THEN o.book_out_date_time END) AS book_out_date_time_longest,
    max(CASE WHEN o.pos = o.n THEN o.book_out_date_time END) AS book_out_date_time_last
  FROM ord o LEFT JOIN lng l ON o.stay_ID IS NOT DISTINCT FROM l.stay_ID
  GROUP BY o.stay_ID
),
stays_n AS (
  SELECT s.*, p.n_stays FROM stays s
  LEFT JOIN (SELECT anonymized_identifier, count(DISTINCT stay_ID) AS n_stays FROM surv GROUP BY 1) p
    ON s.unique_identifier = p.anonymized_identifier
)"""

STAY_ROLLUP_SQL = f"""
WITH {STAY_ROLLUP_CTE}
SELECT stay_ID, unique_identifier, n_stints, n_stays, detention_facility_codes_all, initial_bond_set_amount,
       case_status, detention_facility_code_first, detention_facility_code_longest, detention_facility_code_last,
       book_in_date_time_first, book_out_date_time_longest, book_out_date_time_last
FROM stays_n
"""

STINTS_PER_STAY_COUNTS_SQL = f"""
WITH {STAY_ROLLUP_CTE}
SELECT stay_ID, unique_identifier, n_stints, n_stays FROM stays_n
"""

RELEASE_REASONS_MONTHLY_SQL = f"""
WITH {STAY_ROLLUP_CTE}
SELECT CAST(date_trunc('month', book_out_date_time_last) AS DATE) AS month, stay_release_reason,
       count(*) AS n_stays,
       avg((epoch_us(book_out_date_time_last) - epoch_us(book_in_date_time_first)) / 86400000000.0) AS mean_days
FROM stays_n WHERE book_out_date_time_last IS NOT NULL GROUP BY ALL
"""

FACILITY_TRANSFER_FLOWS_SQL = f"""
WITH {STINT_FLAGS_CTE},
moves AS (
  SELECT lag(detention_facility_code) OVER (PARTITION BY stay_ID ORDER BY pos) AS from_code,
         detention_facility_code AS to_code, anonymized_identifier, pos
  FROM ord
)
SELECT from_code, to_code, count(*) AS n_moves, count(DISTINCT anonymized_identifier) AS n_persons
FROM moves WHERE pos > 1 GROUP BY ALL
"""

FACILITY_DAILY_POPULATION_SQL = f"""
WITH {STINT_FLAGS_CTE},
days AS (SELECT CAST(d AS DATE) AS day
         FROM generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2026-03-10', INTERVAL 1 DAY) t(d))
SELECT detention_facility_code, day, count(DISTINCT anonymized_identifier) AS population
FROM surv JOIN days
  ON surv.book_in_date_time <= CAST(days.day AS TIMESTAMP) + INTERVAL '23:59:59'
 AND (surv.book_out_date_time IS NULL OR surv.book_out_date_time > CAST(days.day AS TIMESTAMP) + INTERVAL '23:59:59')
GROUP BY ALL
"""

GLOBAL_ROW_IDS_SQL = """
SELECT row_number() OVER (ORDER BY file_original, sheet_original, row_original) AS row_id,
       file_original, sheet_original, row_original
FROM detention_stints
"""

EXPORT_CHUNKS_SQL = """
SELECT file_original, sheet_original, row_original, CAST(ceil(pos / 1000000.0) AS INTEGER) AS chunk,
       'Sheet ' || CAST(CAST(ceil(pos / 1000000.0) AS INTEGER) AS VARCHAR) AS sheet_label
FROM (SELECT *, row_number() OVER (ORDER BY anonymized_identifier ASC NULLS LAST, book_in_date_time ASC NULLS LAST,
                                    file_original, sheet_original, row_original) AS pos
      FROM detention_stints)
"""

FACILITY_CODE_CONFLICTS_SQL = """
SELECT detention_facility_code, count(*) AS n_rows,
       count(DISTINCT {'f': detention_facility, 'c': city, 's': state, 'k': county}) AS n_variants
FROM facility_codes GROUP BY detention_facility_code HAVING count(*) >= 2
"""

_NON_PROVENANCE = ", ".join(c for c in STINT_COLUMNS if c not in PROVENANCE)
EXACT_REPEAT_ROWS_SQL = f"""
SELECT f.file_original AS first_file, f.sheet_original AS first_sheet, f.row_original AS first_row, n AS n_copies
FROM (
  SELECT min({{'file_original': file_original, 'sheet_original': sheet_original, 'row_original': row_original}})
           AS f, count(*) AS n
  FROM detention_stints GROUP BY {_NON_PROVENANCE} HAVING count(*) >= 2
)
"""

CHECK_JOIN_ROW_COUNT_SQL = """
SELECT rows_before, rows_after, rows_before = rows_after AS ok
FROM (SELECT count(*) AS rows_before FROM detention_stints),
     (SELECT count(*) AS rows_after FROM detention_stints s
        LEFT JOIN (SELECT DISTINCT detention_facility_code FROM facility_codes) f
        ON s.detention_facility_code = f.detention_facility_code)
"""

BUILD_LEGACY_STINTS_SQL = f"""
WITH {STINT_KEYS_CTE},
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY anonymized_identifier, stint_ID
      ORDER BY initial_bond_set_amount ASC NULLS LAST, anonymized_identifier DESC NULLS LAST,
               book_in_date_time DESC NULLS LAST, detention_facility_code DESC NULLS LAST,
               file_original DESC NULLS LAST, sheet_original DESC NULLS LAST, row_original DESC NULLS LAST) AS r
  FROM keyed
)
SELECT stint_ID, CASE WHEN anonymized_identifier IS NULL THEN NULL ELSE r > 1 END AS likely_duplicate,
       file_original, sheet_original, row_original
FROM ranked
"""

BUILD_LEGACY_STAYS_SQL = f"""
WITH {STINT_KEYS_CTE},
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY anonymized_identifier, stint_ID
      ORDER BY initial_bond_set_amount ASC NULLS LAST, anonymized_identifier DESC NULLS LAST,
               book_in_date_time DESC NULLS LAST, detention_facility_code DESC NULLS LAST,
               file_original DESC NULLS LAST, sheet_original DESC NULLS LAST, row_original DESC NULLS LAST) AS r
  FROM keyed
),
surv AS (SELECT * FROM ranked WHERE anonymized_identifier IS NOT NULL AND r = 1),
ord AS (
  SELECT *,
    row_number() OVER (PARTITION BY stay_ID ORDER BY book_in_date_time ASC NULLS FIRST,
                       book_out_date_time ASC NULLS FIRST, detention_facility_code ASC NULLS FIRST,
                       file_original, sheet_original, row_original) AS pos,
    count(*) OVER (PARTITION BY stay_ID) AS n,
    epoch_us(coalesce(book_out_date_time, TIMESTAMP '2025-07-28 23:59:59')) - epoch_us(book_in_date_time) AS len
  FROM surv
),
lng AS (
  SELECT stay_ID, pos AS longest_pos FROM (
    SELECT stay_ID, pos, row_number() OVER (PARTITION BY stay_ID ORDER BY len DESC, pos DESC) AS rr
    FROM ord WHERE len IS NOT NULL) WHERE rr = 1
)
SELECT o.stay_ID, count(*) AS n_stints,
  CASE WHEN count(o.detention_facility_code) = count(*)
       THEN string_agg(o.detention_facility_code, '; ' ORDER BY o.pos) END AS detention_facility_codes_all,
  max(CASE WHEN o.pos = l.longest_pos THEN o.detention_facility_code END) AS detention_facility_code_longest,
  max(CASE WHEN o.pos = o.n THEN o.initial_bond_set_amount END) AS initial_bond_set_amount
FROM ord o LEFT JOIN lng l ON o.stay_ID IS NOT DISTINCT FROM l.stay_ID
GROUP BY o.stay_ID
"""
