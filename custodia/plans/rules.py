"""Rule sets of the published tables and the jobs that grade them.

Upper date bounds follow the clock (``current_date()``), lower bounds are fixed.  Rules whose
column a release does not carry are reported as skipped; required columns are checked
separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators import quality as q
from custodia.session import scratch_dir
from custodia.sources.tables import read_table
from custodia.sources.writers import write_parquet

# Domains of the coded columns, as released.
GENDERS = ["Male", "Female", "Unknown"]
YES_NO = ["YES", "NO"]
CRIMINALITY = ["1 Convicted Criminal", "2 Pending Criminal Charges", "3 Other Immigration Violator"]
THREAT_LEVELS = ["1", "2", "3", "NA"]
MARITAL_STATUSES = ["Divorced", "Married", "Separated", "Single", "Unknown", "Widowed"]
ETHNICITIES = ["Hispanic Origin", "Not of Hispanic Origin", "Unknown"]
FELON_LABELS = ["Both (drug and other agg felon convictions)", "Drugs", "Not an Aggravated Felon", "Other"]
CASE_STATUSES = [
    "ACTIVE",
    "0-Withdrawal Permitted - I-275 Issued",
    "3-Voluntary Departure Confirmed",
    "5-Title 50 Expulsion",
    "6-Deported/Removed - Deportability",
    "7-Died",
    "8-Excluded/Deported/Removed",
    "8-Excluded/Removed - Inadmissibility",
    "9-VR Witnessed",
    "10-USC Prosecution Case Closed",
    "A-Proceedings Terminated",
    "B-Relief Granted",
    "E-Charging Document Canceled by ICE",
    "L-Legalization - Permanent Residence Granted",
    "Z-SAW - Permanent Residence Granted",
]
CASE_CATEGORIES = [
    "[10] Visa Waiver Deportation / Removal",
    "[11] Administrative Deportation / Removal",
    "[12] Judicial Deportation / Removal",
    "[13] Section 250 Removal",
    "[14] Crewmen, Stowaways, S-Visa Holders, 235(c) Cases",
    "[15] Terrorist Court Case (Title 5)",
    "[16] Reinstated Final Order",
    "[17] USC Prosecution Case",
    "[1A] Voluntary Departure - Un-Expired and Un-Extended Departure Period",
    "[1B] Voluntary Departure - Extended Departure Period",
    "[1C] Expired Voluntary Departure Period - Referred to Investigation",
    "[2A] Deportable - Under Adjudication by IJ",
    "[2B] Deportable - Under Adjudication by BIA",
    "[3] Deportable - Administratively Final Order",
    "[5A] Referred for Investigation - No Show for Hearing - No Final Order",
    "[5B] Removable - ICE Fugitive",
    "[5C] Relief Granted - Withholding of Deportation / Removal",
    "[5D] Final Order of Deportation / Removal - Deferred Action Granted",
    "[5E] Relief Granted - Extended Voluntary Departure",
    "[5F] Unable to Obtain Travel Document",
    "[8A] Excludable / Inadmissible - Hearing Not Commenced",
    "[8B] Excludable / Inadmissible - Under Adjudication by IJ",
    "[8C] Excludable / Inadmissible - Administrative Final Order Issued",
    "[8D] Excludable / Inadmissible - Under Adjudication by BIA",
    "[8E] Inadmissible - ICE Fugitive",
    "[8F] Expedited Removal",
    "[8G] Expedited Removal - Credible Fear Referral",
    "[8H] Expedited Removal - Status Claim Referral",
    "[8I] Inadmissible - ICE Fugitive - Expedited Removal",
    "[8K] Expedited Removal Terminated due to Credible Fear Finding / NTA Issued",
    "[9] VR Under Safeguards",
    "[H] Historical Category For Migration Only",
]


def _today():
    return F.current_date()


def _this_year():
    return F.year(F.current_date())


def _now():
    return F.current_timestamp().cast("timestamp_ntz")


# Usual levels: domains, ranges, soft consistency.
DOMAIN = (0.0001, 0.001)
RANGE = (0.001, 0.01)
SOFT = (0.01, 0.05)


def _d(value: str):
    return F.to_date(F.lit(value))


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def _known(person: str):
    return lambda df: F.col(person).isNotNull()


def departed_implies_country() -> q.Rule:
    return q.expr_rule("departed_date implies departure_country",
                       lambda df: F.col("departed_date").isNull() | F.col("departure_country").isNotNull(),
                       ["departed_date", "departure_country"], *SOFT)


def final_order_date_implies_yes() -> q.Rule:
    return q.expr_rule("final_order_date implies final_order_yes_no = YES",
                       lambda df: F.col("final_order_date").isNull() | (F.col("final_order_yes_no") == "YES"),
                       ["final_order_date", "final_order_yes_no"], *SOFT, null_ok=True)


def flag_set_for_known(person: str) -> q.Rule:
    return q.expr_rule("duplicate_likely set for known persons",
                       lambda df: F.col(person).isNull() | F.col("duplicate_likely").isNotNull(),
                       [person, "duplicate_likely"], *RANGE)


def common_person_rules(gender=True) -> list[q.Rule]:
    rules = [
        q.between("departed_date", _d("2022-09-01"), _today(), *RANGE, name="departed_date in range", as_date=True),
        q.between("final_order_date", _d("1990-01-01"), _today(), *RANGE, name="final_order_date in range", as_date=True),
        q.between("birth_year", F.lit(1900), _this_year(), *RANGE, name="birth_year in range"),
        q.in_set("final_order_yes_no", YES_NO, *DOMAIN, name="final_order_yes_no in domain"),
        q.in_set("case_status", CASE_STATUSES, *DOMAIN, name="case_status in domain"),
        q.in_set("case_category", CASE_CATEGORIES, *DOMAIN, name="case_category in domain"),
    ]
    if gender:
        rules.insert(3, q.in_set("gender", GENDERS, *DOMAIN, name="gender in domain"))
    return rules


# ---------------------------------------------------------------- arrests

def arrest_rules() -> list[q.Rule]:
    """Rules of the arrest table, in the order of its making: read, imputed, cleaned, flagged, published."""
    person, state, filled = "unique_identifier", "apprehension_state_original", "apprehension_state_filled_in"
    return [
        q.columns_exist(["apprehension_date", person, "gender", "case_status"], name="columns read"),
        q.not_null("apprehension_date_time", *SOFT, name="apprehension time read"),
        q.expr_rule("imputation never overwrites", lambda df: F.col(state).isNull() | (F.col(state) == F.col(filled)),
                    [state, filled], 1, 1, structural=True),
        q.fills_more(filled, state, name="imputation fills a state"),
        q.same_values(filled, state, name="imputation adds no new state", structural=True),
        q.columns_exist(["file_original", "sheet_original", "row_original", "apprehension_date_time", "birth_year"],
                        name="columns cleaned"),
        q.not_null("row_original", *DOMAIN),
        q.columns_exist(["duplicate_likely", "duplicate_episode_identifier", "duplicate_episode_first",
                         "duplicate_drop_row"], name="columns flagged"),
        q.in_set("duplicate_likely", [True, False], *DOMAIN, name="duplicate_likely is a flag"),
        q.not_null(person, 0.02, 0.05),
        q.not_null("apprehension_date", *RANGE),
        q.between("apprehension_date", _d("2022-09-01"), _today(), *RANGE, name="apprehension_date in range"),
        *common_person_rules(),
        q.in_set("apprehension_criminality", CRIMINALITY, *DOMAIN, name="apprehension_criminality in domain"),
        departed_implies_country(),
        final_order_date_implies_yes(),
        flag_set_for_known(person),
    ]


# ---------------------------------------------------------------- detainers

def detainer_rules() -> list[q.Rule]:
    """Rules of the detainer table: read, cleaned and flagged, published."""
    person = "unique_identifier"
    return [
        q.columns_exist(["detainer_prepare_date", person, "gender", "case_status", "detainer_facility_code"],
                        name="columns read"),
        q.not_null("detainer_prepare_date", *SOFT, name="prepare date read"),
        q.columns_exist(["file_original", "sheet_original", "row_original", "duplicate_likely"],
                        name="columns cleaned and flagged"),
        q.not_null("row_original", *DOMAIN),
        q.in_set("duplicate_likely", [True, False], *DOMAIN, name="duplicate_likely is a flag"),
        q.not_null(person, 0.15, 0.20, name="unknown persons"),
        q.not_null("detainer_prepare_date", *RANGE),
        q.not_null("detainer_facility_code", *SOFT),
        q.between("detainer_prepare_date", _d("2022-09-01"), _today(), *RANGE, name="detainer_prepare_date in range",
                  as_date=True),
        q.between("apprehension_date", _d("1980-01-01"), F.date_add(_today(), 1), *RANGE,
                  name="apprehension_date in range", as_date=True),
        q.between("entry_date", _d("1900-01-01"), _today(), *RANGE, name="entry_date in range", as_date=True),
        *common_person_rules(),
        q.in_set("detainer_criminality", CRIMINALITY, *DOMAIN, name="detainer_criminality in domain"),
        q.in_set("aggravated_felony_yes_no", YES_NO, *DOMAIN, name="aggravated_felony_yes_no in domain"),
        q.in_set("prior_felony_yes_no", YES_NO, *DOMAIN, name="prior_felony_yes_no in domain"),
        q.in_set("deportation_ordered_yes_no", YES_NO, *DOMAIN, name="deportation_ordered_yes_no in domain"),
        q.at_least("msc_sentence_days", 0, *DOMAIN),
        q.at_least("msc_sentence_months", 0, *DOMAIN),
        q.at_least("msc_sentence_years", 0, *DOMAIN),
        departed_implies_country(),
        q.expr_rule("prepared no later than departure",
                    lambda df: F.col("detainer_prepare_date").isNull() | F.col("departed_date").isNull()
                    | (F.to_date("detainer_prepare_date") <= F.to_date("departed_date")),
                    ["detainer_prepare_date", "departed_date"], *SOFT),
        q.between("msc_charge_date", _d("1950-01-01"), _today(), *SOFT, name="msc_charge_date in range", as_date=True),
        q.not_null("duplicate_likely", *RANGE, where=_known(person), name="duplicate_likely set for known persons"),
    ]


# ---------------------------------------------------------------- stints

def _not_after(a: str, b: str, levels=RANGE) -> q.Rule:
    return q.expr_rule(f"{a} <= {b}", lambda df: F.col(a).isNull() | F.col(b).isNull() | (F.col(a) <= F.col(b)),
                       [a, b], *levels)


def stint_rules() -> list[q.Rule]:
    """Rules of the stint table: read, cleaned, flagged and located, published."""
    person = "anonymized_identifier"
    flags = ["duplicate_likely_bond", "duplicate_likely_sameday", "duplicate_drop_row"]
    minima = {"initial_bond_set_amount_lowest_seen": "initial_bond_set_amount",
              "initial_bond_set_date_earliest_seen": "initial_bond_set_date",
              "bond_posted_amount_lowest_seen": "bond_posted_amount",
              "bond_posted_date_earliest_seen": "bond_posted_date"}
    return [
        q.columns_exist(["stay_book_in_date_time", "book_in_date_time", "detention_facility_code", person, "gender",
                         "case_status"], name="columns read"),
        q.not_null("stay_book_in_date_time", *SOFT, name="stay book-in read"),
        q.columns_exist(["stay_ID", "stint_ID", "birth_year", "file_original", "sheet_original", "row_original"],
                        name="columns cleaned"),
        q.not_null("stay_ID", 0.005, 0.01, name="stay_ID made"),
        q.not_null("stint_ID", 0.005, 0.01, name="stint_ID made"),
        q.columns_exist([*flags, "duplicate_likely", *minima, "book_out_date_time", "city", "state", "county"],
                        name="columns flagged and located"),
        *[q.in_set(f, [True, False], *DOMAIN, null_ok=False, name=f"{f} is a flag") for f in flags],
        q.in_set("duplicate_likely", [True, False], *DOMAIN, name="duplicate_likely is a flag"),
        q.not_null("book_out_date_time", 0.05, 0.10, where=lambda df: F.col("stay_book_out_date_time").isNotNull(),
                   name="closed stays have book-out times"),
        q.not_null(person, 0.005, 0.01),
        q.not_null("stay_ID", 0.005, 0.01),
        q.not_null("stint_ID", 0.005, 0.01),
        q.not_null("detention_facility_code", *RANGE),
        q.not_null("book_in_date_time", *RANGE),
        q.between("book_in_date_time", _ts("2000-01-01 00:00:00"), _now(), *RANGE, name="book_in_date_time in range"),
        q.between("book_out_date_time", _ts("2022-09-01 00:00:00"), _now(), *RANGE, name="book_out_date_time in range"),
        *common_person_rules(),
        *detention_domains(),
        *[q.at_least(c, 0, *DOMAIN) for c in ("initial_bond_set_amount", "initial_bond_set_amount_lowest_seen",
                                              "bond_posted_amount", "bond_posted_amount_lowest_seen")],
        *[_not_after(low, raw, DOMAIN) for low, raw in minima.items()],
        _not_after("book_in_date_time", "book_out_date_time"),
        _not_after("stay_book_in_date_time", "stay_book_out_date_time"),
        _not_after("stay_book_in_date_time", "book_in_date_time"),
        departed_implies_country(),
        final_order_date_implies_yes(),
        flag_set_for_known(person),
        q.not_null("duplicate_drop_row", *RANGE),
        q.unique([person, "detention_facility_code", F.to_date("book_in_date_time").alias("stint_date"), "stay_ID"],
                 *DOMAIN, where=surviving, name="survivors unique per person, facility, day and stay"),
    ]


def surviving(df: DataFrame):
    """Stints of known persons that are not marked for dropping."""
    return F.col("anonymized_identifier").isNotNull() & ~F.col("duplicate_drop_row")


def detention_domains() -> list[q.Rule]:
    return [
        q.in_set("marital_status", MARITAL_STATUSES, *DOMAIN, name="marital_status in domain"),
        q.in_set("ethnicity", ETHNICITIES, *DOMAIN, name="ethnicity in domain"),
        q.in_set("book_in_criminality", CRIMINALITY, *DOMAIN, name="book_in_criminality in domain"),
        q.in_set("aggravated_felon_yes_no", FELON_LABELS, *DOMAIN, name="aggravated_felon_yes_no in domain"),
        q.in_set("case_threat_level", THREAT_LEVELS, *DOMAIN, name="case_threat_level in domain"),
    ]


# ---------------------------------------------------------------- stays

def stay_input_rules() -> list[q.Rule]:
    """Rules of the published stints that stays are rolled up from."""
    return [
        q.columns_exist(["stay_ID", "stint_ID", "anonymized_identifier", "detention_facility_code", "book_in_date_time"],
                        name="columns of stints"),
        q.unique(["stint_ID"], *DOMAIN, where=surviving, name="surviving stint_ID unique"),
        q.not_null("stay_ID", *RANGE, where=surviving, name="surviving stay_ID not null"),
    ]


def stay_rules() -> list[q.Rule]:
    """Rules of the stay table: rolled up, then published."""
    def same(a, b):
        return q.expr_rule(f"{a} equals {b}", lambda df: F.col(a).isNull() | F.col(b).isNull() | (F.col(a) == F.col(b)),
                           [a, b], *SOFT)

    return [
        q.columns_exist(["stay_ID", "unique_identifier", "n_stints", "n_stays", "detention_facility_code_first",
                         "detention_facility_code_longest", "detention_facility_code_last",
                         "detention_facility_codes_all", "book_in_date_time_first", "book_in_date_time_longest",
                         "book_in_date_time_last"], name="columns rolled up"),
        q.unique(["stay_ID"], *DOMAIN, name="one row per stay rolled up"),
        q.at_least("n_stints", 1, *DOMAIN, null_ok=False, name="stints counted"),
        q.at_least("n_stays", 1, *DOMAIN, null_ok=False, name="stays counted"),
        q.not_null("detention_facility_code_first", *RANGE, name="first facility found"),
        q.not_null("stay_ID", *RANGE),
        q.unique(["stay_ID"], *DOMAIN, name="stay_ID unique", structural=True),
        q.not_null("unique_identifier", *RANGE),
        q.at_least("n_stints", 1, *DOMAIN, null_ok=False),
        q.at_least("n_stays", 1, *DOMAIN, null_ok=False),
        *common_person_rules(),
        *detention_domains(),
        q.at_least("initial_bond_set_amount_lowest_seen", 0, *DOMAIN),
        q.at_least("bond_posted_amount_lowest_seen", 0, *DOMAIN),
        _not_after("stay_book_in_date_time", "stay_book_out_date_time", SOFT),
        same("book_in_date_time_first", "stay_book_in_date_time"),
        same("book_out_date_time_last", "stay_book_out_date_time"),
        q.not_null("detention_facility_code_first", *RANGE),
        q.not_null("detention_facility_code_longest", *RANGE),
        q.not_null("detention_facility_code_last", *RANGE),
        departed_implies_country(),
        final_order_date_implies_yes(),
    ]


# ---------------------------------------------------------------- linked table

def link_input_rules() -> tuple[list[q.Rule], list[q.Rule]]:
    """Rules of the published arrests and of the published stays before they are linked."""
    arrests = [
        q.columns_exist(["unique_identifier", "apprehension_date_time", "apprehension_method", "apprehension_criminality",
                         "apprehension_aor", "duplicate_episode_first", "file_original", "row_original", "sheet_original"],
                        name="columns of arrests"),
        q.not_null("apprehension_date_time", *SOFT, name="arrests have times"),
    ]
    stays = [
        q.columns_exist(["stay_ID", "unique_identifier", "stay_book_in_date_time", "stay_book_out_date_time"],
                        name="columns of stays"),
        q.unique(["stay_ID"], *DOMAIN, name="stays unique"),
        q.not_null("stay_ID", *RANGE, name="stays have keys"),
        q.not_null("stay_book_in_date_time", *SOFT, name="stays have book-in times"),
    ]
    return arrests, stays


def arrest_stay_rules() -> list[q.Rule]:
    """Rules of the linked table: its pairs, then the whole table."""
    provenance = ["file_original_arrest", "sheet_original_arrest", "row_original_arrest"]

    def paired(df):
        return F.col("stay_ID").isNotNull()

    def in_band(df):
        d = F.timestamp_diff("MICROSECOND", F.col("apprehension_date_time"), F.col("book_in_date_time_first"))
        return ~F.col("has_detention_stay") | d.between(-120 * 3_600_000_000, 240 * 3_600_000_000)

    return [
        q.unique(["stay_ID"], *DOMAIN, where=paired, name="pairs: each stay once", structural=True),
        q.unique(provenance, *DOMAIN, where=paired, name="pairs: each arrest once", structural=True),
        q.not_null("has_detention_stay", *RANGE, where=paired, name="pairs: flagged"),
        q.not_null("row_original_arrest", *RANGE, where=paired, name="pairs: arrest known"),
        q.no_redactions(),
        q.unique(["stay_ID"], *DOMAIN, where=paired, name="each stay matched at most once"),
        q.not_null("apprehension_date_time", *RANGE),
        q.in_set("has_detention_stay", [True, False], *DOMAIN, null_ok=False, name="has_detention_stay is a flag"),
        q.expr_rule("matched rows carry a stay", lambda df: ~F.col("has_detention_stay") | F.col("stay_ID").isNotNull(),
                    ["has_detention_stay", "stay_ID"], *DOMAIN),
        q.expr_rule("matched rows carry a book-in",
                    lambda df: ~F.col("has_detention_stay") | F.col("book_in_date_time_first").isNotNull(),
                    ["has_detention_stay", "book_in_date_time_first"], *DOMAIN),
        q.expr_rule("matched book-in within the band", in_band,
                    ["has_detention_stay", "apprehension_date_time", "book_in_date_time_first"], *DOMAIN, structural=True),
    ]


def link_count_rules(arrests: DataFrame) -> list[q.Rule]:
    """The linked table has one row per first-of-episode arrest, and 20% to 95% of them have a stay."""
    def lost(linked):
        sides = arrests.where("duplicate_episode_first").select(F.lit(1).alias("e")).unionByName(linked.select(F.lit(-1).alias("e")))
        return sides.agg(F.count_if(F.col("e") == 1).alias("units"), F.abs(F.coalesce(F.sum("e"), F.lit(0))).alias("failed"))

    def outside(linked):
        rate = F.avg(F.col("has_detention_stay").cast("int"))
        return linked.agg(F.lit(1).alias("units"), F.coalesce(~rate.between(0.20, 0.95), F.lit(False)).cast("long").alias("failed"))

    return [q.Rule("row count equals first-of-episode arrests", 1, 1, counts=lost, structural=True),
            q.Rule("match rate within 20% to 95%", 1, 2, counts=outside)]


def link_input_report(arrests: DataFrame, stays: DataFrame) -> DataFrame:
    of_arrests, of_stays = link_input_rules()
    return q.validate(arrests, of_arrests).unionByName(q.validate(stays, of_stays))


# ---------------------------------------------------------------- failures that releases are known for

#: Rules that stop on present releases, each with the highest share of failing rows that is published all the same.
KNOWN_FAILURES = {
    # Releases use codes that the published lists don't have.
    "case_status in domain": 1.0,
    "case_category in domain": 1.0,
    "ethnicity in domain": 1.0,
    "apprehension_criminality in domain": 1.0,
    "detainer_criminality in domain": 1.0,
    "book_in_criminality in domain": 1.0,
    "aggravated_felon_yes_no in domain": 1.0,
    # Records of unknown persons are published, without keys, as are stints without a facility code.
    "unique_identifier not null": 0.15,
    "anonymized_identifier not null": 0.10,
    "stay_ID not null": 0.10,
    "stay_ID made": 0.10,
    "stint_ID not null": 0.12,
    "stint_ID made": 0.12,
    "surviving stay_ID not null": 0.03,
    "surviving stint_ID unique": 0.06,
    # A few records come without their time or facility.
    "apprehension_date not null": 0.04,
    "apprehension_date_time not null": 0.04,
    "detainer_prepare_date not null": 0.04,
    "book_in_date_time not null": 0.04,
    "detention_facility_code not null": 0.04,
    "first facility found": 0.04,
    "detention_facility_code_first not null": 0.04,
    "detention_facility_code_longest not null": 0.04,
    "detention_facility_code_last not null": 0.04,
    # Dates of lifted orders stay on the record, and stays begun before the period lack their first stints.
    "final_order_date implies final_order_yes_no = YES": 0.35,
    "book_in_date_time_first equals stay_book_in_date_time": 0.15,
    # Only the two exact markers are nulled; others say why a value is missing.
    "no redaction markers": 0.20,
}


# ---------------------------------------------------------------- jobs

def grade_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Five row rules on raw arrests, graded by failing fraction."""
    a = read_table(spark, root, "arrest_records")
    rules = [
        q.in_set("gender", GENDERS, *DOMAIN, name="gender in {Male, Female, Unknown} or null"),
        q.in_set("final_order_yes_no", YES_NO, *DOMAIN, name="final_order_yes_no in {YES, NO} or null"),
        q.not_null("apprehension_date", *RANGE, name="apprehension_date not null"),
        q.between("apprehension_date", _d("2023-09-01"), _d("2026-03-11"), *RANGE, null_ok=False, as_date=True,
                  name="apprehension_date between 2023-09-01 and 2026-03-11"),
        q.in_set("case_threat_level", THREAT_LEVELS, *DOMAIN, name="case_threat_level in {1,2,3,NA} or null"),
    ]
    return q.validate(a, rules)


def _staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once, so that every rule reads a table and not its whole lineage."""
    path = f"{scratch_dir(df.sparkSession, name)}/table"
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def validate_arrests(spark: SparkSession, root: str) -> DataFrame:
    """Report of the arrest table's rules."""
    from custodia.plans.releases import build_arrests_frame
    return q.validate(_staged(build_arrests_frame(read_table(spark, root, "arrest_records")), "arrests"), arrest_rules())


def validate_detainers(spark: SparkSession, root: str) -> DataFrame:
    """Report of the detainer table's rules."""
    from custodia.plans.releases import build_detainers_frame
    return q.validate(_staged(build_detainers_frame(read_table(spark, root, "detainer_records")), "detainers"), detainer_rules())


def _staged_stints(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    from custodia.plans.detention import build_stints_frame, facilities_in_order
    facilities = facilities_in_order(spark, root)
    return _staged(build_stints_frame(read_table(spark, root, "detention_stints"), facilities), "stints"), facilities


def validate_stints(spark: SparkSession, root: str) -> DataFrame:
    """Report of the stint table's rules."""
    return q.validate(_staged_stints(spark, root)[0], stint_rules())


def validate_stays(spark: SparkSession, root: str) -> DataFrame:
    """Report of the rules of the stay table and of the stints that it is made from."""
    from custodia.plans.detention import build_stays_frame
    stints, facilities = _staged_stints(spark, root)
    stays = _staged(build_stays_frame(stints, facilities), "stays")
    return q.validate(stints, stay_input_rules()).unionByName(q.validate(stays, stay_rules()))


def validate_arrest_stays(spark: SparkSession, root: str) -> DataFrame:
    """Report of the rules of the linked table and its two inputs, with row count and match rate."""
    from custodia.plans.linkage import link_frame, published_inputs
    arrests, stays = published_inputs(spark, root)
    linked = _staged(link_frame(arrests, stays), "linked")
    return link_input_report(arrests, stays).unionByName(q.validate(linked, arrest_stay_rules() + link_count_rules(arrests)))


# ---------------------------------------------------------------- the same results in SQL (DuckDB)

GRADE_RULE_REPORT_SQL = """
WITH c AS (
  SELECT 'gender in {Male, Female, Unknown} or null' AS rule, count(*) AS units,
         count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('Male', 'Female', 'Unknown')) AS failed,
         0.0001 AS warn, 0.001 AS stop FROM arrest_records
  UNION ALL
  SELECT 'final_order_yes_no in {YES, NO} or null', count(*),
         count(*) FILTER (WHERE final_order_yes_no IS NOT NULL AND final_order_yes_no NOT IN ('YES', 'NO')),
         0.0001, 0.001 FROM arrest_records
  UNION ALL
  SELECT 'apprehension_date not null', count(*), count(*) FILTER (WHERE apprehension_date IS NULL), 0.001, 0.01
  FROM arrest_records
  UNION ALL
  SELECT 'apprehension_date between 2023-09-01 and 2026-03-11', count(*),
         count(*) FILTER (WHERE apprehension_date IS NULL
                          OR NOT CAST(apprehension_date AS DATE) BETWEEN DATE '2023-09-01' AND DATE '2026-03-11'),
         0.001, 0.01 FROM arrest_records
  UNION ALL
  SELECT 'case_threat_level in {1,2,3,NA} or null', count(*),
         count(*) FILTER (WHERE case_threat_level IS NOT NULL AND case_threat_level NOT IN ('1', '2', '3', 'NA')),
         0.0001, 0.001 FROM arrest_records
)
SELECT rule, units, failed, CASE WHEN units = 0 THEN 0.0 ELSE failed / units END AS fraction,
       CASE WHEN failed / units >= stop THEN 'stop' WHEN failed / units >= warn THEN 'warn' ELSE 'pass' END AS status
FROM c
"""
