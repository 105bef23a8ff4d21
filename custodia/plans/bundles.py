"""Tables built from workbooks as they were sent: plain ``.xlsx`` files and ``.zip`` bundles of them.

Files come as rows (``file_name``, ``content``).  Bundles are opened, sheets decoded and cells typed on
executors; cells and typed rows are each written once, as the steps after them read them more than once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators.clean import clean_release, rename_columns
from custodia.operators.dedupe import flag_not_kept
from custodia.operators.setops import union_labelled
from custodia.plans.outputs import published
from custodia.plans.releases import HISTORY_PROVENANCE, PROVENANCE, provenance_last
from custodia.session import scratch_dir
from custodia.sources.tables import read_table, zip_members
from custodia.sources.workbooks import NUMBER_TEXT, decode_sheet_rows, not_lock_file, spreadsheet_time
from custodia.sources.xlsx import workbook_cells

# Sheets of the 2012-2023 releases have five rows of preamble; birth dates are redacted text.
HEADER_ROW = 6
NUMERIC = ("Birth Year", " Amount")
TEXT = ("Birth Date",)

# Columns that the risk-assessment table always has, whatever names its sheets used.
RISK_COLUMNS = {
    "rca_aor": "string", "submission_date": "string", "rca_case_number": "string", "risk_to_public_safety": "string",
    "risk_of_flight": "string", "rca_recommendation": "string", "rca_final_decision": "string", "final_bond_amount": "double",
    "rca_decision_date": "timestamp_ntz", "anonymized_identifier": "string", "officer_comments": "string",
    "supervisor_comments": "string", "rca_case_number_2": "string", "officer_comments_2": "string", "rca_case_number_3": "string",
    "comments_12": "string", "comments_13": "string", "x13": "string",
}


def sent_workbooks(files: DataFrame) -> DataFrame:
    """The workbooks (``path``, ``content``) among ``files``: plain ones, and the top-level members of bundles."""
    files = files.select(F.col("file_name").alias("path"), "content")
    bundled = zip_members(files.where(F.col("path").endswith(".zip"))).where(~F.contains("member", F.lit("/")))
    return files.where(F.col("path").endswith(".xlsx")).unionByName(bundled.select(F.col("member").alias("path"), "content"))


def history_table(files: DataFrame, numeric=NUMERIC, as_text=TEXT, dates=(" Date",), columns: Mapping[str, str] | None = None) -> DataFrame:
    """One typed row per data row of every sheet, with ``file``, ``sheet`` and ``row``.

    Columns without an informative cell are dropped and dates that never carry a time become dates, except for
    those in ``columns`` (name to type): these are always there, and null where the sheets lack them."""
    spark, columns = files.sparkSession, columns or {}
    path = scratch_dir(spark, "cells")
    workbook_cells(sent_workbooks(files), plain_numbers=True).write.parquet(path)
    typed = decode_sheet_rows(spark.read.parquet(path), HEADER_ROW, numeric, as_text=as_text, dates=dates)
    named = rename_columns(typed, dict(zip(PROVENANCE, HISTORY_PROVENANCE)))
    kept = clean_release(named, protect=[*HISTORY_PROVENANCE, *columns], null_exact_markers=False, never_narrow=columns)
    missing = {name: F.lit(None).cast(kind) for name, kind in columns.items() if name not in kept.columns}
    return provenance_last(kept.withColumns(missing), HISTORY_PROVENANCE)


def build_history(spark: SparkSession, root: str, name: str, out: str | None = None, source: str = "workbook_files", **typing) -> DataFrame:
    """The table of the files in ``source`` named ``<name>-history*``, published as Arrow IPC and numbered workbooks."""
    files = read_table(spark, root, source).where(F.col("file_name").startswith(f"{name}-history"))
    return published(history_table(files, **typing), f"{name.replace('-', '_')}_history", ("arrow", "sheets"), HISTORY_PROVENANCE, out)


def build_historical_detentions(spark: SparkSession, root: str) -> DataFrame:
    """The published 2012-2023 detention table."""
    return build_history(spark, root, "detentions")


def build_historical_removals(spark: SparkSession, root: str) -> DataFrame:
    """The published 2012-2023 removal table."""
    return build_history(spark, root, "removals")


def build_historical_risk_assessments(spark: SparkSession, root: str) -> DataFrame:
    """The published 2012-2023 table of custody risk decisions, whose sheets name and order their columns differently."""
    return build_history(spark, root, "risk-assessments", source="history_workbooks", numeric=("FINAL_BOND_AMOUNT",), as_text=(),
                         dates=("RCA_DECISION_DATE",), columns=RISK_COLUMNS)


# ---------------------------------------------------------------- arrests of all years

ARREST_RECORD = ["apprehension_date", "apprehension_method", "unique_identifier", *HISTORY_PROVENANCE]


def count_arrests_once(history: DataFrame, current: DataFrame) -> DataFrame:
    """The records of two releases that overlap in time, with ``release`` ('history' or 'current') and ``counted``.

    Both hold ``ARREST_RECORD``.  ``counted`` is true for the one record that stands for an arrest: the first of a person's day, with
    the current release before the older one.  Records of unknown persons can't be matched, so all current ones count, and older
    ones from days before the current release begins.  A record without a date doesn't count.
    """
    begins = current.agg(F.to_date(F.min("apprehension_date"))).first()[0]
    both = union_labelled({"current": current.select(*ARREST_RECORD), "history": history.select(*ARREST_RECORD)}, "release")
    day = F.to_date("apprehension_date")
    known = F.col("unique_identifier").isNotNull() & day.isNotNull()
    order = [F.col(c) for c in ("release", "apprehension_date", *HISTORY_PROVENANCE)]
    repeats = flag_not_kept(both.withColumn("_day", day), ["unique_identifier", "_day"], order, "_repeat", order, where=known)
    alone = (F.col("release") == "current") | (F.lit(True) if begins is None else day < F.lit(begins))
    return repeats.select("release", *ARREST_RECORD[:3], F.when(known, ~F.col("_repeat")).otherwise(day.isNotNull() & alone).alias("counted"),
                          *HISTORY_PROVENANCE)


def arrests_by_position(cells: DataFrame) -> DataFrame:
    """Arrests from workbook cells whose columns keep their order while their headers change: A is the date, B the method and G
    the person.  A date that isn't a number of days is null."""
    cell = lambda position: F.get("cells", F.lit(position))
    date = F.when(F.trim(cell(0)).rlike(NUMBER_TEXT), spreadsheet_time(cell(0), F.col("epoch_1904")))
    return cells.where((F.col("row_number") > HEADER_ROW) & not_lock_file(F.col("file_name"))).select(
        date.alias("apprehension_date"), cell(1).alias("apprehension_method"), cell(6).alias("unique_identifier"),
        F.col("file_name").alias("file"), F.col("sheet_name").alias("sheet"), F.col("row_number").alias("row"))


def build_arrests_since_2012(spark: SparkSession, root: str) -> DataFrame:
    """The arrests of the 2012-2023 workbooks and of the current release in one published table that counts each arrest once."""
    files = read_table(spark, root, "history_workbooks").where(F.col("file_name").startswith("arrests-history"))
    history = arrests_by_position(workbook_cells(sent_workbooks(files), plain_numbers=True))
    current = read_table(spark, root, "arrest_records").select(
        "apprehension_date", "apprehension_method", F.col("anonymized_identifier").alias("unique_identifier"),
        *[F.col(c).alias(name) for c, name in zip(PROVENANCE, HISTORY_PROVENANCE)])
    return published(count_arrests_once(history, current), "arrests_since_2012")
