"""Queries without a SQL formulation, checked against plain pandas over the same files."""

from __future__ import annotations

import os
import re

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from custodia.plans import detention, sheets

MARKERS = {"b(6), b(7)c", "b(6), b(7)C"}
REDACTED = re.compile(r"\(b\)|b\([0-9]\)", re.IGNORECASE)
SPACE = re.compile(r"\s+")


def _table(root, name) -> pd.DataFrame:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pandas()


def _uninformative(v) -> bool:
    if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT:
        return True
    if not isinstance(v, str):
        return False
    s = SPACE.sub(" ", v).strip()
    return s in ("", "NA") or bool(REDACTED.search(s))


def test_facility_first_rows_follow_file_order(spark, sf001):
    dim = _table(sf001, "facility_codes")
    want = dim[dim["detention_facility_code"].notna()].drop_duplicates("detention_facility_code", keep="first")
    got = detention.facility_first_rows(spark, sf001).toPandas()
    cols = ["detention_facility_code", "detention_facility", "city", "state", "county", "facility_type"]
    a = want[cols].sort_values("detention_facility_code").reset_index(drop=True).astype(object)
    b = got[cols].sort_values("detention_facility_code").reset_index(drop=True).astype(object)
    pd.testing.assert_frame_equal(a.where(a.notna(), None), b.where(b.notna(), None))


def test_location_lookup_keeps_every_stint(spark, sf001):
    dim = _table(sf001, "facility_codes").drop_duplicates("detention_facility_code", keep="first")
    stints = _table(sf001, "detention_stints")
    want = stints.merge(dim[["detention_facility_code", "city", "state", "county"]], how="left",
                        on="detention_facility_code")
    got = detention.stints_with_location(spark, sf001).toPandas()
    assert len(got) == len(stints)
    key = ["file_original", "sheet_original", "row_original"]
    merged = want.merge(got, on=key, suffixes=("_w", "_g"))
    assert len(merged) == len(stints)
    for c in ("city", "state", "county"):
        w, g = merged[f"{c}_w"].astype(object), merged[f"{c}_g"].astype(object)
        assert ((w == g) | (w.isna() & g.isna())).all(), c


def test_decoded_rows_match_the_cells(spark, sf001):
    cells = _table(sf001, "sheet_rows")
    cells = cells[~cells["file_name"].str.startswith("~")]
    headers = {(r.file_name, r.sheet_name): list(r.cells) for r in cells[cells["row_number"] == 7].itertuples()}
    got = sheets.decode_sheet_rows(spark, sf001).toPandas().set_index(["file_original", "sheet_original", "row_original"])
    data = cells[cells["row_number"] > 7]
    assert len(got) == len(data)
    for r in data.itertuples():
        header = headers[(r.file_name, r.sheet_name)]
        values = list(r.cells) + [None] * (len(header) - len(r.cells))
        row = got.loc[(r.file_name, r.sheet_name, r.row_number)]
        uid = values[header.index("Unique Identifier")]
        assert (row["unique_identifier"] if pd.notna(row["unique_identifier"]) else None) == uid
        year = values[header.index("Birth Year")]
        want_year = float(year) if year is not None and re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", year.strip()) else None
        got_year = row["birth_year"] if pd.notna(row["birth_year"]) else None
        assert got_year == want_year
        if "Birth Date" not in header:
            assert pd.isna(row["birth_date"])


def test_documents_combine_both_listings(spark, sf001):
    docs = sheets.build_facility_documents(spark, sf001)
    contracts = sheets.parse_contract_titles(spark, sf001)
    inspections = sheets.parse_inspection_titles(spark, sf001)
    assert docs.count() == contracts.count() + inspections.count()
    assert docs.columns == ["date", "title", "facility", "city", "state", "agency", "link"]
    joined = docs.where(F.col("agency") == "inspections").select("title", "facility", "city", "state", "date")
    assert joined.exceptAll(inspections.select("title", "facility", "city", "state", "date")).count() == 0
