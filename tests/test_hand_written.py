"""Rows written by hand: jobs over made-up complaints with their expected results."""

from __future__ import annotations

from decimal import Decimal, getcontext

import pytest
from pyspark.sql import functions as F

from blotter.columns import CELL_COLUMNS, COMPLAINT_COLUMNS, ID
from blotter.functions.cells import cell_tag
from blotter.operators import profiling, reshape, validation
from blotter.operators.series import t_test_p
from blotter.plans import counts, profiles, reshape as reshape_jobs, series, validation as jobs
from blotter.sources.sinks import write_delimited
from blotter.sources.tables import complaint_schema

GOOD = {
    "CMPLNT_FR_DT": "01/05/2010", "CMPLNT_FR_TM": "10:00:00", "CMPLNT_TO_DT": "01/05/2010", "CMPLNT_TO_TM": "11:00:00",
    "RPT_DT": "01/06/2010", "KY_CD": "341", "PD_CD": "101", "BORO_NM": "QUEENS", "ADDR_PCT_CD": "7", "X_COORD_CD": "1000000",
    "Y_COORD_CD": "200000", "Latitude": "40.7", "Longitude": "-73.9", "Lat_Lon": "(40.7, -73.9)",
} | {c: "A" for c in ("OFNS_DESC", "PD_DESC", "CRM_ATPT_CPTD_CD", "LAW_CAT_CD", "JURIS_DESC", "LOC_OF_OCCUR_DESC", "PREM_TYP_DESC", "PARKS_NM", "HADEVELOPT")}


@pytest.fixture
def export(spark, tmp_path):
    """Store complaints, each given by its differences from a good one, as an export of their own."""
    def store(*changes, fmt="parquet"):
        rows = [tuple({ID: i, **GOOD, **change}[c] for c in COMPLAINT_COLUMNS) for i, change in enumerate(changes)]
        folder = tmp_path / f"export-{len(list(tmp_path.iterdir()))}"
        df = spark.createDataFrame(rows, complaint_schema()).coalesce(1)
        if fmt == "csv":
            write_delimited(df, f"{folder}/complaints.csv", header=True)
        else:
            df.write.parquet(f"{folder}/complaints.parquet")
        return str(folder)
    return store


ODD_TEXT = ["a\rb", "a\r\nb", "a\nb", 'say "x"', "a,b", "back\\slash", "\\", " kept ", '"', "é"]


def test_written_cells_come_back_unchanged(spark, export):
    folder = export(*[{"PARKS_NM": t} for t in ODD_TEXT * 20])
    for back in (jobs.redelimit_complaints(spark, folder).select("PARKS_NM"),
                 jobs.column_validation_report(spark, folder).where("column_name = 'PARKS_NM'").select("value")):
        assert sorted(r[0] for r in back.collect()) == sorted(ODD_TEXT * 20)
    assert jobs.column_validation_report(spark, folder).count() == len(ODD_TEXT) * 20 * len(CELL_COLUMNS)


def test_csv_and_parquet_exports_give_equal_results(spark, export):
    changes = [{}, {"KY_CD": "105"}, {"PARKS_NM": "a,\nb"}, {"CMPLNT_TO_DT": None}]
    for job in (counts.yearly_offence_counts, jobs.validation_status_counts):
        assert sorted(job(spark, export(*changes)).collect()) == sorted(job(spark, export(*changes, fmt="csv")).collect())


def test_results_of_two_exports_stay_apart(spark, export):
    first = counts.yearly_offence_counts(spark, export({}, {}))
    second = counts.yearly_offence_counts(spark, export({"KY_CD": "105"}))
    assert [tuple(r) for r in first.collect()] == [(2010, 341, 2)]
    assert [tuple(r) for r in second.collect()] == [(2010, 105, 1)]


@pytest.mark.parametrize("changes,clean,bad", [([{}, {}], 2, 0), ([{"KY_CD": "x"}], 0, 1), ([{}, {"KY_CD": "x"}], 1, 1)])
def test_both_sides_of_the_quarantine(spark, export, changes, clean, bad):
    folder = export(*changes)
    invalid, good = jobs.quarantine_invalid_rows(spark, folder), jobs.quarantine_clean_rows(spark, folder)
    assert (good.count(), invalid.count()) == (clean, bad)
    assert good.columns == COMPLAINT_COLUMNS
    assert all(r.invalid_columns == ["KY_CD"] for r in invalid.collect())


def test_tags_of_large_numbers(spark):
    cells = {"9223372036854775808": "int", "1e300": "int", "-12345678901234567890": "int", "0.5": "float", "-3.00000001": "int", "2.9": "float"}
    df = spark.createDataFrame([(c,) for c in cells], "c string").select("c", cell_tag("c").alias("tag"))
    assert {r.c: r.tag for r in df.collect()} == cells


def test_codes_that_are_no_numbers_keep_their_counts(spark, export):
    folder = export({"KY_CD": "x"}, {"KY_CD": "x"}, {"CMPLNT_FR_DT": "01/05/2009"})
    assert {tuple(r) for r in reshape_jobs.offence_year_series(spark, folder).collect()} == {
        (None, 2010, 2), (None, 2009, 0), (341, 2010, 0), (341, 2009, 1)}
    assert {(r.code, r.month, r["count"]) for r in series.offence_monthly_trends(spark, folder).collect()} == {
        (None, "2010-01", 2), (None, "2009-01", 0), (341, "2010-01", 0), (341, "2009-01", 1)}
    assert {(r.code, r.label, r.m01) for r in reshape_jobs.top_offence_month_matrix(spark, folder).collect()} == {(None, None, 2), (341, "A", 1)}


def test_constant_series_stay_in_the_screen(spark, export):
    folder = export({}, {"CMPLNT_FR_DT": "01/04/2010"})
    spark.sql("SELECT DATE'2010-01-01' AS month, 1.0D AS all_items, 2.0D AS medical_care").write.parquet(f"{folder}/price_index.parquet")
    assert [tuple(r) for r in series.offence_price_correlation_screen(spark, folder).collect()] == [(341, 0, None, 1)]


def test_summaries_of_an_empty_table(spark):
    empty = spark.createDataFrame([], complaint_schema())
    for out in (profiling.describe_numeric(empty), profiling.approx_quantiles(empty)):
        rows = out.collect()
        assert len(rows) == 4 and all(r.n == 0 and r.q50 is None for r in rows)
    assert profiling.frequent_values(empty).count() == 0


def test_small_p_values_keep_their_digits(spark):
    getcontext().prec = 400
    cases = [(4, 0.9), (10, 0.3), (62, 0.95), (2502, 0.2), (2502, 0.45), (1002, 0.6), (3002, 0.06)]
    df = spark.createDataFrame(cases, "n bigint, r double").select("n", "r", t_test_p(F.col("n"), F.col("r")).alias("p"))
    for n, r, p in df.collect():
        # For an even number of degrees of freedom the t distribution is a finite sum, here in 400 digits.
        q, term, total = 1 - Decimal(r) ** 2, Decimal(1), Decimal(1)
        for k in range(1, (n - 4) // 2 + 1):
            term *= q * (2 * k - 1) / (2 * k)
            total += term
        assert p == pytest.approx(float(1 - Decimal(r) * total), rel=1e-8), (n, r)


STATUS = [
    ("CMPLNT_FR_DT", "01/05/2010", "VALID"), ("CMPLNT_FR_DT", "01/06/2010", "INVALID"), ("CMPLNT_FR_DT", "02/30/2009", "INVALID"),
    ("CMPLNT_FR_DT", " ", "NULL"), ("CMPLNT_TO_DT", "01/04/2010", "INVALID"), ("CMPLNT_TO_DT", None, "NULL"),
    ("RPT_DT", "01/04/2010", "INVALID"), ("RPT_DT", "01/05/2010", "VALID"), ("CMPLNT_FR_TM", "11:00:00", "VALID"),
    ("CMPLNT_FR_TM", "11:00:01", "INVALID"), ("CMPLNT_FR_TM", "24:00:00", "INVALID"), ("CMPLNT_TO_TM", "09:59:59", "INVALID"),
    ("KY_CD", "34", "INVALID"), ("KY_CD", "999", "VALID"), ("PD_CD", "1.5", "INVALID"), ("PD_CD", "", "NULL"), ("PARKS_NM", "x", "VALID"),
    ("Latitude", "89", "INVALID"), ("Longitude", "-74.165235", "VALID"), ("Longitude", "-73.743574", "INVALID"), ("Lat_Lon", None, "NULL"),
]


def test_status_of_single_cells(spark, export):
    folder = export(*[{c: v} for c, v, _ in STATUS])
    report = validation.validate_table(spark.read.parquet(f"{folder}/complaints.parquet"))
    found = {(r[ID], r.column_name): r.status for r in report.collect()}
    assert [(c, v, found[i, c]) for i, (c, v, _) in enumerate(STATUS)] == STATUS


def test_scan_is_not_dealt_out_anew(spark, export):
    plan = counts.date_valid_complaints(spark, export({}))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_null_code_among_the_top(spark):
    table = spark.createDataFrame([(None, 1, 5), (3, 1, 4), (4, 1, 1)], "code int, year int, count bigint")
    assert {r.code for r in reshape.keep_top_categories(table, k=2).collect()} == {None, 3}


def test_ad_hoc_sql_reads_the_registered_views(spark, export):
    folder = export({}, {"KY_CD": "105"})
    profiles.register_views(spark, folder)
    assert spark.sql("SELECT count(*) FROM complaints WHERE KY_CD = '105'").first()[0] == 1
