"""Edge cases of cell parsing and tagging on rows built here, checked against expected values and DuckDB."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from blotter.functions import cells as C
from blotter.plans import duck as D

# Made-up cells covering every tag and the dirty shapes of the export.
TAG_CASES = [
    (None, "Empty"), ("", "Empty"), ("   ", "Empty"), ("\t", "Empty"),
    ("n/a", "NA"), ("UNSPECIFIED", "NA"), (" N/A", "str"),
    ("999", "999"), ("99", "99"), (" 99", "int"),
    ("NaN", "NaN"), ("null", "NULL"), ("NULL", "NULL"), ("True", "Bool"), ("false", "Bool"),
    ("01/15/2010", "date"), (" 12/31/2015 ", "date"), ("02/30/2010", "date"), ("00/00/2010", "date"),
    ("06/15/2005", "OutDate"), ("01/01/2016", "OutDate"), ("01/01/1900", "OutDate"),
    ("06/15/1015", "WayODate"), ("01/01/2090", "WayODate"), ("13/01/2010", "str"), ("1/5/2010", "str"),
    ("12:00:00", "time"), ("00:01:00", "time"), ("24:00:00", "24hTime"), ("25:00:00", "str"), ("12:60:00", "str"),
    ("341", "int"), ("3.0", "int"), ("1e3", "int"), ("-7", "int"), ("+5", "int"),
    ("40.7128", "float"), (".5", "float"), ("inf", "str"), ("1,000", "str"),
    ("(40.7, -73.9)", "tuple"), ("(1 2)", "str"), ("FELONY", "str"), ("PARK, THE", "str"),
]


@pytest.fixture(scope="module")
def cells(spark):
    return spark.createDataFrame([(i, v) for i, (v, _) in enumerate(TAG_CASES)], "i int, v string")


def test_tags_match_expected(cells):
    got = dict(cells.select("i", C.cell_tag("v").alias("t")).collect())
    staged = dict(C.with_cell_tags(cells, ["v"], keep=["i"]).collect())
    for i, (v, want) in enumerate(TAG_CASES):
        assert got[i] == want, (v, got[i], want)
        assert staged[i] == want, (v, staged[i], want)


def test_tags_match_duckdb(cells):
    con = duckdb.connect()
    rows = [(i, v) for i, (v, _) in enumerate(TAG_CASES)]
    con.execute("CREATE TABLE t (i INTEGER, v VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", rows)
    duck = dict(con.execute(f"SELECT i, {D.tag('v')} FROM t").fetchall())
    for i, (v, want) in enumerate(TAG_CASES):
        assert duck[i] == want, (v, duck[i], want)


def test_short_cascade_skips_markers(spark):
    df = spark.createDataFrame([("N/A",), ("99",), ("true",)], "v string")
    assert [r[0] for r in df.select(C.cell_tag("v", "short")).collect()] == ["str", "int", "str"]


@pytest.mark.parametrize("text,want", [
    ("02/29/2012", dt.date(2012, 2, 29)), ("02/29/2011", None), ("02/30/2010", None),
    (" 06/15/1015 ", dt.date(1015, 6, 15)), ("1/5/2010", None), ("00/10/2010", None),
    ("12/31/0000", None), (None, None), ("", None),
])
def test_parse_date(spark, text, want):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(C.parse_date("v")).first()[0] == want


@pytest.mark.parametrize("text,want", [
    ("00:00:00", 0), ("23:59:59", 86399), (" 12:00:00", 43200), ("24:00:00", None), ("12:00", None),
])
def test_parse_time(spark, text, want):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(C.parse_time("v")).first()[0] == want


def test_good_date_window(spark):
    df = spark.createDataFrame([("12/31/2005",), ("01/01/2006",), ("12/31/2015",), ("01/01/2016",)], "v string")
    got = [r[0] for r in df.select(C.good_date("v").isNotNull()).collect()]
    assert got == [False, True, True, False]


def test_numbers_and_points(spark):
    df = spark.createDataFrame(
        [("1e999", "(40.5, -73.9)"), (" -73.25 ", "( 40.5 ,-73.9 )"), ("abc", "(40.5)"), (None, "(inf, 1)")],
        "x string, p string")
    rows = df.select(C.parse_number("x").alias("x"), C.parse_point("p").alias("p")).collect()
    assert rows[0]["x"] is None and rows[0]["p"]["lat"] == 40.5
    assert rows[1]["x"] == -73.25 and rows[1]["p"]["lon"] == -73.9
    assert rows[2]["x"] is None and rows[2]["p"] is None
    assert rows[3]["p"] is None


def test_int_overflow_is_null(spark):
    df = spark.createDataFrame([("99999999999",), ("+12",)], "v string")
    assert [r[0] for r in df.select(C.parse_int("v")).collect()] == [None, 12]


def test_blank_and_trim(spark):
    df = spark.createDataFrame([(" a\t",), (" ",), (None,)], "v string")
    rows = df.select(C.trimmed("v"), C.blank("v"), C.clean_text("v")).collect()
    assert [tuple(r) for r in rows] == [("a", False, "a"), ("", True, None), (None, True, None)]


def test_trimming_looks_at_both_ends(spark):
    from blotter.functions.cells import trimmed

    cells = {"a": "a", " a": "a", "a\n": "a", "\x0b a b\t": "a b", "!": "!", "! ": "!", "\x1fa ": "\x1fa", "\xe9\xa0": "\xe9\xa0", " ": "", "": "", None: None}
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select("c", trimmed("c").alias("t")).collect()
    assert {r.c: r.t for r in rows} == cells


@pytest.mark.parametrize("read,text,want", [
    (C.parse_number, "\t-7.5e1\r", -75.0), (C.parse_number, "1d", None), (C.parse_number, "0x1p3", None), (C.parse_number, "1e999", None),
    (C.parse_number, "7\x01", None), (C.parse_number, "-0", -0.0), (C.parse_int, " +007\n", 7), (C.parse_int, "7\x01", None),
    (C.parse_int, "99999999999", None), (C.parse_int, "1 2", None), (C.clean_text, " \v", None), (C.clean_text, "\na b ", "a b"),
    (C.parse_point, " ( 40.5 ,\t-73.9 ) ", (40.5, -73.9)), (C.parse_point, "(1e999, 2)", None), (C.parse_point, "(1, 2, 3)", None),
    (C.parse_point, "((1, 2))", None), (C.parse_date, "\t01/31/2010\n", dt.date(2010, 1, 31)), (C.parse_date, "01/31/2010 1", None),
])
def test_cells_between_white_space(spark, read, text, want):
    """Odd cells made up for the test: white space around them is no part of them, any other character is."""
    assert spark.createDataFrame([(text,)], "v string").select(read("v")).first()[0] == want


@pytest.mark.parametrize("read,most", [
    (C.parse_date, 17), (C.parse_time, 13), (C.parse_int, 2), (C.parse_number, 2), (C.parse_point, 5), (C.clean_text, 5),
])
def test_a_cell_is_named_few_times(read, most, spark):
    """Spark works a cell out wherever an expression names it, so the time of typing a table grows with these."""
    assert str(read("raw_cell")).count("raw_cell") <= most
