"""Forecasts of daily counts and columns typed by inference, over made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

from blotter.operators.profiling import with_inferred_types
from blotter.operators.series import forecast_days, least_squares
from blotter.sources.tables import read_raw_csv

LAST = dt.date(2012, 3, 31)


def history(days, rng):
    """Busy weekdays, a quiet place 2, and a place 3 that opens in the last weeks."""
    return {(place, day): n for back in range(days) for place, rate in ((1, 20), (2, 1), (3, 5 if back < 10 else 0))
            if (n := rng.randrange(rate * (3 if (day := LAST - dt.timedelta(back)).weekday() < 5 else 1) + 1))}


def expected(counts, place, day):
    start = LAST - dt.timedelta(27)
    past = {k: n for k, n in counts.items() if k[1] < start}
    known = (start - min(d for _, d in past)).days
    span = min(364, known // 7 * 7) or known
    year = {k: n for k, n in past.items() if k[1] >= start - dt.timedelta(span)}
    total, factor = sum(year.values()), 1
    if known >= 7:
        factor = (sum(n for (_, d), n in year.items() if d.weekday() == day.weekday()) + 1) / (total / 7 + 1)
    if known >= 378:
        near = sum(n for (_, d), n in past.items() if abs((day - d).days - 364) <= 14)
        factor *= (near + 1) / (total * 29 / span + 1)
    return sum(n for (p, _), n in year.items() if p == place) / span * factor


def test_forecast_equals_a_plain_search(spark):
    for days in (800, 60, 30):
        counts = history(days, random.Random(days))
        counts[1, LAST] = 4
        rows = forecast_days(spark.createDataFrame([(*k, n) for k, n in counts.items()], "place int, date date, count bigint"), "place").collect()
        places = {p for p, d in counts if d < LAST - dt.timedelta(27)}
        assert len(rows) == 28 * len(places) == len({(r.place, r.date) for r in rows})
        for r in rows:
            assert r.reports == counts.get((r.place, r.date), 0)
            assert math.isclose(r.forecast, expected(counts, r.place, r.date), rel_tol=1e-9), (days, r)


def test_forecast_without_history(spark):
    empty = spark.createDataFrame([], "place int, date date, count bigint")
    assert forecast_days(empty, "place").collect() == []
    assert forecast_days(spark.createDataFrame([(1, LAST, 3)], empty.schema), "place").collect() == []


def test_mean_counts(spark):
    days = spark.createDataFrame([(LAST - dt.timedelta(i), float(i % 3)) for i in range(10)], "date date, a double")
    counts = spark.createDataFrame([(7, LAST, 5), (8, dt.date(1999, 1, 1), 2)], "precinct int, date date, count bigint")
    means = {(r.precinct, r.mean_count, r.n) for r in least_squares(counts, days, ["a"], key="precinct").collect()}
    assert means == {(7, 0.5, 10), (8, 0.0, 10)}
    assert {r.mean_count for r in least_squares(counts, days.limit(0), ["a"], key="precinct").collect()} == {None}


def test_types_of_a_csv_export(spark, tmp_path):
    columns = ["CMPLNT_NUM", "day", "time", "code", "x", "text", "none"]
    lines = ["1,01/31/2010,23:59:59, 7 ,1.5,a,", "2,,,-3,2,12,", '3,02/28/1015,00:00:00,,1e3," b, ",']
    (tmp_path / "export.csv").write_text("\n".join([",".join(columns), *lines]) + "\n")
    typed = with_inferred_types(read_raw_csv(spark, str(tmp_path / "export.csv"), columns), columns)
    assert [f.dataType.simpleString() for f in typed.schema] == ["bigint", "date", "int", "bigint", "double", "string", "string"]
    assert sorted(map(tuple, typed.collect())) == [
        (1, dt.date(2010, 1, 31), 86_399, 7, 1.5, "a", None), (2, None, None, -3, 2.0, "12", None),
        (3, dt.date(1015, 2, 28), 0, None, 1000.0, " b, ", None)]


def test_types_that_most_cells_fit(spark):
    rows = [(f"0{i}/01/2010", "7") for i in range(1, 10)] + [("01/32/2010", "x")]
    df = spark.createDataFrame(rows, "day string, code string")
    assert with_inferred_types(df, df.columns).dtypes == [("day", "string"), ("code", "string")]
    typed = with_inferred_types(df, df.columns, share=0.9)
    assert typed.dtypes == [("day", "date"), ("code", "bigint")]
    assert typed.where("day is null and code is null").count() == 1
