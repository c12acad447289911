"""Overlaps, readings, bursts, runs and spans of made-up incidents, compared with searches that try everything."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from blotter.operators import episodes as E
from blotter.plans import validation as V
from blotter.sources.sinks import output_path
from conftest import data_dir

FIRST = dt.date(2010, 1, 1)


def test_peak_overlap(spark):
    rng = random.Random(1)
    begin = (FIRST - dt.date(1970, 1, 1)).days * E.DAY
    rows = []
    for _ in range(60):
        start = begin + rng.choice([0, 1, 43_200, E.DAY - 1, rng.randrange(4 * E.DAY)])
        rows.append((rng.choice([1, 2, None]), start, start + rng.choice([0, 1, E.DAY, 3 * E.DAY, rng.randrange(E.DAY)])))
    rows += [(7, begin, begin), (7, begin + 9 * E.DAY - 1, begin + 9 * E.DAY - 1)]  # two short ones, far apart
    want = {}
    for key in {r[0] for r in rows}:
        mine = [(s, e) for k, s, e in rows if k == key]
        for day in range(begin, max(e for _, e in mine) + 1, E.DAY):
            moments = {day} | {s for s, _ in mine if day <= s < day + E.DAY}
            most, early = max((sum(s <= t <= e for s, e in mine), -t) for t in moments)
            if most:
                want[key, day // E.DAY] = most, -early % E.DAY
    found = E.peak_overlap(spark.createDataFrame(rows, "place int, start bigint, end bigint"), "place").collect()
    assert {(r.place, (r.date - dt.date(1970, 1, 1)).days): (r.most_at_once, r.peak_time) for r in found} == want


def test_latest_reading_is_carried_over_years(spark):
    readings = [(dt.date(2006, 3, 1), 1.0), (dt.date(2006, 3, 9), 2.0), (dt.date(2009, 5, 5), 3.0)]
    asked = [dt.date(2006, 2, 1), dt.date(2006, 3, 1), dt.date(2006, 3, 8), dt.date(2007, 1, 1), dt.date(2009, 5, 4), dt.date(2009, 5, 6), dt.date(2015, 1, 1), None]
    found = E.latest_before(spark.createDataFrame([(d,) for d in asked * 2], "day date"), spark.createDataFrame(readings, "day date, value double"), "day")
    assert {r.day: r.reading and r.reading.value for r in found.collect()} == {
        d: max(((a, b) for a, b in readings if a <= d), default=(None, None))[1] for d in asked if d}


def test_bursts_and_runs(spark):
    rng = random.Random(2)
    rows = [(rng.choice([1, 2, 3, None]), FIRST + dt.timedelta(int(rng.expovariate(0.02))), rng.randint(1, 60)) for _ in range(150)]
    rows += [(9, FIRST + dt.timedelta(i), i) for i in range(365)]  # busy every day of the year
    df = spark.createDataFrame(rows, "key int, day date, id int")
    want, runs = set(), {}
    for key in {r[0] for r in rows}:
        days = sorted({d for k, d, _ in rows if k == key})
        burst = [days[0]]
        for day in [*days[1:], dt.date.max]:
            if (day - burst[-1]).days > 3:
                ids = {i for k, d, i in rows if k == key and burst[0] <= d <= burst[-1]}
                if len(ids) > 1:
                    want.add((key, burst[0], burst[-1], len(ids)))
                burst = []
            burst.append(day)
        calendar = [FIRST + dt.timedelta(i) for i in range(365)]
        best = {True: (0, None), False: (0, None)}
        length = 0
        for i, day in enumerate(calendar):
            length = length + 1 if i and (day in days) == (calendar[i - 1] in days) else 1
            if length > best[day in days][0]:
                best[day in days] = length, day - dt.timedelta(length - 1)
        runs[key] = *best[True], *best[False]
    assert {tuple(r) for r in E.bursts(df.where("key is not null"), ["key"], "day", "id").collect()} == {w for w in want if w[0]}
    found = E.longest_runs(df.where("day < '2011-01-01'"), ["key"], "day", (2010, 2010)).collect()
    assert {r.key: tuple(r)[1:] for r in found} == runs


def test_days_within(spark):
    rng = random.Random(3)
    spans = [(i, FIRST + dt.timedelta(rng.randint(0, 90)), FIRST + dt.timedelta(rng.randint(0, 400))) for i in range(50)]
    days = [(f"day {i}", FIRST + dt.timedelta(rng.randint(0, 400))) for i in range(20)] * 2
    found = E.days_within(spark.createDataFrame(spans, "id int, start date, end date"), spark.createDataFrame(days, "name string, day date"), "start", "end", "day")
    assert sorted((r.id, r.name) for r in found.collect()) == sorted((i, n) for i, s, e in spans for n, d in days if s <= d <= e)


def test_places_are_estimated_within_five_percent(spark):
    rows = spark.range(60_000).select((F.col("id") % 7_000).alias("x"), F.lit(1).alias("y"), F.date_add(F.lit(FIRST), (F.col("id") * 7 % 700).cast("int")).alias("day"))
    found = {(r.first_day, r.last_day): r.places_estimate for r in E.places_by_period(E.place_sketches(rows, "day", ["x", "y"]), "day").collect()}
    places = [(r.day, r.x) for r in rows.collect()]
    assert len(found) == 23 + 2 + 1
    for (first, last), estimate in found.items():
        exact = len({x for d, x in places if first <= d <= last})
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_both_sides_of_the_quarantine_are_stored(spark):
    folder = data_dir("sf0.001")
    quarantined = V.quarantine_invalid_rows(spark, folder)
    path = output_path(spark, "split_complaints", folder)
    total = spark.read.parquet(f"{folder}/complaints.parquet").count()
    assert spark.read.parquet(f"{path}/rows=clean").count() == total - quarantined.count() > 0
    assert spark.read.parquet(f"{path}/rows=quarantined").count() == quarantined.count() > 0
