"""Jobs on incidents as stretches of time: how many at once, in what weather, in bursts or long runs, over which days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.columns import CODE, END_DATE, END_TIME, ID, PRECINCT, START_DATE, START_TIME, YEARS
from blotter.functions.cells import good_date, parse_int, parse_time
from blotter.operators import episodes as E
from blotter.operators.prepare import filter_valid_dates, filter_valid_instants
from blotter.plans import duck as D
from blotter.sources.sinks import output_path, store_and_read
from blotter.sources.tables import complaints, read_table


def incidents_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """The most incidents in progress at once per precinct and day, and the second of the day when that was reached.

    Counts the complaints with valid start and end instants, from the first to the last second of each.
    """
    def instant(day: str, time: str):
        return F.unix_date(good_date(day)).cast("bigint") * E.DAY + parse_time(time)

    rows = filter_valid_instants(complaints(spark, folder)).select(
        parse_int(PRECINCT).alias("precinct"), instant(START_DATE, START_TIME).alias("start"), instant(END_DATE, END_TIME).alias("end"))
    return E.peak_overlap(rows, "precinct")


_INSTANT = "(epoch(CAST({0} AS TIMESTAMP)) + {1})::BIGINT"
_START, _END = (_INSTANT.format(D.good_date(d), D.time(t)) for d, t in ((START_DATE, START_TIME), (END_DATE, END_TIME)))
# The same result by counting, for each start or midnight, every incident that lasts then.
INCIDENTS_IN_PROGRESS_SQL = f"""
WITH i AS (SELECT coalesce({D.integer(PRECINCT)}, -1) AS p, {_START} AS s, {_END} AS e FROM complaints WHERE {_START} <= {_END}),
moments AS (
  SELECT p, s AS t FROM i
  UNION SELECT p, unnest(generate_series(s // 86400 * 86400 + 86400, e, 86400)) FROM i),
n AS (SELECT m.p, m.t, count(*) AS n FROM moments m JOIN i ON i.p = m.p AND m.t BETWEEN i.s AND i.e GROUP BY ALL)
SELECT nullif(p, -1) AS precinct, DATE '1970-01-01' + (t // 86400)::INTEGER AS date, n AS most_at_once, (t % 86400)::INTEGER AS peak_time
FROM n QUALIFY row_number() OVER (PARTITION BY p, t // 86400 ORDER BY n DESC, t) = 1
"""


def complaint_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Each complaint with the latest complete weather reading and the latest price index of its start date.

    A day without a complete reading takes the last one before it. The looked-up tables have a row
    for each day on which a complaint started, at most ten years of days, and are broadcast.
    """
    rows = complaints(spark, folder).select(ID, good_date(START_DATE).alias("start"))
    weather = read_table(spark, folder, "weather").where("TMAX is not null and PRCP is not null").select(
        F.try_to_date(F.col("DATE").cast("string"), "yyyyMMdd").alias("start"), "STATION", F.col("TMAX").alias("tmax"), F.col("PRCP").alias("prcp"))
    daily = weather.groupBy("start").agg(F.min(F.struct("STATION", "tmax", "prcp")).alias("r")).select("start", "r.tmax", "r.prcp")
    prices = read_table(spark, folder, "price_index").select(F.col("month").alias("start"), "all_items")
    reading = E.latest_before(rows, daily, "start").withColumnRenamed("reading", "weather")
    index = E.latest_before(rows, prices, "start").withColumnRenamed("reading", "prices")
    return rows.join(F.broadcast(reading), "start", "left").join(F.broadcast(index), "start", "left").select(
        ID, "start", F.col("weather.start").alias("weather_date"), "weather.tmax", "weather.prcp", F.col("prices.start").alias("index_month"), "prices.all_items")


COMPLAINT_CONDITIONS_SQL = f"""
WITH c AS (SELECT {ID}, {D.good_date(START_DATE)} AS start FROM complaints),
w AS (SELECT CAST(try_strptime(CAST(DATE AS VARCHAR), '%Y%m%d') AS DATE) AS d, arg_min(TMAX, STATION) AS tmax, arg_min(PRCP, STATION) AS prcp
      FROM weather WHERE TMAX IS NOT NULL AND PRCP IS NOT NULL GROUP BY d)
SELECT c.*, w.d AS weather_date, w.tmax, w.prcp, p.month AS index_month, p.all_items
FROM c ASOF LEFT JOIN w ON c.start >= w.d ASOF LEFT JOIN price_index p ON c.start >= p.month
"""


def _placed(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints with a good start date and whole plane coordinates: (id, code, x, y, day)."""
    return complaints(spark, folder).select(
        ID, parse_int(CODE).alias("code"), parse_int("X_COORD_CD").alias("x"), parse_int("Y_COORD_CD").alias("y"), good_date(START_DATE).alias("day")).dropna(
        subset=["x", "y", "day"])


def offence_bursts(spark: SparkSession, folder: str, gap: int = 3) -> DataFrame:
    """Bursts of one offence at one exact place: two or more complaints with at most `gap` days from one to the next."""
    return E.bursts(_placed(spark, folder).where("code is not null"), ["code", "x", "y"], "day", ID, gap)


OFFENCE_BURSTS_SQL = f"""
WITH i AS (
  SELECT DISTINCT {ID} AS id, {D.integer(CODE)} AS code, {D.integer('X_COORD_CD')} AS x, {D.integer('Y_COORD_CD')} AS y, {D.good_date(START_DATE)} AS d FROM complaints),
marked AS (SELECT *, coalesce(d - lag(d) OVER w > 3, true)::INTEGER AS opens FROM i
           WHERE code IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND d IS NOT NULL WINDOW w AS (PARTITION BY code, x, y ORDER BY d, id)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY code, x, y ORDER BY d, id) AS burst FROM marked)
SELECT code, x, y, min(d) AS first_day, max(d) AS last_day, count(DISTINCT id) AS complaints FROM numbered GROUP BY code, x, y, burst HAVING count(DISTINCT id) > 1
"""


def quiet_and_busy_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The longest runs of days with and without a date-valid complaint for each precinct and code, within ten years."""
    rows = filter_valid_dates(complaints(spark, folder)).select(parse_int(PRECINCT).alias("precinct"), parse_int(CODE).alias("code"), good_date(START_DATE).alias("day"))
    return E.longest_runs(rows, ["precinct", "code"], "day")


# The same result over the whole calendar of every key.
QUIET_AND_BUSY_RUNS_SQL = f"""
WITH i AS (SELECT DISTINCT coalesce({D.integer(PRECINCT)}, -1) AS p, coalesce({D.integer(CODE)}, -1) AS c, {D.good_date(START_DATE)} AS d FROM complaints WHERE {D.date_valid()}),
days AS (SELECT k.p, k.c, g::DATE AS d, i.d IS NOT NULL AS busy
         FROM (SELECT DISTINCT p, c FROM i) k CROSS JOIN generate_series(TIMESTAMP '{YEARS[0]}-01-01', TIMESTAMP '{YEARS[1]}-12-31', INTERVAL 1 DAY) t(g)
         LEFT JOIN i ON i.p = k.p AND i.c = k.c AND i.d = g::DATE),
runs AS (SELECT p, c, busy, count(*)::INTEGER AS n, min(d) AS start FROM (
           SELECT *, row_number() OVER (PARTITION BY p, c ORDER BY d) - row_number() OVER (PARTITION BY p, c, busy ORDER BY d) AS run FROM days) GROUP BY p, c, busy, run),
best AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY p, c, busy ORDER BY n DESC, start) = 1)
SELECT nullif(b.p, -1) AS precinct, nullif(b.c, -1) AS code, b.n AS busy_days, b.start AS busy_from, coalesce(q.n, 0) AS quiet_days, q.start AS quiet_from
FROM best b LEFT JOIN best q ON q.p = b.p AND q.c = b.c AND NOT q.busy WHERE b.busy
"""


def special_days_spanned(spark: SparkSession, folder: str) -> DataFrame:
    """Every special day that an incident of several days spans, with the day of the incident that it is."""
    rows = complaints(spark, folder).select(ID, good_date(START_DATE).alias("start"), good_date(END_DATE).alias("end")).where("start < end")
    years = F.explode(F.sequence(F.lit(YEARS[0]), F.lit(YEARS[1])))
    named = read_table(spark, folder, "special_days").select(F.col("name").alias("day_name"), "month_day", years.alias("year"))
    dates = named.select("day_name", F.try_to_date(F.concat_ws("-", "year", "month_day"), "yyyy-MM-dd").alias("date"))
    return E.days_within(rows, dates, "start", "end", "date").select(ID, "date", "day_name", (F.date_diff("date", "start") + 1).alias("day_of_incident"))


SPECIAL_DAYS_SPANNED_SQL = f"""
WITH i AS (SELECT {ID}, {D.good_date(START_DATE)} AS s, {D.good_date(END_DATE)} AS e FROM complaints),
d AS (SELECT name, CAST(try_strptime(y || '-' || month_day, '%Y-%m-%d') AS DATE) AS d FROM special_days, generate_series({YEARS[0]}, {YEARS[1]}) t(y))
SELECT {ID}, d.d AS date, name AS day_name, (d.d - s + 1)::INTEGER AS day_of_incident FROM i JOIN d ON d.d BETWEEN s AND e WHERE s < e
"""


def distinct_places_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of different places with incidents per month, per year and in all, from one stored sketch per day."""
    sketches = store_and_read(E.place_sketches(_placed(spark, folder), "day", ["x", "y"]), output_path(spark, "daily_place_sketches", folder))
    return E.places_by_period(sketches, "day")
