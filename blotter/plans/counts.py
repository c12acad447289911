"""Count jobs: complaints by start year, month, weekday, hour, date, borough and place.

Every job reads the raw export from `folder`, filters and parses in the scan
stage, aggregates with one partial-then-final shuffle of the count keys, and
writes its result to a file where the job delivers one. Counts keyed
by calendar buckets and codes are bounded by the calendar and the code list,
so the single ordered exports stay small at any input size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.columns import CODE, MAJOR_CODES
from blotter.functions.cells import parse_int
from blotter.operators import counts as C
from blotter.operators.prepare import date_valid, filter_valid_dates, filter_valid_instants, instant_valid
from blotter.plans import duck as D
from blotter.sources.sinks import output_path, read_delimited, store_and_read, write_delimited, write_single_csv
from blotter.sources.tables import complaints


def date_valid_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint rows whose start and end dates are good and in order; open-ended ones dropped."""
    return filter_valid_dates(complaints(spark, folder))


def instant_valid_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint rows with good dates and times whose start instant is not after the end."""
    return filter_valid_instants(complaints(spark, folder))


def _single_file(spark: SparkSession, folder: str, df: DataFrame, name: str, schema: str, order: list) -> DataFrame:
    path = output_path(spark, name, folder)
    write_single_csv(df, path, order)
    return read_delimited(spark, path, schema)


def _folder(spark: SparkSession, folder: str, df: DataFrame, name: str, schema: str, sep: str = ",") -> DataFrame:
    path = output_path(spark, name, folder)
    write_delimited(df, path, sep=sep)
    return read_delimited(spark, path, schema, sep=sep)


def yearly_offence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Date-valid complaints per start year and code, exported as one file ordered by year, count desc, code."""
    df = C.counts_by_year(complaints(spark, folder))
    return _single_file(spark, folder, df, "yearly_offence_counts", "year int, code int, count bigint",
                        [F.col("year"), F.col("count").desc(), F.col("code")])


def month_of_year_offence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Date-valid complaints per calendar month 1-12 and code, one ordered file."""
    df = C.counts_by_month_of_year(complaints(spark, folder))
    return _single_file(spark, folder, df, "month_of_year_offence_counts", "month int, code int, count bigint",
                        [F.col("month"), F.col("count").desc(), F.col("code")])


def weekday_offence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Date-valid complaints per ISO weekday (Monday = 1) and code, one ordered file."""
    df = C.counts_by_weekday(complaints(spark, folder))
    return _single_file(spark, folder, df, "weekday_offence_counts", "day int, code int, count bigint",
                        [F.col("day"), F.col("count").desc(), F.col("code")])


def hourly_offence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints with valid instants per start hour and code, written as comma-separated parts."""
    df = C.counts_by_hour(complaints(spark, folder)).orderBy("hour", "code")
    return _folder(spark, folder, df, "hourly_offence_counts", "hour int, code int, count bigint")


def daily_offence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Date-valid complaints per start date and code, ordered by typed date then code."""
    df = C.counts_by_date(complaints(spark, folder)).orderBy("date", "code")
    return _folder(spark, folder, df, "daily_offence_counts", "date date, code int, count bigint")


def year_month_offence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Date-valid complaints per start yyyy-MM and code."""
    df = C.counts_by_year_month(complaints(spark, folder)).orderBy("month", "code")
    return _folder(spark, folder, df, "year_month_offence_counts", "month string, code int, count bigint")


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Date-valid complaints per start date, all offences together."""
    df = C.daily_totals(complaints(spark, folder)).orderBy("date")
    return _folder(spark, folder, df, "daily_totals", "date date, count bigint")


def borough_year_offence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All complaints per start year, borough and code; bad dates and blank boroughs are groups."""
    df = C.counts_by_year_area(complaints(spark, folder))
    return _folder(spark, folder, df, "borough_year_offence_counts",
                   "year int, borough string, code int, count bigint", sep="\t")


def location_offence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints per exact (lat, lon) point for the nine major codes."""
    df = C.counts_by_location(complaints(spark, folder), MAJOR_CODES)
    return _folder(spark, folder, df, "location_offence_counts", "lat double, lon double, code int, count bigint")


def offence_code_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Every (code, label) pair with its count over all complaints."""
    return C.code_dictionary(complaints(spark, folder))


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals summed into calendar months, month being its first day."""
    return C.monthly_totals(C.daily_totals(complaints(spark, folder)))


def offence_weekday_hour_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """A weekly heatmap of each offence: complaints per ISO weekday and start hour, zeros included."""
    return C.weekly_heatmap(complaints(spark, folder))


def precinct_offence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All complaints per start year, precinct and code, the finer geography beside the boroughs."""
    return C.counts_by_year_precinct(complaints(spark, folder))


def open_ended_offence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ended and open-ended incidents per start year and code: what the date filter leaves out."""
    return C.open_ended_counts(complaints(spark, folder))


def report_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of the days between incident and report, per code."""
    return C.report_delays(complaints(spark, folder))


def precinct_period_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each precinct's complaints per code over the last four weeks and the year to date, beside those of a year before."""
    daily = C.daily_precinct_reports(complaints(spark, folder))
    return C.compare_periods(store_and_read(daily, output_path(spark, "daily_precinct_reports", folder)))


def premises_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints per kind of place and start hour, a whole day for every kind."""
    return C.premises_hours(complaints(spark, folder))


PREMISES_HOUR_PROFILE_SQL = f"""
WITH i AS (SELECT {D.clean('PREM_TYP_DESC')} AS premises, {D.time('CMPLNT_FR_TM')} // 3600 AS hour FROM complaints
           WHERE {D.good_date('CMPLNT_FR_DT')} + to_seconds({D.time('CMPLNT_FR_TM')}) <= {D.good_date('CMPLNT_TO_DT')} + to_seconds({D.time('CMPLNT_TO_TM')}))
SELECT p.premises, h::INTEGER AS hour, count(i.hour) AS count FROM (SELECT DISTINCT premises FROM i) p CROSS JOIN range(24) t(h)
LEFT JOIN i ON i.premises IS NOT DISTINCT FROM p.premises AND i.hour = h GROUP BY ALL
"""


def borough_offence_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each borough's share of an offence per year beside its share of all complaints; a ratio above 1 is over-represented.

    The shares are windows over the counts, whose number the years, boroughs and codes bound.
    """
    return C.shares_by_area(C.counts_by_year_area(complaints(spark, folder)))


BOROUGH_OFFENCE_SHARES_SQL = f"""
WITH c AS (SELECT year({D.good_date('CMPLNT_FR_DT')}) AS year, {D.clean('BORO_NM')} AS borough, {D.integer('KY_CD')} AS code, count(*) AS count
           FROM complaints WHERE {D.integer('KY_CD')} <> 0 GROUP BY ALL),
s AS (SELECT *, count / sum(count) OVER (PARTITION BY year, code) AS offence_share,
             sum(count) OVER (PARTITION BY year, borough) / sum(count) OVER (PARTITION BY year) AS overall_share FROM c)
SELECT *, offence_share / overall_share AS ratio FROM s
"""


def count_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Read every count file back and compare its total with the complaints that it should count."""
    code = parse_int(CODE)
    source = complaints(spark, folder).agg(
        F.count_if(date_valid()).alias("dates"), F.count_if(instant_valid()).alias("instants"),
        F.count_if(code.isNotNull() & (code != 0)).alias("codes"))
    files = {
        yearly_offence_counts: "dates", month_of_year_offence_counts: "dates", weekday_offence_counts: "dates",
        hourly_offence_counts: "instants", daily_offence_counts: "dates", year_month_offence_counts: "dates",
        borough_year_offence_counts: "codes", daily_totals: "dates",
    }
    totals = [job(spark, folder).agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("count"), F.lit(0)).alias("total")).select(
        F.lit(job.__name__).alias("name"), "n_rows", "total", F.lit(rows).alias("rows")) for job, rows in files.items()]
    known = source.select(F.explode(F.create_map(*[x for c in source.columns for x in (F.lit(c), F.col(c))])).alias("rows", "source_rows"))
    return reduce(DataFrame.union, totals).join(known, "rows").select(
        "name", "n_rows", "total", "source_rows", (F.col("source_rows") - F.col("total")).alias("missing"))


# DuckDB statements computing the same results over the tables as views.

_DV = D.date_valid()
_START = D.date("CMPLNT_FR_DT")
_CODE = D.integer("KY_CD")

DATE_VALID_COMPLAINTS_SQL = f"SELECT * FROM complaints WHERE {_DV}"

INSTANT_VALID_COMPLAINTS_SQL = f"""
SELECT * EXCLUDE (s, e, st, et) FROM (
  SELECT *, {D.good_date('CMPLNT_FR_DT')} AS s, {D.good_date('CMPLNT_TO_DT')} AS e,
         {D.time('CMPLNT_FR_TM')} AS st, {D.time('CMPLNT_TO_TM')} AS et
  FROM complaints)
WHERE s IS NOT NULL AND e IS NOT NULL AND st IS NOT NULL AND et IS NOT NULL
  AND (s < e OR (s = e AND st <= et))
"""

YEARLY_OFFENCE_COUNTS_SQL = f"""
SELECT CAST(year({_START}) AS INTEGER) AS year, {_CODE} AS code, count(*) AS count
FROM complaints WHERE {_DV} GROUP BY ALL
"""

MONTH_OF_YEAR_OFFENCE_COUNTS_SQL = f"""
SELECT CAST(month({_START}) AS INTEGER) AS month, {_CODE} AS code, count(*) AS count
FROM complaints WHERE {_DV} GROUP BY ALL
"""

WEEKDAY_OFFENCE_COUNTS_SQL = f"""
SELECT CAST(isodow({_START}) AS INTEGER) AS day, {_CODE} AS code, count(*) AS count
FROM complaints WHERE {_DV} GROUP BY ALL
"""

HOURLY_OFFENCE_COUNTS_SQL = f"""
SELECT CAST(st // 3600 AS INTEGER) AS hour, code, count(*) AS count FROM (
  SELECT {D.good_date('CMPLNT_FR_DT')} AS s, {D.good_date('CMPLNT_TO_DT')} AS e,
         {D.time('CMPLNT_FR_TM')} AS st, {D.time('CMPLNT_TO_TM')} AS et, {_CODE} AS code
  FROM complaints)
WHERE s IS NOT NULL AND e IS NOT NULL AND st IS NOT NULL AND et IS NOT NULL
  AND (s < e OR (s = e AND st <= et))
GROUP BY ALL
"""

DAILY_OFFENCE_COUNTS_SQL = f"""
SELECT {_START} AS date, {_CODE} AS code, count(*) AS count
FROM complaints WHERE {_DV} GROUP BY ALL
"""

YEAR_MONTH_OFFENCE_COUNTS_SQL = f"""
SELECT strftime({_START}, '%Y-%m') AS month, {_CODE} AS code, count(*) AS count
FROM complaints WHERE {_DV} GROUP BY ALL
"""

DAILY_TOTALS_SQL = f"""
SELECT {_START} AS date, count(*) AS count FROM complaints WHERE {_DV} GROUP BY ALL
"""

MONTHLY_TOTALS_SQL = f"""
SELECT CAST(date_trunc('month', {_START}) AS DATE) AS month, count(*) AS count
FROM complaints WHERE {_DV} GROUP BY ALL
"""

BOROUGH_YEAR_OFFENCE_COUNTS_SQL = f"""
SELECT CAST(year({D.good_date('CMPLNT_FR_DT')}) AS INTEGER) AS year, {D.clean('BORO_NM')} AS borough,
       {_CODE} AS code, count(*) AS count
FROM complaints WHERE {_CODE} IS NOT NULL AND {_CODE} <> 0 GROUP BY ALL
"""

LOCATION_OFFENCE_COUNTS_SQL = f"""
SELECT {D.point_part('Lat_Lon', 1)} AS lat, {D.point_part('Lat_Lon', 2)} AS lon, {_CODE} AS code,
       count(*) AS count
FROM complaints WHERE {_CODE} IN ({', '.join(str(c) for c in MAJOR_CODES)}) GROUP BY ALL
"""

OFFENCE_CODE_DICTIONARY_SQL = f"""
SELECT {_CODE} AS code, OFNS_DESC AS label, count(*) AS count FROM complaints GROUP BY ALL
"""

_INSTANTS = f"""
SELECT s, st, code FROM (
  SELECT {D.good_date('CMPLNT_FR_DT')} AS s, {D.good_date('CMPLNT_TO_DT')} AS e,
         {D.time('CMPLNT_FR_TM')} AS st, {D.time('CMPLNT_TO_TM')} AS et, {_CODE} AS code
  FROM complaints)
WHERE s IS NOT NULL AND e IS NOT NULL AND st IS NOT NULL AND et IS NOT NULL AND (s < e OR (s = e AND st <= et))"""

OFFENCE_WEEKDAY_HOUR_MATRIX_SQL = f"""
WITH v AS ({_INSTANTS}), codes AS (SELECT DISTINCT code FROM v)
SELECT c.code, CAST(d.day AS INTEGER) AS day, CAST(h.hour AS INTEGER) AS hour, count(v.s) AS count
FROM codes c CROSS JOIN range(1, 8) d(day) CROSS JOIN range(24) h(hour)
LEFT JOIN v ON v.code IS NOT DISTINCT FROM c.code AND isodow(v.s) = d.day AND v.st // 3600 = h.hour
GROUP BY ALL
"""

PRECINCT_OFFENCE_COUNTS_SQL = f"""
SELECT CAST(year({D.good_date('CMPLNT_FR_DT')}) AS INTEGER) AS year, {D.integer('ADDR_PCT_CD')} AS precinct,
       {_CODE} AS code, count(*) AS count
FROM complaints WHERE {_CODE} IS NOT NULL AND {_CODE} <> 0 GROUP BY ALL
"""

OPEN_ENDED_OFFENCE_COUNTS_SQL = f"""
SELECT CAST(year(s) AS INTEGER) AS year, code, count(*) FILTER (WHERE e >= s) AS ended,
       count(*) FILTER (WHERE is_open) AS open_ended, count(*) AS total
FROM (SELECT {D.good_date('CMPLNT_FR_DT')} AS s, {D.good_date('CMPLNT_TO_DT')} AS e,
             {D.blank('CMPLNT_TO_DT')} AS is_open, {_CODE} AS code FROM complaints)
WHERE s IS NOT NULL AND (e >= s OR is_open) GROUP BY ALL
"""

REPORT_DELAY_PROFILE_SQL = f"""
SELECT code, count(*) AS n, count(*) FILTER (WHERE days = 0) AS same_day, avg(days) AS mean_days,
       quantile_cont(CAST(days AS DOUBLE), 0.5) AS median_days, quantile_cont(CAST(days AS DOUBLE), 0.9) AS p90_days,
       quantile_cont(CAST(days AS DOUBLE), 0.99) AS p99_days, CAST(max(days) AS INTEGER) AS max_days
FROM (SELECT {D.good_date('RPT_DT')} - {D.good_date('CMPLNT_FR_DT', (1900, 2015))} AS days, {_CODE} AS code FROM complaints)
WHERE days >= 0 GROUP BY code
"""

PRECINCT_PERIOD_REPORT_SQL = f"""
WITH r AS (SELECT {D.good_date('RPT_DT')} AS d, {D.integer('ADDR_PCT_CD')} AS precinct, {_CODE} AS code FROM complaints),
e AS (SELECT max(d) AS l, CAST(max(d) - INTERVAL 1 YEAR AS DATE) AS p FROM r),
c AS (SELECT precinct, code, count(*) FILTER (WHERE d > l - 28 AND d <= l) AS last_28, count(*) FILTER (WHERE d > p - 28 AND d <= p) AS prior_28,
             count(*) FILTER (WHERE year(d) = year(l)) AS ytd, count(*) FILTER (WHERE year(d) = year(p) AND d <= p) AS prior_ytd
      FROM r CROSS JOIN e WHERE d IS NOT NULL GROUP BY precinct, code)
SELECT *, CASE WHEN prior_ytd > 0 THEN 100.0::DOUBLE * (ytd - prior_ytd) / prior_ytd END AS ytd_change FROM c
WHERE last_28 + prior_28 + ytd + prior_ytd > 0
"""

_COUNTED = {
    "yearly_offence_counts": (YEARLY_OFFENCE_COUNTS_SQL, DATE_VALID_COMPLAINTS_SQL),
    "month_of_year_offence_counts": (MONTH_OF_YEAR_OFFENCE_COUNTS_SQL, DATE_VALID_COMPLAINTS_SQL),
    "weekday_offence_counts": (WEEKDAY_OFFENCE_COUNTS_SQL, DATE_VALID_COMPLAINTS_SQL),
    "hourly_offence_counts": (HOURLY_OFFENCE_COUNTS_SQL, INSTANT_VALID_COMPLAINTS_SQL),
    "daily_offence_counts": (DAILY_OFFENCE_COUNTS_SQL, DATE_VALID_COMPLAINTS_SQL),
    "year_month_offence_counts": (YEAR_MONTH_OFFENCE_COUNTS_SQL, DATE_VALID_COMPLAINTS_SQL),
    "borough_year_offence_counts": (BOROUGH_YEAR_OFFENCE_COUNTS_SQL, f"SELECT * FROM complaints WHERE {_CODE} <> 0"),
    "daily_totals": (DAILY_TOTALS_SQL, DATE_VALID_COMPLAINTS_SQL),
}
COUNT_FILE_RECONCILIATION_SQL = " UNION ALL ".join(
    f"SELECT *, source_rows - total AS missing FROM (SELECT '{name}' AS name, (SELECT count(*) FROM ({counts})) AS n_rows, "
    f"(SELECT CAST(coalesce(sum(count), 0) AS BIGINT) FROM ({counts})) AS total, (SELECT count(*) FROM ({rows})) AS source_rows)"
    for name, (counts, rows) in _COUNTED.items())
