"""Jobs that reshape the count tables: top codes, labels, marginals, matrices, box statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.columns import CODE, LABEL, START_DATE
from blotter.functions.cells import parse_date, parse_int
from blotter.operators import counts as C, reshape as R
from blotter.operators.prepare import date_valid
from blotter.plans import duck as D
from blotter.sources.sinks import output_path, store_and_read
from blotter.sources.tables import complaints

MONTHS = list(range(1, 13))


def offence_code_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One display label per offence code: its most frequent non-blank label."""
    return R.code_labels(complaints(spark, folder))


def top_offence_codes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k offence codes with the most date-valid complaints."""
    return R.top_categories(C.counts_by_year(complaints(spark, folder)), "code", "count", k).select(
        "rank", "code", "total")


def offence_period_marginals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the yearly offence counts per year and per code."""
    return R.marginal_totals(C.counts_by_year(complaints(spark, folder)), "year", "code")


def _labelled_counts(spark: SparkSession, folder: str, period: str, value: Column) -> tuple[DataFrame, DataFrame]:
    """Date-valid counts by `period` and code, and each code's label, from one scan of the complaints."""
    keys = {period: F.when(date_valid(), value), "code": parse_int(CODE), "label": F.col(LABEL)}
    counts = C.count_by(complaints(spark, folder), keys)
    stored = store_and_read(counts, output_path(spark, f"labelled_{period}_counts", folder))
    valid = stored.where(F.col(period).isNotNull()).groupBy(period, "code").agg(F.sum("count").cast("bigint").alias("count"))
    return valid, R.labels_of_pairs(stored.groupBy("code", "label").agg(F.sum("count").alias("n")))


def offence_counts_with_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly offence counts with each code's chosen label."""
    return R.attach_labels(*_labelled_counts(spark, folder, "year", F.year(parse_date(START_DATE)))).select("year", "code", "label", "count")


def top_offence_month_matrix(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Month-of-year by offence matrix for the k largest codes, labelled."""
    counts, labels = _labelled_counts(spark, folder, "month", F.month(parse_date(START_DATE)))
    monthly = R.keep_top_categories(counts, "code", "count", k)
    wide = R.pivot_counts(monthly, "code", "month", MONTHS, names=[f"m{m:02d}" for m in MONTHS])
    labelled = R.attach_labels(wide, labels)
    return labelled.select("code", "label", *[f"m{m:02d}" for m in MONTHS])


def offence_year_series(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Zero-filled yearly series of the k largest codes over every year present."""
    yearly = store_and_read(C.counts_by_year(complaints(spark, folder)), output_path(spark, "yearly_counts", folder))
    years = yearly.select("year").distinct()
    top = R.top_categories(yearly, "code", "count", k).select("code")
    grid = top.crossJoin(F.broadcast(years))
    return R.fill_grid(grid, yearly, "code", "year")


def borough_year_box_stats(spark: SparkSession, folder: str, years: tuple[int, int] = (2009, 2012)) -> DataFrame:
    """Box-plot statistics of per-offence counts for each year and borough in the window."""
    counts = C.counts_by_year_area(complaints(spark, folder))
    kept = counts.filter(F.col("year").between(*years) & F.col("borough").isNotNull())
    return R.box_stats(kept, "count", ["year", "borough"])


_DV = D.date_valid()
_CODE = D.integer("KY_CD")
_YEARLY = f"""SELECT CAST(year({D.date('CMPLNT_FR_DT')}) AS INTEGER) AS year, {_CODE} AS code, count(*) AS count
FROM complaints WHERE {_DV} GROUP BY ALL"""
_LABELS = f"""
SELECT code, arg_min(label, (-n, label)) FILTER (WHERE NOT {D.blank('label')}) AS label FROM (
  SELECT {_CODE} AS code, OFNS_DESC AS label, count(*) AS n FROM complaints
  WHERE {_CODE} IS NOT NULL GROUP BY ALL)
GROUP BY code"""

OFFENCE_CODE_LABELS_SQL = _LABELS

TOP_OFFENCE_CODES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, code) AS INTEGER) AS rank, code, total FROM (
  SELECT code, CAST(sum(count) AS BIGINT) AS total FROM ({_YEARLY}) GROUP BY code)
ORDER BY total DESC, code LIMIT 10
"""

OFFENCE_PERIOD_MARGINALS_SQL = f"""
SELECT 'year' AS kind, year AS value, CAST(sum(count) AS BIGINT) AS total FROM ({_YEARLY}) GROUP BY year
UNION ALL
SELECT 'code', code, CAST(sum(count) AS BIGINT) FROM ({_YEARLY}) GROUP BY code
"""

OFFENCE_COUNTS_WITH_LABELS_SQL = f"""
SELECT y.year, y.code, l.label, y.count FROM ({_YEARLY}) y LEFT JOIN ({_LABELS}) l ON y.code = l.code
"""

_MONTHLY = f"""SELECT CAST(month({D.date('CMPLNT_FR_DT')}) AS INTEGER) AS month, {_CODE} AS code, count(*) AS count
FROM complaints WHERE {_DV} GROUP BY ALL"""

TOP_OFFENCE_MONTH_MATRIX_SQL = f"""
WITH m AS ({_MONTHLY}),
top AS (SELECT code FROM m GROUP BY code ORDER BY sum(count) DESC, code LIMIT 10)
SELECT top.code, l.label, {', '.join(
    f"CAST(sum(count) FILTER (WHERE month = {i}) AS BIGINT) AS m{i:02d}" for i in MONTHS)}
FROM top JOIN m ON top.code = m.code LEFT JOIN ({_LABELS}) l ON top.code = l.code
GROUP BY top.code, l.label
"""

OFFENCE_YEAR_SERIES_SQL = f"""
WITH y AS ({_YEARLY}),
top AS (SELECT code FROM y GROUP BY code ORDER BY sum(count) DESC, code LIMIT 10)
SELECT top.code, yrs.year, coalesce(y.count, 0) AS count
FROM top CROSS JOIN (SELECT DISTINCT year FROM y) yrs
LEFT JOIN y ON y.code = top.code AND y.year = yrs.year
"""

BOROUGH_YEAR_BOX_STATS_SQL = f"""
WITH c AS (
  SELECT CAST(year({D.good_date('CMPLNT_FR_DT')}) AS INTEGER) AS year, {D.clean('BORO_NM')} AS borough,
         {_CODE} AS code, count(*) AS count
  FROM complaints WHERE {_CODE} IS NOT NULL AND {_CODE} <> 0 GROUP BY ALL),
k AS (SELECT * FROM c WHERE year BETWEEN 2009 AND 2012 AND borough IS NOT NULL),
q AS (SELECT year, borough, count(*) AS n, quantile_cont(count, 0.25) AS q1, quantile_cont(count, 0.5) AS median,
             quantile_cont(count, 0.75) AS q3 FROM k GROUP BY ALL),
w AS (SELECT q.*, min(k.count) FILTER (WHERE k.count >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(k.count) FILTER (WHERE k.count <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q JOIN k USING (year, borough) GROUP BY ALL)
SELECT w.year, w.borough, w.n, w.q1, w.median, w.q3, w.lower_whisker, w.upper_whisker,
       count(*) FILTER (WHERE k.count < w.lower_whisker OR k.count > w.upper_whisker) AS n_outliers
FROM w JOIN k USING (year, borough) GROUP BY ALL
"""
