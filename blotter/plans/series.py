"""Series jobs: standardised and smoothed totals, outside indicators, correlations.

Daily and monthly totals are aggregates of the export, bounded by the
calendar. Outside indicators (prices, unemployment, weather, street-count
estimates) are small fixed tables; they are joined to the totals on the
period, never paired by position, so gaps in either side cannot misalign them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.columns import BOROUGHS, PRECINCT, REPORT_DATE, START_DATE
from blotter.functions.cells import good_date, parse_date, parse_int
from blotter.operators import counts as C, series as S
from blotter.operators.prepare import filter_valid_dates, normalize_area, unpivot_periods
from blotter.operators.reshape import complete_series
from blotter.plans import duck as D
from blotter.sources.sinks import output_path, store_and_read
from blotter.sources.tables import complaints, read_table


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return C.daily_totals(complaints(spark, folder))


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    return C.monthly_totals(_daily(spark, folder))


def zscored_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals with their population z-score."""
    return S.zscore(_daily(spark, folder), "count").select("date", "count", "z")


def smoothed_daily_totals(spark: SparkSession, folder: str, radius: int = 10) -> DataFrame:
    """Centred moving average of daily totals over 2 * radius + 1 rows, clipped at the ends."""
    return S.moving_average(_daily(spark, folder), "count", "date", radius).select("date", "count", "smoothed")


def smoothed_monthly_totals(spark: SparkSession, folder: str, radius: int = 2) -> DataFrame:
    """Monthly totals, z-scored and smoothed by a centred mean over 2 * radius + 1 months."""
    z = S.zscore(_monthly(spark, folder), "count")
    return S.moving_average(z, "z", "month", radius).select("month", "count", "z", "smoothed")


def offence_monthly_trends(spark: SparkSession, folder: str, radius: int = 1) -> DataFrame:
    """Per code: zero-filled monthly series, z-scored, then smoothed over 2 * radius + 1 months."""
    counts = store_and_read(C.counts_by_year_month(complaints(spark, folder)), output_path(spark, "monthly_counts", folder))
    full = complete_series(counts, "code", "month")
    z = S.zscore(full, "count", by=["code"])
    trend = S.moving_average(z, "z", "month", radius, by=["code"], out="trend")
    return trend.withColumn("trend", F.when(F.col("z").isNotNull(), F.col("trend"))).select(
        "code", "month", "count", "z", "trend")


def unemployment_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """The year-by-month unemployment sheet as (month, rate), null months dropped."""
    return unpivot_periods(read_table(spark, folder, "unemployment"))


def normalized_area_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Street-count estimates with clean, consistently capitalised area names."""
    est = read_table(spark, folder, "area_estimates")
    return est.select(
        F.col("Year").cast("int").alias("year"), normalize_area("Area").alias("area"),
        F.col("Estimate").cast("bigint").alias("estimate"),
    )


def _indicator(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if name == "unemployment":
        return unemployment_monthly_series(spark, folder).select("month", F.col("rate").alias("value"))
    prices = read_table(spark, folder, "price_index")
    return prices.select("month", F.col(name).cast("double").alias("value")).filter(F.col("value").isNotNull())


def smoothed_indicator_series(spark: SparkSession, folder: str, radius: int = 1) -> DataFrame:
    """Each outside monthly indicator z-scored and smoothed over 2 * radius + 1 months."""
    parts = [
        _indicator(spark, folder, name).withColumn("series", F.lit(name))
        for name in ("all_items", "medical_care", "unemployment")
    ]
    allv = parts[0].unionByName(parts[1]).unionByName(parts[2])
    z = S.zscore(allv, "value", by=["series"])
    return S.moving_average(z, "z", "month", radius, by=["series"]).select(
        "series", "month", "value", "z", "smoothed")


def _monthly_vs(spark: SparkSession, folder: str, name: str) -> DataFrame:
    pairs = _monthly(spark, folder).join(_indicator(spark, folder, name), "month")
    return S.pearson_test(pairs, "count", "value").select("n", "r", "p")


def monthly_totals_vs_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r and p of unsmoothed monthly totals against the all-items price index."""
    return _monthly_vs(spark, folder, "all_items")


def monthly_totals_vs_medical_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r and p of unsmoothed monthly totals against the medical-care price index."""
    return _monthly_vs(spark, folder, "medical_care")


def monthly_totals_vs_unemployment(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r and p of unsmoothed monthly totals against the unemployment rate."""
    return _monthly_vs(spark, folder, "unemployment")


def daily_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """(date, tmax): weather days with a maximum temperature, repeated identical rows once."""
    w = read_table(spark, folder, "weather").dropDuplicates()
    return w.select(
        F.try_to_date(F.col("DATE").cast("string"), "yyyyMMdd").alias("date"), F.col("TMAX").alias("tmax")
    ).filter(F.col("tmax").isNotNull() & F.col("date").isNotNull())


def daily_totals_vs_temperature(spark: SparkSession, folder: str, years: tuple[int, int] = (2009, 2015)) -> DataFrame:
    """Pearson r and p of unsmoothed daily totals against maximum temperature in the years."""
    daily = _daily(spark, folder).filter(F.year("date").between(*years))
    pairs = daily.join(daily_temperatures(spark, folder), "date")
    return S.pearson_test(pairs, "count", "tmax").select("n", "r", "p")


def weather_days(spark: SparkSession, folder: str, years: tuple[int, int]) -> DataFrame:
    """One row per station and day of the years with a temperature and rain, and 0/1 marks of special kinds of days."""
    date = F.try_to_date(F.col("DATE").cast("string"), "yyyyMMdd")
    days = read_table(spark, folder, "weather").dropDuplicates(["STATION", "DATE"]).select(
        date.alias("date"), F.col("TMAX").alias("tmax"), F.col("PRCP").alias("prcp")).dropna().where(F.year("date").between(*years))
    special = read_table(spark, folder, "special_days").select("month_day", F.lit(1).alias("special_day")).distinct()
    return days.withColumn("month_day", F.date_format("date", "MM-dd")).join(special, "month_day", "left").select(
        "date", "tmax", "prcp", (F.weekday("date") >= 5).cast("int").alias("weekend"), F.coalesce("special_day", F.lit(0)).alias("special_day"),
        (F.dayofmonth("date") == 1).cast("int").alias("first_of_month"))


#: What may move the number of complaints of a day.
DRIVERS = ["tmax", "prcp", "weekend", "special_day", "first_of_month"]


def daily_offence_drivers(spark: SparkSession, folder: str, years: tuple[int, int] = (2009, 2015)) -> DataFrame:
    """How temperature, rain, weekends, special days and first days of a month jointly move each code's daily count."""
    counts = C.counts_by_date(complaints(spark, folder)).where("code is not null")
    return S.least_squares(counts, weather_days(spark, folder, years), DRIVERS).drop("mean_count")


def station_weather_effects(spark: SparkSession, folder: str, years: tuple[int, int] = (2009, 2015)) -> DataFrame:
    """How the same conditions jointly move each precinct's daily count, beside its mean count."""
    counts = C.count_by(filter_valid_dates(complaints(spark, folder)), {"date": parse_date(START_DATE), "precinct": parse_int(PRECINCT)})
    return S.least_squares(counts.where("precinct is not null"), weather_days(spark, folder, years), DRIVERS, key="precinct")


def precinct_report_forecast(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Each precinct's expected and actual reports on the last `days` days known, forecast from the days before."""
    counts = C.count_by(complaints(spark, folder), {"date": good_date(REPORT_DATE), "precinct": parse_int(PRECINCT)}).dropna()
    # One row per precinct and day, which the forecast reads several times.
    return S.forecast_days(store_and_read(counts, output_path(spark, "precinct_report_days", folder)), "precinct", days)


def offence_price_correlation_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Per code, r of its smoothed standardised monthly trend against the price index, ranked by |r|."""
    trends = offence_monthly_trends(spark, folder).withColumn(
        "month", F.to_date(F.concat(F.col("month"), F.lit("-01"))))
    prices = _indicator(spark, folder, "all_items")
    # Codes without a trend, as of a constant series, stay with no pairs and a null r.
    per_code = S.pearson(trends.join(F.broadcast(prices), "month", "left"), "trend", "value", by=["code"])
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.col("code"))
    return per_code.select("code", "n", "r", F.row_number().over(w).cast("int").alias("rank"))


def daily_totals_special_days(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals marked with their named special day and whether they open a month.

    The calendar of special days is keyed by a unique `MM-dd`, so it holds at
    most 366 rows and is broadcast.
    """
    days = read_table(spark, folder, "special_days").select(
        F.col("month_day"), F.col("name").alias("day_name"))
    daily = _daily(spark, folder).withColumn("month_day", F.date_format("date", "MM-dd"))
    return daily.join(F.broadcast(days), "month_day", "left").select(
        "date", "count", "day_name", (F.dayofmonth("date") == 1).alias("first_of_month"))


def borough_offence_vs_area_estimates(spark: SparkSession, folder: str,
                                      years: tuple[int, int] = (2009, 2012)) -> DataFrame:
    """Standardised borough-year-offence counts beside standardised street-count estimates."""
    counts = C.counts_by_year_area(complaints(spark, folder)).filter(
        F.col("year").between(*years) & F.col("borough").isNotNull()
    ).withColumn("borough", normalize_area(F.col("borough")))
    counts = S.zscore(counts, "count", out="count_z")
    est = normalized_area_estimates(spark, folder).filter(
        F.col("area").isin(BOROUGHS) & F.col("estimate").isNotNull())
    est = S.zscore(est, "estimate", out="estimate_z").withColumnRenamed("area", "borough")
    return counts.join(F.broadcast(est), ["year", "borough"], "left").select(
        "year", "borough", "code", "count", "count_z", "estimate", "estimate_z")


# DuckDB statements computing the same results over the tables as views.

_DV = D.date_valid()
_START = D.date("CMPLNT_FR_DT")
_DAILY = f"SELECT {_START} AS date, count(*) AS count FROM complaints WHERE {_DV} GROUP BY ALL"
_MONTHLY = (f"SELECT CAST(date_trunc('month', {_START}) AS DATE) AS month, count(*) AS count "
            f"FROM complaints WHERE {_DV} GROUP BY ALL")
_UNEMP = " UNION ALL ".join(
    f"SELECT make_date(Year, {i + 1}, 1) AS month, CAST({m} AS DOUBLE) AS rate FROM unemployment WHERE {m} IS NOT NULL"
    for i, m in enumerate(["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"])
)


def _z(value: str, part: str = "") -> str:
    over = f"OVER (PARTITION BY {part})" if part else "OVER ()"
    return (f"({value} - avg({value}) {over}) / nullif(stddev_pop({value}) {over}, 0)")


def _smooth(value: str, order: str, radius: int, part: str = "") -> str:
    p = f"PARTITION BY {part} " if part else ""
    return f"avg({value}) OVER ({p}ORDER BY {order} ROWS BETWEEN {radius} PRECEDING AND {radius} FOLLOWING)"


UNEMPLOYMENT_MONTHLY_SERIES_SQL = _UNEMP

ZSCORED_DAILY_TOTALS_SQL = f"SELECT date, count, {_z('count')} AS z FROM ({_DAILY})"

SMOOTHED_DAILY_TOTALS_SQL = f"SELECT date, count, {_smooth('count', 'date', 10)} AS smoothed FROM ({_DAILY})"

SMOOTHED_MONTHLY_TOTALS_SQL = f"""
SELECT month, count, z, {_smooth('z', 'month', 2)} AS smoothed
FROM (SELECT month, count, {_z('count')} AS z FROM ({_MONTHLY}))
"""

NORMALIZED_AREA_ESTIMATES_SQL = """
SELECT CAST(Year AS INTEGER) AS year,
       array_to_string(list_transform(string_split(trim(regexp_replace(Area, '^.* - ', ''),
         chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), ' '),
         lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS area,
       CAST(Estimate AS BIGINT) AS estimate
FROM area_estimates
"""

_YM = f"""SELECT strftime({_START}, '%Y-%m') AS month, {D.integer('KY_CD')} AS code, count(*) AS count
FROM complaints WHERE {_DV} GROUP BY ALL"""

OFFENCE_MONTHLY_TRENDS_SQL = f"""
WITH ym AS ({_YM}),
grid AS (SELECT c.code, m.month, coalesce(ym.count, 0) AS count
         FROM (SELECT DISTINCT code FROM ym) c CROSS JOIN (SELECT DISTINCT month FROM ym) m
         LEFT JOIN ym ON ym.code = c.code AND ym.month = m.month),
z AS (SELECT *, {_z('count', 'code')} AS z FROM grid)
SELECT code, month, count, z, CASE WHEN z IS NOT NULL THEN {_smooth('z', 'month', 1, 'code')} END AS trend FROM z
"""


SMOOTHED_INDICATOR_SERIES_SQL = f"""
WITH s AS (
  SELECT 'all_items' AS series, month, CAST(all_items AS DOUBLE) AS value FROM price_index WHERE all_items IS NOT NULL
  UNION ALL SELECT 'medical_care', month, CAST(medical_care AS DOUBLE) FROM price_index WHERE medical_care IS NOT NULL
  UNION ALL SELECT 'unemployment', month, rate FROM ({_UNEMP})),
z AS (SELECT *, {_z('value', 'series')} AS z FROM s)
SELECT series, month, value, z, {_smooth('z', 'month', 1, 'series')} AS smoothed FROM z
"""

DAILY_TOTALS_SPECIAL_DAYS_SQL = f"""
SELECT d.date, d.count, s.name AS day_name, day(d.date) = 1 AS first_of_month
FROM ({_DAILY}) d LEFT JOIN special_days s ON strftime(d.date, '%m-%d') = s.month_day
"""

BOROUGH_OFFENCE_VS_AREA_ESTIMATES_SQL = f"""
WITH c AS (
  SELECT CAST(year({D.good_date('CMPLNT_FR_DT')}) AS INTEGER) AS year, {D.clean('BORO_NM')} AS b,
         {D.integer('KY_CD')} AS code, count(*) AS count
  FROM complaints WHERE {D.integer('KY_CD')} IS NOT NULL AND {D.integer('KY_CD')} <> 0 GROUP BY ALL),
k AS (SELECT year,
        array_to_string(list_transform(string_split(b, ' '), lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ')
          AS borough, code, count
      FROM c WHERE year BETWEEN 2009 AND 2012 AND b IS NOT NULL),
kz AS (SELECT *, {_z('count')} AS count_z FROM k),
e AS (SELECT * FROM ({NORMALIZED_AREA_ESTIMATES_SQL})
      WHERE area IN ({', '.join(f"'{b}'" for b in BOROUGHS)}) AND estimate IS NOT NULL),
ez AS (SELECT year, area, estimate, {_z('estimate')} AS estimate_z FROM e)
SELECT kz.year, kz.borough, kz.code, kz.count, kz.count_z, ez.estimate, ez.estimate_z
FROM kz LEFT JOIN ez ON kz.year = ez.year AND kz.borough = ez.area
"""

OFFENCE_PRICE_CORRELATION_SCREEN_SQL = f"""
WITH t AS ({OFFENCE_MONTHLY_TRENDS_SQL}),
pairs AS (SELECT t.code, t.trend AS x, CAST(p.all_items AS DOUBLE) AS y
          FROM t JOIN price_index p ON CAST(t.month || '-01' AS DATE) = p.month
          WHERE t.trend IS NOT NULL AND p.all_items IS NOT NULL),
r AS (SELECT code, count(*) AS n,
             CASE WHEN count(*) >= 2 THEN covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) END AS r
      FROM pairs GROUP BY code)
SELECT code, n, r, CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, code) AS INTEGER) AS rank FROM r
"""


def daily_totals_kernel_ridge_fit(spark: SparkSession, folder: str, years: tuple[int, int] = (2009, 2015),
                                  gamma: float = 1.0, alpha: float = 1.0) -> DataFrame:
    """Kernel ridge fit of daily totals on day position within the years; fitted values per day."""
    from blotter.operators.ridge import kernel_ridge_fit, with_positions

    daily = _daily(spark, folder).filter(F.year("date").between(*years))
    series = with_positions(daily, "date")
    return kernel_ridge_fit(series, "x", "count", gamma=gamma, alpha=alpha).select(
        "date", "x", "count", "fitted")
