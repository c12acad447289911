"""Counts of complaints by time bucket, offence code, borough and place.

Each count is one grouped aggregate: Spark counts partially inside every scan
task, so only one record per key and task crosses the shuffle, however many
rows a hot key such as a very common offence code holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.columns import (
    BOROUGH, CODE, END_DATE, LABEL, MAJOR_CODES, POINT, PRECINCT, PREMISES, REPORT_DATE, START_DATE, START_TIME, YEARS,
)
from blotter.functions.cells import blank, clean_text, good_date, parse_date, parse_int, parse_point, parse_time
from blotter.operators.prepare import filter_valid_dates, filter_valid_instants


def count_by(df: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Count rows per combination of the named key expressions; nulls are groups."""
    return df.groupBy(*[c.alias(n) for n, c in keys.items()]).agg(F.count(F.lit(1)).alias("count"))


def _start() -> Column:
    return parse_date(START_DATE)


def _code() -> Column:
    return parse_int(CODE)


def counts_by_year(df: DataFrame) -> DataFrame:
    """(year, code, count) of date-valid complaints by start year."""
    return count_by(filter_valid_dates(df), {"year": F.year(_start()), "code": _code()})


def counts_by_month_of_year(df: DataFrame) -> DataFrame:
    """(month, code, count) of date-valid complaints by calendar month, years pooled."""
    return count_by(filter_valid_dates(df), {"month": F.month(_start()), "code": _code()})


def counts_by_weekday(df: DataFrame) -> DataFrame:
    """(day, code, count) of date-valid complaints by ISO weekday, Monday = 1."""
    return count_by(filter_valid_dates(df), {"day": F.weekday(_start()) + 1, "code": _code()})


def counts_by_hour(df: DataFrame) -> DataFrame:
    """(hour, code, count) of complaints with valid instants, by start hour."""
    hour = (parse_time(START_TIME) / 3600).cast("int")
    return count_by(filter_valid_instants(df), {"hour": hour, "code": _code()})


def counts_by_date(df: DataFrame) -> DataFrame:
    """(date, code, count) of date-valid complaints by start date."""
    return count_by(filter_valid_dates(df), {"date": _start(), "code": _code()})


def counts_by_year_month(df: DataFrame) -> DataFrame:
    """(month as yyyy-MM, code, count) of date-valid complaints."""
    return count_by(filter_valid_dates(df), {"month": F.date_format(_start(), "yyyy-MM"), "code": _code()})


def daily_totals(df: DataFrame) -> DataFrame:
    """(date, count) of date-valid complaints by start date, all offences together."""
    return count_by(filter_valid_dates(df), {"date": _start()})


def counts_by_year_area(df: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """(year, borough, code, count) over all complaints, no date filter.

    Start dates outside the window or unreadable share one null year; blank
    boroughs are one null group; codes that are 0 or not integers are dropped.
    """
    code = _code()
    kept = df.filter(code.isNotNull() & (code != 0))
    return count_by(kept, {
        "year": F.year(good_date(START_DATE, years)),
        "borough": clean_text(BOROUGH),
        "code": code,
    })


def counts_by_location(df: DataFrame, codes: list[int] = MAJOR_CODES) -> DataFrame:
    """(lat, lon, code, count) for the listed codes; unreadable points are a null group per code."""
    code = _code()
    point = parse_point(POINT)
    return count_by(df.filter(code.isin(codes)), {
        "lat": point["lat"], "lon": point["lon"], "code": code,
    })


def code_dictionary(df: DataFrame) -> DataFrame:
    """(code, label, count) over all complaints; labels exactly as stored, blank ones included."""
    return count_by(df, {"code": _code(), "label": F.col(LABEL)})


def monthly_totals(daily: DataFrame) -> DataFrame:
    """Sum a (date, count) series into (month, count) with month its first day."""
    return daily.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.sum("count").cast("bigint").alias("count")
    )


def weekly_heatmap(df: DataFrame) -> DataFrame:
    """(code, day, hour, count) of complaints with valid instants, 168 rows for every code, zeros included."""
    slot = F.weekday(_start()) * 24 + (parse_time(START_TIME) / 3600).cast("int")
    counts = count_by(filter_valid_instants(df), {"code": _code(), "slot": slot})
    # At most 168 entries for each code.
    codes = counts.groupBy("code").agg(F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias("known"))
    week = codes.select("code", "known", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("slot"))
    return week.select(
        "code", (F.floor(F.col("slot") / 24) + 1).cast("int").alias("day"), (F.col("slot") % 24).cast("int").alias("hour"),
        F.coalesce(F.try_element_at("known", F.col("slot")), F.lit(0)).cast("bigint").alias("count"))


def premises_hours(df: DataFrame) -> DataFrame:
    """(premises, hour, count) of complaints with valid instants, 24 rows for every kind of place, zeros included."""
    hour = (parse_time(START_TIME) / 3600).cast("int")
    counts = count_by(filter_valid_instants(df), {"premises": clean_text(PREMISES), "hour": hour})
    # At most 24 entries for each kind of place.
    known = counts.groupBy("premises").agg(F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("known"))
    day = known.select("premises", "known", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return day.select("premises", "hour", F.coalesce(F.try_element_at("known", "hour"), F.lit(0)).cast("bigint").alias("count"))


def shares_by_area(counts: DataFrame) -> DataFrame:
    """Add to (year, borough, code, count) the borough's share of the offence and of all complaints of the year, and their ratio."""
    def total(*by: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*by))

    shares = counts.withColumns({"offence_share": F.col("count") / total("year", "code"), "overall_share": total("year", "borough") / total("year")})
    return shares.withColumn("ratio", F.col("offence_share") / F.col("overall_share"))


def counts_by_year_precinct(df: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """(year, precinct, code, count) over the rows that `counts_by_year_area` counts; unreadable precincts are one null group."""
    code = _code()
    return count_by(df.filter(code.isNotNull() & (code != 0)), {
        "year": F.year(good_date(START_DATE, years)), "precinct": parse_int(PRECINCT), "code": code})


def open_ended_counts(df: DataFrame) -> DataFrame:
    """(year, code, ended, open_ended, total) of complaints with a good start, by whether an end is known."""
    start, end = good_date(START_DATE), good_date(END_DATE)
    rows = df.select(F.year(start).alias("year"), _code().alias("code"),
                     F.coalesce(end >= start, F.lit(False)).alias("is_ended"), blank(END_DATE).alias("is_open"))
    return rows.filter(F.col("year").isNotNull() & (F.col("is_ended") | F.col("is_open"))).groupBy("year", "code").agg(
        F.count_if("is_ended").alias("ended"), F.count_if("is_open").alias("open_ended"), F.count(F.lit(1)).alias("total"))


def report_delays(df: DataFrame, first_year: int = 1900) -> DataFrame:
    """Per code, how many days passed between an incident's start and its report.

    Starts from `first_year` on count, so that late reports of old incidents do. A quantile
    keeps a counter for each distinct number of days, which the calendar bounds.
    """
    days = F.date_diff(good_date(REPORT_DATE), good_date(START_DATE, (first_year, YEARS[1])))
    quantiles = F.percentile("days", F.array(*map(F.lit, (0.5, 0.9, 0.99))))
    found = df.select(_code().alias("code"), days.alias("days")).filter("days >= 0").groupBy("code").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("days") == 0).alias("same_day"), F.avg("days").alias("mean_days"),
        quantiles.alias("q"), F.max("days").alias("max_days"))
    return found.select("code", "n", "same_day", "mean_days", F.col("q")[0].alias("median_days"),
                        F.col("q")[1].alias("p90_days"), F.col("q")[2].alias("p99_days"), "max_days")


def daily_precinct_reports(df: DataFrame) -> DataFrame:
    """(date, precinct, code, count) by report date; rows without a good report date are left out."""
    reported = good_date(REPORT_DATE)
    return count_by(df.filter(reported.isNotNull()), {"date": reported, "precinct": parse_int(PRECINCT), "code": _code()})


def compare_periods(daily: DataFrame, days: int = 28) -> DataFrame:
    """Counts of the last `days` and of the year to date, beside the same periods one year earlier.

    `daily` has (date, precinct, code, count); its latest date ends the periods. Rows without a
    count in any period are left out, and the change is null without a count to compare with.
    """
    last = daily.agg(F.max("date").alias("last")).withColumn("prior", F.add_months("last", -12))

    def period(end: str, start: Column) -> Column:
        return F.sum(F.when(F.col("date").between(start, F.col(end)), F.col("count")).otherwise(0)).cast("bigint")

    names = ["last_28", "prior_28", "ytd", "prior_ytd"]
    found = daily.crossJoin(F.broadcast(last)).groupBy("precinct", "code").agg(
        period("last", F.date_sub("last", days - 1)).alias(names[0]), period("prior", F.date_sub("prior", days - 1)).alias(names[1]),
        period("last", F.trunc("last", "year")).alias(names[2]), period("prior", F.trunc("prior", "year")).alias(names[3]))
    change = F.try_divide(100.0 * (F.col("ytd") - F.col("prior_ytd")), F.col("prior_ytd"))
    return found.where(" + ".join(names) + " > 0").withColumn("ytd_change", change)
