"""Parsing, calendar fields and row filters over the raw complaint table.

All steps are projections and filters, so Spark runs them in the scan's
stage with no shuffle; only `distinct_rows` shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.columns import (
    COMPLAINT_COLUMNS, END_DATE, END_TIME, FLOAT_COLUMNS, ID, INT_COLUMNS, MONTH_COLUMNS,
    POINT, START_DATE, START_TIME, YEARS, DATE_COLUMNS, TIME_COLUMNS, CODE,
)
from blotter.functions.cells import (
    blank, clean_text, good_date, parse_date, parse_int, parse_number, parse_point, parse_time,
    WHITESPACE,
)
from blotter.operators.recurrence import split_recurring


def typed_columns(columns: list[str] = COMPLAINT_COLUMNS) -> list[Column]:
    """Expressions that type each raw column: dates, seconds of day, integers, doubles, a point."""
    out = []
    for c in columns:
        if c == ID:
            e = F.col(c).cast("bigint")
        elif c in DATE_COLUMNS:
            e = parse_date(c)
        elif c in TIME_COLUMNS:
            e = parse_time(c)
        elif c in INT_COLUMNS:
            e = parse_int(c)
        elif c in FLOAT_COLUMNS:
            e = parse_number(c)
        elif c == POINT:
            e = parse_point(c)
        else:
            e = clean_text(c)
        out.append(e.alias(c))
    return out


def typed_complaints(df: DataFrame) -> DataFrame:
    """Parse the raw export into typed columns; unparseable cells become null."""
    return df.select(*typed_columns([c for c in COMPLAINT_COLUMNS if c in df.columns]))


def add_calendar(df: DataFrame, date_col: str = START_DATE, time_col: str | None = START_TIME) -> DataFrame:
    """Add calendar fields of a raw date (and time) column.

    start_date is the parsed date (any year); year, month, ISO weekday
    (Monday = 1), year_month `yyyy-MM`, month_day `MM-dd` and day of month
    follow from it; hour is the whole hours of the parsed time.
    """
    d = parse_date(date_col)
    cols = {
        "start_date": d,
        "year": F.year(d),
        "month": F.month(d),
        "weekday": F.weekday(d) + 1,
        "hour": (parse_time(time_col) / 3600).cast("int") if time_col else F.lit(None).cast("int"),
        "year_month": F.date_format(d, "yyyy-MM"),
        "month_day": F.date_format(d, "MM-dd"),
        "day": F.dayofmonth(d),
    }
    return df.withColumns(cols)


def complaint_calendar(df: DataFrame) -> DataFrame:
    """Id plus calendar fields of each complaint's start date and time."""
    return add_calendar(df).select(
        ID, "start_date", "year", "month", "weekday", "hour", "year_month", "month_day", "day"
    )


def date_valid(start: str = START_DATE, end: str = END_DATE, years: tuple[int, int] = YEARS,
               keep_open: bool = False) -> Column:
    """Both dates are real days in the window and start <= end.

    With `keep_open`, a blank end date also passes when the start is good.
    """
    s, e = good_date(start, years), good_date(end, years)
    ok = F.coalesce(s <= e, F.lit(False))
    if keep_open:
        ok = ok | (s.isNotNull() & blank(end))
    return ok


def filter_valid_dates(df: DataFrame, start: str = START_DATE, end: str = END_DATE,
                       years: tuple[int, int] = YEARS, keep_open: bool = False) -> DataFrame:
    """Keep rows whose start and end dates are good and in order; open incidents are dropped by default."""
    return df.filter(date_valid(start, end, years, keep_open))


def instant_valid(years: tuple[int, int] = YEARS) -> Column:
    """Both dates and times are good and the start instant is not after the end instant."""
    s, e = good_date(START_DATE, years), good_date(END_DATE, years)
    st, et = parse_time(START_TIME), parse_time(END_TIME)
    # Seconds since an epoch order (date, time) instants in one comparison;
    # a null part makes the comparison null, which the filter drops.
    start = F.unix_date(s).cast("long") * 86400 + st
    end = F.unix_date(e).cast("long") * 86400 + et
    return F.coalesce(start <= end, F.lit(False))


def filter_valid_instants(df: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Keep rows with good dates and times whose start instant is not after the end."""
    return df.filter(instant_valid(years))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact copies of rows: equal in every column, null equal to null.

    Only rows whose hash recurs are compared as a whole; the others never leave their task. Spark
    deduplicates map-side before the shuffle, so a row repeated very often costs one record per task.
    """
    recurring, single = split_recurring(df, df.columns)
    return recurring.dropDuplicates().union(single)


def normalize_area(col: str | Column = "Area") -> Column:
    """Area name: text after the last ` - `, trimmed, each word capitalised."""
    c = F.col(col) if isinstance(col, str) else col
    return F.initcap(F.btrim(F.substring_index(c, " - ", -1), F.lit(WHITESPACE)))


def unpivot_periods(df: DataFrame, year_col: str = "Year", month_cols: list[str] = MONTH_COLUMNS,
                    value_name: str = "rate") -> DataFrame:
    """Flatten a year-by-month sheet into (month, value) rows; null months are dropped."""
    long = df.select(
        F.col(year_col).alias("_year"),
        F.inline(F.array(*[
            F.struct(F.lit(i + 1).alias("_m"), F.col(c).cast("double").alias(value_name))
            for i, c in enumerate(month_cols)
        ])),
    )
    return long.filter(F.col(value_name).isNotNull()).select(
        F.make_date("_year", "_m", F.lit(1)).alias("month"), value_name
    )
