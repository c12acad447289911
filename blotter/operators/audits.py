"""Consistency checks between the date and time fields of a complaint.

Each check is a predicate over one row, so listing its rows is a filter in
the scan stage, and `audit_summary` counts every check in one pass with
`count_if` instead of one scan per check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.columns import END_DATE, END_TIME, ID, REPORT_DATE, START_DATE, START_TIME, YEARS
from blotter.functions.cells import cell_tag, good_date, parse_time


def end_before_start_pred(years: tuple[int, int] = YEARS) -> Column:
    """Both dates good and the end date earlier than the start date."""
    return F.coalesce(good_date(END_DATE, years) < good_date(START_DATE, years), F.lit(False))


def same_day_inversion_pred(years: tuple[int, int] = YEARS) -> Column:
    """Good equal dates, good times, and the end time earlier than the start time."""
    same = good_date(START_DATE, years) == good_date(END_DATE, years)
    return F.coalesce(same & (parse_time(END_TIME) < parse_time(START_TIME)), F.lit(False))


def reported_before_end_pred(years: tuple[int, int] = YEARS) -> Column:
    """Good end and report dates, the end date after the report date."""
    return F.coalesce(good_date(END_DATE, years) > good_date(REPORT_DATE, years), F.lit(False))


def reported_before_start_pred(years: tuple[int, int] = YEARS) -> Column:
    """Good start and report dates, the start date after the report date."""
    return F.coalesce(good_date(START_DATE, years) > good_date(REPORT_DATE, years), F.lit(False))


def multi_day_pred(years: tuple[int, int] = YEARS) -> Column:
    """Good dates, the end on a later day than the start."""
    return F.coalesce(good_date(END_DATE, years) > good_date(START_DATE, years), F.lit(False))


def tag_pred(column: str, tags: list[str]) -> Column:
    """The cell of `column` carries one of `tags` by the full cascade."""
    return cell_tag(column).isin(tags)


def end_before_start(df: DataFrame) -> DataFrame:
    """Rows whose end date precedes the start date: id and the two raw dates."""
    return df.filter(end_before_start_pred()).select(ID, START_DATE, END_DATE)


def same_day_inversion(df: DataFrame) -> DataFrame:
    """Rows starting and ending on one day with the end time earlier: id, date and both times."""
    return df.filter(same_day_inversion_pred()).select(ID, START_DATE, START_TIME, END_TIME)


def reported_before_end(df: DataFrame) -> DataFrame:
    """Rows whose end date is after the report date: id, end and report dates."""
    return df.filter(reported_before_end_pred()).select(ID, END_DATE, REPORT_DATE)


def reported_before_start(df: DataFrame) -> DataFrame:
    """Whole rows whose start date is after the report date."""
    return df.filter(reported_before_start_pred())


def multi_day_incidents(df: DataFrame) -> DataFrame:
    """Rows ending on a later day than they start, with the span in days."""
    days = F.datediff(good_date(END_DATE), good_date(START_DATE))
    return df.filter(multi_day_pred()).select(ID, START_DATE, END_DATE, days.alias("days"))


def rows_with_tag(df: DataFrame, column: str = END_DATE, tags: list[str] | None = None) -> DataFrame:
    """Rows whose cell in `column` carries one of `tags`: id, the raw value and its tag."""
    tags = tags or ["WayODate"]
    tagged = df.select(ID, F.col(column).alias("value"), cell_tag(column).alias("tag"))
    return tagged.filter(F.col("tag").isin(tags))


def default_checks() -> dict[str, Column]:
    """The summary's checks by name."""
    return {
        "end_before_start": end_before_start_pred(),
        "reported_before_end": reported_before_end_pred(),
        "reported_before_start": reported_before_start_pred(),
        "multi_day": multi_day_pred(),
        "way_out_end_date": tag_pred(END_DATE, ["WayODate"]),
    }


def audit_summary(df: DataFrame, checks: dict[str, Column] | None = None) -> DataFrame:
    """(check, n): the number of rows each check flags, all counted in one scan."""
    checks = checks or default_checks()
    counts = df.agg(*[F.count_if(p).alias(name) for name, p in checks.items()])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(name).cast("bigint").alias("n"))
        for name in checks
    ])))
