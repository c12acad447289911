"""Date and time audits of the complaint export.

Each audit is a filter in the scan stage; the summary counts all checks in
one pass. Columns of listed rows are the raw texts, so a reader sees exactly
what the export holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.columns import END_DATE
from blotter.operators import audits as A
from blotter.plans import duck as D
from blotter.sources.tables import complaints


def end_before_start(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints whose end date precedes their start date."""
    return A.end_before_start(complaints(spark, folder))


def same_day_inversion(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints starting and ending on one day whose end time is earlier than the start time."""
    return A.same_day_inversion(complaints(spark, folder))


def reported_before_end(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints whose end date falls after the report date."""
    return A.reported_before_end(complaints(spark, folder))


def reported_before_start(spark: SparkSession, folder: str) -> DataFrame:
    """Whole complaint rows whose start date falls after the report date."""
    return A.reported_before_start(complaints(spark, folder))


def multi_day_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints ending on a later day than they start, with the span in days."""
    return A.multi_day_incidents(complaints(spark, folder))


def rows_with_tag(spark: SparkSession, folder: str, column: str = END_DATE,
                  tags: list[str] | None = None) -> DataFrame:
    """Values of one column behind chosen base-type tags; by default far-off end dates."""
    return A.rows_with_tag(complaints(spark, folder), column, tags)


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One count per date check, all from a single scan."""
    return A.audit_summary(complaints(spark, folder))


_S, _E, _R = D.good_date("CMPLNT_FR_DT"), D.good_date("CMPLNT_TO_DT"), D.good_date("RPT_DT")

END_BEFORE_START_SQL = f"SELECT CMPLNT_NUM, CMPLNT_FR_DT, CMPLNT_TO_DT FROM complaints WHERE {_E} < {_S}"

SAME_DAY_INVERSION_SQL = f"""
SELECT CMPLNT_NUM, CMPLNT_FR_DT, CMPLNT_FR_TM, CMPLNT_TO_TM FROM complaints
WHERE {_S} = {_E} AND {D.time('CMPLNT_TO_TM')} < {D.time('CMPLNT_FR_TM')}
"""

REPORTED_BEFORE_END_SQL = f"SELECT CMPLNT_NUM, CMPLNT_TO_DT, RPT_DT FROM complaints WHERE {_E} > {_R}"

REPORTED_BEFORE_START_SQL = f"SELECT * FROM complaints WHERE {_S} > {_R}"

MULTI_DAY_INCIDENTS_SQL = f"""
SELECT CMPLNT_NUM, CMPLNT_FR_DT, CMPLNT_TO_DT, CAST(datediff('day', {_S}, {_E}) AS INTEGER) AS days
FROM complaints WHERE {_E} > {_S}
"""

ROWS_WITH_TAG_SQL = f"""
SELECT * FROM (SELECT CMPLNT_NUM, CMPLNT_TO_DT AS value, {D.tag('CMPLNT_TO_DT')} AS tag FROM complaints)
WHERE tag = 'WayODate'
"""

AUDIT_SUMMARY_SQL = f"""
SELECT * FROM (
  SELECT 'end_before_start' AS "check", count(*) FILTER (WHERE {_E} < {_S}) AS n FROM complaints
  UNION ALL SELECT 'reported_before_end', count(*) FILTER (WHERE {_E} > {_R}) FROM complaints
  UNION ALL SELECT 'reported_before_start', count(*) FILTER (WHERE {_S} > {_R}) FROM complaints
  UNION ALL SELECT 'multi_day', count(*) FILTER (WHERE {_E} > {_S}) FROM complaints
  UNION ALL SELECT 'way_out_end_date', count(*) FILTER (WHERE {D.tag('CMPLNT_TO_DT')} = 'WayODate')
  FROM complaints)
"""
