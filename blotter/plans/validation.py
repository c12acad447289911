"""Validation jobs: per-cell status reports, status counts, placeholders and quarantine.

The report is one projection of the export: no shuffle. It is written as one
folder per validated column, with values that hold commas or quotes quoted,
and read back. The clean and the quarantined rows are tables of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.columns import (
    CELL_COLUMNS, COMPLAINT_COLUMNS, COORDINATE_BOUNDS, EXPORT_DELIMITER, ID, PLACEHOLDERS,
    SEMANTIC_LABELS,
)
from blotter.operators import validation as V
from blotter.plans import duck as D
from blotter.sources.sinks import output_path, read_delimited, store_and_read, write_delimited
from blotter.sources.tables import complaint_schema, complaints

REPORT_SCHEMA = "CMPLNT_NUM bigint, value string, base_type string, semantic_type string, status string"


def column_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """VALID, INVALID or NULL for every non-id cell, written as one folder per column and read back."""
    report = V.validate_table(complaints(spark, folder))
    path = output_path(spark, "column_validation_report", folder)
    write_delimited(report, path, compression="gzip", partition_by=["column_name"])
    back = read_delimited(spark, path, REPORT_SCHEMA + ", column_name string")
    return back.select(ID, "column_name", "value", "base_type", "semantic_type", "status")


def validation_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """VALID, INVALID and NULL cells per validated column."""
    return V.status_counts(complaints(spark, folder))


def _subset(spark: SparkSession, folder: str, rules: list[V.Rule]) -> DataFrame:
    return V.validate_table(complaints(spark, folder), rules, labels=None)


def validate_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Start, end and report date cells, including their order against the start date."""
    return _subset(spark, folder, V.date_rules())


def validate_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Start and end time cells; the start instant must not fall after the end instant."""
    return _subset(spark, folder, V.time_rules())


def validate_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Offence and finer code cells as three-character integers."""
    return _subset(spark, folder, V.code_rules())


def validate_text_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive cells: VALID when present, NULL when blank."""
    return _subset(spark, folder, V.presence_rules())


def validate_coordinate_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Plane and global coordinate cells against the city's inclusive bounds."""
    return _subset(spark, folder, V.range_rules())


def validate_point_box(spark: SparkSession, folder: str) -> DataFrame:
    """The point text, by whether the row's latitude and longitude lie in the city box."""
    return _subset(spark, folder, V.point_rule())


def fill_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Blank cells replaced by each column's placeholder."""
    return V.fill_placeholders(complaints(spark, folder))


def _split_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Validate every complaint once and store it below `name` in one of two tables, `rows=clean` and `rows=quarantined`."""
    marked = V.with_invalid_columns(complaints(spark, folder)).withColumn("rows", F.when(F.col("n_invalid") == 0, "clean").otherwise("quarantined"))
    return store_and_read(marked, output_path(spark, name, folder), partition_by=["rows"])


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store clean complaints and those with an INVALID cell apart, and return the ids of these with the failing columns."""
    return _split_rows(spark, folder, "split_complaints").where("rows = 'quarantined'").select(ID, "invalid_columns", "n_invalid")


def quarantine_clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store clean complaints and those with an INVALID cell apart, and return the clean ones, unchanged."""
    return _split_rows(spark, folder, "clean_complaints").where("rows = 'clean'").select(*COMPLAINT_COLUMNS)


def redelimit_complaints(spark: SparkSession, folder: str, sep: str = EXPORT_DELIMITER) -> DataFrame:
    """Rewrite the export with a multi-character delimiter and read it back with the same one."""
    path = output_path(spark, "redelimited_complaints", folder)
    write_delimited(complaints(spark, folder), path, sep=sep)
    return read_delimited(spark, path, complaint_schema(), sep=sep)


# DuckDB statements computing the same results over the tables as views.

_S, _E, _R = D.good_date("CMPLNT_FR_DT"), D.good_date("CMPLNT_TO_DT"), D.good_date("RPT_DT")
_ST, _ET = D.time("CMPLNT_FR_TM"), D.time("CMPLNT_TO_TM")
_KNOWN = f"({_S} IS NOT NULL AND {_ST} IS NOT NULL AND {_E} IS NOT NULL AND {_ET} IS NOT NULL)"
_AFTER = f"({_S} > {_E} OR ({_S} = {_E} AND {_ST} > {_ET}))"


def _integral(c: str) -> str:
    x = D.number(c)
    return f"({x} IS NOT NULL AND abs({x} - trunc({x})) < 1e-7)"


def _in_box(c: str) -> str:
    lo, hi = COORDINATE_BOUNDS[c]
    return f"({D.number(c)} BETWEEN {lo} AND {hi})"


_VALID = {
    "CMPLNT_FR_DT": f"({_S} IS NOT NULL AND ({_E} IS NULL OR {_S} <= {_E}))",
    "CMPLNT_TO_DT": f"({_E} IS NOT NULL AND {_S} IS NOT NULL AND {_E} >= {_S})",
    "RPT_DT": f"({_R} IS NOT NULL AND {_S} IS NOT NULL AND {_R} >= {_S})",
    "CMPLNT_FR_TM": f"({_ST} IS NOT NULL AND NOT coalesce({_KNOWN} AND {_AFTER}, false))",
    "CMPLNT_TO_TM": f"({_ET} IS NOT NULL AND {_KNOWN} AND NOT {_AFTER})",
    "KY_CD": f"({_integral('KY_CD')} AND length(KY_CD) = 3)",
    "PD_CD": f"({_integral('PD_CD')} AND length(PD_CD) = 3)",
    **{c: _in_box(c) for c in COORDINATE_BOUNDS},
    "Lat_Lon": f"({_in_box('Latitude')} AND {_in_box('Longitude')})",
}
_BASE = {
    **{c: "DATETIME" for c in ("CMPLNT_FR_DT", "CMPLNT_TO_DT", "RPT_DT", "CMPLNT_FR_TM", "CMPLNT_TO_TM")},
    **{c: "INT" for c in ("KY_CD", "PD_CD", "ADDR_PCT_CD", "X_COORD_CD", "Y_COORD_CD")},
    "Latitude": "FLOAT", "Longitude": "FLOAT", "Lat_Lon": "Tuple",
}


def _status_sql(c: str) -> str:
    return (
        f"(CASE WHEN {D.blank(c)} THEN 'NULL' WHEN coalesce({_VALID.get(c, 'true')}, false) "
        f"THEN 'VALID' ELSE 'INVALID' END)"
    )


def _report_sql(cols: list[str], semantic: bool) -> str:
    def one(c: str) -> str:
        sem = f"'{SEMANTIC_LABELS[c]}' AS semantic_type, " if semantic else ""
        return (
            f"SELECT CMPLNT_NUM, '{c}' AS column_name, "
            f"CASE WHEN {D.blank(c)} THEN '{PLACEHOLDERS[c]}' ELSE {c} END AS value, "
            f"CASE WHEN {D.blank(c)} THEN 'Empty' ELSE '{_BASE.get(c, 'TEXT')}' END AS base_type, "
            f"{sem}{_status_sql(c)} AS status FROM complaints"
        )
    return "\nUNION ALL\n".join(one(c) for c in cols)


COLUMN_VALIDATION_REPORT_SQL = _report_sql(CELL_COLUMNS, semantic=True)
VALIDATE_DATE_ORDER_SQL = _report_sql(["CMPLNT_FR_DT", "CMPLNT_TO_DT", "RPT_DT"], semantic=False)
VALIDATE_TIME_ORDER_SQL = _report_sql(["CMPLNT_FR_TM", "CMPLNT_TO_TM"], semantic=False)
VALIDATE_CODES_SQL = _report_sql(["KY_CD", "PD_CD"], semantic=False)
VALIDATE_TEXT_PRESENCE_SQL = _report_sql(list(V.TEXT_COLUMNS), semantic=False)
VALIDATE_COORDINATE_RANGES_SQL = _report_sql(list(COORDINATE_BOUNDS), semantic=False)
VALIDATE_POINT_BOX_SQL = _report_sql(["Lat_Lon"], semantic=False)

VALIDATION_STATUS_COUNTS_SQL = (
    "SELECT column_name, status, count(*) AS count FROM ("
    + D.long_union(CELL_COLUMNS, lambda c: f"{_status_sql(c)} AS status")
    + ") GROUP BY ALL"
)

FILL_PLACEHOLDERS_SQL = "SELECT CMPLNT_NUM, " + ", ".join(
    f"CASE WHEN {D.blank(c)} THEN '{PLACEHOLDERS[c]}' ELSE {c} END AS {c}" for c in CELL_COLUMNS
) + " FROM complaints"

QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT CMPLNT_NUM, invalid_columns, CAST(len(invalid_columns) AS INTEGER) AS n_invalid FROM (
  SELECT CMPLNT_NUM, list_filter([{', '.join(
      f"CASE WHEN {_status_sql(c)} = 'INVALID' THEN '{c}' END" for c in CELL_COLUMNS)}], lambda x: x IS NOT NULL)
      AS invalid_columns
  FROM complaints)
WHERE len(invalid_columns) > 0
"""

REDELIMIT_COMPLAINTS_SQL = "SELECT CMPLNT_NUM, " + ", ".join(
    f"nullif({c}, '') AS {c}" for c in CELL_COLUMNS
) + " FROM complaints"

QUARANTINE_CLEAN_ROWS_SQL = f"""
SELECT * FROM complaints WHERE NOT list_contains([{', '.join(_status_sql(c) for c in CELL_COLUMNS)}], 'INVALID')
"""
