"""Profiling jobs: typed and tagged copies of the export, value and tag frequencies, sketches.

The typed table and the tag table are written as Parquet for repeated use:
later jobs read them instead of parsing the text again, and the written copy
cuts the lineage of anything built on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.columns import (
    AUDITED_LABELS, CELL_COLUMNS, COMPLAINT_COLUMNS, ID, NUMERIC_LOCATION_COLUMNS, PROFILED_COLUMNS,
)
from blotter.operators import prepare, profiling as PR
from blotter.plans import duck as D
from blotter.sources.sinks import output_path, store_and_read
from blotter.sources.tables import complaints


def typed_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw export into dates, seconds of day, integers, doubles and a point; store it."""
    typed = prepare.typed_complaints(complaints(spark, folder))
    return store_and_read(typed, output_path(spark, "typed_complaints", folder))


def cell_type_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tag every raw cell with its base type and store the tag table for later joins."""
    tags = PR.tag_table(complaints(spark, folder))
    return store_and_read(tags, output_path(spark, "cell_type_tags", folder))


def complaint_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar fields of each complaint's start date and time."""
    return prepare.complaint_calendar(complaints(spark, folder))


def complaints_joined_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint rows joined to the stored tag table on the id, with the two date tags.

    The tag table is built and stored first; the join then reads only the
    three tag columns it needs. Spark picks a sort-merge join on the id, and
    adaptive execution splits a skewed id across tasks.
    """
    cell_type_tags(spark, folder)
    tags = spark.read.parquet(output_path(spark, "cell_type_tags", folder)).select(
        ID, F.col("CMPLNT_FR_DT").alias("fr_dt_tag"), F.col("CMPLNT_TO_DT").alias("to_dt_tag")
    )
    rows = complaints(spark, folder).select(ID, "CMPLNT_FR_DT", "CMPLNT_TO_DT", "KY_CD")
    return rows.join(tags, ID, "inner").select(
        ID, "CMPLNT_FR_DT", "CMPLNT_TO_DT", "KY_CD", "fr_dt_tag", "to_dt_tag"
    )


DEFAULT_AD_HOC_SQL = """
SELECT CMPLNT_FR_DT AS start_tag, CMPLNT_TO_DT AS end_tag, count(*) AS n
FROM complaint_tags
GROUP BY CMPLNT_FR_DT, CMPLNT_TO_DT
"""


def register_views(spark: SparkSession, folder: str) -> None:
    """Register `complaints`, `complaint_tags` and `complaint_calendar` as temporary views."""
    raw = complaints(spark, folder)
    raw.createOrReplaceTempView("complaints")
    PR.tag_table(raw).createOrReplaceTempView("complaint_tags")
    prepare.complaint_calendar(raw).createOrReplaceTempView("complaint_calendar")


def ad_hoc_sql_views(spark: SparkSession, folder: str, sql: str = DEFAULT_AD_HOC_SQL) -> DataFrame:
    """Register the complaint, tag and calendar views and run a user's SQL over them.

    The default statement counts complaints per pair of start-date and
    end-date tags.
    """
    register_views(spark, folder)
    return spark.sql(sql)


def tag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many cells of each column carry each base-type tag."""
    return PR.tag_histogram(complaints(spark, folder))


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every raw value in the sixteen profiled columns."""
    return PR.value_counts(complaints(spark, folder))


def top_values(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most frequent raw values of each profiled column."""
    return PR.top_values(complaints(spark, folder), k=k)


def rare_values(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k least frequent raw values of each profiled column."""
    return PR.rare_values(complaints(spark, folder), k=k)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per column, whether any are missing, and the row count."""
    return PR.null_profile(complaints(spark, folder))


def coordinate_hotspots(spark: SparkSession, folder: str, digits: int = 5, k: int = 30) -> DataFrame:
    """The k rounded coordinates shared by the most complaints."""
    return PR.hotspots(complaints(spark, folder), digits=digits, k=k)


def missing_coordinates_by_offence(spark: SparkSession, folder: str) -> DataFrame:
    """Per offence label, complaints lacking a latitude or longitude, largest first."""
    return PR.missing_by_group(complaints(spark, folder))


def point_text_consistency(spark: SparkSession, folder: str, tol: float = 1e-5) -> DataFrame:
    """Agreement of the point text with the latitude and longitude columns."""
    return PR.point_consistency(complaints(spark, folder), tol)


def offence_label_counts(spark: SparkSession, folder: str, labels: list[str] = AUDITED_LABELS) -> DataFrame:
    """Complaints per listed offence label, zero for labels never seen."""
    return PR.count_labels(complaints(spark, folder), labels)


def distinct_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint rows with exact copies removed; revised reports stay."""
    return prepare.distinct_rows(complaints(spark, folder))


def describe_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the four numeric location columns."""
    counts = PR.numeric_counts(complaints(spark, folder))
    return PR.describe_counts(store_and_read(counts, output_path(spark, "coordinate_counts", folder)))


def field_dependency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each code goes with one label, law category or borough, and how many complaints disagree."""
    return PR.field_dependencies(complaints(spark, folder))


def inferred_export_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The type that fits every filled cell of each column, and how many cells fit each candidate."""
    return PR.infer_types(complaints(spark, folder))


def inferred_type_session(spark: SparkSession, folder: str, view: str = "complaints_typed", share: float = 0.99) -> DataFrame:
    """The export with the types that at least `share` of each column's filled cells fit, also registered as the SQL view `view`.

    So a few mistyped dates or times do not turn their column into text; `inferred_export_schema` counts them.
    """
    typed = PR.with_inferred_types(complaints(spark, folder), share=share)
    typed.createOrReplaceTempView(view)
    return typed


def numeric_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of numeric location columns."""
    return PR.correlation_matrix(complaints(spark, folder))


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct raw values of every column, by HyperLogLog++."""
    return PR.approx_distinct(complaints(spark, folder))


def approx_coordinate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of the numeric location columns within one percent of rank."""
    return PR.approx_quantiles(complaints(spark, folder))


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values held by at least one percent of rows in each profiled column, with counts."""
    return PR.frequent_values(complaints(spark, folder))


# DuckDB statements computing the same results over the tables as views.

_TYPED = {
    **{c: D.date(c) for c in ("CMPLNT_FR_DT", "CMPLNT_TO_DT", "RPT_DT")},
    **{c: D.time(c) for c in ("CMPLNT_FR_TM", "CMPLNT_TO_TM")},
    **{c: D.integer(c) for c in ("KY_CD", "PD_CD", "ADDR_PCT_CD", "X_COORD_CD", "Y_COORD_CD")},
    **{c: D.number(c) for c in ("Latitude", "Longitude")},
    "Lat_Lon": (
        f"(CASE WHEN {D.point_part('Lat_Lon', 1)} IS NOT NULL THEN "
        f"struct_pack(lat := {D.point_part('Lat_Lon', 1)}, lon := {D.point_part('Lat_Lon', 2)}) END)"
    ),
}

TYPED_COMPLAINTS_SQL = "SELECT CMPLNT_NUM, " + ", ".join(
    f"{_TYPED.get(c, D.clean(c))} AS {c}" for c in CELL_COLUMNS
) + " FROM complaints"

CELL_TYPE_TAGS_SQL = "SELECT CMPLNT_NUM, " + ", ".join(
    f"{D.tag(c)} AS {c}" for c in CELL_COLUMNS
) + " FROM complaints"

_START = D.date("CMPLNT_FR_DT")

COMPLAINT_CALENDAR_SQL = f"""
SELECT CMPLNT_NUM, d AS start_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(isodow(d) AS INTEGER) AS weekday, CAST({D.time('CMPLNT_FR_TM')} // 3600 AS INTEGER) AS hour,
       strftime(d, '%Y-%m') AS year_month, strftime(d, '%m-%d') AS month_day,
       CAST(day(d) AS INTEGER) AS day
FROM (SELECT *, {_START} AS d FROM complaints)
"""

COMPLAINTS_JOINED_TAGS_SQL = f"""
SELECT c.CMPLNT_NUM, c.CMPLNT_FR_DT, c.CMPLNT_TO_DT, c.KY_CD, t.fr_dt_tag, t.to_dt_tag
FROM complaints c JOIN (
  SELECT CMPLNT_NUM, {D.tag('CMPLNT_FR_DT')} AS fr_dt_tag, {D.tag('CMPLNT_TO_DT')} AS to_dt_tag FROM complaints
) t ON c.CMPLNT_NUM = t.CMPLNT_NUM
"""

TAG_HISTOGRAM_SQL = (
    "SELECT column_name, tag, count(*) AS count FROM ("
    + D.long_union(CELL_COLUMNS, lambda c: f"{D.tag(c)} AS tag")
    + ") GROUP BY ALL"
)

_VALUES = D.long_union(PROFILED_COLUMNS, lambda c: f"{c} AS value")

VALUE_FREQUENCIES_SQL = f"SELECT column_name, value, count(*) AS count FROM ({_VALUES}) GROUP BY ALL"


def _ranked_sql(k: int, order: str) -> str:
    return f"""
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count {order}, value ASC NULLS FIRST) AS rank
  FROM ({VALUE_FREQUENCIES_SQL}))
WHERE rank <= {k}
"""


TOP_VALUES_SQL = _ranked_sql(20, "DESC")
RARE_VALUES_SQL = _ranked_sql(5, "ASC")

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR length(CAST({c} AS VARCHAR)) = 0) "
    f"AS null_count, null_count > 0 AS has_null, count(*) AS row_count FROM complaints"
    for c in COMPLAINT_COLUMNS
)


def _rounded(c: str) -> str:
    return (
        f"(CASE WHEN {D.number(c)} IS NOT NULL THEN "
        f"CAST(round_even(TRY_CAST({D.trim(c)} AS DECIMAL(38,18)), 5) AS DOUBLE) END)"
    )


COORDINATE_HOTSPOTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, lat, lon) AS INTEGER) AS rank, lat, lon, count FROM (
  SELECT lat, lon, count(*) AS count FROM (
    SELECT {_rounded('Latitude')} AS lat, {_rounded('Longitude')} AS lon FROM complaints)
  WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL)
ORDER BY count DESC, lat, lon LIMIT 30
"""

MISSING_COORDINATES_BY_OFFENCE_SQL = f"""
SELECT OFNS_DESC, count(*) AS count FROM complaints
WHERE {D.blank('Latitude')} OR {D.blank('Longitude')} GROUP BY ALL
"""

POINT_TEXT_CONSISTENCY_SQL = f"""
SELECT count(*) AS rows_compared, count(*) FILTER (WHERE dlat > 1e-5 OR dlon > 1e-5) AS rows_over,
       max(dlat) AS max_dlat, max(dlon) AS max_dlon
FROM (SELECT abs({D.point_part('Lat_Lon', 1)} - {D.number('Latitude')}) AS dlat,
             abs({D.point_part('Lat_Lon', 2)} - {D.number('Longitude')}) AS dlon FROM complaints)
WHERE dlat IS NOT NULL AND dlon IS NOT NULL
"""

OFFENCE_LABEL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{l}' AS label, count(*) FILTER (WHERE OFNS_DESC = '{l}') AS count FROM complaints"
    for l in AUDITED_LABELS
)

DISTINCT_COMPLAINTS_SQL = "SELECT DISTINCT * FROM complaints"

DESCRIBE_COORDINATES_SQL = "SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd, " \
    "min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, " \
    "quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (" + D.long_union(
        NUMERIC_LOCATION_COLUMNS, lambda c: f"{D.number(c)} AS v") + ") GROUP BY column_name"


def _pair_sql(a: str, b: str) -> str:
    x, y = D.number(a), D.number(b)
    return f"""
SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n,
       CASE WHEN count(*) >= 2 THEN covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) END AS r
FROM (SELECT {x} AS x, {y} AS y FROM complaints) WHERE x IS NOT NULL AND y IS NOT NULL"""


NUMERIC_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    _pair_sql(a, b) for a in NUMERIC_LOCATION_COLUMNS for b in NUMERIC_LOCATION_COLUMNS
)

FIELD_DEPENDENCY_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{a}' AS determinant, '{b}' AS dependent, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, count(*) AS n_values,
       count(*) FILTER (WHERE kinds > 1) AS n_conflicting, CAST(coalesce(sum(n - most), 0) AS BIGINT) AS n_disagreeing
FROM (SELECT a, sum(c) AS n, max(c) AS most, count(*) AS kinds
      FROM (SELECT {D.clean(a)} AS a, {D.clean(b)} AS b, count(*) AS c FROM complaints GROUP BY ALL)
      WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY a)""" for a, b in PR.DEPENDENCIES)


def _types_sql(c: str) -> str:
    number = f"regexp_full_match(v, '{D.NUMBER_RE}')"
    fits = {"integer": "regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL", "number": number,
            "date": f"{D.date('v')} IS NOT NULL", "time": f"{D.time('v')} IS NOT NULL"}
    counts = ", ".join(f"count(*) FILTER (WHERE {fit}) AS n_{kind}" for kind, fit in fits.items())
    kinds = " ".join(f"WHEN n_{kind} = n_filled THEN '{kind}'" for kind in fits)
    return f"""SELECT '{c}' AS column_name, CASE WHEN n_filled = 0 THEN NULL {kinds} ELSE 'text' END AS inferred_type, *
    FROM (SELECT count(*) AS n_filled, {counts}, CAST(max(length(v)) AS INTEGER) AS max_length
          FROM (SELECT {D.clean(f'CAST({c} AS VARCHAR)')} AS v FROM complaints) WHERE v IS NOT NULL)"""


INFERRED_EXPORT_SCHEMA_SQL = " UNION ALL ".join(map(_types_sql, COMPLAINT_COLUMNS))
