"""Spatial jobs: kernel density of incident locations, and incidents that repeat close by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.columns import MAJOR_CODES
from blotter.operators import counts as C
from blotter.operators.spatial import density_grid, located_incidents, near_repeats
from blotter.plans import duck as D
from blotter.sources.sinks import output_path, store_and_read
from blotter.sources.tables import complaints


def offence_density_grid(spark: SparkSession, folder: str, codes: list[int] = MAJOR_CODES,
                         grid: int = 100, cut: float = 5.0) -> DataFrame:
    """Gaussian kernel density of the distinct locations of each major code on a grid.

    Each distinct (lat, lon) of a code weighs 1, however many complaints
    share it; the grid spans `cut` bandwidths past the extreme points.
    """
    points = C.counts_by_location(complaints(spark, folder), codes).filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select("code", "lat", "lon")
    return density_grid(points, "code", "lon", "lat", grid=grid, cut=cut).select(
        "code", "ix", "iy", "lon", "lat", "density")


def near_repeat_profile(spark: SparkSession, folder: str, days: int = 14, feet: int = 1_000) -> DataFrame:
    """Per code, how many incidents follow another one close by: the repeat pattern behind the hotspots."""
    incidents = located_incidents(complaints(spark, folder))
    return near_repeats(store_and_read(incidents, output_path(spark, "located_incidents", folder)), days, feet)


# The same result by comparing all incidents of a code.
NEAR_REPEAT_PROFILE_SQL = f"""
WITH i AS (
  SELECT row_number() OVER () AS r, * FROM (
    SELECT CMPLNT_NUM AS id, {D.good_date('CMPLNT_FR_DT')} AS d, {D.integer('KY_CD')} AS code,
           CAST({D.integer('X_COORD_CD')} AS BIGINT) AS x, CAST({D.integer('Y_COORD_CD')} AS BIGINT) AS y FROM complaints)
  WHERE d IS NOT NULL AND code IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
near AS (
  SELECT a.r, bool_or(a.x = b.x AND a.y = b.y) AS same FROM i a JOIN i b ON a.code = b.code AND a.id <> b.id
    AND a.d - b.d BETWEEN 1 AND 14 AND abs(a.x - b.x) <= 1000 AND abs(a.y - b.y) <= 1000
    AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 1000000
  GROUP BY a.r)
SELECT code, count(*) AS incidents, count(near.r) AS near_repeats, count(*) FILTER (WHERE same) AS same_spot,
       count(near.r) / count(*) AS share
FROM i LEFT JOIN near USING (r) GROUP BY code
"""
