"""Kernel density of incident locations, and incidents that repeat close by, per offence code.

The density on a grid is a sum over points of a product kernel, so for one
code it is the matrix product A @ B.T, with A[i, p] the kernel weight of
point p at grid column i and B[j, p] its weight at grid row j. Each task
accumulates that product over its own points with NumPy and emits one
partial grid per code; Spark then sums the partial grids by cell. The result
is exact (no binning), the work per point is proportional to the grid
width, and no task ever holds more than its own share of the points.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.columns import CODE, ID, START_DATE
from blotter.functions.cells import good_date, parse_int
from blotter.operators.recurrence import mark_known, row_hash

GRID_SCHEMA = "code int, ix int, iy int, partial double"


def kernel_stats(points: DataFrame, key: str, x: str, y: str, cut: float) -> DataFrame:
    """Per key: n, Scott bandwidths hx = sd(x) n^(-1/6), hy likewise, and the grid origin and step.

    Keys with fewer than two points or a zero deviation are dropped.
    """
    g = points.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp(x).alias("_sx"), F.stddev_samp(y).alias("_sy"),
        F.min(x).alias("_x0"), F.max(x).alias("_x1"), F.min(y).alias("_y0"), F.max(y).alias("_y1"),
    )
    g = g.filter((F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0))
    factor = F.pow(F.col("n").cast("double"), F.lit(-1.0 / 6.0))
    return g.select(
        key, "n",
        (F.col("_sx") * factor).alias("hx"), (F.col("_sy") * factor).alias("hy"),
        "_x0", "_x1", "_y0", "_y1",
    ).select(
        key, "n", "hx", "hy",
        (F.col("_x0") - cut * F.col("hx")).alias("gx0"),
        (F.col("_x1") + cut * F.col("hx")).alias("gx1"),
        (F.col("_y0") - cut * F.col("hy")).alias("gy0"),
        (F.col("_y1") + cut * F.col("hy")).alias("gy1"),
    )


def _partial_grids(grid: int):
    steps = np.arange(grid, dtype=float)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[int, np.ndarray] = {}
        for b in batches:
            for code, part in b.groupby("code", sort=False):
                gx = part["gx0"].iat[0] + steps * (part["gx1"].iat[0] - part["gx0"].iat[0]) / (grid - 1)
                gy = part["gy0"].iat[0] + steps * (part["gy1"].iat[0] - part["gy0"].iat[0]) / (grid - 1)
                hx, hy = part["hx"].iat[0], part["hy"].iat[0]
                a = np.exp(-0.5 * ((gx[:, None] - part["x"].to_numpy()[None, :]) / hx) ** 2)
                bm = np.exp(-0.5 * ((gy[:, None] - part["y"].to_numpy()[None, :]) / hy) ** 2)
                m = a @ bm.T
                acc[code] = acc[code] + m if code in acc else m
        for code, m in acc.items():
            ix, iy = np.meshgrid(np.arange(grid), np.arange(grid), indexing="ij")
            yield pd.DataFrame({
                "code": np.int32(code), "ix": ix.ravel().astype(np.int32), "iy": iy.ravel().astype(np.int32),
                "partial": m.ravel(),
            })

    return run


def density_grid(points: DataFrame, key: str = "code", x: str = "lon", y: str = "lat",
                 grid: int = 100, cut: float = 5.0) -> DataFrame:
    """(key, ix, iy, lon, lat, density): product-Gaussian kernel density on a grid per key.

    `points` holds one row per point (x, y) and key, each weighing 1. The
    grid spans `cut` bandwidths past the extreme points on each axis. The
    per-key statistics are one row per key, bounded by the number of keys,
    and are broadcast to the points.
    """
    pts = points.select(F.col(key).cast("int").alias("code"), F.col(x).alias("x"), F.col(y).alias("y"))
    stats = kernel_stats(pts, "code", "x", "y", cut)
    joined = pts.join(F.broadcast(stats), "code")
    partial = joined.mapInPandas(_partial_grids(grid), GRID_SCHEMA)
    summed = partial.groupBy("code", "ix", "iy").agg(F.sum("partial").alias("_s"))
    step_x = (F.col("gx1") - F.col("gx0")) / (grid - 1)
    step_y = (F.col("gy1") - F.col("gy0")) / (grid - 1)
    norm = 2 * math.pi * F.col("n") * F.col("hx") * F.col("hy")
    out = summed.join(F.broadcast(stats), "code")
    return out.select(
        F.col("code").alias(key), "ix", "iy",
        (F.col("gx0") + F.col("ix") * step_x).alias(x),
        (F.col("gy0") + F.col("iy") * step_y).alias(y),
        (F.col("_s") / norm).alias("density"),
    )


def located_incidents(df: DataFrame) -> DataFrame:
    """(code, x, y, day, id, n): incidents with a good start date, a code and plane coordinates; n counts copies."""
    x, y = parse_int("X_COORD_CD").cast("bigint"), parse_int("Y_COORD_CD").cast("bigint")
    rows = df.select(parse_int(CODE).alias("code"), x.alias("x"), y.alias("y"), F.unix_date(good_date(START_DATE)).alias("day"), F.col(ID).alias("id"))
    return rows.dropna().groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))


def occupied_squares(quiet: DataFrame, places: DataFrame, side: int, days: int, feet: int) -> DataFrame:
    """Incidents beside each square (cx, cy) and period around them that may hold places to compare.

    Most squares around an incident are empty in a period. They are left out before anything is
    shuffled, but for a few that share a mark with an occupied one.
    """
    around = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k"))
                                 for i in range(-2, 3) for j in range(-2, 3) for k in (-1, 0) if i or j]))
    asked = quiet.select("code", "x", "y", "day", "id", "n", "cx", "cy", around.alias("step")).select(
        "code", "x", "y", "day", "id", "n", (F.col("cx") + F.col("step.i")).alias("cx"), (F.col("cy") + F.col("step.j")).alias("cy"),
        (F.floor(F.col("day") / days) + F.col("step.k")).alias("period"))

    def gap(place: str, square: str) -> Column:
        return F.greatest(F.col(square) * side - F.col(place), F.col(place) - F.col(square) * side - side + 1, F.lit(0))

    asked = asked.where(gap("x", "cx") * gap("x", "cx") + gap("y", "cy") * gap("y", "cy") <= feet * feet)
    square = row_hash(["code", "cx", "cy", "period"])
    return mark_known(asked, square, places.select(square.alias("hash"))).where("_known").drop("_known")


def near_repeats(incidents: DataFrame, days: int = 14, feet: int = 1_000) -> DataFrame:
    """Per code, how many incidents follow another one of the code within `days` and `feet`.

    `incidents` is a stored table like `located_incidents`. The ground is cut into squares so
    small that all places in one are within `feet`. So an incident with an earlier one in its own
    square is decided by that square's smallest and largest id of the days before; no pairs are
    made. Only incidents of squares that were quiet before are compared with places nearby.
    """
    side = int(feet / 2**0.5) + 1
    incidents = incidents.withColumns({"cx": F.floor(F.col("x") / side), "cy": F.floor(F.col("y") / side)})
    low, high = F.min("id").alias("low"), F.max("id").alias("high")

    def before(*place: str) -> DataFrame:
        span = Window.partitionBy("code", *place).orderBy("day").rangeBetween(-days, -1)
        found = incidents.groupBy("code", *place, "day").agg(low, high)
        return found.select("code", *place, "day", F.struct(F.min("low").over(span).alias("low"), F.max("high").over(span).alias("high")).alias(f"by_{place[0]}"))

    def another(low: Column, high: Column) -> Column:
        return F.coalesce((low != F.col("id")) | (high != F.col("id")), F.lit(False))

    seen = incidents.join(before("x", "y"), ["code", "x", "y", "day"]).join(before("cx", "cy"), ["code", "cx", "cy", "day"]).select(
        *incidents.columns, another(F.col("by_x.low"), F.col("by_x.high")).alias("same"), another(F.col("by_cx.low"), F.col("by_cx.high")).alias("near"))

    places = incidents.groupBy("code", "cx", "cy", F.floor(F.col("day") / days).alias("period"), F.col("x").alias("px"), F.col("y").alias("py"),
                               F.col("day").alias("then")).agg(low, high)
    asked = occupied_squares(seen.where(~F.col("near")), places, side, days, feet)
    far_x, far_y = F.col("x") - F.col("px"), F.col("y") - F.col("py")
    a, b = asked.alias("a"), places.alias("b")
    same_square = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("code", "cx", "cy", "period")]
    close = a.join(b, [*same_square, (F.col("day") - F.col("then")).between(1, days), far_x * far_x + far_y * far_y <= feet * feet,
                       another(F.col("low"), F.col("high"))], "left_semi").select("code", "x", "y", "day", "id", "n").distinct()
    none = F.lit(0).cast("bigint")
    counted = seen.select("code", "n", F.when(F.col("near"), F.col("n")).otherwise(0).alias("near"), F.when(F.col("same"), F.col("n")).otherwise(0).alias("same"))
    return counted.union(close.select("code", none, "n", none)).groupBy("code").agg(
        F.sum("n").alias("incidents"), F.sum("near").alias("near_repeats"), F.sum("same").alias("same_spot")).withColumn(
        "share", F.col("near_repeats") / F.col("incidents"))
