"""Kernel ridge regression of a series on its row position, solved block by block.

With the Gaussian kernel k(a, b) = exp(-gamma (a - b)^2) on integer
positions, the fitted values are K (K + alpha I)^-1 y = y - alpha (K + alpha I)^-1 y.
K + alpha I is banded in effect and well conditioned, so the influence of
y_j on the fit at i decays faster than geometrically in |i - j|. The series
is cut into blocks; each block is solved together with a halo of
neighbouring rows on both sides, and only its own rows are kept. At a halo
of 32 rows (for gamma = 1) the blockwise fit equals the full solve to
rounding error. Each block is one small dense solve in one task, so the
work spreads over the cluster and no task sees the whole series.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIT_SCHEMA = "x long, fitted double"


def default_halo(gamma: float) -> int:
    """Rows of halo that make the blockwise fit match the full one to rounding error."""
    return int(math.ceil(32.0 / math.sqrt(min(gamma, 1.0))))


def _solve(gamma: float, alpha: float, block: int, halo: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("x")
        x = pdf["x"].to_numpy(dtype=float)
        y = pdf["y"].to_numpy(dtype=float)
        k = np.exp(-gamma * (x[:, None] - x[None, :]) ** 2)
        fitted = k @ np.linalg.solve(k + alpha * np.eye(len(x)), y)
        b = int(pdf["_block"].iat[0])
        own = (pdf["x"] >= b * block) & (pdf["x"] < (b + 1) * block)
        return pd.DataFrame({"x": pdf["x"][own].to_numpy(), "fitted": fitted[own.to_numpy()]})

    return run


def kernel_ridge_fit(series: DataFrame, x: str, y: str, gamma: float = 1.0, alpha: float = 1.0,
                     block: int = 512, halo: int | None = None) -> DataFrame:
    """Add `fitted` to a series with integer positions `x` and values `y`.

    Every row goes to its own block and, when within `halo` of a block edge,
    also to the neighbouring block, so each block's solve sees its halo.
    """
    halo = default_halo(gamma) if halo is None else halo
    block = max(block, halo)  # so that a halo never reaches past the neighbouring block
    pos = F.col(x).cast("long")
    own = F.floor(pos / block)
    blocks = F.array_distinct(F.array(
        own,
        F.when(pos - own * block < halo, own - 1).otherwise(own),
        F.when((own + 1) * block - 1 - pos < halo, own + 1).otherwise(own),
    ))
    copies = series.select(pos.alias("x"), F.col(y).cast("double").alias("y"),
                           F.explode(blocks).alias("_block")).filter(F.col("_block") >= 0)
    fitted = copies.groupBy("_block").applyInPandas(_solve(gamma, alpha, block, halo), FIT_SCHEMA)
    return series.join(fitted.withColumnRenamed("x", "_x"), pos == F.col("_x")).drop("_x")


def with_positions(series: DataFrame, order: str, out: str = "x") -> DataFrame:
    """Add 0-based row positions in `order`.

    The numbering runs in one window partition; use it on aggregated series,
    such as one row per day, whose length the calendar bounds.
    """
    return series.withColumn(out, (F.row_number().over(Window.orderBy(order)) - 1).cast("int"))
