"""Series statistics: p-values against numerical integration, z-score laws, smoothing against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators import series as S


def _p_numeric(n: int, r: float) -> float:
    nu = n - 2
    t = abs(r) * math.sqrt(nu / (1 - r * r))
    x = np.linspace(t, t + 400, 4_000_001)
    c = math.exp(math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2)) / math.sqrt(nu * math.pi)
    return float(2 * np.trapezoid(c * (1 + x * x / nu) ** (-(nu + 1) / 2), x))


@pytest.mark.parametrize("n,r", [(10, 0.5), (11, -0.2), (120, 0.25), (2557, 0.05)])
def test_p_value_matches_integration(spark, n, r):
    df = spark.createDataFrame([(n, r)], "n bigint, r double")
    p = df.select(S.t_test_p(F.col("n"), F.col("r"))).first()[0]
    assert p == pytest.approx(_p_numeric(n, r), abs=1e-7)


def test_p_value_closed_forms(spark):
    # One degree of freedom: p = 1 - (2 / pi) asin|r|; two: p = 1 - |r|.
    df = spark.createDataFrame([(3, 0.5), (4, 0.3), (4, -0.9)], "n bigint, r double")
    got = [r[0] for r in df.select(S.t_test_p(F.col("n"), F.col("r"))).collect()]
    assert got == pytest.approx([1 - 2 / math.pi * math.asin(0.5), 0.7, 0.1], abs=1e-12)


def test_p_value_edges(spark):
    df = spark.createDataFrame([(2, 0.5), (10, None), (10, 1.0), (10, -1.0)], "n bigint, r double")
    assert [r[0] for r in df.select(S.t_test_p(F.col("n"), F.col("r"))).collect()] == [None, None, 0.0, 0.0]


def test_pearson_constant_side_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    row = S.pearson_test(df, "x", "y").first()
    assert row["n"] == 3 and row["r"] is None and row["p"] is None


def test_pearson_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=50)
    y = 0.3 * x + rng.normal(size=50)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0)], "x double, y double")
    row = S.pearson_test(df, "x", "y").first()
    assert row["n"] == 50
    assert row["r"] == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-12)


def test_zscore_laws(spark):
    vals = [3.0, 7.0, 7.0, 19.0, 24.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v double")
    z = [r["z"] for r in S.zscore(df, "v").orderBy("i").collect()]
    assert np.mean(z) == pytest.approx(0, abs=1e-12)
    assert np.std(z) == pytest.approx(1, abs=1e-12)
    const = spark.createDataFrame([(1, 2.0), (2, 2.0)], "i int, v double")
    assert [r["z"] for r in S.zscore(const, "v").collect()] == [None, None]


def test_moving_average_is_clipped(spark):
    vals = [float(v) for v in range(1, 8)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v double")
    got = [r["smoothed"] for r in S.moving_average(df, "v", "i", 2).orderBy("i").collect()]
    want = [np.mean(vals[max(0, i - 2): i + 3]) for i in range(len(vals))]
    assert got == pytest.approx(want)


def test_keyed_moving_average_stays_in_key(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 3.0), ("b", 1, 100.0)], "k string, i int, v double")
    got = {(r["k"], r["i"]): r["smoothed"] for r in S.moving_average(df, "v", "i", 1, by=["k"]).collect()}
    assert got == {("a", 1): 2.0, ("a", 2): 2.0, ("b", 1): 100.0}
