"""Density grid and kernel ridge fit against brute-force NumPy on rows built here."""

from __future__ import annotations

import math

import numpy as np
import pytest

from blotter.operators.ridge import kernel_ridge_fit
from blotter.operators.spatial import density_grid, near_repeats, occupied_squares


def test_density_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for code, n in ((1, 40), (2, 300)):
        for lon, lat in zip(rng.normal(-73.9, 0.05, n), rng.normal(40.7, 0.03, n)):
            rows.append((code, float(lon), float(lat)))
    rows += [(3, -73.9, 40.7)]                       # a single point: no density
    rows += [(4, -73.9, 40.7), (4, -73.9, 40.8)]      # zero spread in longitude: no density
    pts = spark.createDataFrame(rows, "code int, lon double, lat double").repartition(3)
    got = density_grid(pts, grid=20, cut=3.0).collect()
    assert {r["code"] for r in got} == {1, 2}
    for code in (1, 2):
        p = np.array([(lo, la) for c, lo, la in rows if c == code])
        n = len(p)
        hx, hy = p[:, 0].std(ddof=1) * n ** (-1 / 6), p[:, 1].std(ddof=1) * n ** (-1 / 6)
        gx = np.linspace(p[:, 0].min() - 3 * hx, p[:, 0].max() + 3 * hx, 20)
        gy = np.linspace(p[:, 1].min() - 3 * hy, p[:, 1].max() + 3 * hy, 20)
        dens = np.exp(-0.5 * ((gx[:, None, None] - p[None, None, :, 0]) / hx) ** 2
                      - 0.5 * ((gy[None, :, None] - p[None, None, :, 1]) / hy) ** 2).sum(-1) / (2 * math.pi * n * hx * hy)
        mine = {(r["ix"], r["iy"]): r for r in got if r["code"] == code}
        assert len(mine) == 400
        for (ix, iy), r in mine.items():
            assert r["density"] == pytest.approx(dens[ix, iy], rel=1e-9, abs=1e-12)
            assert r["lon"] == pytest.approx(gx[ix], rel=1e-12)
            assert r["lat"] == pytest.approx(gy[iy], rel=1e-12)
        # The density integrates to about one over its grid.
        area = (gx[1] - gx[0]) * (gy[1] - gy[0])
        assert sum(r["density"] for r in mine.values()) * area == pytest.approx(1.0, abs=0.05)


@pytest.mark.parametrize("gamma", [1.0, 0.05])
def test_blockwise_ridge_equals_full_solve(spark, gamma):
    rng = np.random.default_rng(9)
    n = 1300
    y = rng.poisson(50, n).astype(float)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(y)], "x int, y double")
    got = kernel_ridge_fit(df, "x", "y", gamma=gamma, alpha=1.0, block=200).orderBy("x").collect()
    x = np.arange(n, dtype=float)
    k = np.exp(-gamma * (x[:, None] - x[None, :]) ** 2)
    want = k @ np.linalg.solve(k + np.eye(n), y)
    assert len(got) == n
    assert np.abs(np.array([r["fitted"] for r in got]) - want).max() < 1e-8


def test_only_occupied_squares_are_searched(spark):
    # Made-up incidents: two in neighbouring squares, and many without any other around them.
    rows = [(1, 690, 0, 100, 1, 1), (1, 720, 0, 105, 2, 1), *[(1, 50_000 * i, 50_000, 100, 10 + i, 1) for i in range(50)]]
    incidents = spark.createDataFrame(rows, "code int, x bigint, y bigint, day int, id bigint, n bigint")
    placed = incidents.selectExpr("*", "floor(x / 708) AS cx", "floor(y / 708) AS cy")
    places = placed.selectExpr("code", "cx", "cy", "floor(day / 14) AS period").distinct()
    assert {(r.id, r.cx) for r in occupied_squares(placed, places, 708, 14, 1_000).collect()} == {(1, 1), (2, 0)}
    assert [tuple(r) for r in near_repeats(incidents).collect()] == [(1, 52, 1, 0, 1 / 52)]
