"""Approximate profiles stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import numpy as np
import pytest

from blotter.columns import COMPLAINT_COLUMNS, NUMERIC_LOCATION_COLUMNS, PROFILED_COLUMNS
from blotter.operators import profiling as PR
from blotter.sources.tables import complaints
from conftest import data_dir


@pytest.fixture(scope="module")
def raw(spark):
    return complaints(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def pdf(raw):
    return raw.toPandas()


def test_distinct_estimates_within_five_percent(raw, pdf):
    got = {r["column_name"]: r["distinct_estimate"] for r in PR.approx_distinct(raw).collect()}
    for c in COMPLAINT_COLUMNS:
        exact = pdf[c].dropna().nunique()
        assert abs(got[c] - exact) <= 0.05 * exact + 1e-9, c


def test_quantiles_within_rank_error(raw, pdf):
    from blotter.functions.cells import NUMBER_SHAPE
    import re

    got = {r["column_name"]: r for r in PR.approx_quantiles(raw).collect()}
    for c in NUMERIC_LOCATION_COLUMNS:
        vals = np.array(sorted(
            float(v.strip()) for v in pdf[c].dropna()
            if re.fullmatch(NUMBER_SHAPE.strip("^$"), v.strip()) and np.isfinite(float(v.strip()))))
        n = len(vals)
        assert got[c]["n"] == n
        for f, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = got[c][key]
            assert q in set(vals)
            assert (vals < q).sum() <= (f + 0.01) * n
            assert (vals <= q).sum() >= (f - 0.01) * n


def test_frequent_values_bounds(raw, pdf):
    n = len(pdf)
    got = {(r["column_name"], r["value"]): r["count_estimate"] for r in PR.frequent_values(raw).collect()}
    for c in PROFILED_COLUMNS:
        counts = pdf[c].value_counts(dropna=False)
        for v, k in counts.items():
            v = None if v is None or (isinstance(v, float) and np.isnan(v)) else v
            if k >= 0.011 * n:
                assert (c, v) in got and abs(got[(c, v)] - k) <= 0.001 * n
            if k < 0.009 * n:
                assert (c, v) not in got
