"""Regression of daily counts, merged deliveries, and streams that stop and start again."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from blotter.operators.series import least_squares
from blotter.streaming import jobs
from compare import rows_of
from conftest import data_dir


def test_least_squares_equals_numpy(spark):
    random = np.random.default_rng(3)
    days = [dt.date(2010, 1, 1) + dt.timedelta(i) for i in range(40)]
    x = random.normal(50, 10, (40, 2))
    y = random.poisson(3, 40)
    seen = spark.createDataFrame([(d, float(a), float(b)) for d, (a, b) in zip(days, x)], "date date, a double, b double")
    counts = spark.createDataFrame([(7, d, int(n)) for d, n in zip(days, y) if n], "code int, date date, count bigint")
    table = np.c_[np.ones(40), x]
    fit, rest = np.linalg.lstsq(table, y, rcond=None)[:2]
    error = np.sqrt(np.diag(np.linalg.inv(table.T @ table)) * rest[0] / 37)
    found = {r.term: r for r in least_squares(counts, seen, ["a", "b"]).collect()}
    for name, b, e in zip(("intercept", "a", "b"), fit, error):
        assert (found[name].coefficient, found[name].std_error, found[name].n) == pytest.approx((b, e, 40))
    same = least_squares(counts, seen.withColumn("b", seen.a * 2), ["a", "b"]).collect()
    assert len(same) == 3 and all(r.coefficient is None and r.std_error is None for r in same)


@pytest.mark.parametrize("job", [jobs.streaming_report_day_counts, jobs.streaming_location_counts, jobs.streaming_distinct_complaints, jobs.streaming_validated_ingest])
def test_streams_go_on_after_a_stop(spark, tmp_path, job):
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "complaints.parquet"))
    for name in ("steps", "whole"):
        os.mkdir(tmp_path / name)
    pq.write_table(table, tmp_path / "whole" / "complaints.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), tmp_path / "steps" / "complaints-0.parquet")
    job(spark, str(tmp_path / "steps"))
    pq.write_table(table.slice(half), tmp_path / "steps" / "complaints-1.parquet")
    assert rows_of(job(spark, str(tmp_path / "steps")).collect()) == rows_of(job(spark, str(tmp_path / "whole")).collect())
