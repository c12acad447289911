"""JSON deliveries, differences between deliveries, and streams of reports in any order; all rows are made up."""

from __future__ import annotations

import json

import pytest

from blotter.columns import COMPLAINT_COLUMNS, ID
from blotter.sources.tables import complaint_schema
from blotter.streaming import jobs


@pytest.fixture
def deliver(spark, tmp_path):
    """Adds complaints, given as a few cells each, to a landing folder."""
    def add(rows):
        cells = [tuple({ID: r[0], "CMPLNT_FR_DT": r[1], "CMPLNT_TO_DT": r[1], "RPT_DT": r[2], "KY_CD": "341"}.get(c) for c in COMPLAINT_COLUMNS) for r in rows]
        spark.createDataFrame(cells, complaint_schema()).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        return str(tmp_path / "landing")
    return add


def test_days_close_once(spark, deliver):
    folder = deliver([(1, "01/01/2010", "01/01/2010"), (2, "01/01/2010", "01/08/2010"), (3, "01/05/2010", "01/08/2010")])
    counts = lambda: {(r.date.day, r.published, r.corrections) for r in jobs.closed_day_counts(spark, folder, files="*.parquet").collect()}
    assert counts() == {(1, 2, 0), (5, 1, 0)}
    deliver([(4, "01/01/2010", "01/09/2010"), (5, "01/05/2010", "01/12/2010")])
    assert counts() == {(1, 2, 1), (5, 2, 0)} == counts()
    published = jobs._paths(spark, "closed_day_counts_7", folder)[1] + "/published"
    assert [(r.date.day, r["count"]) for r in spark.read.parquet(published).collect()] == [(1, 2)]  # the fifth is still open
    deliver([(6, "02/01/2010", "02/01/2010"), (7, "01/05/2010", "bad"), (8, "01/04/2010", "02/01/2010")])
    assert counts() == {(1, 2, 1), (4, 0, 1), (5, 3, 0), (1, 1, 0)}


def test_revisions_arrive_in_any_order(spark, deliver):
    folder = deliver([(1, None, "03/01/2010"), (2, None, "01/01/2010"), (3, None, "01/10/2010"), (4, None, "05/01/2010"), (4, None, "05/02/2010")])
    found = lambda: sorted((r[0], r.revised.isoformat(), r.days) for r in jobs.streaming_revised_reports(spark, folder, files="*.parquet").collect())
    assert found() == [(4, "2010-05-02", 1)]
    deliver([(1, None, "02/10/2010"), (2, None, "01/31/2010"), (2, None, "02/01/2010"), (2, None, "01/31/2010"), (3, None, "bad"), (4, None, "01/01/2010")])
    assert found() == [(1, "2010-03-01", 19), (2, "2010-01-31", 30)] == found()
