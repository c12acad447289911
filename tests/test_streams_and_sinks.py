"""Streaming jobs equal their batch forms and survive restarts; sinks round-trip their text."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from blotter.columns import REPORT_DATE
from blotter.functions.cells import parse_date
from blotter.plans import counts as P, profiles as PR, validation as V
from blotter.sources import sinks
from blotter.sources.sinks import read_delimited, write_delimited
from blotter.sources.tables import complaint_schema
from blotter.streaming import jobs as J
from compare import rows_of
from conftest import data_dir


def _landing(tmp: str, parts: int) -> list[str]:
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "complaints.parquet"))
    step = (table.num_rows + parts - 1) // parts
    return [table.slice(i * step, step) for i in range(parts)]


def test_stream_counts_survive_restart(spark):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    pieces = _landing(folder, 3)
    # The first file arrives, the job runs and stops; two more arrive and it runs again.
    pq.write_table(pieces[0], os.path.join(folder, "complaints-0.parquet"))
    J.streaming_daily_offence_counts(spark, folder).collect()
    for i in (1, 2):
        pq.write_table(pieces[i], os.path.join(folder, f"complaints-{i}.parquet"))
    streamed = J.streaming_daily_offence_counts(spark, folder)
    batch = P.daily_offence_counts(spark, data_dir("sf0.001"))
    assert rows_of(streamed.collect()) == rows_of(batch.collect())
    # A third run with nothing new changes nothing.
    again = J.streaming_daily_offence_counts(spark, folder)
    assert rows_of(again.collect()) == rows_of(batch.collect())


def test_stream_jobs_equal_batch(spark):
    folder = data_dir("sf0.001")
    assert rows_of(J.streaming_location_counts(spark, folder).collect()) == rows_of(
        P.location_offence_counts(spark, folder).collect())
    assert rows_of(J.streaming_distinct_complaints(spark, folder).collect()) == rows_of(
        PR.distinct_complaints(spark, folder).collect())
    typed = J.streaming_validated_ingest(spark, folder)
    quarantined = V.quarantine_invalid_rows(spark, folder).count()
    total = spark.read.parquet(os.path.join(folder, "complaints.parquet")).count()
    assert typed.count() + quarantined == total


def test_stream_report_days_in_any_time_zone(spark):
    folder = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = J.streaming_report_day_counts(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    raw = spark.read.parquet(os.path.join(folder, "complaints.parquet")).collect()
    want: dict = {}
    for r in raw:
        t = (r["RPT_DT"] or "").strip()
        code = (r["KY_CD"] or "").strip()
        if len(t) == 10:
            import datetime as dt
            try:
                d = dt.date(int(t[6:]), int(t[:2]), int(t[3:5]))
            except ValueError:
                continue
            key = (d, int(code) if code.lstrip("+-").isdigit() else None)
            want[key] = want.get(key, 0) + 1
    assert {(r["report_date"], r["code"]): r["count"] for r in rows} == want


@pytest.fixture
def parts(spark, tmp_path):
    """A folder whose complaints table is itself a folder of part files."""
    spark.read.parquet(f"{data_dir('sf0.001')}/complaints.parquet").repartition(3).write.parquet(f"{tmp_path}/complaints.parquet")
    return str(tmp_path)


def test_daily_stream_reads_part_files(spark, parts):
    assert rows_of(J.streaming_daily_offence_counts(spark, parts).collect()) == rows_of(P.daily_offence_counts(spark, parts).collect())


def test_location_stream_reads_part_files(spark, parts):
    assert rows_of(J.streaming_location_counts(spark, parts).collect()) == rows_of(P.location_offence_counts(spark, parts).collect())


def test_report_day_stream_reads_part_files(spark, parts):
    dated = spark.read.parquet(f"{parts}/complaints.parquet").where(parse_date(REPORT_DATE).isNotNull()).count()
    assert sum(r["count"] for r in J.streaming_report_day_counts(spark, parts).collect()) == dated > 0


def test_revision_stream_reads_part_files(spark, parts):
    whole = J.streaming_revised_reports(spark, data_dir("sf0.001"))
    assert rows_of(J.streaming_revised_reports(spark, parts).collect()) == rows_of(whole.collect())


def test_validated_stream_reads_part_files(spark, parts):
    assert J.streaming_validated_ingest(spark, parts).count() == V.quarantine_clean_rows(spark, parts).count() > 0


def test_report_is_compressed_and_reads_back(spark, parts):
    report = V.column_validation_report(spark, parts)
    assert all(f.endswith(".csv.gz") for f in report.inputFiles())
    assert report.count() == 23 * spark.read.parquet(f"{parts}/complaints.parquet").count()


def test_long_text_results_get_more_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "FILE_ROWS", 2)
    write_delimited(spark.range(5).coalesce(1), str(tmp_path / "export"))
    back = read_delimited(spark, str(tmp_path / "export"), "id bigint")
    assert len(back.inputFiles()) == 3 and sorted(r.id for r in back.collect()) == [0, 1, 2, 3, 4]


def test_write_settings_hold_for_writes_only(spark, tmp_path):
    before = {k: spark.conf.get(k, None) for k in sinks.WRITE_SETTINGS}
    with sinks.write_settings(spark):
        assert {k: spark.conf.get(k) for k in sinks.WRITE_SETTINGS} == sinks.WRITE_SETTINGS
    assert {k: spark.conf.get(k, None) for k in sinks.WRITE_SETTINGS} == before
    stored = sinks.store_and_read(spark.range(6).selectExpr("id", "id % 2 AS side"), str(tmp_path / "table"), ["side"])
    assert {(r.id, r.side) for r in stored.collect()} == {(i, i % 2) for i in range(6)}


def test_delimited_round_trip(spark):
    # Made-up complaint rows with commas, quotes, spaces and the delimiter's characters.
    rows = [
        (1, "01/02/2010", "12:00:00", None, None, "01/03/2010", "341", 'SAY "HI", THEN', "101",
         "LARCENY,PETIT", "COMPLETED", "MISDEMEANOR", "N.Y. POLICE DEPT", "BRONX", "40", " ",
         "STREET  ", None, "", "1000000", "200000", "40.7", "-73.9", "(40.7, -73.9)"),
        (2, "_-^", "^-_", "a\tb", None, "x", "0", None, None, None, None, "FELONY", "J", None, None,
         None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, complaint_schema())
    path = os.path.join(tempfile.mkdtemp(prefix="out-", dir="/tmp"), "export")
    write_delimited(df, path, sep="_-^-^-^-_")
    back = read_delimited(spark, path, complaint_schema(), sep="_-^-^-^-_")
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(tuple(r) for r in back.collect()) == sorted(want)
