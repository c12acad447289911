"""Rows that occur once stay where they are; only those that may recur are moved and compared. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.columns import REPORT_DATE
from blotter.operators.prepare import distinct_rows
from blotter.operators.recurrence import mark_known, row_hash, split_recurring


def stays_in_order(df):
    """Whether each task still holds neighbouring ids only, as a range deals them out."""
    tasks = df.groupBy(F.spark_partition_id()).agg((F.max("id") - F.min("id") + 1 == F.count("*")).alias("whole")).collect()
    return len(tasks) > 1 and all(t.whole for t in tasks)


@pytest.fixture
def single(spark):
    return spark.range(0, 4_000, numPartitions=4).withColumn(REPORT_DATE, F.lit("01/05/2010"))


def test_distinct_rows_stay(single):
    found = distinct_rows(single)
    assert stays_in_order(found) and found.count() == 4_000


def test_equal_rows_of_deliveries_are_not_moved(single):
    known = single.where("id % 100 = 1").select(row_hash(single.columns).alias("hash"))
    marked = mark_known(single, row_hash(single.columns), known).where("_known")
    assert marked.where("id % 100 = 1").count() == 40 and marked.count() < 50


def test_recurring_rows_are_all_found(spark):
    rows = [(1, "a", None), (1, None, "a"), (1, "a", None), (2, "", None), (2, None, None), (None, None, None), (None, None, None), (3, "b", "c")]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    recurring, others = split_recurring(df, df.columns)
    assert sorted(map(str, recurring.collect())) == sorted(map(str, df.where("(id = 1 and a = 'a') or id is null").collect()))
    assert others.count() == 4
    assert sorted(map(str, distinct_rows(df).collect())) == sorted(map(str, df.dropDuplicates().collect()))
