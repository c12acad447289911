"""Reshaping of count tables: top codes, labels, marginals, matrices, complete series, box statistics.

Inputs here are aggregates keyed by calendar buckets and offence codes, so
their size is bounded by the calendar and the code list. Grids that complete
a series (every code by every period) are products of two such bounded key
sets, built by exploding a one-row array of periods per code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.columns import CODE, LABEL
from blotter.functions.cells import blank, parse_int


def top_categories(counts: DataFrame, key: str = "code", weight: str = "count", k: int = 10) -> DataFrame:
    """(rank, key, total): the k keys of largest summed weight, ties by key ascending."""
    totals = counts.groupBy(key).agg(F.sum(weight).cast("bigint").alias("total"))
    top = totals.orderBy(F.col("total").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "total")


def keep_top_categories(counts: DataFrame, key: str = "code", weight: str = "count", k: int = 10) -> DataFrame:
    """Rows of `counts` whose key, null included, is among the k largest; the k keys are broadcast."""
    top = top_categories(counts, key, weight, k).select(F.col(key).alias("_top"))
    return counts.join(F.broadcast(top), F.col(key).eqNullSafe(F.col("_top")), "left_semi")


def code_labels(df: DataFrame, code: str = CODE, label: str = LABEL) -> DataFrame:
    """(code, label): each integer code's most frequent non-blank label, ties alphabetically.

    Codes whose labels are all blank get a null label.
    """
    c = parse_int(code)
    return labels_of_pairs(df.groupBy(c.alias("code"), F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n")))


def labels_of_pairs(pairs: DataFrame) -> DataFrame:
    """(code, label) as in `code_labels`, from the number `n` of rows with each code and label."""
    pairs = pairs.filter("code is not null")
    ok = ~blank("label")
    best = F.min_by(F.when(ok, F.col("label")), F.when(ok, F.struct(-F.col("n"), F.col("label"))))
    return pairs.groupBy("code").agg(best.alias("label"))


def attach_labels(counts: DataFrame, labels: DataFrame, key: str = "code") -> DataFrame:
    """Left join each count row to its code's label; one label per code, so row counts stay."""
    return counts.join(labels, key, "left")


def marginal_totals(counts: DataFrame, period: str = "year", key: str = "code", weight: str = "count") -> DataFrame:
    """(kind, value, total): totals per period and per key, from one grouping-sets aggregate."""
    g = counts.groupingSets([[period], [key]], period, key).agg(
        F.sum(weight).cast("bigint").alias("total"), F.grouping_id().alias("_g")
    )
    return g.select(
        F.when(F.col("_g") == 1, F.lit(period)).otherwise(F.lit(key)).alias("kind"),
        F.when(F.col("_g") == 1, F.col(period)).otherwise(F.col(key)).cast("int").alias("value"),
        "total",
    )


def complete_series(counts: DataFrame, key: str, period: str, weight: str = "count") -> DataFrame:
    """Every (key, period) pair over the keys and periods present, zero where no count exists."""
    periods = counts.agg(F.array_sort(F.collect_set(period)).alias("_periods"))
    keys = counts.select(key).distinct()
    grid = keys.crossJoin(F.broadcast(periods)).select(key, F.explode("_periods").alias(period))
    return fill_grid(grid, counts, key, period, weight)


def fill_grid(grid: DataFrame, counts: DataFrame, key: str, period: str, weight: str = "count") -> DataFrame:
    """The count of every (key, period) in `grid`, zero where there is none; a null key is a key."""
    known = counts.select(F.col(key).alias("_key"), F.col(period).alias("_period"), F.col(weight).alias("_weight"))
    return grid.join(known, F.col(key).eqNullSafe(F.col("_key")) & (F.col(period) == F.col("_period")), "left").select(
        key, period, F.coalesce("_weight", F.lit(0)).cast("bigint").alias(weight))


def pivot_counts(counts: DataFrame, row: str, col: str, values: list, weight: str = "count",
                 names: list[str] | None = None) -> DataFrame:
    """`row` by `col` matrix of summed weights; absent cells are null."""
    wide = counts.groupBy(row).pivot(col, values).agg(F.sum(weight).cast("bigint"))
    names = names or [str(v) for v in values]
    return wide.select(row, *[F.col(str(v)).alias(n) for v, n in zip(values, names)])


def box_stats(df: DataFrame, value: str, by: list[str], whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts of `value` per group.

    Quartiles interpolate linearly. The whiskers are the furthest values
    within `whis` interquartile ranges of the quartiles.
    """
    w = Window.partitionBy(*by)
    v = F.col(value)
    q = F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(w)
    with_q = df.withColumn("_q", q)
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    iqr = q3 - q1
    whiskers = with_q.withColumns({
        "_lo": F.min(F.when(v >= q1 - whis * iqr, v)).over(w),
        "_hi": F.max(F.when(v <= q3 + whis * iqr, v)).over(w),
    })
    stats = whiskers.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.first("_q").alias("_q"),
        F.first("_lo").cast("bigint").alias("lower_whisker"),
        F.first("_hi").cast("bigint").alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).cast("bigint").alias("n_outliers"),
    )
    return stats.select(
        *by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        "lower_whisker", "upper_whisker", "n_outliers",
    )
