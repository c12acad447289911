"""Series statistics over aggregated counts: z-scores, centred moving averages, Pearson tests.

These run on aggregates (one row per day, month or code), never on raw
complaint rows. Keyed series are windowed per key, so each key's series is
one small window partition. An unkeyed series (all complaints per day) is
windowed in one partition; its length is bounded by the calendar, a few
thousand days, not by the number of complaints. Global means and deviations
come from a one-row aggregate that is broadcast back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def zscore(df: DataFrame, value: str, by: list[str] | tuple = (), out: str = "z") -> DataFrame:
    """Add `(value - mean) / sd` with the population deviation, overall or per key; null when sd = 0."""
    by = list(by)
    if by:
        w = Window.partitionBy(*by)
        mean, sd = F.avg(value).over(w), F.stddev_pop(value).over(w)
        return df.withColumn(out, F.try_divide(F.col(value) - mean, F.when(sd != 0, sd)))
    stats = df.agg(F.avg(value).alias("__mean"), F.stddev_pop(value).alias("__sd"))
    joined = df.crossJoin(F.broadcast(stats))
    z = F.try_divide(F.col(value) - F.col("__mean"), F.when(F.col("__sd") != 0, F.col("__sd")))
    return joined.withColumn(out, z).drop("__mean", "__sd")


def moving_average(df: DataFrame, value: str, order: str, radius: int, by: list[str] | tuple = (),
                   out: str = "smoothed") -> DataFrame:
    """Add the mean of `value` over rows i - radius to i + radius that exist, by `order`.

    Positions are rows, so gaps in the series are skipped, not zero-filled;
    the frame is clipped at both ends of each series.
    """
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-radius, radius)
    return df.withColumn(out, F.avg(value).over(w))


def _series_sum(k_max: Column, q: Column, ratio) -> Column:
    # 1 + sum_{k=1..k_max} prod_{j<=k} ratio(j) * q, as a fold over a sequence.
    init = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    folded = F.aggregate(
        F.sequence(F.lit(1), k_max),
        init,
        lambda acc, k: F.struct(
            (acc["term"] * ratio(k) * q).alias("term"),
            (acc["total"] + acc["term"] * ratio(k) * q).alias("total"),
        ),
    )
    return F.when(k_max >= 1, folded["total"]).otherwise(F.lit(1.0))


def _tail(nu: Column, a: Column, q: Column) -> Column:
    """P(|T| > t) as the incomplete beta function of q at (nu / 2, 1 / 2), by its series of positive terms.

    The ratio of gamma functions at h = nu / 2 and h + 1 / 2 comes from its asymptotic series 16 steps further on.
    """
    h, far = nu / 2, nu / 2 + 16
    log_ratio = F.log(far) / 2 - 1 / (8 * far) + 1 / (192 * far**3) - 1 / (640 * far**5) + 17 / (14336 * far**7)
    for i in range(16):
        log_ratio = log_ratio + F.log((h + i) / (h + i + 0.5))
    terms = F.ceil(-40 / F.log(q)).cast("int")
    total = _series_sum(F.greatest(terms, F.lit(1)), q, lambda k: (h + k - 0.5) / (h + k))
    return F.exp(h * F.log(q) + log_ratio) * a / (h * math.sqrt(math.pi)) * total


def t_test_p(n: Column, r: Column) -> Column:
    """Two-sided p-value of a Pearson r from Student's t with n - 2 degrees of freedom.

    Uses the finite series of the t distribution for integer degrees of
    freedom (Abramowitz and Stegun 26.7.3 and 26.7.4): with q = 1 - r^2,
    P(|T| < t) is |r| times a polynomial in q for even degrees, and
    (2 / pi)(asin|r| + |r| sqrt(q) times a polynomial) for odd ones, and p is
    1 minus that. From |r| = 0.05 on the tail itself is summed, so that small
    p keep their precision. Null when n < 3 or r is null; 0 when |r| = 1.
    """
    nu = n - 2
    q = 1 - r * r
    a = F.abs(r)
    even = a * _series_sum(((nu - 2) / 2).cast("int"), q, lambda k: (2 * k - 1) / (2 * k))
    odd_poly = _series_sum(((nu - 3) / 2).cast("int"), q, lambda k: (2 * k) / (2 * k + 1))
    odd = (2 / math.pi) * (F.asin(a) + F.when(nu >= 3, a * F.sqrt(q) * odd_poly).otherwise(F.lit(0.0)))
    p = 1 - F.when(nu % 2 == 0, even).otherwise(odd)
    return (
        F.when((n < 3) | r.isNull(), F.lit(None).cast("double"))
        .when(a >= 1, F.lit(0.0))
        .when(a >= 0.05, _tail(nu.cast("double"), a, q))
        .otherwise(F.greatest(p, F.lit(0.0)))
    )


def pearson_aggs(x: str, y: str) -> list[Column]:
    """n and r over rows where both values are present; r null when a side is constant or n < 2."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv, yv = F.when(both, F.col(x)), F.when(both, F.col(y))
    n = F.count_if(both)
    sx, sy = F.stddev_samp(xv), F.stddev_samp(yv)
    r = F.when(n >= 2, F.try_divide(F.covar_samp(xv, yv), F.when((sx != 0) & (sy != 0), sx * sy)))
    # Clamp rounding just past +-1; greatest and least skip nulls, so keep null r null.
    clamped = F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
    return [n.cast("bigint").alias("n"), clamped.alias("r")]


def pearson_test(df: DataFrame, x: str, y: str, by: list[str] | tuple = ()) -> DataFrame:
    """(keys..., n, r, p): Pearson correlation of two columns and its two-sided p-value."""
    agg = df.groupBy(*by).agg(*pearson_aggs(x, y))
    return agg.withColumn("p", t_test_p(F.col("n"), F.col("r")))


def pearson(df: DataFrame, x: str, y: str, by: list[str] | tuple = ()) -> DataFrame:
    """(keys..., n, r) without the p-value."""
    return df.groupBy(*by).agg(*pearson_aggs(x, y))


def least_squares(series: DataFrame, observations: DataFrame, terms: list[str], key: str = "code") -> DataFrame:
    """Fit the `count` of each key per date by `terms` and an intercept: rows (key, term, coefficient, std_error, mean_count, n).

    `observations` has a `date` and a number for each term; a key without a count on a date counts
    as 0 there. All keys share the terms' sums of products, so Spark only adds up each key's own
    products and a task solves one small system per key. Coefficients and errors are null with too
    few observations for an error or with terms that depend on each other.
    """
    names = ["intercept", *terms]
    size = len(names)
    rows = observations.select("date", F.array(F.lit(1.0), *[F.col(t).cast("double") for t in terms]).alias("x"))
    products = [F.coalesce(F.sum(F.col("x")[i] * F.col("x")[j]), F.lit(0.0)) for i in range(size) for j in range(size)]
    shared = rows.agg(F.array(*products).alias("xx"))
    own = [F.coalesce(F.sum(F.col("count") * F.col("x")[i]), F.lit(0.0)) for i in range(size)]
    squares = F.coalesce(F.sum(F.when(F.col("x").isNotNull(), F.col("count") * F.col("count"))), F.lit(0)).cast("double")
    sums = series.join(rows, "date", "left").groupBy(key).agg(F.array(*own).alias("xy"), squares.alias("yy"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for code, xy, yy, xx in batch.itertuples(index=False):
                table = np.array(xx).reshape(size, size)
                n = round(table[0, 0])
                scale = 1 / np.sqrt(np.maximum(np.diag(table), 1e-300))
                scaled = table * scale * scale[:, None]
                fit = error = np.full(size, None)
                if n > size and np.linalg.eigvalsh(scaled)[0] > 1e-10:
                    inverse = np.linalg.inv(scaled) * scale * scale[:, None]
                    fit = inverse @ xy
                    error = np.sqrt(np.diag(inverse) * max(0.0, yy - fit @ xy) / (n - size))
                yield pd.DataFrame({key: code, "term": names, "coefficient": fit, "std_error": error,
                                    "mean_count": xy[0] / n if n else None, "n": n})

    kind = series.schema[key].dataType.simpleString()
    return sums.crossJoin(F.broadcast(shared)).mapInPandas(run, f"{key} {kind}, term string, coefficient double, std_error double, mean_count double, n bigint")


def forecast_days(counts: DataFrame, key: str, days: int = 28) -> DataFrame:
    """Forecast the last `days` days in `counts` (key, date, count) from those before: rows (key, date, reports, forecast).

    A key's forecast is its daily mean over the last 52 whole weeks, times two factors that all keys
    share: how busy the weekday is, and how busy the four weeks around the same day a year earlier
    were. Shared factors rest on many rows, so a key with few is not fitted to its own chance.
    Both are left at 1 while the history is too short for them. Each key with a row before the
    last `days` has a row for every day; `reports` is the count that came.
    """
    last = F.lit(counts.agg(F.max("date")).first()[0]).cast("date")
    start = F.date_sub(last, days - 1)
    past = counts.where(F.col("date") < start)
    known = past.agg(F.date_diff(F.first(start), F.min("date"))).first()[0] or 1
    span = min(364, known // 7 * 7) or known
    year = past.where(F.col("date") >= F.date_sub(start, span))
    total = year.agg(F.sum("count")).first()[0] or 0
    dates = F.explode(F.sequence(start, last)).alias("date")

    factor = F.lit(1.0)
    calendar = counts.sparkSession.range(1).where(last.isNotNull()).select(dates)
    if known >= 7:
        weekdays = year.groupBy(F.weekday("date").alias("weekday")).agg(F.sum("count").alias("on_weekday"))
        calendar = calendar.withColumn("weekday", F.weekday("date")).join(F.broadcast(weekdays), "weekday", "left")
        factor *= (F.coalesce("on_weekday", F.lit(0)) + 1) / (total / 7 + 1)
    if known >= 364 + 14:
        around = past.where(F.col("date") >= F.date_sub(start, 364 + 14)).groupBy("date").agg(F.sum("count").alias("count"))
        season = around.select(F.explode(F.sequence(F.date_add("date", 350), F.date_add("date", 378))).alias("date"), "count").groupBy(
            "date").agg(F.sum("count").alias("around"))
        calendar = calendar.join(F.broadcast(season.where(F.col("date").between(start, last))), "date", "left")
        factor *= (F.coalesce("around", F.lit(0)) + 1) / (total * 29 / span + 1)
    level = F.coalesce(F.sum(F.when(F.col("date") >= F.date_sub(start, span), F.col("count"))), F.lit(0)) / span
    expected = past.groupBy(key).agg(level.alias("level")).select(key, "level", dates)
    came = counts.where(F.col("date") >= start).groupBy(key, "date").agg(F.sum("count").alias("reports"))
    return expected.join(F.broadcast(calendar.select("date", factor.alias("factor"))), "date").join(came, [key, "date"], "left").select(
        key, "date", F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"), (F.col("level") * F.col("factor")).alias("forecast"))
