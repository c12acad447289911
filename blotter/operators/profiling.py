"""Column profiles: base-type tags, value frequencies, missing cells and numeric summaries.

Profiles over many columns first turn the wide row into (column_name, value)
pairs with `inline`, then aggregate once, so one scan and one shuffle serve
every column. Aggregates are partial before the shuffle, so a value held by a
third of all rows costs one record per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.columns import (
    CELL_COLUMNS, COMPLAINT_COLUMNS, ID, LABEL, LATITUDE, LONGITUDE, NUMERIC_LOCATION_COLUMNS, POINT,
    PROFILED_COLUMNS,
)
from blotter.functions.cells import (
    CLOCK_SHAPE, DATE_SHAPE, INT_SHAPE, NUMBER_SHAPE, blank, clean_text, parse_number, parse_point, parse_time, trimmed, with_cell_tags,
)


def long_cells(df: DataFrame, cols: list[str], value: str = "value",
               parse=None, keep: list[str] | None = None) -> DataFrame:
    """(column_name, value) for every cell of `cols`; `parse` maps each cell first."""
    parse = parse or (lambda c: F.col(c).cast("string"))
    keep = keep or []
    return df.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), parse(c).alias(value)) for c in cols
    ])))


def tag_table(df: DataFrame, cols: list[str] = CELL_COLUMNS, cascade: str = "full") -> DataFrame:
    """The id, then each column replaced by its cells' base-type tags."""
    return with_cell_tags(df, cols, keep=[ID], cascade=cascade)


def tag_histogram(df: DataFrame, cols: list[str] = CELL_COLUMNS, cascade: str = "full") -> DataFrame:
    """(column_name, tag, count): how many cells of each column carry each tag.

    The cells are unpivoted first, so the tag cascade is compiled once rather
    than once per column.
    """
    long = with_cell_tags(long_cells(df, cols), ["value"], keep=["column_name"], cascade=cascade)
    return long.groupBy("column_name", F.col("value").alias("tag")).agg(
        F.count(F.lit(1)).alias("count")
    )


def value_counts(df: DataFrame, cols: list[str] = PROFILED_COLUMNS) -> DataFrame:
    """(column_name, value, count) of every raw value; null is one group."""
    return long_cells(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def ranked_values(freq: DataFrame, k: int, largest: bool = True) -> DataFrame:
    """Per column the k values of largest (or smallest) count, ties by value with null first.

    The filter on `row_number` lets Spark keep only k rows per column in each
    task before the shuffle, so no task ever holds a whole column's values.
    """
    cnt = F.col("count").desc() if largest else F.col("count").asc()
    w = Window.partitionBy("column_name").orderBy(cnt, F.col("value").asc_nulls_first())
    return (
        freq.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast("int"), "value", "count")
    )


def top_values(df: DataFrame, cols: list[str] = PROFILED_COLUMNS, k: int = 20) -> DataFrame:
    """The k most frequent raw values of each column, with 1-based rank."""
    return ranked_values(value_counts(df, cols), k, largest=True)


def rare_values(df: DataFrame, cols: list[str] = PROFILED_COLUMNS, k: int = 5) -> DataFrame:
    """The k least frequent raw values of each column, with 1-based rank."""
    return ranked_values(value_counts(df, cols), k, largest=False)


def null_profile(df: DataFrame, cols: list[str] = COMPLAINT_COLUMNS) -> DataFrame:
    """(column_name, null_count, has_null, row_count); missing is null or zero-length text."""
    def missing(c: str) -> Column:
        return F.col(c).isNull() | (F.length(F.col(c).cast("string")) == 0)

    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(missing(c)).alias(c) for c in cols])
    return agg.select(F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).cast("bigint").alias("null_count"),
            (F.col(c) > 0).alias("has_null"),
            F.col("_rows").cast("bigint").alias("row_count"),
        )
        for c in cols
    ])))


def numeric_cells(df: DataFrame, cols: list[str] = NUMERIC_LOCATION_COLUMNS) -> DataFrame:
    """(column_name, v): each cell of `cols` as a finite double, else null."""
    return long_cells(df, cols, value="v", parse=parse_number)


def with_all_columns(stats: DataFrame, cols: list[str]) -> DataFrame:
    """One row of `stats` for each column, with n = 0 and nulls where the table had no rows."""
    names = stats.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, cols))).alias("column_name"))
    return names.join(stats, "column_name", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))


def numeric_counts(df: DataFrame, cols: list[str] = NUMERIC_LOCATION_COLUMNS) -> DataFrame:
    """(column_name, v, count) of every finite number in each of `cols`."""
    return numeric_cells(df, cols).where("v is not null").groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("count"))


def describe_counts(counts: DataFrame, cols: list[str] = NUMERIC_LOCATION_COLUMNS, ranges: int = 16) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each column in `counts` (see `numeric_counts`).

    Each column's distinct values are cut into `ranges` of about equal size. Running counts within
    a range, on top of those of the ranges below it, give every value its ranks, so no task holds
    a whole column. Quartiles interpolate linearly between ranks.
    """
    cuts = F.percentile_approx("v", [i / ranges for i in range(1, ranges)], 100 * ranges)
    whole = counts.groupBy("column_name").agg(
        F.sum("count").alias("n"), (F.sum(F.col("v") * F.col("count")) / F.sum("count")).alias("mean"), cuts.alias("cuts"))
    # One row per column.
    cut = counts.join(F.broadcast(whole), "column_name").withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col("v")))).drop("cuts")
    sizes = cut.groupBy("column_name", "range").agg(F.sum("count").alias("size"))
    below = sizes.select("column_name", "range", (
        F.sum("size").over(Window.partitionBy("column_name").orderBy("range")) - F.col("size")).alias("below"))
    upto = F.col("below") + F.sum("count").over(Window.partitionBy("column_name", "range").orderBy("v"))
    ranked = cut.join(F.broadcast(below), ["column_name", "range"]).withColumn("upto", upto)

    def quantile(p: float) -> Column:
        place = p * (F.col("n") - 1)
        low, high = (F.max(F.when((F.col("upto") > r) & (F.col("upto") - F.col("count") <= r), F.col("v"))) for r in (F.floor(place), F.ceil(place)))
        return low + (high - low) * F.max(place - F.floor(place))

    spread = F.sum(F.col("count") * F.pow(F.col("v") - F.col("mean"), F.lit(2)))
    out = ranked.groupBy("column_name").agg(
        F.max("n").alias("n"), F.max("mean").alias("mean"), F.sqrt(F.try_divide(spread, F.max("n") - 1)).alias("sd"), F.min("v").alias("min"),
        quantile(0.25).alias("q25"), quantile(0.5).alias("q50"), quantile(0.75).alias("q75"), F.max("v").alias("max"))
    return with_all_columns(out, cols)


def describe_numeric(df: DataFrame, cols: list[str] = NUMERIC_LOCATION_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each numeric column."""
    return describe_counts(numeric_counts(df, cols), cols)


def approx_quantiles(df: DataFrame, cols: list[str] = NUMERIC_LOCATION_COLUMNS,
                     rank_error: float = 0.01) -> DataFrame:
    """n and approximate quartiles of each numeric column within a relative rank error.

    Uses Spark's mergeable quantile summaries; every returned value occurs in
    the column. The accuracy is set ten times tighter than the promised error.
    """
    accuracy = int(10 / rank_error)
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    out = numeric_cells(df, cols).groupBy("column_name").agg(F.count("v").alias("n"), q.alias("_q"))
    return with_all_columns(out, cols).select(
        "column_name", "n",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
    )


def approx_distinct(df: DataFrame, cols: list[str] = COMPLAINT_COLUMNS, rsd: float = 0.01) -> DataFrame:
    """(column_name, distinct_estimate) by HyperLogLog++ sketches, one pass over all columns."""
    agg = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("distinct_estimate"))
        for c in cols
    ])))


def frequent_values(df: DataFrame, cols: list[str] = PROFILED_COLUMNS, support: float = 0.01) -> DataFrame:
    """Raw values held by at least `support` of the rows, with their counts.

    The first pass keeps a sketch of frequent items for each column, over all rows. With this many
    counters its error is a small part of the support, so twice as many candidates as there
    can be frequent values hold all of those. The second pass counts the candidates exactly.
    """
    most = int(2 / support)
    marked = F.coalesce(F.concat(F.lit("="), F.col("value")), F.lit("null"))  # the sketch leaves out nulls
    long = long_cells(df, cols)
    top = long.withColumn("_m", marked).groupBy("column_name").agg(
        F.expr(f"approx_top_k(_m, {most}, {50 * most})").alias("top"), F.count("*").alias("_n"))
    found = top.select(F.col("column_name").alias("_c"), "_n", F.explode("top.item").alias("_m"))
    hit = long.withColumn("_v", marked).join(F.broadcast(found), (F.col("column_name") == F.col("_c")) & (F.col("_v") == F.col("_m")))
    counted = hit.groupBy("column_name", "value", "_n").agg(F.count(F.lit(1)).alias("count_estimate"))
    return counted.filter(F.col("count_estimate") >= support * F.col("_n")).drop("_n")


def hotspots(df: DataFrame, lat: str = LATITUDE, lon: str = LONGITUDE, digits: int = 5, k: int = 30) -> DataFrame:
    """The k rounded coordinate pairs shared by the most rows.

    Coordinates are rounded half to even on their decimal text, so a value
    written with a trailing 5 rounds the way the text reads.
    """
    def rounded(c: str) -> Column:
        t = trimmed(c)
        dec = F.bround(t.try_cast("decimal(38,18)"), digits).cast("double")
        x = parse_number(c)
        return F.when(x.isNotNull(), F.coalesce(dec, F.bround(x, digits)))

    pts = df.select(rounded(lat).alias("lat"), rounded(lon).alias("lon")).dropna()
    counted = pts.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("count"))
    top = counted.orderBy(F.col("count").desc(), "lat", "lon").limit(k)
    w = Window.orderBy(F.col("count").desc(), "lat", "lon")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "lat", "lon", "count")


def missing_by_group(df: DataFrame, cols: list[str] = (LATITUDE, LONGITUDE), by: str = LABEL) -> DataFrame:
    """Per value of `by`, the rows missing any of `cols`, largest first."""
    lacking = F.lit(False)
    for c in cols:
        lacking = lacking | blank(c)
    return df.filter(lacking).groupBy(by).agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("count").desc(), F.col(by).asc_nulls_first()
    )


def point_consistency(df: DataFrame, tol: float = 1e-5) -> DataFrame:
    """Compare the point text with the latitude and longitude columns: rows compared, over tolerance, maxima."""
    p = parse_point(POINT)
    la, lo = parse_number(LATITUDE), parse_number(LONGITUDE)
    d = df.select(F.abs(p["lat"] - la).alias("dlat"), F.abs(p["lon"] - lo).alias("dlon")).filter(
        F.col("dlat").isNotNull() & F.col("dlon").isNotNull()
    )
    return d.agg(
        F.count(F.lit(1)).alias("rows_compared"),
        F.count_if((F.col("dlat") > tol) | (F.col("dlon") > tol)).alias("rows_over"),
        F.max("dlat").alias("max_dlat"),
        F.max("dlon").alias("max_dlon"),
    )


def count_labels(df: DataFrame, labels: list[str], col: str = LABEL) -> DataFrame:
    """(label, count) for each listed label, zero when absent, in one scan."""
    labels = list(dict.fromkeys(labels))
    agg = df.agg(*[F.count_if(F.col(col) == F.lit(l)).alias(f"_{i}") for i, l in enumerate(labels)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(l).alias("label"), F.col(f"_{i}").cast("bigint").alias("count"))
        for i, l in enumerate(labels)
    ])))


def correlation_matrix(df: DataFrame, cols: list[str] = NUMERIC_LOCATION_COLUMNS) -> DataFrame:
    """(col_a, col_b, n, r) for every ordered pair of numeric columns, over rows where both parse."""
    vals = df.select(*[parse_number(c).alias(c) for c in cols])
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
            aggs += [
                F.count_if(both).alias(f"n_{a}_{b}"),
                F.covar_samp(x, y).alias(f"c_{a}_{b}"),
                F.stddev_samp(x).alias(f"sa_{a}_{b}"),
                F.stddev_samp(y).alias(f"sb_{a}_{b}"),
            ]
    wide = vals.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            p, q = (a, b) if i <= j else (b, a)
            r = F.when(
                F.col(f"n_{p}_{q}") >= 2,
                F.try_divide(F.col(f"c_{p}_{q}"), F.col(f"sa_{p}_{q}") * F.col(f"sb_{p}_{q}")),
            )
            rows.append(F.struct(
                F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                F.col(f"n_{p}_{q}").cast("bigint").alias("n"), r.alias("r"),
            ))
    return wide.select(F.inline(F.array(*rows)))


#: Columns whose values should each go with one value of another column.
DEPENDENCIES = [("KY_CD", "OFNS_DESC"), ("KY_CD", "LAW_CAT_CD"), ("PD_CD", "PD_DESC"), ("PD_CD", "KY_CD"), ("ADDR_PCT_CD", "BORO_NM")]


def field_dependencies(df: DataFrame, pairs: list[tuple[str, str]] = DEPENDENCIES) -> DataFrame:
    """For each pair of columns, how far the first determines the second.

    Counts the rows where both are filled, the determinant's values, those with two or more
    dependent values, and the rows that disagree with their determinant's most frequent one.
    """
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("pair"), clean_text(a).alias("a"), clean_text(b).alias("b")) for i, (a, b) in enumerate(pairs)])))
    counts = cells.where("a is not null and b is not null").groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("count"))
    values = counts.groupBy("pair", "a").agg(F.sum("count").alias("n"), F.max("count").alias("most"), F.count(F.lit(1)).alias("kinds"))
    found = values.groupBy("pair").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_values"), F.count_if(F.col("kinds") > 1).alias("n_conflicting"),
        F.sum(F.col("n") - F.col("most")).alias("n_disagreeing"))
    names = df.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.lit(a).alias("determinant"), F.lit(b).alias("dependent")) for i, (a, b) in enumerate(pairs)])))
    return names.join(found, "pair", "left").drop("pair").na.fill(0)


def infer_types(df: DataFrame, cols: list[str] = COMPLAINT_COLUMNS) -> DataFrame:
    """How many filled cells of each column fit each type, and the first type that fits all of them.

    The order is integer, number, date, time; a column that none fits is text, and one without
    filled cells has no type.
    """
    cells = long_cells(df, cols, parse=lambda c: clean_text(F.col(c).cast("string"))).where("value is not null")
    # The cells are trimmed already. Short checks keep the generated code small enough to be compiled.
    value = F.col("value")
    fits = {"integer": value.rlike(INT_SHAPE) & value.try_cast("bigint").isNotNull(), "number": value.rlike(NUMBER_SHAPE),
            "date": F.when(value.rlike(DATE_SHAPE), F.try_to_date(value, "MM/dd/yyyy")).isNotNull(), "time": value.rlike(CLOCK_SHAPE)}
    found = cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(fit).alias(f"n_{kind}") for kind, fit in fits.items()],
        F.max(F.length(value)).alias("max_length"))
    kinds = F.coalesce(*[F.when(F.col(f"n_{kind}") == F.col("n"), F.lit(kind)) for kind in fits], F.lit("text"))
    counts = [f"n_{kind}" for kind in fits]
    return with_all_columns(found, cols).select(
        "column_name", F.when(F.col("n") > 0, kinds).alias("inferred_type"), F.col("n").alias("n_filled"),
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts], "max_length")


def with_inferred_types(df: DataFrame, cols: list[str] = COMPLAINT_COLUMNS, share: float = 1.0) -> DataFrame:
    """The raw text columns `cols` with types inferred from their values, blank cells as null.

    A column takes the first type of `infer_types` that at least `share` of its filled cells fit; the
    others become null. Integers become bigint, numbers double, dates date and times seconds of the day.
    Text, and columns without a filled cell, stay as they are.
    """
    readers = {"integer": lambda c: clean_text(c).try_cast("bigint"), "number": parse_number,
               "date": lambda c: F.when(clean_text(c).rlike(DATE_SHAPE), F.try_to_date(clean_text(c), "MM/dd/yyyy")), "time": parse_time}
    kinds = {r.column_name: next((k for k in readers if r.n_filled and r[f"n_{k}"] >= share * r.n_filled), None)
             for r in infer_types(df, cols).collect()}  # one row per column
    return df.select(*[readers[kinds[c]](F.col(c).cast("string")).alias(c) if kinds.get(c) else c for c in df.columns])
