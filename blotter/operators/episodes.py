"""Incidents as stretches of time: overlaps, readings known at a time, bursts, runs of days and days spanned.

Windows here never hold the rows of a whole key. They run over one day's seconds, one period's
times or one key's distinct days, all of which the calendar bounds; rows are counted before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.columns import YEARS

DAY = 86_400


def peak_overlap(intervals: DataFrame, by: str) -> DataFrame:
    """The most intervals at once for each `by` and day, and when that was first reached.

    `intervals` has `by`, `start` and `end` in seconds since 1970, both included. Each interval adds
    one at its start and takes one away after its end. Net changes are summed per second, then per
    day; the running sum over days tells how many a day begins with, so each day is swept alone.
    Returns (`by`, date, most_at_once, peak_time in seconds of the day); null is a key of its own.
    """
    sides = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct((F.col("end") + 1).alias("at"), F.lit(-1).alias("step")))
    changes = intervals.select(by, F.inline(sides)).groupBy(by, F.floor(F.col("at") / DAY).alias("day"), (F.col("at") % DAY).alias("second")).agg(
        F.sum("step").alias("step"))
    days = Window.partitionBy(by).orderBy("day")
    net = changes.groupBy(by, "day").agg(F.sum("step").alias("net"))
    levels = net.select(by, "day", (F.sum("net").over(days) - F.col("net")).alias("level"), F.lead("day").over(days).alias("next"), "net")
    # A day begins with its level; days without a change keep the level of the day before.
    opening = levels.select(by, "day", F.lit(0).cast("bigint").alias("second"), F.col("level").alias("step"))
    quiet = levels.where("level + net > 0 and next > day + 1").select(
        by, F.explode(F.sequence(F.col("day") + 1, F.col("next") - 1)).alias("day"), F.lit(0).cast("bigint").alias("second"), (F.col("level") + F.col("net")).alias("step"))
    steps = changes.union(opening).union(quiet).groupBy(by, "day", "second").agg(F.sum("step").alias("step"))
    seconds = Window.partitionBy(by, "day").orderBy("second")
    peak = F.max(F.struct("level", (-F.col("second")).alias("early")))
    return steps.withColumn("level", F.sum("step").over(seconds)).groupBy(by, "day").agg(peak.alias("peak")).where("peak.level > 0").select(
        by, F.date_from_unix_date(F.col("day").cast("int")).alias("date"), F.col("peak.level").alias("most_at_once"), (-F.col("peak.early")).cast("int").alias("peak_time"))


def latest_before(times: DataFrame, readings: DataFrame, at: str, period: str = "year") -> DataFrame:
    """For each distinct date in `times`, the last reading not after it: rows (`at`, reading).

    `readings` has one row per date in the column `at`; `reading` is a struct of that whole row, null
    where there is none so early. Dates and readings are merged in order within each `period`, and
    the last reading of every period is carried over to those after it, so no task reads all of them.
    """
    known = readings.where(F.col(at).isNotNull()).select(F.trunc(at, period).alias("period"), at, F.struct(*readings.columns).alias("reading"))
    carried = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row for each period
    asked = times.where(F.col(at).isNotNull()).select(F.trunc(at, period).alias("period"), at).distinct()
    last = known.groupBy("period").agg(F.max_by("reading", at).alias("last"))
    periods = last.select("period", "last", F.lit(False).alias("here")).union(
        asked.select("period", F.lit(None).cast(last.schema["last"].dataType), F.lit(True)).distinct()).groupBy("period").agg(F.max_by("last", ~F.col("here")).alias("last"))
    before = periods.select("period", F.last("last", ignorenulls=True).over(carried.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    merged = known.select("period", at, "reading", F.lit(0).alias("asked")).union(
        asked.select("period", at, F.lit(None).cast(known.schema["reading"].dataType), F.lit(1)))
    within = Window.partitionBy("period").orderBy(at, "asked")
    found = merged.withColumn("reading", F.last("reading", ignorenulls=True).over(within)).where("asked = 1")
    return found.join(before, "period").select(at, F.coalesce("reading", "carried").alias("reading"))


def bursts(incidents: DataFrame, by: list[str], day: str, id_col: str, gap: int = 3) -> DataFrame:
    """Runs of incidents of one key with at most `gap` days from one to the next, with two or more different ids.

    The burst of each day is found on the key's distinct days, then ids are counted. Returns `by`,
    first_day, last_day and complaints (different ids).
    """
    rows = incidents.select(*by, day, id_col).distinct()
    order = Window.partitionBy(*by).orderBy(day)
    opens = F.coalesce(F.date_diff(F.col(day), F.lag(day).over(order)) > gap, F.lit(True))
    days = rows.select(*by, day).distinct().withColumn("_opens", F.when(opens, F.col(day)))
    days = days.withColumn("first_day", F.last("_opens", ignorenulls=True).over(order)).drop("_opens")
    found = rows.join(days, [*by, day]).groupBy(*by, "first_day", id_col).agg(F.max(day).alias("last_day"))
    return found.groupBy(*by, "first_day").agg(F.max("last_day").alias("last_day"), F.count(F.lit(1)).alias("complaints")).where("complaints > 1").select(
        *by, "first_day", "last_day", "complaints")


def longest_runs(incidents: DataFrame, by: list[str], day: str, years: tuple[int, int] = YEARS) -> DataFrame:
    """Longest unbroken runs of days with and without an incident for each key, within the calendar of `years`.

    Returns `by`, busy_days, busy_from, quiet_days and quiet_from; of equally long runs the earliest.
    A key without a quiet day has 0 and null. Nulls are keys of their own.
    """
    first, last = F.make_date(F.lit(years[0]), F.lit(1), F.lit(1)), F.make_date(F.lit(years[1]), F.lit(12), F.lit(31))
    order = Window.partitionBy(*by).orderBy(day)
    days = incidents.where(F.col(day).between(first, last)).select(*by, day).distinct()

    def run(length: Column, start: Column) -> Column:
        return F.struct(length.alias("days"), (-F.unix_date(start)).alias("early"))

    before = F.coalesce(F.lag(day).over(order), F.date_sub(first, 1))
    # Days of one busy run have the same distance from their rank.
    marked = days.select(*by, day, F.date_sub(F.col(day), F.row_number().over(order)).alias("_run"),
                         run(F.date_diff(F.col(day), before) - 1, F.date_add(before, 1)).alias("_quiet"))
    runs = marked.groupBy(*by, "_run").agg(F.count(F.lit(1)).cast("int").alias("n"), F.min(day).alias("start"), F.max(day).alias("end"), F.max("_quiet").alias("_quiet"))
    found = runs.groupBy(*by).agg(F.max(run(F.col("n"), F.col("start"))).alias("busy"), F.max("_quiet").alias("quiet"), F.max("end").alias("end"))
    quiet = F.greatest("quiet", run(F.date_diff(last, F.col("end")), F.date_add("end", 1)))
    found = found.withColumn("quiet", quiet)

    def start(of: str) -> Column:
        return F.date_from_unix_date(-F.col(f"{of}.early"))

    return found.select(*by, F.col("busy.days").alias("busy_days"), start("busy").alias("busy_from"), F.col("quiet.days").alias("quiet_days"),
                        F.when(F.col("quiet.days") > 0, start("quiet")).alias("quiet_from"))


def days_within(intervals: DataFrame, days: DataFrame, start: str, end: str, day: str) -> DataFrame:
    """Every pair of an interval and a day in it, both ends included: the columns of both tables.

    An interval is sent to the months it touches and meets only the days of these, so the join is an
    equal one and grows with what it returns.
    """
    months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
    touched = intervals.where(F.col(start) <= F.col(end)).withColumn("_month", F.explode(months))
    return touched.join(days.withColumn("_month", F.trunc(day, "month")), "_month").where(F.col(day).between(F.col(start), F.col(end))).drop("_month")


def place_sketches(incidents: DataFrame, day: str, place: list[str], precision: int = 14) -> DataFrame:
    """A mergeable sketch of the distinct places of each day: rows (`day`, sketch)."""
    return incidents.groupBy(day).agg(F.hll_sketch_agg(F.concat_ws(",", *place), precision).alias("sketch"))


def places_by_period(sketches: DataFrame, day: str, years: tuple[int, int] = YEARS) -> DataFrame:
    """Estimated distinct places of every month, every year and all `years`, merged from daily sketches alone.

    Returns (first_day, last_day, places_estimate) for periods with a sketch.
    """
    def merged(rows: DataFrame, first: Column) -> DataFrame:
        return rows.groupBy(first.alias("first_day")).agg(F.hll_union_agg("sketch").alias("sketch"))

    months = merged(sketches, F.trunc(day, "month"))
    yearly = merged(months, F.trunc("first_day", "year"))
    whole = merged(yearly, F.make_date(F.lit(years[0]), F.lit(1), F.lit(1)))
    ends = [(months, F.last_day("first_day")), (yearly, F.date_sub(F.add_months("first_day", 12), 1)), (whole, F.make_date(F.lit(years[1]), F.lit(12), F.lit(31)))]
    found = [rows.select("first_day", last.alias("last_day"), F.hll_sketch_estimate("sketch").alias("places_estimate")) for rows, last in ends]
    return found[0].union(found[1]).union(found[2])
