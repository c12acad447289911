"""Streaming jobs: the complaint export read as a stream of files.

Each job reads new export files as they land, keeps its progress and state
in a checkpoint folder under the session's checkpoint root, and can be
stopped and started again: the checkpoint records which files were read and
the state of every aggregate, so a restart neither loses nor double-counts a
row. The checkpoint folder is derived from the job name and the source path,
so the same job over another source starts afresh.

Counts are kept without a watermark, because every row counts however late
it arrives; their state is one entry per key (day and code, or point and
code), bounded by the calendar, the code list and the city's locations.
Every batch writes into a folder named by its id: aggregates in complete
mode as a new version of the result, rows as an addition. So a batch replayed
after a failure overwrites its own output only, and the version before it
stays whole until the new one is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.columns import CODE, COMPLAINT_COLUMNS, ID, MAJOR_CODES, REPORT_DATE, START_DATE
from blotter.functions.cells import good_date, parse_date, parse_int
from blotter.operators import counts as C
from blotter.operators.prepare import filter_valid_dates, typed_columns
from blotter.operators.validation import with_invalid_columns
from blotter.plans import duck as D
from blotter.sources.sinks import output_path
from blotter.sources.tables import complaint_schema

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _state_store(spark: SparkSession) -> None:
    # Large keyed state lives in RocksDB on local disk, not in executor memory,
    # unless the session already names a state store.
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def complaint_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 256, files: str = "complaints*.parquet") -> DataFrame:
    """The exports in `folder` that match `files` as a stream of raw text rows, a bounded number of files per batch.

    An export is a single file or a folder of part files, as Spark writes it.
    """
    reader = spark.readStream.schema(complaint_schema()).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{files}").select(*COMPLAINT_COLUMNS)


def _paths(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    base = output_path(spark, f"streams/{name}", folder)
    return f"{base}/checkpoint", f"{base}/out"


def _run_complete(spark: SparkSession, agg: DataFrame, name: str, folder: str) -> DataFrame:
    checkpoint, out = _paths(spark, name, folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    q = (
        agg.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return latest_version(spark.read.parquet(out))


def latest_version(versions: DataFrame) -> DataFrame:
    """The rows of the last batch in a table with one version per batch."""
    return versions.join(F.broadcast(versions.agg(F.max("batch").alias("batch"))), "batch", "left_semi").drop("batch")


def streaming_daily_offence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day, per-code counts of date-valid complaints, maintained as export files arrive."""
    _state_store(spark)
    agg = C.counts_by_date(complaint_stream(spark, folder))
    return _run_complete(spark, agg, "daily_offence_counts", folder).select("date", "code", "count")


def streaming_report_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per report day and code in one-day event-time windows over the stream.

    Days are windows over the report date as a time without zone, so window
    edges fall on midnight whatever the session time zone.
    """
    _state_store(spark)
    rows = complaint_stream(spark, folder).select(
        parse_date(REPORT_DATE).cast("timestamp_ntz").alias("reported"), parse_int(CODE).alias("code")
    ).filter(F.col("reported").isNotNull())
    agg = rows.groupBy(F.window("reported", "1 day"), "code").agg(F.count(F.lit(1)).alias("count"))
    out = _run_complete(spark, agg, "report_day_counts", folder)
    return out.select(F.col("window.start").cast("date").alias("report_date"), "code", "count")


def streaming_location_counts(spark: SparkSession, folder: str, codes: list[int] = MAJOR_CODES) -> DataFrame:
    """Per-point counts for the major codes, maintained as export files arrive."""
    _state_store(spark)
    agg = C.counts_by_location(complaint_stream(spark, folder), codes)
    return _run_complete(spark, agg, "location_counts", folder).select("lat", "lon", "code", "count")


def streaming_distinct_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Pass each distinct complaint row on once, dropping exact repeats however late they come.

    The deduplication state holds a SHA-256 digest of the whole row (its JSON
    form, nulls written out) instead of the row itself, which keeps the state
    to 32 bytes per distinct row.
    """
    _state_store(spark)
    checkpoint, out = _paths(spark, "distinct_complaints", folder)
    rows = complaint_stream(spark, folder)
    digest = F.sha2(F.to_json(F.struct(*COMPLAINT_COLUMNS), {"ignoreNullFields": "false"}), 256)
    distinct = rows.withColumn("_row_digest", digest).dropDuplicates(["_row_digest"]).drop("_row_digest")
    q = (
        distinct.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint).option("path", out)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.schema(complaint_schema()).parquet(out)


def streaming_validated_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the stream into a typed table, quarantining rows with an INVALID cell.

    Each batch is validated once; clean rows are typed and written to
    `typed/batch=<id>`, quarantined rows with their failing columns to
    `quarantine/batch=<id>`. Returns the typed table.
    """
    checkpoint, out = _paths(spark, "validated_ingest", folder)
    typed_path, quarantine_path = f"{out}/typed", f"{out}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        marked = with_invalid_columns(batch).persist()
        try:
            marked.filter(F.col("n_invalid") == 0).select(*typed_columns()).write.mode("overwrite").parquet(
                f"{typed_path}/batch={batch_id}")
            marked.filter(F.col("n_invalid") > 0).write.mode("overwrite").parquet(
                f"{quarantine_path}/batch={batch_id}")
        finally:
            marked.unpersist()

    q = (
        complaint_stream(spark, folder).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.parquet(typed_path).select(*COMPLAINT_COLUMNS)


def closed_day_counts(spark: SparkSession, folder: str, days: int = 7, files: str = "complaints*.parquet") -> DataFrame:
    """Publish each start date's counts per code once, `days` after the date, and later reports as corrections.

    The stream brings complaints in order of report date. A date is closed once a report dated more
    than `days` later has come; a row is late when its own report is. Counts of open dates are the only
    state: each batch writes them as a new version, with the latest report date, and publishes
    the dates that closed. Rows without a good report date are never late; should their date be closed
    already, it is published again with them alone. A run ends when all files are read, and its
    result includes the dates still open; the next run goes on with them.

    Returns (date, code, published, corrections) over all batches.
    """
    checkpoint, out = _paths(spark, f"closed_day_counts_{days}", folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        reported = good_date(REPORT_DATE)
        rows = filter_valid_dates(batch).select(good_date(START_DATE).alias("date"), parse_int(CODE).alias("code"), reported.alias("reported"))
        late = F.coalesce(F.date_diff("reported", "date") > days, F.lit(False))
        counts = rows.groupBy("date", "code").agg(F.count_if(~late).alias("on_time"), F.count_if(late).alias("late"))
        counts.write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")
        counts = spark.read.parquet(f"{out}/counts/batch={batch_id}")
        counts.where("late > 0").select("date", "code", F.col("late").alias("count")).write.mode("overwrite").parquet(f"{out}/corrections/batch={batch_id}")
        still_open, latest = counts.where("on_time > 0").select("date", "code", F.col("on_time").alias("count")), batch.agg(F.max(reported).alias("latest"))
        if batch_id:
            still_open = still_open.union(spark.read.parquet(f"{out}/open/batch={batch_id - 1}"))
            latest = latest.union(spark.read.parquet(f"{out}/latest/batch={batch_id - 1}")).agg(F.max("latest").alias("latest"))
        latest.write.mode("overwrite").parquet(f"{out}/latest/batch={batch_id}")
        limit = spark.read.parquet(f"{out}/latest/batch={batch_id}").first().latest
        closed = F.coalesce(F.date_diff(F.lit(limit).cast("date"), "date") > days, F.lit(False))
        still_open = still_open.groupBy("date", "code").agg(F.sum("count").alias("count"))
        still_open.where(closed).write.mode("overwrite").parquet(f"{out}/published/batch={batch_id}")
        still_open.where(~closed).write.mode("overwrite").parquet(f"{out}/open/batch={batch_id}")

    complaint_stream(spark, folder, files=files).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()
    none = F.lit(0).cast("bigint")
    published = spark.read.parquet(f"{out}/published").drop("batch").union(latest_version(spark.read.parquet(f"{out}/open")))
    late = spark.read.parquet(f"{out}/corrections").select("date", "code", none.alias("published"), F.col("count").alias("corrections"))
    return published.select("date", "code", F.col("count").alias("published"), none.alias("corrections")).union(late).groupBy("date", "code").agg(
        F.sum("published").alias("published"), F.sum("corrections").alias("corrections"))


def streaming_revised_reports(spark: SparkSession, folder: str, days: int = 30, files: str = "complaints*.parquet") -> DataFrame:
    """Each complaint's first report beside the revisions reported 1 to `days` days later, in whatever order they arrive.

    The stream of reports is joined with itself: each side keeps the reports it has seen, a date per
    complaint and no other column, so a pair is written when its second half comes, whichever that is.
    A report also meets itself, which tells every complaint's first date. Since a first report may come at
    any time, no report is ever forgotten; the state grows with the complaints and lies in RocksDB.

    Returns (CMPLNT_NUM, first_reported, revised, days).
    """
    _state_store(spark)
    checkpoint, out = _paths(spark, f"revised_reports_{days}", folder)

    def reports(date: str) -> DataFrame:
        rows = complaint_stream(spark, folder, files=files).select(ID, good_date(REPORT_DATE).alias(date))
        return rows.where(F.col(date).isNotNull()).dropDuplicates([ID, date])

    first, later = reports("reported").alias("a"), reports("revised").alias("b")
    pairs = first.join(later, (F.col(f"a.{ID}") == F.col(f"b.{ID}")) & (F.col("revised") >= F.col("reported")) & (F.col("revised") <= F.date_add("reported", days)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    pairs.select(f"a.{ID}", "reported", "revised").writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()
    found = spark.read.parquet(out).withColumn("first_reported", F.min("reported").over(Window.partitionBy(ID)))
    return found.where("reported = first_reported and revised > reported").select(ID, "first_reported", "revised", F.date_diff("revised", "first_reported").alias("days"))


STREAMING_REVISED_REPORTS_SQL = f"""
WITH r AS (SELECT DISTINCT {ID}, {D.good_date(REPORT_DATE)} AS d FROM complaints),
f AS (SELECT *, min(d) OVER (PARTITION BY {ID}) AS first FROM r WHERE d IS NOT NULL)
SELECT {ID}, first AS first_reported, d AS revised, (d - first)::INTEGER AS days FROM f WHERE d - first BETWEEN 1 AND 30
"""
