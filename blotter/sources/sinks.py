"""Writers of results: delimited folders, single ordered files and stored tables.

Results land under one output root. It is the setting `blotter.output.dir`
when the session has one, else a `blotter` folder inside the session's
checkpoint folder (`spark.checkpoint.dir`), which on a cluster is shared
storage that every executor and the driver can reach.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

OUTPUT_SETTING = "blotter.output.dir"

# A task that writes to a few partition folders keeps a file open in each, instead of sorting its rows by folder.
# Java compiles no method above the second size; beyond it Spark evaluates wide rows in smaller methods.
WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32", "spark.sql.codegen.hugeMethodLimit": "8000"}

# Cells may hold line breaks, so a text file is read by one task as a whole; larger results get more files.
FILE_ROWS = 250_000


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster must name one in `spark.checkpoint.dir`, on storage every node
    can reach; without it the jobs refuse to run. Only a local-mode session
    without one gets a fresh folder of its own on this machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    root = sc.getCheckpointDir() if sc is not None else None
    if not root:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage; "
                "jobs write their results and stream state there"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which the jobs write their results."""
    root = spark.conf.get(OUTPUT_SETTING, None)
    return (root or f"{checkpoint_root(spark)}/blotter").rstrip("/")


def output_path(spark: SparkSession, name: str, folder: str) -> str:
    """Folder of the result called `name` over the tables in `folder`; other tables have other results."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{name}-{tag}"


def _csv_writer(df: DataFrame, sep: str, header: bool, mode: str):
    # Quote values holding the delimiter or a quote, doubling inner quotes,
    # keep surrounding whitespace, and write empty text as nothing.
    return (
        df.write.mode(mode)
        .option("sep", sep)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("lineSep", "\n")
    )


@contextmanager
def write_settings(spark: SparkSession) -> Iterator[None]:
    """Within this block `WRITE_SETTINGS` hold for the session, after it the former ones."""
    before = {k: spark.conf.get(k, None) for k in WRITE_SETTINGS}
    for k, v in WRITE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False,
                    mode: str = "overwrite", compression: str = "none", partition_by: list[str] | None = None) -> None:
    """Write `df` as delimited text parts of at most `FILE_ROWS` rows, replacing old output by default."""
    w = _csv_writer(df, sep, header, mode).option("maxRecordsPerFile", FILE_ROWS).option("compression", compression)
    with write_settings(df.sparkSession):
        (w.partitionBy(*partition_by) if partition_by else w).csv(path)


def write_single_csv(df: DataFrame, path: str, order_by: list[str | Column], sep: str = ",",
                     header: bool = False, mode: str = "overwrite") -> None:
    """Write a small result as one file in the order of `order_by`.

    Meant for aggregates whose size is bounded by their keys, such as counts
    per year and code: the whole result goes through one writer task.
    """
    _csv_writer(df.repartition(1).sortWithinPartitions(*order_by), sep, header, mode).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
                   header: bool = False) -> DataFrame:
    """Read back text written by `write_delimited` with the given schema."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .csv(path)
    )


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Store `df` as Parquet for repeated use, optionally partitioned by columns."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    with write_settings(df.sparkSession):
        w.parquet(path)


def store_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as a Parquet table, then return the stored table.

    Reading the stored copy cuts the lineage, so a later job restarts from the
    table instead of recomputing the plan after a lost executor.
    """
    write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.parquet(path)
