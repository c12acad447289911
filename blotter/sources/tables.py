"""Readers of the complaint export and of the outside tables.

The export is read with every column as text, so no value is lost to type
inference; the jobs parse the cells themselves. The export may come as
Parquet or as comma-separated text with a header.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from blotter.columns import COMPLAINT_COLUMNS, ID

PARTITIONS_SETTING = "blotter.read.partitions"


def complaint_schema(columns: list[str] = COMPLAINT_COLUMNS, id_col: str = ID) -> StructType:
    """The export's schema: a bigint id, every other column text."""
    return StructType(
        [StructField(c, LongType() if c == id_col else StringType()) for c in columns]
    )


def table_path(folder: str, name: str) -> str:
    """Path of table `name` stored as `<folder>/<name>.parquet`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(table_path(folder, name))


def as_raw_text(df: DataFrame, columns: list[str] = COMPLAINT_COLUMNS, id_col: str = ID) -> DataFrame:
    """Select the export's columns in order: the id as bigint, the rest as text."""
    return df.select(
        *[
            F.col(c).cast("bigint" if c == id_col else "string").alias(c)
            for c in columns
        ]
    )


def read_raw_csv(spark: SparkSession, path: str, columns: list[str] = COMPLAINT_COLUMNS,
                 sep: str = ",", header: bool = True) -> DataFrame:
    """Quote-aware scan of a delimited export, every column as text but the id.

    Quoted fields may hold the delimiter and doubled quotes; whitespace around
    values is kept as it stands.
    """
    return (
        spark.read.schema(complaint_schema(columns))
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .option("lineSep", "\n")
        .csv(path)
    )


def read_complaints(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the complaint export as raw text.

    `fmt` is `parquet` or `csv`; by default it follows the path's suffix,
    Parquet unless the path ends in `.csv`.
    """
    if fmt is None:
        fmt = "csv" if path.rstrip("/").endswith(".csv") else "parquet"
    if fmt == "csv":
        return read_raw_csv(spark, path)
    if fmt == "parquet":
        return as_raw_text(spark.read.parquet(path))
    raise ValueError(f"unknown format {fmt!r}")


def complaints(spark: SparkSession, folder: str) -> DataFrame:
    """The complaint export in `folder` as raw text: `complaints.parquet`, or `complaints.csv` if there is none.

    The scan keeps the splits of its files. A session may set `blotter.read.partitions` to
    deal the rows out anew, which pays only for an export of few, large row groups.
    """
    try:
        df = read_complaints(spark, table_path(folder, "complaints"), "parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = read_complaints(spark, f"{folder.rstrip('/')}/complaints.csv", "csv")
    parts = spark.conf.get(PARTITIONS_SETTING, None)
    return df.repartition(int(parts)) if parts else df
