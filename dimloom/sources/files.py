"""File readers for JSON, CSV and Parquet feeds.

Paths may be any Hadoop URI (local, HDFS, S3A). The file a record came from
is taken from the hidden ``_metadata.file_path`` column, which the scan fills
without listing files on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.sources.schemas import LOG_SCHEMA, SONG_SCHEMA


_OPEN_COST = "spark.sql.files.openCostInBytes"


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """Within the block, let one task read up to a few thousand tiny files.

    By default Spark counts each file as 4 MB and so gives a task 32 of them at most: a million files would take over
    thirty thousand tasks. The session's own setting is restored afterwards.
    """
    old = spark.conf.get(_OPEN_COST)
    spark.conf.set(_OPEN_COST, "64KB")
    try:
        yield
    finally:
        spark.conf.set(_OPEN_COST, old)


def file_count(scan: DataFrame) -> int:
    """How many files a scan reads, from its file index, without bringing their names to Python."""
    return len(scan._jdf.inputFiles())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _with_file(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col("_metadata.file_path").alias(column), *df.columns)


def scan_song_json(spark: SparkSession, path: str, file_column: str = "file_path", one_object: bool = False) -> DataFrame:
    """Song catalog records from JSON files at any depth below ``path``.

    Files hold one object per line or, with ``one_object``, a single object that
    may span lines.
    """
    df = (
        spark.read.schema(SONG_SCHEMA)
        .option("multiLine", one_object)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .json(path)
    )
    return _with_file(df, file_column)


def scan_log_json(spark: SparkSession, path: str, file_column: str = "log_file") -> DataFrame:
    """Activity log lines (JSON lines) from files at any depth below ``path``."""
    df = (
        spark.read.schema(LOG_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .json(path)
    )
    return _with_file(df, file_column)


def scan_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """One JSON document per file, types inferred."""
    return spark.read.option("multiLine", "true").json(path)


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with inferred types."""
    return spark.read.json(path)


def scan_recursive(spark: SparkSession, path: str, pattern: str = "*.json") -> tuple[DataFrame, int]:
    """Every matching file at any depth, plus the number of files found.

    The count comes from the scan's file index (``inputFiles``), not from
    reading the data.
    """
    df = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).json(path)
    return _with_file(df, "file_path"), file_count(df)


def files_found(spark: SparkSession, scans: dict[str, DataFrame]) -> DataFrame:
    """``source`` and ``files``: how many files each scan found, from its file index."""
    return spark.createDataFrame([(name, file_count(scan)) for name, scan in scans.items()], "source string, files bigint")


def scan_csv_dir(spark: SparkSession, path: str, file_column: str = "csv_file", sep: str = ",") -> DataFrame:
    """Every CSV file below ``path`` as text columns, skipping each header.

    Quotes are escaped by doubling, values are not trimmed and quoted fields
    may hold newlines, so text survives unchanged. An empty field is '' (the
    format has no NULL), as a plain CSV reader returns it.
    """
    df = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("sep", sep)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )
    return _with_file(df, file_column).na.fill("", subset=df.columns)


def scan_csv_inferred(spark: SparkSession, path: str, null_tokens: list[str] | None = None) -> DataFrame:
    """CSV with a header and inferred types.

    ``null_tokens`` lists extra texts that mean missing (for example 'NA');
    by default only empty fields are missing, so a real value 'NA' survives.
    """
    df = spark.read.option("header", "true").option("inferSchema", "true").csv(path)
    if null_tokens:
        tokens = list(null_tokens)
        df = df.select(
            *[
                F.when(~F.col(f"`{c}`").cast("string").isin(tokens), F.col(f"`{c}`")).alias(c)
                for c in df.columns
            ]
        )
    return df


def scan_csv_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """CSV with another separator, a header and inferred types."""
    return spark.read.option("header", "true").option("inferSchema", "true").option("sep", sep).csv(path)
