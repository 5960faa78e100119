"""Data-quality checks.

Each check returns a report DataFrame (one small row per table or column);
``gate`` turns a report into a hard failure after it has been produced, so a
run always leaves its report behind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


class QualityError(ValueError):
    """A quality gate failed; the message names the failing tables and ``report`` holds all rows of the report."""

    def __init__(self, message: str, report: list[Row]):
        super().__init__(message)
        self.report = report


def check_not_empty(spark: SparkSession, tables: dict[str, DataFrame | Callable[[], DataFrame]]) -> DataFrame:
    """table_name, row_count, passed = row_count > 0 for each table.

    A table given as a callable that raises (for example a missing path) is
    reported with row_count NULL and passed false.
    """
    parts = []
    for name, t in tables.items():
        try:
            df = t() if callable(t) else t
            part = df.agg(F.count(F.lit(1)).alias("row_count"))
        except Exception:
            # A table that cannot be read fails the check instead of the report.
            part = spark.range(1).select(F.lit(None).cast("long").alias("row_count"))
        parts.append(part.select(F.lit(name).alias("table_name"), F.col("row_count")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select("table_name", "row_count", F.coalesce(F.col("row_count") > 0, F.lit(False)).alias("passed"))


def check_not_null(tables: dict[str, DataFrame], required: dict[str, list[str]]) -> DataFrame:
    """table_name, column_name, null_count, passed for each required column (one pass per table)."""
    parts = []
    for name, cols in required.items():
        df = tables[name]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
        rows = F.array(
            *[
                F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
                for i, c in enumerate(cols)
            ]
        )
        parts.append(counts.select(F.inline(rows)))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("null_count") == 0)


def write_if_not_null(
    tables: dict[str, DataFrame], required: dict[str, list[str]], out_dir: str
) -> DataFrame:
    """Write each table that has no NULL in its required columns to
    ``out_dir/<name>``; a failing table is not written. Returns the NULL
    report with a ``written`` flag per table.

    Each table is checkpointed once, so the check and the write read the
    same rows and the table is not computed twice.
    """
    parts = []
    for name, df in tables.items():
        df = df.checkpoint(eager=True)
        report = check_not_null({name: df}, {name: required[name]})
        rows = report.collect()
        ok = all(r.passed for r in rows)
        if ok:
            df.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}")
        parts.append(report.withColumn("written", F.lit(ok)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_text(c) -> F.Column:
    """A key value as text: integers in decimal, timestamps as 'yyyy-MM-dd HH:mm:ss'."""
    return c.cast("string")


def check_unique_key(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """table_name, key_value, occurrences for every non-null key value seen more than once."""
    parts = []
    for name, key in keys.items():
        df = tables[name]
        parts.append(
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("k"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(name).alias("table_name"), key_text(F.col("k")).alias("key_value"), "occurrences")
        )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def check_source_counts(pairs: list[tuple[str, DataFrame, str, DataFrame]]) -> DataFrame:
    """source_table, source_rows, target_table, target_rows, removed for each pair.

    Each side is counted by its own aggregation job; only the counts reach
    the driver, where the one-row-per-pair report is assembled.
    """
    rows = []
    for sname, sdf, tname, tdf in pairs:
        s_rows, t_rows = sdf.count(), tdf.count()
        rows.append((sname, s_rows, tname, t_rows, s_rows - t_rows))
    spark = pairs[0][1].sparkSession
    return spark.createDataFrame(
        rows, "source_table string, source_rows bigint, target_table string, target_rows bigint, removed bigint"
    )


def count_by_source(sources: dict[str, DataFrame], name: str) -> DataFrame:
    """Rows per source: each DataFrame holds one column of source names, and its
    key names the column with their counts. Sources that any of them names get a
    row, with 0 where they are missing."""
    parts = [
        df.toDF(name).groupBy(name).agg(F.count(F.lit(1)).alias("n")).withColumn("measure", F.lit(measure))
        for measure, df in sources.items()
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy(name).agg(
        *[F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("n"))), F.lit(0)).alias(m) for m in sources]
    )


def gate(report: DataFrame, passed: str = "passed", label: str = "table_name") -> DataFrame:
    """Raise QualityError naming every failing row of a materialised report."""
    rows = report.collect()
    failing = [r[label] for r in rows if not r[passed]]
    if failing:
        raise QualityError(f"quality check failed for: {', '.join(map(str, failing))}", rows)
    return report.sparkSession.createDataFrame(rows, report.schema)
