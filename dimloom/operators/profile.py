"""Profiling of an input table: shape, columns, missing values, numeric
summaries, repeated rows and value frequencies.

Each report is one aggregation pass over the table (partial aggregation on
the map side, one small row reduced at the end) and is returned as a
DataFrame; nothing but that final row is brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.functions.numbers import nan_to_null
from dimloom.operators.dedupe import row_digest
from dimloom.operators.quantiles import approx_quantiles, exact_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _q(name: str):
    return F.col(f"`{name}`")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _is_missing(f: T.StructField):
    c = _q(f.name)
    if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, rows, columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), F.col("rows"), F.lit(len(df.columns)).cast("int").alias("columns")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """position, column_name, data_type, non_null for every column."""
    counts = df.agg(*[F.count(_q(f.name)).alias(f"c{i}") for i, f in enumerate(df.schema.fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").alias("non_null"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return counts.select(F.inline(rows))


def profile_nulls(df: DataFrame) -> DataFrame:
    """column_name, missing (NULL, or NaN in floating columns), most-missing first."""
    counts = df.agg(*[F.count_if(_is_missing(f)).alias(f"c{i}") for i, f in enumerate(df.schema.fields)])
    rows = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("missing"))
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return counts.select(F.inline(rows)).orderBy(F.desc("missing"), F.asc("column_name"))


_SUMMARY = "column_name string, count bigint, mean double, std double, min double, q25 double, q50 double, q75 double, max double"


def _moments(df: DataFrame, cols: list[str]) -> dict[str, dict]:
    aggs = []
    for i, c in enumerate(cols):
        v = nan_to_null(_q(c).cast("double"))
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(cols):
        n = row[f"n{i}"]
        out[c] = {
            "count": n,
            "mean": row[f"mean{i}"],
            "std": row[f"std{i}"] if n and n >= 2 else None,
            "min": row[f"min{i}"],
            "max": row[f"max{i}"],
        }
    return out


def profile_numeric(df: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles, max of every numeric column.

    Quartiles are exact (linear interpolation at (n-1)p, found by
    counting in ever narrower ranges) unless ``approximate`` is set, in which case each
    quartile is a column value within count/accuracy ranks of the exact one.
    """
    spark = df.sparkSession
    cols = numeric_columns(df)
    if not cols:
        return spark.createDataFrame([], _SUMMARY)
    stats = _moments(df, cols)
    probs = [0.25, 0.5, 0.75]
    if approximate:
        qs = approx_quantiles(df, cols, probs, accuracy)
    else:
        qs = exact_quantiles(df, cols, probs, {c: (stats[c]["count"], stats[c]["min"], stats[c]["max"]) for c in cols})
    rows = [
        (
            c,
            stats[c]["count"],
            stats[c]["mean"],
            stats[c]["std"],
            stats[c]["min"],
            qs[(c, 0.25)],
            qs[(c, 0.5)],
            qs[(c, 0.75)],
            stats[c]["max"],
        )
        for c in cols
    ]
    return spark.createDataFrame(rows, _SUMMARY)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """value (as text, NULL kept), rows holding it."""
    return df.groupBy(_q(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def profile_duplicates(df: DataFrame, table_name: str, ignore: list[str] | None = None) -> DataFrame:
    """rows, distinct_rows, repeats and has_repeats over all columns but ``ignore``.

    Rows are told apart by a digest of 128 bits, so a distinct row costs the shuffle two numbers, however wide the table is. Copies are
    counted within each task first.
    """
    groups = df.groupBy(*row_digest(df, ignore)).agg(F.count(F.lit(1)).alias("n"))
    summary = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return summary.select(
        F.lit(table_name).alias("table_name"),
        F.col("rows").cast("long").alias("rows"),
        F.col("distinct_rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeats"),
        (F.col("rows") > F.col("distinct_rows")).alias("has_repeats"),
    )


def impute_median(
    df: DataFrame,
    numeric: list[str],
    text: list[str],
    approximate: bool = False,
    accuracy: int = 100000,
) -> DataFrame:
    """Fill NULL/NaN in ``numeric`` columns with each column's median, then drop
    rows with NULL in any ``text`` column.

    Medians are exact by default; with ``approximate``
    they come from ``percentile_approx`` within n/accuracy ranks.
    """
    if approximate:
        med = approx_quantiles(df, numeric, [0.5], accuracy)
    else:
        med = exact_quantiles(df, numeric, [0.5])
    out = []
    for c in df.columns:
        if c in numeric and med.get((c, 0.5)) is not None:
            out.append(F.coalesce(nan_to_null(_q(c)), F.lit(med[(c, 0.5)]).cast(df.schema[c].dataType)).alias(c))
        else:
            out.append(_q(c))
    return df.select(*out).dropna(subset=text)


def infer_columns(text: DataFrame, table: str) -> DataFrame:
    """Type and missing values of every column of a table read as text, in one pass.

    ``table_name``, ``position``, ``column_name``, ``data_type`` and ``missing`` (NULL or
    empty fields). A column is 'bigint' when all its values are whole numbers of at
    most 64 bits, 'double' when all are decimal numbers, and else 'string', as are
    columns without values.
    """
    stats, rows = [], []
    for i, name in enumerate(text.columns):
        c = F.nullif(F.col(f"`{name}`"), F.lit(""))
        whole = c.rlike(r"\A[+-]?[0-9]+\z") & c.try_cast("bigint").isNotNull()
        number = c.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
        counts = (F.count(c).alias("n"), F.count_if(whole).alias("whole"), F.count_if(number).alias("number"))
        stats += [F.struct(F.count_if(c.isNull()).alias("missing"), *counts).alias(f"c{i}")]
        of = F.col(f"c{i}")
        kind = F.when(of["n"] == 0, "string").when(of["whole"] == of["n"], "bigint").when(of["number"] == of["n"], "double").otherwise("string")
        rows.append(
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(i).alias("position"),
                F.lit(name).alias("column_name"),
                kind.alias("data_type"),
                of["missing"].alias("missing"),
            )
        )
    return text.agg(*stats).select(F.inline(F.array(*rows)))
