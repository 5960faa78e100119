"""Column-level table operators: positional projection, conformance by
position, equality filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_positions(df: DataFrame, positions: list[int], names: list[str] | None = None) -> DataFrame:
    """Select columns by 0-based position, optionally renaming them."""
    cols = [df[df.columns[i]] for i in positions]
    out = df.select(*cols)
    return out.toDF(*names) if names else out


def conform_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Impose the schema's names and types on the columns by position."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    return df.select(
        *[df[c].cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)]
    )


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows whose columns equal every given value (case-sensitive, AND-ed)."""
    cond = None
    for name, value in values.items():
        c = F.col(name) == F.lit(value)
        cond = c if cond is None else (cond & c)
    return df if cond is None else df.where(cond)


def filter_non_empty(df: DataFrame, column: str) -> DataFrame:
    """Rows whose text column is neither '' nor NULL."""
    return df.where(F.col(column) != "")
