"""Columns that an operator hands on without reading them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def set_aside(documents: DataFrame, *read: str) -> DataFrame:
    """``documents`` with all columns but those in ``read`` named by their place.

    No operator uses such names, so its own columns never meet those of the input.
    """
    return documents.toDF(*(c if c in read else f"column {i}" for i, c in enumerate(documents.columns)))


def put_back(result: DataFrame, aside: DataFrame, documents: DataFrame) -> DataFrame:
    """The columns of ``documents`` from a result over ``aside``, under their own names."""
    return result.select(*(f"`{c}`" for c in aside.columns)).toDF(*documents.columns)
