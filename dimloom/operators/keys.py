"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def surrogate_key(df: DataFrame, name: str) -> DataFrame:
    """Append ``name``: a unique non-null 64-bit id per row, with gaps.

    Computed inside each task with no shuffle; values depend on partitioning.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


__all__ = ["surrogate_key"]
