"""Keyed merges: first-wins, last-wins and column-wise upserts.

Order decides which row of a key survives, so every operator takes explicit
order columns; ties are broken on the row's remaining values, which makes the
result independent of how the input happens to be partitioned.

Each key is reduced with ``min``/``max`` over a struct whose leading fields are
the order columns. That is an ordinary aggregate with a map-side partial
step, so a key that holds a large share of the rows is reduced inside every
task before the shuffle and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _pack(order: list[Column | str], values: list[str]) -> Column:
    o = F.struct(*[_c(x).alias(f"o{i}") for i, x in enumerate(order)])
    v = F.struct(*[F.col(f"`{c}`") for c in values])
    return F.struct(o.alias("o"), v.alias("v"))


def first_by_order(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    values: list[str] | None = None,
    last: bool = False,
    totals: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per key: the values of the first (or last) row in ``order``.

    Rows whose order columns tie are ranked by their values, ascending. ``totals``
    adds aggregates over all rows of a key.
    """
    values = values if values is not None else [c for c in df.columns if c not in keys]
    pick = F.max if last else F.min
    totals = totals or {}
    reduced = df.groupBy(*keys).agg(pick(_pack(order, values)).alias("_pick"), *[c.alias(n) for n, c in totals.items()])
    return reduced.select(*keys, *[F.col("_pick.v").getField(c).alias(c) for c in values], *totals)


def insert_ignore(
    target: DataFrame,
    incoming: DataFrame,
    keys: list[str],
    order: list[Column | str],
) -> DataFrame:
    """Stored rows win; of the new rows, the first per key is added when its key is new."""
    values = [c for c in target.columns if c not in keys]
    firsts = first_by_order(incoming, keys, order, values).select(*target.columns)
    fresh = firsts.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh)


def upsert_columns(
    target: DataFrame,
    incoming: DataFrame,
    keys: list[str],
    order: list[Column | str],
    update: list[str],
) -> DataFrame:
    """New keys are inserted; on conflict ``update`` columns take the last
    value and the other columns keep the first (stored rows come first)."""
    values = [c for c in target.columns if c not in keys]
    keep = [c for c in values if c not in update]
    types = incoming.select(*[_c(x).alias(f"o{i}") for i, x in enumerate(order)]).schema.fields
    stored = target.select(
        *keys,
        F.struct(F.lit(0).alias("src"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in types]).alias("_ord"),
        *values,
    )
    new = incoming.select(
        *keys, F.struct(F.lit(1).alias("src"), *[_c(x).alias(f"o{i}") for i, x in enumerate(order)]).alias("_ord"), *values
    )
    both = stored.unionByName(new, allowMissingColumns=False)
    merged = both.groupBy(*keys).agg(
        F.min(F.struct(F.col("_ord"), F.struct(*keep).alias("v"))).alias("_first"),
        F.max(F.struct(F.col("_ord"), F.struct(*update).alias("v"))).alias("_last"),
    )
    cols = [
        (F.col("_last.v").getField(c) if c in update else F.col("_first.v").getField(c)).alias(c)
        for c in values
    ]
    return merged.select(*keys, *cols)


def upsert_last_wins(
    target: DataFrame,
    incoming: DataFrame,
    keys: list[str],
    order: list[Column | str],
) -> DataFrame:
    """A later write with the same key replaces the stored row (new rows are later)."""
    return upsert_columns(target, incoming, keys, order, [c for c in target.columns if c not in keys])
