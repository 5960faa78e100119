"""Exact and approximate quantiles of many numeric columns in one job.

Exact quantiles interpolate linearly: the p-quantile of n sorted values sits
at position (n-1)p counted from 0 (the convention of pandas and of Spark's
``percentile``). Spark's ``percentile`` keeps every distinct value of a column
in one aggregation buffer, which does not scale. Here the wanted ranks are closed in
on: a pass over the data counts the values in equal parts of the range that holds a rank, and the
next pass looks at the right part only. A pass shuffles one small row for each part, never the values,
and the number of passes grows with the logarithm of the number of values.

Approximate quantiles use ``percentile_approx``, whose rank error is at most
count / accuracy.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.functions.numbers import nan_to_null

PARTS = 256
"""Parts that a range is divided into in each pass."""


@dataclass
class _Range:
    """A range of one column's values, with the wanted ranks in it and the count of smaller values."""

    column: str
    low: float
    high: float
    before: int
    ranks: list[int]

    def part(self, v: Column, by_size: bool) -> Column:
        """The part that a value of the range lies in; infinite values have their own.

        Parts are equally wide, or ``by_size`` equally wide in the exponents of their bounds.
        """
        low, high = max(self.low, -_LARGEST), min(self.high, _LARGEST)
        if by_size:
            v_, low, high = F.when(v == 0, 0.0).otherwise(F.signum(v) * (F.log2(F.abs(v)) + 1075)), _exponent(low), _exponent(high)
        else:
            half = 1.0 if math.isfinite(high - low) else 0.5  # so that no difference overflows
            v_, low, high = v * half, low * half, high * half
        place = F.floor((v_ - low) / ((high - low) or 1.0) * PARTS)
        return F.when(v == -math.inf, -9).when(v == math.inf, 2 * PARTS).otherwise(place).cast("int")


def _exponent(v: float) -> float:
    return math.copysign(math.log2(abs(v)) + 1075, v) if v else 0.0


_LARGEST = 1.7976931348623157e308


def _narrow(df: DataFrame, ranges: list[_Range], by_size: bool) -> tuple[list[_Range], dict[tuple[str, int], float]]:
    """One pass: the ranges that are still open, and the values of the ranks that are settled."""
    members = []
    for number, r in enumerate(ranges):
        v = nan_to_null(F.col(f"`{r.column}`").cast("double"))
        inside = v.between(F.lit(r.low), F.lit(r.high))
        members.append(F.when(inside, F.struct(F.lit(number).alias("range"), r.part(v, by_size).alias("part"), v.alias("v"))))
    rows = df.select(F.explode(F.array(*members)).alias("m")).where("m is not null").select("m.*")
    counts = rows.groupBy("range", "part").agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
    left, found = [], {}
    before = [r.before for r in ranges]
    for number, _, n, low, high in sorted(counts.collect()):
        r, start = ranges[number], before[number]
        ranks = [k for k in r.ranks if start <= k < start + n]
        before[number] += n
        if low == high:
            found |= {(r.column, k): low for k in ranks}
        elif ranks:
            left.append(_Range(r.column, low, high, start, ranks))
    return left, found


def exact_quantiles(
    df: DataFrame, columns: list[str], probs: list[float], bounds: dict[str, tuple[int, float, float]] | None = None
) -> dict[tuple[str, float], float | None]:
    """Exact interpolated quantiles: {(column, p): value}; None for an empty column.

    ``bounds`` may give the count, least and greatest value of each column, if they are known.
    """
    if not columns:
        return {}
    if bounds is None:
        values = [nan_to_null(F.col(f"`{c}`").cast("double")) for c in columns]
        row = df.agg(*(f(v).alias(f"{f.__name__}{i}") for i, v in enumerate(values) for f in (F.count, F.min, F.max))).first()
        bounds = {c: tuple(row[3 * i : 3 * i + 3]) for i, c in enumerate(columns)}
    places = {(c, p): (bounds[c][0] - 1) * p for c in columns for p in probs if bounds[c][0]}
    ranges = []
    for c in {c for c, _ in places}:
        ranks = {f(place) for (column, _), place in places.items() if column == c for f in (math.floor, math.ceil)}
        ranges.append(_Range(c, bounds[c][1], bounds[c][2], 0, sorted(ranks)))
    values, by_size = {}, False
    while ranges:  # both kinds of parts in turn, as values may differ little or by many orders of magnitude
        ranges, found = _narrow(df, ranges, by_size)
        values, by_size = values | found, not by_size
    out: dict[tuple[str, float], float | None] = {(c, p): None for c in columns for p in probs}
    for (c, p), place in places.items():
        a, b = values[c, math.floor(place)], values[c, math.ceil(place)]
        out[c, p] = a if a == b else a + (b - a) * (place - math.floor(place))
    return out


def approx_quantiles(
    df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10000
) -> dict[tuple[str, float], float | None]:
    """Approximate quantiles (rank error at most count/accuracy), one pass."""
    if not columns:
        return {}
    aggs = [
        F.percentile_approx(nan_to_null(F.col(f"`{c}`").cast("double")), probs, accuracy).alias(f"q{i}")
        for i, c in enumerate(columns)
    ]
    row = df.agg(*aggs).first()
    out: dict[tuple[str, float], float | None] = {}
    for i, c in enumerate(columns):
        qs = row[f"q{i}"]
        for j, p in enumerate(probs):
            out[(c, p)] = None if qs is None else qs[j]
    return out
