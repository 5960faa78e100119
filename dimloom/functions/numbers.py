"""Numeric expressions: truncating casts, whole-number decimals, number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values are kept."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def truncate_to_int(c: Column | str, dtype: str = "int") -> Column:
    """Floating value to an integer type, toward zero; NaN and NULL give NULL."""
    return nan_to_null(c).cast(dtype)


def truncate_toward_zero(c: Column | str) -> Column:
    """Drop the fraction of a double but keep it a double (NULL and NaN give NULL)."""
    return nan_to_null(c).cast("bigint").cast("double")


def parse_number(c: Column | str, dtype: str) -> Column:
    """Strict text-to-number cast: text that is not a number fails the job."""
    return _col(c).cast(dtype)


def round_to_decimal(c: Column | str, precision: int = 18) -> Column:
    """Round to a whole number, halves away from zero, as DECIMAL(precision, 0)."""
    return _col(c).cast(f"decimal({precision},0)")


def number_text(c: Column | str) -> Column:
    """A number as text: shortest round-trip decimal, '.0' kept on whole
    doubles, and the '1.2345678E7' form from ten million up."""
    return _col(c).cast("string")
