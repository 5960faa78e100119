"""Time expressions.

Event times arrive as epoch milliseconds in UTC. They become
``TIMESTAMP_NTZ`` values so that every calendar part is computed in UTC
whatever the session or machine time zone is. ``date_format`` and
``date_trunc`` are avoided on purpose: they go through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds (UTC) to a zone-less timestamp, keeping milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ms), _epoch())


def truncate_to_second(ms: Column | str) -> Column:
    """Epoch milliseconds to a zone-less timestamp floored to the whole second."""
    m = _col(ms)
    return F.timestamp_add("MILLISECOND", m - F.pmod(m, F.lit(1000)), _epoch())


def format_timestamp(ts: Column | str) -> Column:
    """A whole-second timestamp as 'yyyy-MM-dd HH:mm:ss' text (zone-free cast)."""
    return _col(ts).cast("string")


def parse_timestamp(text: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text back to a zone-less timestamp."""
    return F.to_timestamp_ntz(_col(text))


def weekday_number(ts: Column | str, numbering: str) -> Column:
    """Day of week in one of three numberings.

    ``monday0``: Monday = 0 .. Sunday = 6; ``sunday0``: Sunday = 0 .. Saturday = 6;
    ``sunday1``: Sunday = 1 .. Saturday = 7.
    """
    t = _col(ts)
    if numbering == "monday0":
        return F.weekday(t)
    if numbering == "sunday0":
        return F.dayofweek(t) - 1
    if numbering == "sunday1":
        return F.dayofweek(t)
    raise ValueError(f"unknown weekday numbering {numbering!r}")


def calendar_parts(ts: Column | str, weekday: str = "monday0") -> list[Column]:
    """hour, day, ISO week, month, calendar year and weekday of a timestamp."""
    t = _col(ts)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        weekday_number(t, weekday).alias("weekday"),
    ]
