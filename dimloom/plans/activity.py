"""Shared rules for the activity log and the song catalog.

* A play is a log line whose ``page`` is exactly 'NextSong'.
* A user id is the ``userId`` text, trimmed, as INT when all digits.
* Arrival order of log lines: ``ts``, ``sessionId``, ``itemInSession``,
  ``log_file``, then every remaining column ascending. It is a total order up
  to exact copies, which are interchangeable.
* Arrival order of catalog records: the file path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.functions.text import parse_user_id
from dimloom.functions.time import truncate_to_second
from dimloom.operators.columns import filter_equals

LOG_LEAD_ORDER = ["ts", "sessionId", "itemInSession", "log_file"]


def plays(log: DataFrame) -> DataFrame:
    """Log lines that are song plays."""
    return filter_equals(log, page="NextSong")


def log_order_names(log: DataFrame) -> list[str]:
    """Arrival order column names of a log DataFrame (lead columns, then the rest)."""
    rest = [c for c in log.columns if c not in LOG_LEAD_ORDER and not c.startswith("_")]
    return LOG_LEAD_ORDER + rest


def log_order(log: DataFrame) -> list[Column]:
    """Arrival order columns of a log DataFrame."""
    return [F.col(c) for c in log_order_names(log)]


def with_user_id(log: DataFrame, name: str = "user_id") -> DataFrame:
    return log.withColumn(name, parse_user_id("userId"))


def with_start_time(log: DataFrame, name: str = "start_time") -> DataFrame:
    return log.withColumn(name, truncate_to_second("ts"))


def join_events_songs(events: DataFrame, records: DataFrame) -> DataFrame:
    """Inner equi-join of events to catalog records on song = title and
    artist = artist_name, exact text. NULL matches nothing; repeated rows on
    either side multiply. Callers pick columns through the two inputs."""
    cond = (events["song"] == records["title"]) & (events["artist"] == records["artist_name"])
    return events.join(records, cond, "inner")
