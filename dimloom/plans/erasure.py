"""Erase listeners from the raw event data and from the lake tables built on it.

Rows are dropped by user id, whatever their page or time; rows without an id stay. The
lake tables are built from the event lines that are left, so no table is ever stored
with erased rows, and a later load cannot bring them back.

Parquet files cannot lose single rows: every dataset is written anew below a fresh
folder. Whoever owns the earlier files deletes them once the new ones are in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.operators.sinks import write_parquet, write_partitioned
from dimloom.plans import lake_star
from dimloom.plans.activity import with_user_id

CANCELLED = "Cancellation Confirmation"
"""The page that ends a listener's account."""


def cancelled_listeners(log: DataFrame) -> DataFrame:
    """``user_id`` of every listener who cancelled."""
    return with_user_id(log.where(F.col("page") == CANCELLED)).select("user_id").dropna().distinct()


def erase_listeners(log: DataFrame, events: DataFrame, catalog: DataFrame, listeners: DataFrame, out_dir: str) -> DataFrame:
    """Write four datasets below ``out_dir`` without the ``user_id`` values in ``listeners``.

    These are ``log_data``, ``event_data``, and ``users`` and ``songplays`` of the lake. Returns
    ``dataset``, ``rows_before``, ``removed`` and ``rows_left``. Both the lines that stay and those
    that go pass through the same builders, so the counts need no table that holds everything.

    The listeners are cached while the datasets are written. Spark then knows how few they are and sends
    them to the events, instead of moving all events to them for every dataset.
    """
    spark = log.sparkSession
    listeners = listeners.select("user_id").distinct().persist()

    def datasets(how: str) -> dict[str, DataFrame]:
        log_data, event_data = (with_user_id(raw).join(listeners, "user_id", how).select(*raw.columns) for raw in (log, events))
        return {
            "log_data": log_data,
            "event_data": event_data,
            "users": lake_star.lake_users(log_data),
            "songplays": lake_star.lake_songplays(log_data, catalog),
        }

    try:
        listeners.count()
        report = []
        erased = datasets("left_semi")
        for name, rows in datasets("left_anti").items():
            path = f"{out_dir.rstrip('/')}/{name}"
            if layout := lake_star.LAYOUT.get(name):
                write_partitioned(rows, path, layout)
            else:
                write_parquet(rows, path)
            left, removed = spark.read.schema(rows.schema).parquet(path).count(), erased[name].count()
            report.append((name, left + removed, removed, left))
    finally:
        listeners.unpersist()
    return spark.createDataFrame(report, "dataset string, rows_before bigint, removed bigint, rows_left bigint")
