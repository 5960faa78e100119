"""Each job with reference SQL returns the same multiset of rows as DuckDB."""

import datetime
import decimal
import math

import duckdb
import pytest

from dimloom import jobs
from dimloom.plans.reference_sql import reference_sql

RAW = [
    "activity_log", "event_csv", "song_files", "immigration_records",
    "airport_codes", "us_city_demographics", "city_temperatures",
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


# Whole jobs that write many partitioned tables are compared on the smallest tables.
WHOLE_JOBS = {
    "keyed_star_load", "staged_star_load", "lookup_tables_load", "immigration_load", "report_shapes",
    "hourly_backfill", "hourly_star_load",
}


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, folder, duck, name):
    if (name in WHOLE_JOBS) != folder.endswith("sf0.001"):
        pytest.skip("compared on another scale")
    expected = duck.execute(reference_sql()[name]).fetchall()
    got = getattr(jobs, name)(spark, folder).collect()
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
