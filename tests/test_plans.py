"""Physical plans of the main jobs: no Python evaluation, no cartesian
products, filters and projections pushed to the Parquet scan."""

import pytest

from dimloom import jobs
from dimloom.plans import keyed_star, lookups, staged_star
from dimloom.sources.files import read_table

JOBS = [
    "keyed_users", "keyed_time", "listener_level_changes", "users_level_history", "related_songs", "unmatched_songs",
    "clean_immigration", "clean_airports", "flag_duplicates", "top_songs", "arrivals_by_state",
]


def _keyed_songplays(log, catalog):
    return keyed_star.keyed_songplays(log, keyed_star.keyed_songs(catalog), keyed_star.keyed_artists(catalog))


def _staged_pairs(log, catalog):
    return staged_star.join_events_songs(staged_star.staging_events(log), staged_star.staging_songs(catalog))
SLOW_NODES = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_cartesian(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not [node for node in SLOW_NODES if node in plan]


@pytest.mark.parametrize("build", [lookups.plays_by_session, lookups.listeners_by_song])
def test_lookup_tables_have_no_python_or_cartesian(spark, data_dir, build):
    events = read_table(spark, f"{data_dir}/sf0.001", "event_csv")
    plan = _plan(build(lookups.typed_events(lookups.consolidate_events(events, with_arrival=True))))
    assert not [node for node in SLOW_NODES if node in plan]


def test_play_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.keyed_users(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan


def test_projection_is_pruned(spark, data_dir):
    plan = _plan(jobs.late_log_lines(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<log_file:string,ts:bigint>" in plan
