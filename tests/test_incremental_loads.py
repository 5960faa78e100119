"""Loads that must not lose, round or miscount rows."""

import gzip
import json
import os
import re
import time
from datetime import datetime

import pytest
from pyspark.sql import types as T

from dimloom import jobs
from dimloom.operators.quality import QualityError, check_not_empty, gate
from dimloom.operators.profile import infer_columns
from dimloom.plans import keyed_star
from dimloom.plans.staged_star import staging_events_from_json
from dimloom.sources.files import read_table
from dimloom.sources.schemas import LOG_SCHEMA, SONG_SCHEMA
from dimloom.sources.staging import stage_json_paths

PLAY = {"page": "NextSong", "userId": "7", "sessionId": 1, "level": "free", "song": "S", "artist": "A", "length": 1.0, "ts": 1551400000000}


def test_staging_keeps_large_integers(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"n": "9007199254740993"}\n{"n": "12.0"}\n{"n": "x"}\n')
    schema = T.StructType([T.StructField("n", T.LongType())])
    rows = stage_json_paths(spark, str(tmp_path), schema, ["$.n"]).collect()
    assert {r.n for r in rows} == {9007199254740993, 12, None}


def test_failed_gate_carries_its_report(spark):
    with pytest.raises(QualityError) as error:
        gate(check_not_empty(spark, {"full": spark.range(2), "empty": spark.range(0)}))
    assert {r.table_name: r.row_count for r in error.value.report} == {"full": 2, "empty": 0}


def test_users_of_an_empty_log(spark, tmp_path):
    fields = T.StructType([*LOG_SCHEMA.fields, T.StructField("log_file", T.StringType())])
    spark.createDataFrame([], fields).write.parquet(str(tmp_path / "activity_log.parquet"))
    assert jobs.users_level_upsert(spark, str(tmp_path)).count() == 0


# Made-up catalog and log lines for the loads below.
SONG = {"file_path": "a", "song_id": "SO1", "title": "S", "artist_id": "AR1", "artist_name": "A", "year": 2000, "duration": 1.0}
HOUR = 3_600_000
START = 430_944 * HOUR


def _catalog(spark, **changes):
    fields = T.StructType([T.StructField("file_path", T.StringType()), *SONG_SCHEMA.fields])
    record = SONG | changes
    return spark.createDataFrame([tuple(record.get(f.name) for f in fields)], fields)


def _log(spark, *lines):
    fields = T.StructType([*LOG_SCHEMA.fields, T.StructField("log_file", T.StringType())])
    rows = [{"log_file": "f", "itemInSession": 0} | PLAY | line for line in lines]
    return spark.createDataFrame([tuple(row.get(f.name) for f in fields) for row in rows], fields)


def _land(landing, log_file, name, *lines):
    folder = landing / f"log_file={log_file}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(json.dumps({"itemInSession": 0} | PLAY | line) + "\n" for line in lines))


def test_file_report_adds_up_to_the_tables(spark, data_dir):
    catalog, log = (read_table(spark, f"{data_dir}/sf0.001", name) for name in ("song_files", "activity_log"))
    rows = keyed_star.file_report(catalog, log).collect()
    assert len(rows) == catalog.count() + log.select("log_file").distinct().count()
    assert sum(r.songs for r in rows) == keyed_star.keyed_songs(catalog).count()
    assert sum(r.artists for r in rows) == keyed_star.keyed_artists(catalog).count()
    assert sum(r.users for r in rows) == keyed_star.keyed_users(log).count()


def test_invalid_json_line_names_its_file(spark, tmp_path):
    (tmp_path / "good.json").write_text('{"userId": 7, "ts": 9007199254740993}\n')
    row = staging_events_from_json(spark, str(tmp_path)).first()
    assert (row.userId, row.ts, row.song) == (7, 9007199254740993, None)
    (tmp_path / "broken.json").write_text('{"userId": \n')
    with pytest.raises(Exception, match="broken.json"):
        staging_events_from_json(spark, str(tmp_path)).collect()


def test_inferred_column_types(spark):
    rows = [("1", "1", "1", "", " 1"), ("-02", "2.5e3", "NA", None, "2"), (None, "99999999999999999999", "3", "", "3")]
    found = infer_columns(spark.createDataFrame(rows, "a string, b string, c string, d string, e string"), "t").collect()
    assert [(r.position, r.data_type, r.missing) for r in found] == [
        (0, "bigint", 1), (1, "double", 0), (2, "string", 0), (3, "string", 3), (4, "string", 0)
    ]


def test_filled_matches_leave_other_rows_alone(spark):
    catalog, log = _catalog(spark, title="The  Song"), _log(spark, {"song": " the song ", "length": 1.4}, {"song": "Other"})
    songs, artists = keyed_star.keyed_songs(catalog), keyed_star.keyed_artists(catalog)
    numbered = keyed_star.numbered_plays(log, songs, artists).checkpoint()
    repairs = keyed_star.repair_matches(numbered.where("song_id is null"), catalog, songs)
    filled = keyed_star.fill_matches(keyed_star.fact_columns(numbered), repairs).collect()
    assert sorted((r.song_id or "", r.artist_id or "") for r in filled) == [("", ""), ("SO1", "AR1")]
