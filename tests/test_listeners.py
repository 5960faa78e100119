"""Suggestions, erasure and a growing catalog, over small plays made up for the tests."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom import jobs
from dimloom.plans import erasure, keyed_star, recommendations
from dimloom.sources.schemas import LOG_SCHEMA, SONG_SCHEMA
from dimloom.streaming.catalog_stream import CatalogFact, stream_catalog_songplays

PLAYS = "user_id int, start_time timestamp_ntz, song_id string, artist_id string"


def _tasteful_plays():
    """Each listener mostly hears three of thirty artists."""
    rng, start = random.Random(3), datetime(2019, 3, 1)
    rows = []
    for user in range(40):
        liked = rng.sample(range(30), 3)
        for _ in range(60):
            artist = rng.choice(liked) if rng.random() < 0.8 else rng.randrange(30)
            rows.append((user, start + timedelta(hours=rng.randrange(24 * 30)), f"S{artist}-{int(rng.random() ** 2 * 12)}", f"A{artist}"))
    return rows


def test_suggestions_equal_a_comparison_with_all_songs(spark):
    rows = _tasteful_plays()
    frame = spark.createDataFrame([*rows, (1, datetime(2019, 3, 2), None, None), (None, datetime(2019, 3, 2), "S1-1", "A1")], PLAYS)
    weight = recommendations.artist_weight(frame.dropna())
    assert weight > 0.3
    songs, artists = Counter((s, a) for _, _, s, a in rows), Counter(a for *_, a in rows)
    heard, tastes = defaultdict(set), defaultdict(Counter)
    for user, _, song, artist in rows:
        heard[user].add(song)
        tastes[user][artist] += 1
    found = defaultdict(dict)
    for row in recommendations.recommend_songs(frame, 5).collect():
        found[row.user_id][row.rank] = row.song_id
    assert found.keys() == heard.keys()
    for user, known in heard.items():
        likely = {}
        for (song, artist), n in songs.items():
            if song not in known:
                likely[song] = (1 - weight) * n / len(rows) + weight * tastes[user][artist] / tastes[user].total() * n / artists[artist]
        best = sorted(likely.values(), reverse=True)[:5]
        assert sorted(found[user]) == [1, 2, 3, 4, 5]
        assert [likely[found[user][rank]] for rank in range(1, 6)] == pytest.approx(best)


def test_suggestions_end_with_the_catalog(spark):
    day = datetime(2019, 3, 1)
    few = spark.createDataFrame([(1, day, "a", "x"), (1, day, "b", "x"), (2, day, "a", "x"), (2, day, "c", None)], PLAYS)
    assert sorted(map(tuple, recommendations.recommend_songs(few).collect())) == [(1, 1, "c"), (2, 1, "b")]
    assert recommendations.recommend_songs(few.limit(0)).count() == 0


def test_candidates_do_not_grow_with_known_songs(spark):
    """Songs known far down the list are not passed on the way to the first unknown ones."""
    known = [(1, place, 99) for place in (1, 2, 4, *range(40, 90))] + [(2, place, 99) for place in range(1, 30)]
    reach = recommendations._reach(spark.createDataFrame(known, "user_id int, place long, of_artist long"), ["user_id"], "place", 3)
    assert {r.user_id: r.reach for r in reach.collect()} == {1: 6, 2: 32}


def _line(**fields):
    return {f.name: None for f in LOG_SCHEMA.fields} | {"page": "NextSong", "song": "S", "artist": "A", "length": 1.0, "ts": 1551400000000} | fields


def test_plays_follow_a_growing_catalog(spark, tmp_path):
    def record(path, song, title, artist="a", name="A", duration=1.0):
        return path, {"song_id": song, "title": title, "artist_id": artist, "artist_name": name, "duration": duration, "year": 0}

    # A record that matches, one that replaces it, a lower song id, a new spelling of the artist, and records without effect.
    deliveries = [
        [record("m", "s2", "S"), record("n", "s3", "T")],
        [record("k", "s2", "Other"), record("l", "s1", "T")],
        [record("a", "s4", "S", name="B"), record("b", None, "S"), record("c", "s5", "S", "c", None)],
        [record("m", "s2", "S")],
    ]
    played = [("S", "A"), ("T", "A"), ("S", "B"), (None, "A")]
    lines = [_line(userId="7", song=song, artist=artist, sessionId=i) for i, (song, artist) in enumerate(played)]
    log = spark.createDataFrame(lines, LOG_SCHEMA).withColumn("log_file", F.lit("f"))
    fact = CatalogFact(spark, str(tmp_path / "fact"), buckets=4)
    for _ in range(2):
        fact.store_plays(log)
    landing, known = tmp_path / "landing", {}
    files = T.StructType([*SONG_SCHEMA.fields, T.StructField("file_path", T.StringType())])
    for delivery in deliveries:
        known |= dict(delivery)
        for path, fields in delivery:
            (landing / f"file_path={path}").mkdir(parents=True, exist_ok=True)
            (landing / f"file_path={path}" / f"{len(list(landing.glob('*/*')))}.json").write_text(json.dumps(fields, indent=1))
        stream_catalog_songplays(spark, str(landing), fact, str(tmp_path / "checkpoint"), 1, file_column_from_partition=True)
        catalog = spark.createDataFrame([{**r, "file_path": p} for p, r in known.items()], files)
        expected = keyed_star.keyed_songplays(log, keyed_star.keyed_songs(catalog), keyed_star.keyed_artists(catalog))
        assert sorted(map(repr, fact.read().collect())) == sorted(map(repr, expected.collect()))


def test_many_catalog_files_are_one_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(1001):
        fields = {"song_id": f"s{i}", "title": "S", "artist_id": "a", "artist_name": "A", "duration": 1.0 + i, "year": 0}
        (landing / f"{i}.json").write_text(json.dumps(fields))
    fact = CatalogFact(spark, str(tmp_path / "fact"), buckets=2)
    fact.store_plays(spark.createDataFrame([_line(userId="7", length=1001.0)], LOG_SCHEMA).withColumn("log_file", F.lit("f")))
    stream_catalog_songplays(spark, str(landing), fact, str(tmp_path / "checkpoint"))
    assert [r.song_id for r in fact.read().collect()] == ["s1000"]
    assert len(fact.tables["songs"].versions()) == 1


def test_key_report_is_kept_by_the_load(spark, data_dir, monkeypatch):
    folder = f"{data_dir}/odd"
    jobs.staged_star_load(spark, folder)
    monkeypatch.setattr(jobs, "_staged_tables", None)  # the star is not built again
    assert jobs.check_unique_key(spark, folder).count() > 0
