"""Hand-written cases for the rules the jobs depend on."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom import jobs
from dimloom.functions import calendar_parts, format_timestamp, parse_timestamp, parse_user_id, truncate_to_int, truncate_to_second, truncate_to_width
from dimloom.functions.text import blank_to_null
from dimloom.operators.columns import conform_by_position
from dimloom.operators.merge import first_by_order, insert_ignore, upsert_columns
from dimloom.operators.profile import impute_median, profile_duplicates, profile_numeric
from dimloom.operators.quality import QualityError, check_not_empty, gate


def test_two_plays_in_one_second_give_one_time_row(spark):
    df = spark.createDataFrame([(1541105830796,), (1541105830001,)], "ts bigint")
    rows = df.select(truncate_to_second("ts").alias("t")).distinct().collect()
    assert rows == [(datetime.datetime(2018, 11, 1, 20, 57, 10),)]


def test_weekday_numberings_and_iso_week(spark):
    df = spark.createDataFrame([(datetime.datetime(2018, 11, 4, 10),), (datetime.datetime(2018, 12, 31, 1),)], "t timestamp_ntz")
    sunday = df.select(*[c for c in calendar_parts("t", "monday0")]).collect()[0]
    assert sunday.weekday == 6
    assert df.select(calendar_parts("t", "sunday0")[-1]).first()[0] == 0
    assert df.select(calendar_parts("t", "sunday1")[-1]).first()[0] == 1
    last = df.select(*calendar_parts("t")).collect()[1]
    assert (last.week, last.year) == (1, 2018)


def test_user_id_forms(spark):
    # Made-up ids in the three forms the feed uses, plus odd spacing.
    df = spark.createDataFrame([("7",), ("39",), ("",), (None,), (" 12 ",), ("x1",), ("99999999999",)], "u string")
    assert [r[0] for r in df.select(parse_user_id("u")).collect()] == [7, 39, None, None, 12, None, None]


def test_width_and_blanks(spark):
    df = spark.createDataFrame([("abcé",), ("\t",), ("",), (None,), ("Add to Playlist",)], "s string")
    cut = [r[0] for r in df.select(truncate_to_width(blank_to_null("s"), 4)).collect()]
    assert cut == ["abc", None, None, None, "Add "]


def test_truncate_to_int(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in df.select(truncate_to_int("x")).collect()] == [2, -2, None, None]


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (float("nan"),), (None,)], "x double")
    r = profile_numeric(df).first()
    assert (r["count"], r.q25, r.q50, r.q75) == (4, 1.75, 2.5, 3.25)


def test_exact_median_with_a_hot_value(spark):
    # One value holds most rows; the median must still be exact.
    rows = [(5.0, "a")] * 500 + [(float(i), "a") for i in range(100)] + [(None, "a"), (float("nan"), "b")]
    df = spark.createDataFrame(rows, "x double, t string")
    out = impute_median(df, ["x"], ["t"]).collect()
    assert len(out) == len(rows)
    filled = [r.x for r in out[-2:]]
    assert filled == [5.0, 5.0]


def test_first_by_order_ignores_input_order(spark):
    rows = [(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (2, 5, "z")]
    a = first_by_order(spark.createDataFrame(rows, "k int, o int, v string"), ["k"], ["o"], ["v"]).collect()
    b = first_by_order(spark.createDataFrame(rows[::-1], "k int, o int, v string").repartition(3), ["k"], ["o"], ["v"]).collect()
    assert sorted(a) == sorted(b) == [(1, "a"), (2, "z")]


def test_insert_ignore_keeps_stored_and_is_idempotent(spark):
    stored = spark.createDataFrame([(1, "old")], "k int, v string")
    new = spark.createDataFrame([(1, "new", 1), (2, "b2", 2), (2, "b1", 1)], "k int, v string, o int")
    once = insert_ignore(stored, new, ["k"], ["o"])
    twice = insert_ignore(once, new, ["k"], ["o"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [(1, "old"), (2, "b1")]


def test_upsert_level_follows_latest(spark):
    stored = spark.createDataFrame([(1, "Ann", "free")], "k int, name string, level string")
    batch = spark.createDataFrame([(1, "Other", "paid", 5)], "k int, name string, level string, o int")
    out = upsert_columns(stored, batch.select("k", "o", "name", "level"), ["k"], ["o"], ["level"]).collect()
    assert out == [(1, "Ann", "paid")]


def test_empty_table_fails_the_gate(spark):
    empty = spark.createDataFrame([], "a int")
    full = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(QualityError, match="songs"):
        gate(check_not_empty(spark, {"songs": empty, "users": full}))


def _log(spark, rows):
    cols = ("log_file string, artist string, auth string, firstName string, gender string, itemInSession int, "
            "lastName string, length double, level string, location string, method string, page string, "
            "registration double, sessionId int, song string, status int, ts bigint, userAgent string, userId string")
    return spark.createDataFrame(rows, cols)


def _catalog(spark, rows):
    cols = ("file_path string, num_songs int, artist_id string, artist_name string, artist_latitude double, "
            "artist_longitude double, artist_location string, song_id string, title string, duration double, year int")
    return spark.createDataFrame(rows, cols)


def test_null_check_blocks_the_write(spark, tmp_path):
    from dimloom.operators.quality import write_if_not_null

    good = spark.createDataFrame([(1, "a")], "user_id int, name string")
    bad = spark.createDataFrame([(None, "b")], "user_id int, name string")
    report = write_if_not_null({"users": good, "others": bad}, {"users": ["user_id"], "others": ["user_id"]}, str(tmp_path))
    flags = {r.table_name: (r.null_count, r.written) for r in report.collect()}
    assert flags == {"users": (0, True), "others": (1, False)}
    assert (tmp_path / "users").exists() and not (tmp_path / "others").exists()


def test_lookup_tables_can_be_dropped(spark, tmp_path):
    from dimloom.plans import lookups

    # Made-up event rows in the export's column order.
    cols = ", ".join(["csv_file string"] + [f"{c} string" for c in lookups.EVENT_CSV_COLUMNS])
    row = ["f1", "Band", "Logged In", "Ann", "F", "0", "Lee", "1.5", "free", "Town, ST", "PUT", "NextSong",
           "1.0", "7", "Song", "200", "1000", "5"]
    events = spark.createDataFrame([tuple(row)], cols)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS lk_test LOCATION '{tmp_path}/catalog'")
    counts = {r.table_name: r.row_count for r in lookups.lookup_tables_load(spark, events, str(tmp_path / "out"), "lk_test").collect()}
    assert counts == {"consolidated_events": 1, "plays_by_session": 1, "plays_by_user_session": 1, "listeners_by_song": 1}
    assert spark.table("lk_test.plays_by_session").count() == 1
    lookups.drop_lookup_tables(spark, "lk_test")
    assert not spark.catalog.tableExists("lk_test.plays_by_session")


def test_lookups_read_their_stored_table(spark, data_dir):
    for lookup, key in ((jobs.lookup_session_item, (1, 2)), (jobs.lookup_session_playlist, ()), (jobs.lookup_song_listeners, ())):
        first = lookup(spark, f"{data_dir}/sf0.001", *key)
        again = lookup(spark, f"{data_dir}/sf0.001", *key)
        assert first.inputFiles() and sorted(first.inputFiles()) == sorted(again.inputFiles())
        assert not any("event_csv" in f for f in again.inputFiles())
        assert "Aggregate" not in again._jdf.queryExecution().optimizedPlan().toString()


def test_lookup_tables_follow_their_event_files(spark, data_dir, tmp_path):
    events = spark.read.parquet(f"{data_dir}/sf0.001/event_csv.parquet")
    path, one = str(tmp_path / "event_csv.parquet"), events.where("artist <> '' and song <> ''").limit(1)
    (play,) = one.selectExpr("cast(sessionId as double) s", "cast(itemInSession as double) i", "song").collect()
    events.limit(0).write.parquet(path)
    assert jobs.lookup_song_listeners(spark, str(tmp_path)).count() == 0
    assert jobs.lookup_session_item(spark, str(tmp_path)).count() == jobs.lookup_session_playlist(spark, str(tmp_path)).count() == 0
    one.write.mode("append").parquet(path)
    assert jobs.lookup_session_item(spark, str(tmp_path), int(play.s), int(play.i)).first().song == play.song


def test_columns_conform_by_position(spark):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("name", T.StringType())])
    frame = spark.createDataFrame([("7", 1)], "a string, b int")
    assert conform_by_position(frame, schema).collect() == [(7, "1")]
    with pytest.raises(ValueError):
        conform_by_position(frame.select("a"), schema)


def test_timestamp_text_round_trip(spark):
    text = "2018-11-30 23:59:59"
    row = spark.range(1).select(format_timestamp(parse_timestamp(F.lit(text)))).first()
    assert row[0] == text
