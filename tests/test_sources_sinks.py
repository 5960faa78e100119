"""Round trips through the readers and writers, on small files the tests write."""

import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.operators.sinks import write_clustered, write_csv_quoted, write_partitioned
from dimloom.plans import immigration
from dimloom.sources import scan_csv_dir, scan_log_json, scan_recursive, scan_song_json, stage_json_auto, stage_json_paths


def _tmp():
    return tempfile.mkdtemp(prefix="dimloom-test-")


def test_quoted_csv_round_trip(spark):
    rows = [("a, \"quoted\" b", "  outer  ", "x"), ("line\nbreak", "", "y")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = os.path.join(_tmp(), "out")
    write_csv_quoted(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.startswith('"a","b","c"')
    back = scan_csv_dir(spark, path).drop("csv_file")
    assert sorted(back.collect()) == sorted(df.collect())


def test_nested_song_files_and_log_lines(spark):
    root = _tmp()
    for i, (d, sid) in enumerate([("A/B/C", "SO1"), ("A/B/D", "SO2"), ("E/F/G", "SO3")]):
        os.makedirs(os.path.join(root, "song_data", d))
        with open(os.path.join(root, "song_data", d, f"TR{i}.json"), "w") as fh:
            json.dump({"song_id": sid, "title": f"t{i}", "duration": 1.5, "year": 0, "num_songs": 1}, fh)
    os.makedirs(os.path.join(root, "log_data", "2019", "03"))
    with open(os.path.join(root, "log_data", "2019", "03", "2019-03-01-events.json"), "w") as fh:
        fh.write(json.dumps({"ts": 1, "userId": "7", "page": "NextSong"}) + "\n")
        fh.write(json.dumps({"ts": 2, "userId": 39, "page": "Home"}) + "\n")
    songs = scan_song_json(spark, os.path.join(root, "song_data"))
    assert songs.count() == 3
    assert all(r.file_path.endswith(".json") for r in songs.collect())
    log = scan_log_json(spark, os.path.join(root, "log_data"))
    assert sorted(r.userId for r in log.collect()) == ["39", "7"]
    _, files = scan_recursive(spark, os.path.join(root, "song_data"))
    assert files == 3


def test_staging_by_name_and_by_path(spark):
    root = _tmp()
    with open(os.path.join(root, "events.json"), "w") as fh:
        # Made-up events: extra keys are ignored and missing keys load as NULL.
        fh.write(json.dumps({"artist": "   ", "page": "Add to Playlist", "userId": "12", "extra": 1, "ts": 5}) + "\n")
        fh.write(json.dumps({"artist": "abcé", "page": "NextSong", "ts": "6"}) + "\n")
    schema = T.StructType([T.StructField("artist", T.StringType()), T.StructField("page", T.StringType()),
                           T.StructField("userId", T.IntegerType()), T.StructField("ts", T.LongType())])
    auto = stage_json_auto(spark, root, schema, {"artist": 4, "page": 10})
    got = sorted(auto.collect(), key=lambda r: r.ts)
    assert [tuple(r) for r in got] == [(None, "Add to Pla", 12, 5), ("abc", "NextSong", None, 6)]
    paths = stage_json_paths(spark, root, schema, ["$.artist", "$.page", "$.userId", "$.ts"], {"artist": 4, "page": 10})
    assert sorted(paths.collect(), key=lambda r: r.ts) == got


def test_partitioned_and_clustered_layouts(spark):
    df = spark.createDataFrame([(1, "04", "a"), (1, "05", "b"), (2, "04", "c")], "y int, m string, v string")
    path = os.path.join(_tmp(), "parts")
    write_partitioned(df, path, ["y", "m"])
    assert {"y=1", "y=2"} <= set(os.listdir(path))
    back = spark.read.schema("v string, y int, m string").parquet(path)
    plan = back.where(F.col("y") == 1)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(y" in plan
    assert sorted(back.collect()) == sorted(spark.createDataFrame(df.select("v", "y", "m").collect(), back.schema).collect())
    cpath = os.path.join(_tmp(), "clustered")
    write_clustered(df, cpath, ["y"], ["m"])
    assert spark.read.parquet(cpath).count() == 3


def test_partitioned_write_restores_session_settings(spark):
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(key, None)
    df = spark.createDataFrame([(1, "a")], "y int, v string")
    write_partitioned(df, os.path.join(_tmp(), "p"), ["y"])
    assert spark.conf.get(key, None) == before


def test_na_is_a_value_unless_named_a_null_token(spark):
    from dimloom.sources.files import scan_csv_delimited, scan_csv_inferred

    root = _tmp()
    with open(os.path.join(root, "airports.csv"), "w") as fh:
        fh.write("ident,continent,elevation_ft\nA1,NA,10\nA2,EU,\n")
    plain = {r.ident: r.continent for r in scan_csv_inferred(spark, os.path.join(root, "airports.csv")).collect()}
    assert plain == {"A1": "NA", "A2": "EU"}
    lossy = {r.ident: r.continent for r in scan_csv_inferred(spark, os.path.join(root, "airports.csv"), ["NA"]).collect()}
    assert lossy == {"A1": None, "A2": "EU"}
    with open(os.path.join(root, "cities.csv"), "w") as fh:
        fh.write("City;Median Age;Count\nAlba;33.8;120\n")
    row = scan_csv_delimited(spark, os.path.join(root, "cities.csv")).first()
    assert (row["City"], row["Median Age"], row["Count"]) == ("Alba", 33.8, 120)


def test_publish_to_an_in_process_database(spark, data_dir):
    from dimloom import jobs

    small = f"{data_dir}/sf0.001"
    published = {r.table_name: r.row_count for r in jobs.publish_to_database(spark, small).collect()}
    assert published["songs"] == jobs.keyed_songs(spark, small).count()
    assert published["songplays"] == jobs.keyed_songplays(spark, small).count()
    assert published["users"] == jobs.keyed_users(spark, small).count()


def test_json_documents_and_inferred_lines(spark):
    from dimloom.sources.files import scan_json_documents, scan_json_inferred

    root = _tmp()
    with open(os.path.join(root, "song.json"), "w") as fh:
        json.dump({"song_id": "SO1", "duration": 218.93179, "year": 0}, fh, indent=2)
    doc = scan_json_documents(spark, os.path.join(root, "song.json")).collect()
    assert len(doc) == 1 and doc[0].song_id == "SO1" and doc[0].duration == 218.93179
    with open(os.path.join(root, "log.json"), "w") as fh:
        fh.write('{"ts": 1, "page": "NextSong"}\n{"ts": 2, "page": "Home"}\n')
    lines = scan_json_inferred(spark, os.path.join(root, "log.json"))
    assert dict(lines.dtypes)["ts"] == "bigint" and lines.count() == 2


def test_model_tables_are_counted_while_they_are_written(spark, tmp_path):
    times = spark.createDataFrame([(f"2000-0{m}-01", "2000", f"0{m}", m) for m in (1, 1, 2)], "datetime string, year string, month string, time_id long")
    airlines = spark.createDataFrame([("AA", "1", 0), (None, None, 1)], "airline string, flight_num string, airline_id long")
    tables = {"temperature_time": times, "temperature_dim": times.where("month = '09'"), "airline_dim": airlines}
    counts = {}
    paths = immigration.write_model(tables, str(tmp_path), counts)
    assert counts == {"time": 3, "temperature": 0, "airline": 2}
    assert spark.read.parquet(paths["time"]).count() == 3
