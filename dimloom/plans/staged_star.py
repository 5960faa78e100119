"""The staged star: bulk-stage raw records into typed staging tables, then
fill the star tables by insert-select with no deduplication.

Staging maps source keys by name (missing keys are NULL), turns blank text
into NULL and cuts text to its column width in bytes, as a warehouse bulk
loader does. The star tables keep every staged row: repeated and NULL keys
stay and are reported by the quality checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.functions.text import parse_user_id
from dimloom.functions.time import calendar_parts, truncate_to_second
from dimloom.operators.ordering import dense_ids
from dimloom.operators.quality import check_not_empty, check_not_null, check_unique_key
from dimloom.operators.sinks import create_tables, drop_tables
from dimloom.plans.activity import join_events_songs
from dimloom.sources.schemas import LOG_SCHEMA, SONG_SCHEMA, conform
from dimloom.sources.staging import apply_load_rules, stage_json_auto, stage_json_paths
from dimloom.workspace import new_run_dir

# Byte widths of the text columns of the staged event table.
EVENT_WIDTHS = {
    "artist": 25, "auth": 25, "location": 25, "song": 25, "userAgent": 25,
    "firstName": 10, "lastName": 10, "page": 10,
    "level": 6, "method": 6,
    "gender": 1,
}
# Default width of warehouse text columns.
SONG_TEXT_WIDTH = 256

STAGING_SONG_ORDER = [
    "song_id", "num_songs", "artist_id", "artist_latitude", "artist_longitude",
    "artist_location", "artist_name", "title", "duration", "year",
]

REQUIRED = {
    "songplays": ["start_time", "user_id"],
    "users": ["user_id"],
    "songs": ["song_id", "title", "duration"],
    "artists": ["artist_id", "artist_name"],
    "time": ["start_time"],
}
KEYS = {"songplays": "songplay_id", "users": "user_id", "songs": "song_id", "artists": "artist_id", "time": "start_time"}


def staging_events(log: DataFrame) -> DataFrame:
    """Every log line as a typed staging row (source names and order)."""
    typed = conform(log, LOG_SCHEMA).withColumn("userId", parse_user_id("userId"))
    return apply_load_rules(typed, EVENT_WIDTHS)


def staging_events_from_json(spark: SparkSession, path: str, json_paths: list[str] | None = None) -> DataFrame:
    """The rows of ``staging_events`` from JSON log files below ``path``.

    ``json_paths`` names the value of each column in order; by default the keys
    that are called like the columns.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name == "userId" else f.dataType) for f in LOG_SCHEMA.fields])
    rows = stage_json_paths(spark, path, as_text, json_paths or [f"$.{f.name}" for f in LOG_SCHEMA.fields], EVENT_WIDTHS)
    return rows.withColumn("userId", parse_user_id("userId"))


def staging_songs_from_json(spark: SparkSession, path: str) -> DataFrame:
    """The rows of ``staging_songs`` from JSON files below ``path``, each holding one record."""
    return stage_json_auto(spark, path, SONG_SCHEMA, {}, SONG_TEXT_WIDTH, one_object=True).select(*STAGING_SONG_ORDER)


def staging_songs(catalog: DataFrame) -> DataFrame:
    """Every catalog record as a typed staging row; text cut to 256 bytes."""
    typed = conform(catalog, SONG_SCHEMA).select(*STAGING_SONG_ORDER)
    return apply_load_rules(typed, {}, SONG_TEXT_WIDTH)


def staged_songs(staged_catalog: DataFrame) -> DataFrame:
    return staged_catalog.select("song_id", "title", "artist_id", "year", "duration")


def staged_artists(staged_catalog: DataFrame) -> DataFrame:
    return staged_catalog.select("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude")


def staged_users(staged_events: DataFrame) -> DataFrame:
    return staged_events.select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def staged_time(staged_events: DataFrame) -> DataFrame:
    """One calendar row per staged event (Sunday = 0)."""
    t = staged_events.select(truncate_to_second("ts").alias("start_time"))
    return t.select("start_time", *calendar_parts("start_time", "sunday0"))


def staged_songplays(staged_events: DataFrame, staged_catalog: DataFrame) -> DataFrame:
    """Each pair of a staged event and a staged record with equal title and
    artist name (no page filter); ids 0..N-1."""
    e = staged_events
    s = staged_catalog.select("title", "artist_name", "song_id", "artist_id")
    pairs = join_events_songs(e, s).select(
        truncate_to_second(e["ts"]).alias("start_time"),
        e["userId"].alias("user_id"),
        e["level"],
        s["song_id"],
        s["artist_id"],
        e["sessionId"].alias("session_id"),
        e["location"],
        e["userAgent"].alias("user_agent"),
    )
    numbered = dense_ids(pairs, "songplay_id", start=0)
    return numbered.select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"
    )


def build_staged_tables(log: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    ev = staging_events(log)
    sc = staging_songs(catalog)
    return {
        "songplays": staged_songplays(ev, sc),
        "users": staged_users(ev),
        "songs": staged_songs(sc),
        "artists": staged_artists(sc),
        "time": staged_time(ev),
    }


def staged_checks(spark: SparkSession, tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(not-empty report, not-null report, repeated-key report) of the star tables."""
    return (
        check_not_empty(spark, tables),
        check_not_null(tables, REQUIRED),
        check_unique_key(tables, KEYS),
    )


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def staged_star_load(
    spark: SparkSession, log: DataFrame, catalog: DataFrame, database: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Whole staged job into ``database``: recreate seven tables, stage, then
    insert-select the five star tables.

    Returns (table_name and row_count per table, NULL report on required
    columns, repeated-key report) for the stored tables. Both reports are stored
    beside the tables.
    """
    ev = staging_events(log)
    sc = staging_songs(catalog)
    names = ["staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"]
    # External tables in a fresh folder per load: dropping the previous ones
    # removes catalog entries and never deletes stored data.
    root = new_run_dir(spark, f"staged-{database}")
    drop_tables(spark, database, names)
    create_tables(spark, database, {"staging_events": _ddl(ev.schema), "staging_songs": _ddl(sc.schema)}, root)
    ev.write.mode("append").insertInto(f"`{database}`.`staging_events`")
    sc.write.mode("append").insertInto(f"`{database}`.`staging_songs`")
    sev = spark.table(f"`{database}`.`staging_events`")
    ssc = spark.table(f"`{database}`.`staging_songs`")
    star = {
        "songplays": staged_songplays(sev, ssc),
        "users": staged_users(sev),
        "songs": staged_songs(ssc),
        "artists": staged_artists(ssc),
        "time": staged_time(sev),
    }
    create_tables(spark, database, {name: _ddl(df.schema) for name, df in star.items()}, root)
    for name, df in star.items():
        df.write.mode("append").insertInto(f"`{database}`.`{name}`")
    out = None
    for name in names:
        part = spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    stored = {name: spark.table(f"`{database}`.`{name}`") for name in star}
    reports = []
    for name, report in (("null_report", check_not_null(stored, REQUIRED)), ("key_report", check_unique_key(stored, KEYS))):
        report.write.parquet(f"{root}/{name}")
        reports.append(spark.read.parquet(f"{root}/{name}"))
    return out, *reports
