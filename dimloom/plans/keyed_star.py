"""The keyed star: tables with enforced keys, loaded first-wins.

Semantics of a row-by-row load into keyed tables, expressed as set
operations: the first catalog record per song and artist id (in file
order), the first play per user, one time row per second, and exactly one
fact row per play, numbered 1..N in arrival order and matched to the catalog
on title, artist name and exact duration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.time import calendar_parts
from dimloom.operators.merge import first_by_order, upsert_columns
from dimloom.operators.ordering import sequence_ids
from dimloom.operators.quality import QualityError, check_not_null, check_unique_key, count_by_source
from dimloom.operators.sinks import create_tables, drop_tables
from dimloom.workspace import new_run_dir
from dimloom.plans.activity import log_order, log_order_names, plays, with_start_time, with_user_id

SONGS_DDL = "song_id STRING NOT NULL, title STRING NOT NULL, artist_id STRING, year INT, duration DOUBLE NOT NULL"
ARTISTS_DDL = (
    "artist_id STRING NOT NULL, artist_name STRING NOT NULL, artist_location STRING, "
    "artist_latitude DOUBLE, artist_longitude DOUBLE"
)
USERS_DDL = "user_id INT NOT NULL, first_name STRING, last_name STRING, gender STRING, level STRING"
TIME_DDL = "start_time TIMESTAMP_NTZ NOT NULL, hour INT, day INT, week INT, month INT, year INT, weekday INT"
SONGPLAYS_DDL = (
    "songplay_id BIGINT NOT NULL, start_time TIMESTAMP_NTZ NOT NULL, user_id INT NOT NULL, level STRING, "
    "song_id STRING, artist_id STRING, session_id INT, location STRING, user_agent STRING"
)

# Columns that must not be NULL, and the key of each table.
REQUIRED = {
    "songs": ["song_id", "title", "duration"],
    "artists": ["artist_id", "artist_name"],
    "users": ["user_id"],
    "time": ["start_time"],
    "songplays": ["songplay_id", "start_time", "user_id"],
}
KEYS = {"songs": "song_id", "artists": "artist_id", "users": "user_id", "time": "start_time", "songplays": "songplay_id"}


def keyed_songs(catalog: DataFrame) -> DataFrame:
    """First eligible record per song id (smallest file path)."""
    eligible = catalog.where(F.col("song_id").isNotNull() & F.col("title").isNotNull() & F.col("duration").isNotNull())
    return first_by_order(eligible, ["song_id"], ["file_path"], ["title", "artist_id", "year", "duration"])


def keyed_artists(catalog: DataFrame) -> DataFrame:
    """First eligible record per artist id (smallest file path)."""
    eligible = catalog.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    return first_by_order(
        eligible,
        ["artist_id"],
        ["file_path"],
        ["artist_name", "artist_location", "artist_latitude", "artist_longitude"],
    )


def user_plays(log: DataFrame) -> DataFrame:
    """Plays with a valid user id (``user_id`` added)."""
    return with_user_id(plays(log)).where(F.col("user_id").isNotNull())


def keyed_users(log: DataFrame) -> DataFrame:
    """Attributes of each listener's first play; never updated later."""
    firsts = first_by_order(user_plays(log), ["user_id"], log_order(log), ["firstName", "lastName", "gender", "level"])
    return firsts.select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def users_level_upsert(stored: DataFrame | None, log_batch: DataFrame) -> DataFrame:
    """Merge a batch of log lines into a stored users table on user_id: names
    and gender keep their first values, level follows the latest play."""
    names = log_order_names(log_batch)
    incoming = user_plays(log_batch).select(
        "user_id",
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(names)],
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )
    if stored is None:
        stored = log_batch.sparkSession.createDataFrame([], USERS_DDL.replace(" NOT NULL", ""))
    return upsert_columns(
        stored.select("user_id", "first_name", "last_name", "gender", "level"),
        incoming,
        ["user_id"],
        [f"_o{i}" for i in range(len(names))],
        ["level"],
    )


def keyed_time(log: DataFrame) -> DataFrame:
    """One calendar row per second holding a play (Monday = 0)."""
    seconds = with_start_time(plays(log)).select("start_time").distinct()
    return seconds.select("start_time", *calendar_parts("start_time", "monday0"))


def song_matches(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(title, artist_name, duration) -> the lowest song id and its artist id."""
    joined = songs.join(artists.select("artist_id", "artist_name"), "artist_id")
    return (
        joined.groupBy("title", "artist_name", "duration")
        .agg(F.min(F.struct("song_id", "artist_id")).alias("m"))
        .select("title", "artist_name", "duration", F.col("m.song_id").alias("song_id"), F.col("m.artist_id").alias("artist_id"))
    )


def keyed_plays(log: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Every play with a user id, with the song and artist id of its catalog
    match (NULL when none), not yet numbered.

    The catalog side is reduced to one row per match key before the join, so
    the left join keeps exactly one row per play. Spark chooses between a
    broadcast and a shuffled join from the measured size of that side.
    """
    return match_songs(with_start_time(user_plays(log)), songs, artists)


def match_songs(p: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """The plays ``p`` with the song and artist id of their catalog match."""
    m = song_matches(songs, artists)
    cond = (p["song"] == m["title"]) & (p["artist"] == m["artist_name"]) & (p["length"] == m["duration"])
    return p.join(m, cond, "left").select(*[p[c] for c in p.columns], m["song_id"], m["artist_id"])


def keyed_songplays(log: DataFrame, songs: DataFrame, artists: DataFrame, start: int = 1) -> DataFrame:
    """One row per play with a user id, numbered from ``start`` in arrival order."""
    return fact_columns(numbered_plays(log, songs, artists, start))


def numbered_plays(log: DataFrame, songs: DataFrame, artists: DataFrame, start: int = 1) -> DataFrame:
    """Numbered and matched plays with all columns of their log lines.

    Plays are numbered before the join, so that sampling their order does not
    run the join as well.
    """
    return match_songs(sequence_ids(with_start_time(user_plays(log)), log_order(log), "songplay_id", start), songs, artists)


def fact_columns(numbered: DataFrame, *more: str) -> DataFrame:
    """The columns of the fact, and those named in ``more``, from ``numbered_plays``."""
    return numbered.select(
        "songplay_id",
        "start_time",
        "user_id",
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *more,
    )


def _enforce(tables: dict[str, DataFrame]) -> None:
    nulls = check_not_null(tables, {k: v for k, v in REQUIRED.items() if k in tables}).where(~F.col("passed")).collect()
    if nulls:
        raise QualityError("NULL in required columns: " + ", ".join(f"{r.table_name}.{r.column_name}" for r in nulls), nulls)
    dups = check_unique_key(tables, {k: v for k, v in KEYS.items() if k in tables}).limit(1).collect()
    if dups:
        raise QualityError(f"repeated key in {dups[0].table_name}: {dups[0].key_value}", dups)


def keyed_star_load(spark: SparkSession, catalog: DataFrame, log: DataFrame, database: str) -> DataFrame:
    """Whole keyed-star job into catalog tables of ``database``.

    Drops and recreates the five tables, loads the catalog dimensions first,
    then users, time and the fact (whose song lookup reads the stored
    dimensions), refusing NULL required columns and repeated keys. Returns
    table_name and row_count per table.
    """
    ddl = {"songs": SONGS_DDL, "artists": ARTISTS_DDL, "users": USERS_DDL, "time": TIME_DDL, "songplays": SONGPLAYS_DDL}
    # Tables are external, in a fresh folder per load: dropping the previous
    # tables removes their catalog entries and never deletes stored data.
    drop_tables(spark, database, list(ddl))
    create_tables(spark, database, ddl, new_run_dir(spark, f"keyed-{database}"))

    def store(name: str, df: DataFrame) -> None:
        # Materialise once in the shared checkpoint folder, so the checks and
        # the write read the same rows without computing the table twice.
        df = df.checkpoint(eager=True)
        _enforce({name: df})
        df.write.mode("append").insertInto(f"`{database}`.`{name}`")

    store("songs", keyed_songs(catalog))
    store("artists", keyed_artists(catalog))
    songs = spark.table(f"`{database}`.`songs`")
    artists = spark.table(f"`{database}`.`artists`")
    store("users", keyed_users(log))
    store("time", keyed_time(log))
    store("songplays", keyed_songplays(log, songs, artists))
    counts = None
    for name in ddl:
        part = spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def file_report(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """What each source file contributed to the keyed star.

    ``source_file``, ``records`` in it, the ``songs``, ``artists`` and ``users``
    rows copied from one of its records, and the ``songplays`` rows of its lines.
    Files that contributed nothing show 0.
    """
    song = catalog.where(F.col("song_id").isNotNull() & F.col("title").isNotNull() & F.col("duration").isNotNull())
    artist = catalog.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    played = user_plays(log)
    sources = {
        "records": catalog.select("file_path").unionAll(log.select("log_file")),
        "songs": song.groupBy("song_id").agg(F.min("file_path")).drop("song_id"),
        "artists": artist.groupBy("artist_id").agg(F.min("file_path")).drop("artist_id"),
        "users": first_by_order(played, ["user_id"], log_order(log), ["log_file"]).drop("user_id"),
        "songplays": played.select("log_file"),
    }
    return count_by_source(sources, "source_file")


def repair_matches(unmatched: DataFrame, catalog: DataFrame, songs: DataFrame) -> DataFrame:
    """Songs of plays that missed the catalog only by spelling or a rounded length.

    A play fits a record when title and artist name agree in lower case, with
    white space trimmed and its runs taken as one space, and the lengths differ
    by at most half a second. Returns ``songplay_id`` with the lowest ``song_id``
    that fits and that song's ``artist_id``; other plays are absent. Equal plays
    are looked up once, so a song played often costs one comparison.
    """

    def plain(c: str) -> F.Column:
        return F.trim(F.regexp_replace(F.lower(F.col(c)), r"\s+", " "))

    keys = unmatched.select("songplay_id", plain("song").alias("title_"), plain("artist").alias("name_"), "length")
    records = catalog.join(songs.select("song_id"), "song_id", "left_semi").select(
        "song_id", plain("title").alias("title_"), plain("artist_name").alias("name_"), "duration"
    )
    found = (
        keys.drop("songplay_id")
        .distinct()
        .join(records.distinct(), ["title_", "name_"])
        .where(F.abs(F.col("duration") - F.col("length")) <= 0.5)
        .groupBy("title_", "name_", "length")
        .agg(F.min("song_id").alias("song_id"))
    )
    return keys.join(found, ["title_", "name_", "length"]).join(songs.select("song_id", "artist_id"), "song_id").select(
        "songplay_id", "song_id", "artist_id"
    )


def fill_matches(fact: DataFrame, repairs: DataFrame) -> DataFrame:
    """The fact with the ids of ``repair_matches`` filled in; other rows stay as they are."""
    found = repairs.select("songplay_id", F.struct("song_id", "artist_id").alias("_found"))
    ids = {c: F.when(F.col("_found").isNotNull(), F.col(f"_found.{c}")).otherwise(F.col(c)) for c in ("song_id", "artist_id")}
    return fact.join(found, "songplay_id", "left").withColumns(ids).select(*fact.columns)
