"""Runnable jobs over a folder of raw tables.

Each function takes a ``SparkSession`` and the folder holding the raw
Parquet tables (``activity_log``, ``song_files``, ``event_csv``,
``immigration_records``, ``airport_codes``, ``us_city_demographics``,
``city_temperatures``) and returns the job's result as a DataFrame. Jobs
that store tables write them below a fresh folder of the shared
``spark.checkpoint.dir`` (see ``dimloom.workspace``).
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dimloom.operators import profile as prof
from dimloom.operators.dedupe import flag_duplicates as _flag_duplicates
from dimloom.operators.keyed_table import KeyedTable
from dimloom.operators.sinks import write_clustered, write_csv_quoted, write_parquet, write_partitioned
from dimloom.plans import erasure, hourly_star, immigration, keyed_star, lake_star, lookups, music_reports, recommendations, staged_star
from dimloom.plans.activity import with_start_time
from dimloom.sources.files import read_table
from dimloom.sources.schemas import LOG_SCHEMA, SONG_SCHEMA, conform
from dimloom.workspace import child_names, content_mark, new_run_dir, path_exists, shared_root


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "activity_log")


def _store(
    spark: SparkSession,
    name: str,
    df: DataFrame,
    partition_by: list[str] | None = None,
    clustered: tuple[list[str], list[str]] | None = None,
) -> DataFrame:
    """Write a job's table to a fresh folder (never overwriting) with its
    layout, then return the stored rows in the table's column order and types.

    ``partition_by`` gives Parquet partition folders; ``clustered`` gives
    (partition key, clustering key) for a key-sorted lookup layout.
    """
    path = f"{new_run_dir(spark, name)}/{name}"
    if clustered:
        write_clustered(df, path, *clustered)
    elif partition_by:
        write_partitioned(df, path, partition_by)
    else:
        write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def _kept_folder(spark: SparkSession, folder: str, name: str, *sources: str) -> str:
    """Where results over the raw tables ``sources`` are kept; another folder once their files have changed."""
    marks = "-".join(content_mark(spark, f"{folder}/{source}.parquet") for source in sources)
    return f"{shared_root(spark)}/dimloom/{name}-{marks}"


def _complete_run(spark: SparkSession, kept: str) -> str | None:
    """The path of a result in ``kept`` that was written to its end, if there is one."""
    return next((f"{kept}/{run}" for run in child_names(spark, kept) if path_exists(spark, f"{kept}/{run}/_SUCCESS")), None)


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_files")


# ---------------------------------------------------------------- keyed star


def keyed_songs(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, "songs", keyed_star.keyed_songs(_catalog(spark, folder)))


def keyed_artists(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, "artists", keyed_star.keyed_artists(_catalog(spark, folder)))


def keyed_users(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_star.keyed_users(_log(spark, folder))


def keyed_time(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_star.keyed_time(_log(spark, folder))


def keyed_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Stores songs and artists first, then the fact matched against them."""
    songs, artists = keyed_songs(spark, folder), keyed_artists(spark, folder)
    return _store(spark, "songplays", keyed_star.keyed_songplays(_log(spark, folder), songs, artists))


def users_level_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the log into the stored users table one event month at a time.

    Months are ranges of ``ts``, so that a batch reads only its own part of the log. Lines
    without a time come first, as they do in arrival order.
    """
    log = _log(spark, folder)
    t = F.timestamp_add("MILLISECOND", F.col("ts"), F.lit("1970-01-01").cast("timestamp_ntz"))
    months = {r[0] for r in log.select((F.year(t) * 12 + F.month(t) - 1).alias("m")).distinct().collect()}
    table = KeyedTable(spark, new_run_dir(spark, "users"), keyed_star.USERS_DDL.replace(" NOT NULL", ""), ["user_id"])
    for month in sorted(months, key=lambda m: m or 0):
        if month is None:
            batch = log.where(F.col("ts").isNull())
        else:
            first, after = (int(datetime(m // 12, m % 12 + 1, 1, tzinfo=timezone.utc).timestamp() * 1000) for m in (month, month + 1))
            batch = log.where((F.col("ts") >= first) & (F.col("ts") < after))
        table.merge(keyed_star.user_plays(batch), lambda stored: keyed_star.users_level_upsert(stored, batch))
    return table.read()


def listener_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    return music_reports.listener_level_changes(_log(spark, folder))


def users_level_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of each listener's subscription levels."""
    return music_reports.users_level_history(_log(spark, folder))


def related_songs(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The songs heard most often in the same sessions as each song."""
    cat = _catalog(spark, folder)
    fact = keyed_star.keyed_plays(_log(spark, folder), keyed_star.keyed_songs(cat), keyed_star.keyed_artists(cat))
    return music_reports.related_songs(fact.withColumnRenamed("sessionId", "session_id"), n)


def song_skips(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how early listeners break off each song. Repeated log lines count once."""
    cat, log = _catalog(spark, folder), _log(spark, folder).drop("log_file").distinct()
    return music_reports.song_skips(keyed_star.keyed_plays(log, keyed_star.keyed_songs(cat), keyed_star.keyed_artists(cat)))


def repair_songplay_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find songs for plays that missed the catalog by spelling, and store the fact with them filled in."""
    cat = _catalog(spark, folder)
    songs, artists = keyed_star.keyed_songs(cat), keyed_star.keyed_artists(cat)
    numbered = _store(spark, "numbered_plays", keyed_star.numbered_plays(_log(spark, folder), songs, artists))
    repairs = _store(spark, "repairs", keyed_star.repair_matches(numbered.where(F.col("song_id").isNull()), cat, songs))
    _store(spark, "songplays", keyed_star.fill_matches(keyed_star.fact_columns(numbered), repairs))
    return repairs


def keyed_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Whole keyed-star job into a fresh database."""
    run = new_run_dir(spark, "keyed_star_load")
    db = "keyed_" + run.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{run}'")
    catalog = conform(_catalog(spark, folder), SONG_SCHEMA, keep=["file_path"])
    log = conform(_log(spark, folder), LOG_SCHEMA, keep=["log_file"])
    return keyed_star.keyed_star_load(spark, catalog, log, db)


def top_songs(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    cat = _catalog(spark, folder)
    songs, artists = keyed_star.keyed_songs(cat), keyed_star.keyed_artists(cat)
    # Ranking needs the matched plays, not their sequence numbers.
    fact = keyed_star.keyed_plays(_log(spark, folder), songs, artists)
    return music_reports.top_songs(fact, songs, artists, k)


def recommend_songs(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` songs that each listener is likeliest to play next, of those not heard yet."""
    catalog = _catalog(spark, folder)
    plays = keyed_star.keyed_plays(_log(spark, folder), keyed_star.keyed_songs(catalog), keyed_star.keyed_artists(catalog))
    return recommendations.recommend_songs(plays, n)


def plays_by_period(spark: SparkSession, folder: str, holidays: list | None = None) -> DataFrame:
    # Periods need each play's user and second, not its catalog match.
    fact = with_start_time(keyed_star.user_plays(_log(spark, folder)))
    return music_reports.plays_by_period(fact, holidays)


def plays_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners per hour of day and level, over plays with a user id."""
    fact = with_start_time(keyed_star.user_plays(_log(spark, folder)))
    return music_reports.plays_by_hour(fact)


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, listeners and paid plays per day, over plays with a user id."""
    fact = with_start_time(keyed_star.user_plays(_log(spark, folder)))
    return music_reports.daily_activity(fact)


# ---------------------------------------------------------------- lake star


def lake_songs(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, "songs", lake_star.lake_songs(_catalog(spark, folder)), lake_star.LAYOUT["songs"])


def lake_artists(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, "artists", lake_star.lake_artists(_catalog(spark, folder)))


def lake_users(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, "users", lake_star.lake_users(_log(spark, folder)))


def lake_time(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, "time", lake_star.lake_time(_log(spark, folder)), lake_star.LAYOUT["time"])


def lake_songplays(spark: SparkSession, folder: str) -> DataFrame:
    fact = lake_star.lake_songplays(_log(spark, folder), _catalog(spark, folder))
    return _store(spark, "songplays", fact, lake_star.LAYOUT["songplays"])


# ---------------------------------------------------------------- staged star


def staging_events(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, "staging_events", staged_star.staging_events(_log(spark, folder)))


def staging_songs(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, "staging_songs", staged_star.staging_songs(_catalog(spark, folder)))


def staged_songs(spark: SparkSession, folder: str) -> DataFrame:
    return staged_star.staged_songs(staged_star.staging_songs(_catalog(spark, folder)))


def staged_artists(spark: SparkSession, folder: str) -> DataFrame:
    return staged_star.staged_artists(staged_star.staging_songs(_catalog(spark, folder)))


def staged_users(spark: SparkSession, folder: str) -> DataFrame:
    return staged_star.staged_users(staged_star.staging_events(_log(spark, folder)))


def staged_time(spark: SparkSession, folder: str) -> DataFrame:
    return staged_star.staged_time(staged_star.staging_events(_log(spark, folder)))


def staged_songplays(spark: SparkSession, folder: str) -> DataFrame:
    return staged_star.staged_songplays(
        staged_star.staging_events(_log(spark, folder)), staged_star.staging_songs(_catalog(spark, folder))
    )


def _staged_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return staged_star.build_staged_tables(_log(spark, folder), _catalog(spark, folder))


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Not-empty gate over the staged star tables; raises after reporting."""
    from dimloom.operators.quality import gate

    report, _, _ = staged_star.staged_checks(spark, _staged_tables(spark, folder))
    return gate(report)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL report of the staged star tables; only tables that pass are written."""
    from dimloom.operators.quality import write_if_not_null

    report = write_if_not_null(_staged_tables(spark, folder), staged_star.REQUIRED, new_run_dir(spark, "check_not_null"))
    return report.drop("written")


def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys of the staged star, as reported by the load that stored it.

    The star is built only if neither ``staged_star_load`` nor this check has run since the raw files changed.
    """
    kept = _kept_folder(spark, folder, "staged_keys", "activity_log", "song_files")
    path = _complete_run(spark, kept)
    if path is None:
        _, _, report = staged_star.staged_checks(spark, _staged_tables(spark, folder))
        path = write_parquet(report, f"{kept}/{uuid4().hex}")
    return spark.read.parquet(path)


def staged_star_load(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "staged_star_load")
    db = "staged_" + run.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{run}'")
    kept = _kept_folder(spark, folder, "staged_keys", "activity_log", "song_files")
    counts, _, keys = staged_star.staged_star_load(spark, _log(spark, folder), _catalog(spark, folder), db)
    write_parquet(keys, f"{kept}/{uuid4().hex}")
    return counts


def erase_listeners(spark: SparkSession, folder: str, user_ids: list[int] | None = None) -> DataFrame:
    """Store the raw events and the lake tables without some listeners, by default those who cancelled."""
    log = _log(spark, folder)
    if user_ids is None:
        listeners = erasure.cancelled_listeners(log)
    else:
        listeners = spark.createDataFrame([(i,) for i in set(user_ids)], "user_id int")
    events = read_table(spark, folder, "event_csv")
    return erasure.erase_listeners(log, events, _catalog(spark, folder), listeners, new_run_dir(spark, "erase_listeners"))


# ---------------------------------------------------------------- hourly star


def hourly_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the plays whose playid is not stored yet (here: an empty table).

    The hour-partitioned layout that lets repeated hourly runs read only the
    hours they touch belongs to ``hourly_star_load`` and ``hourly_backfill``.
    """
    empty = spark.createDataFrame([], hourly_star.EMPTY_TABLES["songplays"])
    fact = hourly_star.load_songplays(empty, _log(spark, folder), _catalog(spark, folder))
    return _store(spark, "songplays", fact)


def hourly_users(spark: SparkSession, folder: str) -> DataFrame:
    """Replaces the stored rows of listeners who played (here: in an empty table)."""
    empty = spark.createDataFrame([], hourly_star.EMPTY_TABLES["users"])
    return _store(spark, "users", hourly_star.load_users(empty, _log(spark, folder)))


def hourly_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts new song ids into an empty stored table, keeping stored rows."""
    empty = spark.createDataFrame([], hourly_star.EMPTY_TABLES["songs"])
    songs = hourly_star.load_new_keys(empty, hourly_star.hourly_songs(_catalog(spark, folder)), "songid")
    return _store(spark, "songs", songs)


def hourly_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts new artist ids into an empty stored table, keeping stored rows."""
    empty = spark.createDataFrame([], hourly_star.EMPTY_TABLES["artists"])
    artists = hourly_star.load_new_keys(empty, hourly_star.hourly_artists(_catalog(spark, folder)), "artistid")
    return _store(spark, "artists", artists)


def hourly_time(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_star.hourly_time(hourly_star.hourly_songplays(_log(spark, folder), _catalog(spark, folder)))


def hourly_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """One run of the hourly job over the whole log."""
    run = new_run_dir(spark, "hourly_star_load")
    return hourly_star.hourly_star_load(spark, _log(spark, folder), _catalog(spark, folder), run)


def hourly_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the whole log span in two overlapping intervals, the later
    half first, so some hours are loaded twice and out of order."""
    log = _log(spark, folder)
    bounds = log.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz, plays bigint")
    hour = 3_600_000
    lo = datetime.fromtimestamp((bounds["lo"] // hour) * hour / 1000, tz=timezone.utc)
    hi = datetime.fromtimestamp((bounds["hi"] // hour + 1) * hour / 1000, tz=timezone.utc)
    mid = lo + (hi - lo) / 2
    mid = mid.replace(minute=0, second=0, microsecond=0)
    path = new_run_dir(spark, "hourly_backfill") + "/songplays"
    catalog = _catalog(spark, folder)
    hourly_star.hourly_backfill(spark, log, catalog, path, mid, hi)
    hourly_star.hourly_backfill(spark, log, catalog, path, lo, mid + timedelta(days=1))
    return hourly_star.hourly_counts(spark, path)


# ---------------------------------------------------------------- reports


def unmatched_songs(spark: SparkSession, folder: str) -> DataFrame:
    return music_reports.unmatched_songs(_log(spark, folder), _catalog(spark, folder))


def conflicting_song_records(spark: SparkSession, folder: str) -> DataFrame:
    return music_reports.conflicting_song_records(_catalog(spark, folder))


def artist_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return music_reports.artist_name_conflicts(_catalog(spark, folder))


def late_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return music_reports.late_log_lines(_log(spark, folder))


def source_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    return music_reports.source_file_counts(
        {
            "song_data": (_catalog(spark, folder), "file_path"),
            "log_data": (_log(spark, folder), "log_file"),
            "event_data": (read_table(spark, folder, "event_csv"), "csv_file"),
        }
    )


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return music_reports.preview_rows(_catalog(spark, folder), n)


# ---------------------------------------------------------------- lookup tables


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_csv")


def _typed_events(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.typed_events(lookups.consolidate_events(_events(spark, folder), with_arrival=True))


def consolidate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the consolidated CSV, report its number of data rows in ``report``, and return what was written."""
    run = new_run_dir(spark, "consolidate_events")
    path, seen = f"{run}/consolidated_events", Observation()
    events = lookups.consolidate_events(_events(spark, folder)).observe(seen, F.count(F.lit(1)).alias("data_rows"))
    write_csv_quoted(events, path, single_file=False)
    write_parquet(spark.createDataFrame([(seen.get["data_rows"],)], "data_rows bigint"), f"{run}/report")
    return (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(", ".join(f"`{c}` string" for c in lookups.CONSOLIDATED_COLUMNS))
        .csv(path)
        .na.fill("")
    )


def plays_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sorted by session then item, for key lookups."""
    table = lookups.plays_by_session(_typed_events(spark, folder))
    return _store(spark, "plays_by_session", table, clustered=lookups.LAYOUTS["plays_by_session"])


def plays_by_user_session(spark: SparkSession, folder: str) -> DataFrame:
    """Stored range-partitioned by user and session, sorted by item."""
    table = lookups.plays_by_user_session(_typed_events(spark, folder))
    return _store(spark, "plays_by_user_session", table, clustered=lookups.LAYOUTS["plays_by_user_session"])


def listeners_by_song(spark: SparkSession, folder: str) -> DataFrame:
    """Stored range-partitioned by song, sorted by user id."""
    table = lookups.listeners_by_song(_typed_events(spark, folder))
    return _store(spark, "listeners_by_song", table, clustered=lookups.LAYOUTS["listeners_by_song"])


def _stored_lookup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A lookup table over the events in ``folder``, stored for all later lookups.

    It is built when none is stored for the event files as they are now, so a lookup reads the
    raw events only after they have changed.
    """
    kept = _kept_folder(spark, folder, f"lookups/{name}", "event_csv")
    path = _complete_run(spark, kept)
    if path is None:
        path = f"{kept}/{uuid4().hex}"
        build = getattr(lookups, name)
        write_clustered(build(_typed_events(spark, folder), with_writes=True), path, *lookups.LAYOUTS[name])
    return spark.read.parquet(path)


def lookup_session_item(spark: SparkSession, folder: str, session: int | None = None, item: int | None = None) -> DataFrame:
    """What was heard at one session and item; by default the pair written most often."""
    table = _stored_lookup(spark, folder, "plays_by_session")
    if session is None or item is None:
        busiest = table.orderBy(F.desc("writes"), "sessionId", "itemInSession").select("sessionId", "itemInSession").first()
        session, item = busiest or (None, None)
    return lookups.lookup_session_item(table, session, item)


def lookup_session_playlist(spark: SparkSession, folder: str, user: int | None = None, session: int | None = None) -> DataFrame:
    """Playlist of one user session; by default the longest one."""
    table = _stored_lookup(spark, folder, "plays_by_user_session")
    if user is None or session is None:
        longest = table.groupBy("userId", "sessionId").count().orderBy(F.desc("count"), "userId", "sessionId").first()
        user, session = longest[:2] if longest else (None, None)
    return lookups.lookup_session_playlist(table, user, session)


def lookup_song_listeners(spark: SparkSession, folder: str, title: str | None = None) -> DataFrame:
    """Listeners of one title; by default the title with the most listeners."""
    table = _stored_lookup(spark, folder, "listeners_by_song")
    if title is None:
        top = table.groupBy("song").count().orderBy(F.desc("count"), "song").first()
        title = top and top["song"]
    return lookups.lookup_song_listeners(table, title)


def lookup_tables_load(spark: SparkSession, folder: str) -> DataFrame:
    """Whole lookup job, with the three tables registered in a fresh database."""
    run = new_run_dir(spark, "lookup_tables_load")
    db = "lookups_" + run.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{run}/catalog'")
    return lookups.lookup_tables_load(spark, _events(spark, folder), run, db)


# ---------------------------------------------------------------- immigration


def _imm_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, folder, "immigration_records"),
        read_table(spark, folder, "airport_codes"),
        read_table(spark, folder, "us_city_demographics"),
        read_table(spark, folder, "city_temperatures"),
    )


def clean_immigration(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned arrivals; rows without a required code are stored apart."""
    clean, rejected = immigration.clean_immigration(read_table(spark, folder, "immigration_records"))
    _store(spark, "rejected_arrivals", rejected)
    return clean


def clean_airports(spark: SparkSession, folder: str) -> DataFrame:
    return immigration.clean_airports(read_table(spark, folder, "airport_codes"))


def clean_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return immigration.clean_demographics(read_table(spark, folder, "us_city_demographics"))


def clean_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    return immigration.clean_temperatures(read_table(spark, folder, "city_temperatures"))


def _model_table(spark: SparkSession, folder: str, builder: str) -> DataFrame:
    """Build one model table, write it with its layout, return the stored rows."""
    tables, _ = immigration.build_model(*_imm_inputs(spark, folder))
    one = {builder: tables[builder]}
    paths = immigration.write_model(one, new_run_dir(spark, builder))
    return immigration.read_model(spark, one, paths)[immigration.TABLES[builder][0]]


def immigrant_details(spark: SparkSession, folder: str) -> DataFrame:
    return _model_table(spark, folder, "immigrant_details")


def airline_dim(spark: SparkSession, folder: str) -> DataFrame:
    return _model_table(spark, folder, "airline_dim")


def trip_fact(spark: SparkSession, folder: str) -> DataFrame:
    return _model_table(spark, folder, "trip_fact")


def airport_dim(spark: SparkSession, folder: str) -> DataFrame:
    return _model_table(spark, folder, "airport_dim")


def temperature_dim(spark: SparkSession, folder: str) -> DataFrame:
    return _model_table(spark, folder, "temperature_dim")


def temperature_time(spark: SparkSession, folder: str) -> DataFrame:
    return _model_table(spark, folder, "temperature_time")


def population_details(spark: SparkSession, folder: str) -> DataFrame:
    return _model_table(spark, folder, "population_details")


def demographic_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _model_table(spark, folder, "demographic_summary")


def arrivals_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals per destination state, against the residents of its cities."""
    return immigration.arrivals_by_state(
        read_table(spark, folder, "immigration_records"), read_table(spark, folder, "us_city_demographics")
    )


def overstays_by_citizenship(spark: SparkSession, folder: str) -> DataFrame:
    """Length of stay and late departures per citizenship and visa purpose."""
    return immigration.overstays_by_citizenship(read_table(spark, folder, "immigration_records"))


def linked_trip_load(spark: SparkSession, folder: str) -> DataFrame:
    """Trips joined to the traveller, airline and date tables that they refer to."""
    clean = immigration.clean_immigration(read_table(spark, folder, "immigration_records"))[0]
    return immigration.linked_trips(spark, clean, new_run_dir(spark, "linked_trip_load"))


def immigration_load(spark: SparkSession, folder: str) -> DataFrame:
    shapes, _ = immigration.immigration_load(spark, *_imm_inputs(spark, folder), new_run_dir(spark, "immigration_load"))
    return shapes


def _model(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The model's tables by stored name, not written: reports need their types and row counts only."""
    tables, _ = immigration.build_model(*_imm_inputs(spark, folder))
    return {immigration.TABLES[builder][0]: table for builder, table in tables.items()}


def report_schemas(spark: SparkSession, folder: str) -> DataFrame:
    return immigration.report_schemas(_model(spark, folder))


def report_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return immigration.report_shapes(_model(spark, folder))


def check_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    from dimloom.operators.quality import check_source_counts as reconcile

    rec, air, demo, temp = _imm_inputs(spark, folder)
    return reconcile(
        [
            ("immigration_records", rec, "clean_immigration", immigration.clean_immigration(rec)[0]),
            ("airport_codes", air, "clean_airports", immigration.clean_airports(air)),
            ("us_city_demographics", demo, "clean_demographics", immigration.clean_demographics(demo)),
            ("city_temperatures", temp, "clean_temperatures", immigration.clean_temperatures(temp)),
        ]
    )


def immigration_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load cleaned arrivals month by month (the first month twice)."""
    clean = immigration.clean_immigration(read_table(spark, folder, "immigration_records"))[0]
    months = sorted(r[0] for r in clean.select("immig_month").distinct().collect())
    path = new_run_dir(spark, "immigration_refresh") + "/immigrant_details"
    for m in months[:1] + months:
        immigration.refresh_immigrants(spark, path, clean.where(F.col("immig_month") == m))
    return immigration.read_immigrants(spark, path)


# ---------------------------------------------------------------- profiling

RAW_TABLES = [
    "activity_log", "event_csv", "song_files", "immigration_records",
    "airport_codes", "us_city_demographics", "city_temperatures",
]


def profile_shape(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Shape of one raw table, by default of each."""
    out = None
    for name in [table] if table else RAW_TABLES:
        part = prof.profile_shape(read_table(spark, folder, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def profile_columns(spark: SparkSession, folder: str, table: str = "immigration_records") -> DataFrame:
    return prof.profile_columns(read_table(spark, folder, table))


def profile_nulls(spark: SparkSession, folder: str, table: str = "immigration_records") -> DataFrame:
    return prof.profile_nulls(read_table(spark, folder, table))


def profile_numeric(spark: SparkSession, folder: str, table: str = "immigration_records") -> DataFrame:
    return prof.profile_numeric(read_table(spark, folder, table))


def profile_numeric_approx(spark: SparkSession, folder: str, table: str = "immigration_records") -> DataFrame:
    return prof.profile_numeric(read_table(spark, folder, table), approximate=True)


def profile_duplicates(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Repeated rows of one raw table, by default of each (the saved row index ignored)."""
    out = None
    for name in [table] if table else RAW_TABLES:
        ignore = ["_c0"] if name == "immigration_records" else None
        part = prof.profile_duplicates(read_table(spark, folder, name), name, ignore)
        out = part if out is None else out.unionByName(part)
    return out


def flag_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return _flag_duplicates(read_table(spark, folder, "airport_codes"))


def distinct_values(spark: SparkSession, folder: str, table: str = "immigration_records", column: str = "i94port") -> DataFrame:
    return prof.distinct_values(read_table(spark, folder, table), column)


_TEMP_NUMERIC = ["AverageTemperature", "AverageTemperatureUncertainty"]
_TEMP_TEXT = ["dt", "City", "Country", "Latitude", "Longitude"]


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    return prof.impute_median(read_table(spark, folder, "city_temperatures"), _TEMP_NUMERIC, _TEMP_TEXT)


def impute_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    return prof.impute_median(read_table(spark, folder, "city_temperatures"), _TEMP_NUMERIC, _TEMP_TEXT, approximate=True)


# ---------------------------------------------------------------- publishing


def publish_to_database(spark: SparkSession, folder: str, url: str | None = None, connections: int = 4) -> DataFrame:
    """Publish the keyed star tables over JDBC and read back their row counts.

    ``connections`` is what the target database can take at once.

    By default the target is an in-memory Derby database inside the Spark
    JVM (no server). Keys are declared on the target tables, so the database
    itself rejects a repeated key.
    """
    from dimloom.operators.sinks import execute_jdbc, write_jdbc

    run = new_run_dir(spark, "publish_to_database")
    url = url or f"jdbc:derby:memory:{run.rsplit('-', 1)[-1]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if url.startswith("jdbc:derby") else {}
    cat = _catalog(spark, folder)
    log = _log(spark, folder)
    songs, artists = keyed_star.keyed_songs(cat), keyed_star.keyed_artists(cat)
    tables = {
        "songs": songs,
        "artists": artists,
        "users": keyed_star.keyed_users(log),
        "time": keyed_star.keyed_time(log),
        "songplays": keyed_star.keyed_songplays(log, songs, artists),
    }
    # Nullable text is CLOB: the writer binds NULL text as CLOB for this
    # database, which it cannot store into VARCHAR. Keys stay VARCHAR.
    types = {
        "songs": "song_id VARCHAR(64) NOT NULL PRIMARY KEY, title CLOB, artist_id CLOB, year INTEGER, duration DOUBLE",
        "artists": "artist_id VARCHAR(64) NOT NULL PRIMARY KEY, artist_name CLOB, artist_location CLOB, "
        "artist_latitude DOUBLE, artist_longitude DOUBLE",
        "users": "user_id INTEGER NOT NULL PRIMARY KEY, first_name CLOB, last_name CLOB, gender CLOB, level CLOB",
        "time": "start_time TIMESTAMP NOT NULL PRIMARY KEY, hour INTEGER, day INTEGER, week INTEGER, month INTEGER, year INTEGER, weekday INTEGER",
        "songplays": "songplay_id BIGINT NOT NULL PRIMARY KEY, start_time TIMESTAMP NOT NULL, user_id INTEGER NOT NULL, level CLOB, "
        "song_id CLOB, artist_id CLOB, session_id INTEGER, location CLOB, user_agent CLOB",
    }
    out = []
    for name, df in tables.items():
        # Column names are quoted, as the JDBC writer quotes them (and some,
        # like year and month, are reserved words in SQL databases).
        cols = ", ".join('"' + c.strip().split(" ", 1)[0] + '" ' + c.strip().split(" ", 1)[1] for c in types[name].split(","))
        execute_jdbc(spark, url, f"CREATE TABLE {name} ({cols})", props)
        write_jdbc(df, url, name, props, mode="append", batch_size=1000, partitions=connections)
        back = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {name}) t", properties=props).first()[0]
        out.append((name, int(back)))
    return spark.createDataFrame(out, "table_name string, row_count bigint")
