"""Analytics and data-quality reports over the activity log and the catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.time import truncate_to_second
from dimloom.plans.activity import log_order, plays, with_user_id


def top_songs(fact: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The k songs with the most matched plays (ties by song id), with titles,
    artist names, plays and distinct listeners.

    Plays are counted per song with a partial aggregate; only the per-song
    counts are ranked, and ``orderBy().limit(k)`` runs as a per-task top-k
    followed by one small merge.
    """
    per_song = (
        fact.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
    )
    top = per_song.orderBy(F.desc("plays"), F.asc("song_id")).limit(k)
    named = (
        top.join(songs.select("song_id", "title", "artist_id"), "song_id", "left")
        .join(artists.select("artist_id", "artist_name"), "artist_id", "left")
    )
    w = Window.orderBy(F.desc("plays"), F.asc("song_id"))
    # The window runs over at most k rows.
    return named.select(
        F.row_number().over(w).cast("int").alias("rank"), "song_id", "title", "artist_name", "plays", "listeners"
    ).orderBy("rank")


def plays_by_period(fact: DataFrame, holidays: list[date] | None = None) -> DataFrame:
    """Plays, listeners and active days on holidays, weekends and weekdays."""
    d = F.to_date(F.col("start_time"))
    hol = [F.lit(h).cast("date") for h in (holidays or [])]
    period = F.when(d.isin(*hol), "holiday") if hol else None
    weekend = F.dayofweek(d).isin(1, 7)
    period = (period.when(weekend, "weekend") if period is not None else F.when(weekend, "weekend")).otherwise("weekday")
    return (
        fact.select(period.alias("period"), "user_id", d.alias("d"))
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"), F.count_distinct("d").alias("days"))
    )


def plays_by_hour(fact: DataFrame) -> DataFrame:
    """Plays and distinct listeners per UTC hour of day and subscription level."""
    return fact.groupBy(F.hour("start_time").alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def daily_activity(fact: DataFrame) -> DataFrame:
    """Per UTC day: plays, distinct listeners, and plays by paid listeners."""
    return fact.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
    )


def listener_level_changes(log: DataFrame, segment_ms: int = 86_400_000) -> DataFrame:
    """Listeners whose level changes between consecutive plays: first and last
    level, number of changes and number of plays.

    A listener's plays are split into time segments (a day by default), and
    consecutive plays are compared inside each segment with ``lag``; the
    segments are then stitched together by comparing each segment's first
    level with the previous segment's last level. So no task ever holds all
    plays of a listener, only one listener-day, and the stitching step sees
    one small row per listener-segment.
    """
    p = with_user_id(plays(log)).where(F.col("user_id").isNotNull())
    order = log_order(log)
    p = p.withColumn("_seg", F.floor(F.col("ts") / segment_ms).cast("long"))
    w = Window.partitionBy("user_id", "_seg").orderBy(*order)
    steps = p.select(
        "user_id",
        "_seg",
        "level",
        F.struct(*order).alias("_o"),
        F.when(F.lag("level").over(w).isNull(), 0)
        .when(F.lag("level").over(w) != F.col("level"), 1)
        .otherwise(0)
        .alias("_chg"),
    )
    segs = steps.groupBy("user_id", "_seg").agg(
        F.sum("_chg").alias("inner"),
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("_o", "level")).getField("level").alias("first_level"),
        F.max(F.struct("_o", "level")).getField("level").alias("last_level"),
    )
    ws = Window.partitionBy("user_id").orderBy("_seg")
    stitched = segs.select(
        "*",
        F.when(F.lag("last_level").over(ws).isNull(), 0)
        .when(F.lag("last_level").over(ws) != F.col("first_level"), 1)
        .otherwise(0)
        .alias("edge"),
    )
    per_user = stitched.groupBy("user_id").agg(
        F.min(F.struct("_seg", "first_level")).getField("first_level").alias("first_level"),
        F.max(F.struct("_seg", "last_level")).getField("last_level").alias("last_level"),
        (F.sum("inner") + F.sum("edge")).cast("long").alias("changes"),
        F.sum("n").cast("long").alias("plays"),
    )
    return per_user.where(F.col("changes") > 0)


def users_level_history(log: DataFrame, segment_ms: int = 86_400_000) -> DataFrame:
    """The periods in which each listener stayed on one level, numbered as versions.

    A first window compares plays inside one listener-day and keeps those that open
    the day or change the level. The second sees only these few rows per listener.
    """
    p = with_user_id(plays(log)).where(F.col("user_id").isNotNull())
    rows = p.select("user_id", "level", "ts", F.floor(F.col("ts") / segment_ms).alias("_seg"), F.struct(*log_order(log)).alias("_o"))

    def changes(df: DataFrame, *keys: str) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy("_o")
        opens = F.lag("_o").over(w).isNull() | ~F.lag("level").over(w).eqNullSafe(F.col("level"))
        return df.withColumn("_opens", opens).where("_opens").drop("_opens")

    w = Window.partitionBy("user_id").orderBy("_o")
    start = truncate_to_second("ts")
    return changes(changes(rows, "user_id", "_seg"), "user_id").select(
        "user_id",
        F.row_number().over(w).alias("version"),
        "level",
        start.alias("valid_from"),
        F.lead(start).over(w).alias("valid_to"),
    )


def related_songs(fact: DataFrame, n: int = 10) -> DataFrame:
    """For each song, the ``n`` songs that share most listening sessions with it.

    Each pair is counted once and then read in both directions; ties go to the
    smaller id.
    """
    heard = fact.where(F.col("song_id").isNotNull()).select("user_id", "session_id", "song_id").distinct()
    other = heard.withColumnRenamed("song_id", "related_song_id")
    pairs = (
        heard.join(other, ["user_id", "session_id"])
        .where(F.col("song_id") < F.col("related_song_id"))
        .groupBy("song_id", "related_song_id")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    ways = F.array(F.struct("song_id", "related_song_id"), F.struct(F.col("related_song_id").alias("song_id"), F.col("song_id").alias("related_song_id")))
    both = pairs.select(F.explode(ways).alias("p"), "sessions").select("p.*", "sessions")
    w = Window.partitionBy("song_id").orderBy(F.desc("sessions"), "related_song_id")
    return both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select("song_id", "rank", "related_song_id", "sessions")


def song_skips(fact: DataFrame, segment_ms: int = 86_400_000) -> DataFrame:
    """Per song: plays, those broken off by the listener's next play, and the seconds heard.

    ``fact`` has one row per play with ``user_id``, ``sessionId``, ``ts``, ``length`` and ``song_id``. The next
    play is the first with a later ``ts`` in the same session. It is looked for within
    the session's day, and only the last plays of a day look at the start of the next one, so a session
    without end is spread over many tasks.
    """
    day = ["user_id", "sessionId", "_day"]
    rows = fact.select("user_id", "sessionId", F.floor(F.col("ts") / segment_ms).alias("_day"), "ts", "length", "song_id")
    later = Window.partitionBy(*day).orderBy(F.desc("ts"))
    above = F.lag("ts").over(later)
    # Plays of one moment share their successor: the one that the first of them has.
    rows = rows.withColumn("_above", F.when(above > F.col("ts"), above)).withColumn("_next", F.last("_above", ignorenulls=True).over(later))
    starts = rows.groupBy(*day).agg(F.min("ts").alias("_start"))
    starts = starts.withColumn("_then", F.lead("_start").over(Window.partitionBy("user_id", "sessionId").orderBy("_day"))).drop("_start")
    same_day = [rows[c].eqNullSafe(starts[c]) for c in day]
    heard = (F.coalesce("_next", "_then") - F.col("ts")) / 1000
    plays_ = rows.join(starts, same_day).where("song_id is not null").select("song_id", "length", heard.alias("until"))
    skipped = F.coalesce(F.col("until") < F.col("length"), F.lit(False))
    return plays_.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(skipped).alias("skips"),
        F.sum(F.when(skipped, F.col("until")).otherwise(F.col("length"))).alias("seconds_heard"),
    )


def unmatched_songs(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """(song, artist) pairs played but absent from the catalog, with plays and
    distinct non-empty listener ids.

    Plays are first reduced per pair (map-side partial counts), then the
    anti join runs on the much smaller per-pair table.
    """
    p = plays(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    per_pair = p.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"),
    )
    known = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).distinct()
    return per_pair.join(known, ["song", "artist"], "left_anti")


def conflicting_song_records(catalog: DataFrame) -> DataFrame:
    """Song ids with two or more distinct (title, artist_id, year, duration) versions."""
    s = catalog.where(F.col("song_id").isNotNull())
    versions = s.groupBy("song_id", "title", "artist_id", "year", "duration").agg(F.count(F.lit(1)).alias("n"))
    per_song = versions.groupBy("song_id").agg(F.sum("n").cast("long").alias("records"), F.count(F.lit(1)).alias("versions"))
    return per_song.where(F.col("versions") >= 2)


def artist_name_conflicts(catalog: DataFrame) -> DataFrame:
    """Artist ids seen under two or more distinct names."""
    a = catalog.where(F.col("artist_id").isNotNull())
    names = a.groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("n"))
    per = names.groupBy("artist_id").agg(
        F.count("artist_name").alias("names"), F.sum("n").cast("long").alias("records")
    )
    return per.where(F.col("names") >= 2)


def late_log_lines(log: DataFrame) -> DataFrame:
    """Per log file: lines, late lines (file date after the event's UTC date)
    and the largest delay in days."""
    file_day = F.to_date(F.regexp_extract(F.col("log_file"), r".*(\d{4}-\d{2}-\d{2})", 1))
    event_day = F.to_date(F.timestamp_add("MILLISECOND", F.col("ts"), F.lit("1970-01-01").cast("timestamp_ntz")))
    delay = F.datediff(file_day, event_day)
    return (
        log.select("log_file", delay.alias("delay"))
        .groupBy("log_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("delay") > 0).alias("late_lines"),
            F.coalesce(F.max(F.when(F.col("delay") > 0, F.col("delay"))), F.lit(0)).cast("int").alias("max_delay_days"),
        )
    )


def source_file_counts(datasets: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """dataset, distinct files, records for each (DataFrame, file column)."""
    out = None
    for name, (df, file_col) in datasets.items():
        part = df.agg(F.count_distinct(F.col(file_col)).alias("files"), F.count(F.lit(1)).alias("records")).select(
            F.lit(name).alias("dataset"), "files", "records"
        )
        out = part if out is None else out.unionByName(part)
    return out


def preview_rows(catalog: DataFrame, n: int = 5) -> DataFrame:
    """The n records with the smallest file paths, in file path order."""
    return catalog.orderBy("file_path").limit(n)
