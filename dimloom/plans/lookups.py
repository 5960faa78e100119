"""Query-first lookup tables built from event CSV exports.

Each table is modelled for one question and keyed the way that question
looks rows up; a later write of the same key replaces the earlier one. The
event rows are first consolidated (rows with an empty artist dropped, eleven
columns kept as text), then typed: ids as INT and length as a 32-bit FLOAT,
where text that is not a number fails the job.

Arrival order of event rows: the CSV file, then ``ts``, ``sessionId`` and
``itemInSession`` as numbers, then the remaining columns ascending. The last
row in that order wins a key. The order travels with each row as a struct
(``_arrival``) so that merging batches in any order gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.numbers import parse_number
from dimloom.operators.columns import filter_non_empty, project_positions
from dimloom.sources.schemas import EVENT_CSV_COLUMNS
from dimloom.operators.merge import first_by_order
from dimloom.operators.quality import count_by_source
from dimloom.operators.sinks import write_clustered, write_csv_quoted
from dimloom.workspace import ensure_checkpoint_dir

CONSOLIDATED_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "sessionId", "song", "userId",
]
_OTHER_ORDER = [
    "artist", "auth", "firstName", "gender", "lastName", "length", "level", "location",
    "method", "page", "registration", "song", "status", "userId",
]

# Partition key and clustering key of each lookup table.
LAYOUTS = {
    "plays_by_session": (["sessionId"], ["itemInSession"]),
    "plays_by_user_session": (["userId", "sessionId"], ["itemInSession"]),
    "listeners_by_song": (["song"], ["userId"]),
}


def arrival(events: DataFrame) -> F.Column:
    """The arrival-order struct of an event CSV row."""
    return F.struct(
        F.col("csv_file").alias("f"),
        F.col("ts").cast("double").alias("ts"),
        F.col("sessionId").cast("double").alias("s"),
        F.col("itemInSession").cast("double").alias("i"),
        *[F.col(c).alias(f"r_{c}") for c in _OTHER_ORDER],
    )


# Positions, among the seventeen exported columns, of the eleven kept ones.
CONSOLIDATED_POSITIONS = [0, 2, 3, 4, 5, 6, 7, 8, 12, 13, 16]


def consolidate_events(events: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Rows with a non-empty artist, eleven text columns in order.

    The export is positional, so the kept columns are taken by position among
    the seventeen exported ones (the file name column is not one of them).
    """
    kept = filter_non_empty(events, "artist")
    if not with_arrival:
        return project_positions(kept.select(*EVENT_CSV_COLUMNS), CONSOLIDATED_POSITIONS, CONSOLIDATED_COLUMNS)
    exported = kept.select(*EVENT_CSV_COLUMNS, arrival(kept).alias("_arrival"))
    positions = [*CONSOLIDATED_POSITIONS, len(EVENT_CSV_COLUMNS)]
    return project_positions(exported, positions, [*CONSOLIDATED_COLUMNS, "_arrival"])


def typed_events(consolidated: DataFrame) -> DataFrame:
    """Consolidated rows with ids as INT and length as FLOAT (strict casts)."""
    return consolidated.withColumns(
        {
            "sessionId": parse_number("sessionId", "int"),
            "itemInSession": parse_number("itemInSession", "int"),
            "userId": parse_number("userId", "int"),
            "length": parse_number("length", "float"),
        }
    )


def _last_per_key(typed: DataFrame, keys: list[str], values: list[str], keep_arrival: bool, with_writes: bool) -> DataFrame:
    totals = {"writes": F.count(F.lit(1))} if with_writes else None
    out = first_by_order(typed, keys, ["_arrival"], [*values, "_arrival"], last=True, totals=totals)
    return out if keep_arrival else out.drop("_arrival")


# With ``with_writes``, each table also counts how many event rows wrote the key.


def plays_by_session(typed: DataFrame, keep_arrival: bool = False, with_writes: bool = False) -> DataFrame:
    """One row per (sessionId, itemInSession): artist, song, length of the last write."""
    return _last_per_key(typed, ["sessionId", "itemInSession"], ["artist", "song", "length"], keep_arrival, with_writes)


def plays_by_user_session(typed: DataFrame, keep_arrival: bool = False, with_writes: bool = False) -> DataFrame:
    """One row per (userId, sessionId, itemInSession)."""
    values = ["artist", "song", "firstName", "lastName"]
    return _last_per_key(typed, ["userId", "sessionId", "itemInSession"], values, keep_arrival, with_writes)


def listeners_by_song(typed: DataFrame, keep_arrival: bool = False, with_writes: bool = False) -> DataFrame:
    """One row per (song, userId); same-titled songs of different artists collapse."""
    return _last_per_key(typed, ["song", "userId"], ["firstName", "lastName"], keep_arrival, with_writes)


def lookup_session_item(table: DataFrame, session: int, item: int) -> DataFrame:
    """Artist, song and length at one session and item (at most one row)."""
    return table.where((F.col("sessionId") == session) & (F.col("itemInSession") == item)).select("artist", "song", "length")


def lookup_session_playlist(table: DataFrame, user: int, session: int) -> DataFrame:
    """Songs one user played in one session, in item order."""
    return (
        table.where((F.col("userId") == user) & (F.col("sessionId") == session))
        .select("itemInSession", "artist", "song", "firstName", "lastName")
        .orderBy("itemInSession")
    )


def lookup_song_listeners(table: DataFrame, title: str) -> DataFrame:
    """Every listener of one song title, in user id order."""
    return table.where(F.col("song") == title).select("userId", "firstName", "lastName").orderBy("userId")


def load_with_file_report(spark: SparkSession, events: DataFrame, out_dir: str) -> DataFrame:
    """Write the consolidated CSV and the three lookup tables below ``out_dir``
    and report what each event file supplied.

    ``csv_file``, ``data_rows`` in it, ``loaded_rows`` with an artist, and the rows of
    each lookup table whose values come from it.
    """
    ensure_checkpoint_dir(spark)
    base = out_dir.rstrip("/")
    write_csv_quoted(consolidate_events(events), f"{base}/consolidated_events", single_file=False)
    typed = typed_events(consolidate_events(events, with_arrival=True))
    sources = {"data_rows": events.select("csv_file"), "loaded_rows": filter_non_empty(events, "artist").select("csv_file")}
    for measure, build in (
        ("session_items", plays_by_session),
        ("user_session_items", plays_by_user_session),
        ("song_listeners", listeners_by_song),
    ):
        table = build(typed, keep_arrival=True).withColumn("csv_file", F.col("_arrival.f")).drop("_arrival").checkpoint()
        write_clustered(table.drop("csv_file"), f"{base}/{build.__name__}", *LAYOUTS[build.__name__])
        sources[measure] = table.select("csv_file")
    return count_by_source(sources, "csv_file")


def lookup_tables_load(spark: SparkSession, events: DataFrame, out_dir: str, database: str | None = None) -> DataFrame:
    """Whole lookup job: write the consolidated CSV, then the three key-sorted
    lookup tables (optionally registered in ``database``); return row counts."""
    ensure_checkpoint_dir(spark)
    base = out_dir.rstrip("/")
    consolidated = consolidate_events(events, with_arrival=True).checkpoint(eager=True)
    write_csv_quoted(consolidated.drop("_arrival"), f"{base}/consolidated_events", single_file=False)
    typed = typed_events(consolidated)
    builders = {
        "plays_by_session": plays_by_session,
        "plays_by_user_session": plays_by_user_session,
        "listeners_by_song": listeners_by_song,
    }
    counts = [("consolidated_events", consolidated)]
    for name, build in builders.items():
        part_key, clustering = LAYOUTS[name]
        path = f"{base}/{name}"
        write_clustered(build(typed), path, part_key, clustering)
        if database:
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
            spark.sql(f"CREATE TABLE `{database}`.`{name}` USING parquet LOCATION '{path}'")
        counts.append((name, spark.read.parquet(path)))
    out = None
    for name, df in counts:
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def drop_lookup_tables(spark: SparkSession, database: str) -> None:
    """Drop the three lookup tables from ``database`` (their files stay)."""
    for name in LAYOUTS:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
