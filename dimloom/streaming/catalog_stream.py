"""Keep the song and artist ids of stored plays right while the song catalog grows.

Plays are often logged before the file of their song arrives. They are stored and numbered
once, without ids. Each batch of catalog files then changes the stored songs and artists,
where the record with the smallest file path wins, and the ids of those plays whose
match has changed. Plays lie in buckets by title, artist name and length, so a batch
rewrites only the buckets that hold changed matches.

A batch stores the plays first and the songs and artists last. If it is interrupted, the
same files are offered again and lead to the same tables; so do files in another order, in
batches of another size, or offered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.operators.keyed_table import KeyedTable
from dimloom.operators.merge import first_by_order
from dimloom.operators.ordering import sequence_ids
from dimloom.plans import keyed_star
from dimloom.plans.activity import log_order, with_start_time
from dimloom.sources.schemas import SONG_SCHEMA
from dimloom.streaming.log_stream import ANY_AGE
from dimloom.workspace import ensure_checkpoint_dir

MATCH = ["song", "artist", "length"]
"""What a play and a catalog record must agree in."""
FILE = ", file_path STRING"
IDS = ["song_id", "artist_id"]
BATCH_BYTES = 256 << 20
"""Catalog files loaded at once by default: about a million records."""


class CatalogFact:
    """The stored songs, artists and plays below ``path``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        columns = {
            "songs": (keyed_star.SONGS_DDL + FILE, ["song_id"]),
            "artists": (keyed_star.ARTISTS_DDL + FILE, ["artist_id"]),
            "plays": (keyed_star.SONGPLAYS_DDL + ", song STRING, artist STRING, length DOUBLE", MATCH),
        }
        self.tables = {
            name: KeyedTable(spark, f"{path}/{name}", ddl.replace(" NOT NULL", ""), keys, buckets) for name, (ddl, keys) in columns.items()
        }

    def store_plays(self, log: DataFrame) -> None:
        """Number and store the plays of ``log`` without song ids, unless plays are stored already."""
        plays = self.tables["plays"]
        if not plays.versions():
            played = with_start_time(keyed_star.user_plays(log))
            rows = sequence_ids(played, log_order(log), "songplay_id").withColumns({c: F.lit(None).cast("string") for c in IDS})
            rows = keyed_star.fact_columns(rows, *MATCH)
            plays.merge(rows, lambda stored: rows)

    def add_files(self, records: DataFrame) -> None:
        """Merge catalog ``records`` (with ``file_path``) and correct the plays whose match they change."""
        records = records.checkpoint()  # opening many small files costs more than their contents, so it is done once
        before = {name: self.tables[name].read() for name in ("songs", "artists")}
        fresh, after = {}, {}
        for name, stored in before.items():
            required = " AND ".join(f"{c} IS NOT NULL" for c in keyed_star.REQUIRED[name])
            fresh[name] = records.where(required).select(*stored.columns)
            after[name] = self._first(name, stored, fresh[name])
        names = dict(zip(("title", "artist_name", "duration"), MATCH))
        old, new = (keyed_star.song_matches(**tables).withColumnsRenamed(names) for tables in (before, after))
        old = old.withColumnsRenamed({c: f"old_{c}" for c in IDS})
        changed = old.join(new, MATCH, "full").where("NOT (song_id <=> old_song_id AND artist_id <=> old_artist_id)")
        changed = changed.select(*MATCH, F.struct(*IDS).alias("now")).checkpoint()

        def corrected(stored: DataFrame) -> DataFrame:
            ids = {c: F.when(F.col("now").isNotNull(), F.col(f"now.{c}")).otherwise(F.col(c)) for c in IDS}
            return stored.join(changed, MATCH, "left").withColumns(ids).select(*stored.columns)

        self.tables["plays"].merge(changed, corrected)
        for name, rows in fresh.items():
            self.tables[name].merge(rows, lambda stored, name=name, rows=rows: self._first(name, stored, rows))

    def _first(self, name: str, stored: DataFrame, fresh: DataFrame) -> DataFrame:
        return first_by_order(stored.unionByName(fresh), self.tables[name].keys, ["file_path"]).select(*stored.columns)

    def read(self) -> DataFrame:
        """The fact as it is now."""
        return self.tables["plays"].read().drop(*MATCH)


def stream_catalog_songplays(
    spark: SparkSession, landing: str, fact: CatalogFact, checkpoint: str, files_per_batch: int | None = None, file_column_from_partition: bool = False
) -> None:
    """Load every catalog file now in ``landing`` that no earlier run has loaded.

    Files hold one JSON record each. With ``file_column_from_partition`` the ``file_path``
    value comes from a ``file_path=...`` folder name, or from a field of the record, instead of the file's own path.

    A batch of more than a few files touches every bucket of the stored tables. Small batches would rewrite
    these again and again, the more often the more files there are. By default a batch
    therefore takes all files that are there, up to ``BATCH_BYTES``.
    """
    schema = SONG_SCHEMA
    if file_column_from_partition:
        schema = T.StructType([*SONG_SCHEMA.fields, T.StructField("file_path", T.StringType())])
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}
    options = {**limit, "maxFileAge": ANY_AGE, "multiLine": True}
    stream = spark.readStream.schema(schema).options(**options).json(landing)
    if not file_column_from_partition:
        stream = stream.withColumn("file_path", F.col("_metadata.file_path"))
    load = stream.writeStream.foreachBatch(lambda batch, _: fact.add_files(batch))
    load.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
