"""Maintain the session lookup table from event CSV files as they arrive.

The table is stored merge-on-read: every micro-batch (one file) writes its
own rows, already reduced to the last write per (sessionId, itemInSession)
and carrying their arrival-order struct, to a folder named for the batch id.
Reading the table reduces all batch folders to the last write per key. So a
batch costs work proportional to its file, not to the table; a replayed
batch rewrites only its own folder; and batches merged in any order, or
twice, give the same table. ``compact`` folds the folders into one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.operators.merge import first_by_order
from dimloom.plans import lookups
from dimloom.sources.schemas import EVENT_CSV_COLUMNS
from dimloom.streaming.log_stream import ANY_AGE

KEY = ["sessionId", "itemInSession"]
TABLE_COLUMNS = ["sessionId", "itemInSession", "artist", "song", "length"]


def reduce_batch(batch: DataFrame) -> DataFrame:
    """Consolidate and type raw event rows; keep the last write per key."""
    typed = lookups.typed_events(lookups.consolidate_events(batch, with_arrival=True))
    return lookups.plays_by_session(typed, keep_arrival=True)


def merge_rows(rows: DataFrame) -> DataFrame:
    """Last write per key over rows that carry their arrival struct."""
    return first_by_order(rows, KEY, ["_arrival"], ["artist", "song", "length", "_arrival"], last=True)


def stream_plays_by_session(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    file_column_from_partition: bool = False,
) -> None:
    """Run the loader until every CSV file now in ``landing`` is merged.

    With ``file_column_from_partition`` the ``csv_file`` value comes from a
    ``csv_file=...`` folder name instead of the file path.
    """
    fields = [T.StructField(c, T.StringType()) for c in EVENT_CSV_COLUMNS]
    if file_column_from_partition:
        fields.append(T.StructField("csv_file", T.StringType()))
    stream = (
        spark.readStream.schema(T.StructType(fields))
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("maxFilesPerTrigger", 1)
        .option("maxFileAge", ANY_AGE)
        .csv(landing)
        .na.fill("", EVENT_CSV_COLUMNS)
    )
    if not file_column_from_partition:
        stream = stream.withColumn("csv_file", F.col("_metadata.file_path"))

    def load(batch: DataFrame, batch_id: int) -> None:
        reduce_batch(batch).write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    query = (
        stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current lookup table: last write per key over all batches."""
    rows = spark.read.parquet(table_path).drop("batch")
    return merge_rows(rows).select(*TABLE_COLUMNS)


def compact(spark: SparkSession, table_path: str, out_path: str) -> str:
    """Write the merged table (arrival structs kept) as one version at ``out_path``."""
    merge_rows(spark.read.parquet(table_path).drop("batch")).write.mode("errorifexists").parquet(out_path)
    return out_path
