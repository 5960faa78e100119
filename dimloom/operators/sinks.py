"""Writers and table management.

Partitioned writes first rebalance rows on the partition columns
(``REBALANCE`` hint): each output partition is then written by a few tasks
instead of by every task, which avoids a flood of small files, and adaptive
execution splits a partition that is too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Smallest partition adaptive execution may merge shuffle output into before a
# partitioned write. At scale the merge target is set by the data volume and the
# advisory size, so this only stops tiny writes of many partition folders from
# being merged into a single writer task.
WRITE_MIN_PARTITION = "16KB"
_MIN_PARTITION_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


LOOKUP_ROW_GROUP = 16 << 20
"""Bytes of a row group in tables laid out for key lookups."""


@contextmanager
def small_write_partitions(spark: SparkSession) -> Iterator[None]:
    """Within the block, let adaptive execution keep small shuffle partitions
    apart before a partitioned write (see ``WRITE_MIN_PARTITION``); the
    session's own setting is restored afterwards."""
    old = spark.conf.get(_MIN_PARTITION_KEY, None)
    spark.conf.set(_MIN_PARTITION_KEY, WRITE_MIN_PARTITION)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(_MIN_PARTITION_KEY)
        else:
            spark.conf.set(_MIN_PARTITION_KEY, old)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a Parquet dataset; by default fail if ``path`` exists."""
    df.write.mode(mode).parquet(path)
    return path


def write_partitioned(
    df: DataFrame, path: str, partition_by: list[str], mode: str = "errorifexists", written: Observation | None = None
) -> str:
    """Write Parquet partitioned by ``partition_by``; by default fail if ``path`` exists.

    ``written`` is told the number of ``rows``, so that nobody has to list many folders to count them.
    """
    rows = df.hint("rebalance", *partition_by)
    if written is not None:
        rows = rows.observe(written, F.count(F.lit(1)).alias("rows"))
    with small_write_partitions(df.sparkSession):
        rows.write.mode(mode).partitionBy(*partition_by).parquet(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    with small_write_partitions(df.sparkSession):
        (
            df.hint("rebalance", *partition_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )
    return path


def write_csv_quoted(df: DataFrame, path: str, single_file: bool = True) -> str:
    """CSV with a header and every field quoted; quotes are doubled, spaces kept.

    ``single_file`` writes one output file: the consolidated file of a lookup
    job is one file by definition. ``repartition(1)`` (not ``coalesce``)
    keeps the upstream work parallel; only the final write is one task.
    """
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", "true")
        .option("quoteAll", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .csv(path)
    )
    return path


def write_clustered(
    df: DataFrame, path: str, partition_key: list[str], clustering: list[str], mode: str = "errorifexists"
) -> str:
    """Lay a table out for key lookups: rows range-partitioned and sorted by
    partition then clustering key, so Parquet min/max statistics let a point
    query skip almost every row group. The ranges include the clustering key, so
    a partition key with many rows is written by several tasks. Row groups are small, and
    Bloom filters of the partition key rule out most of those whose range holds a key
    that they lack."""
    sorted_rows = df.repartitionByRange(*partition_key, *clustering).sortWithinPartitions(*partition_key, *clustering)
    filters = {f"parquet.bloom.filter.enabled#{c}": "true" for c in partition_key}
    sorted_rows.write.mode(mode).options(**filters, **{"parquet.block.size": LOOKUP_ROW_GROUP}).parquet(path)
    return path


def create_tables(spark: SparkSession, database: str, ddl: dict[str, str], location_root: str) -> None:
    """Create each table ``name`` with its column list (Spark DDL) as an
    external Parquet table at ``location_root/name``; ``location_root``
    should be a fresh folder (see ``workspace.new_run_dir``)."""
    for name, columns in ddl.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet "
            f"LOCATION '{location_root.rstrip('/')}/{name}'"
        )


def drop_tables(spark: SparkSession, database: str, names: list[str]) -> None:
    """Drop each table if it exists (for external tables, the catalog entry only)."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "append",
    batch_size: int = 1000,
    partitions: int | None = None,
) -> None:
    """Publish a table to a relational database over JDBC, in batches per task.

    ``partitions`` caps the number of concurrent connections; the rows are
    still computed with full parallelism and shuffled into that many writers.
    """
    out = df.repartition(partitions) if partitions else df
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out.write.jdbc(url, table, mode=mode, properties=props)


def execute_jdbc(spark: SparkSession, url: str, statement: str, properties: dict[str, str] | None = None) -> None:
    """Run one DDL statement on the target database (for keys and constraints,
    which the JDBC writer does not declare)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    if "driver" in (properties or {}):
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(statement)
        stmt.close()
    finally:
        conn.close()
