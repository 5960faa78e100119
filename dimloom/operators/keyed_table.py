"""A keyed Parquet table that is changed in place of being rewritten.

Rows lie in buckets by a hash of their key. A merge reads and writes only the buckets that hold a key of
its batch; all others stay as they are. New contents go to new folders, and a small list of the folders
in force is written last. Readers therefore see a merge as a whole or not at all, an interrupted one leaves
the table as it was, and every earlier version can still be read.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.workspace import child_names, path_exists

BUCKET = "_bucket"


class KeyedTable:
    """The table at ``path`` with the columns ``schema`` (Spark DDL), one row for each value of ``keys``.

    ``buckets`` is fixed when the table is first written. Enough of them keep one bucket within a few
    hundred megabytes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], buckets: int = 64):
        self.spark, self.path, self.schema, self.keys, self.buckets = spark, path.rstrip("/"), schema, keys, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def versions(self) -> list[int]:
        """The numbers of all complete merges, ascending."""
        lists = f"{self.path}/versions"
        return sorted(int(n) for n in child_names(self.spark, lists) if path_exists(self.spark, f"{lists}/{n}/_SUCCESS"))

    def folders(self, version: int | None = None) -> dict[int, str]:
        """The folder of every filled bucket, as of ``version``, by default the latest."""
        known = self.versions()
        if not known:
            return {}
        (text,) = self.spark.read.text(f"{self.path}/versions/{known[-1] if version is None else version}").first()
        stored = json.loads(text)
        if stored["buckets"] != self.buckets:
            raise ValueError(f"the table at {self.path} has {stored['buckets']} buckets, not {self.buckets}")
        return {int(bucket): folder for bucket, folder in stored["folders"].items()}

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{f}" for f in folders))

    def read(self, version: int | None = None) -> DataFrame:
        """All rows, as of ``version``, by default the latest."""
        return self._rows(list(self.folders(version).values()))

    def merge(self, batch: DataFrame, merged: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Replace the buckets that hold keys of ``batch``; returns their numbers.

        ``merged`` is given the stored rows of these buckets and returns what they shall hold. At most
        one merge runs at a time: of two that start from the same version, the second fails.
        """
        touched = sorted(b for (b,) in batch.select(self._bucket()).distinct().collect())
        if not touched:
            return []
        now = self.folders()
        number = max(map(int, (*child_names(self.spark, f"{self.path}/data"), *child_names(self.spark, f"{self.path}/versions"))), default=0) + 1
        rows = merged(self._rows([now[b] for b in touched if b in now]))
        written = f"data/{number}"
        rows.withColumn(BUCKET, self._bucket()).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{self.path}/{written}")
        filled = {int(n.split("=")[1]): f"{written}/{n}" for n in child_names(self.spark, f"{self.path}/{written}") if "=" in n}
        if not filled.keys() <= set(touched):
            raise ValueError("a merge returned rows of buckets that its batch does not touch")
        folders = {b: f for b, f in now.items() if b not in touched} | filled
        text = json.dumps({"buckets": self.buckets, "folders": folders})
        self.spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{self.path}/versions/{number}")
        return touched
