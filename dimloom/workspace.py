"""Where jobs put their intermediate and output data.

Jobs that write tables or checkpoints need a folder every executor can
reach. On a cluster that is the shared folder named by the session's
``spark.checkpoint.dir`` setting; it is read from the session, never
invented here. Each run takes a fresh sub-folder so that runs never
overwrite or delete each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for job data, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder path for one run of ``job``."""
    return f"{shared_root(spark)}/dimloom/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can reach."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies in a folder, in any store that Spark can reach; none if it does not exist."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in store.listStatus(p)] if store.exists(p) else []


def content_mark(spark: SparkSession, path: str) -> str:
    """A mark that changes when files below ``path`` are added, removed or rewritten. No file is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    total = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    count, mark = files.agg(F.count(F.lit(1)), total).first()
    return f"{count}_{mark}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder of the session."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/rdd")
