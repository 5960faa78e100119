"""Binary statistical-package extracts (SAS transport or SAS7BDAT) to DataFrames.

The formats cannot be split, so the unit of parallelism is the file: the
file list becomes a DataFrame (the binary-file source lists and sizes files
without reading their content), is spread one file per task, and each task
streams its file in chunks with pandas' reader, so memory stays bounded by
the chunk size. Missing numbers become NULL and blank text becomes NULL
(the formats have no NULL text).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 28 fields of a monthly arrival extract, as the extracts store them:
# numbers as doubles, codes and dates-as-text as strings.
ARRIVAL_SCHEMA = T.StructType(
    [T.StructField(n, T.DoubleType()) for n in ["cicid", "i94yr", "i94mon", "i94cit", "i94res"]]
    + [T.StructField("i94port", T.StringType())]
    + [T.StructField(n, T.DoubleType()) for n in ["arrdate", "i94mode"]]
    + [T.StructField("i94addr", T.StringType())]
    + [T.StructField(n, T.DoubleType()) for n in ["depdate", "i94bir", "i94visa", "count"]]
    + [T.StructField(n, T.StringType()) for n in ["dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag"]]
    + [T.StructField("biryear", T.DoubleType())]
    + [T.StructField(n, T.StringType()) for n in ["dtaddto", "gender", "insnum", "airline"]]
    + [T.StructField("admnum", T.DoubleType())]
    + [T.StructField(n, T.StringType()) for n in ["fltno", "visatype"]]
)


def _open(path: str):
    """Open a Hadoop-style URI (file:, s3a:, hdfs:) for reading inside a task."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return fs.LocalFileSystem().open_input_file(path)
    filesystem, inner = fs.FileSystem.from_uri(path.replace("s3a://", "s3://"))
    return filesystem.open_input_file(inner)


# pandas' transport decoder has no case for an IBM zero (all bytes zero) and
# returns exactly 2**-260 for it; no arrival value is that small.
_IBM_ZERO_AS_DECODED = 2.0**-260


def _conform(chunk: pd.DataFrame, schema: T.StructType, transport: bool) -> pd.DataFrame:
    out = {}
    lower = {c.lower(): c for c in chunk.columns}
    for f in schema.fields:
        src = lower.get(f.name.lower())
        col = chunk[src] if src is not None else pd.Series([None] * len(chunk), index=chunk.index)
        if isinstance(f.dataType, T.StringType):
            col = col.map(lambda v: v.decode("utf-8") if isinstance(v, bytes) else v)
            col = col.where(col.map(lambda v: isinstance(v, str) and v.strip() != ""), None).astype(object)
        else:
            col = pd.to_numeric(col, errors="coerce")
            if transport:
                col = col.mask(col.abs() == _IBM_ZERO_AS_DECODED, 0.0)
        out[f.name] = col
    return pd.DataFrame(out)


def read_sas_partitions(paths: Iterator[pd.DataFrame], schema: T.StructType, fmt: str | None, chunk_rows: int):
    """mapInPandas body: stream every file of the partition in chunks."""
    for batch in paths:
        for path in batch["path"]:
            kind = fmt or ("xport" if path.lower().endswith(".xpt") else "sas7bdat")
            with _open(path) as handle:
                reader = pd.read_sas(handle, format=kind, chunksize=chunk_rows, encoding="utf-8")
                with reader:
                    for chunk in reader:
                        yield _conform(chunk, schema, kind == "xport")


def ingest_sas(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = ARRIVAL_SCHEMA,
    pattern: str = "*.xpt",
    fmt: str | None = None,
    chunk_rows: int = 100_000,
) -> DataFrame:
    """Records of every extract below ``folder`` matching ``pattern``.

    ``fmt`` is 'xport' or 'sas7bdat' (by default taken from the file name).
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path", "length")
    )
    n = max(1, files.count())
    # One file per task: extracts are not splittable.
    spread = files.repartitionByRange(n, "path").select("path")
    return spread.mapInPandas(lambda it: read_sas_partitions(it, schema, fmt, chunk_rows), schema)


def ingest_sas_to_parquet(spark: SparkSession, folder: str, out: str, **options) -> str:
    """Convert every extract below ``folder`` into one Parquet table at ``out``."""
    ingest_sas(spark, folder, **options).write.mode("errorifexists").parquet(out)
    return out
