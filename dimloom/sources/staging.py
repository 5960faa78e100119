"""Bulk staging loads of JSON into typed warehouse tables.

Two mapping modes, as a warehouse bulk loader offers them:

* by key name (``stage_json_auto``): each column takes the key of the same
  name, extra keys are ignored and missing keys are NULL;
* by path list (``stage_json_paths``): the i-th column takes the value at the
  i-th JSON path, whatever the key is called.

Both then apply the load rules of ``apply_load_rules``: blank text becomes
NULL and text is cut to its column width in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.functions.text import blank_to_null, truncate_to_width


def apply_load_rules(df: DataFrame, widths: dict[str, int], default_width: int | None = None) -> DataFrame:
    """Blank text to NULL, then cut each text column to its byte width.

    ``widths`` maps column names to widths; other text columns take
    ``default_width`` (no cut when it is None).
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = blank_to_null(c)
            w = widths.get(f.name, default_width)
            if w is not None:
                c = truncate_to_width(c, w)
        out.append(c.alias(f.name))
    return df.select(*out)


def stage_json_auto(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    widths: dict[str, int] | None = None,
    default_width: int | None = None,
    one_object: bool = False,
) -> DataFrame:
    """Load JSON lines by key name into ``schema``, then apply the load rules.

    With ``one_object`` each file holds a single object, which may span lines.

    Keys are read as text and cast afterwards, so a number written as a
    quoted string still loads. Malformed JSON fails the load with an error
    that names the file.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    reader = spark.read.schema(as_text).option("mode", "FAILFAST").option("multiLine", one_object)
    raw = reader.option("recursiveFileLookup", "true").json(path)
    typed = raw.select(*[_cast_text(f) for f in schema.fields])
    return apply_load_rules(typed, widths or {}, default_width)


def stage_json_paths(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    json_paths: list[str],
    widths: dict[str, int] | None = None,
    default_width: int | None = None,
) -> DataFrame:
    """Load JSON lines by an ordered path list: column i takes ``json_paths[i]``.

    Paths match keys exactly, and a path without a key gives NULL. A line that is
    not valid JSON fails the load with an error that names its file.
    """
    if len(json_paths) != len(schema.fields):
        raise ValueError("one JSON path per column is required")
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    lines = lines.select("value", F.col("_metadata.file_path").alias("file")).where(F.trim("value") != "")
    invalid = F.raise_error(F.concat(F.lit("invalid JSON line in "), F.col("file")))
    lines = lines.select(F.coalesce(F.try_parse_json("value"), invalid.cast("variant")).alias("value"))
    v = F.col("value")
    cols = [
        F.try_variant_get(v, p, "string").alias(f.name) for p, f in zip(json_paths, schema.fields)
    ]
    typed = lines.select(*cols).select(*[_cast_text(f) for f in schema.fields])
    return apply_load_rules(typed, widths or {}, default_width)


def _cast_text(f: T.StructField):
    c = F.col(f"`{f.name}`")
    if isinstance(f.dataType, T.StringType):
        return c.alias(f.name)
    if isinstance(f.dataType, (T.IntegerType, T.LongType)):
        # '12', '12.0' and ' 12 ' all load as 12; other text is NULL. A double would round large numbers.
        return F.coalesce(c.try_cast(f.dataType), c.try_cast("decimal(38,10)").try_cast(f.dataType)).alias(f.name)
    return c.try_cast(f.dataType).alias(f.name)
