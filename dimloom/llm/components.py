"""Connected components of a graph held in a DataFrame.

Two steps alternate until nothing changes: every node hands its larger
neighbours to its smallest one, then its smaller neighbours. Each step is a
grouped minimum and a join, both over parts of a node's links, so a node with very
many links is never gathered in one place. The number of steps grows with the
logarithm of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.workspace import ensure_checkpoint_dir


#: Most parts that the links of one node are dealt over.
PARTS = 256


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` (``node``, ``other``) with ``least``, the smallest other of each node.

    Each part of a node's links has its own minimum, and only these few rows meet by node.
    """
    links = links.withColumn("part", F.pmod(F.xxhash64("other"), F.lit(PARTS)))
    parts = links.groupBy("node", "part").agg(F.min("other").alias("least"))
    parts = parts.withColumn("least", F.min("least").over(Window.partitionBy("node")))
    return links.join(parts, ["node", "part"]).drop("part")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links``.

    ``links`` has two columns of node ids. Direction, repeats and nulls do not
    matter; a node linked to itself alone is left out.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    stars, known = stars.checkpoint(), None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()) != known:
        known = now
        if not now[0]:
            break
        both = stars.union(stars.select("component", "node")).toDF("node", "other")
        larger = _with_least(both).where("other > node").select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
        smaller = _with_least(larger)
        stars = smaller.select(F.col("other").alias("node"), F.col("least").alias("component")).where("node != component")
        least = larger.groupBy("node").agg(F.min("other").alias("component"))
        stars = stars.union(least).distinct().checkpoint()
    return stars
