"""The trie of conversations that begin alike, and how many words their shared openings save.

Every distinct sequence of first turns is a node; the conversations that start with it are its
members. The trie is peeled from its deepest ends. The last turns of a conversation that it shares with no other
come off at once, as nothing can merge there. From then on, level by level, the nodes
that end there meet those that survive from the level below: each survivor loses its last turn and goes
on as a part of its parent. Leaves and saved words travel upwards with it, so a node is complete when it is
found. All of this is grouped aggregates with a partial step in every task, so an opening shared by very many
conversations is not gathered in one place. Levels are stored as they are found; there are as many as
the most turns that two conversations share.

Turns are taken by ``turn``; equal or null turns follow by role and text, nulls first. Null roles and
texts count as empty and repeated rows are turns of their own. Rows without a conversation id form one
conversation, which counts as a member but has no id to report. Other input columns are ignored, and
without any conversation there is no node.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.workspace import new_run_dir

STEPS = "conv_id long, depth int, node binary, parent binary, words long, ended int"
NODES = "node binary, parent binary, depth int, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
ROOT = b"root"
IDS_AT_ONCE = 4096
"""Conversation ids are joined in stretches of so many numbers before a digest reads them."""


def _steps(turns: DataFrame) -> DataFrame:
    """One row per turn: the prefix that ends with it, as a 128-bit digest, and the prefix before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = None, object()
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != current:
                    if held:
                        done.append((*held, 1))
                    current, depth, node = conv_id, 0, ROOT
                elif held:
                    done.append((*held, 0))
                role, text = (role or "").encode(), (text or "").encode()
                parent, depth = node, depth + 1
                node = blake2b(b"%b%d %b%b" % (parent, len(role), role, text), digest_size=16).digest()
                held = conv_id, depth, node, parent, len(text.split())
            yield _batch(done)
        if held:
            yield _batch([(*held, 1)])

    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int32()]
    names = ["conv_id", "depth", "node", "parent", "words", "ended"]

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return (
        turns.selectExpr("cast(conv_id as long) conv_id", "turn", "coalesce(role, '') role", "coalesce(text, '') text")
        # Not by conv_id itself: Spark would leave the shuffle out after a union of tables dealt by
        # conv_id, whose partitions it may have merged differently.
        .repartition(F.xxhash64("conv_id"))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(run, STEPS)
    )


def _ends(ended: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: the digest of the ids of all conversations that end at a node.

    The ids are joined in short stretches first. A task then streams the stretches of a node in
    order, so it holds one batch of them, however many conversations are equal.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for node, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = node, sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield _batch(done)
        if digest:
            yield _batch([(current, digest.hexdigest())])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        nodes, digests = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])

    return (
        ended.groupBy("node", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("stretch"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "stretch")
        .select("node", "ids")
        .mapInArrow(run, "node binary, ends_sha256 string")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name further conversations in ``conv_id``, which have no turns if none are
    found; they are members of the root alone. The result has

    * ``conv_id``, the smallest member, and ``depth``, the number of turns, 0 at the root;
    * ``parent_conv_id``, the parent's ``conv_id`` (null at the root);
    * ``n_convs``, the members, and ``n_children``;
    * ``n_leaves``, the nodes without children in the subtree, the node itself included;
    * ``saved_tokens``, the words that need no second reading if every node of the subtree is read once;
    * ``ends_sha256``, a digest of the ids of the members that end here, ascending and joined by commas.
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "trie")
    _steps(turns).write.parquet(f"{folder}/steps")
    steps = spark.read.schema(STEPS).parquet(f"{folder}/steps")
    roots = steps.where("depth = 1").select("conv_id", F.lit(0).alias("ended"))
    if conversations is not None:
        named = conversations.selectExpr("cast(conv_id as long) conv_id").distinct()
        roots = roots.union(named.join(roots, "conv_id", "left_anti").withColumn("ended", F.lit(1)))
    roots = roots.select("conv_id", F.lit(0), F.lit(ROOT), F.lit(None).cast("binary"), F.lit(0).cast("long"), "ended")
    steps = steps.union(roots)

    found = steps.groupBy("node", "parent", "depth", "words")
    found = found.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("ended").alias("ended"))
    found.withColumn("alone", F.col("n_convs") == 1).write.partitionBy("alone").parquet(f"{folder}/found")
    found = spark.read.schema("node binary, parent binary, depth int, words long, conv_id long, n_convs long, ended long, alone boolean")
    found = found.parquet(f"{folder}/found")
    single = found.where("alone")
    tails = single.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("tails"))
    found.where("not alone").join(tails, "node", "left").na.fill(0, ["tails"]).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    below = spark.createDataFrame([], NODES)
    deepest = shared.agg(F.max("depth")).first()[0]
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        here = shared.where(F.col("depth") == depth)
        here = here.selectExpr("node", "parent", "conv_id", "n_convs", "tails n_children", "tails n_leaves", "(n_convs - 1) * words saved_tokens")
        risen = below.selectExpr("parent", "null", "null", "0", "1", "n_leaves", "saved_tokens")
        totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
        level = here.union(risen).groupBy("node").agg(F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), *totals)
        level = level.withColumns({"n_leaves": F.greatest("n_leaves", F.lit(1)), "depth": F.lit(depth)})
        level.write.parquet(f"{folder}/levels/{depth}")
        below = spark.read.schema(NODES).parquet(f"{folder}/levels/{depth}")

    nodes = single.selectExpr("node", "parent", "depth", "conv_id", "n_convs", "1 - ended n_children", "1L n_leaves", "0L saved_tokens")
    if deepest is not None:
        nodes = nodes.union(spark.read.schema(NODES).option("recursiveFileLookup", True).parquet(f"{folder}/levels"))
    parents = nodes.selectExpr("node parent", "conv_id parent_conv_id")
    return (
        nodes.join(parents, "parent", "left")
        .join(_ends(steps.where("ended = 1")), "node", "left")
        .select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
