"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits: each is the majority of that bit over the hashes of a
text's word shingles. Two fingerprints are linked when few bits differ. Documents
with equal fingerprints form one class, and only classes are compared:

1. With at most ``d`` differing bits and ``d + 2`` blocks of bits, two blocks agree
   at least, so classes meet under the value of every pair of blocks.
2. A table holds the distance of each fingerprint to many reference fingerprints.
   By the triangle inequality no linked pair differs by more than ``d`` in any
   coordinate, which discards most pairs; the others are compared bit by bit.
3. A group of classes hands on one link for each class that joins another, never
   all its pairs. Groups over a set size are dealt out as pairs of parts.

Words are runs of anything but ASCII white space, lower-cased in A-Z only. A text
with fewer words than a shingle has is one shingle; texts without words, null ones
included, have fingerprint zero and are linked like any others. Documents without
an id keep their fingerprint but have no component. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.components import connected_components
from dimloom.workspace import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Classes compared within one group; larger groups are dealt out in parts of this size.
GROUP_SIZE = 20_000
#: Distances are kept to this many reference fingerprints.
REFERENCES = 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    count, ones = len(words) - size + 1, np.zeros(64, np.int64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), ">u8", count)
    for part in np.split(hashes, range(1 << 15, count, 1 << 15)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def reference_fingerprints() -> list[int]:
    """Fixed fingerprints spread over the whole space, as signed numbers."""
    return [xxhash.xxh64_intdigest(str(i), HASH_SEED) - (1 << 63) for i in range(REFERENCES)]


def joined_classes(group: np.ndarray, prints: np.ndarray, near: np.ndarray, max_bits: int) -> np.ndarray:
    """For each row the first row of its own group that it is connected to.

    Rows are ordered by group and by ``near``, their distance to the first
    reference. Row ``i`` meets row ``i + lag`` for growing lags, until every pair
    left lies in two groups or too far apart in that distance.
    """
    table = np.bitwise_count(prints[:, None] ^ np.array(reference_fingerprints(), np.int64).view(np.uint64)).astype(np.int8)
    root = np.arange(len(prints))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    left = np.arange(len(prints))
    for lag in range(1, len(prints)):
        left = left[left + lag < len(prints)]
        left = left[(group[left] == group[left + lag]) & (near[left + lag] - near[left] <= max_bits)]
        if not len(left):
            break
        i = left[root[left] != root[left + lag]]
        i = i[np.abs(table[i] - table[i + lag]).max(axis=1, initial=0) <= max_bits]
        i = i[np.bitwise_count(prints[i] ^ prints[i + lag]) <= max_bits]
        for a, b in zip(i.tolist(), (i + lag).tolist()):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        if len(i):
            while (root[root] != root).any():
                root = root[root]
    return root


def class_links(classes: DataFrame, max_bits: int = MAX_BITS, group_size: int = GROUP_SIZE) -> DataFrame:
    """Links that connect all ``classes`` (``node``, ``fingerprint``) within ``max_bits`` of each other."""
    blocks = np.array_split(np.arange(64), max_bits + 2)
    masks = [sum(1 << int(i) for b in pair for i in b) for pair in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    kept = [F.struct(F.lit(i).cast("byte").alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)]
    meeting = classes.select("node", "fingerprint", F.inline(F.array(*kept)))
    groups = meeting.groupBy("mask", "bits").agg(F.count("*").alias("n")).where("n > 1")
    # Parts p and q of a large group meet in the pair (p, q); every row goes to all pairs that hold its part.
    parts = F.ceil(F.col("n") / group_size).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    dealt = (
        meeting.join(groups, ["mask", "bits"])
        .withColumns({"parts": parts, "own": own})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            F.xxhash64("mask", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"),
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(reference_fingerprints()[0]))).cast("int").alias("near"),
            "fingerprint",
            "node",
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare groups as they are complete; at most one group and one batch are held."""

        def linked(rows: pa.Table) -> pa.RecordBatch:
            group, near, prints, node = (c.to_numpy() for c in rows.columns)
            root = joined_classes(group, prints.view(np.uint64), near, max_bits)
            i = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(node[i]), pa.array(node[root[i]])], ["a", "b"])

        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held else rows
            group = held.column(0).to_numpy()
            ready = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if ready:
                yield linked(held.slice(0, ready))
                held = held.slice(ready)
        if held:
            yield linked(held)

    return dealt.repartition("meeting").sortWithinPartitions("meeting", "near").mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id reachable over links."""
    ensure_checkpoint_dir(documents.sparkSession)
    prints = fingerprints(documents, shingle_words).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null")
    joined = connected_components(class_links(classes, max_bits))
    named = classes.join(joined, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, with its own columns; documents without an id all stay.

    The one with the smallest id stays. Ids are taken to be unique: rows that share
    the smallest id of a group all stay.
    """
    groups = near_duplicates(documents, shingle_words, max_bits)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*(f"`{c}`" for c in documents.columns))
