"""Near-duplicate embeddings by counted collisions of one-dimensional projections.

Vectors are projected on many random directions. Few vectors lie at the outer ends of
a direction, and a near duplicate of one that does mostly lies there too. The vectors
of a label that lie at the same two ends are sorted by a third direction, and each
looks at a window around its own value there. Pairs are counted over all such places,
and those that collide often enough are compared exactly.

The ends grow narrower as a label grows, so that about ``PLACE_SIZE`` vectors meet in
a place and the number of pairs grows in proportion to the vectors. The ends and the
number of directions come from a bounded sample of vectors, each paired with one made
to lie at the similarity limit: groups of directions are added until ``RECALL`` of
these pairs collide ``COLLISIONS`` times. Pairs above the limit collide more often.
With few dimensions, pairs at the limit may never lie at narrow ends together; the
ends are then widened until enough pairs collide.

Equal vectors of a label form one class and are compared once, and each counts as a
link of the others. Vectors link only within one label and one number of dimensions.
Vectors that are null, zero or hold nulls or non-finite numbers, and those without a
label, link with nothing. Ids are taken to be unique. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.components import connected_components
from dimloom.workspace import ensure_checkpoint_dir

SIMILARITY = 0.93
RECALL = 0.998
COLLISIONS = 3
#: Vectors in the sample that sets the projections.
SAMPLE = 2000
#: Vectors of the largest label that should meet at two ends, and the least share of vectors at an end.
PLACE_SIZE = 4
LEAST_SHARE = 2e-4
#: Ends of one group of directions at which a vector lies on average.
ENDS = 4
#: Most groups of directions, and those after which ends that are far too narrow are given up.
MOST_GROUPS = 200
TRIAL_GROUPS = 10


@dataclass(frozen=True)
class Projections:
    """Groups of ``width`` directions, the value from which an end starts, and half the width of a window."""

    dimensions: int
    width: int
    groups: int
    end: float
    window: float

    def group(self, number: int) -> np.ndarray:
        """The directions of one group; the same on every machine."""
        return _directions(self.dimensions, self.width, number)


def _directions(dimensions: int, width: int, number: int) -> np.ndarray:
    directions = np.random.default_rng([dimensions, number]).standard_normal((dimensions, width), np.float32)
    return directions / np.linalg.norm(directions, axis=0)


def _two_ends(at_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and both columns, first < second, of every two true values in a row."""
    row, column = np.nonzero(at_end)
    found, left = [(row[:0], column[:0], column[:0])], np.arange(len(row))
    for lag in range(1, at_end.shape[1]):
        left = left[left + lag < len(row)]
        left = left[row[left] == row[left + lag]]
        if not len(left):
            break
        found.append((row[left], column[left], column[left + lag]))
    return tuple(map(np.concatenate, zip(*found)))


def shared_places(a: np.ndarray, b: np.ndarray, end: float, window: float) -> np.ndarray:
    """How often each row of ``a`` collides with the same row of ``b``; both hold values on one group of directions."""
    row, i, j = _two_ends((np.minimum(np.abs(a), np.abs(b)) >= end) & (a * b > 0))
    third = (i + j) % a.shape[1]
    return np.bincount(row[np.abs(a[row, third] - b[row, third]) <= window], minlength=len(a))


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_projections(sample: np.ndarray, share: float, similarity: float = SIMILARITY) -> Projections:
    """Projections whose ends hold ``share`` of the vectors, or more if needed, and that find pairs at the similarity limit."""
    sample, n = _units(sample.astype(np.float64)), sample.shape[1]
    noise = np.random.default_rng(n).standard_normal(sample.shape)
    noise = _units(noise - (noise * sample).sum(axis=1, keepdims=True) * sample + 1e-12)
    partner = similarity * sample + np.sqrt(1 - similarity**2) * noise
    window = float(2 * np.sqrt(2 * (1 - similarity) / n))
    share = 0.5 if n == 1 else min(0.5, share)  # one dimension has no other ends: all values are equal but for their sign
    while True:
        width = int(np.ceil(ENDS / (2 * share)))
        some = sample[: max(100, 4_000_000 // width)]
        end = float(np.quantile(np.abs(some @ _directions(n, width, 0)), 1 - 2 * share)) if share < 0.5 else 0.0
        collisions, groups = np.zeros(len(sample)), 0
        while groups < MOST_GROUPS and (groups < TRIAL_GROUPS or collisions.mean() * MOST_GROUPS >= 3 * COLLISIONS * groups):
            directions = _directions(n, width, groups)
            for first in range(0, len(sample), 200):
                part = slice(first, first + 200)
                collisions[part] += shared_places(sample[part] @ directions, partner[part] @ directions, end, window)
            groups += 1
            if np.quantile(collisions, 1 - RECALL, method="lower") >= COLLISIONS:
                return Projections(n, width, groups, end, window)
        if share >= 0.5:
            raise ValueError(f"no projections of {n} dimensions find pairs of similarity {similarity}")
        share = min(0.5, 2 * share)


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _places(classes: DataFrame, projections: Projections) -> DataFrame:
    """One row for every two ends at which a class lies: ``place`` (label and ends), ``value`` on a third direction, ``node``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = projections.width
        for batch in batches:
            label, node = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            vectors = _units(_matrix(batch.column(2), projections.dimensions).astype(np.float64)).astype(np.float32)
            rows = max(1, 4_000_000 // width)
            for number in range(projections.groups):
                directions = projections.group(number)
                for first in range(0, len(vectors), rows):
                    values = vectors[first : first + rows] @ directions
                    row, i, j = _two_ends(np.abs(values) >= projections.end)
                    ends = [2 * k + (values[row, k] > 0) for k in (i, j)]
                    place = label[first + row] * 2_000_003 + (number * 2 * width + ends[0]) * 2 * width + ends[1]
                    value = values[row, (i + j) % width].astype(np.float64)
                    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(value), pa.array(node[first + row])], ["place", "value", "node"])

    rows = classes.select(F.xxhash64("label").alias("label"), "node", "embedding")
    return rows.mapInArrow(run, "place long, value double, node long")


def _collisions(places: DataFrame, window: float) -> DataFrame:
    """Pairs ``a`` < ``b`` once for each window they share. Only a window of sorted rows and one batch are held."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, value, node = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        for batch in batches:
            old = len(place)
            place, value, node = (np.r_[held, batch.column(i).to_numpy()] for i, held in enumerate((place, value, node)))
            left = np.arange(len(place))
            for lag in range(1, len(place)):
                left = left[left + lag < len(place)]
                left = left[(place[left] == place[left + lag]) & (value[left + lag] - value[left] <= window)]
                if not len(left):
                    break
                new = left[left + lag >= old]
                a, b = node[new], node[new + lag]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
            if len(place):
                keep = (place == place[-1]) & (value >= value[-1] - window)
                place, value, node = place[keep], value[keep], node[keep]

    return places.repartition("place").sortWithinPartitions("place", "value").mapInArrow(run, "a long, b long")


def _verified(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose cosine in double precision reaches the limit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                size = len(batch.column(2)[0])
                x, y = (_matrix(batch.column(i), size).astype(np.float64) for i in (2, 3))
                norms = np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1))
                yield batch.select([0, 1]).filter(pa.array((x * y).sum(axis=1) / norms >= similarity))

    sides = (classes.select(F.col("node").alias(n), F.col("embedding").alias(f"of_{n}")) for n in ("a", "b"))
    for side in sides:
        pairs = pairs.join(side, side.columns[0])
    return pairs.select("a", "b", "of_a", "of_b").mapInArrow(run, "a long, b long")


def embedding_links(classes: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Linked pairs ``a`` < ``b`` of ``classes`` (``node``, ``label``, ``embedding``)."""
    links = None
    sizes = classes.groupBy(F.size("embedding").alias("dimensions"), "label").count()
    for dimensions, largest in sizes.groupBy("dimensions").agg(F.max("count")).orderBy("dimensions").collect():
        own = classes.where(F.size("embedding") == dimensions)
        sample = own.orderBy(F.xxhash64("node")).limit(SAMPLE).select("embedding").toPandas()["embedding"]
        share = max(LEAST_SHARE, (PLACE_SIZE / largest) ** 0.5)
        projections = fit_projections(np.stack(sample), share, similarity)
        collisions = _collisions(_places(own, projections), projections.window)
        often = collisions.groupBy("a", "b").count().where(F.col("count") >= COLLISIONS).drop("count")
        found = _verified(often, own, similarity)
        links = found if links is None else links.union(found)
    return classes.sparkSession.createDataFrame([], "a long, b long") if links is None else links


def near_duplicates(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id``, ``n_links`` (vectors linked directly), ``component_id`` (smallest id reachable) and ``kept``."""
    ensure_checkpoint_dir(embeddings.sparkSession)
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding", "label")
    usable = F.expr(
        "label is not null and exists(embedding, x -> x != 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    classes = rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    links = embedding_links(classes, similarity).checkpoint()
    both = links.union(links.select("b", "a")).toDF("node", "other")
    others = classes.select(F.col("node").alias("other"), "copies")
    linked = both.join(others, "other").groupBy("node").agg(F.sum("copies").alias("linked"))
    named = classes.join(linked, "node", "left").join(connected_components(links), "node", "left")
    own = named.select(
        "label",
        "embedding",
        (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    return rows.join(own, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
