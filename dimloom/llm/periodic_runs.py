"""Stretches of a text in which the same words repeat with a fixed period, such as looping output.

A run is a stretch of consecutive words with smallest period ``q`` that no neighbouring
word extends. Runs are found through the dictionary of basic factors: every stretch of
1, 2, 4, 8, ... words gets a name, made from the names of its two halves, so that equal
stretches have equal names. Where a stretch occurs again within its own length, the
distance is the smallest period of the words covered, and such places follow each other
for as long as the period holds. Each series of places is therefore one whole run. Longer
stretches find it again; these repeats are removed. Stretches that occur once in their text
are dropped before their length doubles, so ordinary text is left after a few steps.

Texts are handled whole and many at a time within a task; nothing is shuffled. Null and empty
texts have no runs and an empty collapsed text. Repeated rows each give their own row, and
other input columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 24
"""Fewest words of a run."""
TIMES = 3
"""Fewest periods of a run; 3 at least, as fewer may hold no stretch that occurs again within its own length."""
WORDS_AT_ONCE = 1_000_000
"""Texts are searched together up to about so many words; longer ones alone."""

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _series(place: np.ndarray, period: np.ndarray, span: int) -> np.ndarray:
    """``start, length, period`` of every series of adjoining places with one period."""
    order = np.argsort(place)
    place, period = place[order], period[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 1) | (np.diff(period) != 0)])[: len(place)])
    last = np.append(first[1:], len(place))[: len(first)] - 1
    return np.stack([place[first], place[last] - place[first] + span + period[first], period[first]], axis=1)


def find_runs(words: np.ndarray, owner: np.ndarray, shortest: int = SHORTEST, times: int = TIMES) -> np.ndarray:
    """``start, length, period`` of all runs, by start and period.

    ``words`` holds word numbers, ``owner`` the number of the text that each belongs to. Between
    two texts stands a word that occurs nowhere else.
    """
    if times < 3:
        raise ValueError("runs of fewer than three periods are not searched for")
    found = [np.empty((0, 3), "i8")]
    place, name, span = np.arange(len(words)), words.astype("i8"), 1
    while len(place) > 1:
        order = np.argsort(name, kind="stable")
        place, name = place[order], name[order]
        equal, distance = name[1:] == name[:-1], np.diff(place)
        again = equal & (owner[place[1:]] == owner[place[:-1]])
        near = again & (distance <= span)
        runs = _series(place[:-1][near], distance[near], span)
        found.append(runs[runs[:, 1] >= np.maximum(shortest, times * runs[:, 2])])

        repeated = np.append(again, False) | np.append(False, again)
        number = np.append(0, np.cumsum(~equal))
        names = np.full(len(words) + span, -1)
        names[place[repeated]] = number[repeated]
        place = np.flatnonzero(names >= 0)
        place = place[names[place + span] >= 0]
        name = names[place] * (number[-1] + 1) + names[place + span]
        span *= 2
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[list[bytes]], shortest: int, times: int) -> Iterator[tuple[list[dict], bytes]]:
    """The runs of every text, given as words, and its words without the repeats, joined by spaces."""
    numbers = defaultdict(count().__next__)
    lengths = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(lengths) - lengths
    words = np.empty(lengths.sum(), "i8")
    for number, (start, text) in enumerate(zip(starts.tolist(), texts)):
        words[start : start + len(text)] = list(map(numbers.__getitem__, text))
        words[start + len(text)] = -1 - number
    runs = find_runs(words, np.repeat(np.arange(len(texts)), lengths), shortest, times)
    bounds = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
    for text, start, a, b in zip(texts, starts.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        own = [(s - start, length, q) for s, length, q in runs[a:b].tolist()]
        if own:
            change = np.zeros(len(text) + 1, "i8")
            for s, length, q in own:
                change[s + q] += 1
                change[s + length] -= 1
            text = [text[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
        yield [dict(zip(("start", "length", "period"), r)) for r in own], b" ".join(text)


def collapse_runs(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = SHORTEST, times: int = TIMES
) -> DataFrame:
    """``key``, ``runs`` and ``collapsed`` for every row.

    ``runs`` lists start (counted in words from 0), length and period of every run of at least
    ``shortest`` words and ``times`` periods. ``collapsed`` is the text without the words that a
    run holds after its first period; the words left are joined by one space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(keys: list, texts: list[list[bytes]]) -> pa.RecordBatch:
            runs, left = zip(*_collapse(texts, shortest, times))
            collapsed = pa.array(left, pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(runs, RUNS), collapsed], [key, "runs", "collapsed"])

        for batch in batches:
            kind, keys, texts, size = batch.column(0).type, [], [], 0
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                words = (value.as_py() or b"").split()
                if texts and size + len(words) > WORDS_AT_ONCE:
                    yield result(keys, texts)
                    keys, texts, size = [], [], 0
                keys.append(name)
                texts.append(words)
                size += len(words)
            if texts:
                yield result(keys, texts)

    kind = documents.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.select(key, text).mapInArrow(run, schema)


def run_report(documents: DataFrame) -> DataFrame:
    """One row per document: its number of runs, its strongest run and digests of all runs and of the collapsed text.

    The strongest run has the greatest number of periods, ``length / period``; of equal ones the first
    counts, then that of the smallest period. Documents without runs have nulls there.
    """
    strongest = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.get("runs", F.lit(0)),
        lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best),
    )
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        collapse_runs(documents.select(F.col("doc_id").cast("long"), "text"))
        .withColumn("strongest", strongest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "strongest.start",
            "strongest.length",
            "strongest.period",
            F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
            F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
