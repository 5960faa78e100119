"""Removal of every passage of ``LENGTH`` bytes that occurs anywhere else.

A suffix array of all texts would hold one entry for each byte. Here suffixes are
first thrown into buckets by their first bytes, and only buckets that can hold a
repeat are refined:

1. Every string of ``LENGTH`` bytes has an anchor: the place in it whose next
   ``GRAM`` bytes have the smallest hash. Equal strings have equal anchors, so the
   strings that share an anchor are handled together, as one stretch of text.
2. Stretches meet by the bytes at their anchor. Those that are equal as a whole are
   repeated as a whole, and one of them stands for all from here on.
3. Where different stretches meet, their suffixes are refined by bucket pointers:
   suffixes known to agree in ``w`` bytes are sorted by the bucket of the suffix
   ``w`` bytes later, which tells them apart in ``2 w`` bytes, until ``LENGTH`` is
   reached. Each pass reuses the buckets of the last one, and a suffix alone in its
   bucket drops out.

Texts are judged as UTF-8 bytes, and no match crosses two texts. Null texts count
as empty. Rows need no unique id: rows equal in id and text are repeats of each
other. Texts shorter than ``LENGTH`` are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.columns import put_back, set_aside
from dimloom.workspace import ensure_checkpoint_dir

LENGTH = 200
GRAM = 32
#: Different stretches refined together; those of larger buckets meet string by string instead.
GROUP_SIZE = 20_000
#: Bytes of text hashed at once.
_PART = 1 << 22

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a * _ODD) ^ (b + (a >> np.uint64(29)))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> _SHIFT)


def _eights(text: np.ndarray) -> np.ndarray:
    """The next eight bytes of every place as one number."""
    found = text.astype(np.uint64)
    for step in (1, 2, 4):
        found = found[:-step] | (found[step:] << np.uint64(8 * step))
    return found


def _grams(text: np.ndarray) -> np.ndarray:
    """A hash of the next ``GRAM`` bytes of every place."""
    found, width = _eights(text), 8
    while width < GRAM:
        found, width = _mix(found[:-width], found[width:]), 2 * width
    return found


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from running minima over blocks in both directions."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[: len(values) - width + 1], up[width - 1 : len(values)])


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The stretches of some texts: text number, start, number of strings, hash at the anchor, hash of the whole."""
    sizes = np.array([len(t) for t in texts], np.int64)
    joined = np.frombuffer(b"".join(texts), np.uint8)
    if len(joined) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams = _grams(joined)
    # Hash above place: the smallest is the leftmost of the smallest hashes.
    ranked = ((grams * _ODD) >> _SHIFT << _SHIFT) | np.arange(len(grams), dtype=np.uint64)
    anchors = (_window_minimum(ranked, LENGTH - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.cumsum(sizes)
    number = np.repeat(np.arange(len(texts)), sizes)[: len(anchors)]
    inside = np.flatnonzero(np.arange(len(anchors)) + LENGTH <= ends[number])
    if not len(inside):
        return stretches([])
    at, of = anchors[inside], number[inside]
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (of[1:] != of[:-1])])
    first, last = inside[new], inside[np.r_[new[1:], len(inside)] - 1]
    anchor, end = at[new], last + LENGTH
    whole = _mix((anchor - first).astype(np.uint64), (end - first).astype(np.uint64))
    for offset in range(0, 2 * LENGTH, GRAM):
        whole = _mix(whole, grams[np.minimum(first + offset, end - GRAM)])
    return of[new], first - (ends - sizes)[of[new]], last - first + 1, grams[anchor], whole


def _stretch_rows(row: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
    """Rows ``row``, ``anchor``, ``whole`` and ``place`` (start, strings and whether it is known to repeat, in one number).

    Stretches that repeat within their own text, as in long runs of one word, are
    joined into one row for each run; one of each kind stays for other texts to find.
    """
    of, start, strings, anchor, whole = stretches(texts)
    order = np.lexsort((start, whole, of))
    same = (whole[order][1:] == whole[order][:-1]) & (of[order][1:] == of[order][:-1]) & (anchor[order][1:] == anchor[order][:-1])
    again, repeated = np.zeros(len(of), bool), np.zeros(len(of), bool)
    again[order[1:][same]] = True
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    r = np.flatnonzero(again)
    joins = (of[r][1:] == of[r][:-1]) & (start[r][:-1] + strings[r][:-1] == start[r][1:])
    run = r[np.flatnonzero(np.r_[True, ~joins])] if len(r) else r
    run_end = r[np.r_[np.flatnonzero(~joins), len(r) - 1]] if len(r) else r
    run_strings = start[run_end] + strings[run_end] - start[run]
    alone = _mix(row[of[run]].view(np.uint64), start[run].astype(np.uint64))  # meets no other stretch
    keep = ~again
    place = np.r_[start[keep] << 32 | strings[keep] << 1 | repeated[keep], start[run] << 32 | run_strings << 1 | 1]
    columns = (row[np.r_[of[keep], of[run]]], np.r_[anchor[keep], alone].view(np.int64), np.r_[whole[keep], alone].view(np.int64), place)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "anchor", "whole", "place"])


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, texts, size, first = batch.column(0).to_numpy(), [], 0, 0
        for i, text in enumerate(batch.column(1), 1):
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= _PART or i == len(rows):
                yield _stretch_rows(rows[first:i], texts)
                texts, size, first = [], 0, i


def repeated_strings(texts: list[bytes], strings: np.ndarray) -> np.ndarray:
    """Whether each string of ``LENGTH`` bytes occurs twice, over the first ``strings[i]`` places of every text."""
    joined = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.cumsum([0, *map(len, texts[:-1])])
    wanted = np.repeat(starts - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
    bucket, width = _eights(joined), 8
    places = np.arange(len(bucket))
    while True:
        # Number the buckets that hold two suffixes or more; 0 is for suffixes alone in theirs.
        _, number, count = np.unique(bucket, return_inverse=True, return_counts=True)
        pointer = np.zeros(len(joined) + LENGTH, np.int64)
        pointer[places] = np.where(count[number] > 1, number + 1, 0)
        if width == LENGTH:
            return pointer[wanted] > 0
        step = min(width, LENGTH - width)
        places = wanted if width + step == LENGTH else places
        places = places[(pointer[places] > 0) & (pointer[places + step] > 0)]
        bucket = pointer[places] * (len(joined) + 1) + pointer[places + step]
        width += step


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each stretch that meets others; from large buckets, a digest of each of its strings."""
    for batch in batches:
        out = []
        for row, text, asked in zip(*(batch.column(n) for n in ("_row", "_bytes", "asked"))):
            row, text = row.as_py(), text.as_py()
            for x in asked.as_py():
                start, strings = x["place"] >> 32, (x["place"] & 0xFFFFFFFF) >> 1
                if x["large"]:
                    for s in range(start, start + strings):
                        digest = blake2b(text[s : s + LENGTH], digest_size=16).digest()
                        out.append((int.from_bytes(digest[:8], "little", signed=True), digest, row, s << 32 | 2, x["open"]))
                else:
                    out.append((x["anchor"], text[start : start + strings - 1 + LENGTH], row, x["place"], x["open"]))
            if len(out) >= 10_000:
                yield _meeting_rows(out)
                out = []
        yield _meeting_rows(out)


def _meeting_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"anchor": pa.int64(), "stretch": pa.binary(), "row": pa.int64(), "place": pa.int64(), "open": pa.bool_()}
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def _refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings among stretches that meet; rows come ordered by anchor."""

    def spans(rows: pa.Table) -> pa.RecordBatch:
        place, opened = rows["place"].to_numpy(), rows["open"].to_numpy()
        texts = rows["stretch"].to_pylist()
        strings, start = (place & 0xFFFFFFFF) >> 1, place >> 32
        digest = np.array([len(t) < LENGTH for t in texts])
        found = np.zeros(strings.sum(), bool)
        owner = np.repeat(np.arange(len(texts)), strings)
        if not digest.all():
            full = np.flatnonzero(~digest)
            found[~digest[owner]] = repeated_strings([texts[i] for i in full], strings[full])
        if digest.any():
            _, number, count = np.unique(np.array([texts[i] for i in np.flatnonzero(digest)], "S16"), return_inverse=True, return_counts=True)
            found[digest[owner]] = count[number] > 1
        at = np.arange(len(owner)) - (np.cumsum(strings) - strings)[owner] + start[owner]
        i = np.flatnonzero(found & opened[owner])
        ends = np.flatnonzero(np.r_[(owner[i][1:] != owner[i][:-1]) | (at[i][1:] != at[i][:-1] + 1), True]) if len(i) else i
        starts = np.r_[0, ends[:-1] + 1] if len(i) else i
        row = rows["row"].to_numpy()[owner[i[starts]]]
        place = at[i[starts]] << 32 | (at[i[ends]] - at[i[starts]] + 1) << 1 | 1
        return pa.RecordBatch.from_arrays([pa.array(row), pa.array(place)], ["row", "place"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held else rows
        if not len(held):
            continue
        anchor = held["anchor"].to_numpy()
        ready = int(np.flatnonzero(anchor != anchor[-1])[-1]) + 1 if (anchor != anchor[-1]).any() else 0
        copies = not ready and len(held) > 2 * GROUP_SIZE and pc.max(pc.binary_length(held["stretch"])).as_py() < LENGTH
        if copies:  # digests of one string: any one of them can stand for the others
            yield spans(held)
            held = held.slice(len(held) - 1)
        elif ready:
            yield spans(held.slice(0, ready))
            held = held.slice(ready)
    if held:
        yield spans(held)


def repeated_spans(documents: DataFrame, group_size: int = GROUP_SIZE) -> DataFrame:
    """``documents`` with ``_row``, and ``_places``: where strings that occur elsewhere start."""
    ensure_checkpoint_dir(documents.sparkSession)
    columns = [F.col(f"`{c}`") for c in documents.columns]
    texts = documents.select(*columns, F.xxhash64(F.col("doc_id"), F.col("text")).alias("_row"))
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("_bytes")
    found = texts.select("_row", content).mapInArrow(_find_stretches, "row long, anchor long, whole long, place long")

    # One shuffle by anchor and one sort serve all three counts.
    bucket, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "whole")
    in_order = equal.orderBy("row", "place")
    known = F.col("place").bitwiseAND(F.lit(1))
    # Rows equal in id and text share ``row``: each counts as a copy, but their places are kept once.
    again = (F.lag("row").over(in_order) == F.col("row")) & (F.lag("place").over(in_order) == F.col("place"))
    counted = (
        found.repartition("anchor")
        .withColumn("copies", F.sum(1 + known).over(equal))
        .withColumn("first", F.row_number().over(in_order) == 1)
        .withColumn("again", F.coalesce(again, F.lit(False)))
        .withColumn("kinds", F.sum(F.col("first").cast("int")).over(bucket))
        .where("not again and (copies > 1 or kinds > 1)")
    )
    asks = F.when(
        F.col("first") & (F.col("kinds") > 1),
        F.struct("anchor", "place", (F.col("copies") == 1).alias("open"), (F.col("kinds") > group_size).alias("large")),
    )
    by_row = (
        counted.groupBy(F.col("row").alias("_row"))
        .agg(F.collect_list(F.when(F.col("copies") > 1, F.col("place"))).alias("whole"), F.collect_list(asks).alias("asked"))
        .checkpoint()
    )
    # With the same columns on the left as in the last join, Spark shuffles the texts once for both.
    asked = texts.join(by_row.where("size(asked) > 0").select("_row", "asked"), "_row").select("_row", content, "asked", *columns)
    asked = asked.dropDuplicates(["_row"])
    meeting = asked.mapInArrow(_cut_stretches, "anchor long, stretch binary, row long, place long, open boolean")
    parts = meeting.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_refine, "row long, place long")
    places = (
        by_row.select("_row", F.col("whole").alias("places"))
        .union(parts.groupBy(F.col("row").alias("_row")).agg(F.collect_list("place").alias("places")))
        .groupBy("_row")
        .agg(F.flatten(F.collect_list("places")).alias("_places"))
    )
    return texts.join(places, "_row", "left")


def kept_parts(size: int, places: list[int] | None) -> list[tuple[int, int]]:
    """The parts of a text of ``size`` bytes that no repeated string covers, in order."""
    kept, done = [], 0
    for place in sorted(places or ()):
        start = place >> 32
        if start > done:
            kept.append((done, start))
        done = max(done, start + ((place & 0xFFFFFFFF) >> 1) - 1 + LENGTH)
    return [*kept, (done, size)] if done < size else kept


def repeat_report(documents: DataFrame) -> DataFrame:
    """One row for each document: ``n_bytes``, ``n_removed``, ``n_spans`` and a digest of what is kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column("text"), batch.column("_places")):
                text = text.as_py() or b""
                parts = kept_parts(len(text), places.as_py())
                kept = b"".join(text[a:b] for a, b in parts)
                edges = [0, *(x for part in parts for x in part), len(text)]
                spans = sum(a < b for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(text), len(text) - len(kept), spans, sha256(kept).hexdigest()))
            columns = zip(*rows) if rows else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    found = repeated_spans(documents.select(F.col("doc_id").cast("long"), "text"))
    found = found.select("doc_id", F.col("text").cast("binary"), "_places")
    return found.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` without the repeated passages of ``text``; ``n_chars``, if there, is counted anew.

    A character that is cut in two goes as a whole. Null texts stay null.
    """

    def cut(text: str, places: list[int]) -> str:
        content = (text or "").encode()
        return b"".join(content[a:b] for a, b in kept_parts(len(content), places)).decode(errors="ignore")

    rows = set_aside(documents, "doc_id", "text", "n_chars")
    found = repeated_spans(rows)
    kept = F.udf(cut, "string", useArrow=True)("text", "_places")
    clean = found.withColumn("text", F.when(F.size("_places") > 0, kept).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("_places") > 0, F.char_length("text")).otherwise(F.col("n_chars")))
    return put_back(clean, rows, documents)
