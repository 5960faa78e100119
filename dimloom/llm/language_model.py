"""Language-model scores from n-gram counts held in a log-frequency Bloom filter.

Words and word pairs of the training texts are counted exactly. A count is then
quantised to a level, its logarithm to base 2, and the filter takes the n-gram once
for each level up to its own. To read a count, the filter is asked for level 1, 2
and so on until it says no. A pair's probability mixes its own count with that of
its second word.

The filter grows with the corpus, so it is never in one place. Texts are taken in groups, and
the different n-grams of a group are sent to the parts of the filter, with their counts in
training texts. A part adds up the counts, builds its filter, asks it for the n-grams of every group
and sends the levels back, with the exact counts of single words. There each group meets its
texts again and is scored. Each n-gram of a group thus travels once, however often it occurs, and no
process holds more than one part or one group. This way is the same at every size.

Tokens are runs of anything but ASCII white space, lower-cased in A-Z only, and one
end after each text. They are told apart by 64-bit hashes. Null texts count as
empty: they hold the end alone. Other columns than the id and the text are ignored.
The documents are read twice and have to come in the same order; the result of a shuffle should
be stored first.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.workspace import new_run_dir

#: Text bytes whose n-grams are counted in one part of the filter.
PART_BYTES = 16 << 20
#: Text bytes of a group.
GROUP_BYTES = 4 << 20
#: Bits of the filter for each n-gram and level.
BITS = 8
PROBES = 4
#: Weight of the single word's probability beside the counts of pairs, in tokens.
PRIOR = 20.0

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x5851F42D4C957F2D)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
END = np.uint64(0x0123456789ABCDEF)
_powers: list[np.ndarray] = [np.ones(1, np.uint64)] * 2


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return x ^ (x >> np.uint64(29))


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of some texts, ends included, and the number of tokens of each text."""
    joined = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    if len(joined) > len(_powers[0]):
        for i, base in enumerate((_BASE, np.uint64(pow(int(_BASE), -1, 1 << 64)))):
            _powers[i] = np.multiply.accumulate(np.r_[np.uint64(1), np.full(2 * len(joined), base)])
    edges = np.flatnonzero(np.diff(np.r_[True, _SPACE[joined], True].astype(np.int8)))
    start, end = edges[::2], edges[1::2]
    sums = np.r_[np.uint64(0), np.cumsum(_BYTE_CODES[joined] * _powers[0][: len(joined)])]
    words = _mix((sums[end] - sums[start]) * _powers[1][start])
    ends = np.cumsum([len(t) + 1 for t in texts])
    last = np.searchsorted(start, ends)
    return np.insert(words, last, END), np.diff(last, prepend=0) + 1


def pairs(words: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before it; an end comes before the first."""
    return _mix(np.r_[END, words[:-1]] * _BASE + words)


def _counted(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different n-grams in order, and the sum of each one's counts."""
    order = np.argsort(grams)
    grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]][: len(grams)])
    return grams[first], np.add.reduceat(counts, first) if len(first) else counts


def _places(grams: np.ndarray, level: int, bits: np.ndarray | int) -> Iterator[np.ndarray]:
    """The bits of a level of some n-grams in filters of ``bits`` bits."""
    a = _mix(grams + np.array([level], np.uint64) * _ODD)
    step = (a >> np.uint64(32)) | np.uint64(1)
    for i in range(PROBES):
        yield (a + np.uint64(i) * step) % bits


def build_part(grams: np.ndarray, counts: np.ndarray, bits: int = BITS) -> np.ndarray:
    """A Bloom filter, as bytes, that holds every n-gram at each level up to that of its count."""
    levels = np.frexp(counts.astype(np.float64))[1]
    size = -(-int(levels.sum()) * bits // 8) + 8
    found = np.zeros(8 * size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for place in _places(grams[levels >= level], level, np.uint64(8 * size)):
            found[place] = True
    return np.packbits(found, bitorder="little")


def read_levels(grams: np.ndarray, held: np.ndarray) -> np.ndarray:
    """The levels of some n-grams, as a filter knows them; 0 for those that it does not hold."""
    level, left, asked = np.zeros(len(grams), np.uint8), np.arange(len(grams)), 0
    while len(left):
        asked += 1
        there = np.arange(len(left))
        for place in _places(grams[left], asked, np.uint64(8 * len(held))):
            bit = place[there]
            there = there[(held[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0]
        left = left[there]
        level[left] = asked
    return level


def level_counts(level: np.ndarray) -> np.ndarray:
    """The middle of the whole numbers in each level: 1, 2.5, 5.5 and so on; 0 for level 0."""
    return np.where(level > 0, 0.75 * 2.0**level - 0.5, 0.0)


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte: all first bytes, then all second ones. The mostly empty high bytes compress well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes()


def _from_planes(content: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(content, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _groups(batches: Iterator[pa.RecordBatch], group_bytes: int) -> Iterator[tuple[int, pa.RecordBatch, list[bytes]]]:
    """Groups of rows with about ``group_bytes`` of text: a number that follows from the texts, rows, texts."""
    for batch in batches:
        texts, size, first, digest = [], 0, 0, blake2b(digest_size=8)
        for i, text in enumerate(batch.column("text"), 1):
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            digest.update(len(texts[-1]).to_bytes(8, "little") + texts[-1])
            if size >= group_bytes or i == len(batch):
                yield int.from_bytes(digest.digest(), "little", signed=True), batch.slice(first, i - first), texts
                texts, size, first, digest = [], 0, i, blake2b(digest_size=8)


SENT = "part int, texts long, words binary, word_counts binary, pairs binary, pair_counts binary"
LEVELS = "part int, texts long, word_levels binary, word_counts binary, pair_levels binary, tokens long, different long"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "double": pa.float64()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


def ngram_levels(documents: DataFrame, parts: int, group_bytes: int = GROUP_BYTES, bits: int = BITS) -> DataFrame:
    """The levels of the n-grams of every group of texts, one row for each part of the filter that has some.

    ``documents`` has ``text`` (binary) and ``trains``. ``parts`` is a power of 2 and divides the hashes by
    their first bits, so a group's rows in order of ``part`` hold its n-grams in the order of their hashes.
    One row of each part also has the number of its ``tokens`` in training texts, and of ``different`` ones.
    """
    shift = np.uint64(64 - (parts.bit_length() - 1))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows, texts in _groups(batches, group_bytes):
            words, sizes = tokens(texts)
            trains = np.repeat(rows.column("trains").to_numpy(zero_copy_only=False).astype(np.uint32), sizes)
            found = [_counted(grams, trains) for grams in (words, pairs(words))]
            part_of = [grams >> shift if parts > 1 else np.zeros(len(grams), np.uint64) for grams, _ in found]
            out = []
            for part in np.union1d(*part_of):
                row = [int(part), number]
                for (grams, counts), own in zip(found, part_of):
                    here = slice(*np.searchsorted(own, [part, part + np.uint64(1)]))
                    row += [_planes(np.diff(grams[here], prepend=np.uint64(0))), _planes(counts[here].astype(np.uint32))]
                out.append(tuple(row))
            yield _batch(out, SENT)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def levels(held: list[tuple]) -> pa.RecordBatch:
            sent = [[np.cumsum(_from_planes(r[k], np.uint64), dtype=np.uint64) for r in held] for k in (2, 4)]
            summed = [_counted(np.concatenate(g), np.concatenate([_from_planes(r[k], np.uint32) for r in held]).astype(np.uint64)) for g, k in zip(sent, (3, 5))]
            (words, counts), (grams, times) = summed
            bloom = build_part(*(np.concatenate(x)[np.concatenate([counts, times]) > 0] for x in ((words, grams), (counts, times))), bits)
            out, totals = [], (int(counts.sum()), int((counts > 0).sum()))
            for (part, number, *_), own_words, own_pairs in zip(held, *sent):
                exact = counts[np.searchsorted(words, own_words)]
                content = read_levels(own_words, bloom).tobytes(), _planes(exact), read_levels(own_pairs, bloom).tobytes()
                out.append((part, number, *content, *totals))
                totals = 0, 0
            return _batch(out, LEVELS)

        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and row[0] != held[0][0]:
                    yield levels(held)
                    held = []
                held.append(row)
        if held:
            yield levels(held)

    return documents.mapInArrow(split, SENT).repartitionById(parts, "part").sortWithinPartitions("part").mapInArrow(answer, LEVELS)


SCORED = "doc_id long, n_tokens long, n_known long, logs double, score double"


def score_documents(
    documents: DataFrame, may_train: Column, part_bytes: int = PART_BYTES, group_bytes: int = GROUP_BYTES, bits: int = BITS
) -> DataFrame:
    """Score all documents by a model of those that ``may_train`` allows.

    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by exact counts of single tokens, each and one
    unseen token counted once more) and ``score`` (log10 probability by the filter).
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 << max(0, (size // part_bytes).bit_length())
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), F.coalesce(may_train, F.lit(False)).alias("trains"))
    folder = new_run_dir(spark, "ngram-levels")
    ngram_levels(rows.select("text", "trains"), parts, group_bytes, bits).write.parquet(folder)
    levels = spark.read.parquet(folder)
    total, different = levels.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "different"))).first()
    space = float(total + different + 1)

    def texts_of_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, own, texts in _groups(batches, group_bytes):
            yield _batch([(-1, number, doc_id, text, None, None) for doc_id, text in zip(own.column("doc_id").to_pylist(), texts)], meeting)

    def score(ids: list[int | None], texts: list[bytes], held: dict[int, tuple]) -> pa.RecordBatch:
        words, sizes = tokens(texts)
        first = np.cumsum(sizes) - sizes
        own, at = np.unique(words, return_inverse=True)
        own_pairs, pair_at = np.unique(pairs(words), return_inverse=True)
        single, pair = (np.frombuffer(b"".join(held[p][k] for p in sorted(held)), np.uint8) for k in (0, 2))
        if (len(single), len(pair)) != (len(own), len(own_pairs)):
            raise RuntimeError("the documents came in another order when they were read again")
        exact = np.concatenate([_from_planes(held[p][1], np.uint64) for p in sorted(held)])[at]
        single = level_counts(single)[at]
        before = np.r_[0.0, single[:-1]]
        before[first] = single[first + sizes - 1]  # the end, which comes before every text
        pair = np.minimum(level_counts(pair)[pair_at], before)
        scores = np.log10((pair + PRIOR * (single + 1) / space) / (before + PRIOR))
        known, logs = (exact > 0).astype(np.int64), np.log10(exact + 1.0)
        columns = [np.add.reduceat(x, first) for x in (known, logs, scores)]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes), *map(pa.array, columns)], [c.split()[0] for c in SCORED.split(", ")])

    def score_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, texts, held = None, [], [], {}
        for batch in batches:
            for part, number, doc_id, *content in zip(*(c.to_pylist() for c in batch.columns)):
                if number != now and now is not None:
                    yield score(ids, texts, held)
                    ids, texts, held = [], [], {}
                now = number
                if part < 0:
                    ids.append(doc_id)
                    texts.append(content[0])
                else:
                    held[part] = content  # groups of equal texts share a number, and all they hold
        if now is not None:
            yield score(ids, texts, held)

    meeting = "part int, texts long, doc_id long, first binary, word_counts binary, pair_levels binary"
    sent = levels.select("part", "texts", F.lit(None).cast("long").alias("doc_id"), F.col("word_levels").alias("first"), "word_counts", "pair_levels")
    met = rows.select("doc_id", "text").mapInArrow(texts_of_groups, meeting).union(sent)
    scored = met.repartition(parts, "texts").sortWithinPartitions("texts", "part").mapInArrow(score_groups, SCORED)
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(space))).alias("base_score"),
        "score",
    )


def held_out_likelihood(documents: DataFrame, parts: int = 7, held: int = 2) -> DataFrame:
    """Scores of all documents; those whose id has CRC-32 ``held`` modulo ``parts`` are ``held_out`` of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == held, F.lit(False))
    scored = score_documents(documents, ~held_out)
    return scored.withColumn("held_out", held_out).select("doc_id", "held_out", *scored.columns[1:])
