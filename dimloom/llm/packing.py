"""Packing of tokenised documents into training sequences of several lengths.

Every document becomes its token ids and an end id. Long documents fill whole
windows of the longest tier; what remains is routed to the shortest tier that
holds it. Tiers are packed from the longest to the shortest: a window takes one
piece of its own tier, then its gap is filled with pieces of shorter tiers,
whole ones while they fit and a cut one at the end. Windows are always filled to
their length, a power of two, so nothing is padded; the last few tokens of a task
go into a few short windows. Windows are then dealt into step groups of about
equal attention cost.

Each task packs the rows it reads, so there is no shuffle. Sequence ids hold the
partition number: read the documents from stored files, so that a repeated task
sees the same rows. Null texts count as empty and hold the end id alone. Input
columns other than the id and the text are ignored.
"""

from __future__ import annotations

import functools
import heapq
import json
import zlib
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from dimloom.llm.bpe import byte_symbols

TIERS = (2048, 1024, 512, 256)
END_ID = 1
#: Tokens gathered before they are packed, and of one step group.
GATHERED = 1 << 20
STEP_TOKENS = 1 << 15
#: Words remembered by one worker; about 150 bytes each.
WORDS_REMEMBERED = 700_000

_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TextEncoder(dict):
    """Byte-level encoding of whole texts; as a dict, maps a word with the blank before it to its ids as bytes.

    A byte-level vocabulary never joins a blank or line break that stands alone to
    the word before it, so such texts are encoded word by word. All other texts
    are encoded in one piece.

    The vocabulary is a ``tokenizers`` JSON file. Its ids follow the order of its
    merges, so tiktoken gives the same ids from it, several times faster.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte = {s: b for b, s in enumerate(byte_symbols())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, s)): i for s, i in spec["model"]["vocab"].items() if s not in special}
        encoding = tiktoken.Encoding(path, pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=special)
        self.special, self.plain = tuple(special), encoding.encode_ordinary
        self.mixed = functools.partial(encoding.encode, allowed_special="all")

    def direct(self, text: str) -> bytes:
        ids = self.mixed(text) if any(s in text for s in self.special) else self.plain(text)
        return array("I", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        self[word] = found = self.direct(word if word[0] == "\n" else " " + word)
        return found

    def encode(self, text: str) -> bytes:
        spaced = text.replace("\n", " \n")
        words = spaced.split(" ")
        plain = text and "  " not in spaced and "\n " not in spaced and spaced[0] not in " \n" and spaced[-1] not in " \n"
        if not plain or len(text.split()) != len(words):
            return self.direct(text)
        return self.direct(words[0]) + b"".join(map(self.__getitem__, words[1:]))


@functools.cache
def encoder(path: str) -> TextEncoder:
    """One encoder for each file and Python worker."""
    return TextEncoder(path)


class Packer:
    """Fills windows from pieces ``(document, start, length)``, kept in one queue for each tier."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = tiers
        self.queues = {t: deque() for t in tiers}

    def route(self, doc: int, start: int, length: int) -> None:
        """Queue a piece with the shortest tier that holds it."""
        if length:
            tier = next((t for t in reversed(self.tiers) if length <= t), self.tiers[0])
            self.queues[tier].append((doc, start, length))

    def fill(self, gap: int, below: int) -> list[tuple[int, int, int]]:
        """Pieces that fill a gap exactly: whole ones of the longest tier that fits, then a cut one."""
        found = []
        while gap:
            order = [t for t in self.tiers if t <= below and self.queues[t]] or [t for t in reversed(self.tiers) if self.queues[t]]
            fitting = next((t for t in order if self.queues[t][0][2] <= gap), None)
            doc, start, length = self.queues[fitting or order[-1]].popleft()
            take = min(gap, length)
            found.append((doc, start, take))
            self.route(doc, start + take, length - take)
            gap -= take
        return found

    def windows(self, last: bool) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Full windows of every tier; the tokens that fill none wait for more, unless these are the last."""
        left = sum(p[2] for q in self.queues.values() for p in q)
        for tier in self.tiers:
            while self.queues[tier] and left >= tier:
                yield tier, self.fill(tier, tier)
                left -= tier
        while last and left:
            size = min(self.tiers[0], 1 << (left.bit_length() - 1))
            yield size, self.fill(size, size)
            left -= size


def step_groups(windows: list[int]) -> list[int]:
    """A group number for each window: about equal cost in every group, where a window costs its length squared."""
    groups = [(0, g) for g in range(max(1, round(sum(windows) / STEP_TOKENS)))]
    found = [0] * len(windows)
    for i in sorted(range(len(windows)), key=lambda i: -windows[i]):
        cost, g = groups[0]
        found[i] = g
        heapq.heapreplace(groups, (cost + windows[i] ** 2, g))
    return found


def pack_documents(documents: DataFrame, path: str, with_ids: bool = True, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """One row for each piece of a document in a sequence.

    ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence), ``window`` (length of the
    sequence), ``step_group`` and, unless left out, ``ids``.
    """
    fields = [
        *((n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step_group")),
        *([("ids", pa.list_(pa.int32()))] if with_ids else []),
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        base = TaskContext.get().partitionId() << 33
        end = np.array([END_ID], "<u4").tobytes()
        packer, texts, waiting = Packer(tiers), {}, 0
        sequence = group = 0

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal sequence, group, texts
            windows = list(packer.windows(last))
            groups = step_groups([w for w, _ in windows])
            rows = []
            for (window, pieces), g in zip(windows, groups):
                offset = 0
                for number, start, length in pieces:
                    doc_id, ids = texts[number]
                    part = ids[4 * start : 4 * (start + length)]
                    row = (doc_id, start, length, zlib.crc32(part), len(ids) // 4, base + sequence, offset, window, base + group + g)
                    rows.append((*row, np.frombuffer(part, "<i4")) if with_ids else row)
                    offset += length
                sequence += 1
            group += max(groups, default=-1) + 1
            texts = {p[0]: texts[p[0]] for q in packer.queues.values() for p in q}
            columns = zip(*rows) if rows else [()] * len(fields)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])

        number = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                texts[number] = doc_id, ids
                n = len(ids) // 4
                whole = n - n % tiers[0]
                for start in range(0, whole, tiers[0]):
                    packer.route(number, start, tiers[0])
                packer.route(number, whole, n - whole)
                number, waiting = number + 1, waiting + n
                if waiting >= GATHERED:
                    yield packed(last=False)
                    waiting = 0
        yield packed(last=True)

    schema = ", ".join(f"{n} {'array<int>' if n == 'ids' else 'long'}" for n, _ in fields)
    return documents.select("doc_id", "text").mapInArrow(run, schema)
