"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

The vocabulary file is a ``tokenizers`` JSON file of the word-end kind: text is
composed (NFC), white space runs become one space, letters are lower-cased, and
every piece (letters, one digit, or other marks) ends in a word-end symbol.
Merging follows the usual scheme: the symbols of a piece form a doubly linked
list, all mergeable neighbours wait in a priority queue by merge rank, and
entries that no longer describe two living neighbours are skipped.

A word always gets the same ids, so each Python worker remembers the words it has
seen, up to a fixed number.

Null texts count as empty; an empty text has no ids and decodes to an empty
text. Input columns other than the id and the text are ignored.
"""

from __future__ import annotations

import functools
import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words, and pieces of words, remembered by one worker; about 200 bytes each.
REMEMBERED = 700_000

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class BytePairCodec(dict):
    """Encodes and decodes texts; as a dict, maps each normalised word seen to its ids as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        strings = {i: s for s, i in [*vocab.items(), *special.items()]}
        self.strings = [strings.get(i, "") for i in range(max(strings) + 1)]
        self.pieces: dict[str, bytes] = {}
        # Merges by the ids of both symbols; a merge is known by its rank, and made[rank] is the id it gives.
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.made = [vocab[a + b] for a, b in pairs]
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.final = [vocab[s + model["end_of_word_suffix"]] for s in symbols]
        self.special = {s: np.array([i], "<u4").tobytes() for s, i in special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split

    def merge(self, ids: list[int]) -> list[int]:
        """Merge neighbouring symbols, lowest rank first and leftmost among equals, until none can merge."""
        rank_of, n = self.ranks.get, len(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [r << 32 | i for i in range(n - 1) if (r := rank_of(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            i, rank = entry & 0xFFFFFFFF, entry >> 32
            j = after[i]
            if ids[i] < 0 or j >= n or rank_of(ids[i] << 32 | ids[j]) != rank:
                continue  # stale: one of the two has been merged since
            ids[i], ids[j] = self.made[rank], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank_of(ids[i] << 32 | ids[k])) is not None:
                    heapq.heappush(queue, r << 32 | i)
            h = before[i]
            if h >= 0 and (r := rank_of(ids[h] << 32 | ids[i])) is not None:
                heapq.heappush(queue, r << 32 | h)
        return [i for i in ids if i >= 0]

    def piece(self, piece: str) -> bytes:
        """The ids of one piece of a word."""
        if (found := self.pieces.get(piece)) is None:
            *start, last = piece.encode()
            ids = self.merge([*map(self.inner.__getitem__, start), self.final[last]])
            if len(self.pieces) >= REMEMBERED:
                self.pieces.clear()
            self.pieces[piece] = found = array("I", ids).tobytes()
        return found

    def __missing__(self, word: str) -> bytes:
        found = b"".join(map(self.piece, _PIECES(word)))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        found = []
        for part in self.split_special(text) if "<" in text else [text]:
            if part in self.special:
                found.append(self.special[part])
            else:
                # A capital sigma has one small form here, wherever in a word it stands.
                small = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3").lower()
                # str.split takes four separators for white space that the vocabulary does not.
                odd = any(c in small for c in "\x1c\x1d\x1e\x1f")
                found += map(self.__getitem__, _PIECES(small) if odd else small.split())
        return np.frombuffer(b"".join(found), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary strings of the ids, special ones included, joined by one space."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


@functools.cache
def codec(path: str) -> BytePairCodec:
    """One codec for each file and Python worker."""
    return BytePairCodec(path)


def encode_texts(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (array of int): every whole text encoded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(path).encode
        for batch in batches:
            ids = [encode(t or "").astype("i4") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], [key, "ids"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key`` and ``text``: the text of every list of ids; null lists give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(path).decode
        for batch in batches:
            texts = [decode(np.array(x or [], "i4")) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [key, "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, ids).mapInArrow(run, f"`{key}` {kind}, text string")


def round_trip_digests(documents: DataFrame, path: str) -> DataFrame:
    """Encode and decode every text and keep only what identifies the results.

    ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by one space)
    and ``decoded_sha256``. Ids and texts stay inside the task, as they are
    several times larger than the input.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(path)
        decimal = [str(i) for i in range(len(coder.strings))]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = coder.encode(text.as_py() or "")
                shown = " ".join(map(decimal.__getitem__, ids.tolist()))
                rows.append((len(ids), sha256(shown.encode()).hexdigest(), sha256(coder.decode(ids).encode()).hexdigest()))
            n, ids_hash, text_hash = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
