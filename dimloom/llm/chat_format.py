"""Formatting of conversations for training, driven by a declarative template.

A template names the texts around a turn, which role may follow which, and which
roles are learned. Turns pass through a finite-state machine over the roles; each
turn comes out as text segments that carry a loss flag. Control strings inside
texts are escaped, so that no text can open or close a turn, and the formatted
text can be read back exactly.

Rows of a conversation are dealt to one task, sorted there and streamed: a task
holds one batch of rows at a time, however long a conversation is. Turns are taken
by ``turn``; equal or null turns follow by role and text, nulls first. Null roles and texts
count as empty, repeated rows stay, and rows without a conversation id form one
conversation. A turn whose role may not stand there is formatted all the same and
marked as not ``in_order``. Other input columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``opening`` holds the role, ``mark`` starts every control string."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    mark: tuple[str, str] = ("<", "|")
    learned: frozenset[str] = frozenset({"assistant"})
    start: str = ""
    follows: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            "": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )

    def escape(self, text: str) -> str:
        """Put one more backslash between the two characters of every mark."""
        a, b = self.mark
        return re.sub(rf"{re.escape(a)}(\\*){re.escape(b)}", lambda m: f"{a}{m[1]}\\{b}", text)

    def unescape(self, text: str) -> str:
        a, b = self.mark
        return re.sub(rf"{re.escape(a)}(\\*)\\{re.escape(b)}", lambda m: f"{a}{m[1]}{b}", text)

    def escape_role(self, role: str) -> str:
        return self.escape(role.replace("\\", "\\\\").replace("\n", "\\n"))

    def unescape_role(self, role: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(role))


def _text(value) -> str:
    return value if isinstance(value, str) else ""


def format_chats(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Text segments of every conversation, in order: ``conv_id``, ``segment`` (from 0), ``text``, ``loss``, ``in_order``.

    Joined, the segments of a conversation are its formatted text. Each turn has
    three: its opening, its escaped text and its closing.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, segment = object(), template.start, 0
        for frame in frames:
            rows = []
            for conv_id, role, text in zip(frame["conv_id"], frame["role"], frame["text"]):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if conv_id != current:
                    current, state, segment = conv_id, template.start, 0
                role = _text(role)
                valid = role in template.follows.get(state, ())
                state = role
                parts = (
                    (template.opening.replace("{role}", template.escape_role(role)), False),
                    (template.escape(_text(text)), role in template.learned),
                    (template.closing, False),
                )
                for part, loss in parts:
                    rows.append((conv_id, segment, part, loss, valid))
                    segment += 1
            out = pd.DataFrame(rows, columns=["conv_id", "segment", "text", "loss", "in_order"])
            yield out.astype({"conv_id": "Int64"})

    ordered = (
        conversations.selectExpr("cast(conv_id as long) conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )
    return ordered.mapInPandas(run, "conv_id long, segment long, text string, loss boolean, in_order boolean")


class _Reader:
    """Reads one formatted conversation back from its segments and digests what it finds."""

    def __init__(self, conv_id, template: ChatTemplate):
        before, after = template.opening.split("{role}")
        self.turn = re.compile(f"{re.escape(before)}(.*?){re.escape(after)}(.*?){re.escape(template.closing)}", re.S)
        self.template, self.conv_id, self.open = template, conv_id, []
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss, self.in_order = sha256(), sha256(), True

    def take(self, text: str, loss: bool, in_order: bool) -> None:
        self.chars += len(text)
        self.in_order &= in_order
        if loss:
            learned = self.template.unescape(text)
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())
        self.open.append(text)
        if text.endswith(self.template.closing):
            for role, body in self.turn.findall("".join(self.open)):
                self.turns += 1
                self.all.update(f"{self.template.unescape_role(role)}\n{self.template.unescape(body)}\n".encode())
            self.open = []

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, self.in_order


def read_back(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row for each conversation, from its formatted text and loss flags alone.

    Takes the result of :func:`format_chats` as it is, with every conversation in
    order within one partition. ``turns_sha256`` covers role, line break, text and
    line break of each turn; ``loss_sha256`` the learned texts, joined.
    """

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = None
        for frame in frames:
            done = []
            for conv_id, segment, text, loss, in_order in frame.itertuples(index=False, name=None):
                if segment == 0:
                    if reader:
                        done.append(reader.row())
                    reader = _Reader(None if pd.isna(conv_id) else int(conv_id), template)
                reader.take(text, loss, in_order)
            yield pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})
        if reader:
            yield pd.DataFrame([reader.row()], columns=names).astype({"conv_id": "Int64"})

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
    return segments.select("conv_id", "segment", "text", "loss", "in_order").mapInPandas(run, schema)
