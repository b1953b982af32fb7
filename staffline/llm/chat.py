"""Format conversations as training text with a loss flag per segment.

A declarative template names the marks around a turn, the roles whose text is learned, and a
finite-state machine of which role may follow which. Control strings inside a text are escaped by
a backslash after their first character, and backslashes are doubled, so the text can be read
back exactly.

Null text is empty text and a null role is an empty, unexpected role. Turns that break the order
are formatted like all others and flagged. Turns with equal numbers are ordered by role and text.
An empty table gives an empty table.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField, StructType)

from staffline.llm.batches import map_batches

START = ""


@dataclass(frozen=True)
class ChatTemplate:
    """Marks of a turn, control strings to escape, learned roles, and the order of roles."""

    before: str = "<|im_start|>"
    between: str = "\n"
    after: str = "<|im_end|>\n"
    control: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",),
        "assistant": ("user",)})

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for mark in self.control:
            text = text.replace(mark, f"{mark[0]}\\{mark[1:]}")
        return text

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text

    def escape_role(self, role: str) -> str:
        """Roles end at the first line break, so theirs are written as a backslash and a blank."""
        return self.escape(role).replace("\n", "\\ ")

    def unescape_role(self, role: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == " " else m[1], role)

    def pattern(self) -> re.Pattern:
        """A whole formatted turn, with its escaped role and text."""
        return re.compile(f"{re.escape(self.before)}([^\n]*?){re.escape(self.between)}(.*)"
                          f"{re.escape(self.after)}", re.DOTALL)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(),
                         id_col: str = "conv_id") -> DataFrame:
    """Segments in reading order: ``id_col``, ``position``, ``segment``, ``loss``, ``in_order``.

    ``turns`` has ``id_col``, ``turn``, ``role`` and ``text``. A conversation stays in one
    partition, sorted there, and streams through; no task holds more than a batch of turns.
    """

    def rows(batches):
        current, state, position = object(), START, 0
        for batch in batches:
            out: list[tuple] = []
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv != current:
                    current, state, position = conv, START, 0
                fits = role in template.follows.get(state, ())
                state = role
                parts = ((template.before + template.escape_role(role) + template.between, False),
                         (template.escape(text), role in template.learned), (template.after, False))
                for part, loss in parts:
                    out.append((conv, position, part, loss, fits))
                    position += 1
            yield [list(c) for c in zip(*out)] if out else [[]] * 5

    schema = StructType([StructField(id_col, turns.schema[id_col].dataType),
                         StructField("position", LongType()), StructField("segment", StringType()),
                         StructField("loss", BooleanType()), StructField("in_order", BooleanType())])
    ordered = (turns.select(F.col(id_col).alias("id"), "turn",
                            F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .repartition("id").sortWithinPartitions("id", "turn", "role", "text"))
    return map_batches(ordered.select("id", "role", "text"), schema, rows)


class Digest:
    """What is read back from the segments of one conversation."""

    def __init__(self, conv, template: ChatTemplate, pattern: re.Pattern):
        self.conv, self.template, self.pattern = conv, template, pattern
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.valid, self.open = True, ""

    def add(self, segment: str, loss: bool, in_order: bool) -> None:
        self.chars += len(segment)
        self.valid &= in_order
        if loss:
            text = self.template.unescape(segment)
            self.loss_chars += len(text)
            self.learned.update(text.encode("utf-8", "surrogatepass"))
        self.open += segment
        if turn := self.pattern.fullmatch(self.open):
            role, text = self.template.unescape_role(turn[1]), self.template.unescape(turn[2])
            self.turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
            self.n_turns, self.open = self.n_turns + 1, ""

    def row(self) -> tuple:
        return (self.conv, self.n_turns, self.turns.hexdigest(), self.loss_chars,
                self.learned.hexdigest(), self.chars, self.valid)


def read_back(segments: DataFrame, template: ChatTemplate = ChatTemplate(),
              id_col: str = "conv_id") -> DataFrame:
    """Digests of every conversation, parsed from the output of ``format_conversations``.

    ``turns_sha256`` covers role and text of each turn, ``loss_sha256`` the learned text.
    """
    pattern = template.pattern()

    def rows(batches) -> Iterator[list]:
        open_one: Digest | None = None
        for batch in batches:
            done = []
            for conv, _, segment, loss, fits in zip(*(c.to_pylist() for c in batch.columns)):
                if open_one is None or conv != open_one.conv:
                    done += [open_one.row()] if open_one else []
                    open_one = Digest(conv, template, pattern)
                open_one.add(segment, loss, fits)
            if done:
                yield [list(c) for c in zip(*done)]
        if open_one:
            yield [[x] for x in open_one.row()]

    schema = StructType([StructField(id_col, segments.schema[id_col].dataType),
                         StructField("n_turns", LongType()), StructField("turns_sha256", StringType()),
                         StructField("loss_chars", LongType()), StructField("loss_sha256", StringType()),
                         StructField("formatted_chars", LongType()), StructField("valid", BooleanType())])
    return map_batches(segments, schema, rows)
