"""Rearrange texts so that a model learns to fill in the middle.

A text is cut into prefix, middle and suffix at two places drawn from its id, and written with the
middle last. Cuts are found in the UTF-8 bytes. A sparse index of the characters that take more than
one byte converts them to code points and back; everything between those characters is arithmetic.

Null text is empty text. Empty texts and texts that hold one of the marks stay plain. The draw
depends on the id alone: rows that repeat an id are cut at the same shares of their units, and a
null id counts as an empty one. A very long text takes a few times its size in one task. An empty
table gives an empty table.
"""

from __future__ import annotations

import hashlib
import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staffline.llm.batches import keyed_text, map_batches, slices

WHITE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


@dataclass(frozen=True)
class MiddleFormat:
    """Marks before each part, the share of texts to rearrange, and of those with the suffix first.

    Shares are whole percentages.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    rearranged: int = 50
    suffix_first: int = 80
    seed: int = 42

    def __post_init__(self):
        if any(a[0] in b[1:] for a in self.marks() for b in self.marks()):
            raise ValueError("no mark may hold the first character of a mark again")

    def marks(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle

    def draws(self, doc_id) -> tuple[int, int, int, int]:
        text = f"{self.seed}:{'' if doc_id is None else doc_id}"
        return struct.unpack(">4I", hashlib.sha256(text.encode()).digest()[:16])


class WideCharacters:
    """Where a UTF-8 text has characters of several bytes, and how many bytes they add so far."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])

    def chars(self, cuts: np.ndarray) -> np.ndarray:
        """Code points before each byte position."""
        return cuts - self.excess[np.searchsorted(self.at, cuts)]

    def bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Bytes before each code point position."""
        return cuts + self.excess[np.searchsorted(self.at - self.excess[:-1], cuts)]


def word_ends(data: np.ndarray) -> np.ndarray:
    """The byte after each word, which owns the white space before it; white space at the end of a
    text is a word too."""
    white = WHITE[data]
    ends = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    return np.append(ends, len(data)) if len(data) else ends


def arrange(data: bytes, doc_id, fmt: MiddleFormat, by_character: bool) -> tuple:
    """Number of units, form, code points of prefix and middle, and the output of one text."""
    text = np.frombuffer(data, np.uint8)
    if by_character:
        wide = WideCharacters(text)
        units = len(data) - int(wide.excess[-1])
    else:
        ends = word_ends(text)
        units = len(ends)
    first, second, form, order = fmt.draws(doc_id)
    marks = [m.encode() for m in fmt.marks()]
    if not data or form % 100 >= fmt.rearranged or any(m in data for m in marks):
        return units, "plain", None, None, data
    cuts = np.sort([first % (units + 1), second % (units + 1)])
    if by_character:
        cuts = wide.bytes(cuts)
    else:
        wide, cuts = WideCharacters(text), np.concatenate([[0], ends])[cuts]
    a, b = cuts.tolist()
    chars = wide.chars(cuts).tolist()
    prefix, suffix, middle = marks[0] + data[:a], marks[1] + data[b:], marks[2] + data[a:b]
    if order % 100 < fmt.suffix_first:
        return units, "spm", chars[0], chars[1] - chars[0], suffix + prefix + middle
    return units, "psm", chars[0], chars[1] - chars[0], prefix + suffix + middle


def fill_in_middle(docs: DataFrame, fmt: MiddleFormat = MiddleFormat(), by_character: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output``.

    ``form`` is ``plain``, ``psm`` or ``spm`` by the order of the parts. Units are words, or code
    points with ``by_character``.
    """

    def rows(batches):
        for whole in batches:
            for batch in slices(whole, "text", 4 << 20):
                texts = batch.column(1).cast(pa.binary()).to_pylist()
                columns = [list(c) for c in zip(*(arrange(t, i, fmt, by_character) for i, t in
                                                  zip(batch.column(0).to_pylist(), texts)))]
                output = pa.array(columns[4], pa.binary()).cast(pa.string(), safe=False)
                yield [batch.column(0), *columns[:4], output]

    schema = StructType([StructField(id_col, docs.schema[id_col].dataType),
                         StructField("n", LongType()), StructField("form", StringType()),
                         StructField("prefix_chars", LongType()),
                         StructField("middle_chars", LongType()), StructField("output", StringType())])
    return map_batches(keyed_text(docs, id_col, text_col), schema, rows)


def restored(fmt: MiddleFormat = MiddleFormat()) -> Column:
    """The original text, from the columns ``output`` and ``form``."""
    p, s, m = (f"\\Q{mark}\\E" for mark in fmt.marks())
    prefix_first = F.regexp_replace("output", f"(?s)^{p}(.*?){s}(.*?){m}(.*)$", "$1$3$2")
    suffix_first = F.regexp_replace("output", f"(?s)^{s}(.*?){p}(.*?){m}(.*)$", "$2$3$1")
    return (F.when(F.col("form") == "psm", prefix_first)
            .when(F.col("form") == "spm", suffix_first).otherwise(F.col("output")))
