"""Byte-pair encoding and decoding with a published word-end vocabulary.

New words of a batch are encoded together through a pair occurrence index: every adjacent pair
of symbols maps to all its positions, the pairs are applied in ascending rank, and each merge
updates only the lists of the neighbouring pairs. Words seen before come from a bounded memory.

Results equal those of the ``tokenizers`` library for the same file. Null text is empty text
and has no tokens; an empty table gives an empty table; repeated rows are encoded alike.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from staffline.llm.batches import keyed_text, map_batches, slices

# White space of the Unicode standard: what separates words.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
CHUNKS = regex.compile(rf"[^{SPACE}]+")
# Control characters that Python's str.split takes for white space, but Unicode does not.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
REMEMBERED_WORDS = 100_000
SLICE_BYTES = 1 << 20


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Token ids, merge ranks and special tokens of one tokenizer file."""

    def __init__(self, raw: bytes):
        spec = json.loads(raw)
        model = spec["model"]
        ids = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*ids.values(), *self.special.values()]) + 1
        self.tokens = [""] * self.size
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.last = np.array([ids[c + self.end] for c in letters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.left = np.array([ids[a] for a, _ in pairs], np.int64)
        self.right = np.array([ids[b] for _, b in pairs], np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        keys = self.left * self.size + self.right
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of every word, as packed little-endian 32-bit integers."""
        if not words:
            return []
        coded = [w.encode("utf-8", "surrogatepass") for w in words]
        ends = np.cumsum([len(c) for c in coded])
        starts = np.concatenate([[0], ends[:-1]])
        text = np.frombuffer(b"".join(coded), np.uint8)
        none = len(text)                      # stands for "no neighbour"
        symbol = np.append(self.inner[text], -1)
        symbol[ends - 1] = self.last[text[ends - 1]]
        after = np.arange(1, none + 2)
        after[ends - 1] = none
        before = np.arange(-1, none)
        before[starts] = none
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            """Add the pairs that begin at these positions to the lists of their ranks."""
            key = symbol[at] * self.size + symbol[after[at]]
            slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[slot] == key
            at, rank = at[found], self.by_key[slot[found]]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            for r, part in zip(rank[np.append(0, cuts)].tolist(), np.split(at, cuts)):
                if r in places:
                    places[r].append(part)
                else:
                    places[r] = [part]
                    heapq.heappush(active, r)

        first = np.arange(none)
        index(first[after[:-1] != none])
        while active:
            rank = heapq.heappop(active)
            lists = places.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            a, b = self.left[rank], self.right[rank]
            at = np.unique(at[(symbol[at] == a) & (symbol[after[at]] == b)])
            if a == b and len(at) > 1:        # in "aaa" the leftmost pair wins
                fresh = np.append(True, after[at[:-1]] != at[1:])
                run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            beyond = after[gone]
            symbol[at], symbol[gone] = self.merged[rank], -1
            after[at], before[beyond] = beyond, at
            ahead = before[at]
            index(np.concatenate([ahead[ahead != none], at[beyond != none]]))
        alive = symbol[:-1] >= 0
        packed = symbol[:-1][alive].astype("<u4").tobytes()
        stops = (np.cumsum(alive)[ends - 1] * 4).tolist()
        return [packed[i:j] for i, j in zip([0, *stops[:-1]], stops)]

    def learn(self, chunks: set[str]) -> None:
        """Encode pieces of text without white space and remember them."""
        if len(self.known) + len(chunks) > REMEMBERED_WORDS:
            self.known.clear()
        plain = [c for c in chunks if c.isalpha()]
        mixed = {c: WORDS.findall(c) for c in chunks if not c.isalpha()}
        single = list({*plain, *(w for ws in mixed.values() for w in ws)})
        ids = dict(zip(single, self.encode_words(single)))
        self.known.update((c, ids[c]) for c in plain)
        self.known.update((c, b"".join([ids[w] for w in ws])) for c, ws in mixed.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of every text."""
        parts: list[list] = []                # per text: chunk lists and ids of special tokens
        for text in texts:
            pieces = self.split_special.split(text) if "<" in text else [text]
            parts.append([self.special[p].to_bytes(4, "little") if p in self.special
                          else split_chunks(p) for p in pieces])
        new = {c for ps in parts for p in ps if isinstance(p, list) for c in p}
        missing = {c for c in new if c not in self.known}
        if missing:
            if len(self.known) + len(missing) > REMEMBERED_WORDS:
                missing = new                 # the memory is emptied first
            self.learn(missing)
        get = self.known.__getitem__
        return [b"".join([b"".join(map(get, p)) if isinstance(p, list) else p for p in ps])
                for ps in parts]

    def decode(self, packed: bytes) -> str:
        """The tokens of the ids, joined by blanks, as the file names no other decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def split_chunks(text: str) -> list[str]:
    """Normalised text cut at white space."""
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    return CHUNKS.findall(text) if SEPARATORS.search(text) else text.split()


@lru_cache(maxsize=2)
def load(raw: bytes) -> Vocabulary:
    return Vocabulary(raw)


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``id_col`` and ``tokens``: the ids of the whole text as packed little-endian uint32."""
    with open(tokenizer_file, "rb") as f:
        raw = f.read()

    def rows(batches):
        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                yield [batch.column(0), load(raw).encode(batch.column(1).to_pylist())]
        load(raw).known.clear()              # the next task may run other code in this process

    schema = StructType([StructField(id_col, docs.schema[id_col].dataType),
                         StructField("tokens", BinaryType())])
    return map_batches(keyed_text(docs, id_col, text_col), schema, rows)


def decode(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
           tokens_col: str = "tokens") -> DataFrame:
    """``id_col``, ``tokens`` and ``decoded``, the text that the tokens stand for."""
    with open(tokenizer_file, "rb") as f:
        raw = f.read()

    def rows(batches):
        for whole in batches:
            for batch in slices(whole, "tokens", SLICE_BYTES):
                packed = batch.column(1)
                yield [batch.column(0), packed,
                       pa.array([load(raw).decode(p or b"") for p in packed.to_pylist()])]

    schema = StructType([StructField(id_col, encoded.schema[id_col].dataType),
                         StructField("tokens", BinaryType()), StructField("decoded", StringType())])
    return map_batches(encoded.select(id_col, encoded[tokens_col].alias("tokens")), schema, rows)
