"""Find training passages that hold items of a test set.

The test items form an inverted index with BM25 impacts, each divided by the score the item gives
itself, so 1 means that every word of the item is there. A first filter sums, for every passage of
every document, all postings of its rarer words, plus the most that common words can add; passages
in which no item can reach the threshold by this upper bound are left out, which loses no hit. The
others query the index by block-max WAND: items whose summed upper bounds stay below the threshold
are skipped, all others are scored. A hit counts when both the item's question and its answer
overlap the passage.

Null and empty texts hold nothing, and items without words match nothing. Repeated items are
reported under each of their ids. Empty tables give an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField,
                               StructType)

from staffline.llm.batches import keyed_text, map_batches, slices
from staffline.session import new_work_dir

K1, B = 1.2, 0.75
POSTINGS_IN_BLOCK = 64
ITEMS_AT_ONCE = 20_000
SHINGLE = 5
PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


def words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(PUNCTUATION).split()


def shingles(tokens: list[bytes], size: int) -> set:
    return set(zip(*(tokens[i:] for i in range(size))))


def impacts(items: DataFrame) -> DataFrame:
    """``item``, ``word``, ``impact`` of ``items(item, question, answer)``, summing to 1 by item."""
    split = F.udf(lambda q, a: [w.decode("utf-8", "surrogatepass") for w in words(q) + words(a)],
                  ArrayType(StringType()))
    terms = (items.select("item", split("question", "answer").alias("ws"))
             .select("item", F.size("ws").alias("size"), F.explode("ws").alias("word"))
             .groupBy("item", "size", "word").agg(F.count("*").alias("tf")))
    lengths = items.select(F.size(split("question", "answer")).alias("n")).filter("n > 0")
    total = lengths.agg(F.count("*").alias("items"), F.avg("n").alias("mean"))
    seen = terms.groupBy("word").agg(F.count("*").alias("df"))
    scored = terms.join(seen, "word").crossJoin(F.broadcast(total)).select(
        "item", "word", (F.log(1 + (F.col("items") - F.col("df") + 0.5) / (F.col("df") + 0.5))
                         * F.col("tf") * (K1 + 1)
                         / (F.col("tf") + K1 * (1 - B + B * F.col("size") / F.col("mean")))).alias("s"))
    own = scored.groupBy("item").agg(F.sum("s").alias("own"))
    return scored.join(own, "item").select("item", "word", (F.col("s") / F.col("own")).alias("impact"))


class Index:
    """Postings of a block of items, with the largest impact of each word and of each block."""

    def __init__(self, items: list[tuple], weights: list[tuple]):
        self.ids = [i for i, _, _, _ in items]
        number = {key: n for n, (_, key, _, _) in enumerate(items)}
        self.questions = [words(q) for _, _, q, _ in items]
        self.answers = [set(words(a)) for _, _, _, a in items]
        self.longest = max((len(words(q)) + len(words(a)) for _, _, q, a in items), default=1)
        found: dict[bytes, list[tuple[int, float]]] = {}
        for key, word, impact in weights:
            found.setdefault(word.encode("utf-8", "surrogatepass"), []).append((number[key], impact))
        self.term = {w: n for n, w in enumerate(found, 1)}
        self.items, self.impacts, self.blocks = [[]], [[]], [[]]
        for postings in found.values():
            postings.sort()
            self.items.append([i for i, _ in postings])
            self.impacts.append([x for _, x in postings])
            self.blocks.append([max(self.impacts[-1][k:k + POSTINGS_IN_BLOCK])
                                for k in range(0, len(postings), POSTINGS_IN_BLOCK)])
        self.most = np.array([max(x, default=0.0) for x in self.impacts])

    def search(self, terms: list[int], threshold: float) -> Iterator[tuple[int, float]]:
        """All items that reach the threshold for a set of words, by block-max WAND."""
        at = dict.fromkeys(terms, 0)
        item, most = self.items, self.most
        while True:
            live = sorted((item[t][p], t) for t, p in at.items() if p < len(item[t]))
            total, pivot = 0.0, None
            for i, t in live:
                total += most[t]
                if total >= threshold:
                    pivot = i
                    break
            if pivot is None:
                return
            near = [t for i, t in live if i <= pivot]
            for t in near:
                at[t] = bisect_left(item[t], pivot, at[t])
            near = [t for t in near if at[t] < len(item[t])]
            bound = sum(self.blocks[t][at[t] // POSTINGS_IN_BLOCK] for t in near)
            if bound >= threshold:
                there = [t for t in near if item[t][at[t]] == pivot]
                score = sum(self.impacts[t][at[t]] for t in there)
                if score >= threshold:
                    yield pivot, score
                beyond = pivot + 1
            else:                             # no item can qualify before one of the blocks ends
                ends = [item[t][min((at[t] // POSTINGS_IN_BLOCK + 1) * POSTINGS_IN_BLOCK,
                                    len(item[t])) - 1] + 1 for t in near]
                beyond = max(pivot + 1, min([*ends, *(i for i, _ in live if i > pivot)],
                                            default=pivot + 1))
            for t in near:
                at[t] = bisect_left(item[t], beyond, at[t])

    def bound(self, threshold: float) -> None:
        """Prepare ``candidates``: set aside the most common words, which no item needs.

        Together they never give an item more than half the threshold, so an item that reaches
        it must also share rarer words with the passage, and only their postings are summed.
        """
        self.common = np.zeros(len(self.ids))
        rare = np.ones(len(self.items), bool)
        for t in sorted(range(len(self.items)), key=lambda t: -len(self.items[t])):
            more = self.common.copy()
            more[self.items[t]] += self.impacts[t]
            if more.max(initial=0) > threshold / 2:
                break
            self.common, rare[t] = more, False
        self.sizes = np.where(rare, [len(x) for x in self.items], 0)
        self.begins = np.cumsum(self.sizes) - self.sizes
        kept = np.flatnonzero(self.sizes)
        self.flat_items = np.array([i for t in kept for i in self.items[t]], np.int64)
        self.flat_impacts = np.array([x for t in kept for x in self.impacts[t]])

    def candidates(self, terms: np.ndarray, segment: np.ndarray, threshold: float) -> np.ndarray:
        """Segments that, with the one after, may hold an item: an upper bound per item."""
        rare = self.sizes[terms] > 0
        codes = np.unique(segment[rare] * len(self.sizes) + terms[rare])
        segment, terms = codes // len(self.sizes), codes % len(self.sizes)
        size = self.sizes[terms]
        at = np.arange(size.sum()) + np.repeat(self.begins[terms] - np.cumsum(size) + size, size)
        segment = np.repeat(segment, size)
        codes = np.concatenate([segment, segment - 1]) * len(self.ids) + np.tile(self.flat_items[at], 2)
        codes, row = np.unique(codes, return_inverse=True)
        total = np.bincount(row, np.tile(self.flat_impacts[at], 2), len(codes))
        enough = total + self.common[codes % len(self.ids)] >= threshold - 1e-9
        return np.unique(codes[enough] // len(self.ids))

    def hits(self, texts: list[str], threshold: float, overlap: float) -> Iterator[tuple]:
        """For every item found in a text: the text's number, the item, score, overlaps, place."""
        if not self.ids:
            return
        tokens = [words(t) for t in texts]
        n_segments = np.array([len(w) // self.longest + 2 for w in tokens])
        first = np.cumsum(n_segments) - n_segments + 1  # an empty segment parts the texts
        terms = [np.fromiter(map(self.term.get, w, repeat(0)), np.int64, len(w)) for w in tokens]
        segment = [f + np.arange(len(w)) // self.longest for f, w in zip(first.tolist(), tokens)]
        found: dict[tuple[int, int], tuple] = {}
        for k in self.candidates(np.concatenate(terms), np.concatenate(segment), threshold).tolist():
            n = max(int(np.searchsorted(first, k, "right")) - 1, 0)
            start = max(k - int(first[n]), 0) * self.longest
            passage = tokens[n][start:start + 2 * self.longest]
            own = np.unique(terms[n][start:start + 2 * self.longest])
            grams: dict[int, set] = {}
            for i, score in self.search(own[own > 0].tolist(), threshold):
                question, answer = self.questions[i], self.answers[i]
                size = min(SHINGLE, len(question))
                if size and size not in grams:
                    grams[size] = shingles(passage, size)
                asked = shingles(question, size) if size else set()
                in_question = len(asked & grams[size]) / len(asked) if asked else 1.0
                in_answer = len(answer.intersection(passage)) / len(answer) if answer else 1.0
                row = (score, in_question, in_answer, start)
                if min(in_question, in_answer) >= overlap and row > found.get((n, i), (0,)):
                    found[n, i] = row
        for (n, i), row in found.items():
            yield n, self.ids[i], *row


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and test item found in it.

    ``items`` has ``item_id``, ``question`` and ``answer``. Returns ``id_col``, ``item_id``,
    ``score`` (share of the item's own BM25 score), ``question_overlap`` (share of its five-word
    shingles), ``answer_overlap`` (share of its words) and ``first_word``, where the passage
    begins. The index is built and searched in blocks of ``ITEMS_AT_ONCE`` items, one after another,
    so it fits the driver and any executor.
    """
    key = F.sha2(F.concat_ws("\n", F.coalesce(F.col("item_id").cast("string"), F.lit("")),
                             F.coalesce("question", F.lit("")), F.coalesce("answer", F.lit(""))), 256)
    items = items.select("item_id", "question", "answer", key.alias("item")).dropDuplicates(["item"])
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    weights = impacts(items)
    item_type = items.schema["item_id"].dataType
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType),
                         StructField("item_id", item_type), StructField("score", DoubleType()),
                         StructField("question_overlap", DoubleType()),
                         StructField("answer_overlap", DoubleType()),
                         StructField("first_word", LongType())])
    texts = keyed_text(docs, id_col, text_col)
    spark = docs.sparkSession
    folder = new_work_dir(spark, "decontamination") if blocks > 1 else None

    def search(block: int) -> DataFrame:
        own = F.pmod(F.xxhash64("item"), F.lit(blocks)) == block
        index = Index([tuple(r) for r in items.filter(own).select(
            "item_id", "item", "question", "answer").orderBy("item").collect()],
            [tuple(r) for r in weights.filter(own).collect()])
        index.bound(threshold)

        def rows(batches, index=index):
            for whole in batches:
                for batch in slices(whole, "text", 4 << 20):
                    ids = batch.column(0).to_pylist()
                    out = [(ids[n], *hit) for n, *hit in
                           index.hits(batch.column(1).to_pylist(), threshold, overlap)]
                    yield [list(c) for c in zip(*out)] if out else [[]] * 6

        found = map_batches(texts, schema, rows)
        if folder:                           # written now, so that only one index is held at a time
            found.write.parquet(f"{folder}/{block}")
        return found

    if not folder:
        return search(0)
    for block in range(blocks):
        search(block)
    return spark.read.schema(schema).parquet(*[f"{folder}/{block}" for block in range(blocks)])


def questions_and_answers(items: DataFrame, answer_share: float = 0.25) -> DataFrame:
    """Test items stored as one text: the last ``answer_share`` of the words is the answer."""
    n = F.size("ws")
    answer = F.ceil(n * answer_share).cast("int")
    return (items.select("item_id", F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+").alias("ws"))
            .select("item_id", F.array_join(F.slice("ws", F.lit(1), n - answer), " ").alias("question"),
                    F.array_join(F.slice("ws", n - answer + 1, answer), " ").alias("answer")))
