"""Remove long byte strings that occurred before, in any document.

Every string of ``min_bytes`` bytes is led by an anchor: the ``ANCHOR`` bytes in it with the smallest
hash. Equal strings have equal anchors, so texts are cut into pieces, runs of places led by one
anchor, and only pieces with the same anchor are compared. Copies of a piece are found by hash; the
different pieces of an anchor get an enhanced suffix array. A stack scan over its common prefixes
walks the tree of prefix intervals and reports every maximal repeat with all its places: those that
cannot grow to the right, being an interval, nor to the left, as different bytes precede them. All
places but the first are removed.

Copies under very common anchors are thinned out in shares first. Anchors with more different pieces
than one suffix array takes are compared by hashes of all their strings instead. Strings count as equal
if 128 bits of hashes are.

Null text is empty. Texts below ``min_bytes`` keep all. Rows without an id keep all and take no
part. Rows that repeat id and text are one document; other texts under one id are documents of
their own, in a fixed order. A very long text takes a few times its size in one task. An empty
table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, LongType, StructField, StructType)
from xxhash import xxh3_64_intdigest, xxh3_128_digest, xxh32_intdigest

from staffline.llm.batches import keyed_text, map_batches, slices
from staffline.session import new_work_dir

ANCHOR = 32
RUN = 128                # most places in a piece
BLOCK = 1 << 18          # bytes hashed at a time
PLACE_BITS = 20
TOGETHER = 2000          # pieces of several anchors in one suffix array
GROUP = 20_000           # most different pieces of one anchor in a suffix array
START_BITS = 31          # a text is shorter than 2 GB
ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                0xC2B2AE3D27D4EB4F], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD[1]
    return (x ^ (x >> np.uint64(29))) * ODD[2]


BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64) * ODD[0])


def anchors(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the anchor of the string of ``min_bytes`` at every place.

    Of equal hashes the first counts. ``data`` has less than 2 ** PLACE_BITS bytes.
    """
    low = BYTE_HASHES[data]
    for step, odd in zip((1, 2, 4, 8, 16), ODD):
        low = low[:-step] * odd + low[step:]
    hashes = mixed(low)
    below = np.uint64((1 << PLACE_BITS) - 1)
    low = (hashes & ~below) | np.arange(len(hashes), dtype=np.uint64)
    width, span = min_bytes - ANCHOR + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    first = ((np.minimum(low[:-rest], low[rest:]) if rest else low) & below).astype(np.int64)
    return hashes[first], first


def cut(texts: list[bytes], min_bytes: int) -> Iterator[tuple]:
    """Number of the text, place and number of places of every piece, with its anchor and a hash, and
    whether the anchor occurs again within the piece."""
    blocks, size = [], 0
    for n, text in enumerate(texts):
        for start in range(0, len(text) - min_bytes + 1, BLOCK):
            blocks.append((n, start, text[start:start + BLOCK + min_bytes - 1]))
            size += len(blocks[-1][2])
            if size >= BLOCK:
                yield from cut_blocks(blocks, min_bytes)
                blocks, size = [], 0
    if blocks:
        yield from cut_blocks(blocks, min_bytes)


def cut_blocks(blocks: list[tuple], min_bytes: int) -> Iterator[tuple]:
    joined = b"".join(b for _, _, b in blocks)
    lead, found_at = anchors(np.frombuffer(joined, np.uint8), min_bytes)
    ends = np.cumsum([len(b) for _, _, b in blocks])
    begins = ends - [len(b) for _, _, b in blocks]
    new = np.ones(len(lead) + 1, bool)
    new[1:-1] = lead[1:] != lead[:-1]
    new[begins] = True
    new[ends - min_bytes + 1] = True         # the places after it reach into the next block
    runs = np.flatnonzero(new)
    moves = np.concatenate([[0], np.cumsum(found_at[1:] != found_at[:-1])])
    again = moves[runs[1:] - 1] > moves[runs[:-1]]
    runs, counts = runs[:-1], np.diff(runs)
    block = np.searchsorted(ends, runs, "right")
    whole = runs + min_bytes <= ends[block]
    runs, counts, block, again = runs[whole], counts[whole], block[whole], again[whole]
    parts = -(-counts // RUN)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    runs, counts, block, again = (np.repeat(a, parts) for a in (runs, counts, block, again))
    runs, counts = runs + nth * RUN, np.minimum(counts - nth * RUN, RUN)
    numbers, firsts = (np.array([b[k] for b in blocks])[block] for k in (0, 1))
    prints = [xxh3_64_intdigest(joined[a:b]) for a, b in
              zip(runs.tolist(), (runs + counts + min_bytes - 1).tolist())]
    yield (numbers, runs - begins[block] + firsts, counts, lead[runs].view(np.int64),
           np.array(prints, np.uint64).view(np.int64), again.astype(np.int64))


def place(text: bytes) -> int:
    """What to add to a place in this text, to tell it from other texts with the same id."""
    return xxh32_intdigest(text) << START_BITS


def fields(id_type, *longs: str) -> list[StructField]:
    return [StructField("id", id_type), *[StructField(c, LongType()) for c in longs]]


def pieces(held: DataFrame, min_bytes: int) -> DataFrame:
    """``id``, ``at``, ``places``, ``anchor``, ``print`` and ``again`` of every piece of every text."""

    def rows(batches):
        for whole in batches:
            for batch in slices(whole, "text", 4 << 20):
                texts = batch.column(1).cast(pa.binary()).to_pylist()
                above = np.array([place(t) for t in texts], np.int64)
                for number, start, *others in cut(texts, min_bytes):
                    yield [batch.column(0).take(pa.array(number)), pa.array(above[number] + start),
                           *map(pa.array, others)]

    schema = StructType(fields(held.schema["id"].dataType, "at", "places", "anchor", "print", "again"))
    return map_batches(held, schema, rows)


def common_anchors(every: DataFrame) -> list[int]:
    """Anchors that lead about a thousandth of all pieces or more, so a thousand at most.

    A sample of rows finds them. Which ones it names decides only the way they are compared.
    """
    sample = every.sample(0.02, seed=1).select("anchor")
    least = max(sample.count() / 1000, 20)
    return [a for a, _ in sample.groupBy("anchor").agg(F.count("*").alias("n"))
            .filter(F.col("n") > least).collect()]


def first_copies(rows: DataFrame, keys: list[str], folder: str) -> tuple[DataFrame, DataFrame]:
    """Rows that are first among those with equal ``keys`` dealt to the same share, and all others.

    The rows are dealt over about as many shares as the root of their number, so a key that holds a
    third of them leaves no more than that many to compare.
    """
    shares = int(rows.count() ** .5) + 1
    share = F.pmod(F.xxhash64("id", "at"), F.lit(shares))
    in_share = Window.partitionBy(*keys, "share").orderBy("id", "at")
    (rows.withColumn("share", share).withColumn("copy", F.dense_rank().over(in_share))
     .drop("share").write.parquet(folder))
    dealt = rows.sparkSession.read.parquet(folder)
    return dealt.filter("copy = 1").drop("copy"), dealt.filter("copy > 1").drop("copy")


def maximal_repeats(common: list[int], before: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Length, begin and end of every interval of sorted suffixes that is a maximal repeat.

    ``common[i]`` is the length of the common prefix of suffixes i and i + 1, and ``before`` the byte
    in front of each, negative where unknown. An interval whose places all follow the same byte is
    part of a longer repeat that starts there.
    """
    open_ones: list[list[int]] = []              # length, begin, byte before or -1
    for i, length in enumerate([*common, 0]):
        begin, byte = i, before[i]
        while open_ones and open_ones[-1][0] > length:
            closed, begin, other = open_ones.pop()
            byte = byte if byte == other else -1
            if byte < 0:
                yield closed, begin, i + 1
        if open_ones and open_ones[-1][0] == length:
            if open_ones[-1][2] != byte:
                open_ones[-1][2] = -1
        elif length >= least:
            open_ones.append([length, begin, byte])


def repeated_strings(places: list[int], data: list[bytes], min_bytes: int) -> tuple:
    """Piece and offset of every sorted suffix of these pieces, and all maximal repeats among them as
    length, begin and end; a repeat that lies within another's interval comes first."""
    joined = b"".join(data) + bytes(RUN + min_bytes)
    sizes, counts = np.array([len(d) for d in data]), np.array(places)
    ends = np.cumsum(sizes)
    piece = np.repeat(np.arange(len(data)), counts)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    start, end = (ends - sizes)[piece] + offset, ends[piece]
    suffixes = [joined[a:b] for a, b in zip(start.tolist(), end.tolist())]
    order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__))
    piece, offset, start, size = piece[order], offset[order], start[order], (end - start)[order]
    text = np.frombuffer(joined, np.uint8)
    prefixes = np.lib.stride_tricks.sliding_window_view(text, RUN + min_bytes)
    common = np.zeros(len(order) - 1, np.int64)
    for k in range(0, len(common), 10_000):
        rows = prefixes[start[k:k + 10_001]]
        differ = rows[1:] != rows[:-1]
        common[k:k + 10_000] = np.where(differ.any(1), differ.argmax(1), RUN + min_bytes)
    common = np.minimum(common, np.minimum(size[1:], size[:-1]))
    before = np.where(offset > 0, text[start - 1].astype(np.int64), -1)
    return piece, offset, list(maximal_repeats(common.tolist(), before.tolist(), min_bytes))


def later_strings(ids: list, at: list[int], places: list[int], data: list[bytes], min_bytes: int) -> list:
    """``id``, ``at`` and ``length`` of all but the first place of every repeat in these pieces."""
    piece, offset, found = repeated_strings(places, data, min_bytes)
    number = {i: n for n, i in enumerate(sorted(set(ids)))}
    doc, place_ = np.array([number[i] for i in ids])[piece], np.array(at)[piece] + offset
    order = np.lexsort((place_, doc))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(np.r_[0, (np.diff(doc[order]) != 0) | (np.diff(place_[order]) != 0)])
    length = np.zeros(len(order), np.int64)
    for size, a, b in found:
        own, ranks = length[a:b], rank[a:b]
        own[(own == 0) & (ranks != ranks.min())] = size
    # Within a piece, only strings that reach further than those before them add anything.
    order = order[length[order] > 0]
    reach = place_[order] + length[order]
    same = np.r_[False, piece[order][1:] == piece[order][:-1]] if len(order) else np.zeros(0, bool)
    order = order[~same | np.r_[True, reach[1:] > reach[:-1]][:len(order)]]
    return [[ids[k] for k in piece[order].tolist()], place_[order].tolist(), length[order].tolist()]


def repeats(parts: DataFrame, min_bytes: int) -> DataFrame:
    """``id``, ``at`` and ``length`` of the strings in ``parts`` that occurred before.

    ``parts`` has the bytes of the different pieces of each anchor. A task takes whole anchors, a
    few thousand pieces at a time.
    """

    def rows(batches):
        waiting, current = [], None
        for batch in batches:
            for anchor, *piece in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != current and len(waiting) >= TOGETHER:
                    yield later_strings(*map(list, zip(*waiting)), min_bytes)
                    waiting = []
                current = anchor
                waiting.append(piece)
        if waiting:
            yield later_strings(*map(list, zip(*waiting)), min_bytes)

    schema = StructType(fields(parts.schema["id"].dataType, "at", "length"))
    ordered = parts.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(ordered.select("anchor", "id", "at", "places", "data"), schema, rows)


def repeats_by_hash(parts: DataFrame, min_bytes: int, folder: str) -> DataFrame:
    """The later places of all equal strings of ``min_bytes`` bytes, for very large groups."""

    def rows(batches):
        for batch in batches:
            for i, at, places, data in zip(*(c.to_pylist() for c in batch.columns)):
                yield [[i] * places, list(range(at, at + places)),
                       [xxh3_128_digest(data[k:k + min_bytes]) for k in range(places)]]

    schema = StructType([*fields(parts.schema["id"].dataType, "at"), StructField("string", BinaryType())])
    path = f"{folder}/strings"
    map_batches(parts.select("id", "at", "places", "data"), schema, rows).write.parquet(path)
    first, later = first_copies(parts.sparkSession.read.parquet(path), ["string"], f"{folder}/dealt-strings")
    in_order = Window.partitionBy("string").orderBy("id", "at")
    again = first.withColumn("copy", F.dense_rank().over(in_order)).filter("copy > 1")
    return later.select("id", "at").unionByName(again.select("id", "at")).withColumn(
        "length", F.lit(min_bytes).cast("bigint"))


def with_bytes(held: DataFrame, wanted: DataFrame, min_bytes: int) -> DataFrame:
    """The wanted pieces with their ``data``, read from the texts."""

    def rows(batches):
        for whole in batches:
            for batch in slices(whole, 1, 4 << 20):
                out: list[tuple] = []
                for i, text, list_ in zip(batch.column(0).to_pylist(),
                                          batch.column(1).cast(pa.binary()).to_pylist(),
                                          batch.column(2).to_pylist()):
                    above = place(text)
                    for p in list_:
                        start = p["at"] - above
                        if 0 <= start < 1 << START_BITS:
                            out.append((i, p["at"], p["places"], p["anchor"], p["n"],
                                        text[start:start + p["places"] + min_bytes - 1]))
                if out:
                    yield [list(c) for c in zip(*out)]

    lists = wanted.groupBy("id").agg(F.collect_list(F.struct("at", "places", "anchor", "n")).alias("list"))
    schema = StructType([*fields(held.schema["id"].dataType, "at", "places", "anchor", "n"),
                         StructField("data", BinaryType())])
    return map_batches(held.join(lists, "id").select("id", "text", "list"), schema, rows)


def later_places(held: DataFrame, min_bytes: int) -> DataFrame:
    """``id``, ``at`` and ``length`` of byte strings that occurred before; together they cover all."""
    spark = held.sparkSession
    folder = new_work_dir(spark, "repeated-bytes")

    def kept(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    every = kept("pieces", pieces(held, min_bytes))
    common = F.col("anchor").isin(common_anchors(every))
    first, later = first_copies(every.filter(common), ["anchor", "print"], f"{folder}/common")
    # A part of the common anchors, so no more than those.
    kinds = first.groupBy("anchor").agg(F.approx_count_distinct("print").alias("kinds"))
    wide = F.col("anchor").isin([a for a, _ in kinds.filter(F.col("kinds") > GROUP).collect()])
    by_anchor = Window.partitionBy("anchor")
    copies = Window.partitionBy("anchor", "print").orderBy("id", "at")
    sifted = (every.filter(~common).unionByName(first.filter(~wide))
              .repartition("anchor").withColumn("copy", F.dense_rank().over(copies))
              .withColumn("n", F.sum(F.when(F.col("copy") == 1, 1)).over(by_anchor))
              .withColumn("again", F.max("again").over(by_anchor))
              .filter("copy > 1 OR n > 1 OR again > 0"))
    sifted = kept("sifted", sifted.drop("print"))
    wanted = (sifted.filter("copy = 1 AND (n > 1 OR again > 0)").select("anchor", "id", "at", "places", "n")
              .unionByName(first.filter(wide).select(
                  "anchor", "id", "at", "places", F.lit(GROUP + 1).cast("bigint").alias("n"))))
    parts = kept("parts", with_bytes(held, wanted, min_bytes))
    copied = later.select("id", "at", "places").unionByName(
        sifted.filter("copy > 1").select("id", "at", "places"))
    return (copied.select("id", "at", (F.col("places") + min_bytes - 1).alias("length"))
            .unionByName(repeats(parts.filter(F.col("n") <= GROUP), min_bytes))
            .unionByName(repeats_by_hash(parts.filter(F.col("n") > GROUP), min_bytes, folder)))


def remaining(text: bytes, at: np.ndarray, length: np.ndarray) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of gaps that they leave."""
    start = at - place(text)
    own = (start >= 0) & (start < 1 << START_BITS)
    order = np.argsort(start[own])
    start, reach = start[own][order], np.maximum.accumulate((start + length)[own][order])
    if not len(start):
        return text, 0
    new = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
    begins, ends = start[new].tolist(), reach[np.r_[new[1:] - 1, len(reach) - 1]].tolist()
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*begins, len(text)])), len(new)


def remove_repeats(docs: DataFrame, min_bytes: int = 100, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` removed, and the ``kept`` bytes.

    A byte goes if a string of ``min_bytes`` bytes covers it that also starts earlier: in a document
    with a smaller id, or further up in the same one. ``kept`` is binary, as a cut may fall within a
    character.
    """
    if min_bytes <= ANCHOR:
        raise ValueError(f"min_bytes must be above {ANCHOR}")
    texts = keyed_text(docs, id_col, text_col)
    found = later_places(texts.filter("id IS NOT NULL"), min_bytes)
    spans = found.groupBy("id").agg(F.collect_list(F.struct("at", "length")).alias("spans"))

    def rows(batches):
        for whole in batches:
            for batch in slices(whole, 1, 4 << 20):
                data = batch.column(1).cast(pa.binary()).to_pylist()
                spans = batch.column(2)
                at, length = (c.to_numpy() for c in spans.values.flatten())
                ends = np.cumsum(np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False))
                                 ).astype(int) + spans.offsets[0].as_py()
                left = [remaining(t, at[a:b], length[a:b]) if b > a else (t, 0) for t, a, b in
                        zip(data, [spans.offsets[0].as_py(), *ends.tolist()], ends.tolist())]
                yield [batch.column(0), [len(t) for t in data], [len(t) - len(k) for t, (k, _) in zip(data, left)],
                       [n for _, n in left], [k for k, _ in left]]

    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("n_bytes", LongType()),
                         StructField("n_removed", LongType()), StructField("n_spans", LongType()),
                         StructField("kept", BinaryType())])
    return map_batches(texts.join(spans, "id", "left").select("id", "text", "spans"), schema, rows)
