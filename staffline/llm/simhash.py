"""Near-duplicate detection with SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints within ``max_bits`` differing bits share a variant that lies within half that
distance of both. Every distinct fingerprint therefore emits all its variants within half the
distance, variants meet by a shuffle on their leading bits, and fingerprints that share a variant
are linked. A task writes one link per fingerprint and group, never all pairs of a group. Groups
that grow too large, as fingerprints of one family share their leading bits, are dealt again by
further bits.

Texts are lower-cased in A-Z and cut at ASCII white space. Null, empty and blank texts have the
fingerprint zero and are linked like any other; an empty table gives an empty table; rows without
an id keep a null component unless their fingerprint is linked to one with an id.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from xxhash import xxh64_intdigest

from staffline.llm.batches import keyed_text, map_batches, slices
from staffline.llm.components import components
from staffline.session import new_work_dir

SEED = 42
BITS = 64
BLOCK = 1 << 16
LANES = np.uint64(0x0101010101010101)
BUCKET_ROWS = 50_000                         # on average
MOST_BUCKET_ROWS = 400_000                   # beyond it, a bucket is dealt again
DEEPER_BITS = 8
MOST_DEALT_BITS = 56                         # few enough distinct fingerprints lie near so long a prefix
VARIANTS_AT_ONCE = 4_000_000


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set, by eight byte-wide counters per 64-bit word."""
    rows = np.pad(hashes, (0, -len(hashes) % 255)).reshape(-1, 255)
    lanes = np.stack([((rows >> np.uint64(k)) & LANES).sum(axis=1) for k in range(8)])
    return lanes.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64).T.ravel()


def fingerprint(text: str, words_in_shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit number."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(words_in_shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[:len(words) - size + 1]
    ends = ends[size - 1:]
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), BLOCK):
        spans = zip(starts[i:i + BLOCK].tolist(), ends[i:i + BLOCK].tolist())
        counts += bit_counts(np.array([xxh64_intdigest(joined[s:e], SEED) for s, e in spans],
                                      np.uint64))
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    def rows(batches):
        for whole in batches:
            for batch in slices(whole, "text", 4 << 20):
                yield [batch.column(0),
                       [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]]

    schema = StructType([StructField("id", docs.schema[id_col].dataType),
                         StructField("print", LongType())])
    return map_batches(keyed_text(docs, id_col, text_col), schema, rows)


@lru_cache(maxsize=None)
def flips(bits: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All masks of at most ``most`` of the lowest ``bits`` bits, and how many bits each has."""
    masks = [(sum(1 << b for b in c), n) for n in range(most + 1) for c in combinations(range(bits), n)]
    return np.array([m for m, _ in masks], np.uint64), np.array([n for _, n in masks], np.int64)


def linked(prints: np.ndarray, left: np.ndarray, bits: int, max_bits: int) -> np.ndarray:
    """Pairs of indexes whose balls meet, for fingerprints that agree above the lowest ``bits``.

    ``left`` says how many more bits of each may flip. Large sets are cut at the next bit.
    """
    sizes = np.array([len(flips(bits, n)[0]) for n in range(max_bits // 2 + 1)])
    if len(prints) < 2:
        return np.empty((0, 2), np.int64)
    if sizes[left].sum() > VARIANTS_AT_ONCE and bits:
        bit = np.uint64(1 << (bits - 1))
        found = []
        for side in (np.uint64(0), bit):
            room = left - ((prints & bit) != side)
            at = np.flatnonzero(room >= 0)
            moved = (prints[at] & ~bit) | side
            found.append(at[linked(moved, room[at], bits - 1, max_bits)])
        return np.concatenate(found)
    variants, owners = [], []
    # The fingerprint closest to a variant comes first and so is the one that others link to.
    for rest in range(max_bits // 2, -1, -1):
        for n in range(rest, max_bits // 2 + 1):
            at = np.flatnonzero(left == n)
            masks, used = flips(bits, n)
            masks = masks[used == n - rest]
            variants.append((prints[at, None] ^ masks).ravel())
            owners.append(np.repeat(at, len(masks)))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variants, kind="stable")
    variants, owners = variants[order], owners[order]
    fresh = np.append(True, variants[1:] != variants[:-1])
    hub = owners[np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))]
    pairs = np.stack([hub, owners], 1)[~fresh]
    codes = np.unique(pairs[:, 0] * len(prints) + pairs[:, 1])
    return np.stack([codes // len(prints), codes % len(prints)], 1)


def roots(n: int, pairs: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` indexes is linked to."""
    root = np.arange(n)
    while len(pairs):
        a, b = root[pairs[:, 0]], root[pairs[:, 1]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        if (low == high).all():
            break
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def prefix_bits(n: int, half: int) -> int:
    """Leading bits to deal variants by, so that a bucket gets about BUCKET_ROWS fingerprints.

    There are at least 256 buckets, to give a cluster's tasks work.
    """
    for bits in range(8, 32):
        if n * len(flips(bits, half)[0]) <= BUCKET_ROWS << bits:
            break
    return bits


DEALT = StructType([StructField("bucket", LongType()), StructField("print", LongType()),
                    StructField("left", IntegerType())])


def deal(rows: DataFrame, depth: int, more: int) -> DataFrame:
    """Deal variants, known up to their leading ``depth`` bits, by ``more`` further bits.

    ``bucket`` is what the variants begin with, ``left`` how many later bits may still flip.
    """
    low = np.uint64(BITS - depth - more)

    def dealt(batches):
        for batch in batches:
            bucket, own = (batch.column(n).to_numpy().view(np.uint64) for n in (0, 1))
            left = batch.column(2).to_numpy()
            begin = bucket << np.uint64(more) | own >> low & np.uint64((1 << more) - 1)
            for rest in np.unique(left).tolist():
                at = np.flatnonzero(left == rest)
                masks, used = flips(more, rest)
                for part in np.array_split(at, 1 + len(at) * len(masks) // 1_000_000):
                    yield [(begin[part, None] ^ masks).ravel().view(np.int64),
                           np.repeat(own[part], len(masks)).view(np.int64),
                           np.tile(rest - used, len(part)).astype(np.int32)]

    return map_batches(rows, DEALT, dealt)


def meet(dealt: DataFrame, depth: int, max_bits: int) -> DataFrame:
    """Links between the fingerprints of each bucket whose variants meet."""
    low, half = BITS - depth, (max_bits + 1) // 2

    def links(table: pa.Table) -> pa.Table:
        values = table.column("print").to_numpy()
        own = values.view(np.uint64)
        pairs = linked(own & np.uint64((1 << low) - 1), table.column("left").to_numpy().astype(np.int64),
                       low, 2 * half)
        close = np.bitwise_count(own[pairs[:, 0]] ^ own[pairs[:, 1]]) <= max_bits
        root = roots(len(values), pairs[close])
        at = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": values[at], "b": values[root[at]]})

    return dealt.groupBy("bucket").applyInArrow(links, "a long, b long")


def near_links(prints: DataFrame, n: int, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints ``print`` within ``max_bits`` bits."""
    spark, half = prints.sparkSession, (max_bits + 1) // 2
    folder = new_work_dir(spark, "simhash-buckets")
    rows = prints.select(F.lit(0).cast("bigint").alias("bucket"), "print", F.lit(half).alias("left"))
    depth, more, found = 0, prefix_bits(n, half), []
    while True:
        dealt, depth = deal(rows, depth, more), depth + more
        if n <= MOST_BUCKET_ROWS or depth >= MOST_DEALT_BITS:    # a bucket holds a fingerprint once
            break
        dealt.groupBy("bucket").count().filter(F.col("count") > MOST_BUCKET_ROWS).select("bucket").write.parquet(
            f"{folder}/large-{depth}")
        large = spark.read.parquet(f"{folder}/large-{depth}")
        if large.isEmpty():
            break
        found.append(meet(dealt.join(large, "bucket", "left_anti"), depth, max_bits))
        dealt.join(large, "bucket", "left_semi").write.parquet(f"{folder}/rows-{depth}")
        rows = spark.read.parquet(f"{folder}/rows-{depth}")
        more = min(DEEPER_BITS, MOST_DEALT_BITS - depth)
    return reduce(DataFrame.union, found, meet(dealt, depth, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` in hex and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links of at most ``max_bits``
    differing bits, the document's own id included.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "simhash")
    fingerprints(docs, shingle_words, id_col, text_col).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    distinct = prints.groupBy("print").agg(F.min("id").alias("least"))
    linked_to = components(near_links(distinct, distinct.count(), max_bits))
    groups = (distinct.join(linked_to.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("root", F.coalesce("root", "print")))
    least = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    found = groups.join(least, "root").select("print", "component_id")
    return (prints.join(found, "print")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
