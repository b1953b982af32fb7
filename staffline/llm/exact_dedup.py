"""Exact deduplication of whole texts, also of very long ones.

Every text gets a polynomial fingerprint built from its chunks: a chunk's hash is the polynomial
of its bytes, and hashes combine by shifting the left one by the length of the right one. Texts
with equal fingerprints are then compared chunk by chunk, so a collision never merges them.

Texts are equal when they match after every run of ASCII white space becomes one blank. Null and
empty texts are equal. Of equal texts the row with the smallest id stays, and so do rows that repeat
it; a group's size counts rows. Rows without an id stay and are copies of nothing. An empty table
gives an empty table.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, BooleanType, LongType, StringType, StructField,
                               StructType)

from staffline.llm.batches import keyed_text, map_batches, slices
from staffline.session import new_work_dir

CHUNK = 4096
# Two primes just below 2**31 and a base for each: products stay within 64 bits.
PRIMES = (2147483647, 2147483629)
BASES = (1000003, 1299709)
COMPARED_BYTES = 1 << 20
WHITE = b" \t\n\x0b\x0c\r"


def normalise(text: str) -> bytes:
    """UTF-8 text with every run of ASCII white space as one blank."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return b" " if raw else b""
    return (b" " if raw[0] in WHITE else b"") + b" ".join(words) + (b" " if raw[-1] in WHITE else b"")


def powers(base: int, prime: int, n: int) -> np.ndarray:
    """``base`` to the powers n-1 ... 0."""
    out = [1]
    for _ in range(n - 1):
        out.append(out[-1] * base % prime)
    return np.array(out[::-1], np.uint64)


WEIGHTS = [powers(b, p, CHUNK) for b, p in zip(BASES, PRIMES)]


def combine(left: tuple[int, int], right: tuple[int, int], right_length: int) -> tuple[int, int]:
    """The hashes of a text from those of its left and right part."""
    return tuple((a * pow(base, right_length, prime) + b) % prime
                 for a, b, base, prime in zip(left, right, BASES, PRIMES))


def chunk_hashes(data: bytes) -> np.ndarray:
    """One row of hashes per chunk; the first chunk is the short one."""
    short = len(data) % CHUNK
    text = np.frombuffer(data, np.uint8).astype(np.uint64)
    first = [[int(text[:short] @ w[CHUNK - short:]) % p for w, p in zip(WEIGHTS, PRIMES)]]
    rest = text[short:].reshape(-1, CHUNK)
    return np.array(first + np.stack([rest @ w % p for w, p in zip(WEIGHTS, PRIMES)], 1).tolist())


def fingerprint(data: bytes) -> int:
    """Both hashes of the whole text as one 62-bit number."""
    total = (0, 0)
    for start in range(0, len(data), COMPARED_BYTES):
        part = data[start:start + COMPARED_BYTES]
        hashes = chunk_hashes(part).tolist()
        whole = hashes[0]
        for h in hashes[1:]:
            whole = combine(whole, h, CHUNK)
        total = combine(total, whole, len(part))
    return total[0] << 31 | total[1]


def same(a: bytes, b: bytes) -> bool:
    """Compare two texts chunk by chunk and stop at the first difference."""
    return len(a) == len(b) and all(
        a[i:i + COMPARED_BYTES] == b[i:i + COMPARED_BYTES] for i in range(0, len(a), COMPARED_BYTES))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``print``, ``size`` in bytes and ``sha256`` of every normalised text."""

    def rows(batches):
        for whole in batches:
            for batch in slices(whole, "text", 4 << 20):
                texts = [normalise(t) for t in batch.column(1).to_pylist()]
                yield [batch.column(0), [fingerprint(t) for t in texts], [len(t) for t in texts],
                       [hashlib.sha256(t).hexdigest() for t in texts]]

    schema = StructType([StructField("id", docs.schema[id_col].dataType),
                         StructField("print", LongType()), StructField("size", LongType()),
                         StructField("sha256", StringType())])
    return map_batches(keyed_text(docs, id_col, text_col), schema, rows)


def own_bytes(text: str, sha256: str) -> bytes | None:
    """The normalised text, or None if the digest is that of another text."""
    data = normalise(text)
    return data if hashlib.sha256(data).hexdigest() == sha256 else None


def resolve(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Compare the texts of each key in order of id.

    Adds ``first``, the smallest id with the same text under that key, and clears the text of all
    rows but those first ones. Rows without a text are left out. A task holds one text per distinct
    text of a key, not the group.
    """
    id_type = candidates.schema["id"].dataType
    schema = StructType([StructField("id", id_type), StructField("print", LongType()),
                         StructField("size", LongType()), StructField("first", id_type),
                         StructField("leads", BooleanType()), StructField("data", BinaryType())])

    def rows(batches):
        current, leaders = None, []
        for whole in batches:
            for batch in slices(whole.filter(whole.column(3).is_valid()), "data", 4 << 20):
                ids, prints, sizes, texts, salts = (c.to_pylist() for c in batch.columns)
                first, leads = [], []
                for i, key, data in zip(ids, zip(prints, sizes, salts), texts):
                    if key != current:
                        current, leaders = key, []
                    found = next((j for j, t in leaders if same(t, data)), None)
                    if found is None:
                        leaders.append((i, data))
                    first.append(i if found is None else found)
                    leads.append(found is None)
                yield [batch.column(0), batch.column(1), batch.column(2), first, leads,
                       [t if k else None for t, k in zip(texts, leads)]]

    ordered = candidates.repartition(*keys).sortWithinPartitions(*keys, "id")
    return map_batches(ordered.select("id", "print", "size", "data", "salt"), schema, rows)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Only texts whose fingerprint occurs again are compared. A group of n copies is dealt over
    about sqrt(n) keys first, and only one text per key goes on to the second comparison.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "exact-dedup")
    fingerprints(docs, id_col, text_col).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")

    again = (prints.filter("id IS NOT NULL").groupBy("print", "size").agg(F.count("*").alias("n"))
             .filter("n > 1"))
    members = prints.join(again, ["print", "size"]).select("id", "print", "size", "sha256", "n").distinct()
    # Where an id repeats with other texts, a text belongs to its own fingerprint only.
    as_bytes = F.udf(own_bytes, BinaryType(), useArrow=True)
    texts = (keyed_text(docs, id_col, text_col).join(members, "id")
             .select("id", "print", "size", as_bytes("text", "sha256").alias("data"),
                     F.expr("pmod(xxhash64(id), CAST(ceil(sqrt(n)) AS BIGINT))").alias("salt")))
    resolve(texts, ["print", "size", "salt"]).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    leaders = (resolve(near.filter("leads").select("id", "print", "size", "data",
                                                   F.lit(0).cast("bigint").alias("salt")),
                       ["print", "size"])
               .select(F.col("id").alias("first"), F.col("first").alias("keep"), "print", "size"))
    kept = (near.groupBy("id", "print", "size", "first").agg(F.count("*").alias("rows"))
            .join(leaders.distinct(), ["first", "print", "size"]))
    sizes = kept.groupBy("keep", "print", "size").agg(F.sum("rows").alias("n"))
    found = kept.join(sizes, ["keep", "print", "size"]).select("id", "print", "size", "keep", "n")
    return (prints.join(found, ["id", "print", "size"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("keep", "id").alias("keep_id"),
                    F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"),
                    F.coalesce(F.col("keep") == F.col("id"), F.lit(True)).alias("kept"),
                    F.col("sha256").alias("text_sha256")))
