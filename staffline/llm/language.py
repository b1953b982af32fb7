"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed byte trigrams of its letters. Each language is
described by a few centroids, found by clustering a bounded sample of its texts; document
frequencies count all learning texts. A text gets the language of the centroid with the highest
cosine, and is rejected when it lies further from it than nearly all texts that made the centroid.

Null text, and text without letters, has no language (``und``) and score 0, and so has every text
when there is nothing to learn from. An empty table gives an empty table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from staffline.llm.batches import keyed_text, map_batches, slices

DIMENSIONS = 4096
UNKNOWN = "und"
# Bytes that are no part of a letter become blanks.
LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
LETTER = regex.compile(r"\p{L}")


def trigrams(text: str) -> np.ndarray:
    """How often each hashed byte trigram of the lower-cased text occurs."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass").translate(LETTERS)
                         + b" ", np.uint8).astype(np.uint32)
    code = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    code = code[code != 0x202020]
    return np.bincount(code * np.uint32(2654435761) >> np.uint32(20), minlength=DIMENSIONS)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF rows."""
    weighted = np.log1p(counts).astype(np.float32) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def cluster(rows: np.ndarray, k: int, rounds: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: unit centroids and the cosine below which a text is an outlier."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):  # begin with texts that are far apart
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(1))]])
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(1)
        sums = np.stack([rows[own == j].sum(0) if (own == j).any() else centres[j]
                         for j in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    best = rows @ centres.T
    own = best.argmax(1)
    floor = [np.quantile(best[own == j, j], 0.01) * 0.5 if (own == j).any() else 0.0
             for j in range(len(centres))]
    return centres, np.array(floor)


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    floors: np.ndarray
    languages: list[str]


def fit(learning: DataFrame, text_col: str = "text", lang_col: str = "lang", centroids: int = 4,
        sample_per_language: int = 300) -> LanguageModel:
    """Learn from all rows with a language; cluster about ``sample_per_language`` texts of each.

    Copies of a text count once among the texts to cluster.
    """
    texts = learning.select(F.col(lang_col).alias("lang"),
                            F.coalesce(text_col, F.lit("")).alias("text")).filter("lang IS NOT NULL")

    def count(batches):
        seen, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen += trigrams(text.as_py()) > 0
                n += 1
        yield [[*range(DIMENSIONS), -1], [*seen.tolist(), n]]

    schema = StructType([StructField("trigram", IntegerType()), StructField("docs", LongType())])
    seen = {r[0]: r[1] for r in map_batches(texts.select("text"), schema, count)
            .groupBy("trigram").agg(F.sum("docs")).collect()}
    n = seen.get(-1, 0)
    idf = np.log((1 + n) / (1 + np.array([seen.get(i, 0) for i in range(DIMENSIONS)]))) + 0.1
    idf = idf.astype(np.float32)

    sizes = {r[0]: r[1] for r in texts.groupBy("lang").agg(F.approx_count_distinct("text")).collect()}
    shares = {lang: min(1.0, sample_per_language / size) for lang, size in sizes.items()}
    share = F.element_at(F.create_map(*[F.lit(x) for kv in shares.items() for x in kv]), F.col("lang")) \
        if shares else F.lit(0.0)
    sample = texts.filter(F.xxhash64("text") / F.lit(2.0 ** 64) + 0.5 <= share).distinct()

    def measure(batches):
        for batch in batches:
            yield [batch.column(0), [trigrams(t).astype(np.int32).tobytes()
                                     for t in batch.column(1).to_pylist()]]

    schema = StructType([StructField("lang", StringType()), StructField("counts", BinaryType())])
    by_language: dict[str, list] = {}
    for lang, counts in sorted(map_batches(sample, schema, measure).collect()):
        by_language.setdefault(lang, []).append(np.frombuffer(counts, np.int32))
    centres, floors, names = [np.zeros((0, DIMENSIONS), np.float32)], [np.zeros(0)], []
    for lang, counts in by_language.items():
        centre, floor = cluster(vectors(np.stack(counts), idf), centroids)
        centres.append(centre)
        floors.append(floor)
        names += [lang] * len(centre)
    return LanguageModel(idf, np.vstack(centres), np.concatenate(floors), names)


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """``id_col``, ``nearest`` language, ``score`` (its cosine) and ``rejected``, if far from it."""

    def rows(batches):
        for whole in batches:
            for batch in slices(whole, "text", 4 << 20):
                texts = batch.column(1).to_pylist()
                at = [i for i, t in enumerate(texts) if LETTER.search(t)] if model.languages else []
                names = np.full(len(texts), UNKNOWN, object)
                score, rejected = np.zeros(len(texts)), np.ones(len(texts), bool)
                for part in (at[k:k + 256] for k in range(0, len(at), 256)):
                    cosine = vectors(np.stack([trigrams(texts[i]) for i in part]),
                                     model.idf) @ model.centroids.T
                    best = cosine.argmax(1)
                    names[part] = [model.languages[j] for j in best]
                    score[part] = np.clip(cosine.max(1), 0, 1)
                    rejected[part] = score[part] < model.floors[best]
                yield [batch.column(0), pa.array(names, pa.string()), score, rejected]

    schema = StructType([StructField(id_col, docs.schema[id_col].dataType),
                         StructField("nearest", StringType()), StructField("score", DoubleType()),
                         StructField("rejected", BooleanType())])
    return map_batches(keyed_text(docs, id_col, text_col), schema, rows)
