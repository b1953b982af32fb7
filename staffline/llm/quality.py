"""Quality classifier: attention-based multiple-instance learning over the passages of a text.

A text is a bag of passages. Each passage is encoded from its words, hashed into cells, from how often
each class of character follows another, and from how much of it repeats. Gated attention, learned
from the documents' labels alone, weighs the passages, and the weighted representation is scored.
A text's score does not depend on the rows around it, and long texts are encoded piece by piece.

Null and empty texts have one empty passage and get a score like any other. Without labels of both
kinds every score is the share of good labels, or 1 if there are none. An empty table gives an
empty table. Repeated rows get equal scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from staffline.llm.batches import keyed_text, map_batches, slices

PASSAGE_BYTES = 2048
SLICE_BYTES = 1 << 20
CELLS = 1024
WORD_CELLS = 256
N_CLASSES = 16
FEATURES = N_CLASSES ** 2 + WORD_CELLS + 2


def character_class(b: int) -> int:
    c = chr(b)
    groups = ("aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOUBCDFGHJKLMNPQRSTVWXYZ", "0123456789", " ", "\n",
              ".", ",", "!?", "#*%$&@^~", "|", "<>{}[]()", ":;'\"`", "-_=+/\\")
    return next((n for n, g in enumerate(groups) if c in g), 14 if b >= 128 else 15)


CLASS = np.array([character_class(b) for b in range(256)], np.int64)


LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
MIX = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.cumprod(np.full(SLICE_BYTES + 1, MIX), dtype=np.uint64)


def word_hashes(data: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, upper and lower case alike, and the passage that holds it."""
    inside = np.concatenate([[False], ~BLANK[data], [False]])
    other = np.concatenate([[True], owner[1:] != owner[:-1], [True]])
    first = np.flatnonzero(inside[1:] & (~inside[:-1] | other))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | other))
    # Sums of bytes times falling powers; a last power brings words at all places to one scale.
    falling = (LOWER[data].astype(np.uint64) + np.uint64(1)) * POWERS[::-1][:len(data)]
    sums = np.append(np.uint64(0), np.cumsum(falling, dtype=np.uint64))
    return (sums[end] - sums[first]) * POWERS[first], owner[first]


def encode_block(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Features of neighbouring passages, each from its own bytes alone."""
    n = len(lengths)
    owner = np.repeat(np.arange(n), lengths)
    kind = CLASS[data]
    within = owner[1:] == owner[:-1]
    pairs = np.bincount((owner[1:] * N_CLASSES ** 2 + kind[:-1] * N_CLASSES + kind[1:])[within],
                        minlength=n * N_CLASSES ** 2).reshape(n, -1)
    hashes, holder = word_hashes(data, owner)
    cells = (hashes ^ hashes >> np.uint64(32)) * MIX >> np.uint64(56)
    words = np.bincount(holder * WORD_CELLS + cells.astype(np.int64), minlength=n * WORD_CELLS).reshape(n, -1)
    # Six-byte pieces fall into cells; few used cells mean that the passage repeats itself.
    wide = data.astype(np.uint64)
    piece = np.zeros(max(len(data) - 5, 0), np.uint64)
    for k in range(6):
        piece = piece << np.uint64(8) | wide[k:len(data) - 5 + k]
    piece = (piece * MIX >> np.uint64(54)).astype(np.int64)
    whole = owner[:len(piece)] == owner[5:]
    used = (np.bincount((owner[:len(piece)] * CELLS + piece)[whole], minlength=n * CELLS)
            .reshape(n, CELLS) > 0).sum(1)
    expected = CELLS * (1 - np.exp(-lengths / CELLS))
    shares = [np.sqrt(c / np.maximum(c.sum(1, keepdims=True), 1)) for c in (pairs, words)]
    return np.column_stack([*shares, used / np.maximum(expected, 1), np.log(lengths) / 8]).astype(np.float32)


def encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the number of passages per text."""
    coded = [t.encode("utf-8", "surrogatepass") or b"\n" for t in texts]
    sizes = np.array([len(c) for c in coded])
    bags = -(-sizes // PASSAGE_BYTES)
    lengths = np.full(bags.sum(), PASSAGE_BYTES)
    lengths[np.cumsum(bags) - 1] = sizes - (bags - 1) * PASSAGE_BYTES
    data = np.frombuffer(b"".join(coded), np.uint8)
    ends = np.append(0, np.cumsum(lengths))
    step = SLICE_BYTES // PASSAGE_BYTES
    blocks = [encode_block(data[ends[i]:ends[min(i + step, len(lengths))]], lengths[i:i + step])
              for i in range(0, len(lengths), step)]
    return np.concatenate(blocks), bags


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights: encoder ``w``, gate ``v`` and ``u``, attention ``a``, output ``o`` with bias."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]
    constant: float | None = None

    def forward(self, passages: np.ndarray, bags: np.ndarray) -> dict[str, np.ndarray]:
        p = self.weights
        starts = np.cumsum(bags) - bags
        x = np.column_stack([(passages - self.mean) / self.scale, np.ones(len(passages))])
        h = np.tanh(x @ p["w"])
        t, g = np.tanh(h @ p["v"]), sigmoid(h @ p["u"])
        raw = (t * g) @ p["a"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), bags))
        weight = raw / np.repeat(np.add.reduceat(raw, starts), bags)
        z = np.add.reduceat(weight[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "g": g, "weight": weight, "z": z,
                "y": sigmoid(z @ p["o"][:-1] + p["o"][-1])}

    def scores(self, passages: np.ndarray, bags: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(bags), self.constant)
        return self.forward(passages, bags)["y"].astype(float)


def gradients(model: QualityModel, passages: np.ndarray, bags: np.ndarray, labels: np.ndarray,
              importance: np.ndarray) -> dict[str, np.ndarray]:
    """How the weighted log loss of the documents' labels changes with each weight."""
    p, f = model.weights, model.forward(passages, bags)
    error = (f["y"] - labels) * importance
    grad = {"o": np.append(error @ f["z"], error.sum())}
    dz = np.repeat(error[:, None] * p["o"][:-1], bags, axis=0)
    by_weight = (dz * f["h"]).sum(1)
    mean = np.repeat(np.add.reduceat(f["weight"] * by_weight, np.cumsum(bags) - bags), bags)
    raw = f["weight"] * (by_weight - mean)
    grad["a"] = raw @ (f["t"] * f["g"])
    dt = raw[:, None] * p["a"] * f["g"] * (1 - f["t"] ** 2)
    dg = raw[:, None] * p["a"] * f["t"] * f["g"] * (1 - f["g"])
    grad["v"], grad["u"] = f["h"].T @ dt, f["h"].T @ dg
    dh = f["weight"][:, None] * dz + dt @ p["v"].T + dg @ p["u"].T
    grad["w"] = f["x"].T @ (dh * (1 - f["h"] ** 2))
    return grad


def train(passages: np.ndarray, bags: np.ndarray, labels: np.ndarray, importance: np.ndarray,
          hidden: int = 24, gate: int = 12, steps: int = 300, rate: float = 0.02,
          decay: float = 1e-3) -> QualityModel:
    """Minimise the weighted log loss of the documents' labels with Adam."""
    rng = np.random.default_rng(7)
    model = QualityModel(passages.mean(0), passages.std(0) + 0.02, {
        "w": rng.normal(0, 0.06, (passages.shape[1] + 1, hidden)), "v": rng.normal(0, 0.2, (hidden, gate)),
        "u": rng.normal(0, 0.2, (hidden, gate)), "a": rng.normal(0, 0.2, gate), "o": np.zeros(hidden + 1)})
    p = model.weights
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    importance = importance / importance.sum()
    for step in range(1, steps + 1):
        grad = gradients(model, passages, bags, labels, importance)
        for k, g in grad.items():
            g = g + decay * p[k] / 10
            first, second = moments[k]
            first += 0.1 * (g - first)
            second += 0.01 * (g ** 2 - second)
            p[k] = p[k] - rate * (first / (1 - 0.9 ** step)) / (
                np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, sample_per_label: int = 1500, passages_per_text: int = 16,
        id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn from at most ``sample_per_label`` labelled documents of either kind.

    Of a longer text, ``passages_per_text`` passages spread over its whole length are learned from.

    ``labels`` has ``id_col`` and ``label_col``, 1 for good text. The sample is weighted back to the
    share of each label among all labels.
    """
    sizes = {r[0]: r[1] for r in labels.groupBy(label_col).count().collect() if r[0] in (0, 1)}
    if len(sizes) < 2:
        share = sizes.get(1, 0) / sum(sizes.values()) if sizes else 1.0
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), {}, share)
    drawn = [labels.filter(F.col(label_col) == v).select(F.col(id_col).alias("id"), F.lit(v).alias("label"))
             .orderBy(F.xxhash64("id"), "id").limit(sample_per_label) for v in (0, 1)]
    # At most twice sample_per_label rows of two numbers: small enough for every executor.
    sample = keyed_text(docs, id_col, text_col).join(F.broadcast(drawn[0].union(drawn[1])), "id")

    def rows(batches):
        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                passages, bags = encode_passages(batch.column(1).to_pylist())
                starts, taken = np.cumsum(bags) - bags, np.minimum(bags, passages_per_text)
                at = [s + k * n // m for s, n, m in zip(starts, bags, taken) for k in range(m)]
                yield [np.repeat(batch.column(0).to_numpy(), taken), np.repeat(batch.column(2).to_numpy(), taken),
                       [passages[i].tobytes() for i in at]]

    schema = "id long, label long, passage binary"
    found = sorted(map_batches(sample.select(F.xxhash64("id").alias("id"), "text",
                                             F.col("label").cast("long").alias("label")),
                               StructType.fromDDL(schema), rows).collect())
    if not found:
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), {}, sizes[1] / sum(sizes.values()))
    ids = np.array([r[0] for r in found])
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    label = np.array([r[1] for r in found])[first]
    passages = np.stack([np.frombuffer(r[2], np.float32) for r in found]).astype(float)
    drawn_of = np.bincount(label, minlength=2)
    return train(passages, np.diff(np.append(first, len(ids))), label,
                 np.array([sizes[v] / max(drawn_of[v], 1) for v in label]))


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1, higher is better) and ``n_passages`` of every whole text."""

    def rows(batches):
        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                passages, bags = encode_passages(batch.column(1).to_pylist())
                yield [batch.column(0), model.scores(passages, bags), bags]

    schema = StructType([StructField(id_col, docs.schema[id_col].dataType),
                         StructField("score", DoubleType()), StructField("n_passages", LongType())])
    return map_batches(keyed_text(docs, id_col, text_col), schema, rows)


def keep_good(docs: DataFrame, model: QualityModel, min_score: float = 0.7,
              text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``min_score``.

    Texts are scored where they are read, so nothing is shuffled or joined.
    """
    text = docs.columns.index(text_col)

    def run(batches):
        for whole in batches:
            for batch in slices(whole, text, SLICE_BYTES):
                passages, bags = encode_passages([t or "" for t in batch.column(text).to_pylist()])
                yield batch.filter(pa.array(model.scores(passages, bags) >= min_score))
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, docs.schema)
