"""Text quality by a small convolutional network over bytes, in numpy.

Learned filters slide over the bytes of a text. The text is cut into chunks that
overlap by the filter width less one, so that each filter position counts once; a
chunk keeps every filter's largest response, and their weighted sum together with
the chunk's length is its evidence. The mean evidence of all chunks, weighted by
length, gives the text's probability of being good. Texts are read to their end, a
block at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlens.functions.columns import col

FILTERS = 16
FILTER_BYTES = 5
CHUNK_BYTES = 512
# About so many labelled texts of each class give one random chunk to learn from.
SAMPLE_PER_LABEL = 2500
TRAINING_STEPS = 700
_BATCH = 64
_CHUNKS_PER_BLOCK = 64


@dataclass(frozen=True)
class ByteNetwork:
    """Filter weights by position and byte, their biases, and the output layer."""

    filters: np.ndarray  # (position, byte, filter)
    bias: np.ndarray
    out: np.ndarray  # one weight per filter, and one for the length
    out_bias: float

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Every filter at every position of a byte array (its last axis)."""
        n = data.shape[-1] - FILTER_BYTES + 1
        total = self.filters[0][data[..., :n]]
        for k in range(1, FILTER_BYTES):
            total += self.filters[k][data[..., k : k + n]]
        return total

    def score(self, text: bytes) -> float:
        """The probability that a text is good; an empty text counts as one of zero bytes."""
        data = np.frombuffer(text.ljust(FILTER_BYTES, b"\0"), np.uint8)
        step = CHUNK_BYTES - FILTER_BYTES + 1
        positions = len(data) - FILTER_BYTES + 1
        evidence = 0.0
        for start in range(0, positions, step * _CHUNKS_PER_BLOCK):
            found = self.responses(data[start : start + step * _CHUNKS_PER_BLOCK + FILTER_BYTES - 1])
            starts = np.arange(0, len(found), step)
            share = np.minimum(len(found) - starts, step) / step
            pooled = np.maximum(np.maximum.reduceat(found, starts, axis=0) + self.bias, 0)
            evidence += float(share @ (pooled @ self.out[:-1] + share * self.out[-1])) * step
        return float(1 / (1 + np.exp(-np.clip(evidence / positions + self.out_bias, -30, 30))))


def train(texts: list[bytes], good: np.ndarray, steps: int = TRAINING_STEPS, seed: int = 5) -> ByteNetwork:
    """Fit the network to texts of one chunk at most and their labels by Adam.

    Only the position of a filter's largest response passes a gradient back, so a
    step updates few weights. Batches hold as many good texts as bad ones, and a
    quarter of each batch is cut short at random, as many texts are short.
    """
    rng = np.random.default_rng(seed)
    width = CHUNK_BYTES - FILTER_BYTES + 1
    chunks = np.frombuffer(b"".join(t[:CHUNK_BYTES].ljust(CHUNK_BYTES, b"\0") for t in texts), np.uint8).reshape(-1, CHUNK_BYTES)
    sizes = np.clip([len(t) - FILTER_BYTES + 1 for t in texts], 1, width)
    weights = [
        rng.normal(0, 0.3, (FILTER_BYTES, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.3, FILTERS + 1).astype(np.float32),
        np.zeros(1, np.float32),
    ]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    sides = [s for s in (np.flatnonzero(good == label) for label in (0, 1)) if len(s)]
    all_filters, places = np.arange(FILTERS), np.arange(width)
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(s, _BATCH // len(sides)) for s in sides])
        data, label, size = chunks[rows], good[rows].astype(np.float32), sizes[rows]
        size = np.where(rng.random(len(rows)) < 0.25, np.ceil(size * rng.random(len(rows)) ** 2).clip(1), size)
        found = ByteNetwork(*weights[:3], 0.0).responses(data)
        found[places >= size[:, None]] = -np.inf
        where = found.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(found, where[:, None], axis=1)[:, 0] + weights[1], 0)
        inputs = np.concatenate([pooled, (size / width).astype(np.float32)[:, None]], axis=1)
        error = (1 / (1 + np.exp(-(inputs @ weights[2] + weights[3]))) - label) / len(rows)
        back = error[:, None] * weights[2][:-1] * (pooled > 0)
        slopes = [np.zeros_like(weights[0]), back.sum(axis=0), inputs.T @ error, error.sum(keepdims=True)]
        for k in range(FILTER_BYTES):
            np.add.at(slopes[0][k], (np.take_along_axis(data, where + k, axis=1), all_filters), back)
        rate = 0.01 * (1 - 0.9 * step / steps)
        for w, g, (mean, square) in zip(weights, slopes, moments, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(*weights[:3], float(weights[3][0]))


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_per_label: int = SAMPLE_PER_LABEL,
) -> ByteNetwork:
    """Learn from ``labels`` (an id and 1 for good, 0 for bad) and their texts.

    About ``sample_per_label`` texts of each label, drawn by a hash of the id, send
    one chunk each to the driver, taken at a random place of the whole text. Labels
    that are null and texts that are null are left out. Raises ``ValueError`` when
    nothing remains.
    """
    known = labels.select(col(id_col).alias("id"), col(label_col).cast("int").alias("good")).where("id is not null and good in (0, 1)")
    sizes = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    share = F.lit(0)
    for label, n in sizes.items():
        share = F.when(F.col("good") == label, min(1_000_000, 1_000_000 * sample_per_label // n)).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).distinct()
    data = docs.select(col(id_col).alias("id"), col(text_col).cast("binary").alias("text")).where("text is not null")
    start = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.lit(1), F.octet_length("text") - CHUNK_BYTES + 1)).cast("int")
    # The sample is bounded by the parameter, so it may be sent to every task.
    chunks = data.join(F.broadcast(drawn), "id").select("id", "good", F.substring("text", start + 1, F.lit(CHUNK_BYTES)).alias("chunk"))
    rows = sorted((r["id"], bytes(r["chunk"]), r["good"]) for r in chunks.collect())
    if not rows:
        raise ValueError("no text has a label")
    return train([chunk for _, chunk, _ in rows], np.array([good for _, _, good in rows]))


def quality_score(df: DataFrame, model: ByteNetwork, text: Column) -> Column:
    """The probability (0 to 1) that each text is good; a null text scores as an empty one."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        network = shared.value
        return pa.array([network.score(t or b"") for t in texts.to_pylist()], pa.float64())

    return scored(text.cast("binary"))
