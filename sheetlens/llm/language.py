"""Language identification by the nearest of several centroids per language.

A text becomes a vector of byte n-gram frequencies, weighted by how few learned
texts hold each n-gram and scaled to length one. Learning clusters a bounded
sample of each language's vectors; a prediction is the language of the most
similar (cosine) centroid. A text that lies farther from every centroid than texts
of the learned languages that were held out is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlens.functions.columns import col
from sheetlens.llm.frames import add_fields

UNDETERMINED = "und"
# N-grams of one to three bytes are hashed into so many dimensions.
DIMENSIONS = 8192
CENTROIDS_PER_LANGUAGE = 4
# Centroids of a smaller share of a language's texts stand for stray texts only,
# often in another language, and are left out.
MIN_CENTROID_SHARE = 0.03
# About so many texts of each language are clustered; the weights of the
# n-grams come from all learned texts.
SAMPLE_PER_LANGUAGE = 500
# A text is rejected when its similarity is under this share of what all but the
# lowest twentieth of held-out texts of its length reach in their own language.
MIN_HELD_OUT_SHARE = 0.4
# Digits, punctuation and control characters part words and tell no language.
_WORD_BYTES = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
ADDED = ("lang_pred", "lang_score", "lang_rejected")
_BLOCK = 1 << 20
_LENGTH_CLASSES = 24


def ngram_counts(text: str) -> np.ndarray:
    """Hashed counts of the one- to three-byte n-grams of the text's lower-cased words."""
    words = text.lower().encode(errors="replace").translate(_WORD_BYTES).split()
    data = np.frombuffer(b" %b " % b" ".join(words), np.uint8)
    total = np.zeros(DIMENSIONS, np.int64)
    for start in range(0, len(data), _BLOCK):
        one = data[start : start + _BLOCK + 2].astype(np.uint32)
        last = start + _BLOCK >= len(data)
        n = len(one) if last else _BLOCK
        two = one[:-1] | one[1:] << 8 | 1 << 24
        three = two[:-1] & 0xFFFF | one[2:] << 16 | 2 << 24
        for grams in (one[:n], two[:n], three[:n]):
            total += np.bincount(grams * np.uint32(2654435761) >> np.uint32(19), minlength=DIMENSIONS)
    return total


def _scaled(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.sqrt(counts, dtype=np.float32) * weights
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.maximum(norms, 1e-12)


def _length_class(counts: np.ndarray) -> np.ndarray:
    """Texts are compared with others of about their length (a power of two)."""
    return np.clip(np.log2(counts.sum(axis=-1) + 1).astype(int), 0, _LENGTH_CLASSES - 1)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their languages, n-gram weights, and the least similarity by length class."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most similar centroid of every row and the similarity."""
        similarity = _scaled(counts, self.weights) @ self.centroids.T
        best = similarity.argmax(axis=1)
        return best, np.clip(similarity[np.arange(len(best)), best], 0.0, 1.0)


def _cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means, started from vectors far from each other."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        nearest = (vectors @ centres.T).max(axis=1)
        centres = np.concatenate([centres, vectors[[nearest.argmin()]]])
    for _ in range(10):
        of = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[of == i].sum(axis=0) if (of == i).any() else centres[i] for i in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    sizes = np.bincount((vectors @ centres.T).argmax(axis=1), minlength=len(centres))
    return centres[sizes >= MIN_CENTROID_SHARE * len(vectors)]


def _held_out_similarity(vectors: np.ndarray, k: int) -> np.ndarray:
    """How similar each half of a language's texts is to the centroids of the other."""
    similar = np.empty(len(vectors), np.float32)
    for half in (0, 1):
        similar[half::2] = (vectors[half::2] @ _cluster(vectors[1 - half :: 2], k).T).max(axis=1)
    return similar


def _document_frequencies(batches: Iterator) -> Iterator:
    held = np.zeros(DIMENSIONS, np.int64)
    n = 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            held += ngram_counts(text) > 0
            n += 1
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([held], pa.list_(pa.int64()))], ["n", "held"])


def _vectors(batches: Iterator) -> Iterator:
    for batch in batches:
        counts = [ngram_counts(t) for t in batch.column(1).to_pylist()]
        where = [np.flatnonzero(c) for c in counts]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([w.astype(np.int16) for w in where], pa.list_(pa.int16())),
                pa.array([c[w].astype(np.int32) for c, w in zip(counts, where, strict=True)], pa.list_(pa.int32())),
            ],
            ["lang", "dims", "counts"],
        )


def learn_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
) -> LanguageModel:
    """Learn from the rows of ``docs`` that have a text and a language.

    N-gram weights count all these rows. About ``sample_per_language`` texts of
    each language, drawn from its distinct texts by a hash, reach the driver as sparse
    counts to be clustered; a language with fewer texts is used whole. Raises
    ``ValueError`` when there is nothing to learn from.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    draw = F.xxhash64("text")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct(draw).alias("n"), F.min(draw).alias("first")).collect()
    if not sizes:
        raise ValueError("no row has both a text and a language")
    partial = known.select("text").mapInArrow(_document_frequencies, "n long, held array<long>")
    counted = partial.select("n", F.posexplode("held").alias("dim", "held")).groupBy("dim").agg(F.sum("n"), F.sum("held")).collect()
    held = np.zeros(DIMENSIONS)
    for dim, _, k in counted:
        held[dim] = k
    weights = np.log1p(counted[0][1] / (1.0 + held)).astype(np.float32)

    # The last hash drawn of each language; the first is always drawn. The counts are estimates, hence the margin.
    last = {}
    for lang, n, first in sizes:
        share = (1 << 64) if n <= 1.2 * sample_per_language else (sample_per_language << 64) // n
        last[lang] = max(first, share - (1 << 63) - 1)
    limit = F.create_map(*[F.lit(x) for pair in last.items() for x in pair])
    sample = known.where(draw <= limit[F.col("lang")]).select("lang", "text").distinct()
    sample = sample.mapInArrow(_vectors, "lang string, dims array<short>, counts array<int>")
    by_language: dict[str, list] = {}
    for lang, dims, counts in sorted(sample.collect()):
        by_language.setdefault(lang, []).append((dims, counts))

    languages, centroids, similar, classes = [], [], [np.empty(0)], [np.empty(0, int)]
    for lang, rows in by_language.items():
        counts = np.zeros((len(rows), DIMENSIONS), np.int32)
        for row, (dims, values) in zip(counts, rows, strict=True):
            row[dims] = values
        vectors = _scaled(counts, weights)
        found = _cluster(vectors, centroids_per_language)
        languages += [lang] * len(found)
        centroids.append(found)
        if len(vectors) >= 2 * centroids_per_language:  # fewer texts do not show how far a language reaches
            similar.append(_held_out_similarity(vectors, centroids_per_language))
            classes.append(_length_class(counts))
    similar, classes = np.concatenate(similar), np.concatenate(classes)
    least = np.full(_LENGTH_CLASSES, np.nan)
    for c in range(_LENGTH_CLASSES):
        if (classes == c).sum() >= 5:
            least[c] = MIN_HELD_OUT_SHARE * np.quantile(similar[classes == c], 0.05)
    # Lengths seldom learned take the value of the next shorter length that was.
    for c in range(1, _LENGTH_CLASSES):
        if np.isnan(least[c]):
            least[c] = least[c - 1]
    return LanguageModel(languages, np.concatenate(centroids), weights, np.nan_to_num(least))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` to every row.

    The score is the cosine similarity to the nearest centroid (0 to 1). A null
    text or one without any letter is ``und`` with score 0 and is rejected. A
    rejected text with letters still names its nearest language. All columns of
    ``docs`` stay; ones that bear an added name are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, lang_score double, lang_rejected boolean")
    def predicted(texts: pa.Array) -> pa.Array:
        import regex

        letter, known = regex.compile(r"\p{L}"), shared.value
        texts = texts.to_pylist()
        languages, scores, rejected = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        where = [i for i, t in enumerate(texts) if t is not None and letter.search(t)]
        for start in range(0, len(where), 256):
            part = where[start : start + 256]
            counts = np.stack([ngram_counts(texts[i]) for i in part])
            best, scores[part] = known.nearest(counts)
            rejected[part] = scores[part] < known.least[_length_class(counts)]
            for i, b in zip(part, best, strict=True):
                languages[i] = known.languages[b]
        return pa.StructArray.from_arrays([pa.array(languages), pa.array(scores), pa.array(rejected)], names=list(ADDED))

    return add_fields(docs, predicted(col(text_col)), ADDED)
