"""Benchmark passages in documents: an exact search by the rarest words.

A word is a run of characters other than ASCII punctuation, space and control
characters, with A-Z lower-cased. Every benchmark item is cut into windows of
ten consecutive words (a shorter item is one window), and a document holds a
window when the same words follow each other in it.

The join is filtered by prefix: of each window's shingles (runs of three words),
ordered by how many times the corpus holds them, only the rarest can be the first
to match, so documents are joined on that one alone. A match must leave room for
the whole window around the shingle's position; the words are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlens.functions.columns import col
from sheetlens.llm.frames import add_fields
from sheetlens.llm.shingles import WordHashes, runs
from sheetlens.session import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Windows are sent to the tasks in blocks of so many; documents are read once for
# each block, so the memory of a task does not depend on the benchmark's size.
WINDOWS_PER_BLOCK = 200_000
ADDED = ("n_words", "hit_spans", "items")

_FOLD = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


def _windows(window_words: int, shingle_words: int):
    def cut(batches: Iterator) -> Iterator:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for item, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = words_of(text)
                size = min(window_words, len(words))
                for start in range(len(words) - size + 1) if size else ():
                    window = words[start : start + size]
                    width = min(shingle_words, size)
                    rows.append((item, b" ".join(window), size, width, runs(hashes.of(window), width).view(np.int64).tolist()))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r[i] for r in rows], kind)
                    for i, kind in enumerate((pa.string(), pa.binary(), pa.int32(), pa.int32(), pa.list_(pa.int64())))
                ],
                ["item_id", "window", "size", "width", "shingles"],
            )

    return cut


class KeySet:
    """Sorted distinct 64-bit keys that finds its members in long arrays."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.low = np.zeros(1 << 20, bool)  # most values are told apart by 20 bits
        self.low[keys & 0xFFFFF] = True

    def places(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``values`` that hold a key, and which key each holds."""
        position = np.flatnonzero(self.low[values & 0xFFFFF])
        key = np.minimum(np.searchsorted(self.keys, values[position]), max(len(self.keys) - 1, 0))
        same = self.keys[key] == values[position]
        return position[same], key[same]


def _shingle_counts(widths: list[int], wanted):
    """Occurrences of the wanted shingles in the documents of one task."""

    def counted(batches: Iterator) -> Iterator:
        keys, hashes = KeySet(wanted.value), WordHashes()
        total = np.zeros(len(keys.keys), np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                of = hashes.of(words_of(text))
                for width in widths:
                    total += np.bincount(keys.places(runs(of, width).view(np.int64))[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(keys.keys[seen]), pa.array(total[seen])], ["shingle", "n"])

    return counted


class _Lookup:
    """Windows by the shingle that a document must hold to contain them."""

    def __init__(self, rows: list[tuple[int, int, int, bytes, list[str]]]):
        self.by_shingle: dict[int, list[tuple]] = {}
        for shingle, width, offset, window, items in rows:
            self.by_shingle.setdefault(shingle, []).append((width, offset, window.split(b" "), items))
        self.keys = KeySet(np.array(sorted(self.by_shingle), np.int64))
        self.widths = sorted({r[1] for r in rows})

    def find(self, words: list[bytes], hashes: np.ndarray) -> tuple[np.ndarray, set[str]]:
        """Which words lie in a window, and the items whose windows occur."""
        hit, items = np.zeros(len(words), bool), set()
        for width in self.widths:
            found = runs(hashes, width).view(np.int64)
            for position in self.keys.places(found)[0].tolist():
                for of_width, offset, window, of_items in self.by_shingle[int(found[position])]:
                    start = position - offset
                    end = start + len(window)
                    if of_width == width and start >= 0 and end <= len(words) and words[start:end] == window:
                        hit[start:end] = True
                        items.update(of_items)
        return hit, items


def _spans(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    return [{"first_word": int(a), "n_words": int(b - a)} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _searcher(lookups):
    """A function of texts and earlier results that adds one block's windows."""
    spans_type = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())]))

    @F.arrow_udf("n_words long, hit_spans array<struct<first_word:long,n_words:long>>, items array<string>")
    def searched(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lookup, hashes = _Lookup(lookups.value), WordHashes()
        for batch in batches:
            sizes, spans, items = [], [], []
            for text, old_spans, old_items in zip(*(c.to_pylist() for c in batch), strict=True):
                words = words_of(text)
                hit, of = lookup.find(words, hashes.of(words))
                for span in old_spans:
                    hit[span["first_word"] :][: span["n_words"]] = True
                sizes.append(len(words))
                spans.append(_spans(hit))
                items.append(sorted(of.union(old_items)))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(spans, spans_type), pa.array(items, pa.list_(pa.string()))], names=list(ADDED)
            )

    return searched


def _rarest_first(rows: list, counts: dict[int, int]) -> list[tuple]:
    """The one shingle of each window that documents are joined on."""
    chosen = []
    for window, width, shingles, items in rows:
        offset = min(range(len(shingles)), key=lambda i: (counts.get(shingles[i], 0), shingles[i]))
        chosen.append((shingles[offset], width, offset, bytes(window), items))
    return chosen


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``items`` to every document.

    ``hit_spans`` are the maximal runs of words covered by benchmark windows
    (position of the first word and number of words) and ``items`` the sorted ids
    (as strings) of the items with a window in the document. A null text has no
    words. Items without words or id match nothing; an empty benchmark gives empty
    results. All columns of ``docs`` stay; ones that bear an added name are
    replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(col(item_col).cast("string"), col(item_text_col).cast("binary")).where(col(item_col).isNotNull())
    cut = items.mapInArrow(
        _windows(window_words, shingle_words), "item_id string, window binary, size int, width int, shingles array<long>"
    )
    windows = materialize(
        cut.groupBy("window").agg(F.any_value("width").alias("width"), F.any_value("shingles").alias("shingles"), F.collect_set("item_id").alias("items")),
        "windows",
    )
    blocks = max(1, -(-windows.count() // WINDOWS_PER_BLOCK))
    nothing = F.array().cast("array<struct<first_word:long,n_words:long>>"), F.array().cast("array<string>")
    found = add_fields(docs, F.struct(F.lit(0).alias("n_words"), nothing[0].alias("hit_spans"), nothing[1].alias("items")), ADDED)
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        rows = part.select("window", "width", "shingles", "items").collect()
        shingles = np.array(sorted({s for r in rows for s in r["shingles"]}), np.int64)
        counts = {}
        if rows:
            wanted = spark.sparkContext.broadcast(shingles)
            counter = _shingle_counts(sorted({r["width"] for r in rows}), wanted)
            seen = docs.select(col(text_col).cast("binary")).mapInArrow(counter, "shingle long, n long")
            counts = dict(seen.groupBy("shingle").agg(F.sum("n")).collect())
        search = _searcher(spark.sparkContext.broadcast(_rarest_first(rows, counts)))
        found = add_fields(found, search(col(text_col).cast("binary"), col("hit_spans"), col("items")), ADDED)
        if block + 1 < blocks:
            found = materialize(found, "searched")
    return found
