"""Stretches of a text that repeat the same few words over and over.

A run of period q is a stretch in which every word equals the one q words before it,
and which no neighbouring word extends. The words are read one by one. Each word's
earlier occurrences lengthen the matches at their distances (the active diagonals),
and a diagonal that ends after enough matches is a run.

Most earlier occurrences of a common word cannot belong to a run. Every run that
counts holds, for a power of two g that is at least its period, g matches in a row. So
only the nearest earlier occurrence after the same g - 1 words matters, and only at a
distance of g at most. That leaves one occurrence for each word and power of two, and
none at all in ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sheetlens.functions.columns import col
from sheetlens.llm.frames import slices
from sheetlens.llm.shingles import mix

MIN_WORDS = 24
MIN_REPEATS = 3

RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for the words of all texts, equal for equal words, and where each text starts.

    A number that occurs only once follows each text, so that no repetition crosses its end.
    """
    words = [word for text in texts for word in text]
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes + 1) - 1
    codes = np.empty(len(words) + len(texts), np.int64)
    inside = np.ones(len(codes), bool)
    inside[ends] = False
    codes[inside] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    codes[ends] = len(number) + np.arange(len(texts))
    return codes, ends - sizes


def earlier_occurrences(codes: np.ndarray, min_matches: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with an earlier occurrence that may belong to a run: their place, its distance, the equal words up to there."""
    width, contexts = 1, mix(codes.astype(np.uint64))
    while 2 * width <= min_matches:
        contexts[width:] = mix(contexts[width:] + contexts[:-width] * _MULTIPLIER)
        width *= 2
    places, found = np.arange(width - 1, len(codes)), []
    shortest = 1
    while len(places):
        # Equal contexts side by side, in the order of the text.
        order = places[np.argsort(contexts[places], kind="stable")]
        equal = contexts[order[1:]] == contexts[order[:-1]]
        distance = (order[1:] - order[:-1])[equal]
        near = (distance >= shortest) & (distance <= width)
        found.append((order[1:][equal][near], distance[near], np.full(int(near.sum()), width)))
        # A wider context can only repeat where both of its halves do.
        repeated = np.zeros(len(codes), bool)
        repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
        places = np.flatnonzero(repeated[width:] & repeated[:-width]) + width
        wider = mix(contexts[places] + contexts[places - width] * _MULTIPLIER)
        contexts[places] = wider
        shortest, width = width + 1, 2 * width
    place, distance, matches = (np.concatenate(part) for part in zip(*found, strict=True)) if found else (np.empty(0, int),) * 3
    order = np.argsort(place, kind="stable")
    return place[order], distance[order], matches[order]


def _ended(diagonals: dict[int, int], last: int, min_words: int, min_repeats: int) -> Iterator[tuple[int, int, int]]:
    for period, matches in diagonals.items():
        length = matches + period
        if length >= max(min_words, min_repeats * period):
            yield last - length + 1, length, period


def periodic_runs(codes: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Iterator[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of numbers, each as soon as it ends."""
    if min_repeats < 3 or min_words < min_repeats:
        raise ValueError("a run needs three repeats at least, and as many words")
    fewest = -(-min_words * (min_repeats - 1) // min_repeats)  # matches in a run of any period
    occurrences = zip(*(part.tolist() for part in earlier_occurrences(codes, fewest)), strict=True)
    active: dict[int, int] = {}  # by distance: matches in a row up to the last word
    last = -1
    for place, earlier in groupby(occurrences, key=itemgetter(0)):
        if place > last + 1:
            yield from _ended(active, last, min_words, min_repeats)
            active = {}
        lengthened = {distance: active.pop(distance, matches - 1) + 1 for _, distance, matches in earlier}
        yield from _ended(active, last, min_words, min_repeats)
        active, last = lengthened, place
    yield from _ended(active, last, min_words, min_repeats)


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that only repeat the first period of a run."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def find_periodic_runs(df: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``df`` with the periodic runs of each text and the text without their repetitions.

    ``runs`` lists ``start`` (number of the first word, from 0), ``length`` and
    ``period`` in words, by start and then period. A run has ``min_words`` words and
    ``min_repeats`` periods at least, and its period is the smallest one. ``collapsed``
    holds the words that remain, with one space between them. Words are separated by
    ASCII white space. A null, empty or blank text has no runs and an empty
    ``collapsed``. Texts may be of any length; equal rows get equal results. Columns
    that already bear one of the two names, in any case, are replaced.
    """
    added = ("runs", "collapsed")
    kept = df.select(col(text_col).alias(text_col), *[col(c).alias(c) for c in df.columns if c.lower() not in added and c != text_col])
    schema = T.StructType([*kept.schema.fields, T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])

    def find(arriving: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in arriving for part in slices(whole)):
            texts = [(text or "").encode().split() for text in batch.column(0).to_pylist()]
            codes, starts = _numbered(texts)
            runs: list[list] = [[] for _ in texts]
            for start, length, period in periodic_runs(codes, min_words, min_repeats):
                text = int(np.searchsorted(starts, start, "right")) - 1
                runs[text].append((start - int(starts[text]), length, period))
            runs = [sorted(found, key=itemgetter(0, 2)) for found in runs]
            named = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs]
            collapsed = [_collapsed(words, found).decode() for words, found in zip(texts, runs, strict=True)]
            columns = [pa.array(named, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    found = kept.mapInArrow(find, schema)
    return found.select(*[col(c) for c in df.columns if c.lower() not in added], *added)
