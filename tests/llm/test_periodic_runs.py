"""Periodic runs against comparing every word with every earlier one. All texts are made up."""

import hashlib
import random

import numpy as np
import pytest

from sheetlens.llm import jobs, periodic_runs


def _by_comparison(words, min_words=24, min_repeats=3):
    found = {}
    for period in range(1, len(words)):
        i = period
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end > i and end - i + period >= max(min_words, min_repeats * period):
                found.setdefault((i - period, end - i + period), period)  # the smallest period comes first
            i = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _made_up(rng):
    words = []
    while len(words) < rng.choice([5, 40, 150]):
        part = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([1, 2, 3, 8, 9, 17, 33]))]
        words += part * rng.choice([1, 1, 2, 3, 4, 9]) + part[: rng.randrange(len(part) + 1)]
    return words


def test_runs_match_comparing_all_words():
    rng = random.Random(2)
    for _ in range(1500):
        words, limits = _made_up(rng), rng.choice([(24, 3), (3, 3), (10, 4), (50, 3)])
        assert sorted(periodic_runs.periodic_runs(np.array(words), *limits)) == _by_comparison(words, *limits)
    assert list(periodic_runs.periodic_runs(np.zeros(200_000, int))) == [(0, 200_000, 1)]
    with pytest.raises(ValueError):
        list(periodic_runs.periodic_runs(np.zeros(9, int), 24, 2))


def test_documents(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{w}" for w in _made_up(rng)) for _ in range(60)]
    texts += [None, "", " \n", "\u00e9\u3000\u00e9 " * 30, "a\tb\x0bc\x0ca\r\nb c " * 9, "same " * 100_000, texts[0], texts[0]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "doc_id as Runs", "doc_id as note")
    got = periodic_runs.find_periodic_runs(df)
    assert got.columns == ["doc_id", "text", "note", "runs", "collapsed"]
    summary = {r["doc_id"]: r for r in jobs.repeated_stretches(df).collect()}
    for row in got.collect():
        words = (row["text"] or "").encode().split()
        expected = [(0, 100_000, 1)] if len(words) == 100_000 else _by_comparison(words)
        assert [tuple(run) for run in row["runs"]] == [tuple(run) for run in expected]
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        collapsed = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row["collapsed"].encode() == collapsed
        best = min(expected, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in expected)
        share = None if best[0] is None else 1000 * best[1] // best[2]
        digests = [hashlib.sha256(data).hexdigest() for data in (lines.encode(), collapsed)]
        assert tuple(summary[row["doc_id"]]) == (row["doc_id"], len(expected), *best, share, *digests)
    assert jobs.repeated_stretches(df.limit(0)).count() == 0
