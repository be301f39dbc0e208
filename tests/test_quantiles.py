import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetlens.operators import quantiles
from sheetlens.operators.quantiles import exact_quantiles


def test_matches_numpy_with_ties_and_a_hot_group(spark):
    rng = np.random.default_rng(7)
    v = np.round(rng.exponential(20, 4000), 1)
    g = rng.integers(0, 4, 4000)
    g[:1500] = 0  # one group holds far more rows than the others
    df = spark.createDataFrame(pd.DataFrame({"g": g, "v": v}))
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    for key in range(4):
        x = v[g == key]
        assert got[key]["n"] == len(x)
        for i, p in enumerate(probs):
            assert got[key][f"q{i}"] == pytest.approx(np.percentile(x, p * 100), rel=1e-12)


def test_even_count_and_single_value(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    r = exact_quantiles(df, "v", [0.25, 0.5, 0.75]).first()
    assert (r["q0"], r["q1"], r["q2"]) == (1.75, 2.5, 3.25)
    one = spark.createDataFrame([(7.0,), (None,)], "v double")
    assert exact_quantiles(one, "v", [0.5]).first()["q0"] == 7.0


def test_no_values_gives_no_groups(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(df, "v", [0.5]).count() == 0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=60), st.integers(1, 6))
def test_independent_of_partitioning(spark, values, parts):
    df = spark.createDataFrame([(float(x),) for x in values], "v double").repartition(parts)
    r = exact_quantiles(df, "v", [0.1, 0.5, 0.9]).first()
    for i, p in enumerate([0.1, 0.5, 0.9]):
        assert r[f"q{i}"] == pytest.approx(np.percentile(values, p * 100))


@pytest.mark.parametrize("by", [[], ["g"]])
def test_large_groups_are_narrowed_before_ranking(spark, monkeypatch, by):
    rng = np.random.default_rng(3)
    v = np.round(rng.normal(0, 100, 60_000), 3)
    v[:20_000] = 12.5  # a third of the rows share one value, next to the median
    g = np.where(np.arange(60_000) % 50 == 0, "small", "large")
    df = spark.createDataFrame(pd.DataFrame({"g": g, "v": v})).repartition(4)
    passes, ranked = [], []
    narrowed, ranked_once = quantiles._narrowed, quantiles._ranked

    def count_pass(*args):
        passes.append(1)
        return narrowed(*args)

    def count_ranked(base, targets, *args):
        within = " OR ".join(f"_v BETWEEN _lo{i} AND _hi{i}" for i in range(3))
        held = targets.beside(base).where(within)
        ranked.append(held.groupBy(*by).agg(F.count_distinct("_v").alias("n")).agg(F.max("n")).first()[0])
        return ranked_once(base, targets, *args)

    monkeypatch.setattr(quantiles, "_narrowed", count_pass)
    monkeypatch.setattr(quantiles, "_ranked", count_ranked)
    probs = [0.25, 0.5, 0.9]
    got = exact_quantiles(df, "v", probs, by=by, accuracy=200, max_ranked=1000).collect()
    assert len(passes) == 2 and len(ranked) == 1 and ranked[0] <= 1000
    for r in got:
        x = v[g == r["g"]] if by else v
        assert [r["q0"], r["q1"], r["q2"]] == pytest.approx(list(np.percentile(x, [25, 50, 90])), rel=1e-12)
