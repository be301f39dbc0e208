import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from sheetlens.operators import repairs
from sheetlens.operators.repairs import compare_repairs
from sheetlens.plans import listings
from sheetlens.plans.tables import load


def expected(pdf: pd.DataFrame, numeric: list[str]) -> dict:
    """Every repair carried out on its own with pandas."""

    def stats(s):
        s = s.dropna().astype(float)
        return [s.mean(), s.std(), s.median()]

    out = {}
    for name in pdf.columns[pdf.isna().any()]:
        dropped = pdf[pdf[name].notna()]
        for affected in numeric:
            out[name, "drop", affected] = [len(dropped), *stats(dropped[affected]), *stats(pdf[affected])]
        if name in numeric:
            present = pdf[name].dropna().astype(float)
            for strategy, fill in (("mean", present.mean()), ("median", present.median())):
                filled = pdf[name].astype(float).fillna(fill)
                out[name, strategy, name] = [len(pdf), *stats(filled), *stats(pdf[name])]
    return out


def check(result, wanted):
    rows = [tuple(r) for r in result.collect()]
    assert len(rows) == len(wanted)
    got = {r[:3]: r[3:] for r in rows}
    for key, values in wanted.items():
        assert [math.nan if v is None else v for v in got[key]] == pytest.approx(values, rel=1e-9, abs=1e-9, nan_ok=True), key


def test_matches_each_repair_done_alone(spark):
    rows = [
        (1, 1.0, "a", None, True, 7.0),
        (2, float("nan"), "b", None, None, None),
        (2, float("nan"), "b", None, None, None),
        (3, 5.5, None, None, False, None),
        (None, -2.0, "", None, True, None),
        (4, 9.0, "c", None, True, None),
    ]
    df = spark.createDataFrame(rows, "k bigint, x double, t string, `no.ne` double, flag boolean, single double")
    pdf = pd.DataFrame(rows, columns=df.columns)
    check(compare_repairs(df), expected(pdf, ["k", "x", "no.ne", "single"]))


def test_tables_without_gaps_rows_or_numbers(spark):
    assert compare_repairs(spark.createDataFrame([(1, "a")], "k int, t string")).count() == 0
    assert compare_repairs(spark.createDataFrame([], "k int, t string")).count() == 0
    texts = compare_repairs(spark.createDataFrame([("a",), (None,)], "t string"))
    assert texts.count() == 0 and "median_before" in texts.columns


def test_ranks_are_selected_with_few_counters(spark, monkeypatch):
    # Few bins need several passes; ties, negative and infinite values must survive them.
    monkeypatch.setattr(repairs, "MAX_COUNTERS", 64)
    draw = np.random.default_rng(5)
    values = np.concatenate([draw.normal(0, 1e6, 300).round(2), np.zeros(50), [-0.0, math.inf, -math.inf, 1e300]])
    gap = draw.random(len(values)) < 0.3
    table = spark.createDataFrame([(float(v), bool(g)) for v, g in zip(values, gap, strict=True)], "v double, g boolean")
    ordered = {0: np.sort(values), 1: np.sort(values[~gap])}
    wanted = {(dropped, 0, rank) for dropped, kept in ordered.items() for rank in (0, 1, len(kept) // 2, len(kept) - 1)}
    found = repairs.select_ranks(table, 1, {0: (-math.inf, math.inf)}, wanted)
    assert found == {w: ordered[w[0]][w[2]] for w in wanted}


def test_tasks_hand_over_no_more_for_more_rows():
    def handed_over(n):
        batch = pa.record_batch([pa.array(np.arange(n, dtype=float)), pa.array(np.arange(n) % 3 == 0)], ["v0", "g0"])
        ends = repairs._keys(np.array([0.0, n - 1.0])).tolist()
        return [sum(b.num_rows for b in task(iter([batch]))) for task in (repairs._summaries(1), repairs._counted(1, 1, [(0, *ends)], 100))]

    summaries, bins = handed_over(100_000)
    assert summaries == handed_over(1_000)[0] == 2 and bins <= 100


def test_listings(spark, sf001):
    pdf = load(spark, sf001, "listings").toPandas()
    numeric = ["listing_id", "price", "area_m2", "bedrooms", "bathrooms", "floors"]
    check(listings.compare_repairs_listings(spark, sf001), expected(pdf, numeric))
