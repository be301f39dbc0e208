"""Jobs with approximate or timestamp results, against brute force over the tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow.parquet as pq
import pytest

from sheetlens.plans import air, listings


def _ranks_ok(sorted_values, p, q):
    n = len(sorted_values)
    lo = int(max(1, min(n, np.floor(p * n - 0.001 * n))))
    hi = int(max(1, min(n, np.ceil(p * n + 0.001 * n))))
    return sorted_values[lo - 1] <= q <= sorted_values[hi - 1]


def test_listed_at_summary(spark, sf001):
    t = pq.read_table(f"{sf001}/listings.parquet", columns=["listed_at"]).to_pandas()["listed_at"].dropna()
    micros = t.to_numpy().astype("datetime64[us]").astype("int64")
    got = {r["label"]: r["value"] for r in listings.describe_any_listed_at(spark, sf001).collect()}
    assert got["count"] == str(len(micros))

    def parse(text):
        return int((dt.datetime.fromisoformat(text) - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))

    assert abs(parse(got["mean"]) - micros.mean()) <= 1
    assert parse(got["min"]) == micros.min() and parse(got["max"]) == micros.max()
    for label, p in (("25%", 25), ("50%", 50), ("75%", 75)):
        assert abs(parse(got[label]) - np.percentile(micros, p)) <= 1, label


def test_approximate_price_summary(spark, sf001):
    price = pq.read_table(f"{sf001}/listings.parquet", columns=["price"]).to_pandas()["price"].dropna().to_numpy()
    got = {r["label"]: r["value"] for r in listings.describe_numeric_approx_price(spark, sf001).collect()}
    s = np.sort(price)
    assert got["count"] == len(s) and got["min"] == s[0] and got["max"] == s[-1]
    assert got["mean"] == pytest.approx(s.mean(), rel=1e-9) and got["std"] == pytest.approx(s.std(ddof=1), rel=1e-9)
    for label, p in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        assert _ranks_ok(s, p, got[label]), label


def test_approximate_box_stats(spark, sf001):
    t = pq.read_table(f"{sf001}/air_readings.parquet", columns=["station_code", "pm25"]).to_pandas().dropna()
    for r in air.box_stats_approx_pm25(spark, sf001).collect():
        s = np.sort(t[t.station_code == r["station_code"]].pm25.to_numpy())
        assert r["n"] == len(s)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _ranks_ok(s, p, r[name]), (r["station_code"], name)
        lo, hi = r["q1"] - 1.5 * (r["q3"] - r["q1"]), r["q3"] + 1.5 * (r["q3"] - r["q1"])
        assert r["n_outliers"] == int(((s < lo) | (s > hi)).sum())
        assert r["whisker_high"] == max(r["q3"], s[s <= hi].max())
        assert r["whisker_low"] == min(r["q1"], s[s >= lo].min())


def test_approximate_distinct_counts(spark, sf001):
    t = pq.read_table(f"{sf001}/listings.parquet").to_pandas()
    got = {r["column_name"]: r["n_distinct"] for r in listings.distinct_counts_approx_listings(spark, sf001).collect()}
    for name in t.columns:
        exact = t[name].dropna().nunique()
        if exact <= 10:
            assert got[name] == exact, name
        else:
            assert abs(got[name] - exact) <= 0.1 * exact, name


def test_top_values_of_every_column(spark, sf001):
    from sheetlens.plans import survey

    t = pq.read_table(f"{sf001}/survey_answers.parquet").to_pandas()
    got = {}
    for r in survey.top_values_all_columns_survey(spark, sf001).collect():
        got.setdefault(r["column_name"], []).append((r["rank"], r["value"], r["count"]))
    for name in t.columns:
        col = t[name].dropna()
        if col.empty:
            assert name not in got, name
            continue
        counts = col.value_counts()
        ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        rows = sorted(got[name])
        assert [c for _, _, c in rows] == [c for _, c in ordered], name
        for (_, text, _), (value, _) in zip(rows, ordered):
            if isinstance(value, float):
                assert float(text) == value, name
            elif isinstance(value, (bool, np.bool_)):
                assert text == str(bool(value)).lower(), name
            elif hasattr(value, "isoformat"):
                assert dt.datetime.fromisoformat(text) == value.to_pydatetime(), name
            else:
                assert text == str(value), name


def test_profile_of_every_listings_column(spark, sf001):
    t = pq.read_table(f"{sf001}/listings.parquet").to_pandas()
    got = {}
    for r in listings.profile_all_columns_listings(spark, sf001).collect():
        got.setdefault(r["column_name"], {})[r["label"]] = r["value"]
    for name in t.columns:
        col = t[name].dropna()
        g = got[name]
        assert g["count"] == str(len(col)), name
        kind = t[name].dtype.kind
        if kind in "if":
            x = col.to_numpy(dtype=float)
            expected = {"mean": x.mean(), "std": x.std(ddof=1), "min": x.min(), "max": x.max()}
            expected.update({f"{p}%": np.percentile(x, p) for p in (25, 50, 75)})
            for label, value in expected.items():
                assert float(g[label]) == pytest.approx(value, rel=1e-9), (name, label)
        elif kind == "M":
            micros = col.to_numpy().astype("datetime64[us]").astype("int64")
            got_min = dt.datetime.fromisoformat(g["min"]) - dt.datetime(1970, 1, 1)
            assert got_min // dt.timedelta(microseconds=1) == micros.min(), name
        else:
            is_bool = col.map(lambda v: isinstance(v, (bool, np.bool_))).all()
            counts = col.astype(str).str.lower().value_counts() if is_bool else col.value_counts()
            top, freq = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
            assert (g["unique"], g["top"], g["freq"]) == (str(len(counts)), str(top), str(freq)), name
