"""Per-file views of the uploads against a plain-Python reading of each file."""

from __future__ import annotations

import math
import re
import statistics

import numpy as np
import pyarrow.parquet as pq
import pytest

from sheetlens.plans import uploads as upload_jobs
from sheetlens.sources import sheetfile

INT = re.compile(r"[+-]?[0-9]+")
FLOAT = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?inf")
BOOLS = {"True", "TRUE", "true", "False", "FALSE", "false"}


def typed_files(tables_dir):
    out = {}
    for u in pq.read_table(f"{tables_dir}/uploads.parquet").to_pylist():
        name, body = u["file_name"], u["body"]
        if sheetfile.admission(name, len(body)) is not None:
            continue
        try:
            if name.lower().endswith(".xlsx"):
                names, rows = sheetfile.read_xlsx_bytes(body)
            else:
                names, rows = sheetfile.read_csv_bytes(body)
                rows = [[(v, None) for v in r] for r in rows]
        except sheetfile.SheetError:
            continue
        cols = []
        for i, n in enumerate(names):
            cells = [r[i] for r in rows]
            present = [(v, k) for v, k in cells if v is not None]
            xlsx = name.lower().endswith(".xlsx")
            if not present:
                kind = "double"
            elif xlsx and all(k == "n" for _, k in present):
                kind = "bigint" if all(INT.fullmatch(v) for v, _ in present) else "double"
            elif xlsx and all(k == "b" for _, k in present):
                kind = "boolean"
            elif xlsx:
                kind = "string"
            elif all(INT.fullmatch(v) for v, _ in present):
                kind = "bigint"
            elif all(FLOAT.fullmatch(v) for v, _ in present):
                kind = "double"
            elif all(v in BOOLS for v, _ in present):
                kind = "boolean"
            else:
                kind = "string"
            values = [None if v is None else (float(v) if kind in ("bigint", "double") else v.lower() if kind == "boolean" else v) for v, _ in cells]
            cols.append((n, kind, values))
        out[u["file_id"]] = cols
    return out


@pytest.fixture(scope="module")
def files(sf001):
    return typed_files(sf001)


def test_roles(spark, sf001, files):
    got = {(r["file_id"], r["position"]): r["role"] for r in upload_jobs.upload_column_roles(spark, sf001).collect()}
    expected = {}
    for fid, cols in files.items():
        for pos, (_, kind, values) in enumerate(cols):
            distinct = len({v for v in values if v is not None})
            if kind in ("bigint", "double"):
                role = "continuous" if distinct > 10 else "coded"
            else:
                role = "categorical"
            expected[(fid, pos)] = role
    assert got == expected


def test_default_summary(spark, sf001, files):
    got = {}
    for r in upload_jobs.upload_describe_default(spark, sf001).collect():
        got.setdefault(r["file_id"], {})[r["label"]] = r["value"]
    expected = {}
    for fid, cols in files.items():
        for _, kind, values in cols:
            present = [v for v in values if v is not None]
            if kind in ("bigint", "double") and len(set(present)) > 10:
                q = np.percentile(present, [25, 50, 75])
                expected[fid] = {
                    "count": len(present), "mean": statistics.fmean(present), "std": statistics.stdev(present),
                    "min": min(present), "25%": q[0], "50%": q[1], "75%": q[2], "max": max(present),
                }
                break
    assert set(got) == set(expected)
    for fid in expected:
        for label, value in expected[fid].items():
            assert got[fid][label] == pytest.approx(value, rel=1e-9), (fid, label)


def test_correlation_view(spark, sf001, files):
    got = {(r["file_id"], r["col_a"], r["col_b"]): r["corr"] for r in upload_jobs.upload_corr_view(spark, sf001).collect()}
    expected = {}
    for fid, cols in files.items():
        nums = [(n, v) for n, kind, v in cols if kind in ("bigint", "double")]
        if not nums or not cols[0][2]:
            continue
        for a, xa in nums:
            for b, xb in nums:
                pairs = [(x, y) for x, y in zip(xa, xb) if x is not None and y is not None]
                r = None
                if len(pairs) >= 2:
                    xs, ys = zip(*pairs)
                    if len(set(xs)) > 1 and len(set(ys)) > 1:
                        r = float(np.corrcoef(xs, ys)[0, 1])
                expected[(fid, a, b)] = r
    assert set(got) == set(expected)
    for key, r in expected.items():
        if r is None:
            assert got[key] is None, key
        else:
            rounded = math.floor(r * 100 + 0.5) / 100
            assert abs(got[key] - round(r, 2)) < 1e-9 or abs(got[key] - rounded) < 1e-9, (key, got[key], r)


def test_default_top_values(spark, sf001, files):
    got = {}
    for r in upload_jobs.upload_top_values_default(spark, sf001).collect():
        got.setdefault(r["file_id"], []).append((r["rank"], r["count"]))
    for fid, cols in files.items():
        if len(cols) < 3:
            assert fid not in got
            continue
        values = [v for v in cols[2][2] if v is not None]
        counts = sorted((values.count(v) for v in set(values)), reverse=True)[:10]
        assert [c for _, c in sorted(got.get(fid, []))] == counts


def test_refusal_reasons(spark, sf001):
    expected = {}
    for u in pq.read_table(f"{sf001}/uploads.parquet").to_pylist():
        name, body = u["file_name"], u["body"]
        reason = sheetfile.admission(name, len(body))
        if reason is None:
            try:
                if name.lower().endswith(".csv"):
                    sheetfile.read_csv_bytes(body)
                else:
                    sheetfile.read_xlsx_bytes(body)
            except sheetfile.SheetError as e:
                reason = e.reason
        if reason is not None:
            expected[u["file_id"]] = (name, reason)
    got = {r["file_id"]: (r["file_name"], r["reason"]) for r in upload_jobs.scan_folder_uploads(spark, sf001).collect()}
    assert got == expected
