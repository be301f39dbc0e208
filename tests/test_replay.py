"""Replaying cleaning forms against a plain-Python, column-by-column replay."""

from __future__ import annotations

import re
import statistics

import pyarrow.parquet as pq
import pytest

from sheetlens.plans import uploads as upload_jobs
from sheetlens.sources import sheetfile

INT = re.compile(r"[+-]?[0-9]+")
FLOAT = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?inf")


def read(name, body):
    if name.lower().endswith(".xlsx"):
        names, rows = sheetfile.read_xlsx_bytes(body)
        return "xlsx", names, [[v for v, _ in r] for r in rows], [[k for _, k in r] for r in rows]
    names, rows = sheetfile.read_csv_bytes(body)
    return "csv", names, rows, [[None] * len(names) for _ in rows]


def numeric(fmt, values, kinds):
    present = [(v, k) for v, k in zip(values, kinds) if v is not None]
    if not present:
        return True
    if fmt == "xlsx":
        return all(k == "n" for _, k in present)
    return all(FLOAT.fullmatch(v) for v, _ in present)


def clean(fmt, names, rows, kinds, plan, log):
    """Repair the rows in place, column by column; ``log`` gets one entry per column with gaps."""
    gaps = {i: n for i in range(len(names)) if (n := sum(r[i] is None for r in rows))}
    asked = {
        i: plan.get(names[i])
        if plan.get(names[i]) == "drop"
        or plan.get(names[i]) in ("mean", "median")
        and numeric(fmt, [r[i] for r in rows], [k[i] for k in kinds])
        else "none"
        for i in gaps
    }
    for i, missing in gaps.items():
        strategy = asked[i]
        col = [r[i] for r in rows]
        entry = log[i] = [names[i], missing, strategy, 0, 0, None]
        if strategy == "drop":
            keep = [j for j, v in enumerate(col) if v is not None]
            entry[3] = len(rows) - len(keep)
            rows = [rows[j] for j in keep]
            kinds = [kinds[j] for j in keep]
        elif strategy in ("mean", "median"):
            values = [float(v) for v in col if v is not None]
            if values and len(values) < len(col):
                stat = statistics.fmean(values) if strategy == "mean" else statistics.median(values)
                entry[4:] = [len(col) - len(values), stat]
                for r, k in zip(rows, kinds):
                    if r[i] is None:
                        r[i], k[i] = repr(stat), "n"
    return rows, kinds


def write(fmt, names, rows, kinds):
    if fmt == "xlsx":
        return sheetfile.write_xlsx_bytes(names, [list(zip(r, k)) for r, k in zip(rows, kinds)])
    return sheetfile.write_csv_bytes(names, rows)


def brute_force(tables_dir):
    uploads = pq.read_table(f"{tables_dir}/uploads.parquet").to_pylist()
    requests = pq.read_table(f"{tables_dir}/cleaning_requests.parquet").to_pylist()
    files = {}
    for u in uploads:
        try:
            read(u["file_name"], u["body"])
        except sheetfile.SheetError:
            continue
        if sheetfile.admission(u["file_name"], len(u["body"])) is None:
            files[u["file_id"]] = (u["file_name"], u["body"])
    counts, effects = {}, {}
    for req in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        fid = req["file_id"]
        if fid not in files:
            continue
        counts[fid] = counts.get(fid, 0) + 1
        plan = {}
        for f in req["fields"] or []:
            if f["name"].startswith("strategy_") and f["name"][9:] not in plan:
                plan[f["name"][9:]] = f["value"]
        name, body = files[fid]
        fmt, names, rows, kinds = read(name, body)
        log = {}
        rows, kinds = clean(fmt, names, rows, kinds, plan, log)
        effects.update({(req["request_id"], i): [fid, *entry] for i, entry in log.items()})
        files[fid] = (name, write(fmt, names, rows, kinds))
    out, cells = {}, {}
    for fid, n in counts.items():
        fmt, names, rows, kinds = read(*files[fid])
        out[fid] = (n, len(rows), len(names), sum(v is None for r in rows for v in r))
        for i, name in enumerate(names):
            column = [r[i] for r in rows]
            number = numeric(fmt, column, [k[i] for k in kinds])
            boolean = all(v is None or v.lower() in ("true", "false") for v in column)
            for r, v in enumerate(column, start=1):
                text = None if number or v is None else v.lower() if boolean else v
                cells[fid, r, i] = (name, text, float(v) if number and v is not None else None)
    return out, cells, effects


def test_replay_matches_column_by_column(spark, sf001):
    shapes, cells, _ = brute_force(sf001)
    got = {
        r["file_id"]: (r["n_requests"], r["n_rows"], r["n_cols"], r["n_missing"])
        for r in upload_jobs.replay_cleaning_requests(spark, sf001).collect()
    }
    assert got == shapes
    found = {tuple(r)[:3]: tuple(r)[3:] for r in upload_jobs.replay_cleaning_requests_files(spark, sf001).collect()}
    assert found.keys() == cells.keys()
    for key, (name, text, number) in cells.items():
        assert found[key][:2] == (name, text) and found[key][2] == (None if number is None else pytest.approx(number, rel=1e-12))


def test_log_of_every_form(spark, sf001):
    _, _, effects = brute_force(sf001)
    rows = upload_jobs.audit_cleaning_requests(spark, sf001).collect()
    assert len(rows) == len(effects)
    for r in rows:
        *exact, value = effects[r["request_id"], r["position"]]
        found = [r[c] for c in ("file_id", "column_name", "missing", "action", "rows_removed", "cells_filled")]
        assert found == exact
        assert r["fill_value"] == (None if value is None else pytest.approx(value, rel=1e-12))
