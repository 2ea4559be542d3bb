"""Delivered-file parsing against a brute-force parse of each reconstructed file
with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pandas as pd
import pytest

from immolake.config import LISTING_COLUMNS
from immolake.plans import feed_jobs


def brute_force(data_dir: str):
    lines = pd.read_parquet(f"{data_dir}/feed_lines.parquet").sort_values(["file_name", "line_no"])
    out = {}
    for name, grp in lines.groupby("file_name"):
        text = "\n".join(grp["line"].tolist())
        if text.startswith("\ufeff"):
            text = text[1:]
        recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
        raw_records = []
        out[name] = (recs[0], recs[1:], raw_records)
    return out


def _file_record(row):
    return row[-2], row[-1]


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_check_staging(spark, folder):
    expected = {}
    for name, (header, recs, _) in brute_force(folder).items():
        missing = [c for c in LISTING_COLUMNS if c not in header]
        expected[name] = (not missing, missing, len(recs), sum(len(r) > len(header) for r in recs),
                          sum(len(r) < len(header) for r in recs))
    got = {r["file_name"]: (r["header_ok"], list(r["missing_columns"]), r["records"], r["long_records"],
                            r["short_records"])
           for r in feed_jobs.check_staging(spark, folder).collect()}
    assert got == expected


def _drift(files):
    """The same by Python's csv module, sender by sender."""
    before, out = {}, {}
    for f in sorted(files, key=lambda f: (f["delivered_at"], f["file_name"])):
        text = f["content"].removeprefix("\ufeff")
        header = next((r for r in csv.reader(io.StringIO(text, newline="")) if r), [])
        names, (last, old) = list(dict.fromkeys(header)), before.get(f["sender_id"], (None, None))
        changes = [None] * 3 if old is None else [
            [n for n in names if n not in old], [n for n in old if n not in names],
            [n for n in names if n in old] != [n for n in old if n in names]]
        out[f["file_name"]] = (f["sender_id"], header, [n for n in names if n not in LISTING_COLUMNS], last, *changes)
        before[f["sender_id"]] = f["file_name"], names
    return out


def test_schema_drift(spark, folder):
    rows = feed_jobs.feed_schema_drift(spark, folder).collect()
    files = spark.read.parquet(f"{folder}/sender_files.parquet").collect()
    assert {r["file_name"]: tuple(r)[1:] for r in rows} == _drift(files) and len(rows) == len(files)
