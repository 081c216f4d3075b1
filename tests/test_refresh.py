"""Refreshes from sources, and restating a stored fact, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from rentscope.storage import TableStore, list_files

FACT = "quarter string, suburb string, rent bigint"
STORED = [("q1", "a", 1)] * 3 + [("q1", None, None), ("q2", "b", 2), ("q2", "b", 2), ("q3", "c", None), ("q4", "d", 4)]


def _rows(df):
    return sorted(map(repr, map(tuple, df.select("quarter", "suburb", "rent").collect())))


def _pulls(spark, *ids):
    start = dt.datetime(2026, 5, 1)
    return spark.createDataFrame([(i, "resident-occupations", start + dt.timedelta(days=i)) for i in ids],
                                 "pull_id long, dataset string, started_at timestamp")


def test_listing_a_folder(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "empty").mkdir(parents=True)
    assert list_files(spark, str(root)).count() == 0
    for name in ("_staging a.parquet/_part [1].parquet", "b{2}.parquet", ".hidden", "deep/er/%20+.txt"):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(name)
    for path in (f"{root}/", f"{tmp_path}//landing", f"{root}/../landing", f"file://{root}"):
        assert {(r["path"], r["length"]) for r in list_files(spark, path).collect()} == {
            (n, len(n)) for n in ("_staging a.parquet/_part [1].parquet", "b{2}.parquet", ".hidden", "deep/er/%20+.txt")}
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{root}/missing")
    assert TableStore(spark, str(root)).exists("nothing") is False
