"""Generic cleaning operators on made-up frames, and property checks of the text rules."""

from __future__ import annotations

import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentscope.functions import title_case, whole_number
from rentscope.operators.cleaning import (
    MissingColumnsError,
    coerce_numeric,
    flatten_structs,
    normalize_column_names,
    select_required,
    trim_strings,
)


def test_column_names_and_required(spark):
    df = spark.createDataFrame([(1, 2)], "`Sub Rents` int, `a.b` int")
    assert normalize_column_names(df, "sheet").columns == ["SUB_RENTS", "A.B"]
    assert normalize_column_names(df, "json").columns == ["SUB RENTS", "A_B"]
    assert normalize_column_names(df, "lower").columns == ["sub_rents", "a.b"]
    assert select_required(df, {"a.b": "ab"}).columns == ["ab"]
    with pytest.raises(MissingColumnsError):
        select_required(df, ["missing"])


def test_flatten_trim_coerce(spark):
    df = spark.createDataFrame([(" \tx ", (153.0, -27.0), "$1,050", "412.5")],
                               "name string, geo struct<lon:double,lat:double>, a string, b string")
    flat = flatten_structs(df)
    assert flat.columns == ["name", "geo.lon", "geo.lat", "a", "b"]
    assert trim_strings(df).first()["name"] == "x"
    row = coerce_numeric(df.drop("geo"), keys=["name"]).first()
    assert (row["name"], row["a"], row["b"]) == ("x", 1050, 412)


def _title(s: str) -> str:
    breaks = set(" \t\n\x0b\x0c\r") | {c for c in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"}
    out, prev_break = [], True
    for ch in s.lower():
        out.append(ch.upper() if prev_break else ch)
        prev_break = ch in breaks
    return "".join(out)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ '-().,/\t 4", max_size=12), min_size=1, max_size=60))
def test_title_case_property(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(title_case("t")).collect()]
    assert got == [_title(t) for t in texts]


def _whole(text: str):
    t = text.strip()
    try:
        d = decimal.Decimal(t)
    except decimal.InvalidOperation:
        return None
    if not t or any(c in t.lower() for c in "einax") or not any(c.isdigit() for c in t):
        return None
    return int(d.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.from_regex(r"\A ?[+-]?[0-9]{0,4}(\.[0-9]{0,3})? ?\Z"), min_size=1, max_size=60))
def test_whole_number_property(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(whole_number(F.col("t"))).collect()]
    assert got == [_whole(t) for t in texts]
