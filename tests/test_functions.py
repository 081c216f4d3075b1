"""Column rules on hand-worked values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentscope.functions import (
    bedrooms,
    dwelling_scope,
    dwelling_type,
    postcode_in_range,
    quarter_label,
    quarter_start_date,
    scrub_cell,
    strip_postcode,
    strip_whitespace,
    title_case,
    whole_number,
    whole_number_half_even,
)
from rentscope.plans.staging import clean_sheet_suburb


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_scrub_and_half_even(spark):
    values = ["$1,050", "-", "n.a.", "-5", "412.5", "413.5", "12d", " $450 ", "<5", "", None, "\t7　"]
    got = one_column(spark, values, lambda c: whole_number_half_even(scrub_cell(c)))
    assert got == [1050, None, None, -5, 412, 414, None, 450, None, None, None, 7]


def test_whole_number_rounds_half_away_from_zero(spark):
    values = ["12.5", "-12.5", "4+", "", " 33.5 ", "n.p.", None, "100", "+3", "1e3"]
    assert one_column(spark, values, whole_number) == [13, -13, None, None, 34, None, None, 100, 3, None]


def test_postcode_filter_sees_first_digit_run(spark):
    kept = ["Albion", "X (4000)", "X (4179)", None]
    dropped = ["X (3999)", "X (4180)", "Area 7 (4010)", "Y (99999999999999999999999999999999999999999)"]
    assert one_column(spark, kept + dropped, postcode_in_range) == [True] * 4 + [False] * 4


def test_clean_and_alias(spark):
    values = ["Albion (4010)", "Kelvale (4000)", "KELVALE", "Kelvale", "  Kelvale  (4000) ", None, "A (1) (2)"]
    assert one_column(spark, values, clean_sheet_suburb) == [
        "Albion", "Kelvale City", "KELVALE", "Kelvale City", "Kelvale City", None, "A"]
    assert one_column(spark, ["Area (12) x"], strip_postcode) == ["Area x"]


def test_title_case(spark):
    values = ["MOUNT COOT-THA", "MCDOWALL", "O'BRIEN'S HILL", "port of  x", None, "4TH st", "a.b/c"]
    assert one_column(spark, values, title_case) == [
        "Mount Coot-Tha", "Mcdowall", "O'brien's Hill", "Port Of  X", None, "4th St", "A.B/C"]


def test_strip_whitespace_matches_python(spark):
    values = [" \t x y 　 ", "\x1fz\x85", "", None]
    expected = [v.strip() if v is not None else None for v in values]
    assert one_column(spark, values, strip_whitespace) == expected


@pytest.mark.parametrize("label,expected", [
    ("Flat 2", ("Flat", 2, "Detailed")),
    (" ALL DWELLINGS ", ("All Dwellings", None, "All")),
    ("other", ("Other", None, "Detailed")),
    ("house 3", ("house", 3, "Detailed")),
    ("House 4+", ("House", None, "Detailed")),
    ("Townhouse  3", ("Townhouse", None, "Detailed")),
    (" flat 1 ", ("flat", 1, "Detailed")),
    (None, (None, None, "Detailed")),
])
def test_dwelling_labels(spark, label, expected):
    df = spark.createDataFrame([(label,)], "d string")
    row = df.select(dwelling_type("d"), bedrooms("d"), dwelling_scope("d")).first()
    assert tuple(row) == expected


def test_quarters(spark):
    df = spark.createDataFrame([("MAR_2021",), ("dec_2025",), ("Jun_2024",), ("foo_2021",)], "p string")
    rows = df.select(quarter_label("p"), quarter_start_date("p")).collect()
    assert [tuple(r) for r in rows] == [
        ("2021-Q1", dt.date(2021, 1, 1)), ("2025-Q4", dt.date(2025, 10, 1)),
        ("2024-Q2", dt.date(2024, 4, 1)), (None, None)]
