"""Approximate questions against brute force, within their stated error bounds."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from rentscope.plans import analytics
from rentscope.plans.staging import stage_rents_job


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_quantiles_within_one_percent_rank(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    fact = analytics.distinct_fact(spark, data_dir)
    values = defaultdict(list)
    for r in fact.where("dwelling_scope = 'All' AND median_rent IS NOT NULL").select("quarter", "median_rent").collect():
        values[r["quarter"]].append(r["median_rent"])
    rows = {r["quarter"]: r for r in analytics.market_rent_quantiles(spark, data_dir).collect()}
    assert set(rows) == set(values)
    for quarter, vals in values.items():
        n = len(vals)
        assert rows[quarter]["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            reported, target = rows[quarter][col], math.ceil(q * n)
            below = sum(v < reported for v in vals)
            at_most = sum(v <= reported for v in vals)
            assert below <= target + 0.01 * n and at_most >= target - 0.01 * n, (quarter, col, reported)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_active_suburbs_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = defaultdict(set)
    for r in stage_rents_job(spark, data_dir).where("median_rent IS NOT NULL").select("quarter", "suburb").collect():
        exact[r["quarter"]].add(r["suburb"])
    got = {r["quarter"]: r["active_suburbs"] for r in analytics.approx_active_suburbs(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for quarter, names in exact.items():
        assert abs(got[quarter] - len(names)) <= 0.05 * len(names)
