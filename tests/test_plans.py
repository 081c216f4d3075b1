"""Physical plans of the core jobs: JVM-side only, equi-joins only, filters at the scan."""

from __future__ import annotations

import os

import pytest

from rentscope.plans import analytics, audits, marts, staging
from rentscope.sources.raw import HousingSources

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
NON_EQUI_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,build", [
    ("fact", lambda s, d: marts.housing_fact_frame(HousingSources.load(s, d))),
    ("distinct_fact", lambda s, d: marts.housing_fact_frame(HousingSources.load(s, d), distinct=True)),
    ("stage_rents", staging.stage_rents_job),
    ("stage_occupations", staging.stage_occupations_job),
    ("suburb_dim", lambda s, d: marts.suburb_dim_frame(HousingSources.load(s, d))),
    ("rent_trend", analytics.rent_trend),
    ("dwelling_mix", analytics.dwelling_mix),
    ("top_occupations", analytics.top_occupations),
    ("lost_bond_rows", audits.lost_bond_rows),
])
def test_core_plans_stay_jvm_side_with_equi_joins(spark, data_root, name, build):
    plan = _plan(build(spark, os.path.join(data_root, "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan], plan
    assert not [n for n in NON_EQUI_JOINS if n in plan], plan


def test_questions_read_only_needed_columns(spark, data_root):
    plan = _plan(analytics.top_occupations(spark, os.path.join(data_root, "sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "sa3_name" not in scan.split("ReadSchema")[1]


@pytest.mark.parametrize("build", [
    lambda s, d: marts.housing_fact_frame(HousingSources.load(s, d)),
    audits.housing_fact_grain_check,
    audits.revised_quarter_values,
])
def test_sheets_are_shuffled_as_wide_rows_only(spark, data_root, build):
    shuffles = [line for line in _plan(build(spark, os.path.join(data_root, "odd"))).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "quarter" in line]
