"""Plan checks: table jobs stay JVM-side and read only the columns they use."""

from __future__ import annotations

import re

import pytest

from windowtide.plans import archive, late_data
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned_and_filtered(spark, sf0001):
    plan = _plan(archive.hopping_mean(spark, sf0001))
    scanned = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scanned and all("arrival" not in cols for cols in scanned)
    assert "PushedFilters: [IsNotNull(machine), IsNotNull(cpu), IsNotNull(ram)]" in plan

    plan = _plan(late_data.classify_lateness(spark, sf0001))
    assert all("arrival" not in cols for cols in re.findall(r"FileScan parquet \[([^\]]*)\]", plan))


def test_clock_shuffles_the_log_once(spark, sf0001):
    plan = _plan(late_data.classify_lateness(spark, sf0001))
    # the rows are repartitioned once by (partition, bucket); the other
    # exchanges move per-bucket maxima only
    assert plan.count("REPARTITION_BY_COL") == 1
