"""Reporting sessions against DuckDB SQL and at the edges of gaps and buckets."""

from __future__ import annotations

import pytest

from tests.oracle import same_rows
from windowtide.operators.sessions import sessions
from windowtide.plans.sessions import REPORTING_SESSIONS_SQL, reporting_sessions


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ok, why = same_rows(reporting_sessions(spark, data_dir), REPORTING_SESSIONS_SQL, data_dir)
    assert ok, why


def test_gaps_and_buckets(spark):
    rows = spark.createDataFrame([("a", t) for t in (0, 0, 90, 110, 220, 321, -5)] + [("b", 7)], "machine string, t long")
    found = sorted(map(tuple, sessions(rows, 100, bucket=100).collect()), key=str)
    assert found == [("a", -5, 110, 5, 110), ("a", 220, 220, 1, 101), ("a", 321, 321, 1, None), ("b", 7, 7, 1, None)]
