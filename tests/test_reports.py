"""Hourly reports against DuckDB SQL, and what reruns and cuts may not change."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import same_rows
from windowtide.operators.loads import holds, weighted_load
from windowtide.plans import archive, reports
from windowtide.sources.tables import read_table

CASES = [
    (reports.time_weighted_load, reports.TIME_WEIGHTED_LOAD_SQL),
    (reports.hourly_report_corrections, reports.HOURLY_REPORT_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    ok, why = same_rows(job(spark, data_dir), sql, data_dir)
    assert ok, why


def test_readings_hold_until_the_next_one(spark):
    hour = 3_600_000
    # Made-up readings: the last of an hour reaches into the next; of two at one time the greater holds.
    rows = [("a", 0, 1, 5), ("a", 1000, 9, 1), ("a", 1000, 3, 2), ("a", hour - 500, 4, 4), ("a", hour + 500, 7, 7), ("b", 2 * hour - 1, 1, 1)]
    samples = spark.createDataFrame([(m, t, Decimal(c), Decimal(r)) for m, t, c, r in rows], "machine string, t long, cpu decimal(38,18), ram decimal(38,18)")
    held = sorted((r.machine, r.hour // hour, int(r.cpu), r.held) for r in holds(samples, 3000).collect())
    assert held == [("a", 0, 1, 1000), ("a", 0, 4, 500), ("a", 0, 9, 3000), ("a", 1, 4, 500), ("a", 1, 7, 3000), ("b", 1, 1, 1), ("b", 2, 1, 2999)]
    first = next(r for r in weighted_load(holds(samples, 3000)).collect() if r.machine == "a" and r.observed_ms == 4500)
    assert (first.cpu, first.cpu_p95, first.ram_p95) == (Decimal("6.666666666666666667"), 9, 5)
    again = samples.union(samples.where("cpu = 9"))
    assert sorted(weighted_load(holds(again, 3000)).collect()) == sorted(weighted_load(holds(samples, 3000)).collect())


def test_loads_may_be_run_one_by_one_and_again(spark, odd, tmp_path):
    log, table = read_table(spark, odd, "sample_log"), str(tmp_path / "report")
    for part in ("hour(arrival) < 5", "hour(arrival) >= 5", "hour(arrival) = 3"):
        reports.merge_loads(log.where(part), table)
    editions = reports.report_editions(spark, table)
    assert sorted(editions.collect()) == sorted(reports.hourly_report_corrections(spark, odd).collect())
    last = editions.groupBy("machine", "hour").agg(F.max_by(F.struct("cpu", "ram"), "edition").alias("of")).select("machine", "hour", "of.*")
    assert sorted(last.collect()) == sorted(archive.rounded_hourly_means(spark, odd).collect())
