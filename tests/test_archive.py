"""Windowed means, partials and hourly reports against DuckDB SQL."""

from __future__ import annotations

import pytest

from tests.oracle import same_rows
from windowtide.plans import archive

CASES = [
    (archive.hopping_mean, archive.HOPPING_MEAN_SQL),
    (archive.hopping_mean_clipped, archive.HOPPING_MEAN_CLIPPED_SQL),
    (archive.tumbling_mean, archive.TUMBLING_MEAN_SQL),
    (archive.mean_per_machine, archive.MEAN_PER_MACHINE_SQL),
    (archive.hourly_totals, archive.HOURLY_TOTALS_SQL),
    (archive.rounded_hourly_means, archive.ROUNDED_HOURLY_MEANS_SQL),
    (archive.accumulate_pane_partials, archive.ACCUMULATE_PANE_PARTIALS_SQL),
    (archive.merge_shard_partials, archive.MERGE_SHARD_PARTIALS_SQL),
    (archive.merge_partials_into_hopping, archive.MERGE_PARTIALS_INTO_HOPPING_SQL),
    (archive.merge_samples_with_partials, archive.MERGE_SAMPLES_WITH_PARTIALS_SQL),
    (archive.watermark_means_backfill, archive.WATERMARK_MEANS_BACKFILL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    ok, why = same_rows(job(spark, data_dir), sql, data_dir)
    assert ok, why
