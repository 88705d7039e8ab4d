"""Grace and refire jobs over the sample log against DuckDB SQL."""

from __future__ import annotations

import pytest

from tests.oracle import same_rows
from windowtide.plans import late_data

CASES = [
    (late_data.running_watermark, late_data.RUNNING_WATERMARK_SQL),
    (late_data.grace_admission, late_data.GRACE_ADMISSION_SQL),
    (late_data.grace_rejected_rows, late_data.GRACE_REJECTED_ROWS_SQL),
    (late_data.grace_means_backfill, late_data.GRACE_MEANS_BACKFILL_SQL),
    (late_data.grace_means_flushed, late_data.GRACE_MEANS_FLUSHED_SQL),
    (late_data.contract_comparison, late_data.CONTRACT_COMPARISON_SQL),
    (late_data.classify_lateness, late_data.CLASSIFY_LATENESS_SQL),
    (late_data.lateness_by_partition_hour, late_data.LATENESS_BY_PARTITION_HOUR_SQL),
    (late_data.refire_means_backfill, late_data.REFIRE_MEANS_BACKFILL_SQL),
    (late_data.refire_revision_summary, late_data.REFIRE_REVISION_SUMMARY_SQL),
    (late_data.late_share_per_machine, late_data.LATE_SHARE_PER_MACHINE_SQL),
    (late_data.disorder_by_partition_hour, late_data.DISORDER_BY_PARTITION_HOUR_SQL),
    (late_data.idle_aware_watermark, late_data.IDLE_AWARE_WATERMARK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    ok, why = same_rows(job(spark, data_dir), sql, data_dir)
    assert ok, why
