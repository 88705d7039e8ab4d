"""What streams hand from batch to batch."""

from __future__ import annotations
from windowtide.flows.state import left_by


def test_first_batch_is_not_joined_with_empty_state(spark):
    before = left_by(spark, "unused", "clocks", -1, "id long, clock long")
    joined = spark.range(10).join(before, "id", "left")
    assert "Join" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.where("clock is null").count() == 10
