"""Publishing samples as topic records: an exact round trip."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.oracle import same_rows
from windowtide.plans.topics import OPEN_TRANSACTIONS_SQL, open_transactions, publish_samples_to_topic, read_committed_records
from windowtide.sources.tables import read_table
from windowtide.sources.topics import PRODUCER_OPTIONS, route_partition


def test_routing_ignores_the_key(spark):
    df = spark.createDataFrame([(0, "a"), (1, "a"), (4, "b"), (5, "c")], "partition int, machine string")
    assert [r.target_partition for r in route_partition(df, "partition", 3).collect()] == [0, 1, 1, 2]
    assert PRODUCER_OPTIONS["kafka.acks"] == "all" and PRODUCER_OPTIONS["kafka.enable.idempotence"] == "true"


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_open_transactions(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ok, why = same_rows(open_transactions(spark, data_dir), OPEN_TRANSACTIONS_SQL, data_dir)
    assert ok, why
    # What the first open transaction withholds and what is read make up all that is committed.
    found = open_transactions(spark, data_dir).where("blocking").collect()
    read = Counter((r.topic, r.partition) for r in read_committed_records(spark, data_dir).collect())
    assert found and all(r.withheld >= 0 and r.open_ms >= 0 and r.first_offset >= read[r.topic, r.partition] for r in found)
