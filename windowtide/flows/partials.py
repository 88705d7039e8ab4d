"""Merging shard partials that arrive as a stream.

Partials come in any order, and one may be delivered again in any later
micro-batch.  Each batch merges its partials into a table that holds every
partial once, by its identity ``(shard, machine, window_start, window_end)``;
that table is the stream's only memory.  It is kept by hour, so a batch only
rewrites the hours it brings something for, and reading a summary costs what
its panes do, not what the number of batches was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windowtide.functions.times import HOUR_MS, epoch_ms, floor_to
from windowtide.operators.aggregates import PARTIAL_KEY, distinct_partials, means, merge_partials
from windowtide.sources.sinks import read_upserted, upsert
from windowtide.sources.tables import PARTIALS_SCHEMA

PANE_KEY = PARTIAL_KEY[1:]


def start_summary(partials: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge a stream of partials into ``table``; see :func:`read_summary`."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, table, floor_to(epoch_ms("window_start"), HOUR_MS), distinct_partials)

    writer = partials.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_summary(spark: SparkSession, table: str) -> DataFrame:
    """Sums, counts and means of every machine and pane so far."""
    merged = merge_partials(read_upserted(spark, table, PARTIALS_SCHEMA), PANE_KEY)
    return merged.select(*PANE_KEY, "cpu_sum", "ram_sum", "samples", *means())
