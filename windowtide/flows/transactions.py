"""Committed records of a raw broker log.

A topic source that reads committed records only does this by itself
(``kafka.isolation.level``).  A log archived from the brokers still holds
aborted records and the markers that end transactions: ``topic, partition,
offset, record_type (data, commit, abort), producer_id, transactional`` next to
the record.  A producer has one open transaction at a time, so the next marker
of its producer decides a transactional record.  Readers stop at the first
record of the earliest transaction still open in a partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windowtide.flows.state import leave, left_by
from windowtide.functions.times import epoch_ms, floor_to
from windowtide.operators.clocks import DEFAULT_BUCKET_WIDTH, with_clock
from windowtide.sources.sinks import work_dir, write_table

LOG = ["topic", "partition"]


def with_outcome(log: DataFrame) -> DataFrame:
    """Distinct log rows with ``readable`` (before the partition's first open
    transaction), ``committed`` (a record that was not aborted) and ``undecided``
    (a record of an open transaction).

    The next marker is a running maximum over falling offsets, computed in
    buckets of offsets, so that a busy producer is spread over many tasks.
    """
    marker = F.when(F.col("record_type") != "data",
                    -(F.col("offset") * 2 + (F.col("record_type") == "abort").cast("int")))
    marked = log.withColumn("back", -F.col("offset")).withColumn("marker", marker)
    rows = with_clock(marked, [*LOG, "producer_id"], ["back"], t="marker")
    is_open = F.col("transactional") & F.col("clock").isNull()
    stops = rows.where(is_open).groupBy(*LOG).agg(F.min("offset").alias("stop"))
    committed = (F.col("record_type") == "data") & (~F.col("transactional") | (F.col("clock") % 2 == 0))
    return rows.join(stops, LOG, "left").select(
        *log.columns,
        F.coalesce(F.col("offset") < F.col("stop"), F.lit(True)).alias("readable"),
        F.coalesce(committed, F.lit(False)).alias("committed"),
        is_open.alias("undecided"))


def open_transactions(log: DataFrame) -> DataFrame:
    """One row per transaction that has not ended: ``topic, partition,
    producer_id, first_offset, started, records, open_ms, blocking, withheld``.

    ``open_ms`` lasts to the partition's latest arrival.  ``blocking`` marks the
    first of a partition's open transactions, where committed readers stop;
    ``withheld`` counts the records behind a transaction's start that would be
    readable without it.  They are counted by buckets of offsets, so a busy
    partition is never in one task.
    """
    rows = with_outcome(log).select(*LOG, "producer_id", "offset", "arrival", "committed", "undecided",
                                    floor_to("offset", DEFAULT_BUCKET_WIDTH).alias("bucket"))
    rows = write_table(rows, work_dir(log.sparkSession, "outcomes"))
    found = rows.where("undecided").groupBy(*LOG, "producer_id").agg(
        F.min("offset").alias("first_offset"), F.min_by("arrival", "offset").alias("started"), F.count(F.lit(1)).alias("records"),
        F.min("bucket").alias("bucket"))
    counts = rows.groupBy(*LOG, "bucket").agg(F.max("arrival").alias("latest"), F.count(F.when(F.col("committed"), 1)).alias("n"))
    counts = counts.withColumnRenamed("bucket", "other")
    key = [*LOG, "producer_id"]
    later = found.join(counts, LOG).groupBy(*key).agg(
        F.max("latest").alias("latest"), F.sum(F.when(F.col("other") > F.col("bucket"), F.col("n")).otherwise(0)).alias("later"))
    beside = found.select(*key, "bucket", "first_offset").join(rows.where("committed").select(*LOG, "bucket", "offset"), [*LOG, "bucket"])
    beside = beside.where("offset > first_offset").groupBy(*key).agg(F.count(F.lit(1)).alias("beside"))
    first = F.min("first_offset").over(Window.partitionBy(*LOG))
    return found.join(later, key).join(beside, key, "left").select(
        *key, "first_offset", "started", "records", (epoch_ms("latest") - epoch_ms("started")).alias("open_ms"),
        (F.col("first_offset") == first).alias("blocking"), (F.col("later") + F.coalesce("beside", F.lit(0))).alias("withheld"))


def committed_records(log: DataFrame) -> DataFrame:
    """The records a committed-only reader sees, each once."""
    return with_outcome(log).where("readable and committed").drop("readable", "committed", "undecided")


def committed_batches(table: str) -> Callable[[DataFrame, int], DataFrame]:
    """For a stream of log rows: the records that each micro-batch makes readable.

    Rows behind an open transaction wait, as ``waiting``, for the batch that
    ends it.  The last offset read of each partition tells repeated deliveries;
    these, and rows handed over out of offset order, are set aside in a folder
    of ``table/passed_over`` for each batch.
    """

    def admit(batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema)
        before = left_by(spark, table, "positions", batch_id - 1, "topic string, partition long, last long")
        placed = batch.join(before, LOG, "left").withColumn("seen", F.coalesce(F.col("offset") <= F.col("last"), F.lit(False)))
        placed.where("seen").select(*batch.columns).write.mode("overwrite").parquet(f"{table}/passed_over/batch_id={batch_id}")
        new = placed.where("not seen").select(*batch.columns)
        tops = new.groupBy(*LOG).agg(F.max("offset").alias("last")).unionByName(before)
        leave(tops.groupBy(*LOG).agg(F.max("last").alias("last")), table, "positions", batch_id)
        rows = with_outcome(left_by(spark, table, "waiting", batch_id - 1, schema).unionByName(new))
        leave(rows.where("not readable").select(*batch.columns), table, "waiting", batch_id)
        return rows.where("readable and committed").select(*batch.columns)

    return admit
