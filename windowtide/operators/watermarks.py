"""Watermarks as columns and progress tables.

``running_watermark``: the bounded out-of-order watermark each row's
partition had reached when the row arrived, ``clock - bound - 1 ms``.

``idle_aware_watermark``: the combined watermark over all partitions,
sampled every ``tick`` ms of arrival time.  At a tick ``T`` a partition is
active when it has a row that arrived in ``(T - idle, T]``; its own
watermark is the greatest event time of its rows arrived by ``T``, minus
``bound + 1``; the combined value is the least own watermark over active
partitions, and the reported watermark is its running maximum, so it never
falls.  A silent partition stops holding the others back.

Both are built from grouped aggregates and the bucketed running maximum of
:mod:`windowtide.operators.clocks`; the work is spread over partitions and
ticks, never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowtide.functions.times import ceil_to, epoch_ms, from_epoch_ms
from windowtide.operators.clocks import with_clock
from windowtide.sources.sinks import checkpoint_root

# Ticks per bucket of the running maxima over ticks (about 27 minutes at 100 ms).
TICKS_PER_BUCKET = 1 << 14


def running_watermark(clocked: DataFrame, bound: int) -> DataFrame:
    """Add ``watermark`` = ``clock - bound - 1 ms`` as a timestamp."""
    return clocked.withColumn("watermark", from_epoch_ms(F.col("clock") - F.lit(bound + 1)))


def idle_aware_watermark(spark: SparkSession, rows: DataFrame, bound: int, idle: int, tick: int,
                         clock_by: str = "partition", arrival: str = "arrival", t: str = "t",
                         bucket_width: int = TICKS_PER_BUCKET) -> DataFrame:
    """``tick, watermark, active`` for every tick from the first one with a
    combined value to the tick of the last arrival.

    ``rows`` are counted rows carrying ``clock_by``, ``arrival`` (timestamp)
    and ``t`` (epoch ms).  ``bucket_width`` is in ticks: the running maxima
    over ticks run in parallel over buckets of that many ticks.
    """
    arrivals = rows.select(clock_by, ceil_to(epoch_ms(arrival), tick).alias("tick"), F.col(t).alias("t"))
    found = combined_watermark(arrivals, bound, idle, tick, clock_by, bucket_width)
    return found.select(from_epoch_ms("tick").alias("tick"), from_epoch_ms("watermark").alias("watermark"), "active")


def combined_watermark(arrivals: DataFrame, bound: int, idle: int, tick: int, clock_by: str = "partition",
                       bucket_width: int = TICKS_PER_BUCKET, after: int | None = None) -> DataFrame:
    """``tick, watermark, active`` as for :func:`idle_aware_watermark`, in epoch ms.

    ``arrivals``: ``clock_by``, ``t`` and the ``tick`` by which a row had
    arrived.  Only ticks later than ``after`` are worked out; the watermark
    may have been higher before.
    """
    if idle % tick:
        raise ValueError("the idle timeout must be a whole number of ticks")
    spark = arrivals.sparkSession
    # Greatest event time per partition and arrival tick (partial aggregate).
    # Both this table and the per-tick table below are read twice (the
    # clocks' two passes), so they are checkpointed to the shared folder
    # once instead of being recomputed from the log.
    checkpoint_root(spark)
    arrived = arrivals.groupBy(clock_by, F.col("tick").alias("T")).agg(F.max("t").alias("a")).checkpoint()
    bounds = arrived.agg(F.min("T").alias("lo"), F.max("T").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "tick long, watermark long, active int")
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    if after is not None:
        lo = max(lo, after + tick)

    # Own watermark at each arrival tick: running maximum in arrival order.
    own_at = with_clock(arrived, clock_by=[clock_by], order_by=["T"], dedupe=False, t="a",
                        bucket_width=bucket_width * tick)
    # A partition is active at every tick T within ``idle`` after one of its
    # arrival ticks; its latest arrival tick up to T lies in that span and
    # carries the greatest clock, so a grouped max gives its own watermark.
    probes = own_at.select(
        clock_by, "clock",
        F.explode(F.sequence("T", F.col("T") + F.lit(idle - tick), F.lit(tick))).alias("T"),
    ).where(F.col("T") <= F.lit(hi))
    own = probes.groupBy(clock_by, "T").agg(F.max("clock").alias("clock"))
    combined = own.groupBy("T").agg(
        F.min(F.col("clock") - F.lit(bound + 1)).alias("c"), F.count(F.lit(1)).alias("active")
    )
    ticks = spark.range(lo, hi + 1, tick).select(F.col("id").alias("T"))
    per_tick = ticks.join(combined, "T", "left").select(
        "T", "c", F.coalesce("active", F.lit(0)).cast("int").alias("active")
    ).checkpoint()
    rising = with_clock(
        per_tick, clock_by=[], order_by=["T"], dedupe=False, t="c", bucket_width=bucket_width * tick,
    )
    return rising.where(F.col("clock").isNotNull()).select(F.col("T").alias("tick"), F.col("clock").alias("watermark"), "active")
