"""Per-partition event-time clocks in arrival order.

A *clock* is the greatest event time seen so far by one set of rows (a
source partition, or the whole log), walked in arrival order.  A naive
``max(t) OVER (PARTITION BY partition ORDER BY offset)`` puts every row of a
source partition into a single task, and one partition may hold a third of
the log.  The clock is therefore computed in two passes:

1. rows are cut into *buckets* of ``bucket_width`` consecutive offsets and
   hash-partitioned by ``(clock, bucket)``; a running maximum inside each
   bucket is an ordinary window function over a bounded number of rows;
2. the maximum of every bucket is folded into a running maximum over the
   bucket table (one row per bucket, ``rows / bucket_width`` rows in all)
   and joined back on ``(clock, bucket)``.

The clock of a row is the greater of the two.  The join side is small and
already co-partitioned with the windowed rows, so the big side is shuffled
exactly once; AQE may turn the join into a broadcast at run time, based on
the measured size of the bucket table.

Copies of a row are removed inside the same partitioning, so copy removal
costs no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windowtide.functions.times import floor_to

# Offsets per bucket: bounds the rows one task sorts for the in-bucket pass.
DEFAULT_BUCKET_WIDTH = 1 << 20


def with_clock(log: DataFrame, clock_by: Sequence[str] = ("partition",),
               order_by: Sequence[str] = ("offset",), dedupe: bool = True,
               t: str = "t", bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``clock`` (max ``t`` up to and including the row), ``prior_clock``
    (max ``t`` of strictly earlier rows, null for the first) and
    ``final_clock`` (max ``t`` of the whole clock set).

    ``order_by`` gives the arrival order; its first column must be the
    integer offset used for bucketing.  ``clock_by=()`` gives one global
    clock.  ``dedupe`` removes copies, rows equal in every column (the
    arrival key among them); ``False`` keeps every row.
    """
    clock_by = list(clock_by)
    order_by = list(order_by)
    offset = order_by[0]
    bucket = "_bucket"
    bucketed = log.withColumn(bucket, floor_to(offset, bucket_width))
    rows = bucketed.repartition(*[F.col(c) for c in clock_by], F.col(bucket))
    if dedupe:
        # Copies are equal in every column: a keys-only aggregate that the
        # (clock, bucket) partitioning already satisfies.
        rows = rows.distinct()

    in_bucket = Window.partitionBy(*clock_by, bucket).orderBy(*order_by)
    rows = rows.withColumn(
        "_run_incl", F.max(t).over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn(
        "_run_excl", F.max(t).over(in_bucket.rowsBetween(Window.unboundedPreceding, -1))
    )

    # Maxima per bucket straight from the input: partial aggregation leaves
    # one row per (task, bucket) to shuffle, and copies do not change a max.
    bucket_max = bucketed.groupBy(*clock_by, bucket).agg(F.max(t).alias("_bmax"))
    across = Window.partitionBy(*clock_by).orderBy(bucket)
    prefix = bucket_max.select(
        *clock_by,
        bucket,
        F.max("_bmax").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.max("_bmax").over(Window.partitionBy(*clock_by)).alias("final_clock"),
    )
    joined = rows.join(prefix, [*clock_by, bucket], "inner")
    return joined.select(
        *[c for c in rows.columns if not c.startswith("_")],
        F.greatest("_run_incl", "_before").alias("clock"),
        F.greatest("_run_excl", "_before").alias("prior_clock"),
        "final_clock",
    )
