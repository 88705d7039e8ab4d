"""Sessions: stretches of a machine's rows without a long gap.

A machine with very many rows is not sorted in one task.  Its rows are cut by
time into buckets; each bucket finds its own stretches, and only these, a few
per bucket, are then joined across the bucket borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windowtide.functions.times import HOUR_MS, floor_to


def sessions(rows: DataFrame, gap: int, by: str = "machine", t: str = "t", bucket: int = HOUR_MS) -> DataFrame:
    """``by, first, last, samples, silent`` per session, times in ms.

    A row more than ``gap`` after the one before it starts a new session.
    ``silent`` is the time to the next session, null after the last.
    """
    def joined(parts: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("first", "last")
        starts = F.coalesce(F.col("first") - F.lag("last").over(order) > F.lit(gap), F.lit(True)).cast("int")
        return (
            parts.withColumn("starts", starts).withColumn("session", F.sum("starts").over(order))
            .groupBy(*keys, "session")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("samples").alias("samples"))
        )

    moments = rows.groupBy(by, F.col(t).alias("first")).agg(F.count(F.lit(1)).alias("samples")).withColumn("last", F.col("first"))
    pieces = joined(moments.withColumn("bucket", floor_to("first", bucket)), [by, "bucket"])
    whole = joined(pieces.drop("session"), [by])
    following = F.lead("first").over(Window.partitionBy(by).orderBy("first"))
    return whole.select(by, "first", "last", "samples", (following - F.col("last")).alias("silent"))
