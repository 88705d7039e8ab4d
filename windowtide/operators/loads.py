"""Readings weighted by the time for which they held.

A reading holds until the machine's next one, for ``longest`` ms at most.  The
next reading is looked for in the reading's own hour and the first moments of
the following one, so a machine's history is spread over its hours and never
sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windowtide.functions.decimals import MEASURE_TYPE, exact_mean
from windowtide.functions.times import HOUR_MS, floor_to, from_epoch_ms


def holds(samples: DataFrame, longest: int, by: str = "machine", measures: Sequence[str] = ("cpu", "ram")) -> DataFrame:
    """``by, hour, *measures, held``: how long (ms) each reading held in an hour.

    Readings at one time are ordered by their measures; only the last holds.
    ``longest`` is less than an hour, so a reading reaches two hours at most.
    """
    hour = floor_to("t", HOUR_MS)
    # Readings just after an hour began end those of the hour before.
    seen_from = F.when(F.col("t") - hour < longest, F.array(hour, hour - HOUR_MS)).otherwise(F.array(hour))
    following = F.lead("t").over(Window.partitionBy(by, "hour").orderBy("t", *measures))
    placed = samples.select(by, "t", *measures, F.explode(seen_from).alias("hour")).withColumn(
        "held", F.least(F.coalesce(following - F.col("t"), F.lit(longest)), F.lit(longest)))
    own = placed.where((F.col("hour") == hour) & (F.col("held") > 0))
    before = F.least("held", F.col("hour") + HOUR_MS - F.col("t"))
    parts = F.array(F.struct("hour", before.alias("held")), F.struct((F.col("hour") + HOUR_MS).alias("hour"), (F.col("held") - before).alias("held")))
    return own.select(by, *measures, F.inline(parts)).where("held > 0")


def weighted_load(held: DataFrame, percent: int = 95, by: str = "machine", measures: Sequence[str] = ("cpu", "ram")) -> DataFrame:
    """Per ``by`` and hour: ``observed_ms``, and of each measure the mean and
    the least reading such that readings up to it held ``percent`` of that time."""
    group = Window.partitionBy(by, "hour")

    def weighted(measure: str) -> Column:
        # A product with a decimal of up to 7 digits that keeps all 18 decimals.
        return F.col(measure).cast("decimal(30,18)") * F.col("held").cast("decimal(7,0)")

    reached = [(100 * F.sum("held").over(group.orderBy(m)) >= percent * F.sum("held").over(group)).alias(f"_{m}") for m in measures]
    sums = held.select("*", *reached).groupBy(by, "hour").agg(
        F.sum("held").alias("observed_ms"), *[F.sum(weighted(m)).cast(MEASURE_TYPE).alias(f"{m}_sum") for m in measures],
        *[F.min(F.when(F.col(f"_{m}"), F.col(m))).alias(f"{m}_p{percent}") for m in measures])
    return sums.select(by, from_epoch_ms("hour").alias("hour"), "observed_ms",
                       *[exact_mean(f"{m}_sum", "observed_ms").alias(m) for m in measures], *[f"{m}_p{percent}" for m in measures])
