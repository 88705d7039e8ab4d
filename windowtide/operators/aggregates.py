"""Partial sums, exact means and merging of stored partials.

A *partial* is ``(cpu_sum, ram_sum, samples)``: sums, not means, so partials
merge by addition in any order and any grouping.  Every aggregate below is
a plain ``groupBy().agg(sum, count)``, which Spark runs as a partial hash
aggregate before the shuffle and a final one after it; a machine holding a
large share of the rows is pre-aggregated map-side and never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windowtide.functions.decimals import MEASURE_TYPE, exact_mean

PARTIAL_KEY = ("shard", "machine", "window_start", "window_end")


def partial_sums(measures: Sequence[str] = ("cpu", "ram")) -> list[Column]:
    """Aggregate expressions folding samples into sums and a count."""
    return [F.sum(m).cast(MEASURE_TYPE).alias(f"{m}_sum") for m in measures] + [
        F.count(F.lit(1)).alias("samples")
    ]


def merged_sums(measures: Sequence[str] = ("cpu", "ram")) -> list[Column]:
    """Aggregate expressions adding partials together."""
    return [F.sum(f"{m}_sum").cast(MEASURE_TYPE).alias(f"{m}_sum") for m in measures] + [
        F.sum("samples").cast("bigint").alias("samples")
    ]


def means(measures: Sequence[str] = ("cpu", "ram"), scale: int = 18) -> list[Column]:
    """Exact means of the ``<m>_sum`` / ``samples`` columns."""
    return [exact_mean(f"{m}_sum", "samples", scale).alias(m) for m in measures]


def samples_as_partials(samples: DataFrame, group: Sequence[str],
                        measures: Sequence[str] = ("cpu", "ram")) -> DataFrame:
    """Each sample as a partial of count one, so raw rows merge with summaries."""
    return samples.select(
        *group,
        *[F.col(m).cast(MEASURE_TYPE).alias(f"{m}_sum") for m in measures],
        F.lit(1).cast("bigint").alias("samples"),
    )


def distinct_partials(partials: DataFrame, key: Sequence[str] = PARTIAL_KEY) -> DataFrame:
    """Drop re-deliveries: rows repeating a ``(shard, machine, window)`` count once."""
    return partials.dropDuplicates(list(key))


def merge_partials(partials: DataFrame, group: Sequence[str],
                   measures: Sequence[str] = ("cpu", "ram")) -> DataFrame:
    """Add partials per ``group``; associative and order independent."""
    return partials.groupBy(*group).agg(*merged_sums(measures))


def finalize(partials: DataFrame, measures: Sequence[str] = ("cpu", "ram"),
             scale: int = 18) -> DataFrame:
    """Append the exact means (null where ``samples`` is 0)."""
    return partials.select("*", *means(measures, scale))
