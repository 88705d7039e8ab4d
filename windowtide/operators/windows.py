"""Windowed means without a lateness rule.

Windows are half-open ``[s, s + size)`` with ``s`` a multiple of ``step``,
computed on integer epoch milliseconds.  Hopping windows are produced with
``explode`` of a short, fixed-length array (``size / step`` entries), which
Spark fuses into the same code-generated stage as the scan and the partial
aggregate, so the fan-out never crosses a shuffle un-aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowtide.functions.times import floor_to, from_epoch_ms, window_starts
from windowtide.operators.aggregates import means, partial_sums


def assign_windows(samples: DataFrame, size: int, step: int, clip_at_epoch: bool = False,
                   t: str = "t", out: str = "s") -> DataFrame:
    """One row per (sample, window) with the window start ``out`` in epoch ms."""
    if size == step and not clip_at_epoch:
        return samples.withColumn(out, floor_to(t, size))
    return samples.withColumn(out, F.explode(window_starts(t, size, step, clip_at_epoch)))


def window_partials(samples: DataFrame, size: int, step: int, group: Sequence[str] = ("machine",),
                    clip_at_epoch: bool = False, measures: Sequence[str] = ("cpu", "ram")) -> DataFrame:
    """Sums and counts per (window start ``s``, *group*)."""
    return (
        assign_windows(samples, size, step, clip_at_epoch)
        .groupBy("s", *group)
        .agg(*partial_sums(measures))
    )


def window_means(samples: DataFrame, size: int, step: int, group: Sequence[str] = ("machine",),
                 clip_at_epoch: bool = False, measures: Sequence[str] = ("cpu", "ram"),
                 scale: int = 18) -> DataFrame:
    """``window_start, *group, samples, cpu, ram`` for every non-empty window."""
    parts = window_partials(samples, size, step, group, clip_at_epoch, measures)
    return parts.select(
        from_epoch_ms("s").alias("window_start"), *group, "samples", *means(measures, scale)
    )
