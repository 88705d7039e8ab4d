"""Late-data rules of the grace and refire contracts, on tables.

Both start from a log carrying the clocks of :func:`windowtide.operators.clocks.with_clock`.

Grace (per-partition clock ``C`` including the row itself): only windows
with ``s >= 0`` exist; a row enters each of its windows with
``C < s + size + grace`` and may miss some while entering others; a window
is emitted once, when its partition's clock reaches ``s + size + grace``.

Refire (clock ``M`` over strictly earlier rows, tumbling windows ending at
``e``): a row is on time when ``M`` is null or ``M < e + bound``, late when
``M < e + bound + lateness`` and dropped otherwise.  The on-time rows of a
key and window give revision 0; each late row, in arrival order, gives the
next revision, the cumulative mean of every admitted row so far.  With no
on-time row the first late row is revision 0.  Results are stamped
``e - 1 ms``; the end of input flushes open windows, so every window with
an admitted row has a result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windowtide.functions.decimals import MEASURE_TYPE, exact_mean
from windowtide.functions.times import floor_to, from_epoch_ms, window_starts
from windowtide.operators.aggregates import means, partial_sums

ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"


# ---------------------------------------------------------------- grace

def grace_windows(clocked: DataFrame, size: int, step: int, grace: int, t: str = "t") -> DataFrame:
    """One row per (row, window with ``s >= 0``) with ``s``, ``entered`` and
    ``closed`` (the partition's final clock reached ``s + size + grace``)."""
    horizon = F.col("s") + F.lit(size + grace)
    return clocked.withColumn("s", F.explode(window_starts(t, size, step, clip_at_epoch=True))).select(
        "*",
        (F.col("clock") < horizon).alias("entered"),
        (F.col("final_clock") >= horizon).alias("closed"),
    )


def grace_admission(clocked: DataFrame, size: int, step: int, grace: int, t: str = "t") -> DataFrame:
    """Rows paired with every window they still enter."""
    return grace_windows(clocked, size, step, grace, t).where("entered")


def grace_rejected(clocked: DataFrame, size: int, step: int, grace: int, t: str = "t") -> DataFrame:
    """Rows that enter none of their windows with ``s >= 0``.

    A row's latest window starts at ``floor(t / step) * step``; it enters
    some window exactly when that start is ``>= 0`` and still open, so no
    fan-out is needed.
    """
    latest = floor_to(t, step)
    enters_some = (latest >= 0) & (F.col("clock") < latest + F.lit(size + grace))
    return clocked.where(~enters_some)


def grace_means(clocked: DataFrame, size: int, step: int, grace: int,
                group: Sequence[str] = ("partition", "machine"), closed_only: bool = True,
                measures: Sequence[str] = ("cpu", "ram"), scale: int = 18) -> DataFrame:
    """Means of entered rows per (*group*, window).

    ``closed_only=False`` is the flush at the end of bounded input: windows
    still open are emitted too, marked by ``closed``.
    """
    sums = (
        grace_admission(clocked, size, step, grace)
        .groupBy(*group, "s")
        .agg(*partial_sums(measures), F.max(F.col("closed").cast("int")).alias("_closed"))
    )
    out = sums.select(
        *group,
        from_epoch_ms("s").alias("window_start"),
        *[exact_mean(f"{m}_sum", "samples", scale).alias(m) for m in measures],
        (F.col("_closed") == 1).alias("closed"),
    )
    return out.where("closed").drop("closed") if closed_only else out


def grace_comparison(clocked: DataFrame, size: int, step: int, grace: int,
                     group: Sequence[str] = ("partition", "machine"), measure: str = "cpu") -> DataFrame:
    """Per (*group*, window ``s >= 0``): all rows against the entered ones.

    ``<m>_all`` is the mean of every row in the window, ``<m>_grace`` the
    mean the grace contract emitted (null when the window had no entered row
    or never closed).
    """
    rows = grace_windows(clocked, size, step, grace)
    sums = rows.groupBy(*group, "s").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("entered"), 1)).alias("entered"),
        F.sum(measure).cast(MEASURE_TYPE).alias("_all"),
        F.sum(F.when(F.col("entered"), F.col(measure))).cast(MEASURE_TYPE).alias("_grace"),
        F.max(F.col("closed").cast("int")).alias("_closed"),
    )
    return sums.select(
        *group,
        from_epoch_ms("s").alias("window_start"),
        "samples",
        "entered",
        exact_mean("_all", "samples").alias(f"{measure}_all"),
        F.when(F.col("_closed") == 1, exact_mean("_grace", "entered")).alias(f"{measure}_grace"),
    )


# ---------------------------------------------------------------- refire

def refire_labels(clocked: DataFrame, size: int, bound: int, lateness: int, t: str = "t") -> DataFrame:
    """Add the tumbling window start ``s`` and ``status`` (on_time, late, dropped)."""
    s = floor_to(t, size)
    end = s + F.lit(size)
    prior = F.col("prior_clock")
    status = (
        F.when(prior.isNull() | (prior < end + F.lit(bound)), F.lit(ON_TIME))
        .when(prior < end + F.lit(bound + lateness), F.lit(LATE))
        .otherwise(F.lit(DROPPED))
    )
    return clocked.withColumn("s", s).withColumn("status", status)


def refire_revisions(labelled: DataFrame, size: int, group: Sequence[str] = ("partition", "machine"),
                     order_by: Sequence[str] = ("offset",), measures: Sequence[str] = ("cpu", "ram"),
                     scale: int = 18) -> DataFrame:
    """Every result of the refire contract: ``*group, ts, revision, cpu, ram``.

    Within one key and window the clock only grows in arrival order, so the
    on-time rows come first, then the late ones.  The on-time rows are summed
    before anything is put in order; a running sum over that one row and the
    late ones, which are few, then gives a result for each.
    """
    late = F.when(F.col("status") == F.lit(LATE), F.struct(*dict.fromkeys([*order_by, *measures])))
    sums = (
        labelled.where(F.col("status") != F.lit(DROPPED))
        .groupBy(*group, "s", late.alias("late"))
        .agg(*partial_sums(measures))
    )
    # Late rows that are equal in all of this each give a result of their own.
    is_late = F.col("late").isNotNull()
    copies = F.when(is_late, F.col("samples")).otherwise(F.lit(1).cast("bigint"))
    parts = sums.select(
        *group, "s", "late",
        *[F.when(is_late, F.col("late")[m]).otherwise(F.col(f"{m}_sum")).cast(MEASURE_TYPE).alias(m) for m in measures],
        F.when(is_late, 1).otherwise(F.col("samples")).alias("samples"),
        F.explode(F.sequence(F.lit(1).cast("bigint"), copies)).alias("copy"),
    )
    order = Window.partitionBy(*group, "s").orderBy(F.col("late").asc_nulls_first(), "copy")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return parts.select(
        *group,
        "s",
        (F.row_number().over(order) - 1).alias("revision"),
        *[F.sum(m).over(running).cast(MEASURE_TYPE).alias(f"{m}_sum") for m in measures],
        F.sum("samples").over(running).alias("samples"),
    ).select(
        *group,
        from_epoch_ms(F.col("s") + F.lit(size - 1)).alias("ts"),
        "revision",
        *means(measures, scale),
    )


def admitted_means(labelled: DataFrame, group: Sequence[str] = ("machine",),
                   measures: Sequence[str] = ("cpu", "ram"), scale: int = 18) -> DataFrame:
    """Means of all admitted rows, on time or late, per *group* and window:
    ``window_start, *group, cpu, ram``."""
    sums = labelled.where(F.col("status") != F.lit(DROPPED)).groupBy(*group, "s").agg(*partial_sums(measures))
    return sums.select(from_epoch_ms("s").alias("window_start"), *group,
                       *[exact_mean(f"{m}_sum", "samples", scale).alias(m) for m in measures])


def refire_summary(labelled: DataFrame, size: int, group: Sequence[str] = ("partition", "machine"),
                   order_by: Sequence[str] = ("offset",), measure: str = "cpu") -> DataFrame:
    """Per key and window: number of results, first and last mean, late rows.

    Computed with one grouped aggregate: revision 0 is the on-time mean, or
    the first late row alone when there is none; the last result is the mean
    of every admitted row.
    """
    on_time = F.col("status") == F.lit(ON_TIME)
    late = F.col("status") == F.lit(LATE)
    admitted = F.col("status") != F.lit(DROPPED)
    # A single order column keeps the aggregate hash-based; several need a struct.
    order = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    sums = labelled.where(admitted).groupBy(*group, "s").agg(
        F.count(F.when(on_time, 1)).alias("_n_on"),
        F.sum(F.when(on_time, F.col(measure))).cast(MEASURE_TYPE).alias("_on"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(measure).cast(MEASURE_TYPE).alias("_all"),
        F.min_by(F.when(late, F.col(measure)), F.when(late, order)).alias("_first_late"),
    )
    return sums.select(
        *group,
        from_epoch_ms(F.col("s") + F.lit(size - 1)).alias("ts"),
        (F.col("late_rows") + F.when(F.col("_n_on") > 0, 1).otherwise(0)).cast("int").alias("results"),
        F.when(F.col("_n_on") > 0, exact_mean("_on", "_n_on"))
        .otherwise(F.col("_first_late").cast(MEASURE_TYPE)).alias(f"first_{measure}"),
        exact_mean("_all", "_n").alias(f"last_{measure}"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
    )
