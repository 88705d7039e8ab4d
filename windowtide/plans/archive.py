"""Windowed means, partials and hourly reports over the archived sample log.

Every job reads ``sample_log`` (or ``window_partials``) from ``data_dir``,
ignores rows with a null machine or measure, counts each
``(partition, offset)`` once, and computes exact decimal means rounded half
away from zero.  None of them depends on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowtide.functions.times import HOUR_MS, epoch_ms, floor_to, from_epoch_ms
from windowtide.operators.aggregates import (
    distinct_partials,
    means,
    merge_partials,
    partial_sums,
    samples_as_partials,
)
from windowtide.operators.samples import counted
from windowtide.operators.windows import assign_windows, window_means
from windowtide.plans.settings import PANE_MS, WATERMARK_DELAY_MS, WINDOW_SIZE_MS, WINDOW_STEP_MS
from windowtide.plans.sqltext import COUNTED_LOG
from windowtide.plans.sqltext import floor_to as _f
from windowtide.plans.sqltext import mean as _m
from windowtide.plans.sqltext import ts_ms as _ts
from windowtide.sources.tables import read_table


def counted_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return counted(read_table(spark, data_dir, "sample_log"))


def hopping_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CPU and RAM per machine over 3 s windows hopping by 1 s; windows
    starting before the epoch are kept."""
    return window_means(counted_log(spark, data_dir), WINDOW_SIZE_MS, WINDOW_STEP_MS)


def hopping_mean_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`hopping_mean`, with only windows starting at or after the epoch."""
    return window_means(counted_log(spark, data_dir), WINDOW_SIZE_MS, WINDOW_STEP_MS, clip_at_epoch=True)


def tumbling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CPU and RAM per machine over 3 s tumbling windows."""
    return window_means(counted_log(spark, data_dir), WINDOW_SIZE_MS, WINDOW_SIZE_MS)


def mean_per_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CPU and RAM per machine over the whole log."""
    return (
        counted_log(spark, data_dir)
        .groupBy("machine")
        .agg(*partial_sums())
        .select("machine", "samples", *means())
    )


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = counted_log(spark, data_dir).withColumn("_h", floor_to("t", HOUR_MS))
    return rows.groupBy("machine", "_h").agg(*partial_sums()).withColumn("hour", from_epoch_ms("_h"))


def hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of CPU and RAM and sample counts per machine and UTC hour."""
    return _hourly(spark, data_dir).select("machine", "hour", "cpu_sum", "ram_sum", "samples")


def rounded_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CPU and RAM per machine and UTC hour, rounded once, half away
    from zero, to 4 decimals for reporting."""
    return _hourly(spark, data_dir).select("machine", "hour", *means(scale=4))


def accumulate_pane_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the log into mergeable partials per machine and 1 s pane."""
    panes = assign_windows(counted_log(spark, data_dir), PANE_MS, PANE_MS)
    return panes.groupBy("machine", "s").agg(*partial_sums()).select(
        "machine",
        from_epoch_ms("s").alias("window_start"),
        from_epoch_ms(F.col("s") + F.lit(PANE_MS)).alias("window_end"),
        "cpu_sum",
        "ram_sum",
        "samples",
    )


def stored_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard partials with re-deliveries removed."""
    return distinct_partials(read_table(spark, data_dir, "window_partials"))


def merge_shard_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the partials several shards wrote for one machine and pane, then
    turn the totals into means (null for an empty pane)."""
    merged = merge_partials(stored_partials(spark, data_dir), ["machine", "window_start", "window_end"])
    return merged.select("machine", "window_start", "window_end", "cpu_sum", "ram_sum", "samples", *means())


def merge_partials_into_hopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll 1 s pane partials up into 3 s windows hopping by 1 s, without
    touching raw samples."""
    panes = stored_partials(spark, data_dir).withColumn("t", epoch_ms("window_start"))
    windows = merge_partials(assign_windows(panes, WINDOW_SIZE_MS, WINDOW_STEP_MS), ["machine", "s"])
    return windows.where(F.col("samples") >= 1).select(
        "machine", from_epoch_ms("s").alias("window_start"), "samples", *means()
    )


def merge_samples_with_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw samples, each a partial of count one, merged with the stored shard
    partials into one summary per machine and 1 s pane."""
    raw = counted_log(spark, data_dir).withColumn("window_start", from_epoch_ms(floor_to("t", PANE_MS)))
    both = samples_as_partials(raw, ["machine", "window_start"]).unionByName(
        stored_partials(spark, data_dir).select("machine", "window_start", "cpu_sum", "ram_sum", "samples")
    )
    merged = merge_partials(both, ["machine", "window_start"])
    return merged.select("machine", "window_start", "cpu_sum", "ram_sum", "samples", *means())


def watermark_means_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3 s / 1 s hopping means a 10 s watermark would have closed had the
    whole log arrived in one micro-batch: windows ending at or before
    ``max(t) - 10 s``, every row counted however late.

    The watermark is a scalar subquery (one value), not a join.
    """
    rows = counted_log(spark, data_dir)
    watermark = rows.agg(F.max("t")).scalar() - F.lit(WATERMARK_DELAY_MS)
    means_ = window_means(rows, WINDOW_SIZE_MS, WINDOW_STEP_MS)
    return means_.where(epoch_ms("window_start") + F.lit(WINDOW_SIZE_MS) <= watermark)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).



def _window_means_sql(size: int, step: int, clip: bool) -> str:
    fan = size // step
    where = "WHERE s >= 0" if clip else ""
    return f"""
WITH c AS ({COUNTED_LOG}),
w AS (SELECT {_f('t', step)} - k * {step} AS s, machine, cpu, ram
      FROM c, range(0, {fan}) r(k)),
g AS (SELECT s, machine, sum(cpu) AS cs, sum(ram) AS rs, count(*) AS n FROM w {where} GROUP BY s, machine)
SELECT {_ts('s')} AS window_start, machine, n AS samples,
       {_m('cs', 'n')} AS cpu, {_m('rs', 'n')} AS ram FROM g
"""


HOPPING_MEAN_SQL = _window_means_sql(WINDOW_SIZE_MS, WINDOW_STEP_MS, clip=False)
HOPPING_MEAN_CLIPPED_SQL = _window_means_sql(WINDOW_SIZE_MS, WINDOW_STEP_MS, clip=True)
TUMBLING_MEAN_SQL = _window_means_sql(WINDOW_SIZE_MS, WINDOW_SIZE_MS, clip=False)

MEAN_PER_MACHINE_SQL = f"""
WITH c AS ({COUNTED_LOG}),
g AS (SELECT machine, sum(cpu) AS cs, sum(ram) AS rs, count(*) AS n FROM c GROUP BY machine)
SELECT machine, n AS samples, {_m('cs', 'n')} AS cpu, {_m('rs', 'n')} AS ram FROM g
"""

_HOURLY = f"""
WITH c AS ({COUNTED_LOG}),
g AS (SELECT machine, {_f('t', HOUR_MS)} AS h, sum(cpu) AS cs, sum(ram) AS rs, count(*) AS n
      FROM c GROUP BY machine, h)
"""

HOURLY_TOTALS_SQL = _HOURLY + f"""
SELECT machine, {_ts('h')} AS hour, CAST(cs AS DECIMAL(38,18)) AS cpu_sum,
       CAST(rs AS DECIMAL(38,18)) AS ram_sum, n AS samples FROM g
"""

ROUNDED_HOURLY_MEANS_SQL = _HOURLY + f"""
SELECT machine, {_ts('h')} AS hour, {_m('cs', 'n', 4)} AS cpu, {_m('rs', 'n', 4)} AS ram FROM g
"""

ACCUMULATE_PANE_PARTIALS_SQL = f"""
WITH c AS ({COUNTED_LOG}),
g AS (SELECT machine, {_f('t', PANE_MS)} AS p, sum(cpu) AS cs, sum(ram) AS rs, count(*) AS n
      FROM c GROUP BY machine, p)
SELECT machine, {_ts('p')} AS window_start, {_ts(f'p + {PANE_MS}')} AS window_end,
       CAST(cs AS DECIMAL(38,18)) AS cpu_sum, CAST(rs AS DECIMAL(38,18)) AS ram_sum, n AS samples FROM g
"""

_PARTIALS = "SELECT DISTINCT shard, machine, window_start, window_end, cpu_sum, ram_sum, samples FROM window_partials"

MERGE_SHARD_PARTIALS_SQL = f"""
WITH p AS ({_PARTIALS}),
g AS (SELECT machine, window_start, window_end, sum(cpu_sum) AS cs, sum(ram_sum) AS rs,
             sum(samples)::BIGINT AS n FROM p GROUP BY machine, window_start, window_end)
SELECT machine, window_start, window_end, CAST(cs AS DECIMAL(38,18)) AS cpu_sum,
       CAST(rs AS DECIMAL(38,18)) AS ram_sum, n AS samples,
       {_m('cs', 'n')} AS cpu, {_m('rs', 'n')} AS ram FROM g
"""

MERGE_PARTIALS_INTO_HOPPING_SQL = f"""
WITH p AS ({_PARTIALS}),
w AS (SELECT epoch_ms(window_start) - k * {WINDOW_STEP_MS} AS s, machine, cpu_sum, ram_sum, samples
      FROM p, range(0, {WINDOW_SIZE_MS // WINDOW_STEP_MS}) r(k)),
g AS (SELECT s, machine, sum(cpu_sum) AS cs, sum(ram_sum) AS rs, sum(samples)::BIGINT AS n
      FROM w GROUP BY s, machine)
SELECT machine, {_ts('s')} AS window_start, n AS samples, {_m('cs', 'n')} AS cpu, {_m('rs', 'n')} AS ram
FROM g WHERE n >= 1
"""

MERGE_SAMPLES_WITH_PARTIALS_SQL = f"""
WITH c AS ({COUNTED_LOG}),
u AS (SELECT machine, {_ts(_f('t', PANE_MS))} AS window_start, cpu AS cs, ram AS rs, 1 AS n FROM c
      UNION ALL
      SELECT machine, window_start, cpu_sum, ram_sum, samples FROM ({_PARTIALS})),
g AS (SELECT machine, window_start, sum(cs) AS cs, sum(rs) AS rs, sum(n)::BIGINT AS n
      FROM u GROUP BY machine, window_start)
SELECT machine, window_start, CAST(cs AS DECIMAL(38,18)) AS cpu_sum, CAST(rs AS DECIMAL(38,18)) AS ram_sum,
       n AS samples, {_m('cs', 'n')} AS cpu, {_m('rs', 'n')} AS ram FROM g
"""

WATERMARK_MEANS_BACKFILL_SQL = f"""
SELECT * FROM ({HOPPING_MEAN_SQL}) h
WHERE epoch_ms(window_start) + {WINDOW_SIZE_MS} <=
      (SELECT max(epoch_ms(ts)) FROM sample_log
       WHERE machine IS NOT NULL AND cpu IS NOT NULL AND ram IS NOT NULL) - {WATERMARK_DELAY_MS}
"""
