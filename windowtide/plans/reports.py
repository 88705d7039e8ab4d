"""Hourly reports over the archived sample log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windowtide.functions.times import HOUR_MS, epoch_ms, floor_to, hour_of
from windowtide.operators.aggregates import means, partial_sums
from windowtide.operators.loads import holds, weighted_load
from windowtide.operators.samples import SAMPLE_COLUMNS, counted
from windowtide.plans.sqltext import COUNTED_LOG
from windowtide.plans.sqltext import floor_to as _f
from windowtide.plans.sqltext import mean as _m
from windowtide.plans.sqltext import ts_ms as _ts
from windowtide.sources.sinks import upsert, work_dir
from windowtide.sources.tables import read_table

# A reading says nothing about the time after this many ms.
LONGEST_HOLD_MS = 3_000
REPORT_KEY = ["load", "machine", "hour"]


def time_weighted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and hour: how long it was observed, and its CPU and RAM
    load weighted by time, as mean and 95th percentile."""
    return weighted_load(holds(counted(read_table(spark, data_dir, "sample_log")), LONGEST_HOLD_MS))


def merge_loads(log: DataFrame, table: str) -> None:
    """Merge log rows into the report table ``table``.

    A load is what reached the archive in one hour.  The table holds the sums
    that each load brings to a machine and hour, by day, and only days with new
    samples are written again.  A load that is run again replaces itself.
    """
    rows = counted(log, [*SAMPLE_COLUMNS, "arrival"]).select(
        hour_of(epoch_ms("arrival")).alias("load"), "machine", hour_of("t").alias("hour"), "cpu", "ram")

    def fullest(sums: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct("cpu_sum", "ram_sum", "samples"), "samples").alias("of")
        return sums.groupBy(*REPORT_KEY).agg(newest).select(*REPORT_KEY, "of.*")

    upsert(rows.groupBy(*REPORT_KEY).agg(*partial_sums()), table, floor_to(epoch_ms("hour"), 24 * HOUR_MS), fullest)


def report_editions(spark: SparkSession, table: str) -> DataFrame:
    """All editions of the report: per load, machine and hour the means of what had come in by then."""
    so_far = Window.partitionBy("machine", "hour").orderBy("load")
    sums = [F.sum(c).over(so_far).alias(c) for c in ("cpu_sum", "ram_sum", "samples")]
    editions = spark.read.parquet(table).select(*REPORT_KEY, (F.row_number().over(so_far) - 1).alias("edition"), *sums)
    return editions.select(*REPORT_KEY, "edition", "samples", *means(scale=4))


def hourly_report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means per machine, with a corrected edition for each load that
    brought more samples of an hour."""
    table = work_dir(spark, "hourly_report")
    merge_loads(read_table(spark, data_dir, "sample_log"), table)
    return report_editions(spark, table)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _p95(measure: str) -> str:
    return f"""(SELECT min({measure}) FROM (SELECT machine, hour, {measure}, sum(held) OVER (PARTITION BY machine, hour ORDER BY {measure}) AS upto FROM p) x
  WHERE x.machine = g.machine AND x.hour = g.hour AND 100 * upto >= 95 * g.ms)"""


def _unscaled_sum(measure: str) -> str:
    return f"sum(replace({measure}::VARCHAR, '.', '')::HUGEINT * held)"


def _weighted(measure: str) -> str:
    """The exact mean of unscaled values, rounded half away from zero."""
    u = f"g.{measure}_sum"
    q = f"((2 * abs({u}) + ms) // (2 * ms))"
    return (f"CAST(CASE WHEN {u} < 0 THEN '-' ELSE '' END || ({q} // {10**18})::VARCHAR || '.' || "
            f"lpad(({q} % {10**18})::VARCHAR, 18, '0') AS DECIMAL(38,18))")


TIME_WEIGHTED_LOAD_SQL = f"""
WITH c AS ({COUNTED_LOG}),
h AS (SELECT machine, t, {_f('t', HOUR_MS)} AS first_hour, cpu, ram,
             least(coalesce(lead(t) OVER (PARTITION BY machine ORDER BY t, cpu, ram) - t, {LONGEST_HOLD_MS}), {LONGEST_HOLD_MS}) AS whole FROM c),
k AS (SELECT *, first_hour + range * {HOUR_MS} AS hour FROM h, range(0, 2)),
p AS (SELECT machine, hour, cpu, ram, least(t + whole, hour + {HOUR_MS}) - greatest(t, hour) AS held FROM k WHERE whole > 0 AND t + whole > hour),
g AS (SELECT machine, hour, sum(held)::BIGINT AS ms, {_unscaled_sum('cpu')} AS cpu_sum, {_unscaled_sum('ram')} AS ram_sum
      FROM p GROUP BY machine, hour)
SELECT machine, {_ts('hour')} AS hour, ms AS observed_ms, {_weighted('cpu')} AS cpu, {_weighted('ram')} AS ram,
       {_p95('cpu')} AS cpu_p95, {_p95('ram')} AS ram_p95 FROM g
"""

HOURLY_REPORT_CORRECTIONS_SQL = f"""
WITH c AS (SELECT DISTINCT "partition", "offset", date_trunc('hour', arrival) AS load, machine, date_trunc('hour', ts) AS hour, cpu, ram
           FROM sample_log WHERE machine IS NOT NULL AND cpu IS NOT NULL AND ram IS NOT NULL),
s AS (SELECT load, machine, hour, sum(cpu) AS cpu, sum(ram) AS ram, count(*) AS n FROM c GROUP BY load, machine, hour),
e AS (SELECT load, machine, hour, row_number() OVER w - 1 AS edition, sum(n) OVER w AS n, sum(cpu) OVER w AS cs, sum(ram) OVER w AS rs
      FROM s WINDOW w AS (PARTITION BY machine, hour ORDER BY load))
SELECT load, machine, hour, edition::INTEGER AS edition, n::BIGINT AS samples, {_m('cs', 'n', 4)} AS cpu, {_m('rs', 'n', 4)} AS ram FROM e
"""
