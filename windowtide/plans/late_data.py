"""Late data over the archived sample log, as tables.

The log's ``offset`` gives the arrival order within each ``partition``, and
every partition keeps its own event-time clock (see
:mod:`windowtide.operators.clocks`).  Rows with a null machine or measure
are ignored, also by clocks, and copies of a ``(partition, offset)`` count
once.

Grace contract: 3 s windows hopping by 1 s, no window before the epoch,
3 s grace.  Refire contract: 3 s tumbling windows, 5 s out-of-order bound,
1 s allowed lateness, a revision per admitted late row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowtide.functions.times import HOUR_MS, floor_to, from_epoch_ms
from windowtide.operators.clocks import DEFAULT_BUCKET_WIDTH, with_clock
from windowtide.operators.lateness import (
    DROPPED,
    LATE,
    ON_TIME,
    grace_admission as _grace_admission,
    grace_comparison,
    grace_means,
    grace_rejected,
    refire_labels,
    refire_revisions,
    refire_summary,
)
from windowtide.operators.samples import usable
from windowtide.operators.watermarks import idle_aware_watermark as _idle_aware_watermark
from windowtide.operators.watermarks import running_watermark as _running_watermark
from windowtide.plans.settings import (
    ALLOWED_LATENESS_MS,
    GRACE_MS,
    OUT_OF_ORDER_BOUND_MS,
    PARTITION_IDLE_MS,
    WATERMARK_DELAY_MS,
    WATERMARK_TICK_MS,
    WINDOW_SIZE_MS,
    WINDOW_STEP_MS,
)
from windowtide.plans.sqltext import COUNTED_LOG
from windowtide.plans.sqltext import floor_to as _f
from windowtide.plans.sqltext import mean as _m
from windowtide.plans.sqltext import ts_ms as _ts
from windowtide.sources.sinks import work_dir, write_table
from windowtide.sources.tables import read_table

LOG_COLUMNS = ("partition", "offset", "ts", "machine", "cpu", "ram")


# Session setting overriding the offsets per clock bucket (see operators.clocks).
BUCKET_WIDTH_CONF = "windowtide.clock.bucketOffsets"


def clocked_log(spark: SparkSession, data_dir: str, bucket_width: int | None = None,
                columns=LOG_COLUMNS) -> DataFrame:
    """Counted log rows with their partition's ``clock``, ``prior_clock`` and ``final_clock``."""
    if bucket_width is None:
        bucket_width = int(spark.conf.get(BUCKET_WIDTH_CONF, str(DEFAULT_BUCKET_WIDTH)))
    rows = usable(read_table(spark, data_dir, "sample_log").select(*columns))
    return with_clock(rows, clock_by=["partition"], order_by=["offset"], bucket_width=bucket_width)


def running_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's partition watermark on arrival: greatest event time so
    far minus the 5 s bound minus 1 ms.  Never falls within a partition."""
    marked = _running_watermark(clocked_log(spark, data_dir), OUT_OF_ORDER_BOUND_MS)
    return marked.select("partition", "offset", "ts", "watermark")


def grace_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (row, window) pair the grace contract admits."""
    rows = _grace_admission(clocked_log(spark, data_dir), WINDOW_SIZE_MS, WINDOW_STEP_MS, GRACE_MS)
    return rows.select("partition", "offset", from_epoch_ms("s").alias("window_start"))


def grace_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letter of the grace contract: rows too late for all their windows,
    with the clock they met."""
    rows = grace_rejected(clocked_log(spark, data_dir), WINDOW_SIZE_MS, WINDOW_STEP_MS, GRACE_MS)
    return rows.select("partition", "offset", "machine", "ts", from_epoch_ms("clock").alias("clock"))


def grace_means_table(spark: SparkSession, data_dir: str, closed_only: bool = True) -> DataFrame:
    return grace_means(clocked_log(spark, data_dir), WINDOW_SIZE_MS, WINDOW_STEP_MS, GRACE_MS,
                       closed_only=closed_only)


def grace_means_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed grace-contract means per partition, machine and window,
    recomputed from the log and written as a table."""
    out = grace_means_table(spark, data_dir).select("partition", "window_start", "machine", "cpu", "ram")
    return write_table(out, work_dir(spark, "grace_means_backfill"))


def grace_means_flushed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grace-contract means when bounded input ends: open windows are
    emitted too, and ``closed`` tells which had closed."""
    out = grace_means_table(spark, data_dir, closed_only=False)
    return out.select("partition", "window_start", "machine", "cpu", "ram", "closed")


def contract_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-data mean CPU against the grace contract's emitted mean, per
    partition, machine and window: the cost of lateness."""
    out = grace_comparison(clocked_log(spark, data_dir), WINDOW_SIZE_MS, WINDOW_STEP_MS, GRACE_MS)
    return out.select("partition", "machine", "window_start", "samples", "entered", "cpu_all", "cpu_grace")


def labelled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return refire_labels(clocked_log(spark, data_dir), WINDOW_SIZE_MS, OUT_OF_ORDER_BOUND_MS, ALLOWED_LATENESS_MS)


def classify_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every row on_time, late or dropped under the refire contract
    instead of dropping silently."""
    return labelled_log(spark, data_dir).select("partition", "offset", "machine", "ts", "status")


def refire_means_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refire-contract result (revision 0 and one per admitted late
    row), recomputed from the log and written as a table."""
    out = refire_revisions(labelled_log(spark, data_dir), WINDOW_SIZE_MS)
    return write_table(out, work_dir(spark, "refire_means_backfill"))


def refire_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, machine and window: results emitted, first and last
    mean CPU, and admitted late rows."""
    return refire_summary(labelled_log(spark, data_dir), WINDOW_SIZE_MS)


def lateness_by_partition_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time, late and dropped row counts per partition and UTC hour."""
    rows = labelled_log(spark, data_dir).withColumn("_h", floor_to("t", HOUR_MS))
    counts = rows.groupBy("partition", "_h").agg(
        *[F.count(F.when(F.col("status") == F.lit(s), 1)).alias(s) for s in (ON_TIME, LATE, DROPPED)]
    )
    return counts.select("partition", from_epoch_ms("_h").alias("hour"), ON_TIME, LATE, DROPPED)


def late_share_per_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine: rows on time, late and dropped under the refire contract,
    to find machines whose clocks or links deliver out of order."""
    return labelled_log(spark, data_dir).groupBy("machine").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col("status") == F.lit(s), 1)).alias(s) for s in (ON_TIME, LATE, DROPPED)],
    )


def disorder_by_partition_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition and UTC hour of event time: how far rows trail their
    partition's clock on arrival (``clock before the row - t``), to size
    grace periods, bounds and watermark delays from observed disorder."""
    rows = clocked_log(spark, data_dir)
    behind = F.greatest(F.coalesce(F.col("prior_clock") - F.col("t"), F.lit(0)), F.lit(0))
    out = rows.withColumn("_h", floor_to("t", HOUR_MS)).withColumn("_b", behind).groupBy("partition", "_h").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_b") > 0, 1)).alias("behind_rows"),
        F.count(F.when(F.col("_b") >= GRACE_MS, 1)).alias("behind_grace"),
        F.count(F.when(F.col("_b") >= WATERMARK_DELAY_MS, 1)).alias("behind_watermark"),
        F.max("_b").alias("max_behind_ms"),
    )
    return out.select("partition", from_epoch_ms("_h").alias("hour"), "rows", "behind_rows", "behind_grace",
                      "behind_watermark", "max_behind_ms")


def idle_aware_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined watermark over all partitions every 100 ms of arrival time,
    ignoring partitions silent for 3 s."""
    rows = usable(read_table(spark, data_dir, "sample_log")).distinct()
    return _idle_aware_watermark(spark, rows, OUT_OF_ORDER_BOUND_MS, PARTITION_IDLE_MS, WATERMARK_TICK_MS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the same rules with a plain running maximum per
# partition, a join for the on-time totals and a row number per late row.

def clocked_sql(source: str, clock: str) -> str:
    """Rows of ``source`` with ``clock``, ``prior_clock`` and ``final_clock``
    per clock set ``clock`` (a column list), in offset order."""
    return f"""
WITH c AS ({source}),
k AS (SELECT *,
        max(t) OVER (PARTITION BY {clock} ORDER BY "offset"
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock,
        max(t) OVER (PARTITION BY {clock} ORDER BY "offset"
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_clock,
        max(t) OVER (PARTITION BY {clock}) AS final_clock
      FROM c)
"""


_G = WINDOW_SIZE_MS + GRACE_MS
_FAN = WINDOW_SIZE_MS // WINDOW_STEP_MS


def grace_rows_sql(source: str, clock: str) -> str:
    return clocked_sql(source, clock) + f""",
w AS (SELECT k.*, {_f('t', WINDOW_STEP_MS)} - j * {WINDOW_STEP_MS} AS s FROM k, range(0, {_FAN}) r(j)),
g AS (SELECT *, clock < s + {_G} AS entered, final_clock >= s + {_G} AS closed FROM w WHERE s >= 0)
"""


def grace_sums_sql(source: str, clock: str, group: str) -> str:
    return grace_rows_sql(source, clock) + f""",
m AS (SELECT {group}, s, sum(cpu) AS cs, sum(ram) AS rs, count(*) AS n, bool_or(closed) AS closed
      FROM g WHERE entered GROUP BY {group}, s)
"""


def labelled_sql(source: str, clock: str) -> str:
    end = f"(s + {WINDOW_SIZE_MS})"
    return clocked_sql(source, clock) + f""",
l AS (SELECT *, {_f('t', WINDOW_SIZE_MS)} AS s FROM k),
lab AS (SELECT *, CASE WHEN prior_clock IS NULL OR prior_clock < {end} + {OUT_OF_ORDER_BOUND_MS} THEN 'on_time'
                       WHEN prior_clock < {end} + {OUT_OF_ORDER_BOUND_MS + ALLOWED_LATENESS_MS} THEN 'late'
                       ELSE 'dropped' END AS status FROM l)
"""


def revisions_sql(source: str, clock: str, group: str) -> str:
    """Every refire result per ``group`` (a column list) and window, as ``res``."""
    return labelled_sql(source, clock) + revised_sql(group)


def revised_sql(group: str) -> str:
    """``res`` from the labelled rows ``lab``, late ones in the order of ``offset``."""
    using = f"{group}, s"
    return f""",
ont AS (SELECT {group}, s, sum(cpu) AS cs, sum(ram) AS rs, count(*) AS n
        FROM lab WHERE status = 'on_time' GROUP BY {group}, s),
lt AS (SELECT {group}, s, "offset", cpu,
              row_number() OVER (PARTITION BY {using} ORDER BY "offset") AS j,
              sum(cpu) OVER (PARTITION BY {using} ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS lc,
              sum(ram) OVER (PARTITION BY {using} ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS lr
       FROM lab WHERE status = 'late'),
res AS (SELECT {group}, s, 0 AS revision, cs, rs, n FROM ont
        UNION ALL
        SELECT {", ".join("lt." + c.strip() for c in group.split(","))}, lt.s,
               j - 1 + CASE WHEN ont.n IS NULL THEN 0 ELSE 1 END,
               coalesce(ont.cs, 0) + lc, coalesce(ont.rs, 0) + lr, coalesce(ont.n, 0) + j
        FROM lt LEFT JOIN ont USING ({using}))
"""


_P = '"partition"'
_CLOCKED = clocked_sql(COUNTED_LOG, _P)
_GRACE_ROWS = grace_rows_sql(COUNTED_LOG, _P)
_GRACE_SUMS = grace_sums_sql(COUNTED_LOG, _P, f"{_P}, machine")
_LABELLED = labelled_sql(COUNTED_LOG, _P)
_REVISIONS = revisions_sql(COUNTED_LOG, _P, f"{_P}, machine")

RUNNING_WATERMARK_SQL = _CLOCKED + f"""
SELECT "partition", "offset", ts, {_ts(f'clock - {OUT_OF_ORDER_BOUND_MS + 1}')} AS watermark FROM k
"""

GRACE_ADMISSION_SQL = _GRACE_ROWS + f"""
SELECT "partition", "offset", {_ts('s')} AS window_start FROM g WHERE entered
"""

GRACE_REJECTED_ROWS_SQL = _GRACE_ROWS + f"""
SELECT "partition", "offset", machine, ts, {_ts('clock')} AS clock FROM k
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g."partition" = k."partition" AND g."offset" = k."offset" AND g.entered)
"""

GRACE_MEANS_BACKFILL_SQL = _GRACE_SUMS + f"""
SELECT "partition", {_ts('s')} AS window_start, machine, {_m('cs', 'n')} AS cpu, {_m('rs', 'n')} AS ram
FROM m WHERE closed
"""

GRACE_MEANS_FLUSHED_SQL = _GRACE_SUMS + f"""
SELECT "partition", {_ts('s')} AS window_start, machine, {_m('cs', 'n')} AS cpu, {_m('rs', 'n')} AS ram, closed
FROM m
"""

CONTRACT_COMPARISON_SQL = _GRACE_ROWS + f""",
m AS (SELECT "partition", machine, s, count(*) AS n, count(*) FILTER (WHERE entered) AS ne,
             sum(cpu) AS ca, sum(cpu) FILTER (WHERE entered) AS cg, bool_or(closed) AS closed
      FROM g GROUP BY "partition", machine, s)
SELECT "partition", machine, {_ts('s')} AS window_start, n AS samples, ne AS entered,
       {_m('ca', 'n')} AS cpu_all, CASE WHEN closed THEN {_m('cg', 'ne')} END AS cpu_grace FROM m
"""

CLASSIFY_LATENESS_SQL = _LABELLED + """
SELECT "partition", "offset", machine, ts, status FROM lab
"""

LATENESS_BY_PARTITION_HOUR_SQL = _LABELLED + f"""
SELECT "partition", {_ts(_f('t', HOUR_MS))} AS hour,
       count(*) FILTER (WHERE status = 'on_time') AS on_time,
       count(*) FILTER (WHERE status = 'late') AS late,
       count(*) FILTER (WHERE status = 'dropped') AS dropped
FROM lab GROUP BY "partition", hour
"""

REFIRE_MEANS_BACKFILL_SQL = _REVISIONS + f"""
SELECT "partition", machine, {_ts(f's + {WINDOW_SIZE_MS - 1}')} AS ts, revision::INTEGER AS revision,
       {_m('cs', 'n')} AS cpu, {_m('rs', 'n')} AS ram FROM res
"""

REFIRE_REVISION_SUMMARY_SQL = _REVISIONS + f""",
fl AS (SELECT "partition", machine, s, count(*) AS results, max(revision) AS top,
              count(*) FILTER (WHERE revision > 0 OR NOT EXISTS (
                  SELECT 1 FROM ont WHERE ont."partition" = res."partition" AND ont.machine = res.machine
                  AND ont.s = res.s)) AS late_rows
       FROM res GROUP BY "partition", machine, s)
SELECT fl."partition", fl.machine, {_ts(f'fl.s + {WINDOW_SIZE_MS - 1}')} AS ts, fl.results::INTEGER AS results,
       {_m('a.cs', 'a.n')} AS first_cpu, {_m('b.cs', 'b.n')} AS last_cpu, fl.late_rows
FROM fl
JOIN res a ON a."partition" = fl."partition" AND a.machine = fl.machine AND a.s = fl.s AND a.revision = 0
JOIN res b ON b."partition" = fl."partition" AND b.machine = fl.machine AND b.s = fl.s AND b.revision = fl.top
"""

LATE_SHARE_PER_MACHINE_SQL = _LABELLED + """
SELECT machine, count(*) AS "rows",
       count(*) FILTER (WHERE status = 'on_time') AS on_time,
       count(*) FILTER (WHERE status = 'late') AS late,
       count(*) FILTER (WHERE status = 'dropped') AS dropped
FROM lab GROUP BY machine
"""

DISORDER_BY_PARTITION_HOUR_SQL = _CLOCKED + f"""
, b AS (SELECT *, greatest(coalesce(prior_clock - t, 0), 0) AS behind FROM k)
SELECT "partition", {_ts(_f('t', HOUR_MS))} AS hour, count(*) AS "rows",
       count(*) FILTER (WHERE behind > 0) AS behind_rows,
       count(*) FILTER (WHERE behind >= {GRACE_MS}) AS behind_grace,
       count(*) FILTER (WHERE behind >= {WATERMARK_DELAY_MS}) AS behind_watermark,
       max(behind) AS max_behind_ms
FROM b GROUP BY "partition", hour
"""

IDLE_AWARE_WATERMARK_SQL = f"""
WITH r AS (SELECT DISTINCT "partition", "offset", epoch_ms(ts) AS t,
                  {_f(f'epoch_ms(arrival) + {WATERMARK_TICK_MS - 1}', WATERMARK_TICK_MS)} AS a
           FROM sample_log WHERE machine IS NOT NULL AND cpu IS NOT NULL AND ram IS NOT NULL),
ticks AS (SELECT range AS T FROM range((SELECT min(a) FROM r), (SELECT max(a) FROM r) + 1, {WATERMARK_TICK_MS})),
arr AS (SELECT "partition", a, max(t) AS mt FROM r GROUP BY "partition", a),
own AS (SELECT "partition", a,
               max(mt) OVER (PARTITION BY "partition" ORDER BY a ROWS UNBOUNDED PRECEDING) AS w FROM arr),
act AS (SELECT ticks.T, own."partition", max(own.w) AS w
        FROM ticks JOIN own ON own.a <= ticks.T AND own.a > ticks.T - {PARTITION_IDLE_MS}
        GROUP BY ticks.T, own."partition"),
comb AS (SELECT T, min(w) - {OUT_OF_ORDER_BOUND_MS + 1} AS c, count(*) AS active FROM act GROUP BY T),
per_tick AS (SELECT ticks.T, comb.c, coalesce(comb.active, 0) AS active FROM ticks LEFT JOIN comb USING (T)),
run AS (SELECT T, max(c) OVER (ORDER BY T ROWS UNBOUNDED PRECEDING) AS wm, active FROM per_tick)
SELECT {_ts('T')} AS tick, {_ts('wm')} AS watermark, active::INTEGER AS active FROM run WHERE wm IS NOT NULL
"""
