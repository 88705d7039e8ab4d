"""When machines were reporting, from the archived sample log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowtide.functions.times import epoch_ms, from_epoch_ms
from windowtide.operators.sessions import sessions
from windowtide.sources.tables import read_table

# A machine that reports nothing for longer than this has fallen silent.
SILENCE_MS = 3000


def reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's sessions and the silence after each.  Rows without a
    reading count too, since the machine did report."""
    log = read_table(spark, data_dir, "sample_log").select("partition", "offset", "machine", "ts")
    rows = log.where(F.col("machine").isNotNull()).distinct().withColumn("t", epoch_ms("ts"))
    return sessions(rows, SILENCE_MS).select(
        "machine", from_epoch_ms("first").alias("session_start"), from_epoch_ms("last").alias("session_end"),
        "samples", F.col("silent").alias("silent_ms"))


REPORTING_SESSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT "partition", "offset", machine, epoch_ms(ts) AS t FROM sample_log WHERE machine IS NOT NULL),
g AS (SELECT machine, t, coalesce(t - lag(t) OVER (PARTITION BY machine ORDER BY t) > {SILENCE_MS}, true)::INT AS starts FROM r),
n AS (SELECT machine, t, sum(starts) OVER (PARTITION BY machine ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM g),
s AS (SELECT machine, min(t) AS a, max(t) AS b, count(*) AS samples FROM n GROUP BY machine, session)
SELECT machine, make_timestamp(a * 1000) AS session_start, make_timestamp(b * 1000) AS session_end, samples,
       lead(a) OVER (PARTITION BY machine ORDER BY a) - b AS silent_ms
FROM s
"""
