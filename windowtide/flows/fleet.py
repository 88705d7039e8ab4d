"""The refire contract for a whole fleet, under one watermark.

A machine's rows may come in by several partitions, so its windows are pooled
over them and one watermark decides which rows are late: the combined one of
:func:`windowtide.operators.watermarks.combined_watermark`, which partitions
that have fallen silent don't hold back.  A row is judged by the watermark at
the last tick before it arrived.

Next to what :mod:`windowtide.flows.contracts` keeps, a batch leaves the last
offset of each partition, its latest arrivals (a row for each tick of the idle
time, and one for all before) and the watermark that was reached.  The tick in
which a batch ends isn't over yet, so the next batch works it out again; where
a stream is cut plays no part in its results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windowtide.flows.contracts import refire_step, write_windows
from windowtide.flows.state import leave, left_by
from windowtide.functions.times import ceil_to, epoch_ms
from windowtide.operators.samples import usable
from windowtide.operators.watermarks import combined_watermark

ARRIVALS_SCHEMA = "partition int, tick long, t long"
# Before any watermark is reached.
NEVER = -(1 << 62)


def start_fleet_means(log: DataFrame, size: int, bound: int, lateness: int, idle: int, tick: int,
                      table: str, checkpoint: str) -> StreamingQuery:
    """Run the contract over a stream of log rows that come in by arrival;
    results are read with :func:`windowtide.flows.contracts.results`.

    Rows at or below their partition's last offset are repeated deliveries
    and don't count again.
    """
    step = refire_step(size, bound, lateness)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = left_by(spark, table, "positions", batch_id - 1, "partition int, last long")
        new = usable(batch).join(before, "partition", "left").where("last is null or offset > last").drop("last").distinct()
        new = new.withColumn("tick", ceil_to(epoch_ms("arrival"), tick)).persist()
        tops = new.groupBy("partition").agg(F.max("offset").alias("last")).unionByName(before)
        leave(tops.groupBy("partition").agg(F.max("last").alias("last")), table, "positions", batch_id)

        reached = left_by(spark, table, "reached", batch_id - 1, "tick long, watermark long").first()
        after, watermark = reached or (None, None)
        arrivals = left_by(spark, table, "arrivals", batch_id - 1, ARRIVALS_SCHEMA).unionByName(new.select("partition", "tick", "t"))
        ticks = combined_watermark(arrivals, bound, idle, tick, after=after).select(
            "tick", F.greatest("watermark", F.lit(watermark)).alias("watermark")).persist()
        last = arrivals.agg(F.max("tick")).first()[0]
        if last is not None:
            over = last - tick
            watermark = ticks.where(F.col("tick") <= over).agg(F.greatest(F.max("watermark"), F.lit(watermark))).first()[0]
            leave(spark.createDataFrame([(over, watermark)], "tick long, watermark long"), table, "reached", batch_id)
            held = arrivals.groupBy("partition", F.greatest("tick", F.lit(over - idle)).alias("tick")).agg(F.max("t").alias("t"))
            leave(held, table, "arrivals", batch_id)

        # As rows of one partition, whose clock has run ahead of the watermark by the bound.
        def clock(watermark):
            return (watermark + F.lit(bound + 1)).cast("long")

        judged = new.withColumn("tick", F.col("tick") - tick).join(ticks, "tick", "left").select(
            F.lit("").alias("topic"), F.lit(0).alias("partition"), F.struct("arrival", "partition", "offset").alias("offset"),
            "machine", "t", "cpu", "ram", clock(F.coalesce("watermark", F.lit(reached and reached[1]))).alias("prior_clock"))
        clocks = spark.createDataFrame([("", 0, NEVER if watermark is None else watermark + bound + 1, 0)],
                                       "topic string, partition int, clock long, last long")
        write_windows(step, judged, leave(clocks, table, "clocks", batch_id), table, batch_id)
        ticks.unpersist()
        new.unpersist()

    return log.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
