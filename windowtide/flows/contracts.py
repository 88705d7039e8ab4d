"""The grace and refire contracts on a stream.

Both contracts depend on a clock per topic partition that moves record by
record in offset order; Spark's own watermark is global and moves per
micro-batch.  Each micro-batch is therefore an ordinary table job over the
new records and what earlier batches left, built from the same operators as
the archive jobs (:mod:`windowtide.operators.clocks`,
:mod:`windowtide.operators.lateness`).  Below the stream's table are:

``clocks``       per topic partition the clock and the last offset counted
``windows``      sums of the open windows that the next batch goes on with
``results``      sums of emitted windows, a folder for each batch
``passed_over``  likewise, records at or below the last offset: repeated
                 deliveries, and records handed over out of offset order

Clocks and windows are handed on as :mod:`windowtide.flows.state` says and
hold open windows only, not the history.  A batch overwrites what it wrote
before, so one that is tried again, or a stream that is started again on its
checkpoint, gives the same rows once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windowtide.flows.sinks import result_envelope
from windowtide.flows.state import leave, left_by, newest
from windowtide.flows.watermark import valid_stream
from windowtide.functions.times import epoch_ms, from_epoch_ms
from windowtide.operators.aggregates import means, merge_partials, partial_sums
from windowtide.operators.clocks import with_clock
from windowtide.operators.lateness import LATE, ON_TIME, grace_admission, refire_labels
from windowtide.sources.sinks import write_table

LOG = ["topic", "partition"]
WINDOW = [*LOG, "machine", "s"]
SUMS = ["cpu_sum", "ram_sum", "samples"]

CLOCKS_SCHEMA = "topic string, partition int, clock long, last long"
WINDOWS_SCHEMA = ("topic string, partition int, machine string, s long, cpu_sum decimal(38,18), "
                  "ram_sum decimal(38,18), samples long, results int, emitted boolean, kept boolean")

# (clocked records of the batch, open windows, clocks after the batch) -> WINDOWS_SCHEMA
WindowStep = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


def grace_step(size: int, step: int, grace: int) -> WindowStep:
    """Windows close, once, when their partition's clock reaches ``end + grace``."""

    def windows(clocked: DataFrame, opened: DataFrame, clocks: DataFrame) -> DataFrame:
        entered = grace_admission(clocked, size, step, grace).groupBy(*WINDOW).agg(*partial_sums())
        sums = merge_partials(opened.select(*WINDOW, *SUMS).unionByName(entered), WINDOW)
        closed = F.col("clock") >= F.col("s") + F.lit(size + grace)
        return sums.join(clocks, LOG).select(
            *WINDOW, *SUMS, closed.cast("int").alias("results"), closed.alias("emitted"), (~closed).alias("kept"))

    return windows


def refire_step(size: int, bound: int, lateness: int) -> WindowStep:
    """Tumbling windows fire at ``end + bound`` and again for each late row
    until ``end + bound + lateness``.

    On-time rows always come before late ones, so they are summed first; only
    those sums and the late rows are put in order.
    """

    def windows(clocked: DataFrame, opened: DataFrame, clocks: DataFrame) -> DataFrame:
        rows = refire_labels(clocked, size, bound, lateness)
        on_time = rows.where(F.col("status") == ON_TIME).groupBy(*WINDOW).agg(*partial_sums())
        base = opened.select(*WINDOW, *SUMS, "results").unionByName(on_time.withColumn("results", F.lit(0)))
        base = base.groupBy(*WINDOW).agg(
            *[F.sum(c).cast(opened.schema[c].dataType).alias(c) for c in SUMS], F.max("results").alias("results"))
        late = rows.where(F.col("status") == LATE).select(
            *WINDOW, F.col("cpu").alias("cpu_sum"), F.col("ram").alias("ram_sum"), F.lit(1).cast("long").alias("samples"),
            F.lit(1).alias("results"), "offset")
        parts = base.withColumn("offset", F.lit(None).cast(late.schema["offset"].dataType)).unionByName(late).join(clocks.drop("last"), LOG)

        fired = F.col("clock") >= F.col("s") + F.lit(size + bound)
        is_late = F.col("offset").isNotNull()
        order = Window.partitionBy(*WINDOW).orderBy(F.col("offset").asc_nulls_first())
        so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        given = F.when(is_late, 1).otherwise(F.greatest("results", fired.cast("int")))
        totals = parts.select(
            *WINDOW,
            *[F.sum(c).over(so_far).cast(opened.schema[c].dataType).alias(c) for c in SUMS],
            F.sum(given).over(so_far).cast("int").alias("results"),
            (is_late | (fired & (F.col("results") == 0))).alias("emitted"),
            (F.lead(F.lit(1)).over(order).isNull()
             & (F.col("clock") < F.col("s") + F.lit(size + bound + lateness))).alias("kept"),
        )
        return totals.where("emitted or kept")

    return windows


def write_windows(windows: WindowStep, clocked: DataFrame, clocks: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Take the windows on by a batch; returns the batch's results."""
    opened = left_by(clocked.sparkSession, table, "windows", batch_id - 1, WINDOWS_SCHEMA).where("kept")
    done = windows(clocked, opened, clocks).persist()
    leave(done.where("kept"), table, "windows", batch_id)
    found = write_table(done.where("emitted"), f"{table}/results/batch_id={batch_id}", "overwrite")
    done.unpersist()
    return _results(found)


def start_contract(records: DataFrame, windows: WindowStep, table: str, checkpoint: str,
                   admit: Callable[[DataFrame, int], DataFrame] | None = None,
                   deliver: Callable[[DataFrame], None] | None = None,
                   processing_time: str | None = None) -> StreamingQuery:
    """Run a contract over a stream of topic records, from any source.

    Results land in ``table`` (see :func:`results`).  ``deliver`` also gets each
    batch's results as topic records; it may see a batch again after a failure.
    ``admit`` picks the records of a batch that count.  With ``processing_time``
    the stream runs until it is stopped, else it ends when its input is drained.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if admit:
            batch = valid_stream(admit(batch, batch_id)).withColumn("partition", F.col("partition").cast("int"))
        batch = batch.withColumn("t", epoch_ms("ts")).drop("ts").persist()
        before = left_by(spark, table, "clocks", batch_id - 1, CLOCKS_SCHEMA)
        placed = batch.join(before.withColumnRenamed("clock", "before"), LOG, "left")
        seen = F.coalesce(F.col("offset") <= F.col("last"), F.lit(False))
        placed.where(seen).select(*batch.columns).write.mode("overwrite").parquet(
            f"{table}/passed_over/batch_id={batch_id}")
        fresh = placed.where(~seen).drop("last")

        tops = fresh.groupBy(*LOG).agg(F.max("t").alias("clock"), F.max("offset").alias("last"))
        clocks = leave(
            before.unionByName(tops).groupBy(*LOG).agg(F.max("clock").alias("clock"), F.max("last").alias("last")), table, "clocks", batch_id)
        clocked = with_clock(fresh, LOG, ["offset"]).withColumns(
            {c: F.greatest(c, "before") for c in ("clock", "prior_clock", "final_clock")})
        found = write_windows(windows, clocked, clocks, table, batch_id)
        if deliver:
            deliver(as_records(found))
        batch.unpersist()

    rows = records if admit else valid_stream(records)
    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def _results(windows: DataFrame) -> DataFrame:
    return windows.select(*LOG, "machine", from_epoch_ms("s").alias("window_start"),
                          F.greatest(F.col("results") - 1, F.lit(0)).alias("revision"), *means())


def results(spark: SparkSession, table: str, ended: bool = False) -> DataFrame:
    """Results so far: ``topic, partition, machine, window_start, revision, cpu, ram``.

    ``ended`` says that no more input will come: windows that have not fired
    yet are given too.  Nothing is closed by that, so a stream that goes on
    after all loses no row.
    """
    found = _results(spark.read.schema(WINDOWS_SCHEMA).parquet(f"{table}/results"))
    if ended:
        _, last = newest(spark, table, "clocks", CLOCKS_SCHEMA)
        held, _ = newest(spark, table, "windows", WINDOWS_SCHEMA)
        found = found.union(_results(held.where((F.col("batch_id") == last) & F.col("kept") & (F.col("results") == 0))))
    return found


def as_records(found: DataFrame) -> DataFrame:
    """Results with the columns of their topic records."""
    return found.select("*", *result_envelope(F.col("window_start"), F.col("revision")))
