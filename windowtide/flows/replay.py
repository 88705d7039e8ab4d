"""Replaying an archived log into a Parquet table, each record once.

Which records were written is remembered as spans of offsets, cut at every
``SPAN_WIDTH`` offsets: a log without gaps needs one row for each cut, however
many records it has.  Each micro-batch writes the records that are in no span
into a folder of its own, which it overwrites if it is tried again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from windowtide.flows.state import leave, left_by
from windowtide.functions.times import floor_to
from windowtide.sources.sinks import write_table

SPAN_WIDTH = 1 << 20
SPANS_SCHEMA = "partition int, bucket long, first long, last long"


def joined_spans(spans: DataFrame) -> DataFrame:
    """``partition, bucket, first, last`` with spans that meet made one."""
    order = Window.partitionBy("partition", "bucket").orderBy("first")
    starts = F.coalesce(F.col("first") > F.lag("last").over(order) + 1, F.lit(True)).cast("int")
    return (
        spans.withColumn("starts", starts).withColumn("span", F.sum("starts").over(order))
        .groupBy("partition", "bucket", "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span")
    )


def start_replay(log: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Write a stream of log rows to ``table``, in any order and with repeats; see :func:`read_replayed`."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        seen = left_by(batch.sparkSession, table, "spans", batch_id - 1, SPANS_SCHEMA)
        rows = batch.dropDuplicates(["partition", "offset"]).withColumn("bucket", floor_to("offset", SPAN_WIDTH))
        written = (rows["partition"] == seen["partition"]) & (rows["bucket"] == seen["bucket"]) & rows["offset"].between(seen["first"], seen["last"])
        new = write_table(rows.join(seen, written, "left_anti"), f"{table}/rows/batch_id={batch_id}", "overwrite")
        own = new.select("partition", "bucket", F.col("offset").alias("first"), F.col("offset").alias("last"))
        leave(joined_spans(seen.unionByName(own)), table, "spans", batch_id)

    return log.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_replayed(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The records written so far."""
    return spark.read.schema(schema).parquet(f"{table}/rows").select(*schema.names)
