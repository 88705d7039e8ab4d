"""What a stream hands from one micro-batch to the next, as small tables.

A table of state has two folders that are written by turns: a batch reads what
its predecessor left and overwrites what the batch before that one did.  So a
stream keeps two folders however long it runs, and a batch that is tried again
finds its predecessor's state untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowtide.sources.sinks import write_table


def _folder(table: str, name: str, batch_id: int) -> str:
    return f"{table}/{name}/turn={batch_id % 2}"


def left_by(spark: SparkSession, table: str, name: str, batch_id: int, schema: str) -> DataFrame:
    """What batch ``batch_id`` left as ``name``; nothing before the first batch."""
    if batch_id < 0:
        # Spark sees that this is empty and leaves out joins with it.
        return spark.range(0).select(F.lit(None).cast(f"struct<{schema}>").alias("row")).where(F.lit(False)).select("row.*")
    return spark.read.schema(schema).parquet(_folder(table, name, batch_id))


def leave(rows: DataFrame, table: str, name: str, batch_id: int) -> DataFrame:
    """Write ``rows`` for the next batch, as ``name``, and return them as read back."""
    return write_table(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), _folder(table, name, batch_id), "overwrite").drop("batch_id")


def newest(spark: SparkSession, table: str, name: str, schema: str) -> tuple[DataFrame, int]:
    """All that is held as ``name``, with its ``batch_id``, and the newest batch with rows (-1: none)."""
    held = spark.read.schema(f"{schema}, batch_id long").parquet(f"{table}/{name}")
    return held, held.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
