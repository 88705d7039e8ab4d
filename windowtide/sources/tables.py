"""Stored tables of the telemetry fleet.

``metric_records``     raw topic records (key, value, topic, partition, offset, timestamp)
``broker_log``         the same as brokers store them, with producers and transaction markers
``sample_log``         an archived, decoded log: partition, offset, ts, machine, cpu, ram, arrival
``window_partials``    mergeable pane summaries written by several shards
``published_results``  an output topic of window means, with headers

Tables are Parquet files named ``<table>.parquet`` inside a data folder.
Only the columns a job selects are read: Spark prunes the Parquet scan to
them and pushes the null filters of :mod:`windowtide.operators.samples`
into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEASURE = T.DecimalType(38, 18)

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
PUBLISHED_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("headers", T.ArrayType(HEADER))])

BROKER_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("producer_id", T.LongType()),
    T.StructField("transactional", T.BooleanType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("arrival", T.TimestampType()),
])

LOG_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("machine", T.StringType()),
    T.StructField("cpu", MEASURE),
    T.StructField("ram", MEASURE),
    T.StructField("arrival", T.TimestampType()),
])

PARTIALS_SCHEMA = T.StructType([
    T.StructField("shard", T.StringType()),
    T.StructField("machine", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("cpu_sum", MEASURE),
    T.StructField("ram_sum", MEASURE),
    T.StructField("samples", T.LongType()),
])

SCHEMAS = {
    "metric_records": RECORD_SCHEMA,
    "broker_log": BROKER_SCHEMA,
    "sample_log": LOG_SCHEMA,
    "window_partials": PARTIALS_SCHEMA,
    "published_results": PUBLISHED_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
