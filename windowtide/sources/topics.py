"""Batch topic I/O: publishing samples and reading committed records.

Publishing turns log rows into topic records (JSON-quoted key, compact JSON
payload) and routes every source partition to one target partition,
``source % partitions``, whatever the key.  Spark's Kafka sink writes them with
an idempotent producer acknowledged by all replicas.  It stamps records with
the time of writing, so their event time travels in a header, which the readers
of :mod:`windowtide.flows.sources` prefer to the record's timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowtide.functions.codec import encode_json_key, encode_payload
from windowtide.flows.sources import event_time_header, kafka_source_options, with_event_time

# Producer settings of the fleet's publishers: idempotent delivery
# acknowledged by all in-sync replicas, 16,384-byte batches, no linger.
PRODUCER_OPTIONS = {
    "kafka.enable.idempotence": "true",
    "kafka.acks": "all",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "0",
}


def route_partition(df: DataFrame, source: str, partitions: int, out: str = "target_partition") -> DataFrame:
    """Add the target partition ``pmod(source, partitions)``; the key plays no part."""
    return df.withColumn(out, F.pmod(F.col(source), F.lit(partitions)).cast("int"))


def sample_records(samples: DataFrame, partitions: int) -> DataFrame:
    """Topic records of samples: ``key, value, partition, timestamp, headers``
    plus the source partition and ``offset`` that order them."""
    routed = route_partition(samples, "partition", partitions)
    return routed.select(
        encode_json_key("machine").alias("key"),
        encode_payload("cpu", "ram").alias("value"),
        F.col("target_partition").alias("partition"),
        F.col("ts").alias("timestamp"),
        event_time_header(F.col("ts")).alias("headers"),
        F.col("partition").alias("source_partition"),
        "offset",
    )


def publish(records: DataFrame, servers: str, topic: str, extra: dict[str, str] | None = None) -> None:
    """Write records to a topic, keeping each source partition's offset order.

    Every source partition is written by one task in offset order (a topic
    partition is a sequential log, so this is the unit of order); the
    producer's idempotence keeps retries from duplicating or reordering.
    """
    ordered = records.repartition("source_partition").sortWithinPartitions("source_partition", "offset")
    opts = {"kafka.bootstrap.servers": servers, "topic": topic, **PRODUCER_OPTIONS, **(extra or {})}
    ordered.select("key", "value", "partition", "headers").write.format("kafka").options(**opts).save()


def read_committed(spark: SparkSession, servers: str, topics: Sequence[str], **kw) -> DataFrame:
    """Batch read of the topics seeing only records of committed transactions."""
    opts = kafka_source_options(servers, topics, committed_only=True, **kw)
    opts.pop("startingOffsets", None)
    return with_event_time(spark.read.format("kafka").options(**opts).option("startingOffsets", "earliest").load())
