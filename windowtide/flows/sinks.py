"""Stream outputs: topic record envelopes, exactly-once Parquet sinks and
run helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windowtide.functions.codec import encode_json_key, encode_payload

_STORE = "spark.sql.streaming.stateStore"

# Spark's RocksDB state store, with one memory limit per executor. Counting all
# its rows would take one more look-up per change.
STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def result_envelope(window_start: Column, revision: Column | None = None) -> list[Column]:
    """``key, value, timestamp, headers`` of a window result as a topic record.

    Spark's Kafka sink takes no timestamp column of ours, so the window start
    and revision also travel as headers; consumers deduplicate on
    ``(key, window_start, revision)`` because delivery is at least once.
    """
    rev = revision if revision is not None else F.lit(0)
    headers = F.array(
        F.struct(F.lit("window_start").alias("key"), F.unix_millis(window_start).cast("string").cast("binary").alias("value")),
        F.struct(F.lit("revision").alias("key"), rev.cast("string").cast("binary").alias("value")),
    )
    return [
        encode_json_key("machine").alias("key"),
        encode_payload("cpu", "ram", compact=False).alias("value"),
        window_start.alias("timestamp"),
        headers.alias("headers"),
    ]


def kafka_sink_options(servers: str, topic: str, checkpoint: str) -> dict[str, str]:
    """Options of Spark's Kafka sink (at-least-once; see :func:`result_envelope`)."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "checkpointLocation": checkpoint}


def start_topic(stream: DataFrame, servers: str, topic: str, checkpoint: str,
                available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Append result records (``key, value, headers``) to a topic with
    Spark's Kafka sink (needs the Kafka connector on the classpath)."""
    writer = stream.select("key", "value", "headers").writeStream.format("kafka").options(
        **kafka_sink_options(servers, topic, checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.outputMode("append").start()


def to_topic(servers: str, topic: str) -> Callable[[DataFrame], None]:
    """A writer of result records to a topic, for streams that deliver by batch."""
    def deliver(found: DataFrame) -> None:
        found.select("key", "value", "headers").write.format("kafka").options(
            **{"kafka.bootstrap.servers": servers, "topic": topic}).save()
    return deliver


def start_parquet(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once commits.

    The file sink records every committed batch in its metadata log, so a
    batch retried after a failure or restart is never visible twice, and the
    checkpoint keeps offsets and operator state across restarts.
    """
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.outputMode("append").start()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in this context keep their state on the executors'
    disks, so it need not fit into memory; the session's settings come back after.

    A stream that goes on from a checkpoint stays with the store it began with.
    """
    before = {k: spark.conf.get(k, None) for k in STATE_ON_DISK}
    try:
        for k, v in STATE_ON_DISK.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input, however long it
    takes; with ``timeout_s``, stop it after that time and raise an error."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
