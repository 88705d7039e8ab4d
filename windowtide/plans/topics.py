"""Jobs that publish to or read from topics, over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windowtide.flows import transactions
from windowtide.flows.transactions import committed_records
from windowtide.operators.samples import counted
from windowtide.plans.settings import TARGET_PARTITIONS
from windowtide.sources.sinks import work_dir, write_table
from windowtide.sources.tables import read_table
from windowtide.sources.topics import sample_records


def publish_samples_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records publishing the sample log produces: JSON-keyed,
    JSON-valued, each source partition routed to partition ``source % 3``.
    They are written as files that a stream can replay;
    :func:`windowtide.sources.topics.publish` writes them to a topic."""
    records = sample_records(counted(read_table(spark, data_dir, "sample_log")), TARGET_PARTITIONS)
    return write_table(records, work_dir(spark, "publish_samples_to_topic")).select("key", "value", "partition", "timestamp")


def open_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer transactions that never ended and what they hold back from
    committed readers, so that hung ones can be aborted."""
    return transactions.open_transactions(read_table(spark, data_dir, "broker_log"))


def read_committed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of a raw broker log that a committed-only reader sees:
    no aborted ones, and none behind a transaction that is still open.  Against
    a broker, :func:`windowtide.sources.topics.read_committed` asks for the same."""
    records = committed_records(read_table(spark, data_dir, "broker_log"))
    return records.select("key", "value", "topic", "partition", "offset", "timestamp")


# Reference SQL (DuckDB): the next marker of a record's producer decides it.
_FATES = """
WITH l AS (SELECT DISTINCT * FROM broker_log),
n AS (SELECT *, (SELECT arg_min(m.record_type, m."offset") FROM l m
                 WHERE m.record_type <> 'data' AND m.topic = l.topic AND m."partition" = l."partition"
                   AND m.producer_id = l.producer_id AND m."offset" > l."offset") AS fate
      FROM l WHERE record_type = 'data'),
o AS (SELECT topic, "partition", min("offset") AS stop FROM n WHERE transactional AND fate IS NULL GROUP BY ALL)
"""

READ_COMMITTED_RECORDS_SQL = _FATES + """
SELECT key, value, topic, "partition", "offset", timestamp FROM n LEFT JOIN o USING (topic, "partition")
WHERE (NOT transactional OR fate = 'commit') AND (stop IS NULL OR "offset" < stop)
"""

OPEN_TRANSACTIONS_SQL = _FATES + """,
t AS (SELECT topic, "partition", producer_id, min("offset") AS first_offset, arg_min(arrival, "offset") AS started, count(*) AS records
      FROM n WHERE transactional AND fate IS NULL GROUP BY ALL)
SELECT topic, "partition", producer_id, first_offset, started, records,
       (SELECT epoch_ms(max(arrival)) FROM l WHERE l.topic = t.topic AND l."partition" = t."partition") - epoch_ms(started) AS open_ms,
       first_offset = stop AS blocking,
       (SELECT count(*) FROM n WHERE n.topic = t.topic AND n."partition" = t."partition" AND n."offset" > first_offset
        AND (NOT transactional OR fate = 'commit')) AS withheld
FROM t JOIN o USING (topic, "partition")
"""
