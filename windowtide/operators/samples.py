"""Counted samples.

A *log* is a table of samples with their arrival order: ``partition``,
``offset``, ``ts``, ``machine``, ``cpu``, ``ram``.  Rows with a null machine
or measure are ignored everywhere (also by clocks), rows repeating a
``(partition, offset)`` are copies and count once, and the event time ``t``
is the epoch millisecond of ``ts``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowtide.functions.times import epoch_ms

LOG_KEY = ("partition", "offset")


def usable(log: DataFrame, key: str = "machine", measures: Sequence[str] = ("cpu", "ram"),
           time: str = "ts") -> DataFrame:
    """Drop rows missing the machine or a measure and add ``t`` (epoch ms).

    The null filters are plain predicates, so they reach the Parquet scan.
    """
    cond = F.col(key).isNotNull()
    for m in measures:
        cond = cond & F.col(m).isNotNull()
    return log.where(cond).withColumn("t", epoch_ms(time))


SAMPLE_COLUMNS = ("partition", "offset", "ts", "machine", "cpu", "ram")


def counted(log: DataFrame, columns: Sequence[str] = SAMPLE_COLUMNS, **kw) -> DataFrame:
    """Usable rows with copies removed.

    Copies are equal in every column, so removing them is a ``distinct``
    over the columns the job needs (the arrival key among them).  That is a
    keys-only hash aggregate; it spreads rows by a hash of the whole row, so
    a hot machine does not make a hot task, and only the listed columns are
    read from the scan.
    """
    return usable(log.select(*columns), **kw).distinct()
