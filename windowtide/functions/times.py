"""Event-time helpers.

All window arithmetic is done on integer epoch milliseconds, which keeps it
exact, independent of the session time zone and inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str, ntz: bool = False) -> Column:
    """Epoch milliseconds of a timestamp, truncated to the millisecond.

    ``TIMESTAMP_NTZ`` values (``ntz=True``) are read as UTC wall-clock time
    without consulting the session time zone.
    """
    ts = _col(ts)
    if ntz:
        return F.timestamp_diff(
            "MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts
        )
    return F.unix_millis(ts)


def from_epoch_ms(ms: Column | str) -> Column:
    """Timestamp of an epoch-millisecond value."""
    return F.timestamp_millis(_col(ms))


def floor_to(ms: Column | str, unit: int) -> Column:
    """Greatest multiple of ``unit`` that is ``<= ms`` (works for negatives)."""
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(unit))


def ceil_to(ms: Column | str, unit: int) -> Column:
    """Least multiple of ``unit`` that is ``>= ms``."""
    return floor_to(_col(ms) + F.lit(unit - 1), unit)


def hour_of(ms: Column | str) -> Column:
    """Start of the UTC hour containing ``ms``, as a timestamp."""
    return from_epoch_ms(floor_to(ms, HOUR_MS))


def window_starts(ms: Column | str, size: int, step: int, clip_at_epoch: bool = False) -> Column:
    """Array of the starts ``s`` (multiples of ``step``) with ``s <= ms < s + size``.

    ``clip_at_epoch`` keeps only ``s >= 0``, the hopping windows of the grace
    contract.  The array is empty when no window qualifies.
    """
    if not (0 < step <= size):
        raise ValueError("window step must satisfy 0 < step <= size")
    ms = _col(ms)
    last = floor_to(ms, step)
    first = floor_to(ms - F.lit(size), step) + F.lit(step)
    if clip_at_epoch:
        first = F.greatest(first, F.lit(0).cast("bigint"))
    return F.when(
        last >= first, F.sequence(first, last, F.lit(step).cast("bigint"))
    ).otherwise(F.array().cast("array<bigint>"))
