"""The three contracts on small hand-made logs, as tables and as streams.

Rows are ``(time, machine, value)`` in arrival order; every fixture runs
with ``cpu = ram = value`` and with ``ram = 10 * cpu`` so swapped columns
would show.  Names and values stand for no real machine.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from windowtide.functions.decimals import exact_mean, round_half_away
from windowtide.functions.times import epoch_ms
from windowtide.operators.clocks import with_clock
from windowtide.operators.lateness import grace_means, refire_labels, refire_revisions
from windowtide.operators.windows import window_means
from windowtide.sources.tables import BROKER_SCHEMA, RECORD_SCHEMA
from windowtide.flows.transactions import committed_batches

G1_IN = [(10, "machine", 1), (50, "machine", 5), (20, "machine", 3), (60, "machine", 13), (1000, "watermark", 1)]
G1_OUT = [(-10, "machine", 1), (0, "machine", 2), (10, "machine", 2), (20, "machine", 3), (30, "machine", 5),
          (40, "machine", 9), (50, "machine", 9), (60, "machine", 13)]
G2_IN = [(10, "machine", 1), (50, "machine", 5), (20, "machine", 3), (60, "machine", 13), (1000, "advance", -1)]
G2_OUT = [(0, "machine", 2), (10, "machine", 2), (20, "machine", 3), (30, "machine", 5), (40, "machine", 9),
          (50, "machine", 9), (60, "machine", 13)]
G3_IN = [(1, "machine", 1), (2, "machine", 3), (5, "machine", 5), (6, "machine", 6), (3, "machine", 4),
         (4, "machine", 9), (7, "machine", 8)]
G3_OUT = [(2, "machine", 0, "2"), (5, "machine", 0, "5"), (5, "machine", 1, "4.5"), (5, "machine", 2, "6"),
          (8, "machine", 0, "7")]
G4_IN = [(1, "M1", 1), (2, "M1", 2), (3, "M2", 5), (4, "M1", 6), (5, "M2", 3), (6, "M1", 4), (7, "M2", 7)]
G4_OUT = [(5, "M2", 0, "4"), (8, "M2", 0, "7"), (2, "M1", 0, "1.5"), (5, "M1", 0, "6"), (8, "M1", 0, "4")]
X1_IN = [(10, "m", 1), (60, "x", 0), (20, "m", 3), (1000, "w", 0)]
X1_OUT = [(0, "m", 1), (10, "m", 2), (20, "m", 3), (40, "x", 0), (50, "x", 0), (60, "x", 0)]
X3_IN = [(1, "m", 2), (5, "x", 0), (2, "m", 4), (0, "y", 7), (6, "x", 0), (2, "m", 100)]
X3_OUT = [(2, "m", 0, "2"), (2, "m", 1, "3"), (2, "y", 0, "7"), (5, "x", 0, "0"), (8, "x", 0, "0")]

SCALES = [1, 10]


def _log(spark, rows, ram_scale, partitions=None, unit=1):
    data = []
    offsets = {}
    for i, (t, m, v) in enumerate(rows):
        p = partitions[i] if partitions else 0
        off = offsets.get(p, 0)
        offsets[p] = off + 1
        data.append((p, off, t * unit, m, Decimal(v), Decimal(v) * ram_scale))
    return spark.createDataFrame(data, "partition int, offset long, t long, machine string, "
                                       "cpu decimal(38,18), ram decimal(38,18)")


def _means(rows, ram_scale):
    return sorted((s, m, Decimal(v), Decimal(v) * ram_scale) for s, m, v in rows)


def _revisions(rows, ram_scale):
    return sorted((ts, m, rev, Decimal(v), Decimal(v) * ram_scale) for ts, m, rev, v in rows)


@pytest.mark.parametrize("ram_scale", SCALES)
def test_g1_watermark_table(spark, ram_scale):
    log = _log(spark, G1_IN, ram_scale, unit=1000)
    means = window_means(log, 30_000, 10_000).withColumn("s", epoch_ms("window_start"))
    top = log.agg(F.max("t")).scalar()
    got = means.where(F.col("s") + 30_000 <= top - 30_000).select((F.col("s") / 1000).cast("long"), "machine", "cpu", "ram")
    assert sorted(map(tuple, got.collect())) == _means(G1_OUT, ram_scale)


@pytest.mark.parametrize("ram_scale", SCALES)
@pytest.mark.parametrize("name,rows,parts,expected", [
    ("G2", G2_IN, None, G2_OUT), ("X1", X1_IN, None, X1_OUT),
    ("X2", [(10, "a", 1), (1000, "b", 9), (20, "a", 3), (60, "a", 5)], [0, 1, 0, 0], [(0, "a", 2)]),
])
def test_grace_table(spark, ram_scale, name, rows, parts, expected):
    clocked = with_clock(_log(spark, rows, ram_scale, parts), bucket_width=2)
    got = grace_means(clocked, 30, 10, 30).select(epoch_ms("window_start"), "machine", "cpu", "ram")
    assert sorted(map(tuple, got.collect())) == _means(expected, ram_scale), name


@pytest.mark.parametrize("ram_scale", SCALES)
@pytest.mark.parametrize("name,rows,expected", [("G3", G3_IN, G3_OUT), ("G4", G4_IN, G4_OUT), ("X3", X3_IN, X3_OUT)])
def test_refire_table(spark, ram_scale, name, rows, expected):
    labelled = refire_labels(with_clock(_log(spark, rows, ram_scale), bucket_width=3), 3, 0, 3)
    got = refire_revisions(labelled, 3).select(epoch_ms("ts"), "machine", "revision", "cpu", "ram")
    assert sorted(map(tuple, got.collect())) == _revisions(expected, ram_scale), name


def test_decimal_rounding(spark):
    df = spark.createDataFrame([(Decimal(5), 3), (Decimal("1.00005"), 1), (Decimal("-1.00005"), 1)],
                               "s decimal(38,18), n long")
    got = df.select(exact_mean("s", "n").alias("m"), round_half_away(exact_mean("s", "n"), 4).alias("r")).collect()
    assert got[0].m == Decimal("1.666666666666666667")
    assert [r.r for r in got[1:]] == [Decimal("1.0001"), Decimal("-1.0001")]


def test_equal_late_rows_each_give_a_revision(spark):
    # Both late rows have the same place in the order and the same values.
    rows = [(0, 5, "on_time", 1), (0, 6, "on_time", 3), (0, 9, "late", 8), (0, 9, "late", 8)]
    labelled = spark.createDataFrame([("m", *r[:3], Decimal(r[3])) for r in rows],
                                     "machine string, s long, offset long, status string, cpu decimal(38,18)")
    got = refire_revisions(labelled, 3, group=["machine"], measures=["cpu"])
    assert sorted((r.revision, r.cpu) for r in got.collect()) == [(0, Decimal(2)), (1, Decimal(4)), (2, Decimal(5))]


# ---------------------------------------------------------------- streams

def _records(rows, ram_scale, json_keys, partitions=None, unit=1):
    out = []
    offsets = {}
    for i, (t, m, v) in enumerate(rows):
        p = partitions[i] if partitions else 0
        off = offsets.get(p, 0)
        offsets[p] = off + 1
        key = json.dumps(m).encode() if json_keys else m.encode()
        value = json.dumps({"cpu": v, "ram": v * ram_scale}).encode()
        out.append((key, value, "fleet.metrics" if json_keys else "fleet.metrics.legacy", p, off,
                    dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t * unit), 0))
    return out


def _feed(spark, folder, batches):
    os.makedirs(folder, exist_ok=True)
    for i, batch in enumerate(batches):
        path = os.path.join(folder, f"b{i:03d}")
        spark.createDataFrame(batch, RECORD_SCHEMA).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.replace(os.path.join(path, f), os.path.join(folder, f"b{i:03d}.parquet"))
                os.utime(os.path.join(folder, f"b{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))


def _feed_more(spark, folder, batch):
    n = len([f for f in os.listdir(folder) if f.endswith(".parquet")])
    tmp = folder + f"-tmp{n}"
    _feed(spark, tmp, [batch])
    os.replace(os.path.join(tmp, "b000.parquet"), os.path.join(folder, f"b{n:03d}.parquet"))
    os.utime(os.path.join(folder, f"b{n:03d}.parquet"), (1_000_000 + n, 1_000_000 + n))


def test_committed_records_any_batch_split(spark, tmp_path):
    # Made-up log: producer 1 commits 0, aborts 3 and leaves 6 open; producer 2 uses no transactions.
    at = dt.datetime(2020, 1, 1)
    log = [("t", 0, o, kind, p, tx, b"k", b"v", at, at) for o, kind, p, tx in [
        (0, "data", 1, True), (1, "data", 2, False), (2, "commit", 1, True), (3, "data", 1, True),
        (4, "data", 2, False), (5, "abort", 1, True), (6, "data", 1, True), (7, "data", 2, False)]]
    for size in (1, 3, 8):
        admit, seen = committed_batches(str(tmp_path / f"log{size}")), []
        batches = [log[i:i + size] for i in range(0, 8, size)] + [log[2:5]]
        for i, batch in enumerate(batches):
            seen += [r.offset for r in admit(spark.createDataFrame(batch, BROKER_SCHEMA), i).collect()]
        assert sorted(seen) == [0, 1, 4], size


def test_four_place_means_round_once(spark):
    # 0.000149999999999999 / 3 = 0.0000499999... : the 18-place quotient is
    # exactly 0.00005, but the exact mean rounds down to 0.0000.
    rows = [
        (Decimal("0.000149999999999999"), 3, Decimal("0.0000")),
        (Decimal("-0.000149999999999999"), 3, Decimal("0.0000")),
        (Decimal("0.00015"), 3, Decimal("0.0001")),
        (Decimal("-0.00015"), 3, Decimal("-0.0001")),
        (Decimal("3.00015"), 1, Decimal("3.0002")),
        (Decimal("5"), 3, Decimal("1.6667")),
        (Decimal("-5"), 3, Decimal("-1.6667")),
        (Decimal("0.000150000000000001"), 3, Decimal("0.0001")),
        (Decimal("533"), 11, Decimal("48.4545")),
        (Decimal("-533"), 11, Decimal("-48.4545")),
    ]
    df = spark.createDataFrame([(s, n) for s, n, _ in rows], "s decimal(38,18), n long")
    got = [r.m for r in df.select(exact_mean("s", "n", 4).alias("m")).collect()]
    assert got == [want for _, _, want in rows]
