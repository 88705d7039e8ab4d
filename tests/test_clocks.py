"""Bucketed running clocks and watermarks against row-at-a-time models."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from windowtide.operators.clocks import with_clock
from windowtide.operators.watermarks import idle_aware_watermark


def _log(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    for p in range(3):
        t = 10_000
        for off in range(n):
            t += rnd.randint(0, 900)
            late = rnd.random() < 0.2
            rows.append((p, off, t - (rnd.randint(0, 8000) if late else 0)))
    # copies of a few rows
    rows += [rows[i] for i in rnd.sample(range(len(rows)), 20)]
    rnd.shuffle(rows)
    return rows


def _model(rows):
    out = {}
    for p in {r[0] for r in rows}:
        seq = sorted({r for r in rows if r[0] == p}, key=lambda r: r[1])
        final = max(r[2] for r in seq)
        best = None
        for _, off, t in seq:
            prior = best
            best = t if best is None else max(best, t)
            out[(p, off)] = (best, prior, final)
    return out


def test_bucketed_clock_equals_running_max(spark):
    rows = _log(7)
    df = spark.createDataFrame(rows, "partition int, offset long, t long")
    expected = _model(rows)
    for width in (1, 7, 64, 1 << 20):
        got = with_clock(df, bucket_width=width).collect()
        assert len(got) == len(expected)
        for r in got:
            assert (r["clock"], r["prior_clock"], r["final_clock"]) == expected[(r["partition"], r["offset"])], width


def test_global_clock_with_tie_breakers(spark):
    rows = [(5, 100, 1), (5, 50, 2), (1, 70, 3), (9, 10, 4), (5, 50, 0)]
    df = spark.createDataFrame(rows, "offset long, t long, v long")
    got = {r["v"]: (r["clock"], r["prior_clock"]) for r in
           with_clock(df, clock_by=[], order_by=["offset", "t", "v"], dedupe=False, bucket_width=4).collect()}
    # order: (1,70,3) (5,50,0) (5,50,2) (5,100,1) (9,10,4)
    assert got == {3: (70, None), 0: (70, 70), 2: (70, 70), 1: (100, 70), 4: (100, 100)}


def _ms(x):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=x)


def _idle_model(rows, bound, idle, tick):
    arrivals = [a for _, a, _ in rows]

    def up(x):
        return -(-x // tick) * tick

    out, best = [], None
    for T in range(up(min(arrivals)), up(max(arrivals)) + 1, tick):
        own = []
        for p in {r[0] for r in rows}:
            mine = [r for r in rows if r[0] == p]
            if any(T - idle < a <= T for _, a, _ in mine):
                own.append(max(t for _, a, t in mine if a <= T) - bound - 1)
        c = min(own) if own else None
        if c is not None:
            best = c if best is None else max(best, c)
        if best is not None:
            out.append((T, best, len(own)))
    return out


def test_idle_aware_watermark_matches_model(spark):
    rnd = random.Random(3)
    rows = []
    for p in range(3):
        a = 1_000 + p * 37
        for _ in range(60):
            a += rnd.choice([40, 150, 700, 4_000]) if p != 2 else rnd.choice([40, 9_000])
            rows.append((p, a, a - rnd.randint(0, 2_500)))
    df = spark.createDataFrame(rows, "partition int, arrival_ms long, t long").withColumn(
        "arrival", F.timestamp_millis("arrival_ms"))
    got = idle_aware_watermark(spark, df, bound=500, idle=1_000, tick=100, bucket_width=16).collect()
    expected = _idle_model(rows, 500, 1_000, 100)
    assert [(r["tick"], r["watermark"], r["active"]) for r in sorted(got, key=lambda r: r["tick"])] == [
        (_ms(T), _ms(w), n) for T, w, n in expected
    ]
