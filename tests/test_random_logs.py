"""Grace and refire tables against a row-at-a-time model on random logs.

Many small random logs run as one Spark job: each log gets its own
partition ids and machine names, so their clocks and windows never mix.
The logs are made up for the test.
"""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from windowtide.functions.times import epoch_ms
from windowtide.operators.clocks import with_clock
from windowtide.operators.lateness import grace_means, refire_labels, refire_revisions

Q = Decimal("1e-18")


def _mean(values):
    total = sum(values)
    q = (abs(total) / len(values)).quantize(Q, rounding="ROUND_HALF_UP")
    return -q if total < 0 else q


def _random_logs(seed: int, logs: int = 60, rows: int = 40):
    rnd = random.Random(seed)
    out = []
    for log in range(logs):
        offsets = defaultdict(int)
        t = 0
        for _ in range(rows):
            p = log * 10 + rnd.randint(0, 1)
            t += rnd.randint(0, 4)
            ts = max(0, t - (rnd.randint(0, 12) if rnd.random() < 0.3 else 0))
            out.append((p, offsets[p], ts, f"L{log}m{rnd.randint(0, 2)}", Decimal(rnd.randint(-50, 50)) / 4))
            offsets[p] += 1
    return out


def _grace_model(rows, size, step, grace):
    parts = defaultdict(list)
    for r in rows:
        parts[r[0]].append(r)
    out = {}
    for p, seq in parts.items():
        seq.sort(key=lambda r: r[1])
        clock, entered = None, defaultdict(list)
        for _, _, t, m, v in seq:
            clock = t if clock is None else max(clock, t)
            s = t - t % step
            while s > t - size:
                if s >= 0 and clock < s + size + grace:
                    entered[(s, m)].append(v)
                s -= step
        for (s, m), vs in entered.items():
            if clock >= s + size + grace:
                out[(p, m, s)] = _mean(vs)
    return out


def _refire_model(rows, size, bound, lateness):
    parts = defaultdict(list)
    for r in rows:
        parts[r[0]].append(r)
    out = {}
    for p, seq in parts.items():
        seq.sort(key=lambda r: r[1])
        prior, on, late = None, defaultdict(list), defaultdict(list)
        for _, _, t, m, v in seq:
            e = t - t % size + size
            if prior is None or prior < e + bound:
                on[(e, m)].append(v)
            elif prior < e + bound + lateness:
                late[(e, m)].append(v)
            prior = t if prior is None else max(prior, t)
        for key in set(on) | set(late):
            e, m = key
            seen, rev = list(on[key]), 0
            if seen:
                out[(p, m, e - 1, 0)] = _mean(seen)
                rev = 1
            for v in late[key]:
                seen.append(v)
                out[(p, m, e - 1, rev)] = _mean(seen)
                rev += 1
    return out


def _df(spark, rows):
    return spark.createDataFrame(
        [(p, o, t, m, v, v * 3) for p, o, t, m, v in rows],
        "partition int, offset long, t long, machine string, cpu decimal(38,18), ram decimal(38,18)",
    )


def test_grace_matches_model(spark):
    rows = _random_logs(11)
    clocked = with_clock(_df(spark, rows), bucket_width=8)
    got = {(r.partition, r.machine, r.s): r.cpu for r in
           grace_means(clocked, 6, 2, 4).select("partition", "machine", epoch_ms("window_start").alias("s"), "cpu").collect()}
    assert got == _grace_model(rows, 6, 2, 4)


def test_refire_matches_model(spark):
    rows = _random_logs(12)
    labelled = refire_labels(with_clock(_df(spark, rows), bucket_width=8), 5, 2, 4)
    got = {(r.partition, r.machine, r.ts, r.revision): r.cpu for r in
           refire_revisions(labelled, 5).select("partition", "machine", epoch_ms("ts").alias("ts"), "revision", "cpu").collect()}
    assert got == _refire_model(rows, 5, 2, 4)
