"""Record validation and decoding against a Python model of the rules."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest
from windowtide.functions.codec import  with_json_key, with_payload


def _raw(data_dir):
    path = os.path.join(data_dir, "metric_records.parquet")
    return duckdb.connect().execute(
        f'SELECT DISTINCT topic, "partition", "offset", key, value, timestamp FROM read_parquet(\'{path}\')'
    ).fetchall()


# Payloads below are made up for the test.
ODD_PAYLOADS = [
    ('{"cpu":1,"ram":2.5,"x":1}', (Decimal(1), Decimal("2.5"))),
    ('{"cpu":"1.5","ram":1e2}', (Decimal("1.5"), Decimal(100))),
    ('{"ram": 82.97, "cpu": -72.06}', (Decimal("-72.06"), Decimal("82.97"))),
    ('{"cpu":2.854e+01,"ram":"4.250e+01"}', (Decimal("28.54"), Decimal("42.5"))),
    ('{"cpu":14.660356449706971461,"ram":0}', (Decimal("14.660356449706971461"), Decimal(0))),
    ('{"cpu":1}', None), ('{"cpu":null,"ram":1}', None), ('{"CPU":1,"ram":1}', None),
    ('{"cpu":"1,5","ram":1}', None), ('{"cpu":true,"ram":1}', None), ('{bad', None),
    ('[{"cpu":1,"ram":1}]', None), ('{"cpu":1e25,"ram":1}', None), ('', None), (None, None),
    ("{'cpu':1,'ram':2}", None), ('{"cpu":NaN,"ram":1}', None), ('{"cpu":"NaN","ram":1}', None),
    ('{"cpu":1.123456789012345678e1,"ram":1}', (Decimal("11.23456789012345678"), Decimal(1))),
    ('{"cpu":1,"ram":2}}', None), ('{"cpu":1,"ram":2} {}', None), ('{"cpu":1,"ram":2},0', None), ('{"cpu":1,"ram":2}]', None),
    (b'{"cpu":1,"ram":2,"x":"\xff"}', None), (' {"cpu":1,"ram":2}\n', (Decimal(1), Decimal(2))),
    ('{"cpu":1,"ram":2},0],{}', None), ('{"cpu":1,"ram":2},"0"]', None), ('{"cpu":1,"ram":2,"x":[1,"]"]}', (Decimal(1), Decimal(2))),
    ('{"cpu":" 1","ram":1}', None), ('true', None), ('{"cpu":{"v":1},"ram":1}', None),
]


def test_payload_edge_cases(spark):
    raw = [v.encode() if isinstance(v, str) else v for v, _ in ODD_PAYLOADS]
    df = spark.createDataFrame(list(enumerate(raw)), "i int, value binary")
    got = [(r.cpu, r.ram) for r in with_payload(df).orderBy("i").collect()]
    for (text, want), (cpu, ram) in zip(ODD_PAYLOADS, got):
        assert ((cpu, ram) if cpu is not None else None) == want, text


def test_key_edge_cases(spark):
    # Made-up keys.
    keys = {'"a"': "a", ' "a" ': "a", '"a" "b"': None, '"a",0': None, '"a",0],"b"': None, '"a]"': "a]", "7": None, '"\\u0041b"': "Ab", "a": None, "": None, b'"\xff"': None}
    df = spark.createDataFrame([(i, k.encode() if isinstance(k, str) else k) for i, k in enumerate(keys)], "i int, key binary")
    assert [r.machine for r in with_json_key(df).orderBy("i").collect()] == list(keys.values())
