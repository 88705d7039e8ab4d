"""Published window results against a Python model."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from tests.models import key_model, payload_model
from windowtide.sources import sinks


def _model(data_dir):
    path = os.path.join(data_dir, "published_results.parquet")
    rows = duckdb.connect().execute(
        f'SELECT "partition", "offset", key, value, headers FROM read_parquet(\'{path}\')').fetchall()
    out = []
    for part, off, key, value, headers in rows:
        hs = {}
        for h in headers or []:
            hs.setdefault(h["key"], h["value"])
        ws = hs.get("window_start")
        rev = hs.get("revision")
        ws = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(bytes(ws).decode())) if ws is not None else None
        rev = int(bytes(rev).decode()) if rev is not None else None
        p = payload_model(value)
        out.append((part, off, key_model("fleet.metrics", key), ws, rev, *(p or (None, None))))
    return out


def _files(path) -> dict[str, float]:
    return {str(f): f.stat().st_mtime_ns for f in path.rglob("part=*/*.parquet")}


def test_upsert_finishes_a_run_that_was_cut_short(spark, tmp_path, monkeypatch):
    table, part = str(tmp_path / "table"), F.col("id") % 3
    def newest(rows):
        return rows.groupBy("id").agg(F.max("value").alias("value"))

    def merge(first, last, value):
        sinks.upsert(spark.range(first, last).withColumn("value", F.lit(value)), table, part, newest)

    merge(0, 9, 1)
    # Ends after the merged rows are written, with one part already removed.
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "_replace_parts", lambda *_: None)
        merge(3, 12, 2)
    for file in (tmp_path / "table" / "part=0").iterdir():
        file.unlink()
    merge(30, 31, 3)
    assert dict(spark.read.parquet(table).select("id", "value").collect()) == {i: 1 if i < 3 else 2 for i in range(12)} | {30: 3}
