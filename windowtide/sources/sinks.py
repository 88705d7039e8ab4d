"""Work folders, table sinks and upserts.

Jobs that write tables, checkpoints or stream outputs place them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), read from the
session, in a fresh sub-folder per run, so retried or concurrent runs never
collide and nothing lands on a machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own,
    since there driver and executors share one disk; a cluster session
    without a shared folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables or run streams need a shared folder"
            )
        root = tempfile.mkdtemp(prefix="windowtide-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/windowtide/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as read back.

    Reading back cuts the lineage: later actions start from the written
    files instead of recomputing the job, and a lost executor costs only
    re-reading a file.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def _file(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, which may have wildcards."""
    fs, path = _file(spark, path)
    return bool(fs.globStatus(path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    fs, path = _file(spark, path)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def upsert(updates: DataFrame, table: str, part: Column, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``updates`` into the Parquet table at ``table``, made if it isn't there.

    The table is kept in parts by the value of ``part``.  Only parts that
    ``updates`` reach are read and replaced; the files of all others stay.
    ``merge`` turns the old and new rows of such parts into what the table
    shall hold; merging the same updates again must change nothing.

    What replaces the parts is written to ``_merged`` first.  If a run ends
    before all parts are replaced, the next one finishes that before anything
    else, so neither a retry nor another job loses a row.
    """
    spark, merged = updates.sparkSession, f"{table}/_merged"
    if exists(spark, f"{merged}/_SUCCESS") and not exists(spark, f"{merged}/_REPLACED"):
        _replace_parts(spark, table, merged)
    part = F.coalesce(part.cast("string"), F.lit("none"))
    updates = updates.withColumn("part", part).persist()
    # One value for each part that is replaced.
    parts = [r["part"] for r in updates.select("part").distinct().collect()]
    if parts:
        rows = updates
        if exists(spark, f"{table}/part=*"):
            rows = read_upserted(spark, table, updates.schema).where(F.col("part").isin(parts)).unionByName(updates)
        merge(rows).withColumn("part", part).write.mode("overwrite").parquet(merged)
        _replace_parts(spark, table, merged)
    updates.unpersist()


def _replace_parts(spark: SparkSession, table: str, merged: str) -> None:
    rows = spark.read.parquet(merged).hint("rebalance", "part")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table)
    fs, done = _file(spark, f"{merged}/_REPLACED")
    fs.create(done).close()


def read_upserted(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The table at ``table`` with its column ``part``; empty if nothing was merged yet."""
    if not exists(spark, f"{table}/part=*"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)
