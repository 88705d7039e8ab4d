"""Connected components of a graph held as a table of links."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windowtide.sources.sinks import checkpoint_root


# Links of one node are spread over so many parts.
PARTS = 256


def _with_smallest(links: DataFrame) -> DataFrame:
    """``links`` with ``m``, the smallest ``b`` of all links that share their ``a``.

    A minimum is found for each part of a node's links and handed back to the
    same parts, so the links of a node with very many never meet in one task.
    """
    parted = links.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    minima = parted.groupBy("a", "part").agg(F.min("b").alias("m"))
    minima = minima.withColumn("m", F.min("m").over(Window.partitionBy("a")))
    return parted.join(minima, ["a", "part"]).drop("part")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest node that can be reached.  Links of a node
    with itself and repeated links are fine; links with a null are ignored.

    Each round hangs every node's larger neighbours, and then the node itself,
    onto its smallest neighbour, until each component is a star around its
    smallest node.  Both halves of a round are checkpointed to the shared
    folder: a lost executor costs half a round at most, and plans stay small,
    since each exchange in a plan takes a thread and memory of the driver.
    """
    checkpoint_root(links.sparkSession)

    def downward(a, b) -> list:
        return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]

    def summary(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = links.where("a != b").select(*downward(F.col("a"), F.col("b"))).distinct().checkpoint()
    before, now = None, summary(edges)
    while now != before:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = _with_smallest(around).where("b > a").select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct().checkpoint()
        edges = (
            _with_smallest(hung).select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
            .union(hung.groupBy("a").agg(F.min("b"))).distinct().checkpoint()
        )
        before, now = now, summary(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct())
