"""Shards of near-equal size, with equal texts in one shard.

Rows are grouped by text, and the groups are ordered and rolled up into
``units`` by a hash of the text, so equal texts are always in one unit.  The
smallest shard capacity that works is found by binary search: for each
capacity, shards are filled greedily with consecutive units, and it works if
no unit is left over.  The order is then cut there.

Units over a sixteenth of an even shard (a text with very many copies, say)
are dealt out first, largest first, each to the emptiest shard; the greedy
fill starts from these loads.  A unit larger than an even shard has one to
itself, and the others share the rest evenly.

Only the sizes of the units, a fixed number, reach the driver.  Everything
else is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windowtide.sources.sinks import work_dir, write_table

# Units of the order; sizes are equal to about one unit in UNITS / shards.
UNITS = 1 << 14
# Rows of a shard are numbered in so many independent pieces.
CELLS = 1 << 10
# A unit of this share of an even shard is dealt out before the greedy fill.
HEAVY_SHARE = 1 / 16


def _fill(sizes: list[int], loads: list[int], capacity: int) -> list[int] | None:
    """The shard of each size, filling shards in order up to ``capacity``; None if some don't fit."""
    shard, load, out = 0, loads[0], []
    for size in sizes:
        while load + size > capacity:
            shard += 1
            if shard == len(loads):
                return None
            load = loads[shard]
        load += size
        out.append(shard)
    return out


def smallest_capacity_cuts(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of each unit, given the units' sizes.

    A unit as large as an even share of what is left gets a shard to itself.
    The largest of the other shards is as small as consecutive units on top
    of the heavy ones allow.
    """
    total = sum(sizes.values())
    heavy = sorted((u for u, s in sizes.items() if s * shards > total * HEAVY_SHARE), key=lambda u: (-sizes[u], u))
    placed: dict[int, int] = {}
    while heavy and len(placed) < shards - 1 and sizes[heavy[0]] * (shards - len(placed)) >= total:
        total -= sizes[heavy[0]]
        placed[heavy.pop(0)] = len(placed)
    alone = len(placed)
    loads = [0] * (shards - alone)
    for unit in heavy:
        emptiest = loads.index(min(loads))
        placed[unit] = alone + emptiest
        loads[emptiest] += sizes[unit]
    rest = [u for u in sorted(sizes) if u not in placed]
    ordered = [sizes[u] for u in rest]
    low, high = max(max(loads), -(-total // len(loads))), max(loads) + total
    while low < high:
        middle = (low + high) // 2
        if _fill(ordered, loads, middle) is None:
            low = middle + 1
        else:
            high = middle
    return placed | {u: alone + i for u, i in zip(rest, _fill(ordered, loads, low) or [])}


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``size`` (UTF-8 bytes plus 1),
    ``text_crc32``, ``shard`` and ``slot``, its place in the shard from 0.

    A null text has size 1 and the checksum of an empty one, and is grouped
    with the empty texts.  Repeated rows each get a slot.  Other columns of
    ``docs`` are left out.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    light = write_table(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(UNITS)).cast("int").alias("unit"),
            F.pmod(F.xxhash64(F.col(id_col), text), F.lit(CELLS)).cast("int").alias("cell"),
        ),
        work_dir(spark, "shards"),
    )
    sizes = {r["unit"]: r["size"] for r in light.groupBy("unit").agg(F.sum("size").alias("size")).collect()}
    shard_of = smallest_capacity_cuts(sizes, shards)
    # A table of UNITS rows, made from one text.
    listed = F.split(F.lit(",".join(str(shard_of.get(u, 0)) for u in range(UNITS))), ",")
    lookup = spark.range(1).select(F.posexplode(listed).alias("unit", "shard")).select("unit", F.col("shard").cast("int"))
    placed = light.join(F.broadcast(lookup), "unit")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    # At most shards * CELLS rows.
    starts = placed.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("rows")).select(
        "shard", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "cell").orderBy(id_col, "text_crc32")
    return (
        placed.withColumn("nth", F.row_number().over(within) - 1)
        .join(F.broadcast(starts), ["shard", "cell"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("start") + F.col("nth")).cast("long").alias("slot"))
    )
