"""Documents packed into training sequences of a fixed length.

A document longer than a sequence is cut into whole sequences and a last
piece.  Pieces are packed best-fit: longest first, each into the bin whose
free space is the tightest that holds it.  Two pieces conflict, and never
share a bin, when they come from the same source or the same cluster of
duplicates.  Bins are kept ordered by free space, with a bitmap of the
sources and one of the clusters they hold; the search starts at the first bin
with enough space and goes on to its successors until one is free of
conflicts.

Packing needs only ids and lengths, so no text is moved.  Rows are dealt by a
hash into groups of about ``group_rows``, whatever their source or cluster,
and each group is packed by itself.  Groups bound the memory and the search
of a task; what they cost is a few half-filled bins each.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that are packed together; the longest search is over as many bins.
GROUP_ROWS = 4096


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> tuple[list[int], list[int]]:
    """The bin of each piece and its offset in the bin.

    ``lengths`` are at most ``capacity``.  A source or cluster of None
    conflicts with nothing.
    """
    def bits(values: list) -> list[int]:
        shared = [v for v, n in Counter(v for v in values if v is not None).items() if n > 1]
        bit = {v: 1 << i for i, v in enumerate(shared)}
        return [bit.get(v, 0) for v in values]

    source_bit, cluster_bit = bits(sources), bits(clusters)
    free: list[tuple[int, int]] = []  # (free space, bin), ordered
    held_sources: list[int] = []
    held_clusters: list[int] = []
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(free, (lengths[i], -1))
        while at < len(free) and (held_sources[free[at][1]] & source_bit[i] or held_clusters[free[at][1]] & cluster_bit[i]):
            at += 1
        if at < len(free):
            space, chosen = free.pop(at)
        else:
            space, chosen = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        bins[i], offsets[i] = chosen, capacity - space
        held_sources[chosen] |= source_bit[i]
        held_clusters[chosen] |= cluster_bit[i]
        insort(free, (space - lengths[i], chosen))
    return bins, offsets


def pack(docs: DataFrame, length: Column, source: Column, cluster: Column, capacity: int,
         id_col: str = "doc_id", group_rows: int = GROUP_ROWS) -> DataFrame:
    """One row per piece: document id, ``piece`` (from 0), ``start`` and
    ``length`` in the document, ``bin`` and ``bin_offset``.

    Lengths are in any unit, as ``capacity`` is.  Documents of null, zero or
    negative length have nothing to pack and give no row.  Null sources and
    clusters conflict with nothing.  Repeated rows are packed each.  Other
    columns of ``docs`` play no part.  An empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), length.cast("long").alias("length"),
        F.xxhash64(source).alias("source"), source.isNull().alias("no_source"),
        F.xxhash64(cluster).alias("cluster"), cluster.isNull().alias("no_cluster"),
    ).where(F.col("length") > 0)
    groups = max(1, -(-docs.count() // group_rows))
    id_type = rows.schema["id"].dataType.simpleString()

    def pack_group(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["id", "length", "source", "cluster"], ignore_index=True)
        whole, rest = part["length"] // capacity, part["length"] % capacity
        last = part[rest > 0]
        sources = [None if n else v for v, n in zip(last["source"], last["no_source"])]
        clusters = [None if n else v for v, n in zip(last["cluster"], last["no_cluster"])]
        bins, offsets = best_fit(rest[rest > 0].tolist(), sources, clusters, capacity)
        packed = pd.DataFrame({"id": last["id"], "piece": whole[rest > 0], "start": whole[rest > 0] * capacity,
                               "length": rest[rest > 0], "bin": bins, "bin_offset": offsets})
        full = part.loc[part.index.repeat(whole)]
        nth = full.groupby(level=0).cumcount()
        cut = pd.DataFrame({"id": full["id"], "piece": nth, "start": nth * capacity, "length": capacity,
                            "bin": range(max(bins, default=-1) + 1, max(bins, default=-1) + 1 + len(full)), "bin_offset": 0})
        out = pd.concat([packed, cut], ignore_index=True)
        out["bin"] = f"{key[0]}-" + out["bin"].astype(str)
        return out

    return (
        rows.withColumn("group", F.pmod(F.xxhash64("id", "length"), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(pack_group, f"id {id_type}, piece long, start long, length long, bin string, bin_offset long")
        .withColumnRenamed("id", id_col)
    )
