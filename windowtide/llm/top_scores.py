"""The exact k highest scores of each query, by global histograms.

The score is the integer inner product of quantised vectors.  Every query is
scored against every point in each round, and nothing of that is kept but
counts.  The first histogram spans all possible scores; adding up its bins
from the top shows which bin holds the k-th highest score, and the next round
splits that bin.  When bins are one score wide, the k-th score is known
exactly: a last round keeps what is above it and, of equal scores, the
smallest ids.

A block only reports bins from its highest down to where it has counted k
scores itself, as lower ones can't hold the k-th; so a query costs at most k
rows per block and round, however many vectors there are.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windowtide.llm.vectors import Grid, finite_vectors, matrix

# Bins of each histogram, as a power of two.
BIN_BITS = 10
# Queries that are scored at once.
BATCH = 64


def quantised(vectors: np.ndarray, levels: int) -> np.ndarray:
    """Each component as ``floor(levels * x)``; whole numbers, so products add up exactly below 2**53."""
    return np.floor(vectors * levels)


def _scores(points: pa.Table, asked: pa.Table, levels: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query its row, the ids of all points but itself and their scores."""
    if not len(asked):
        return
    base, ids = quantised(matrix(points["vector"]), levels), points["id"].to_numpy()
    queries, own = quantised(matrix(asked["vector"]), levels), asked["id"].to_numpy()
    for at in range(0, len(own), BATCH):
        for i, row in enumerate(queries[at:at + BATCH] @ base.T, at):
            others = ids != own[i]
            yield i, ids[others], row[others].astype(np.int64)


def top_scores(vectors: DataFrame, queries: DataFrame, k: int, levels: int = 256,
               id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: for each query the ``k`` points with the
    highest scores, all if there are fewer, ties to the smaller id.

    ``queries`` are rows of the same columns; a query's own id is no match.
    What takes part is said in :func:`windowtide.llm.vectors.finite_vectors`.
    Empty tables give an empty result.
    """
    points, asked = finite_vectors(vectors, id_col, vector_col), finite_vectors(queries, id_col, vector_col)
    grid = Grid(points, asked)
    id_type = points.schema["id"].dataType.simpleString()
    # No score is beyond the largest squared length.
    longest = points.union(asked).agg(F.max(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * levels), F.lit(2.0))))).first()[0]
    bound = int(longest or 0) + 1
    shift = max(0, (2 * bound).bit_length() - BIN_BITS)

    # ``low``: the least score of the bin with the k-th; ``wanted``: how many to find from there to ``high``.
    state = asked.select("id", "vector", F.lit(-bound).cast("long").alias("low"), F.lit(bound + 1).cast("long").alias("high"),
                         F.lit(k).cast("long").alias("wanted"))
    while True:
        def count(points: pa.Table, asked: pa.Table, shift: int = shift) -> pa.Table:
            rows: list[tuple] = []
            for i, _, scores in _scores(points, asked, levels):
                low, high, wanted = (asked[c][i].as_py() for c in ("low", "high", "wanted"))
                bins, counts = np.unique((scores[(scores >= low) & (scores < high)] - low) >> shift, return_counts=True)
                bins, counts = bins[::-1], counts[::-1]
                needed = int(np.searchsorted(np.cumsum(counts), wanted)) + 1
                rows += [(asked["id"][i].as_py(), low, wanted, b, c) for b, c in zip(bins[:needed].tolist(), counts[:needed].tolist())]
            columns = list(zip(*rows)) or [[]] * 5
            return pa.table([pa.array(columns[0], asked["id"].type), *(pa.array(c, pa.int64()) for c in columns[1:])],
                            ["id", "low", "wanted", "bin", "n"])

        bins = grid.meet(state, count, f"id {id_type}, low long, wanted long, bin long, n long")
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        above = bins.groupBy("id", "low", "wanted", "bin").agg(F.sum("n").alias("n")).withColumn("reached", F.sum("n").over(down))
        # The k-th score's bin; if there are fewer than k scores, the lowest one.
        found = above.where(F.col("reached") - F.col("n") < F.col("wanted")).groupBy("id").agg(
            F.min(F.struct("bin", "low", (F.col("wanted") - F.col("reached") + F.col("n")).alias("wanted"))).alias("kth"))
        low = F.col("kth.low") + F.shiftleft(F.col("kth.bin"), shift)
        state = asked.join(found, "id").select(
            "id", "vector", low.alias("low"), (low + (1 << shift)).alias("high"), F.col("kth.wanted").alias("wanted"))
        if shift == 0:
            break
        shift = max(0, shift - BIN_BITS)

    def select(points: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        for i, ids, scores in _scores(points, asked, levels):
            least, query = asked["low"][i].as_py(), asked["id"][i].as_py()
            kept = np.flatnonzero(scores >= least)
            kept = kept[np.lexsort((ids[kept], -scores[kept]))][:k]
            rows += [(query, a, b) for a, b in zip(ids[kept].tolist(), scores[kept].tolist())]
        columns = list(zip(*rows)) or [[]] * 3
        return pa.table([pa.array(columns[0], asked["id"].type), pa.array(columns[1], asked["id"].type), pa.array(columns[2], pa.int64())],
                        ["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        grid.meet(state, select, f"query_id {id_type}, id {id_type}, score long")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
