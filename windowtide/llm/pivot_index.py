"""Approximate nearest neighbours by the order of nearest pivots.

A few vectors serve as pivots.  Vectors that are close to each other see the
pivots in a similar order, so a vector is represented by its nearest pivots in
order, nearest first.  Each is posted, with its place in that order, in the
inverted files of these pivots.  A search reads the files of the query's own
nearest pivots and ranks what it finds by the footrule distance between the
two orders: the sum of the differences in place, with pivots that only one of
them has counting as last.  The best ranked share is then scored exactly.

The index is split into segments, blocks of vectors with inverted files of
their own that are built and searched where they are.  Every vector is
indexed; only the pivots are a sample, of at most ``PIVOTS`` vectors.  Of
equal vectors, only as many as a result can name are posted, the smallest ids.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windowtide.llm.vectors import Grid, finite_vectors, matrix

PIVOTS = 256
# Pivots in each vector's order.
ORDER = 96
# Share of a segment that is scored exactly for each query.
RERANKED = 0.3


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The numbers of each vector's nearest pivots, by inner product, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :length]


class Segment:
    """Inverted files of one block of vectors."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, length: int):
        self.vectors, self.pivots, self.length = vectors, pivots, min(length, len(pivots))
        orders = np.concatenate([pivot_orders(vectors[at:at + 4096], pivots, self.length).astype(np.int16)
                                 for at in range(0, len(vectors), 4096)])
        # Postings by pivot: the vector and its place in that vector's order.
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self._rows, self._places = np.divmod(by_pivot, self.length)
        self._starts = np.searchsorted(orders.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def footrules(self, order: np.ndarray) -> np.ndarray:
        """The footrule distance of every vector to ``order``."""
        # With no pivot in common, every place counts in full on both sides.
        out = np.full(len(self.vectors), self.length * (self.length + 1), np.int32)
        for place, pivot in enumerate(order.tolist()):
            part = slice(self._starts[pivot], self._starts[pivot + 1])
            there = self._places[part]
            # Vectors stand in a file once at most.
            out[self._rows[part]] -= 2 * (self.length - np.maximum(there, place))
        return out

    def nearest(self, query: np.ndarray, order: np.ndarray, k: int, share: float, skipped: np.ndarray) -> np.ndarray:
        """Rows of at least ``k`` candidates, or all there are, best ranked first by footrule."""
        distances = self.footrules(order)
        distances[skipped] = np.iinfo(np.int32).max
        there = len(distances) - int(skipped.sum())
        size = min(there, max(k, int(np.ceil(share * len(distances)))))
        if size == 0:
            return np.zeros(0, np.int64)
        return np.argpartition(distances, size - 1)[:size]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
                    pivots: int = PIVOTS, order: int = ORDER, reranked: float = RERANKED) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` points found with the largest
    inner products, all if there are fewer, ties to the smaller id.

    ``queries`` are rows of the same columns; a query's own id is no match.
    What takes part is said in :func:`windowtide.llm.vectors.finite_vectors`;
    vectors of zeros are left out too.  Empty tables give an empty result.
    """
    def directed(rows: DataFrame) -> DataFrame:
        return finite_vectors(rows, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))

    points, asked = directed(vectors), directed(queries)
    equal = Window.partitionBy("vector").orderBy("id")
    points = points.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy")
    sample = points.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector").collect()
    by_length: dict[int, np.ndarray] = {}
    for length in {len(r["vector"]) for r in sample}:
        by_length[length] = np.array([r["vector"] for r in sample if len(r["vector"]) == length])

    id_type = points.schema["id"].dataType.simpleString()

    def search(points: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if len(asked):
            base, ids = matrix(points["vector"]), points["id"].to_numpy()
            wanted, own = matrix(asked["vector"]), asked["id"].to_numpy()
            # Lengths too rare for a pivot of their own use their vectors.
            chosen = by_length.get(base.shape[1], base[:pivots])
            segment = Segment(base, chosen, order)
            for query, name, ranked in zip(wanted, own, pivot_orders(wanted, chosen, segment.length)):
                near = segment.nearest(query, ranked, k, reranked, ids == name)
                scores = base[near] @ query
                best = np.lexsort((ids[near], -scores))[:k]
                rows += [(name, i, s) for i, s in zip(ids[near[best]].tolist(), scores[best].tolist())]
        columns = list(zip(*rows)) or [[]] * 3
        return pa.table([pa.array(columns[0], asked["id"].type), pa.array(columns[1], asked["id"].type), pa.array(columns[2], pa.float64())],
                        ["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        Grid(points, asked).meet(asked, search, f"query_id {id_type}, id {id_type}, score double")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
