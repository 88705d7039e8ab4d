"""Vectors in tables: which take part in a search, and blocks of them in tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors and queries that one task holds at most, on average.
POINTS = 1 << 17
QUERIES = 1 << 15
# Fewer points than this aren't worth a task of their own.
FEWEST_POINTS = 1 << 9


def is_finite(vector_col: str) -> Column:
    """Whether the vector is neither null nor empty and holds no null, NaN or infinity."""
    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return F.coalesce((F.size(vector_col) > 0) & ~F.exists(vector_col, bad), F.lit(False))


def finite_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` with a vector of finite components, one row per id.

    Null and empty vectors and those that hold a null, NaN or infinity are
    left out, and so are null ids.  Of several vectors with the same id the
    smallest stays.
    """
    return (
        vectors.where(F.col(id_col).isNotNull() & is_finite(vector_col))
        .groupBy(F.col(id_col).alias("id")).agg(F.min(vector_col).alias("vector"))
    )


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of a column of equally long lists, in double precision."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


class Grid:
    """Meets every query with every point, in blocks of both.

    Points are dealt into rows of a grid and queries into its columns; each
    cell is one task with the points of its row and the queries of its
    column.  The number of rows and columns follows the number of vectors, so
    that a task's share is bounded and each vector is copied only a few times.
    Vectors of different lengths never meet.
    """

    def __init__(self, points: DataFrame, queries: DataFrame):
        n, asked = points.count(), queries.count()
        tasks = 3 * points.sparkSession.sparkContext.defaultParallelism
        self.columns = max(1, -(-asked // QUERIES))
        self.rows = max(-(-n // POINTS), min(tasks, -(-n // FEWEST_POINTS)), 1)
        self._points = self._dealt(points, self.rows, "i", self.columns, "j")

    def _dealt(self, rows: DataFrame, blocks: int, own: str, others: int, other: str) -> DataFrame:
        return (
            rows.withColumn("length", F.size("vector"))
            .withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
            .repartition(self.rows * self.columns, "length", "i", "j")
        )

    def meet(self, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """``search(points, queries)`` for each cell that has both."""
        def cell(points: pa.Table, asked: pa.Table) -> pa.Table:
            if not len(points) or not len(asked):
                return search(points.slice(0, 0), asked.slice(0, 0))
            return search(points, asked)

        keys = ["length", "i", "j"]
        return self._points.groupBy(*keys).cogroup(
            self._dealt(queries, self.columns, "j", self.rows, "i").groupBy(*keys)).applyInArrow(cell, schema)
