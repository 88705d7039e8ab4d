"""Hard negatives: rows of another label that score nearly as high as a positive.

The score is the integer inner product of quantised vectors.  Each vector's
angles to a few reference directions are stored with it.  By the triangle
inequality, the angle between two vectors is at least the difference of their
angles to a reference and at most their sum, which bounds its cosine and, times
the norms, the score.

A block of vectors is cut into windows, runs of one label that are next to each
other by angle.  For an anchor, bounds hold for a window as a whole, and only
windows whose scores may be wanted are scored at all.  Angles are widened by
more than their rounding errors, so no wanted row is ever skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windowtide.llm.top_scores import quantised
from windowtide.llm.vectors import Grid, is_finite, matrix
from windowtide.sources.sinks import work_dir, write_table

REFERENCES = 32
# Most vectors in a window.
WINDOW = 32
# Widens every angle; far more than single precision rounds.
SLACK = 1e-6


def angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles of vectors to directions; a vector of zeros has right angles."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True) * np.linalg.norm(directions, axis=1)
    return np.arccos(np.clip(vectors @ directions.T / np.where(lengths > 0, lengths, 1), -1, 1))


class Windows:
    """Quantised vectors of one block, cut into windows."""

    def __init__(self, points: pa.Table, levels: int):
        seen, labels = matrix(points["angles"]), points["label"].to_numpy()
        nearest = seen.argmin(1)
        order = np.lexsort((seen[np.arange(len(seen)), nearest], nearest, labels))
        self.vectors = quantised(matrix(points["vector"]), levels)[order]
        self.ids, labels, seen = points["id"].to_numpy()[order], labels[order], seen[order]
        ends = np.flatnonzero(np.append(labels[1:] != labels[:-1], True)) + 1
        starts = [np.arange(a, b, WINDOW) for a, b in zip(np.append(0, ends[:-1]), ends)]
        self._starts = np.concatenate(starts)
        self.sizes = np.diff(np.append(self._starts, len(labels)))
        self.labels = labels[self._starts]
        norms = np.linalg.norm(self.vectors, axis=1)
        self._angles = np.minimum.reduceat(seen, self._starts), np.maximum.reduceat(seen, self._starts)
        self._norms = np.minimum.reduceat(norms, self._starts), np.maximum.reduceat(norms, self._starts)

    def bounds(self, anchor: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that each window's vectors may have with ``anchor``, whose angles are ``seen``."""
        (least, most), (short, long) = self._angles, self._norms
        apart = np.maximum(np.maximum(least - seen, seen - most) - 2 * SLACK, 0).max(1)
        # Round the far side of the sphere, the sum of the angles may be the longer way.
        across = np.minimum(np.minimum(most + seen, 2 * np.pi - least - seen) + 2 * SLACK, np.pi).min(1)
        low, high, norm = np.cos(across), np.cos(apart), np.linalg.norm(anchor)
        return norm * low * np.where(low > 0, short, long) - 0.5, norm * high * np.where(high > 0, long, short) + 0.5

    def scored(self, windows: np.ndarray, anchor: np.ndarray, own) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all vectors in ``windows`` (one flag each) but that with the id ``own``."""
        rows = np.flatnonzero(np.repeat(windows, self.sizes))
        rows = rows[self.ids[rows] != own]
        return self.ids[rows], (self.vectors[rows] @ anchor).astype(np.int64)

    def best(self, windows: np.ndarray, anchor: np.ndarray, seen: np.ndarray, own, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` highest scores in ``windows``, ties to the smaller id."""
        high = self.bounds(anchor, seen)[1]
        promising = np.flatnonzero(windows)[np.argsort(-high[windows], kind="stable")]
        first = np.zeros(len(windows), bool)
        first[promising[:np.searchsorted(np.cumsum(self.sizes[promising]), k + 1) + 1]] = True
        ids, scores = self.scored(first, anchor, own)
        least = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
        more = self.scored(windows & ~first & (high >= least), anchor, own)
        ids, scores = np.append(ids, more[0]), np.append(scores, more[1])
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.Table:
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                   levels: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components ``x`` count as ``floor(levels * x)``.  An anchor's positives are
    the ``positives`` other rows of its label with the highest scores.  For each
    of them the first ``negatives`` rows of other labels are given whose score
    is within ``window``, in percent of the positive's.  Higher scores come
    first, ties go to the smaller id; if there are fewer rows, all are given.

    Null ids and labels, and vectors that are null or empty or hold a null, NaN
    or infinity take no part.  Of rows with the same id, the one with the
    smallest label and vector counts.  Vectors of different lengths never meet.
    Empty tables give an empty result.
    """
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & is_finite(vector_col))
    points = usable.groupBy(F.col(id_col).alias("id"), is_anchor.alias("is_anchor")).agg(
        F.min(F.struct(F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))).alias("row")).select("id", "is_anchor", "row.*")
    directions: dict[int, np.ndarray] = {}
    for r in points.orderBy(F.xxhash64("id"), "id").limit(REFERENCES).select("vector").collect():
        known = directions.get(len(r["vector"]), np.zeros((0, len(r["vector"]))))
        directions[len(r["vector"])] = np.vstack([known, quantised(np.array(r["vector"], float), levels)])

    def seen(vectors: pa.Array) -> pa.Array:
        lengths, out = vectors.value_lengths().to_numpy(), [None] * len(vectors)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            own = quantised(matrix(pa.chunked_array([vectors.take(pa.array(at))])), levels)
            # Lengths too rare for a reference of their own have the first axis.
            for i, found in zip(at, angles(own, directions.get(length, np.eye(1, length)))):
                out[i] = found.astype(np.float32)
        return pa.array(out, pa.list_(pa.float32()))

    stored = work_dir(rows.sparkSession, "angles")
    points = write_table(points.withColumn("angles", F.arrow_udf(seen, "array<float>")("vector")), stored)
    anchors = rows.sparkSession.read.parquet(stored).where("is_anchor")
    grid = Grid(points, anchors)
    id_type = points.schema["id"].dataType.simpleString()

    def each(points: pa.Table, asked: pa.Table):
        """Windows of the points, and per anchor its row, id, vector and angles."""
        if len(asked):
            found = Windows(points, levels)
            for at in zip(range(len(asked)), asked["id"].to_pylist(), quantised(matrix(asked["vector"]), levels), matrix(asked["angles"])):
                yield found, *at

    def alike(points: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        for found, i, own, anchor, seen in each(points, asked):
            best = found.best(found.labels == asked["label"][i].as_py(), anchor, seen, own, positives)
            out += [(own, *pair) for pair in zip(*(b.tolist() for b in best))]
        return _table(out, ["anchor_id", "id", "score"], [asked["id"].type, asked["id"].type, pa.int64()])

    def first(found: DataFrame, k: int, *of: str) -> DataFrame:
        order = Window.partitionBy(*of).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    chosen = first(grid.meet(anchors, alike, f"anchor_id {id_type}, id {id_type}, score long"), positives, "anchor_id")
    chosen = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))

    def between(points: pa.Table, asked: pa.Table) -> pa.Table:
        out, (low, high) = [], window
        for found, i, own, anchor, seen in each(points, asked):
            pairs = [(p["id"], p["score"]) for p in asked["positives"][i].as_py()]
            least, most = found.bounds(anchor, seen)
            wanted = np.zeros(len(least), bool)
            for _, score in pairs:
                wanted |= (100 * most >= low * score) & (100 * least <= high * score)
            ids, scores = found.scored(wanted & (found.labels != asked["label"][i].as_py()), anchor, own)
            for positive, score in pairs:
                inside = np.flatnonzero((100 * scores >= low * score) & (100 * scores <= high * score))
                inside = inside[np.lexsort((ids[inside], -scores[inside]))][:negatives]
                out += [(own, positive, score, *pair) for pair in zip(ids[inside].tolist(), scores[inside].tolist())]
        name = asked["id"].type
        return _table(out, ["anchor_id", "positive_id", "positive_score", "id", "score"], [name, name, pa.int64(), name, pa.int64()])

    found = grid.meet(anchors.join(chosen, "id"), between, f"anchor_id {id_type}, positive_id {id_type}, positive_score long, id {id_type}, score long")
    return first(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
