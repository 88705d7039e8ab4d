"""Vectors as short codes, by codebooks for each part of a vector.

Vectors are cut into equal parts.  Each part position has a codebook, and a
vector's code names the nearest entry for each of its parts.  Codebooks are
learned by Lloyd's rounds over all vectors, in whole numbers, so that the
result doesn't depend on the order in which Spark adds things up.

Parts live with the entry they belong to: rows are partitioned by (position,
entry, salt), where the salt spreads a popular entry over many owners.  In
each round owners add up the members they hold, so that only sums are
shuffled, and only the parts whose nearest entry has changed move to their
new owner.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowtide.llm.vectors import is_finite, matrix
from windowtide.sources.sinks import work_dir, write_table

# Members of an entry that one owner holds, on average, if all parts are in that entry.
MEMBERS = 1 << 14
FEWEST_SALTS = 16
# Whole components from here on could overflow the distances.
LARGEST = 1 << 27
OWNER = ["position", "entry", "salt"]


def nearest(codebooks: np.ndarray, position: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, of equal ones the first, and its squared distance.

    ``codebooks``: components by position, entry and place in the part.
    """
    best = np.zeros(len(part), np.int32)
    least = np.full(len(part), np.iinfo(np.int64).max)
    for entry in range(codebooks.shape[1]):
        distance = np.square(part - codebooks[position, entry]).sum(1)
        nearer = distance < least
        best[nearer], least[nearer] = entry, distance[nearer]
    return best, least


def learned(vectors: DataFrame, codebooks: np.ndarray, rounds: int) -> np.ndarray:
    """``codebooks`` after ``rounds`` over ``vectors`` (columns ``id``, ``whole``).

    An entry becomes the mean of its parts, rounded down; one without parts stays.
    """
    positions, _, width = codebooks.shape
    salts = max(FEWEST_SALTS, -(-vectors.count() // MEMBERS))

    def entry_of(codebooks: np.ndarray):
        def run(position: pa.Array, part: pa.Array) -> pa.Array:
            return pa.array(nearest(codebooks, position.to_numpy(), matrix(pa.chunked_array([part])).astype(np.int64))[0])
        return F.arrow_udf(run, "int")("position", "part").alias("next")

    def settled(moving: DataFrame) -> DataFrame:
        return moving.select("position", F.col("next").alias("entry"), "salt", "part").repartition(*OWNER)

    slices = F.transform(F.sequence(F.lit(0), F.lit(positions - 1)), lambda p: F.slice("whole", p * width + 1, width))
    parts = vectors.select(F.pmod(F.xxhash64("id"), F.lit(salts)).cast("int").alias("salt"), F.posexplode(slices).alias("position", "part"))
    # Each round is written over the last but one, so that plans stay short and a lost executor costs one round at most.
    folders = [work_dir(vectors.sparkSession, "members") for _ in range(2)]
    held = write_table(settled(parts.select("*", entry_of(codebooks))), folders[0])
    for turn in range(1, rounds + 1):
        sums = held.groupBy(*OWNER).agg(F.count(F.lit(1)).alias("n"), *(F.sum(F.col("part")[i]).alias(f"c{i}") for i in range(width)))
        # One row for each entry.
        totals = sums.groupBy("position", "entry").agg(F.sum("n"), *(F.sum(f"c{i}") for i in range(width))).collect()
        updated = codebooks.copy()
        for position, entry, n, *total in totals:
            updated[position, entry] = [t // n for t in total]
        if turn == rounds or np.array_equal(updated, codebooks):
            return updated
        codebooks = updated
        assigned = write_table(held.select("*", entry_of(codebooks)), folders[turn % 2], "overwrite")
        stays = F.col("next") == F.col("entry")
        held = assigned.where(stays).drop("next").union(settled(assigned.where(~stays)))
    return codebooks


def vector_codes(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6, levels: int = 4096,
                 id_col: str = "vec_id", vector_col: str = "embedding", keep: Sequence[str] = ()) -> tuple[DataFrame, np.ndarray]:
    """``id_col``, the columns ``keep``, ``code`` and ``error`` per vector, and the codebooks.

    Components ``x`` count as ``floor(levels * x)``.  Codebooks start as the
    parts of the ``size`` vectors with the smallest ids.  A code has two
    hexadecimal digits for each part; the error is the squared distance
    between the vector and what its code stands for.

    Left out are null ids, vectors that are null or empty or hold a null, NaN
    or infinity, those of another length than the smallest id's, and those
    with a whole component of ``LARGEST`` or more in size.  Repeated rows
    each have a code and a vote.  An empty table gives an empty result.
    """
    if not 0 < size <= 256:
        raise ValueError("a codebook has 1 to 256 entries")

    def scaled(x):
        return F.floor(x.cast("double") * levels).cast("int")

    # Nested, as floors of what isn't finite would fail.
    fits = F.when(is_finite(vector_col), F.forall(vector_col, lambda x: F.abs(x.cast("double") * levels) < LARGEST))
    usable = vectors.where(F.col(id_col).isNotNull() & fits & (F.size(vector_col) % parts == 0))
    shortest = usable.orderBy(id_col, vector_col).select(F.size(vector_col)).first()
    length = shortest[0] if shortest else parts
    usable = usable.where(F.size(vector_col) == length)
    whole = F.transform(vector_col, scaled).alias("whole")
    first = usable.orderBy(id_col, vector_col).limit(size).select(whole).collect()
    start = np.array([r["whole"] for r in first], np.int64).reshape(len(first), parts, length // parts).swapaxes(0, 1)
    codebooks = learned(usable.select(F.col(id_col).alias("id"), whole), start, rounds) if first else start

    def encode(rows: pa.Array) -> pa.Array:
        own = np.floor(matrix(pa.chunked_array([rows])) * levels).astype(np.int64).reshape(-1, length // parts)
        entries, errors = nearest(codebooks, np.tile(np.arange(parts), len(rows)), own)
        digits = entries.astype(np.uint8).tobytes().hex()
        codes = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(errors.reshape(-1, parts).sum(1))], ["code", "error"])

    coded = F.arrow_udf(encode, "struct<code:string,error:long>").asNondeterministic()(vector_col)
    return usable.select(id_col, *keep, coded.alias("_coded")).select(id_col, *keep, "_coded.code", "_coded.error"), codebooks
