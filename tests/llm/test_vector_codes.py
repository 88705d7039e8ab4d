"""Vector codes and hard negatives against plain versions on small made-up vectors."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from windowtide.llm import hard_negatives, queries, vector_codes


def made_up_rows(n: int, clusters: int = 8):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(0, 0.4, (clusters, 16))[rng.integers(0, clusters, n)] + rng.normal(0, 0.1, (n, 16))).astype(np.float32)
    vectors[n // 3:n // 2] = vectors[5]  # a third of all rows are copies, so ties
    vectors[7] = 0
    labels = [None if i % 31 == 30 else int(label) for i, label in enumerate(rng.integers(0, 3, n))]
    return vectors, labels


ODD = [None, [], [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
SCHEMA = "vec_id long, embedding array<float>, label int, code string, angles int"


def table(spark, vectors, labels):
    rows = [(i, v.tolist(), label, "x", 1) for i, (v, label) in enumerate(zip(vectors, labels))]
    # Odd vectors have the smallest ids, so that they would be in the first codebooks.
    return spark.createDataFrame([(-1 - i, v, 1, "x", 1) for i, v in enumerate(ODD)] + [(10**6, [1.0, 2.0], 1, "x", 1)] + rows, SCHEMA)


def plain_codes(vectors: np.ndarray, parts: int, size: int, rounds: int):
    whole = np.floor(vectors.astype(float) * 4096).astype(int).reshape(len(vectors), parts, -1)
    books = whole[:size].swapaxes(0, 1).copy()

    def assigned():
        distances = np.square(whole[:, :, None] - books[None]).sum(3)
        return distances.argmin(2), distances.min(2).sum(1)

    for _ in range(rounds):
        entries, _ = assigned()
        for p in range(parts):
            for e in range(books.shape[1]):
                members = whole[entries[:, p] == e, p]
                if len(members):
                    books[p, e] = members.sum(0) // len(members)
    entries, errors = assigned()
    return books, {i: ("".join(f"{e:02x}" for e in row), int(error)) for i, (row, error) in enumerate(zip(entries, errors))}


@pytest.mark.parametrize("n, rounds", [(900, 6), (900, 1), (900, 0), (5, 6)])
def test_codes_equal_plain_version(spark, n, rounds):
    vectors, labels = made_up_rows(900)
    books, expected = plain_codes(vectors[:n], 4, 16, rounds)
    coded, codebooks = vector_codes.vector_codes(table(spark, vectors[:n], labels), parts=4, rounds=rounds)
    assert np.array_equal(books, codebooks)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == expected


def test_codes_of_the_stored_vectors(spark, tmp_path):
    vectors, labels = made_up_rows(300)
    table(spark, vectors, labels).write.parquet(str(tmp_path / "embeddings.parquet"))
    books, expected = plain_codes(vectors, 8, 16, 6)
    lost = Counter()
    for i, label in enumerate(labels):
        lost[label] += expected[i][1]
    digest = sha256(",".join(str(x) for p in books for e in p for x in e).encode()).hexdigest()
    found = {r["vec_id"]: tuple(r)[1:] for r in queries.embedding_codes(spark, str(tmp_path)).collect()}
    assert found == {i: (*expected[i], lost[labels[i]], digest) for i in range(300)}


def test_no_vectors_to_code(spark):
    coded, codebooks = vector_codes.vector_codes(table(spark, *made_up_rows(20)).where("vec_id < 0"))
    assert coded.count() == 0 and codebooks.size == 0


def plain_negatives(vectors: np.ndarray, labels: list, step: int) -> list[tuple]:
    ids = np.array([i for i, label in enumerate(labels) if label is not None])
    whole, own = np.floor(vectors[ids].astype(float) * 256), np.array([labels[i] for i in ids])
    out = []
    for a in np.flatnonzero(ids % step == 0):
        scores = (whole @ whole[a]).astype(int)
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if own[i] == own[a]][:5]:
            hard = [i for i in order if own[i] != own[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            out += [(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(hard, 1)]
    return out


def test_hard_negatives_equal_plain_version(spark):
    vectors, labels = made_up_rows(900)
    rows = table(spark, vectors, labels)
    found = hard_negatives.hard_negatives(rows, F.col("vec_id") % 7 == 0).collect()
    expected = plain_negatives(vectors, labels, 7)
    assert Counter(map(tuple, found)) == Counter(expected) and len(expected) > 500
    assert hard_negatives.hard_negatives(rows.limit(0), F.col("vec_id") % 7 == 0).count() == 0


def test_bounds_hold_and_skip_windows(spark):
    vectors, labels = made_up_rows(900)
    points = table(spark, vectors, labels).where("vec_id >= 0 and vec_id < 1000 and label is not null").toPandas()
    whole = np.floor(np.stack(points["embedding"]).astype(float) * 256)
    seen = hard_negatives.angles(whole, whole[:20]).astype(np.float32)

    block = hard_negatives.Windows(pa.table({"id": points["vec_id"], "label": points["label"], "vector": list(points["embedding"]), "angles": list(seen)}), 256)
    skipped = 0
    for anchor, own in zip(whole[::9], seen[::9]):
        low, high = block.bounds(anchor, own)
        scores = block.vectors @ anchor
        windows = np.repeat(np.arange(len(low)), block.sizes)
        assert (low[windows] <= scores).all() and (scores <= high[windows]).all()
        skipped += (high < 0.5 * anchor @ anchor).mean()
    assert skipped / len(whole[::9]) > 0.3
