"""Sharding, packing, near-duplicates and vector searches against plain versions on small made-up rows."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from windowtide.llm import near_duplicates, packing, pivot_index, queries, sharding, top_scores
from windowtide.llm.components import connected_components


def made_up_texts(seed: int, n: int) -> list[str | None]:
    """Texts with copies, near copies in a chain, a shared passage and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=30)
    out: list[str | None] = [None, "", "  \t", "one two", "One  TWO", "a b c d e"]
    base = rng.choices(words, k=60)
    while len(out) < n:
        kind = rng.random()
        if kind < 0.2:
            out.append(rng.choice(out))
        elif kind < 0.5:
            base = list(base)
            base[rng.randrange(len(base))] = rng.choice(words)
            out.append(" ".join(base))
        elif kind < 0.7:
            out.append(" ".join(passage + rng.choices(words, k=rng.randint(1, 30))))
        else:
            out.append(" ".join(rng.choices(words, k=rng.randint(1, 80))))
    return out


def plain_groups(texts: list[str | None]) -> list[int]:
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 4 * len(a & b) >= 3 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("limits", [{}, {"LONG_LIST": 3, "CELL_SHINGLES": 600}])
def test_near_duplicates(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(near_duplicates, name, value)
    texts = made_up_texts(4, 260)
    docs = spark.createDataFrame([(i, t, -i, "x") for i, t in enumerate(texts)], "doc_id long, text string, size int, digest string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [found[i] for i in range(len(texts))] == plain_groups(texts)
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_words_are_told_apart_whatever_their_length():
    odd = [c * n for c in ("a", "b", "\0", "`", "é", "語") for n in (*range(1, 12), 15, 16, 17, 31, 32, 33, 70)]
    odd += [w + end for w in ("a", "a" * 7, "a" * 8, "a" * 31, "a" * 32) for end in ("\0", "\x1f", "\x85", "\u00a0b")]
    hashed = near_duplicates.word_hashes("\t".join(odd))
    assert len(hashed) == len(odd)
    assert len(set(hashed.tolist())) == len(set(odd))
    assert near_duplicates.word_hashes(" \r\n\v\f" + " \n ".join(odd).replace("a", "A") + "\t").tolist() == hashed.tolist()
    assert [len(near_duplicates.shingles(t)) for t in (None, "", " \n", "a", "a b c d", "a b c d e", "a " * 9, "a b c " * 9)] == [0, 0, 0, 1, 1, 1, 1, 3]


def test_only_long_words_are_hashed_one_by_one(monkeypatch):
    hashed = []

    def counted(word):
        hashed.append(word)
        return len(word)

    monkeypatch.setattr(near_duplicates.xxhash, "xxh64_intdigest", counted)
    assert len(near_duplicates.shingles(" ".join(["long" * 20, *(f"new{i}" for i in range(1000))]))) == 997
    assert hashed == [b"long" * 20]


@pytest.mark.parametrize("bits", [near_duplicates.FILTER_BITS, 1000])
def test_texts_without_candidates_are_left_out_before_the_shuffle(spark, monkeypatch, bits):
    monkeypatch.setattr(near_duplicates, "FILTER_BITS", bits)
    texts = spark.range(100_000).select("id", F.lit("text").alias("text"))
    ids = spark.range(0, 100_000, 20)
    found = near_duplicates.likely_among(texts, ids)
    assert found.columns == ["id", "text"]
    passed = {r["id"] for r in found.collect()}
    assert passed >= set(range(0, 100_000, 20))
    if bits > 1000:
        assert len(passed) < 12_500
    assert near_duplicates.likely_among(texts, ids.limit(0)).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, i) for i in range(60, 90)] + [(7, 7), (None, 3), (61, 50)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 1 for i in range(1, 41)} | {i: 50 for i in [50, *range(60, 90)]}


def test_shards(spark):
    texts = made_up_texts(9, 900) + ["the same text"] * 300
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = sharding.shard_by_bytes(docs, 4).collect()
    slots, loads, shards = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text.encode()))
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
        shards[text].add(r["shard"])
    assert len(rows) == len(texts) and all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(loads) == 4 and max(loads.values()) - min(loads.values()) < 0.05 * sum(loads.values())
    assert sharding.shard_by_bytes(docs.limit(0), 4).count() == 0


def test_smallest_capacity():
    cuts = sharding.smallest_capacity_cuts({i: 1 for i in range(640)} | {999: 5000}, 5)
    assert [sum(s == i for u, s in cuts.items() if u != 999) for i in range(5)] == [0, 160, 160, 160, 160]
    assert cuts[999] == 0
    light = {i: s for i, s in enumerate([3, 4, 2, 5, 1, 6] * 20)}
    loads = [sum(light[u] for u, s in sharding.smallest_capacity_cuts(light, 3).items() if s == i) for i in range(3)]
    assert sum(loads) == 420 and max(loads) <= 143


def test_best_fit():
    bins, offsets = packing.best_fit([6, 5, 4, 3, 2], ["a", "b", "a", "c", None], [None, 1, 1, None, 1], 10)
    # 4 may join neither 6 (source a) nor 5 (cluster 1); 3 goes where it leaves least; 2 is of cluster 1 too.
    assert (bins, offsets) == ([0, 1, 2, 0, 3], [0, 0, 0, 6, 0])


def test_packing(spark):
    texts = made_up_texts(2, 400)
    docs = spark.createDataFrame([(i, t, "hot" if i % 3 else str(i % 7), 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, bin int")
    rows = packing.pack(docs, F.length("text"), F.col("source"), F.col("text"), 150, group_rows=100).collect()
    held, bins = defaultdict(int), defaultdict(list)
    for r in rows:
        held[r["doc_id"]] += r["length"]
        bins[r["bin"]].append(r)
    assert held == {i: len(t) for i, t in enumerate(texts) if t}
    for pieces in bins.values():
        pieces.sort(key=lambda r: r["bin_offset"])
        assert [r["bin_offset"] for r in pieces] == [sum(p["length"] for p in pieces[:i]) for i in range(len(pieces))]
        assert sum(r["length"] for r in pieces) <= 150
        sources = ["hot" if r["doc_id"] % 3 else r["doc_id"] % 3 * 7 + r["doc_id"] % 7 for r in pieces]
        assert len(set(sources)) == len(sources)
    assert packing.pack(docs.limit(0), F.length("text"), F.col("source"), F.col("text"), 150).count() == 0


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    # Made-up texts of 60 words: near copies by one word, from a source each; and texts without words.
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join([*words[:-1], f"end{i}"]) for i in range(6)] + [" ".join(f"x{i}y{j}" for j in range(60)) for i in range(6)] + ["", None]
    rows = [(i, t, f"source {i}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    bins = {r["doc_id"]: r["bin"] for r in queries.documents_in_sequences(spark, str(tmp_path)).collect()}
    assert len(bins) == len(texts) and len({bins[i] for i in range(6)}) == 6
    assert bins[12] != bins[13] and len(set(bins.values())) == 6


def made_up_vectors(spark, n: int):
    rng = np.random.default_rng(6)
    vectors = rng.normal(0, 0.3, (n, 16)).astype(np.float32)
    vectors[n // 2:n // 2 + 60] = vectors[3]  # copies, so ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(n, None, 1), (n + 1, [], 1), (n + 2, [float("nan")] * 16, 1), (n + 3, [None] * 16, 1), (n + 4, [1.0, 2.0], 1)]
    return vectors.astype(float), spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")


def plain_top(vectors: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    scores = vectors @ vectors[query]
    order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != query][:k]
    return [(int(i), scores[i]) for i in order]


def test_exact_top_scores(spark):
    vectors, table = made_up_vectors(spark, 1500)
    whole = np.floor(vectors * 256)
    found = defaultdict(list)
    for r in top_scores.top_scores(table, table.where("vec_id % 50 = 3"), 7).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["id"], r["score"]))
    assert found == {q: plain_top(whole, q, 7) for q in range(3, 1500, 50)}
    few = table.where("vec_id < 4")
    assert top_scores.top_scores(few, few, 7).count() == 12
    assert top_scores.top_scores(few.limit(0), few, 7).count() == 0


def test_nearest_vectors(spark):
    vectors, table = made_up_vectors(spark, 1500)
    found = defaultdict(list)
    for r in pivot_index.nearest_vectors(table, table.where("vec_id % 20 = 3"), 10).orderBy("query_id", "rank").collect():
        assert r["score"] == pytest.approx(vectors[r["query_id"]] @ vectors[r["id"]], abs=1e-12)
        found[r["query_id"]].append(r["id"])
    right = [len(set(found[q]) & {i for i, _ in plain_top(vectors, q, 10)}) / 10 for q in range(3, 1500, 20)]
    assert np.mean(right) >= 0.9 and found[3] == [i for i, _ in plain_top(vectors, 3, 10)]
    few = table.where("vec_id < 4")
    assert pivot_index.nearest_vectors(few, few, 10).count() == 12
    assert pivot_index.nearest_vectors(few.limit(0), few, 10).count() == 0


def test_footrule_of_orders():
    rng = np.random.default_rng(2)
    vectors, pivots = rng.normal(size=(40, 8)), rng.normal(size=(12, 8))
    segment, orders = pivot_index.Segment(vectors, pivots, 5), pivot_index.pivot_orders(vectors, pivots, 5).tolist()
    place = [{p: i for i, p in enumerate(o)} for o in orders]
    plain = [sum(abs(place[0].get(p, 5) - x.get(p, 5)) for p in range(12)) for x in place]
    assert segment.footrules(np.array(orders[0])).tolist() == plain
