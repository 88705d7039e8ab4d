"""Near-duplicate documents: those that share most of their word shingles.

Words are lower-cased (A-Z) and split at ASCII white space; a document's set
holds its distinct runs of five words.  Two documents are linked when their
sets' intersection is at least ``SIMILARITY`` of the union, and groups are the
connected components of the links.

1. Each set is reduced to a MinHash signature.  Documents with equal sets
   become one class, and only its smallest id goes on.
2. Classes are posted under each (coordinate, value) of their signature.
   Values that no other class has are dropped; a class left with fewer than
   ``MATCHES`` can't reach the match threshold and is skipped.
3. Of a class's remaining values only the rarest are merged, all but
   ``MATCHES - 1``: two classes that agree on ``MATCHES`` coordinates meet in
   at least one of these lists.  In each list, collisions are counted over the
   whole signature, and pairs at or above the threshold are kept.  Lists over
   ``LONG_LIST`` are not counted; all their classes stay together instead,
   which loses nothing.
4. The components of these pairs are cells, small groups that hold every
   candidate link.  Each cell's texts are read once and all links in it are
   found on the full sets; texts in no cell are hardly ever shuffled.  A cell too large for one task is split by set
   size, since linked sets have similar sizes, and then into pairs of blocks.

Two documents of exactly the least similarity agree on fewer than 22 of 48
coordinates with a chance of about 4 in a million; that is all that can be lost.
"""

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowtide.llm.components import connected_components
from windowtide.sources.sinks import work_dir, write_table

SHINGLE_WORDS = 5
SIMILARITY = (3, 4)
COORDINATES = 48
MATCHES = 22
LONG_LIST = 256
# Bytes from which words are hashed one by one; a multiple of eight.
LONG_WORD = 32
# Shingles whose sets one task compares at once.
CELL_SHINGLES = 1 << 20
# Bits of the filter that spares texts without candidates a shuffle: for each id, and in all (8 MB).
ID_BITS = 16
FILTER_BITS = 1 << 26

_MULTIPLIERS = np.random.default_rng(20).integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
_HALF = np.uint64(32)
# A-Z in lower case, all white space as spaces.
_PLAIN = bytes(32 if chr(c) in "\t\n\v\f\r" else c for c in range(256)).lower()
_SPACES = np.uint64(0x2020202020202020)
# Bits of a block of eight bytes beyond a word's last 0 to 8 bytes.
_BEYOND = np.arange(64, -1, -8).astype(np.uint64)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, in order, all words at once."""
    data = b" " + text.encode().translate(_PLAIN) + b" " * LONG_WORD
    space = np.frombuffer(data, np.uint8) == 32
    edges = np.nonzero(space[1:] != space[:-1])[0] + 1
    starts = edges[::2]
    lengths = edges[1::2] - starts
    # The eight bytes from each position on.
    eights = np.ndarray(len(data) - 7, "V8", data, strides=(1,))
    hashed, longer = np.zeros(len(starts), np.uint64), slice(None)
    for at in range(0, LONG_WORD, 8):
        if at:
            longer = np.nonzero(lengths > at)[0]
            if not len(longer):
                return hashed
        # No byte of a word is zero after this, so what fills it up is told from it.
        block = eights[starts[longer] + at].view("<u8") ^ _SPACES
        block <<= _BEYOND[np.minimum(lengths[longer] - at, 8)]
        block += hashed[longer]
        block *= _MIX[0]
        block ^= block >> _HALF
        hashed[longer] = block
    for i in np.nonzero(lengths > LONG_WORD)[0]:
        hashed[i] = xxhash.xxh64_intdigest(data[starts[i]:starts[i] + lengths[i]])
    return hashed


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct 64-bit hashes of ``text``'s shingles.

    Fewer than five words make one shingle; no words, none.
    """
    hashed = word_hashes(text or "")
    if not len(hashed):
        return hashed
    width = min(SHINGLE_WORDS, len(hashed))
    n = len(hashed) - width + 1
    out = hashed[:n].copy()
    for i in range(1, width):
        out ^= out >> _HALF
        out *= _MIX[0]
        out += hashed[i:n + i]
    out ^= out >> _HALF
    out *= _MIX[1]
    out ^= out >> _HALF
    # np.unique takes many times as long.
    out.sort()
    return out[np.concatenate([[True], out[1:] != out[:-1]])]


def signature(values: np.ndarray) -> np.ndarray:
    """The least value of each coordinate's hash function over a set, 32 bits each."""
    best = np.full(COORDINATES, np.uint64(0xFFFFFFFFFFFFFFFF))
    for at in range(0, len(values), 1 << 14):
        np.minimum(best, (values[at:at + (1 << 14)] * _MULTIPLIERS[:, None]).min(1), out=best)
    return (best >> _HALF).astype(np.uint32)


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``size`` of the set, its ``digest``, ``signature`` and ``brief``, a byte per coordinate."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signed = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py())
                sizes.append(len(found))
                digests.append(blake2b(found.tobytes(), digest_size=16).digest())
                signed.append(signature(found))
            flat = np.concatenate(signed) if signed else np.zeros(0, np.uint32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(signed) + 1, dtype=np.int32) * COORDINATES, pa.array(flat.view(np.int32))),
                pa.array([s.astype(np.uint8).tobytes() for s in signed], pa.binary()),
            ], ["id", "size", "digest", "signature", "brief"])

    return docs.select(id_col, text_col).mapInArrow(
        sign, f"id {id_type}, size long, digest binary, signature array<int>, brief binary")


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches over the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        if np.array_equal(root[a], low) and np.array_equal(root[b], low):
            return root
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]


def _agreeing(key: np.ndarray, brief: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with equal ``key`` (sorted) whose signatures agree on MATCHES coordinates."""
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    lengths = np.diff(np.append(starts, len(key)))
    left, right = [], []
    for length in np.unique(lengths[lengths > 1]):
        i, j = np.triu_indices(length, 1)
        lists = starts[lengths == length]
        step = max(1, (1 << 19) // len(i))
        for at in range(0, len(lists), step):
            a = (lists[at:at + step, None] + i).ravel()
            b = (lists[at:at + step, None] + j).ravel()
            kept = (brief[a] == brief[b]).sum(1) >= MATCHES
            left.append(a[kept])
            right.append(b[kept])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _merge_lists(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that connect the same classes as the agreeing pairs of each list; rows come in order of ``key``."""
    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        brief = np.frombuffer(b"".join(rows["brief"]), np.uint8).reshape(-1, COORDINATES)
        a, b = _agreeing(rows["key"].to_numpy(), brief)
        ids, node = np.unique(rows["id"].to_numpy(), return_inverse=True)
        root = _roots(len(ids), node[a], node[b])
        hung = np.flatnonzero(root != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[hung], "b": ids[root[hung]]})

    rest = None
    for part in parts:
        rows = part if rest is None else pd.concat([rest, part], ignore_index=True)
        if not len(rows):
            continue
        # The last list may go on in the next part.
        ended = int(np.searchsorted(rows["key"].to_numpy(), rows["key"].iloc[-1]))
        rest = rows.iloc[ended:]
        if ended:
            yield linked(rows.iloc[:ended])
    if rest is not None:
        yield linked(rest)


def candidate_links(classes: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all classes whose signatures agree on MATCHES coordinates."""
    posted = classes.select("id", F.posexplode("signature").alias("at", "value")).select(
        "id", F.shiftleft(F.col("at").cast("long"), 32).bitwiseOR(F.col("value").bitwiseAND(F.lit(0xFFFFFFFF))).alias("key"))
    shared = posted.groupBy("key").agg(F.count(F.lit(1)).alias("length"), F.min("id").alias("first")).where("length > 1")
    held = posted.join(shared, "key").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("length", "key", "first"))).alias("held"))
    merged = held.where(F.size("held") >= MATCHES).select(
        "id", F.inline(F.slice("held", F.lit(1), F.size("held") - (MATCHES - 1))))
    merged = write_table(merged, work_dir(classes.sparkSession, "postings"))
    id_type = classes.schema["id"].dataType.simpleString()
    short = merged.where(F.col("length") <= LONG_LIST).select("id", "key").join(classes.select("id", "brief"), "id")
    counted = short.repartition("key").sortWithinPartitions("key").mapInPandas(_merge_lists, f"a {id_type}, b {id_type}")
    return counted.union(merged.where(F.col("length") > LONG_LIST).select("id", "first"))


def confirmed_links(texts: list[str]) -> list[tuple[int, int]]:
    """Links that connect the same ``texts``, none of them without words, as all their true links do."""
    part, whole = SIMILARITY
    sets = [shingles(t) for t in texts]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    # Shingles by number, one document after the other.
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(int(flat.max()) + 1, np.uint8)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        own = flat[ends[i] - sizes[i]:ends[i]]
        held[own] = 1
        common = np.add.reduceat(held[flat[ends[i]:]], ends[i:-1] - ends[i], dtype=np.int64)
        held[own] = 0
        others = i + 1 + np.flatnonzero(common * whole >= (sizes[i] + sizes[i + 1:] - common) * part)
        # One link to each group that isn't this one's.
        groups, first = np.unique(group[others], return_index=True)
        new = groups != group[i]
        if new.any():
            links += [(i, int(j)) for j in others[first[new]]]
            joined = np.append(groups, group[i])
            group[np.isin(group, joined)] = joined.min()
    return links


def _tasks(members: DataFrame) -> DataFrame:
    """``members`` (``id``, ``size``, ``cell``) with ``cell, band, i, j``, the tasks that compare each with all it may be linked to."""
    part, whole = SIMILARITY
    weights = members.groupBy("cell").agg(F.sum("size").alias("weight"))
    weighed = members.join(weights, "cell")
    small = weighed.where(F.col("weight") <= CELL_SHINGLES).select(
        "id", "cell", F.lit(-1).alias("band"), F.lit(0).alias("i"), F.lit(0).alias("j"))
    # Linked sets are in the same band of sizes or in neighbouring ones.
    band = F.floor(F.log("size") / F.lit(math.log(whole / part))).cast("int")
    banded = weighed.where(F.col("weight") > CELL_SHINGLES).select("id", "size", "cell", F.explode(F.array(band, band - 1)).alias("band"))
    blocks = banded.groupBy("cell", "band").agg(F.ceil(F.sum("size") * 2 / CELL_SHINGLES).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    large = banded.join(blocks, ["cell", "band"]).select(
        "id", "cell", "band", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    ).select("id", "cell", "band", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
    return small.union(large)


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """All ``rows`` whose ``id`` is in ``ids``, and few others.

    Every task holds a bitmap of the hashed ids, so nothing is shuffled.  It
    has a largest size; with more ids than fit it well, more others pass.
    """
    bits = min(FILTER_BITS, ID_BITS * ids.count() + 1)
    mark = F.pmod(F.xxhash64("id"), F.lit(bits)) + 1
    bucket, at = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    bitmaps = ids.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(at).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("bucket", bucket).join(F.broadcast(bitmaps), "bucket")
    return marked.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id``, the smallest id in the document's group, per row of ``docs``.

    Null and empty texts and those of white space only have no shingles and
    are linked with nothing.  Ids must be unique and not null; other columns
    of ``docs`` play no part.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    signed = write_table(signatures(docs, id_col, text_col), work_dir(spark, "signatures"))
    copies = signed.where("size > 0").groupBy("digest").agg(
        F.min(F.struct("id", "size", "signature", "brief")).alias("least"), F.count(F.lit(1)).alias("copies"))
    classes = write_table(copies.select("least.*", "digest", "copies"), work_dir(spark, "classes"))
    cells = connected_components(candidate_links(classes))
    members = cells.select(F.col("node").alias("id"), F.col("component").alias("cell")).join(classes.select("id", "size"), "id")
    # Read several times below.
    members = write_table(members, work_dir(spark, "members"))
    id_type = signed.schema["id"].dataType.simpleString()

    # Most groups are small: an Arrow table takes far less time for each than a pandas one.
    def confirm(part: pa.Table) -> pa.Table:
        links = np.array(confirmed_links(part["text"].to_pylist()), np.int64).reshape(-1, 2)
        return pa.table({"a": part["id"].take(links[:, 0]), "b": part["id"].take(links[:, 1])})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    links = _tasks(members).join(likely_among(texts, members), "id").groupBy("cell", "band", "i", "j").applyInArrow(confirm, f"a {id_type}, b {id_type}")
    groups = connected_components(links)
    first = classes.where("copies > 1").select("digest", F.col("id").alias("first"))
    return (
        signed.select("id", "size", "digest").join(first, "digest", "left")
        .withColumn("node", F.coalesce("first", "id"))
        .join(groups, "node", "left")
        .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "node").alias("component_id"))
    )
