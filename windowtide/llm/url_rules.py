"""URL filters: allow and block rules for hosts, their subdomains and paths.

Hosts are compared by a key that has their labels in reverse, each with a dot
behind it (``org.example.``).  The keys of a host and all its subdomains start
alike, so they are one interval of the sorted keys, and the intervals of two
rules are either nested or apart.  URLs and rules are cut into ranges of keys
and sorted together; one sweep over a range keeps the rules whose interval it
is in on a stack and holds nothing else.

A host with very many pages is spread over several ranges, by a hash of its
pages.  A rule is copied to each range that its interval reaches.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"

# URLs in a range, on average, unless that needs more than the most ranges; a range is swept without holding it.
RANGE_ROWS = 1 << 16
MOST_RANGES = 1 << 12
# URLs sampled for each range, to find where to cut.
SAMPLED = 16
# Characters of a key by which ranges are cut.
CUT_CHARS = 64


def host_of(url: Column) -> Column:
    """From behind the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(_after_scheme(url, r"^([^/?#]*)"), letters, letters.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return _after_scheme(url, r"^[^/?#]*([^?#]*)")


def _after_scheme(url: Column, pattern: str) -> Column:
    at = F.locate("://", url)
    return F.coalesce(F.when(at > 0, F.regexp_extract(F.substr(url, at + 3), pattern, 1)), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse, each with a dot behind it; empty for an empty host."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


class Stack:
    """The rules whose interval the sweep is in: hosts inside of each other, with the paths of each."""

    def __init__(self):
        # Per host its key and, by length, its paths with their verdicts.
        self._hosts: list[tuple[str, dict[int, dict[str, str]]]] = []

    def reach(self, key: str) -> None:
        """Leaves the intervals that end before ``key``."""
        while self._hosts and not key.startswith(self._hosts[-1][0]):
            self._hosts.pop()

    def add(self, key: str, path: str, verdict: str) -> None:
        self.reach(key)
        if not self._hosts or self._hosts[-1][0] != key:
            self._hosts.append((key, {}))
        self._hosts[-1][1].setdefault(len(path), {})[path] = verdict

    def longest(self, path: str) -> tuple[str, str, str] | None:
        """Key, path and verdict of the longest rule that fits a URL at the place reached."""
        best = None
        for key, paths in self._hosts:
            fitting = next((size for size in sorted(paths, reverse=True) if path[:size] in paths[size]), None)
            if fitting is not None and (best is None or len(key) + fitting >= len(best[0]) + len(best[1])):
                best = key, path[:fitting], paths[fitting][path[:fitting]]
        return best


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judges URLs; they come with the rules, by range and key, and each rule before the URLs at its key."""
    stack, current = Stack(), None
    for batch in batches:
        part, key, is_url, path, verdict = (batch.column(c).to_pylist() for c in ("range", "key", "is_url", "path", "verdict"))
        rules, verdicts, urls = [], [], []
        for i, url in enumerate(is_url):
            if part[i] != current:
                stack, current = Stack(), part[i]
            if not url:
                stack.add(key[i], path[i], verdict[i])
                continue
            stack.reach(key[i])
            found = stack.longest(path[i])
            urls.append(i)
            rules.append(found and ".".join(reversed(found[0][:-1].split("."))) + found[1])
            verdicts.append(found and found[2])
        kept = batch.take(pa.array(urls, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [kept.column("id"), kept.column("host"), kept.column("path"), pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
            ["id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col, host, path, rule, verdict`` for each row of ``pages``.

    ``rules`` has the columns ``rule`` (a host, then a path from its first
    ``/`` on) and ``verdict``.  A rule fits its host and all subdomains, if the
    URL's path starts with the rule's.  The longest rule wins, of equally long
    ones that of the longer host, and of repeated ones ``block``.  Without a
    rule, ``rule`` is null and ``default`` is the verdict.

    Null URLs and those without ``://`` have an empty host and path, which no
    rule fits.  Repeated rows each get a verdict; other columns of ``pages``
    play no part.  Empty tables of pages or rules are fine.
    """
    urls = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    urls = urls.select("*", host_key(F.col("host")).alias("key"), F.xxhash64("id", "path").alias("salt"))
    ranges = min(MOST_RANGES, max(-(-pages.count() // RANGE_ROWS), 3 * pages.sparkSession.sparkContext.defaultParallelism))
    sample = urls.select(F.substring("key", 1, CUT_CHARS), "salt").orderBy(F.xxhash64("salt"), "salt").limit(SAMPLED * ranges).collect()
    cuts = sorted(map(tuple, sample))[SAMPLED::SAMPLED]

    def range_of(key: pa.Array, salt: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts, (k[:CUT_CHARS], s)) for k, s in zip(key.to_pylist(), salt.to_pylist())], pa.int32())

    def ranges_of(key: pa.Array) -> pa.Array:
        """All ranges with keys that start with a rule's."""
        reached = []
        for k in (k[:CUT_CHARS] for k in key.to_pylist()):
            first, last = bisect_right(cuts, (k,)), bisect_right(cuts, k, key=lambda cut: cut[0][:len(k)])
            reached.append(list(range(first, last + 1)))
        return pa.array(reached, pa.list_(pa.int32()))

    host, path = F.regexp_extract("rule", r"^([^/]*)", 1), F.regexp_extract("rule", r"(?s)^[^/]*(.*)", 1)
    known = rules.where("rule != '' and verdict is not null").select(host_key(F.lower(host)).alias("key"), path.alias("path"), "verdict")
    known = known.where("key != ''").select(
        F.explode(F.arrow_udf(ranges_of, "array<int>")("key")).alias("range"), "key", F.lit(False).alias("is_url"), "path", "verdict")
    marked = urls.select(F.arrow_udf(range_of, "int")("key", "salt").alias("range"), "key", F.lit(True).alias("is_url"), "path", "id", "host")
    id_type = urls.schema["id"].dataType.simpleString()
    return (
        marked.unionByName(known, allowMissingColumns=True)
        .repartition("range").sortWithinPartitions("range", "key", "is_url", "verdict")
        .mapInArrow(_sweep, f"id {id_type}, host string, path string, rule string, verdict string")
        .select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
    )
