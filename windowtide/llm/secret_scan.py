"""Credentials in texts, found through a trigram index over the rules.

A rule is a regular expression.  Most hold some fixed text, and so every match
contains certain trigrams: :func:`trigram_query` derives them as clauses, each
a choice of trigram sets.  Each Arrow batch of texts is a segment with its own
inverted index, from the trigrams that the rules ask for to the texts that
hold them.  A rule's postings are united and intersected as its query says, and only
the texts left are searched with the expression itself.  A rule without
mandatory trigrams (a bare run of hex digits) searches every text.

The index ignores ASCII case, so it can only name too many texts, never too
few.  Positions count code points; ends are exclusive.
"""

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from re import _constants as op
from re import _parser as parser

SPANS = "array<struct<start:int,kind:string,end:int>>"

# Alternatives that a stretch of fixed text may have before it is closed.
MOST_ALTERNATIVES = 64
# Bytes that are indexed at once; bounds the memory of the index.
SLICE = 1 << 22


@dataclass(frozen=True)
class Rule:
    """``pattern``'s leftmost matches that don't overlap, less those whose
    ``group`` is shorter than ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Keys that are assigned a value, cloud access keys and long hex strings.
BASE_RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Every longest run of 24 or more: what [0-9a-f]+ matches, less the short ones.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Formats that public services and tools give their credentials.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def _trigrams(text: str) -> frozenset[bytes]:
    raw = text.lower().encode()
    return frozenset(raw[i:i + 3] for i in range(len(raw) - 2))


def trigram_query(pattern: str) -> list[frozenset[frozenset[bytes]]]:
    """Clauses that every text with a match meets: of each clause, the text
    holds all trigrams of at least one set.  Empty: nothing is mandatory."""
    clauses: list[frozenset[frozenset[bytes]]] = []

    def close(texts: set[str]) -> set[str]:
        sets = frozenset(_trigrams(t) for t in texts)
        if frozenset() not in sets:
            clauses.append(sets)
        return {""}

    def walk(items, texts: set[str]) -> set[str]:
        """The fixed texts that may end at this point, after ``items``."""
        for kind, value in items:
            choices = fixed([(kind, value)])
            if choices is not None and len(choices) * len(texts) <= MOST_ALTERNATIVES:
                texts = {a + b for a in texts for b in choices}
                continue
            texts = close(texts)
            if kind is op.SUBPATTERN:
                texts = close(walk(value[-1], texts))
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
                texts = close(walk(value[2], texts))
        return texts

    def fixed(items) -> set[str] | None:
        """All texts that ``items`` match, if they are few."""
        texts = {""}
        for kind, value in items:
            if kind is op.LITERAL:
                more = {chr(value)}
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                more = {chr(v) for _, v in value}
            elif kind is op.SUBPATTERN:
                more = fixed(value[-1])
            elif kind is op.BRANCH:
                parts = [fixed(part) for part in value[1]]
                more = None if None in parts else set().union(*parts)
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] is not op.MAXREPEAT and value[1] <= 4:
                one = fixed(value[2])
                more = None
                if one is not None and len(one) ** value[1] <= MOST_ALTERNATIVES:
                    more, run = set(), {""}
                    for n in range(value[1] + 1):
                        more |= run if n >= value[0] else set()
                        run = {a + b for a in run for b in one}
            else:
                more = None
            if more is None or len(more) * len(texts) > MOST_ALTERNATIVES:
                return None
            texts = {a + b for a in texts for b in more}
        return texts

    close(walk(parser.parse(pattern), {""}))
    return clauses


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts, with the end of the last."""
    wide = pa.types.is_large_string(texts.type)
    starts = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
    return data, starts.astype(np.int64) - int(starts[0])


def _code(trigram: bytes) -> int:
    return trigram[0] << 16 | trigram[1] << 8 | trigram[2]


class TrigramIndex:
    """Postings of the ``wanted`` trigrams over a batch of texts."""

    _lower = np.frombuffer(bytes(range(256)).lower(), np.uint8)

    def __init__(self, texts: pa.Array, wanted: np.ndarray):
        """``wanted``: a flag for each of the 2**24 trigram codes."""
        data, starts = _bytes_of(texts)
        self.size, codes, owners = len(texts), [], []
        for at in range(0, max(0, len(data) - 2), SLICE):
            part = self._lower[data[at:at + SLICE + 2]].astype(np.uint32)
            code = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
            found = np.flatnonzero(wanted[code])
            codes.append(code[found])
            owners.append(np.searchsorted(starts, found + at, "right") - 1)
        pairs = np.unique(np.concatenate(codes).astype(np.int64) << 32 | np.concatenate(owners)) if codes else np.zeros(0, np.int64)
        self._codes, self._owners = pairs >> 32, pairs & 0xFFFFFFFF

    def postings(self, trigram: bytes) -> np.ndarray:
        """Numbers of the texts that hold ``trigram``."""
        low, high = np.searchsorted(self._codes, [_code(trigram), _code(trigram) + 1])
        return self._owners[low:high]

    def candidates(self, query: list[frozenset[frozenset[bytes]]]) -> np.ndarray:
        """Numbers of the texts that meet every clause."""
        left = np.ones(self.size, bool)
        for clause in query:
            held = np.zeros(self.size, bool)
            for trigrams in clause:
                all_held = np.ones(self.size, bool)
                for trigram in trigrams:
                    here = np.zeros(self.size, bool)
                    here[self.postings(trigram)] = True
                    all_held &= here
                held |= all_held
            left &= held
        return np.flatnonzero(left)


@lru_cache(maxsize=8)
def _compiled(rules: tuple[Rule, ...]):
    queries = [trigram_query(rule.pattern) for rule in rules]
    wanted = np.zeros(1 << 24, bool)
    for query in queries:
        for trigram in (t for clause in query for trigrams in clause for t in trigrams):
            wanted[_code(trigram)] = True
    return [(rule, re.compile(rule.pattern), query) for rule, query in zip(rules, queries)], wanted


def scan(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, str, int]]]:
    """For each text its ``(start, kind, end)``, by start and then in the order of the rules."""
    texts = texts.fill_null("")
    compiled, wanted = _compiled(rules)
    index = TrigramIndex(texts, wanted)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for number, (rule, expression, query) in enumerate(compiled):
        for i in index.candidates(query):
            for match in expression.finditer(texts[int(i)].as_py()):
                if match.end(rule.group) - match.start(rule.group) >= rule.least:
                    found[i].append((match.start(), number, match.end()))
    return [[(start, rules[number].kind, end) for start, number, end in sorted(spans)] for spans in found]


def redact(text: str, spans: list[tuple[int, str, int]]) -> str:
    """``text`` with every stretch of touching or overlapping spans replaced by its first kind in brackets."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The spans of ``text`` as an array; empty for a null, empty or clean text."""
    def find(texts: pa.Array) -> pa.Array:
        rows = [[{"start": s, "kind": k, "end": e} for s, k, e in spans] for spans in scan(texts, rules)]
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])))

    return F.arrow_udf(find, SPANS).asNondeterministic()(text)


def redacted(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``text`` without its secrets; null stays null."""
    def replace(texts: pa.Array) -> pa.Array:
        spans = scan(texts, rules)
        return pa.array([t.as_py() if not s else redact(t.as_py(), s) for t, s in zip(texts, spans)], pa.string())

    return F.arrow_udf(replace, "string").asNondeterministic()(text)
