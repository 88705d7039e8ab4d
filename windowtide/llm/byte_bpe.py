"""Byte-level BPE encoding and decoding with the ``tokenizers`` library.

The vocabulary is a file of ranks: per line a token's bytes in base64 and its
id, which is also its rank.  Byte-level models work on characters, one for
each byte; :func:`byte_characters` is that mapping.  Merges are not in such a
file: every way to split a token into two others is one, in rank order.

Texts are split by the usual pattern for such vocabularies (contractions,
words with the space before them, numbers, symbols, white space), and each
piece is encoded by itself.  No text is taken for a special token.

Ids travel as packed little-endian unsigned 32-bit integers.  Decoding turns
them back into bytes, not text, as a token may end within a character;
:func:`decode_text` puts such characters together again.
"""

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.models import BPE

PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Pieces whose ids are remembered, and the most characters of such a piece.
MOST_PIECES = 1 << 16
LONGEST_PIECE = 32


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte: itself if it is printable and no space, else one from U+0100 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks by token, from the content of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class ByteBpe:
    """Encoder and decoder for one vocabulary.

    Ids of short pieces are remembered, since most of a corpus is the same
    words again; the memory is emptied when it holds ``MOST_PIECES``.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._letters = byte_characters()
        spelled = {token: self._spell(token) for token in ranks}
        merges = [
            (spelled[token[:i]], spelled[token[i:]])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self._model = BPE({spelled[token]: rank for token, rank in ranks.items()}, merges, ignore_merges=True)
        self._spellings = {rank: spelled[token] for token, rank in ranks.items()}
        self._bytes = str.maketrans({letter: chr(byte) for byte, letter in self._letters.items()})
        self._known = _Pieces(self)

    def _spell(self, raw: bytes) -> str:
        return raw.decode("latin-1").translate(self._letters)

    def encode_piece(self, piece: str) -> bytes:
        """Packed ids of one piece of a text."""
        return np.array([t.id for t in self._model.tokenize(self._spell(piece.encode()))], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Packed ids of ``text``."""
        return b"".join(map(self._known.__getitem__, PIECES.findall(text)))

    def offsets(self, text: str) -> list[tuple[int, int]]:
        """Start and end of each token in ``text``, in characters.  Tokens that split a character each span all of it."""
        out, at = [], 0
        for piece in PIECES.findall(text):
            # The character that each byte, and so each character of the spelling, belongs to.
            owner, byte = [at + i for i, letter in enumerate(piece) for _ in letter.encode()], 0
            for token in self._model.tokenize(self._spell(piece.encode())):
                out.append((owner[byte], owner[byte + len(token.value) - 1] + 1))
                byte += len(token.value)
            at += len(piece)
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ``ids`` stand for: each character of a token's spelling is one."""
        spelled = "".join(map(self._spellings.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return spelled.translate(self._bytes).encode("latin-1")


class _Pieces(dict):
    def __init__(self, model: ByteBpe):
        self._encode = model.encode_piece

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(piece)
        if len(piece) <= LONGEST_PIECE:
            if len(self) >= MOST_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def decode_text(parts: list[bytes]) -> str:
    """The text of decoded ``parts`` in a row, in which characters may be split between parts."""
    return b"".join(parts).decode()


@lru_cache(maxsize=4)
def _model(lines: bytes) -> ByteBpe:
    return ByteBpe(read_ranks(lines))


class Codec:
    """Column functions for the vocabulary in the rank file at ``path``.

    The driver reads the file, which is as large as the vocabulary, and
    broadcasts it.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            self._lines = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Packed ids of ``text``; empty for a null or empty text."""
        lines = self._lines

        def run(texts: pa.Array) -> pa.Array:
            model = _model(lines.value)
            return pa.array([model.encode(t or "") for t in texts.to_pylist()], pa.binary())

        return F.arrow_udf(run, "binary").asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that packed ``ids`` stand for; null for null."""
        lines = self._lines

        def run(packed: pa.Array) -> pa.Array:
            model = _model(lines.value)
            return pa.array([None if p is None else model.decode(p) for p in packed.to_pylist()], pa.binary())

        return F.arrow_udf(run, "binary").asNondeterministic()(ids)

    def round_trip(self, text: Column) -> Column:
        """``ids`` of ``text`` as by :meth:`encode`, and the bytes ``decoded`` from them, by one vocabulary in memory."""
        lines = self._lines

        def run(texts: pa.Array) -> pa.Array:
            model = _model(lines.value)
            ids = pa.array((model.encode(t.as_py() or "") for t in texts), pa.binary())
            return pa.StructArray.from_arrays([ids, pa.array((model.decode(i.as_py()) for i in ids), pa.binary())], ["ids", "decoded"])

        return F.arrow_udf(run, "struct<ids:binary,decoded:binary>").asNondeterministic()(text)

    def offsets(self, text: Column) -> Column:
        """Start and end of each token of ``text`` in characters."""
        lines = self._lines

        def run(texts: pa.Array) -> pa.Array:
            model = _model(lines.value)
            rows = [[{"start": s, "end": e} for s, e in model.offsets(t.as_py() or "")] for t in texts]
            return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

        return F.arrow_udf(run, "array<struct<start:int,end:int>>")(text)
