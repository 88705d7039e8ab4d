"""Text classifiers: hashed features on the executors, a factorisation machine on a bounded sample."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windowtide.llm.factorization import FactorizationMachine, fit

# Feature ids are below 2 ** BITS.
BITS = 18
# Most labelled documents that a classifier is fitted on.
SAMPLE = 10_000
# Words whose features a task remembers, and the most characters of such a word.
MOST_WORDS = 100_000
LONGEST_WORD = 40
# Texts that are scored at once, which bounds the memory for their features.
SLICE = 128


def feature(name: str) -> int:
    """The hashed id of a feature."""
    return crc32(name.encode("utf-8", "replace")) & ((1 << BITS) - 1)


@dataclass(frozen=True)
class Features:
    """How a text becomes features.

    ``words``: splits a text; ``of_word``: names of a word's features;
    ``of_text``: names of features of the text as a whole, given its words.
    """

    words: Callable[[str], list[str]]
    of_word: Callable[[str], Iterable[str]]
    of_text: Callable[[str, list[str]], Iterable[str]] = lambda text, words: ()


@dataclass
class _Hashed(dict):
    """Ids of each word's features, only those with a ``place`` if it is given."""

    of_word: Callable[[str], Iterable[str]]
    place: np.ndarray | None = None

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = tuple(i for i in map(feature, self.of_word(word)) if self.place is None or self.place[i] >= 0)
        if len(self) >= MOST_WORDS:
            self.clear()
        if len(word) <= LONGEST_WORD:
            self[word] = ids
        return ids


def document_ids(text: str | None, features: Features, hashed: _Hashed) -> np.ndarray:
    """The distinct feature ids of a whole text; a null text is an empty one."""
    text = text or ""
    words = features.words(text)
    found = {feature(name) for name in features.of_text(text, words)}
    for ids in map(hashed.__getitem__, set(words)):
        if ids:
            found.update(ids)
    return np.fromiter(found, np.int64, len(found))


def train(docs: DataFrame, labels: DataFrame, label_col: str, features: Features, id_col: str = "doc_id",
          text_col: str = "text", sample: int = SAMPLE) -> FactorizationMachine:
    """Fit on the documents of at most ``sample`` rows of ``labels`` with label 0 or 1, chosen by a hash of their id.

    Features are made where the texts are; the sample's features, which
    ``sample`` bounds, meet in one task that fits the model.
    """
    chosen = (
        labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("_label"))
        .orderBy(F.xxhash64(id_col), id_col, "_label").limit(sample)
    )

    def hashed(texts: pa.Array) -> pa.Array:
        seen = _Hashed(features.of_word)
        return pa.array([document_ids(t.as_py(), features, seen).astype(np.int32) for t in texts], pa.list_(pa.int32()))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, order = [], [], []
        for batch in batches:
            order += batch.column(0).to_pylist()
            labels += batch.column(1).to_pylist()
            ids += [i.values.to_numpy() for i in batch.column(2)]
        # In the order of the rows' hashes, however they came in.
        rows = sorted(range(len(order)), key=order.__getitem__)
        model = fit([ids[i] for i in rows], np.array([labels[i] for i in rows]), BITS)
        yield pa.RecordBatch.from_pydict({"model": pa.array([model.packed()], pa.binary())})

    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(
        F.xxhash64(id_col, text_col).alias("order"), "_label", F.arrow_udf(hashed, "array<int>")(text_col).alias("ids"))
    fitted = rows.repartition(1).mapInArrow(learn, "model binary").first()
    return FactorizationMachine.unpacked(fitted["model"]) if fitted else fit([], np.zeros(0), BITS)


def probability(docs: DataFrame, model: FactorizationMachine, features: Features, text_col: str = "text") -> Column:
    """The probability of label 1 for each text of ``docs``, from the whole text; never null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most a few MB, as there are 2 ** BITS features

    def score(texts: pa.Array) -> pa.Array:
        hashed, scores = _Hashed(features.of_word, shared.value.place), []
        for at in range(0, len(texts), SLICE):
            ids = [document_ids(t.as_py(), features, hashed) for t in texts[at:at + SLICE]]
            scores.append(shared.value.scores(np.concatenate(ids), np.array([len(i) for i in ids], np.int64)))
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text_col)
