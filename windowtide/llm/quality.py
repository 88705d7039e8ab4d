"""Well-written documents, by a factorisation machine.

Features are hashed words as written, statistics of a text's structure
(letters, capitals, symbols, repetition, lines) and its length.  Each
statistic is cut into steps and so becomes a feature like a word, which lets
it interact with words and other statistics.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from windowtide.llm.factorization import FactorizationMachine
from windowtide.llm.text_classifier import Features, probability, train


def _structure(text: str, words: list[str]) -> Iterator[str]:
    count, lines = max(1, len(words)), text.split("\n")
    yield "any"
    yield f"words 2^{len(words).bit_length()}"
    yield f"distinct words {10 * len(set(words)) // count}"
    yield f"capitals {10 * sum(map(str.isupper, words)) // count}"
    yield f"plain words {10 * sum(map(str.isalpha, words)) // count}"
    yield f"word length {min(20, sum(map(len, words)) // count)}"
    yield f"distinct lines {10 * len(set(lines)) // len(lines)}"
    yield f"words a line 2^{(count // len(lines)).bit_length()}"


FEATURES = Features(words=str.split, of_word=lambda word: [word, f"~{word[-3:]}"], of_text=_structure)


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality") -> FactorizationMachine:
    """A model of ``label_col``, from ``labels`` (``doc_id`` and the label) and the texts of ``docs``."""
    return train(docs, labels, label_col, FEATURES)


def quality(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> Column:
    """How likely each text is of good quality, from 0 to 1; null and empty texts get a score too."""
    return probability(docs, model, FEATURES, text_col)
