"""Toxic documents, by a factorisation machine over hashed terms.

Terms are a text's words and their beginnings, so that one stem counts in
all its forms.  Pairs of terms matter beyond each term's own weight: an
insult beside the mention of a group says more than both apart.
"""

import re

from pyspark.sql import Column, DataFrame

from windowtide.llm.factorization import FactorizationMachine
from windowtide.llm.text_classifier import Features, probability, train

# Lengths of the beginnings that count as terms.
BEGINNINGS = (4, 5, 6)
WORDS = re.compile(r"\w+")

FEATURES = Features(
    words=lambda text: WORDS.findall(text.lower()),
    of_word=lambda word: [word, *(f"{word[:n]}~" for n in BEGINNINGS if len(word) > n)],
)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic") -> FactorizationMachine:
    """A model of ``label_col``, from ``labels`` (``doc_id`` and the label) and the texts of ``docs``."""
    return train(docs, labels, label_col, FEATURES)


def toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> Column:
    """How likely each text is toxic, from 0 to 1; null and empty texts get a score too."""
    return probability(docs, model, FEATURES, text_col)
