"""A binary factorisation machine over hashed features, in numpy.

The score of a document with the features ``F`` is::

    sigmoid(bias + sum_{i in F} w_i + sum_{i<j in F} <v_i, v_j> / |F|)

so two features can matter together though neither matters alone.  The pair
term costs time linear in ``|F|``, by the identity
``2 * sum_{i<j} <v_i, v_j> = |sum_i v_i|^2 - sum_i |v_i|^2``.

Features are ids below ``2 ** bits``.  All that are in a few documents have
factors, as a pair can tell where neither feature does alone; decay keeps the
factors of chance pairs small.  Only *telling* features have a linear weight:
those whose share differs between the two labels by ``z`` standard errors or
more.  The rest could only be learned by heart.

Documents are passed as one flat array of distinct feature ids and the number
of ids of each document (``ids``, ``counts``).
"""

from __future__ import annotations

from dataclasses import dataclass
from io import BytesIO

import numpy as np


@dataclass(frozen=True)
class FactorizationMachine:
    """Weights of the known features; ``place`` maps a feature id to its row, or -1."""

    bias: float
    place: np.ndarray
    linear: np.ndarray
    factors: np.ndarray

    def scores(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each document; ids that aren't known are skipped."""
        rows = self.place[ids]
        known = rows >= 0
        owner = np.repeat(np.arange(len(counts)), counts)[known]
        margin, _, _ = _margins(self.bias, self.linear, self.factors, rows[known], owner, len(counts))
        return _sigmoid(margin)


    def packed(self) -> bytes:
        """The model as bytes, a few dozen for each known feature."""
        out = BytesIO()
        np.savez(out, bias=self.bias, known=np.flatnonzero(self.place >= 0), size=len(self.place), linear=self.linear, factors=self.factors)
        return out.getvalue()

    @staticmethod
    def unpacked(data: bytes) -> "FactorizationMachine":
        held = np.load(BytesIO(data))
        place = np.full(int(held["size"]), -1, np.int32)
        place[held["known"]] = np.arange(len(held["known"]))
        return FactorizationMachine(float(held["bias"]), place, held["linear"], held["factors"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _margins(bias: float, linear: np.ndarray, factors: np.ndarray, rows: np.ndarray, owner: np.ndarray, n: int):
    """Scores before the sigmoid, factor sums and feature counts of ``n`` documents."""
    own, k = factors[rows], factors.shape[1]
    sums = np.stack([np.bincount(owner, own[:, f], n) for f in range(k)], 1) if k else np.zeros((n, 0))
    counts = np.maximum(np.bincount(owner, minlength=n), 1)
    pairs = ((sums * sums).sum(1) - np.bincount(owner, (own * own).sum(1), n)) / (2 * counts)
    return bias + np.bincount(owner, linear[rows], n) + pairs, sums, counts


def _telling(ids: np.ndarray, positive: np.ndarray, n1: int, n0: int, size: int, z: float, least: int) -> np.ndarray:
    """Ids whose document share differs between the labels by ``z`` standard errors."""
    in1 = np.bincount(ids[positive], minlength=size)
    in0 = np.bincount(ids[~positive], minlength=size)
    share = (in1 + in0) / (n1 + n0)
    error = np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0)) + 1e-12
    return np.flatnonzero((in1 + in0 >= least) & (np.abs(in1 / n1 - in0 / n0) >= z * error))


def fit(documents: list[np.ndarray], labels: np.ndarray, bits: int, factors: int = 4, epochs: int = 12,
        batch: int = 64, rate: float = 0.2, decay: float = 1e-4, z: float = 4.0, least: int = 2,
        least_paired: int = 5, seed: int = 7) -> FactorizationMachine:
    """Fit by mini-batch AdaGrad on the logistic loss.

    Telling features are in ``least`` documents or more, others in ``least_paired``.

    ``documents`` holds one array of distinct feature ids each.  Without
    documents of both labels the result is a constant: the share of label 1,
    kept from 0 and 1 by one imagined document of each label.
    """
    labels = np.asarray(labels, np.float64)
    place, rng = np.full(1 << bits, -1, np.int32), np.random.default_rng(seed)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(prior / (1 - prior)))
    n1 = int(labels.sum())
    if n1 in (0, len(labels)):
        return FactorizationMachine(bias, place, np.zeros(0), np.zeros((0, factors)))
    counts = np.array([len(d) for d in documents])
    ids = np.concatenate(documents)
    telling = _telling(ids, np.repeat(labels == 1, counts), n1, len(labels) - n1, 1 << bits, z, least)
    kept = np.union1d(telling, np.flatnonzero(np.bincount(ids, minlength=1 << bits) >= least_paired))
    weighed = np.isin(kept, telling)
    place[kept] = np.arange(len(kept))
    rows = [r[r >= 0] for r in (place[d] for d in documents)]
    linear, vectors = np.zeros(len(kept)), rng.normal(0, 0.05, (len(kept), factors))
    seen_linear, seen_vectors, seen_bias = np.full(len(kept), 1e-4), np.full((len(kept), factors), 1e-4), 1e-4
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            flat = np.concatenate([rows[i] for i in chosen])
            owner = np.repeat(np.arange(len(chosen)), [len(rows[i]) for i in chosen])
            margin, sums, total = _margins(bias, linear, vectors, flat, owner, len(chosen))
            error = (_sigmoid(margin) - labels[chosen]) / len(chosen)
            pull = (error / total)[owner, None] * (sums[owner] - vectors[flat])
            step = (np.bincount(flat, error[owner], len(kept)) + decay * linear) * weighed
            steps = np.stack([np.bincount(flat, pull[:, f], len(kept)) for f in range(factors)], 1) + decay * vectors
            seen_linear += step * step
            seen_vectors += steps * steps
            seen_bias += error.sum() ** 2
            linear -= rate * step / np.sqrt(seen_linear)
            vectors -= rate * steps / np.sqrt(seen_vectors)
            bias -= rate * float(error.sum()) / seen_bias ** 0.5
    return FactorizationMachine(float(bias), place, linear, vectors)
