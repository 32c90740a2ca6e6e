"""Text quality from hashed word n-grams with logistic regression.

The weights are learnt one document at a time with follow-the-regularised-leader
updates, which keep most of them at zero. A text's score is a sparse dot product:
the weights of its words and word pairs, summed and divided by the root of their
number, so that texts of any length are scored alike.
"""

from __future__ import annotations

import re
import warnings
import zlib
from array import array
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from cardlake.llm import labelled
from cardlake.llm.batches import release_memory
from cardlake.llm.cache import BoundedCache

BITS = 18
SAMPLE_PER_CLASS = 3000  # labelled rows of each class that the model is fitted on at most
_parts = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+").findall


def _hashes(word: str) -> bytes:
    """Hashes of a word's runs of letters, digits and marks, in lower case; capitals leave a mark of their own."""
    out = array("I")
    for part in _parts(word):
        if len(part) > 1 and part.isupper():
            out.append(zlib.crc32(b"<capitals>"))
        out.append(zlib.crc32(part[:1].encode() if not part.isalnum() else part.lower().encode()))
    return out.tobytes()


_words = BoundedCache(_hashes)


def features(documents: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all documents in a row, and where each document's begin (with a last end)."""
    raw = [b"".join(map(_words.__getitem__, d.split())) for d in documents]
    sizes = np.array([len(r) // 4 for r in raw], np.int64)
    words = np.frombuffer(b"".join(raw), np.uint32)
    found = np.empty(2 * len(words), np.uint32)
    # Each word is followed by the pair it forms with the word before; a document's first word pairs with nothing.
    before = np.roll(words, 1)
    before[np.cumsum(sizes)[sizes > 0] - sizes[sizes > 0]] = 0
    found[0::2] = words * np.uint32(2654435761) >> np.uint32(32 - BITS)
    pairs = (before * np.uint32(2246822519) ^ words) * np.uint32(3266489917) >> np.uint32(32 - BITS)
    found[1::2] = np.where(before == words, 0, pairs)  # one number for every word that follows itself
    return found, np.concatenate([[0], np.cumsum(2 * sizes)])


@dataclass
class QualityModel:
    """``informed`` is false if there were no examples of both classes to learn from."""

    weights: np.ndarray
    bias: float
    informed: bool = True

    def score(self, documents: list[str]) -> np.ndarray:
        """Between 0 and 1; an empty text gets the score of the bias alone."""
        found, ends = features(documents)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[found])])
        margin = (sums[ends[1:]] - sums[ends[:-1]]) / np.sqrt(np.maximum(np.diff(ends), 1)) + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def fit(documents: list[str], targets: np.ndarray, passes: int = 3, alpha: float = 0.5, beta: float = 1.0,
        l1: float = 0.05, l2: float = 0.1, seed: int = 7) -> QualityModel:
    """Follow-the-regularised-leader; its bias is a feature of value 1 without penalty.

    Without examples of both classes the model gives every text the share of ones.
    """
    if len(set(targets.tolist())) < 2:
        share = (targets.sum() + 1) / (len(targets) + 2)
        return QualityModel(np.zeros(1 << BITS), float(np.log(share / (1 - share))), informed=False)
    found, ends = features(documents)
    rows = []
    for a, b in zip(ends[:-1], ends[1:]):
        at, counts = np.unique(found[a:b], return_counts=True)
        rows.append((at, (counts / np.sqrt(max(1, b - a))).astype(np.float32)))
    z, n, bias, bias_n = np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0, 1.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            at, x = rows[i]
            w = weights(z[at], n[at])
            error = 1 / (1 + np.exp(-np.clip(w @ x + bias, -35, 35))) - targets[i]
            g = error * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
            bias_n += error * error
            bias -= 0.1 * error / np.sqrt(bias_n)
    return QualityModel(weights(z, n), bias)


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column) -> QualityModel:
    """Learn ``labels.quality`` from a bounded sample of the rows for which ``usable`` holds."""
    model = fit(*labelled.sample(docs, labels, "quality", usable, SAMPLE_PER_CLASS))
    release_memory()
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; higher is better."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 MB
    return labelled.score_texts(docs, lambda documents: shared.value.score(documents))


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, with all their columns; all documents if the model is not informed."""
    if not model.informed:
        warnings.warn("No labelled examples of both good and bad texts: all documents are kept.", stacklevel=2)
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return labelled.keep_texts(docs, lambda documents: shared.value.score(documents), low=least, high=2.0)
