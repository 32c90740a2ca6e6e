"""Toxicity from a small recurrent network over words and their letters.

A word's input is a vector of its own plus the mean of the vectors of its letter
groups, so unseen forms of a known word are recognised. Gated recurrent units read
each window of words in both directions, attention weighs their states, and a
linear layer gives the window's score. Overlapping windows cover the whole text;
its most toxic window decides. The network is trained in numpy: of every document
it learns from the window that scores highest at the time.
"""

from __future__ import annotations

import re
import warnings
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame

from cardlake.llm import labelled
from cardlake.llm.batches import release_memory

WORD_ROWS, GROUP_ROWS = 1 << 14, 1 << 14
SIZE, HIDDEN = 12, 8
WINDOW, STRIDE = 32, 16
SAMPLE_PER_CLASS = 1500  # labelled rows of each class that the network is fitted on at most
STRIP = 2048
_words = re.compile(r"[^\W_]+").findall


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def spell(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the words' own vectors, rows of their groups of four letters, and each word's number of groups.

    A word's groups start at the space before it and at each byte but its last.
    """
    raw = [w.encode() for w in words]
    lengths = np.array([len(r) for r in raw])
    data = np.frombuffer(b" " + b"   ".join(raw) + b"     ", np.uint8).astype(np.uint32)
    groups = (data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]) * np.uint32(2654435761)
    ends = np.cumsum(lengths + 3)
    inside = np.ones(ends[-1], bool)
    inside[np.concatenate([ends - 1, ends - 2, ends - 3])] = False
    own = np.array([zlib.crc32(r) % WORD_ROWS for r in raw])
    return own, (groups[:ends[-1]][inside] >> np.uint32(18)).astype(np.int32), lengths


def windows(documents: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, the overlapping windows as numbers from 1 into them (0: no word), and each window's document."""
    numbers: defaultdict[str, int] = defaultdict(lambda: len(numbers) + 1)
    rows = [np.fromiter(map(numbers.__getitem__, _words(d.lower())), np.int32) for d in documents]
    sizes = np.array([len(r) for r in rows])
    words = np.concatenate([*rows, np.zeros(WINDOW, np.int32)])
    counts = 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
    document = np.repeat(np.arange(len(rows)), counts)
    step = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
    within = step[:, None] * STRIDE + np.arange(WINDOW)
    at = np.minimum(within + (np.cumsum(sizes) - sizes)[document][:, None], len(words) - 1)
    return list(numbers), np.where(within < sizes[document][:, None], words[at], 0), document


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges in a row, each given by its start and size."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def only(spelling, at: np.ndarray):
    """The spelling of the words that the windows ``at`` hold, and these windows numbered accordingly."""
    own, groups, lengths = spelling
    held, again = np.unique(at, return_inverse=True)
    some = int(len(held) > 0 and held[0] == 0)  # places without a word keep the number 0
    words = held[some:] - 1
    chosen = own[words], groups[ranges((np.cumsum(lengths) - lengths)[words], lengths[words])], lengths[words]
    return chosen, again.reshape(at.shape) + (1 - some)


class ToxicityModel:
    """Parameters are in ``p``; gates of both directions lie side by side: reset, update, candidate.

    ``informed`` is false if there were no examples of both classes to learn from.
    """

    informed = True

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed).standard_normal
        self.p = {name: (scale * draw(shape)).astype(np.float32) for name, scale, shape in (
            ("words", 0.0, (WORD_ROWS, SIZE)), ("groups", 0.3, (GROUP_ROWS, SIZE)), ("inputs", 0.3, (SIZE, 6 * HIDDEN)),
            ("gates", 0.0, (6 * HIDDEN,)), ("states", 0.3, (2, HIDDEN, 3 * HIDDEN)), ("attention", 0.3, (2 * HIDDEN,)),
            ("output", 0.3, (2 * HIDDEN,)), ("bias", 0.0, (1,)))}

    def embed(self, spelling) -> np.ndarray:
        own, groups, lengths = spelling
        if not len(own):
            return np.zeros((0, SIZE), np.float32)
        sums = np.add.reduceat(self.p["groups"][groups], np.cumsum(lengths) - lengths)
        return self.p["words"][own] + sums / lengths[:, None].astype(np.float32)

    def inputs(self, embedded: np.ndarray) -> np.ndarray:
        """Gate inputs of every word, after a row for places without a word."""
        return np.concatenate([np.zeros((1, SIZE), np.float32), embedded]) @ self.p["inputs"] + self.p["gates"]

    def forward(self, inputs: np.ndarray, at: np.ndarray, trace: list | None = None):
        """Scores of windows before the logistic function; also the states, the attention and its mean state."""
        n, c = len(at), 2 * HIDDEN
        both = np.stack([at, at[:, ::-1]])
        present = (both > 0).astype(np.float32)
        present[0, :, 0] = present[1, :, -1] = 1  # an empty text is one place without a word
        h = np.zeros((2, n, HIDDEN), np.float32)
        states = np.empty((WINDOW, n, c), np.float32)
        for t in range(WINDOW):
            x = np.stack([inputs[both[0, :, t], :3 * HIDDEN], inputs[both[1, :, t], 3 * HIDDEN:]])
            u = h @ self.p["states"]
            gate = _sigmoid(x[..., :c] + u[..., :c])
            r, z = gate[..., :HIDDEN], gate[..., HIDDEN:]
            new = np.tanh(x[..., c:] + r * u[..., c:])
            m = present[:, :, t, None]
            if trace is not None:
                trace.append((h, r, z, new, u[..., c:], m))
            h = h + m * (1 - z) * (new - h)
            states[t, :, :HIDDEN], states[WINDOW - 1 - t, :, HIDDEN:] = h[0], h[1]
        weight = np.where(present[0].T > 0, states @ self.p["attention"], -np.inf)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        mean = np.einsum("tn,tnc->nc", weight, states)
        return mean @ self.p["output"] + self.p["bias"], states, weight, mean

    def margins(self, inputs: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.concatenate([self.forward(inputs, at[i:i + STRIP])[0] for i in range(0, len(at), STRIP)])

    def score(self, documents: list[str]) -> np.ndarray:
        """Between 0 and 1 per document, by its highest window."""
        if not documents:
            return np.zeros(0)
        words, at, document = windows(documents)
        inputs = self.inputs(self.embed(spell(words)) if words else np.zeros((0, SIZE), np.float32))
        starts = np.flatnonzero(np.diff(document, prepend=-1))
        return _sigmoid(np.maximum.reduceat(self.margins(inputs, at), starts).astype(np.float64))

    def gradients(self, spelling, embedded: np.ndarray, inputs: np.ndarray, at: np.ndarray, targets: np.ndarray) -> dict:
        """Of the mean logistic loss over windows, by back-propagation through time."""
        trace: list = []
        margin, states, weight, mean = self.forward(inputs, at, trace)
        p, n, c = self.p, len(at), 2 * HIDDEN
        d = ((_sigmoid(margin) - targets) / n).astype(np.float32)
        g = {"output": mean.T @ d, "bias": d.sum(keepdims=True)}
        d_mean = d[:, None] * p["output"]
        d_weight = np.einsum("tnc,nc->tn", states, d_mean)
        d_weight = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["attention"] = np.einsum("tn,tnc->c", d_weight, states)
        d_states = weight[..., None] * d_mean + d_weight[..., None] * p["attention"]
        g["states"], d_inputs = np.zeros_like(p["states"]), np.zeros_like(inputs)
        d_h = np.zeros((2, n, HIDDEN), np.float32)
        for t in reversed(range(WINDOW)):
            h, r, z, new, u, m = trace[t]
            d_h = d_h + np.stack([d_states[t, :, :HIDDEN], d_states[WINDOW - 1 - t, :, HIDDEN:]])
            d_new = d_h * m * (1 - z) * (1 - new * new)
            d_z = d_h * m * (h - new) * z * (1 - z)
            d_r = d_new * u * r * (1 - r)
            d_u = np.concatenate([d_r, d_z, d_new * r], axis=2)
            g["states"] += h.transpose(0, 2, 1) @ d_u
            d_x = np.concatenate([d_r, d_z, d_new], axis=2)
            np.add.at(d_inputs[:, :3 * HIDDEN], at[:, t], d_x[0])
            np.add.at(d_inputs[:, 3 * HIDDEN:], at[:, WINDOW - 1 - t], d_x[1])
            d_h = d_h * (1 - m * (1 - z)) + d_u @ p["states"].transpose(0, 2, 1)
        g["gates"], g["inputs"] = d_inputs.sum(axis=0), embedded.T @ d_inputs[1:]
        own, groups, lengths = spelling
        d_word = d_inputs[1:] @ p["inputs"].T
        used = np.flatnonzero(np.abs(d_word).max(axis=1) > 0)
        g["words"], g["groups"] = np.zeros_like(p["words"]), np.zeros_like(p["groups"])
        np.add.at(g["words"], own[used], d_word[used])
        owner = np.repeat(np.arange(len(lengths)), lengths)
        of_used = np.isin(owner, used)
        np.add.at(g["groups"], groups[of_used], (d_word / lengths[:, None])[owner[of_used]])
        return g


def fit(documents: list[str], targets: np.ndarray, seen: int = 12_000, rate: float = 0.01, batch: int = 64,
        seed: int = 7) -> ToxicityModel:
    """Train with Adam until about ``seen`` documents were seen, each at least 4 and at most 20 times.

    The first pass takes random windows, the others each document's highest.

    Without examples of both classes the model gives every text the share of ones.
    """
    model, random = ToxicityModel(seed), np.random.default_rng(seed)
    if len(set(targets.tolist())) < 2:
        share = (targets.sum() + 1) / (len(targets) + 2)
        model.p["output"][:], model.p["bias"][:] = 0, np.log(share / (1 - share))
        model.informed = False
        return model
    first = {k: np.zeros_like(v) for k, v in model.p.items()}
    second, step = {k: np.zeros_like(v) for k, v in model.p.items()}, 0
    passes = min(20, max(4, round(seen / len(documents))))
    words, windows_of, document = windows(documents)
    if not words:
        return model
    spelling = spell(words)
    starts, counts = np.unique(document, return_index=True, return_counts=True)[1:]
    for number in range(passes):
        order = random.permutation(len(documents))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            at = windows_of[ranges(starts[chosen], counts[chosen])]
            if number == 0:
                rank = random.random(len(at))
            else:
                part, local = only(spelling, at)
                rank = model.margins(model.inputs(model.embed(part)), local)
            owner = np.repeat(np.arange(len(chosen)), counts[chosen])
            top = np.lexsort([-rank, owner])[np.flatnonzero(np.diff(owner, prepend=-1))]
            part, local = only(spelling, at[top])
            if not len(part[0]):
                continue
            embedded = model.embed(part)
            step += 1
            for name, g in model.gradients(part, embedded, model.inputs(embedded), local, targets[chosen]).items():
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.001 * (g * g - second[name])
                size = rate * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step) * (1 - number / passes)
                model.p[name] -= (size * first[name] / (np.sqrt(second[name]) + 1e-8)).astype(np.float32)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel:
    """Learn ``labels.toxic`` from a bounded sample of the rows for which ``usable`` holds."""
    model = fit(*labelled.sample(docs, labels, "toxic", usable, SAMPLE_PER_CLASS))
    release_memory()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; higher is more toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # under 2 MB
    return labelled.score_texts(docs, lambda documents: shared.value.score(documents))


def drop_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """The documents that score less than ``least``, with all their columns; all documents if the model is not informed."""
    if not model.informed:
        warnings.warn("No labelled examples of both toxic and clean texts: all documents are kept.", stacklevel=2)
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return labelled.keep_texts(docs, lambda documents: shared.value.score(documents), low=-1.0, high=least)
