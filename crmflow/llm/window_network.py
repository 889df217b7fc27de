"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It scores windows of words.  A word enters as its own vector, if the training
texts had it often enough, next to the mean vector of its character trigrams,
which also serves unseen and misspelt words.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa

WINDOW_WORDS = 64
STRIDE_WORDS = 32
WORD_SIZE = 6
TRIGRAM_SIZE = 6
TRIGRAM_BUCKETS = 4096
HIDDEN = 8
#: Windows scored at a time; bounds the memory a text needs, however long it is.
WINDOW_ROWS = 4096


def trigram_buckets(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character trigrams of each word, ends marked, and where each word's begin.  No word is empty."""
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    code = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    own = np.ones(len(data), dtype=bool)
    own[np.cumsum(lengths + 1) - 1] = False  # a word's last character would start a trigram that reaches into the next
    return (code * np.uint32(2654435761) >> np.uint32(20))[own[:-2]], np.cumsum(lengths) - lengths


def windows_of(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and first word of every window; windows overlap by half, and each document has at least one."""
    counts = np.maximum(1, -(-(lengths - WINDOW_WORDS) // STRIDE_WORDS) + 1)
    doc = np.repeat(np.arange(len(lengths)), counts)
    return doc, (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE_WORDS


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class WindowNetwork:
    """Parameters and the forward and backward pass.  Arrays run over steps, directions, windows and units."""

    def __init__(self, vocabulary: dict[bytes, int], word_signal: np.ndarray, seed: int):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        size = WORD_SIZE + TRIGRAM_SIZE
        self.vocabulary = vocabulary  # numbers from 1; 0 stands for every other word
        words = 0.1 * rng.standard_normal((len(vocabulary) + 1, WORD_SIZE))
        words[:, 0] = word_signal
        self.weights = {
            "words": words.astype(np.float32), "trigrams": (0.1 * rng.standard_normal((TRIGRAM_BUCKETS, TRIGRAM_SIZE))).astype(np.float32),
            "inward": normal(2, size, 3 * HIDDEN), "gate": np.zeros((2, 1, 3 * HIDDEN), np.float32), "onward": normal(2, HIDDEN, 3 * HIDDEN),
            "attention": normal(2 * HIDDEN, 1)[:, 0], "out": normal(2 * HIDDEN, 1)[:, 0], "bias": np.zeros(1, np.float32),
        }

    def word_inputs(self, numbers: np.ndarray, trigrams: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        buckets, starts = trigrams
        counts = np.diff(np.r_[starts, len(buckets)])[:, None]
        spelt = np.add.reduceat(self.weights["trigrams"][buckets], starts, axis=0) / counts.astype(np.float32)
        return np.concatenate([self.weights["words"][numbers], spelt], axis=1)

    def forward(self, gates: np.ndarray, places: np.ndarray, present: np.ndarray, trace: list | None = None):
        """Score windows.  ``places`` (steps x windows) points into ``gates`` (directions x words x units)."""
        steps, n = places.shape
        w, h = self.weights, np.zeros((2, n, HIDDEN), np.float32)
        states = np.empty((steps, n, 2 * HIDDEN), np.float32)
        for t in range(steps):
            back = steps - 1 - t
            there = np.stack([present[t], present[back]])[:, :, None]
            entered = np.stack([gates[0][places[t]], gates[1][places[back]]])
            held = h @ w["onward"]
            open_ = sigmoid(entered[..., : 2 * HIDDEN] + held[..., : 2 * HIDDEN])
            r, z = open_[..., :HIDDEN], open_[..., HIDDEN:]
            new = np.tanh(entered[..., 2 * HIDDEN :] + r * held[..., 2 * HIDDEN :])
            if trace is not None:
                trace.append((h, held[..., 2 * HIDDEN :], r, z, new, there))
            h = (new + z * (h - new)) * there
            states[t, :, :HIDDEN], states[back, :, HIDDEN:] = h[0], h[1]
        focus = np.where(present > 0, states @ w["attention"], np.float32(-1e9))
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", focus, states)
        return pooled @ w["out"] + w["bias"][0], states, focus, pooled

    def gradients(self, numbers, trigrams, places, present, labels, importance) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss over a batch of windows."""
        w, trace = self.weights, []
        inputs = self.word_inputs(numbers, trigrams)
        score, states, focus, pooled = self.forward(inputs @ w["inward"] + w["gate"], places, present, trace)
        error = ((sigmoid(score) - labels) * importance / importance.sum()).astype(np.float32)
        d_pooled = error[:, None] * w["out"]
        d_focus = np.einsum("tnh,nh->tn", states, d_pooled)
        d_focus = focus * (d_focus - (focus * d_focus).sum(axis=0))
        d_states = focus[:, :, None] * d_pooled + d_focus[:, :, None] * w["attention"]
        grads = {"out": error @ pooled, "bias": error.sum(keepdims=True), "attention": np.einsum("tn,tnh->h", d_focus, states),
                 "onward": np.zeros_like(w["onward"])}
        d_gates, d_h, steps = np.zeros((2, len(inputs), 3 * HIDDEN), np.float32), np.zeros_like(trace[0][0]), len(places)
        turned = w["onward"].transpose(0, 2, 1)
        for t in reversed(range(steps)):
            back = steps - 1 - t
            before, held, r, z, new, there = trace[t]
            d_h = (d_h + np.stack([d_states[t, :, :HIDDEN], d_states[back, :, HIDDEN:]])) * there
            d_new = d_h * (1 - z) * (1 - new * new)
            d_r, d_z = d_new * held * r * (1 - r), d_h * (before - new) * z * (1 - z)
            d_held = np.concatenate([d_r, d_z, d_new * r], axis=2)
            grads["onward"] += before.transpose(0, 2, 1) @ d_held
            entered = np.concatenate([d_r, d_z, d_new], axis=2)
            np.add.at(d_gates[0], places[t], entered[0])
            np.add.at(d_gates[1], places[back], entered[1])
            d_h = d_h * z + d_held @ turned
        grads["gate"] = d_gates.sum(axis=1, keepdims=True)
        grads["inward"] = inputs.T @ d_gates
        d_inputs = (d_gates @ w["inward"].transpose(0, 2, 1)).sum(axis=0)
        grads["words"], grads["trigrams"] = np.zeros_like(w["words"]), np.zeros_like(w["trigrams"])
        np.add.at(grads["words"], numbers, d_inputs[:, :WORD_SIZE])
        buckets, starts = trigrams
        counts = np.diff(np.r_[starts, len(buckets)])
        np.add.at(grads["trigrams"], buckets, np.repeat(d_inputs[:, WORD_SIZE:] / counts[:, None], counts, axis=0))
        return grads

    def window_scores(self, docs: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Document number and score of every window of every document."""
        lengths = np.fromiter(map(len, docs), np.int64, len(docs))
        found = pa.array(chain.from_iterable(docs), pa.binary()).dictionary_encode() if lengths.sum() else None
        doc, start = windows_of(lengths)
        if found is None:
            return doc, np.full(len(doc), self.weights["bias"][0])
        words = found.dictionary.to_pylist()
        numbers = np.fromiter((self.vocabulary.get(x, 0) for x in words), np.int64, len(words))
        gates = self.word_inputs(numbers, trigram_buckets(words)) @ self.weights["inward"] + self.weights["gate"]
        index, first = found.indices.to_numpy(), np.cumsum(lengths) - lengths
        scores = np.empty(len(doc), np.float32)
        for at in range(0, len(doc), WINDOW_ROWS):
            some = slice(at, at + WINDOW_ROWS)
            places, present = window_places(start[some], first[doc[some]], lengths[doc[some]], len(index))
            scores[some] = self.forward(gates, index[places], present)[0]
        return doc, scores


def window_places(start: np.ndarray, first: np.ndarray, length: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (steps x windows) of the windows' words, and 1 where there is a word."""
    steps = int(min(WINDOW_WORDS, max(1, (length - start).max())))
    place = start + np.arange(steps)[:, None]
    return np.minimum(first + place, n_words - 1), (place < length).astype(np.float32)
