"""Score documents for toxicity with a recurrent network over windows of words.

One insult makes a long text toxic, so a document is as toxic as its worst
window.  All overlapping windows of every text are scored.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmflow.llm.labelled import id_fold, labelled_sample
from crmflow.llm.texts import KEPT, map_texts, words_of
from crmflow.llm.window_network import WindowNetwork, sigmoid, trigram_buckets, window_places, windows_of
from crmflow.session import read_table

#: Bounds of the training sample: documents of each class, and characters of each.
TRAIN_PER_CLASS = 3000
TRAIN_CHARS = 20_000
THRESHOLD = 0.3
FOLDS, HELD_OUT = 4, 2
#: A word needs so many training documents for a vector of its own.
WORD_DOCS = 3
#: The worst windows are chosen anew in each round; a round takes at least so many steps, however small the sample.
ROUNDS, ROUND_STEPS = 4, 50
BATCH = 128
#: Words of text scored together in a task.
CHUNK_WORDS = 200_000
#: Text without spaces: in scripts that have none between words (their punctuation included), and any other long run
#: of characters beyond ASCII.
UNSPACED_RUN = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3000-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff00-\uffef"
                          "\U00020000-\U0003ffff]{3,}|[^\x00-\x7f]{33,}")


def pieces_of(text: str | None) -> list[bytes]:
    """Words of a text; text without spaces gives all its pairs of neighbouring characters instead.

    As one word, such a text would be a single mean of its characters, in which an insult vanishes.
    """
    if text and not text.isascii():
        text = UNSPACED_RUN.sub(lambda run: f" {' '.join(map(''.join, zip(run[0], run[0][1:])))} ", text)
    return words_of(text)


class ToxicityModel:
    """The network and the calibration from a document's windows to a probability."""

    def __init__(self, network: WindowNetwork, calibration: np.ndarray):
        self.network, self.calibration = network, calibration

    def features(self, docs: list[list[bytes]]) -> np.ndarray:
        """Highest window score, logarithm of the number of windows, and one."""
        doc, scores = self.network.window_scores(docs)
        best = np.full(len(docs), -np.inf)
        np.maximum.at(best, doc, scores)
        return np.column_stack([best, np.log(np.bincount(doc, minlength=len(docs))), np.ones(len(docs))])

    def score(self, texts: list[str | None]) -> np.ndarray:
        out, held, size = [], [], 0
        for text in texts:
            held.append(pieces_of(text))
            size += len(held[-1])
            if size >= CHUNK_WORDS:
                out.append(sigmoid(self.features(held) @ self.calibration))
                held, size = [], 0
        if held:
            out.append(sigmoid(self.features(held) @ self.calibration))
        return np.concatenate(out) if out else np.zeros(0)


def fit_logistic(x: np.ndarray, y: np.ndarray, importance: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton's method."""
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = sigmoid(x @ beta)
        slope = x.T @ (importance * (p - y)) + ridge * beta
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        step = np.linalg.solve(curve, slope)
        beta -= step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def vocabulary_of(docs: list[list[bytes]], labels: np.ndarray) -> tuple[dict[bytes, int], np.ndarray]:
    """Words with vectors of their own, and how much oftener toxic documents have each (log odds)."""
    seen = [Counter(), Counter()]
    for words, label in zip(docs, labels):
        seen[int(label)].update(set(words))
    known = sorted(w for w in seen[0].keys() | seen[1].keys() if seen[0][w] + seen[1][w] >= WORD_DOCS)
    totals = [max(1, int((labels == k).sum())) for k in (0, 1)]
    signal = [np.log((seen[1][w] + 0.5) / (totals[1] + 1)) - np.log((seen[0][w] + 0.5) / (totals[0] + 1)) for w in known]
    return {w: i + 1 for i, w in enumerate(known)}, np.r_[0.0, np.clip(signal, -3, 3)]


def train(rows: list[tuple], counts: dict[int, int], seed: int = 1) -> ToxicityModel:
    """Fit the network on the worst window of each document, then calibrate on documents it has not seen.

    The worst window is first the one with the words most typical of toxic
    documents, then the one that the network itself scores highest.
    """
    rng = np.random.default_rng(seed)
    rows = rows + [(None, "", 0)] * (len(rows) // 25)  # texts without words are harmless
    docs, labels = [pieces_of(text) for _, text, _ in rows], np.array([label for *_, label in rows], dtype=float)
    share = np.array([counts.get(int(y), 1) for y in labels]) / np.array([max(1, (labels == y).sum()) for y in labels]) if rows else labels
    apart = np.arange(len(docs)) % 4 == 3  # for the calibration
    own = np.flatnonzero(~apart)
    vocabulary, signal = vocabulary_of([docs[i] for i in own], labels[own])
    network = WindowNetwork(vocabulary, signal, seed)
    model = ToxicityModel(network, np.array([1.0, 0.0, 0.0]))
    if len(set(labels[own])) < 2:
        rate = np.clip(labels.mean() if len(labels) else 0.0, 0.001, 0.999)
        model.calibration = np.array([0.0, 0.0, np.log(rate / (1 - rate))])
        return model
    lengths = np.array([len(docs[i]) for i in own])
    doc, start = windows_of(lengths)
    words = [w for i in own for w in docs[i]] or [b" "]
    distinct = {w: k for k, w in enumerate(dict.fromkeys(words))}
    spelling = list(distinct)
    index, first = np.array([distinct[w] for w in words]), np.cumsum(lengths) - lengths
    numbers = np.array([vocabulary.get(w, 0) for w in spelling])
    running = np.r_[0.0, np.cumsum(np.clip(signal[numbers[index]], 0, None) ** 2)]
    worth = running[first[doc] + np.minimum(start + 64, lengths[doc])] - running[first[doc] + start]
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.weights.items()}
    step = 0
    for turn in range(ROUNDS):
        if turn:
            worth = network.window_scores([docs[i] for i in own])[1]
        order = np.lexsort((worth, doc))
        worst = order[np.r_[doc[order][1:] != doc[order][:-1], True]]
        others = rng.permutation(np.flatnonzero(labels[own][doc] == 0))[: len(worst) // 2]  # more harmless windows
        chosen = np.r_[worst, others]
        n_batches = max(1, len(chosen) // BATCH)
        passes = [np.array_split(rng.permutation(chosen), n_batches) for _ in range(-(-ROUND_STEPS // n_batches))]
        for some in chain.from_iterable(passes):
            places, present = window_places(start[some], first[doc[some]], lengths[doc[some]], len(index))
            used, places = np.unique(index[places], return_inverse=True)
            places = places.reshape(present.shape)
            known = np.where(rng.random(len(used)) < 0.1, 0, numbers[used])  # teaches the vector of unknown words
            grads = network.gradients(known, trigram_buckets([spelling[k] for k in used]), places, present, labels[own][doc[some]],
                                      np.ones(len(some)))
            step += 1
            for name, grad in grads.items():
                mean, square = moments[name]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                pace = 0.01 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                network.weights[name] -= (pace * mean / (np.sqrt(square) + 1e-7)).astype(np.float32)
    held = np.flatnonzero(apart)
    if len(set(labels[held])) == 2:
        model.calibration = fit_logistic(model.features([docs[i] for i in held]), labels[held], share[held])
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents outside the held-out fold."""
    rows, counts = labelled_sample(docs, labels.filter(id_fold(FOLDS) != HELD_OUT), "toxic", TRAIN_PER_CLASS, TRAIN_CHARS)
    return train(sorted(map(tuple, rows.collect())), counts)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Score the whole text of every row: ``kept`` (the columns ``keep``) and ``score`` from 0 to 1.

    Null and empty texts are one window without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is bounded by the training sample

    def make():
        return lambda texts: [shared.value.score(texts.to_pylist()).astype(np.float64)]

    return map_texts(docs, make, [T.StructField("score", T.DoubleType())], keep or ["doc_id"])


def harmless_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``threshold``."""
    scored = toxicity_scores(docs, fit_toxicity(docs, labels), docs.columns)
    return scored.filter(F.col("score") < threshold).select(f"{KEPT}.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    scored = toxicity_scores(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(F.col(f"{KEPT}.doc_id").alias("doc_id"), (id_fold(FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
