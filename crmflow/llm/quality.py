"""Score documents for quality with a sparse ensemble of rules.

Boosted trees over a few text statistics propose rules: every path from a root
is a conjunction of thresholds.  A lasso logistic regression keeps the few
that matter, and those become one Spark column expression.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmflow.llm.labelled import id_fold, labelled_sample
from crmflow.llm.texts import KEPT, map_texts
from crmflow.llm.window_network import sigmoid
from crmflow.session import read_table

TRAIN_PER_CLASS = 6000
FOLDS, HELD_OUT = 3, 1
THRESHOLD = 0.5
TREES, DEPTH, BINS = 60, 3, 32

STATISTICS = ["words", "word_length", "distinct_words", "top_word", "same_as_previous", "upper_case", "digits", "stops", "symbols",
              "bars", "line_words", "repeated_lines", "longest_word", "beyond_ascii"]
#: Punctuation of ordinary prose; all other ASCII punctuation counts as symbols.
STOPS = b".,;:?'\"-()"
SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in STOPS)

#: A rule is a conjunction of (statistic, whether it must be above, threshold).
Rule = tuple[tuple[int, bool, float], ...]


def statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for a text; shares run from 0 to 1, and a text without words has zeros."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts, n = Counter(words), len(words)
    seen = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    letters = max(1, int(seen[65:91].sum() + seen[97:123].sum()))
    size = int(seen[33:127].sum() + seen[192:].sum()) or 1
    lines = [x for x in text.splitlines() if x.strip()]
    lengths = list(map(len, words))
    return [float(n), sum(lengths) / n, len(counts) / n, max(counts.values()) / n,
            sum(map(str.__eq__, words, words[1:])) / n, seen[65:91].sum() / letters, seen[48:58].sum() / size,
            seen[list(STOPS)].sum() / size, seen[list(SYMBOLS)].sum() / size, seen[124] / size, n / len(lines),
            1 - len(set(lines)) / len(lines), float(max(lengths)), seen[192:].sum() / size]


def with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``kept`` (the columns ``keep``) and ``found``, the statistics of the whole text by name."""
    def make():
        return lambda texts: [[dict(zip(STATISTICS, statistics(t))) for t in texts.to_pylist()]]

    kind = T.StructType([T.StructField(name, T.DoubleType()) for name in STATISTICS])
    return map_texts(docs, make, [T.StructField("found", kind)], keep)


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, ((x[:, f] > cut) == above for f, above, cut in rule))


def tree_rules(x: np.ndarray, residual: np.ndarray, curve: np.ndarray, cuts: list[np.ndarray], features: np.ndarray):
    """Grow one tree on the residuals; yield each path as a rule, with the value of its leaf or None."""
    binned = {f: np.searchsorted(cuts[f], x[:, f]) for f in features}

    def grow(rows: np.ndarray, rule: Rule):
        def gain_of(f):
            bins = len(cuts[f]) + 1
            g = np.cumsum(np.bincount(binned[f][rows], residual[rows], bins))
            h = np.cumsum(np.bincount(binned[f][rows], curve[rows], bins)) + 1.0
            gain = (g**2 / h + (g[-1] - g) ** 2 / (h[-1] - h + 2.0) - g[-1] ** 2 / h[-1])[:-1]
            return (gain.max(), f, int(gain.argmax())) if len(gain) else (0.0, f, 0)

        best, f, at = max(map(gain_of, features))
        if len(rule) == DEPTH or len(rows) < 10 or best < 1e-3:
            yield rule, residual[rows].sum() / (curve[rows].sum() + 1.0)
            return
        if rule:
            yield rule, None
        above = binned[f][rows] > at
        for side in (False, True):
            yield from grow(rows[above == side], (*rule, (int(f), side, float(cuts[f][at]))))

    yield from grow(np.arange(len(x)), ())


def propose_rules(x: np.ndarray, y: np.ndarray, importance: np.ndarray, rng: np.random.Generator) -> list[Rule]:
    """All paths of boosted trees, each grown on a random half of the rows and of the statistics."""
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(x.shape[1])]
    usable = np.array([f for f in range(x.shape[1]) if len(cuts[f])])
    score, rules = np.zeros(len(y)), {}
    for _ in range(TREES if len(usable) else 0):
        p = sigmoid(score)
        half, some = rng.random(len(y)) < 0.5, rng.permutation(usable)[: max(1, (len(usable) + 1) // 2)]
        if not half.any():
            continue
        for rule, value in tree_rules(x[half], (importance * (y - p))[half], (importance * p * (1 - p))[half], cuts, some):
            if rule:
                rules[rule] = None
            if value is not None:
                score += 0.3 * value * (holds(rule, x) if rule else 1)
    return list(rules)


def fit_lasso(r: np.ndarray, y: np.ndarray, importance: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Logistic regression with an absolute penalty on all weights but the intercept, by accelerated proximal steps."""
    share = importance / importance.sum()
    design = np.column_stack([np.ones(len(y)), r])
    pace = 4 / max(np.linalg.eigvalsh((design * share[:, None]).T @ design)[-1], 1e-9)
    weights = ahead = np.zeros(design.shape[1])
    momentum = 1.0
    for _ in range(steps):
        moved = ahead - pace * (design.T @ (share * (sigmoid(design @ ahead) - y)))
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - pace * penalty, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
    return float(weights[0]), weights[1:]


def fit_rules(x: np.ndarray, y: np.ndarray, counts: dict[int, int], seed: int = 1) -> tuple[float, dict[Rule, float]]:
    """Intercept and weight of each rule that stays.

    A quarter of the rows chooses the penalty: the largest of those that judge
    the fewest of these rows wrongly.
    """
    if len(set(y)) < 2:
        rate = np.clip(y.mean() if len(y) else 1.0, 0.001, 0.999)
        return float(np.log(rate / (1 - rate))), {}
    rng = np.random.default_rng(seed)
    importance = np.array([counts[int(v)] / (y == v).sum() for v in y])
    importance /= importance.mean()
    rules = propose_rules(x, y, importance, rng)
    r = np.column_stack([holds(rule, x) for rule in rules]).astype(float) if rules else np.zeros((len(y), 0))
    apart = rng.random(len(y)) < 0.25
    errors = {}
    for penalty in (0.03, 0.01, 0.003, 0.001, 0.0003):
        start, weights = fit_lasso(r[~apart], y[~apart], importance[~apart], penalty, 200)
        errors[penalty] = importance[apart][(start + r[apart] @ weights > 0) != y[apart]].sum()
    start, weights = fit_lasso(r, y, importance, min(errors, key=errors.get))
    return start, {rule: float(w) for rule, w in zip(rules, weights) if abs(w) > 1e-4}


def rule_score(start: float, rules: dict[Rule, float], found: str = "found") -> Column:
    """The ensemble as a column: a probability from the statistics in the struct ``found``."""
    def holds_for(rule: Rule) -> Column:
        return reduce(Column.__and__, (F.col(f"{found}.{STATISTICS[f]}") > cut if above else F.col(f"{found}.{STATISTICS[f]}") <= cut
                                       for f, above, cut in rule))

    terms = F.array(F.lit(start), *[F.when(holds_for(rule), w).otherwise(0.0) for rule, w in rules.items()])
    return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)))


def quality_scores(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Score the whole text of every row: ``kept``, ``found`` (the statistics) and ``score`` from 0 to 1.

    The rules are fitted to a bounded sample of ``labels`` (``doc_id``,
    ``quality``) outside the held-out fold.  Null and empty texts have only
    zeros as statistics and are scored like any other.
    """
    rows, counts = labelled_sample(docs, labels.filter(id_fold(FOLDS) != HELD_OUT), "quality", TRAIN_PER_CLASS)
    known = sorted((r.doc_id, r.label, tuple(r.found)) for r in
                   with_statistics(rows, ["doc_id", "label"]).select(f"{KEPT}.*", "found").collect())
    x = np.array([r[2] for r in known]).reshape(-1, len(STATISTICS))
    start, rules = fit_rules(x, np.array([r[1] for r in known], dtype=float), counts)
    return with_statistics(docs, keep or ["doc_id"]).withColumn("score", rule_score(start, rules))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality."""
    scored = quality_scores(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), read_table(spark, tables_dir, "labels"))
    return scored.select(F.col(f"{KEPT}.doc_id").alias("doc_id"), (id_fold(FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
