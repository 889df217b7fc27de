import os
import random
import zlib

import numpy as np
import pytest

from crmflow.llm.toxicity import document_toxicity, harmless_documents, pieces_of, train, words_of
from crmflow.llm.window_network import WindowNetwork, sigmoid, trigram_buckets, window_places, windows_of


def test_windows_cover_every_word():
    for n in (0, 1, 63, 64, 65, 96, 97, 1000):
        doc, start = windows_of(np.array([n, 5]))
        assert (doc == 0).sum() == max(1, -(-(n - 64) // 32) + 1)
        assert set(range(n)) == {i for s in start[doc == 0] for i in range(s, min(s + 64, n))}


def test_gradients_match_differences():
    words = [f"w{i}".encode() for i in range(9)]
    network = WindowNetwork({w: i + 1 for i, w in enumerate(words)}, np.arange(10) / 5, 3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    numbers, trigrams = np.arange(10), trigram_buckets(words + [b"other"])
    lengths = np.array([7, 3])
    places, present = window_places(np.zeros(2, int), np.array([0, 7]), lengths, 10)
    labels, importance = np.array([1.0, 0.0]), np.array([1.0, 2.0])

    def loss():
        gates = network.word_inputs(numbers, trigrams) @ network.weights["inward"] + network.weights["gate"]
        p = sigmoid(network.forward(gates, places, present)[0].astype(float))
        return -(importance * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum() / importance.sum()

    grads = network.gradients(numbers, trigrams, places, present, labels, importance)
    rng = np.random.default_rng(0)
    for name, grad in grads.items():
        flat = network.weights[name].reshape(-1)
        strongest = np.argsort(-np.abs(grad.reshape(-1)))[:5]
        for i in np.r_[strongest, rng.integers(0, flat.size, 2)]:
            old = flat[i]
            flat[i] = old + 1e-3
            up = loss()
            flat[i] = old - 1e-3
            down = loss()
            flat[i] = old
            assert grad.reshape(-1)[i] == pytest.approx((up - down) / 2e-3, abs=2e-4, rel=0.02), name


def made_up_rows(n):
    """Invented word sequences; every third has one of two marker words that stand for insults."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        words = [f"word{rng.randint(0, 60)}" for _ in range(rng.choice([5, 40, 300]))]
        if i % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(["badword", "worseword"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_one_bad_word_marks_a_long_text():
    rows = made_up_rows(400)
    model = train(rows[:300], {0: 200, 1: 100})
    scores = model.score([r[1] for r in rows[300:]])
    assert ((scores >= 0.3) == np.array([r[2] for r in rows[300:]], dtype=bool)).mean() > 0.95
    odd = model.score([None, "", "  ", "x " * 70000 + "badword " + "y " * 500, "one"])
    assert ((odd >= 0) & (odd <= 1)).all() and odd[0] == odd[1] == odd[2] < 0.3


def test_one_bad_word_marks_a_long_text_without_spaces():
    rng = random.Random(6)
    words = ["".join(chr(0x4E00 + rng.randrange(300)) for _ in range(rng.choice([1, 2, 2, 3]))) for _ in range(61)]
    rows = []  # made-up words written without spaces; every third text has one of two markers that stand for insults
    for i in range(900):
        text = rng.choices(words, k=rng.choice([5, 40, 300]))
        if i % 3 == 0:
            text[rng.randrange(len(text))] = rng.choice(["\u9f8d\u9f9c", "\u9f98\u9f96"])
        rows.append((i, "".join(text), int(i % 3 == 0)))
    scores = train(rows[:800], {0: 533, 1: 266}).score([r[1] for r in rows[800:]])
    assert ((scores >= 0.3) == np.array([r[2] for r in rows[800:]], dtype=bool)).mean() > 0.95


def test_pieces_of_text_without_spaces():
    assert [p.decode() for p in pieces_of("One 今日は、 été")] == ["one", "今日", "日は", "は、", "été"]
    assert pieces_of("Достопримечательность naïve") == words_of("Достопримечательность naïve")
    assert len(pieces_of("ж" * 5000)) == 4999 and pieces_of(None) == []


def test_harmless_rows_keep_all_columns(spark, make_docs):
    rows = made_up_rows(300)
    docs = make_docs([*((i, t) for i, t, _ in rows), (900, None), (1, rows[1][1])]).selectExpr("*", "1 as score", "2 as label", "3 as kept")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5000, None)], "doc_id long, toxic int")
    kept = harmless_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 900 in ids and ids.count(1) == 2
    assert sum(i % 3 == 0 for i in ids if i < 300) < 15 and sum(i % 3 != 0 for i in ids if i < 300) > 185


def test_without_labels_or_rows(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert harmless_documents(make_docs([(1, "a b")]), labels).count() == 1
    assert harmless_documents(make_docs([]).limit(0), labels).count() == 0


def test_held_out_documents_are_judged_well(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = dict(map(tuple, spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic").collect()))
    found = document_toxicity(spark, tables).collect()
    assert len(found) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    judged = [(r.predicted, labels[r.doc_id]) for r in found if r.held_out and r.doc_id in labels]
    hits = [p for p, y in judged if y == 1]
    misses = [p for p, y in judged if y == 0]
    assert np.mean(hits) > 0.8 and np.mean(misses) < 0.03
