import os
import zlib

import numpy as np
import pytest

from crmflow.llm.quality import STATISTICS, document_quality, fit_rules, holds, quality_scores, rule_score, statistics
from crmflow.llm.window_network import sigmoid


def test_statistics_of_odd_texts():
    for text in (None, "", " \n\t", "\x0b"):
        assert statistics(text) == [0.0] * len(STATISTICS)
    found = dict(zip(STATISTICS, statistics("Ab ab ab\nAb ab ab\n12 | é")))
    assert (found["words"], found["repeated_lines"], found["same_as_previous"], found["longest_word"]) == (9, pytest.approx(1 / 3), 2 / 9, 2)
    assert len(statistics("x" * 300_000)) == len(STATISTICS)


def test_column_expression_equals_the_rules(spark):
    rng = np.random.default_rng(2)
    x = rng.random((600, len(STATISTICS)))
    y = ((x[:, 1] > 0.5) & (x[:, 4] <= 0.7)).astype(float)
    start, rules = fit_rules(x, y, {0: int((y == 0).sum()), 1: int((y == 1).sum())})
    expected = sigmoid(start + sum(w * holds(rule, x) for rule, w in rules.items()))
    assert ((expected >= 0.5) == y).mean() > 0.97
    rows = [(dict(zip(STATISTICS, map(float, row))),) for row in x]
    frame = spark.createDataFrame(rows, "found struct<" + ",".join(f"{s}:double" for s in STATISTICS) + ">")
    assert [r[0] for r in frame.select(rule_score(start, rules)).collect()] == pytest.approx(expected.tolist())


def test_missing_labels_and_clashing_columns(spark, make_docs):
    docs = make_docs([(1, None), (2, ""), (2, ""), (3, "a b")]).selectExpr("*", "1 as found", "2 as score", "3 as label")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scored = quality_scores(docs, labels, docs.columns).collect()
    assert len(scored) == 4 and all(0 <= r.score <= 1 for r in scored)
    assert quality_scores(make_docs([]).limit(0), labels).collect() == []


def test_held_out_documents_are_judged_well(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = dict(map(tuple, spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality").collect()))
    found = document_quality(spark, tables).collect()
    assert len(found) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
    judged = [(r.predicted, labels[r.doc_id]) for r in found if r.held_out and r.doc_id in labels]
    assert np.mean([p == y for p, y in judged]) > 0.97
