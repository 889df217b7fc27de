import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parents[2]))
import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_stage_works_on_what_was_kept(spark, tmp_path, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    schema, sizes = docs.dtypes, [docs.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(f"{tmp_path}/{i}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{i}")
        sizes.append(docs.count())
        assert docs.select("doc_id").subtract(before.select("doc_id")).count() == 0
        if i < 4:
            assert docs.dtypes == schema
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0
    assert sizes[5] == sizes[4]


def test_run_gives_one_row_per_mixed_document(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = sorted(corpus_pipeline.run(spark, tables).collect(), key=lambda r: r.start)
    assert rows and rows[0].start == 0
    assert all(a.start + a.n_tokens == b.start and a.doc_id <= b.doc_id for a, b in zip(rows, rows[1:]))
