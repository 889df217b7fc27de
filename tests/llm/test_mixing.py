import os
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from crmflow.llm.mixing import document_mix, fill_budget, mixed_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5), min_size=1, max_size=6), st.integers(0, 200), st.sampled_from([8, 1000]))
def test_budget_is_filled_as_well_as_possible(lengths, budget, exact):
    sizes, counts = list(lengths), list(lengths.values())
    taken = fill_budget(sizes, counts, budget, exact)
    assert all(0 <= t <= c for t, c in zip(taken, counts))
    got = sum(s * t for s, t in zip(sizes, taken))
    assert got <= budget
    assert got == sum(s * c for s, c in zip(sizes, counts)) or budget - got < max(sizes)


def expected_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, sum(sizes.values()), set(names)
    while open_:
        share = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if share * weight[s] > 3 * sizes[s]}
        if not over:
            target |= {s: share * weight[s] for s in open_}
            break
        target |= {s: 3.0 * sizes[s] for s in over}
        left, open_ = left - sum(3 * sizes[s] for s in over), open_ - over
    return target


def check(rows, result, tolerance):
    sizes = defaultdict(int)
    by_id = {}
    for doc_id, text, source in rows:
        n = len(WORD.findall(text or ""))
        sizes[source] += n
        by_id[doc_id] = (n, source)
    targets, taken = expected_targets(sizes), defaultdict(int)
    assert len(result) == len(rows)
    for r in result:
        n, source = by_id[r.doc_id]
        assert (r.size, r.source_size) == (n, sizes[source])
        assert r.target == pytest.approx(targets[source])
        assert r.taken <= 3 * n and (not n or r.taken % n == 0)
        taken[source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= tolerance


def test_mix_of_odd_rows(spark, make_docs, tmp_path):
    rows = [(i, "w " * (i % 7), f"s{i % 4}") for i in range(400)]
    rows += [(1000, None, "s1"), (1001, "a b c", None), (1002, "x " * 50000, "é"), (1003, "", "only empty"), (1004, "a\x0bb\xa0c", "s2")]
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = document_mix(spark, str(tmp_path)).collect()
    by_source = {s: [r for r in rows if r[2] == s] for s in {r[2] for r in rows}}
    check(rows, result, 50000)
    small = [r for r in result if r.target < 40000]
    assert len(small) > len(by_source["s0"])
    assert sorted(map(tuple, result)) == sorted(map(tuple, document_mix(spark, str(tmp_path)).collect()))


def test_copies_are_written_out(spark, make_docs):
    docs = make_docs([(1, "a b", "x"), (2, "c d e f g h", "y"), (3, "", "y")]).selectExpr("*", "1 as size", "2 as place")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.collect()) == [1, 1, 1]


def test_empty_table(spark, make_docs):
    assert mixed_documents(make_docs([]).limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source").collect()]
    if len({r[0] for r in rows}) == len(rows):
        check(rows, document_mix(spark, tables).collect(), 3)
