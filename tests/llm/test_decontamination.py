import hashlib
import os
import re

import pytest

from crmflow.llm.decontamination import benchmark_hits, clean_documents, document_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items):
    windows = {}
    for item_id, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[i:i + 13]), set()).add(str(item_id))
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if (w := tuple(own[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own)))
    return sorted(out)


LONG = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
ITEMS = [(1, LONG), (2, "Short item"), (10, "short, ITEM!"), (3, None), (4, "..."), (5, "a a a a a a a a a a a a a a a a"),
         (6, LONG.replace("fifteen", "Ärger")), (6, "naïve 東京")]
DOCS = [(1, LONG.upper() + " and more"), (2, None), (3, ""), (4, "a " * 40), (5, "x " * 500 + "short item"), (6, "short-item"),
        (7, "one two three four five six seven eight nine ten eleven twelve"), (8, "two " + LONG[4:]), (8, "two " + LONG[4:]),
        (9, "the NAÏVE naïve 東京 x"), (10, "x " * 60000 + LONG)]


@pytest.mark.parametrize("block_windows", [200_000, 7])
def test_hits_match_brute_force(spark, make_docs, tmp_path, block_windows, monkeypatch):
    import crmflow.llm.decontamination as module

    monkeypatch.setattr(module.benchmark_hits, "__defaults__", (None, 13, 3, block_windows))
    make_docs(DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = sorted(map(tuple, document_contamination(spark, str(tmp_path)).collect()))
    assert got == brute_force(DOCS, ITEMS)


def test_clean_documents_keep_all_columns(spark, make_docs):
    docs = make_docs(DOCS).selectExpr("*", "1 as n_words", "2 as spans", "3 as kept", "4 as `a.b`")
    clean = clean_documents(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3, 5, 7, 10]


def test_empty_tables(spark, make_docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert benchmark_hits(make_docs(DOCS).limit(0), items).collect() == []
    assert clean_documents(make_docs(DOCS), items.limit(0)).count() == len(DOCS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{tables}/{t}.parquet").select(k, "text").collect()]
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, document_contamination(spark, tables).collect())) == brute_force(docs, items)
