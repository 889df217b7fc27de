import os
import random
import re

import numpy as np
import pytest
import xxhash

from crmflow.llm.gray_index import GrayIndex, smallest_linked
from crmflow.llm.simhash import document_components, near_links, one_per_component, simhash_components
from crmflow.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def slow_components(keys, prints):
    root = list(range(len(keys)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(keys)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((find(i), find(j)), key=lambda k: keys[k])
                root[b] = a
    return [keys[find(i)] for i in range(len(keys))]


def near_prints(seed, n, centres, flips):
    rng = random.Random(seed)
    middle = [rng.getrandbits(64) for _ in range(centres)]
    out = set()
    while len(out) < n:
        value = rng.choice(middle)
        for place in rng.sample(range(64), rng.randint(0, flips)):
            value ^= 1 << place
        out.add(value)
    return sorted(out)


@pytest.mark.parametrize("flips", [2, 6])
def test_index_finds_every_near_pair(flips):
    values = np.array(near_prints(1, 700, 5, flips), dtype=np.uint64)
    groups = np.repeat([0, 1, 2], [1, 300, 399])
    found = {(a, b) for x, y in GrayIndex(values, groups).near_pairs(3) for a, b in zip(x.tolist(), y.tolist())}
    expected = {(i, j) for j in range(700) for i in range(j)
                if groups[i] == groups[j] and (int(values[i]) ^ int(values[j])).bit_count() <= 3}
    assert found == expected


def test_smallest_linked_follows_chains():
    pairs = [(np.array([4, 3]), np.array([5, 4])), (np.array([1, 3]), np.array([2, 6]))]
    assert smallest_linked(7, pairs).tolist() == [0, 1, 1, 3, 3, 3, 3]


@pytest.mark.parametrize("group_rows", [20_000, 40])
def test_links_join_the_same_prints_as_all_pairs(spark, group_rows):
    values = near_prints(7, 600, 8, 5)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = near_links(spark.createDataFrame([(v,) for v in signed], "bits long"), 3, group_rows)
    got = {r.a: r.b for r in connected_components(links).collect()}
    assert [got.get(v, v) for v in signed] == slow_components(signed, values)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 61)}


BASE = " ".join(f"w{i}" for i in range(400))
ROWS = [(7, BASE), (3, BASE + " tail"), (9, BASE.upper()), (4, None), (5, ""), (6, " \n"), (8, "One  two"), (2, "one two"),
        (1, "x " * 70000), (10, "a b\x0bc d"), (11, BASE), (11, BASE), (12, "solo text here")]


def test_components_of_odd_rows(spark, make_docs):
    got = sorted((r.doc_id, r.bits & (1 << 64) - 1, r.component_id) for r in simhash_components(make_docs(ROWS)).collect())
    prints = [slow_fingerprint(t) for _, t in ROWS]
    assert got == sorted(zip([r[0] for r in ROWS], prints, slow_components([r[0] for r in ROWS], prints)))


def test_one_row_of_each_group_stays(spark, make_docs):
    docs = make_docs(ROWS).selectExpr("*", "1 as bits", "2 as component_id", "3 as first")
    kept = one_per_component(docs)
    groups = {r.component_id for r in simhash_components(make_docs(ROWS)).collect()}
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)
    again = make_docs([(5, BASE), (5, BASE), (6, BASE)])
    assert [r.doc_id for r in one_per_component(again).collect()] == [5]


def test_rows_that_share_an_id_but_not_a_text_are_judged_apart(spark, make_docs):
    other, third = (" ".join(f"{c}{i}" for i in range(400)) for c in "xy")
    docs = make_docs([(1, BASE), (5, BASE), (5, other), (5, third), (5, third), (7, other), (8, third), (None, BASE)])
    kept = sorted(((r.doc_id or 0, r.text) for r in one_per_component(docs).collect()))
    assert kept == sorted([(0, BASE), (1, BASE), (5, other), (5, third)])


def test_empty_table(spark, make_docs):
    assert simhash_components(make_docs([]).limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    prints = [slow_fingerprint(d.text) for d in docs]
    expected = zip([d.doc_id for d in docs], [f"{p:016x}" for p in prints], slow_components([d.doc_id for d in docs], prints))
    assert sorted(map(tuple, document_components(spark, tables).collect())) == sorted(expected)
