import pandas as pd
from hypothesis import given
from hypothesis import strategies as st

from crmflow.llm.phrases import Fingerprinter, compare, likeness, phrase_ends, with_fingerprints


def slow_phrases(text):
    known, start, out = set(), 0, []
    for end in range(1, len(text) + 1):
        if text[start:end] not in known:
            known.add(text[start:end])
            out.append(text[start:end])
            start = end
    return out + [text[start:]] * (start < len(text))


@given(st.text(alphabet="ab\nß😀", max_size=300))
def test_phrases_match_a_direct_parse(text):
    ends = phrase_ends(text)
    assert [text[a:b] for a, b in zip([0, *ends], ends)] == slow_phrases(text)


def test_equal_phrases_have_equal_hashes():
    one, two = "abcabcabcdabcde", "xyzxabcabcabcdabcde"
    found = {}
    for text in (one, two):
        for phrase, value in zip(slow_phrases(text), Fingerprinter().phrase_hashes(text).tolist()):
            assert found.setdefault(phrase, value) == value
    assert len(set(found.values())) == len(found)


def test_signatures_estimate_shared_phrases():
    words = [f"{i * 7919 % 10007:x}" for i in range(4000)]
    fingerprint = Fingerprinter().fingerprint
    base = " ".join(words[:2000])
    for other in (base, base + " tail", " ".join(words[:1000] + words[2000:3000]), " ".join(words[2000:])):
        a, b = set(slow_phrases(base)), set(slow_phrases(other))
        got = compare(pd.Series([fingerprint(base)]), pd.Series([fingerprint(other)]))[0]
        assert abs(got - len(a & b) / len(a | b)) < 0.15


def test_odd_rows(spark, make_docs):
    rows = [(1, None), (2, ""), (3, "a"), (4, "a"), (4, "a"), (5, "ab" * 300_000), (6, " ")]
    docs = make_docs(rows).selectExpr("*", "1 as fingerprint", "2 as kept")
    found = with_fingerprints(docs).select("kept.doc_id", "fingerprint")
    prints = {r.doc_id: r.fingerprint for r in found.collect()}
    assert found.count() == len(rows)
    assert prints[1] == prints[2] == "" and prints[3] == prints[4] and len(prints[5]) == 512
    pairs = found.selectExpr("doc_id", "fingerprint as a", "'' as b").select("doc_id", likeness("a", "b").alias("near"))
    assert {r.doc_id for r in pairs.collect() if r.near == 1} == {1, 2}
    assert with_fingerprints(docs.limit(0)).collect() == []
