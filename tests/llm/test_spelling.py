import random
import re
from collections import Counter

import pytest

from crmflow.llm import letter_trie, spelling
from crmflow.llm.letter_trie import LetterTrie, one_edit_apart
from crmflow.llm.spelling import spelling_variants


def edits(word, letters):
    """Every string that one inserted, deleted or replaced letter makes of a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(texts, least=7):
    """Plain version: count words, try all edits of each, follow the forms one by one."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if c > 1 and len(w) >= least}
    letters = set("".join(n))
    near = {w: edits(w, letters) & n.keys() for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return out


def made_up_texts(seed=3):
    """Random words with misspelled copies, and chains of ever rarer forms."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("etaoinéÿk", k=rng.randint(5, 12))) for _ in range(150)]
    words += [w[:i] + rng.choice("etaé") + w[i + 1 :] for w in words for i in (1, 4)] + [w[:-1] for w in words]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(40)]
    chain = ["chainlink", "chainlinks", "chainlinkss", "chainlinksss"]
    texts += [" ".join([w] * (2 * 10**i)) for i, w in enumerate(reversed(chain))]
    return [*texts, None, "", "×÷ Ünderline ünderline UNDERLINE—underline", "a" * 99 + " " + "a" * 99, "日本語 mixedünd mixedünd日"]


@pytest.mark.parametrize("part_words", [10_000, 20])
def test_words_forms_and_roots(spark, make_docs, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    texts = made_up_texts()
    found = spelling_variants(make_docs(list(enumerate(texts)))).collect()
    assert {r.word: tuple(r)[1:2] + tuple(r)[2:] for r in found} == expected(texts)
    assert len(found) == len({r.word for r in found})
    chained = {r.word: r.root for r in found if r.word.startswith("chainlink")}
    assert set(chained.values()) == {"chainlink"} and len(chained) == 4


def test_one_class_over_many_parts(spark, make_docs, monkeypatch):
    monkeypatch.setattr(spelling, "PART_WORDS", 7)
    words = ["zz" + a + b + "kkkk" for a in "bcdfg" for b in "bcdfg"]  # all have none of the upper letters
    texts = [" ".join(words * 2)]
    assert {r.word: tuple(r)[1:] for r in spelling_variants(make_docs([(1, texts[0])])).collect()} == expected(texts)


def test_no_words(spark, make_docs):
    assert spelling_variants(make_docs([(1, None), (2, ""), (3, "too short to count")])).collect() == []
    assert spelling_variants(make_docs([(1, "x")]).limit(0)).collect() == []


def test_clashing_columns(spark):
    docs = spark.createDataFrame([("wording wording", 1, "x"), ("wording", 1, "y")], "text string, n long, word string")
    assert [tuple(r) for r in spelling_variants(docs).collect()] == [("wording", None, "wording", 3, 0, None)]


@pytest.mark.parametrize("leaf_words", [256, 2])
def test_trie_finds_all_pairs(monkeypatch, leaf_words):
    monkeypatch.setattr(letter_trie, "LEAF_WORDS", leaf_words)
    rng = random.Random(1)
    words = {"".join(rng.choices("abcé", k=rng.randint(7, 9))) for _ in range(700)} | {"a" * n for n in (31, 32, 33, 34)} | {"a" * 32 + "b"}
    words = sorted(words)
    near = {(a, b) for i, a in enumerate(words) for b in words[i + 1 :] if b in edits(a, "abcé")}
    assert all(one_edit_apart(a, b) and one_edit_apart(b, a) for a, b in near)
    trie = LetterTrie(words, 7)
    found = [tuple(sorted((words[i], words[j]))) for a, b in trie.near_pairs(trie) for i, j in zip(a, b)]
    assert len(found) == len(set(found)) and set(found) == near
    some, others = words[::2], words[1::2]
    found = [(some[i], others[j]) for a, b in LetterTrie(some, 7).near_pairs(LetterTrie(others, 7)) for i, j in zip(a, b)]
    between = [(a, b) if a in set(some) else (b, a) for a, b in near if (a in set(some)) != (b in set(some))]
    assert sorted(found) == sorted(between)


def test_very_long_words(spark, make_docs):
    long = "ab" * 100_000
    found = spelling_variants(make_docs([(1, f"{long} {long} {long[1:]} {long[1:]} {long}b {long}cd {long}cd")]))
    assert {(len(r.word), r.n, r.n_near) for r in found.collect()} == {(200_000, 2, 1), (199_999, 2, 1), (200_002, 2, 0)}
