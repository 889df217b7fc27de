import os
import re
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from crmflow.llm import alignment
from crmflow.llm.alignment import align_tokens, byte_level_alphabet, link_counts, with_link_counts

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not os.path.exists(FILES[0]), reason="TOKENIZER_DIR names no folder with the tokenizers")

TEXTS = [None, "", " ", "word", "The old man  went\thome.\n\n  He's 42 years, 3 days old!\r\n", "  two before", "trailing  ", "naïve café – “quoted” ½",
         "<|endoftext|> <s> </s> <0x41> <unk>", "今日は天気がいい。 다음", "emoji 👩‍👩‍👧 \x00\x1c \x1c!", "mark ▁ here", "no-break  space  x",
         "The old man went home. " * 40, "antidisestablishmentarianism" * 300, "\n", "a \n b", "http://example.org/a?b=c&d=%20 x_y"]


def spelled(text):
    """Ids and bytes of all tokens of the whole text by both tokenizers, or nothing where they do not spell it out."""
    if not text:
        return [], []
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    alphabet, names = byte_level_alphabet(), {i: t for t, i in a.get_vocab().items()}
    left = [(i, bytes(alphabet[c] for c in names[i])) for i in a.encode(" " + text, add_special_tokens=False).ids]
    pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    right = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()) for i, p in pieces]
    same = b"".join(t for _, t in left) == b"".join(t for _, t in right) == (" " + text).encode()
    return (left, right) if same else ([], [])


def expected(texts):
    """Plain version: walk over the bytes of whole texts, compare every pair of ends."""
    rows, counts = [], Counter()
    for text in texts:
        left, right = spelled(text)
        ends = [list(accumulate(len(t) for _, t in side)) for side in (left, right)]
        shared, groups, links, start = set(ends[0]) & set(ends[1]), [], [], 0
        for end in sorted(shared):
            sides = [",".join(str(i) for (i, _), e in zip(side, own) if start < e <= end) for side, own in zip((left, right), ends)]
            groups.append("|".join(sides))
            start = end
        last = {e: i for (i, _), e in zip(right, ends[1])}
        links = [(i, last[e]) for (i, _), e in zip(left, ends[0]) if e in last]
        counts.update(links)
        rows.append((len(left), len(right), len(groups), links, ";".join(groups)))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [(n_a, n_b, n, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), groups)
            for n_a, n_b, n, links, groups in rows]


def aligned_rows(docs, keep=("doc_id",)):
    aligned = align_tokens(docs, *FILES, keep=list(keep))
    columns = ("kept", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    return with_link_counts(aligned, link_counts(aligned)).select(*columns).collect()


@pytest.mark.parametrize("known", [20_000_000, 500])
def test_groups_and_links(spark, make_docs, monkeypatch, known):
    monkeypatch.setattr(alignment, "KNOWN", known)
    monkeypatch.setattr(alignment, "TEXTS", 4)
    found = {r.kept.doc_id: tuple(r)[1:] for r in aligned_rows(make_docs(list(enumerate(TEXTS))))}
    for i, row in enumerate(expected(TEXTS)):
        assert found[i] == row, TEXTS[i]
    assert found[11][0] == 0 and found[4][0] > 0


def test_empty_table_repeated_rows_and_clashing_columns(spark, make_docs):
    docs = make_docs([(1, "One two."), (1, "One two."), (2, None)])
    assert aligned_rows(docs.limit(0)) == []
    found = aligned_rows(docs.withColumnRenamed("source", "groups"), ["doc_id", "groups"])
    assert sorted((r.kept.doc_id, r.n_a, r.count_sum) for r in found) == [(1, 3, 6), (1, 3, 6), (2, 0, 0)]
