import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crmflow.llm.texts import worker_local
from crmflow.llm.token_codes import PackedIds, pack_ids
from crmflow.llm.token_output import TOKENIZER_FILE, PieceEncoder, document_token_ids, token_id_digests


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=1500), st.data())
def test_packed_ids_round_trip_and_random_access(ids, data):
    packed = PackedIds(pack_ids(np.array(ids, dtype=np.uint32)))
    assert packed.read(0, len(ids)).tolist() == ids
    if ids:
        i = data.draw(st.integers(0, len(ids) - 1))
        j = data.draw(st.integers(i, len(ids)))
        assert packed[i] == ids[i]
        assert packed.read(i, j).tolist() == ids[i:j]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.text(alphabet=" \n\t\r\x0b\x1c\x85\xa0\u3000ab'.é1s,#\x02", max_size=12), min_size=1, max_size=20))
def test_pieces_encode_like_whole_texts(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoder = worker_local("test_encoder", lambda: PieceEncoder(path))
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))]
    assert got == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("text", ["a <|endoftext|> b", "<|endoftext|>", "end.<|endoftext|>\n\n Next  one ", "x<|endoftext|><|endoftext|>y", "<|endof text|>"])
def test_names_of_added_tokens_have_their_own_ids(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert [np.frombuffer(x, "<u4").tolist() for x in PieceEncoder(path).encode(pa.array(["plain text", text]))][1] == ids
    assert (50256 in ids) == ("<|endoftext|>" in text)


def expected(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    out, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_digests_match_direct_encoding(spark, make_docs):
    rows = [(5, "Hello  world,\n\n it's\tfine"), (1, None), (9, ""), (3, "   x y \n"), (-4, "naïve 東京 😀 ...###"),
            (7, "a" * 3000 + " b" * 5000), (8, "Hello  world"), (8, "Hello  world"), (10, "<|endoftext|> they'll"), (11, "a <|endoftext|> b")]
    got = sorted(map(tuple, token_id_digests(spark, make_docs(rows)).collect()), key=lambda r: r[1])
    assert got == expected(rows)


def test_empty_table(spark, make_docs):
    assert token_id_digests(spark, make_docs([]).limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted(map(tuple, document_token_ids(spark, tables).collect()), key=lambda r: r[1])
    assert got == expected(rows)
