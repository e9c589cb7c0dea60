import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerflow.llm import huffman
from ledgerflow.llm.tokens import tokenizer_path


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 10**9), min_size=2, max_size=60), st.integers(6, 20))
def test_lengths_fit_the_limit_and_the_code_space(counts, limit):
    lengths = huffman.code_lengths(np.array(counts), limit)
    used = [int(n) for n, c in zip(lengths, counts) if c]
    assert all(0 < n <= limit for n in used) and all(n == 0 for n, c in zip(lengths, counts) if not c)
    assert sum(2.0 ** -n for n in used) <= 1


def test_unlimited_lengths_are_as_short_as_huffman_codes():
    assert sorted(huffman.code_lengths(np.array([1, 1, 2, 4, 8]))) == [1, 2, 3, 4, 4]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 300), min_size=1, max_size=400), min_size=1, max_size=8), st.integers(9, 20))
def test_round_trip_of_blocks(documents, limit):
    ids = np.concatenate(documents).astype(np.uint32)
    bounds = np.concatenate([[0], np.cumsum([len(d) for d in documents])])
    lengths = huffman.code_lengths(np.bincount(ids), limit)
    coded = huffman.encode(ids, bounds, lengths, huffman.canonical_codes(lengths))
    back = huffman.decode(*coded, np.diff(bounds), *huffman.decoding_table(lengths))
    assert back.tolist() == ids.tolist()


def test_files_give_back_all_documents_in_order(spark, scratch):
    texts = ["b " * 400, None, "", "a  b\n", "語 é", "tie", "tie", "a <|endoftext|> b"]
    ids = [5, 3, 9, 1, 7, 2, 2, -4]
    documents = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id bigint, text string, part int")
    huffman.write_ids(documents.repartition(3), f"{scratch}/coded")
    rows = sorted(huffman.document_positions(spark, f"{scratch}/coded").collect(), key=lambda r: r.start)
    whole = Tokenizer.from_file(tokenizer_path())
    start = 0
    for r, (i, t) in zip(rows, sorted(zip(ids, texts), key=lambda p: p[0]), strict=True):
        tokens = whole.encode(t or "", add_special_tokens=False).ids + [0]
        assert (r.doc_id, r.start, r.n_tokens) == (i, start, len(tokens))
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(tokens)}I", *tokens))
        start += len(tokens)


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_inputs(spark, scratch, texts):
    documents = spark.createDataFrame([(1, t) for t in texts], "doc_id bigint, text string")
    huffman.write_ids(documents, f"{scratch}/coded")
    assert huffman.document_positions(spark, f"{scratch}/coded").count() == len(texts)
