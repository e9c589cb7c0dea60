import struct
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerflow.llm import packing
from ledgerflow.llm.tokens import BatchEncoder, read_vocabulary, tokenizer_path

ODD_TEXTS = ["", None, " ", "a  b", "x \n y", "don't  won't", "日本 語 é", "<|endoftext|> end", "word " * 3000, "tie", "tie"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*" \n\tab'sé9!\u0085語", "<|endoftext|>"]), max_size=40).map("".join), min_size=1, max_size=20))
def test_cached_ids_equal_the_tokenizer(texts):
    import pyarrow as pa

    whole = Tokenizer.from_file(tokenizer_path())
    ids, bounds = BatchEncoder(read_vocabulary(None)).encode(pa.array(texts))
    found = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert found == [whole.encode(t, add_special_tokens=False).ids + [0] for t in texts]


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=60), st.sampled_from([4, 16, 32]))
def test_pieces_cover_documents_and_fill_sequences(sizes, capacity):
    sizes = np.array(sizes)
    pieces = packing.pack(sizes, capacity)
    for document, size in enumerate(sizes):
        own = sorted(pieces[pieces[:, 0] == document][:, 1:3].tolist())
        assert sum(n for _, n in own) == size
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and own[0][0] == 0
    used = 0
    for sequence in np.unique(pieces[:, 3]):
        own = sorted(pieces[pieces[:, 3] == sequence][:, [4, 2]].tolist())
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))
        used += 1
        assert sum(n for _, n in own) <= capacity
    assert used * capacity - sizes.sum() < capacity


def test_whole_documents_go_to_the_cheapest_sequence_with_room():
    # Two sequences are opened for 6, 5, 3 and 2 tokens; each pair fills one.
    pieces = packing.pack(np.array([2, 3, 5, 6]), 8)
    homes = {int(d): int(s) for d, _, _, s, _ in pieces}
    assert homes[3] == homes[0] and homes[2] == homes[1] and homes[3] != homes[2]


def test_spark_pieces_rebuild_every_document(spark):
    rows = [(i if i != 3 else None, t, "clash") for i, t in enumerate(ODD_TEXTS)] + [(0, "again", "x")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(3)
    found = packing.packed_sequences(documents, block_tokens=64).collect()
    whole = Tokenizer.from_file(tokenizer_path())
    built = {}
    for r in sorted((r for r in found if r.doc_id not in (0, None)), key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(built.get(r.doc_id, b"")) // 4 and len(r.ids) == 4 * r.length
        built[r.doc_id] = built.get(r.doc_id, b"") + bytes(r.ids)
    for i, t in enumerate(ODD_TEXTS):
        if i not in (0, 3):
            ids = whole.encode(t or "", add_special_tokens=False).ids + [0]
            assert built[i] == struct.pack(f"<{len(ids)}I", *ids)
    assert sum(r.doc_id == 0 for r in found) == 2 and sum(r.doc_id is None for r in found) == 1
    digests = packing.piece_digests(packing.packed_sequences(documents, block_tokens=64)).collect()
    assert {r.ids_crc32 for r in digests} == {zlib.crc32(bytes(r.ids)) for r in found}


def test_no_documents_give_no_pieces(spark):
    assert packing.packed_sequences(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
