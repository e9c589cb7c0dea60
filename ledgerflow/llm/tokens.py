"""Token ids of whole texts, encoded word by word.

A byte-level BPE tokenizer first splits a text by a pattern and then merges
bytes within each piece.  A single space followed by a visible character always
starts a new piece, so a text can be cut there.  Most words of a batch of texts
repeat: each distinct one is encoded once, all of them in one call, and the ids
are laid out with array operations.

Texts that end in a space, or in which white space follows a space, cannot be cut
that way and are encoded whole.  Texts that contain one of the tokens added to the
vocabulary, such as ``<|endoftext|>``, go to the tokenizer as they are.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

#: How the vocabulary's text is cut into pieces before merging.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_UNCUT = r" [\s\p{Z}\x0b\x1c-\x1f\x{85}]| $"


def tokenizer_path() -> str:
    """The default vocabulary file, in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary:
    visible Latin-1 characters stand for themselves, the rest follow from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _byte_pairs(vocabulary: dict) -> dict[bytes, int]:
    """The bytes of each learned token and its id, which must rank the merges."""
    ids, merges = vocabulary["model"]["vocab"], vocabulary["model"]["merges"]
    ranks = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if any(a >= b for a, b in zip(ranks, ranks[1:])):
        raise ValueError("the ids of the vocabulary do not follow its merges")
    added = {token["content"] for token in vocabulary.get("added_tokens") or []}
    byte_of = {letter: byte for byte, letter in _byte_letters().items()}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in ids.items() if token not in added}


class BatchEncoder:
    """Encodes batches of texts."""

    def __init__(self, vocabulary: str):
        parsed = json.loads(vocabulary)
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._added = [token["content"] for token in parsed.get("added_tokens") or []]
        pairs = _byte_pairs(parsed)
        self._pairs = tiktoken.Encoding("words", pat_str=_PIECES, mergeable_ranks=pairs, special_tokens={})
        self._after_space = np.zeros(max(pairs.values()) + 1, bool)
        self._after_space[[i for token, i in pairs.items() if token.startswith(b" ")]] = True

    def encode_one(self, text: str) -> list[int]:
        """The ids of one text."""
        if any(token in text for token in self._added):
            return self._tokenizer.encode(text, add_special_tokens=False).ids
        return self._pairs.encode_ordinary(text)

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids, where each word of the texts lies in it and how long it is, and
        the first word of each text."""
        texts = pc.fill_null(texts, "")
        uncut = pc.match_substring_regex(texts, _UNCUT)
        for token in self._added:
            uncut = pc.or_(uncut, pc.match_substring(texts, token))
        words = pc.split_pattern(pc.if_else(uncut, "", texts), " ")
        firsts = np.asarray(words.offsets)[:-1].astype(np.int64) - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        # Only a first word can be empty, and those are encoded below.
        distinct = pc.if_else(pc.equal(coded.dictionary, ""), "-", coded.dictionary)
        line = pc.binary_join(pa.ListArray.from_arrays([0, len(distinct)], distinct), " ")[0].as_py()
        pool = self._pairs.encode_to_numpy(f" {line}") if len(distinct) else np.zeros(0, np.uint32)
        begins = np.append(np.flatnonzero(self._after_space[pool]), len(pool))
        if len(begins) != len(distinct) + 1:
            raise ValueError("a word was not cut at its space")
        places = np.asarray(coded.indices)
        starts, sizes = begins[places], np.diff(begins)[places]

        # The first word of a text has no space before it; an uncut text is its own first word.
        heads = [self.encode_one(text if whole else text.split(" ", 1)[0])
                 for text, whole in zip(texts.to_pylist(), uncut.to_pylist())]
        head_sizes = np.fromiter(map(len, heads), np.int64, len(heads))
        starts[firsts] = len(pool) + np.cumsum(head_sizes) - head_sizes
        sizes[firsts] = head_sizes
        own = np.fromiter((i for head in heads for i in head), np.uint32, int(head_sizes.sum()))
        return np.concatenate([pool, own]), starts, sizes, firsts

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text, without an end id.  Null is empty."""
        _, _, sizes, firsts = self._words(texts)
        return np.diff(np.append(0, np.cumsum(sizes))[np.append(firsts, len(sizes))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each followed by the end id, and the bounds of
        each text in them (one more than there are texts).  Null is empty."""
        pool, starts, sizes, firsts = self._words(texts)
        pool = np.append(pool, np.uint32(END_ID))
        ends = np.append(firsts[1:], len(sizes))
        starts, sizes = np.insert(starts, ends, len(pool) - 1), np.insert(sizes, ends, 1)
        stops = np.cumsum(sizes)
        places = np.repeat((starts - (stops - sizes)).astype(np.int32), sizes)
        places += np.arange(len(places), dtype=np.int32)
        last = ends + np.arange(len(ends))  # where each text's end id went among the words
        return pool[places], np.concatenate([[0], stops[last]]).astype(np.int64)


@lru_cache(maxsize=1)
def batch_encoder(vocabulary: str) -> BatchEncoder:
    """This worker's encoder, kept from task to task."""
    return BatchEncoder(vocabulary)


def read_vocabulary(path: str | None) -> str:
    """The text of a tokenizer file, to be sent to the tasks."""
    with open(path or tokenizer_path(), encoding="utf-8") as file:
        return file.read()


def id_type(vocabulary: str) -> np.dtype:
    """The smallest unsigned type that holds every id of a vocabulary."""
    parsed = json.loads(vocabulary)
    ids = [*parsed["model"]["vocab"].values(), *(token["id"] for token in parsed.get("added_tokens") or [])]
    return np.min_scalar_type(max(ids))


def byte_views(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The slices of an array between consecutive bounds, as binary values."""
    data = np.ascontiguousarray(ids)
    offsets = (bounds * data.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())
