"""Packing documents into training sequences of equal attention cost.

A step over a batch of sequences takes as long as its most expensive one.  A
document of n tokens costs ``LINEAR * n + QUADRATIC * n * n``: the first part for
the layers that look at one token at a time, the second for attention within
the document.  Documents are placed in descending order of cost, each into the
sequence that has cost least so far among those with room for it.

Every task packs its own documents in blocks of a few million tokens, so no
data is shuffled, memory is bounded by a block, and each block leaves less than
one sequence of padding.  A document longer than a sequence is cut into full
sequences and a rest; a rest that no longer fits anywhere is cut to fill the
room that is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.session import prepare
from ledgerflow.llm.tokens import batch_encoder, byte_views, read_vocabulary

#: Relative cost of a token in the layers and of a pair of tokens in attention.
LINEAR, QUADRATIC = 1.0, 1.0 / 2048
SEQUENCE_TOKENS = 1024
BLOCK_TOKENS = 1 << 22

PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, ids binary")


def cost(tokens: np.ndarray) -> np.ndarray:
    return LINEAR * tokens + QUADRATIC * tokens.astype(np.float64) ** 2


def pack(sizes: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places documents of the given token counts.

    Returns one row ``(document, start, length, sequence, offset)`` per piece.
    The pieces of a document cover it once, sequences are filled from offset 0
    without gaps, and all but ``capacity - 1`` tokens of their room are used.
    """
    full = sizes // capacity
    owners = np.repeat(np.arange(len(sizes)), full)
    nth = np.arange(len(owners)) - np.repeat(np.cumsum(full) - full, full)
    whole = np.stack([owners, nth * capacity, np.full(len(owners), capacity),
                      np.arange(len(owners)), np.zeros(len(owners), np.int64)], axis=1).astype(np.int64)

    rest = sizes - full * capacity
    order = np.argsort(-rest, kind="stable")
    order = order[rest[order] > 0]
    count = -(-int(rest.sum()) // capacity)
    room, spent = np.full(count, capacity), np.zeros(count)
    pieces, homeless = [], []

    def place(document: int, start: int, length: int, sequence: int) -> None:
        pieces.append((document, start, length, len(owners) + sequence, capacity - room[sequence]))
        room[sequence] -= length
        spent[sequence] += costs[length]

    costs = cost(np.arange(capacity + 1))
    for document in order.tolist():
        length = int(rest[document])
        sequence = int(np.argmin(np.where(room >= length, spent, np.inf)))
        if room[sequence] >= length:
            place(document, int(full[document]) * capacity, length, sequence)
        else:
            homeless.append(document)
    open_ones = iter(np.argsort(-room, kind="stable").tolist())
    sequence = next(open_ones, 0)
    for document in homeless:
        start, left = int(full[document]) * capacity, int(rest[document])
        while left:
            while not room[sequence]:
                sequence = next(open_ones)
            length = min(left, int(room[sequence]))
            place(document, start, length, sequence)
            start, left = start + length, left - length
    return np.concatenate([whole, np.array(pieces, np.int64).reshape(-1, 5)])


def packed_sequences(documents: DataFrame, tokenizer: str | None = None,
                     capacity: int = SEQUENCE_TOKENS, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` and ``length`` of the piece in its
    document, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and the
    ``ids`` as little-endian unsigned 32-bit integers.

    A document is its ids and one end id, so a null or empty text is one piece
    of length 1.  Rows that share a ``doc_id``, or have none, are packed each for
    itself.  No documents give no rows.  Columns other than ``doc_id`` and
    ``text`` are not read.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list]]:
        encoder, names, parts, sizes, held = batch_encoder(vocabulary.value), [], [], [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, bounds = encoder.encode(batch["text"])
            names, parts, sizes = names + [batch["doc_id"]], parts + [ids], sizes + [np.diff(bounds)]
            held += len(ids)
            if held >= block_tokens:
                yield names, parts, sizes
                names, parts, sizes, held = [], [], [], 0
        if names:
            yield names, parts, sizes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        for names, parts, each in blocks(batches):
            ids, sizes, doc_ids = np.concatenate(parts), np.concatenate(each), pa.concat_arrays(names)
            pieces = pack(sizes, capacity)
            pieces = pieces[np.lexsort((pieces[:, 4], pieces[:, 3]))]
            document, start, length, place, offset = pieces.T
            begins = (np.cumsum(sizes) - sizes)[document] + start
            for at in range(0, len(pieces), 4096):
                cut = slice(at, at + 4096)
                bounds = np.concatenate([[0], np.cumsum(length[cut])])
                taken = np.repeat(begins[cut] - bounds[:-1], length[cut]) + np.arange(bounds[-1])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(document[cut])), pa.array(start[cut]), pa.array(length[cut]),
                     pa.array(sizes[document[cut]]), pa.array(sequence + place[cut]), pa.array(offset[cut]),
                     byte_views(ids[taken], bounds)],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += int(place.max()) + 1

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, PIECES)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents into sequences of at most 1024 tokens."""
    prepare(spark)
    return piece_digests(packed_sequences(spark.read.parquet(f"{tables_dir}/documents.parquet")))
