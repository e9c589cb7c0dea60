"""Token ids stored with canonical Huffman codes.

Frequent ids get short codes.  The codes follow from their lengths alone, so a
file set carries one small table of lengths, fitted to the counts of all ids.
No code is longer than ``MAX_BITS``, which lets a decoder look up the next id
in one table.

A document's codes form one run of bits.  They are decoded in blocks of
``BLOCK_IDS`` ids: the file keeps the number of bits of every block, so the start
of each is known and all blocks of many documents are decoded at the same time,
one id of each per step.  A reader can also begin at any block.

The files are Parquet, written and committed by Spark: ``codes`` holds one row
per document in ascending ``doc_id`` order over its part files, ``lengths`` the code
length of each id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.session import prepare
from ledgerflow.llm.tokens import batch_encoder, byte_views, id_type, read_vocabulary
from ledgerflow.session import new_scratch_dir

MAX_BITS = 20
BLOCK_IDS = 64


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Code lengths of at most ``max_bits`` for the ids counted; 0 for the others.

    Plain Huffman lengths come first.  Lengths over the limit are cut to it and
    the code space that this overdraws is won back from the rarest ids whose
    codes can still grow.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids do not fit codes of {max_bits} bits")
    used = used[np.lexsort((used, counts[used]))]  # rarest first
    parent = np.zeros(2 * len(used) - 1, np.int64)
    heap = [(int(counts[i]), node) for node, i in enumerate(used)]
    heapq.heapify(heap)
    for node in range(len(used), len(parent)):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[left] = parent[right] = node
        heapq.heappush(heap, (a + b, node))
    depth = np.zeros(len(parent), np.int64)
    for node in range(len(parent) - 2, -1, -1):
        depth[node] = depth[parent[node]] + 1
    depth = np.sort(np.minimum(depth[:len(used)], max_bits))[::-1]
    space = int((1 << (max_bits - depth)).sum()) - (1 << max_bits)
    while space > 0:
        rarest = int(np.argmax(depth < max_bits))
        space -= 1 << (max_bits - int(depth[rarest]) - 1)
        depth[rarest] += 1
    lengths[used] = np.sort(depth)[::-1]
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The codes that follow from the lengths: in order of length, then of id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    codes = np.zeros(len(lengths), np.uint64)
    if len(order):
        widest = int(lengths[order].max())
        steps = np.uint64(1) << (widest - lengths[order].astype(np.uint64))
        codes[order] = (np.cumsum(steps) - steps) >> (widest - lengths[order].astype(np.uint64))
    return codes


def encode(ids: np.ndarray, bounds: np.ndarray, lengths: np.ndarray,
           codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of many documents, each starting at a byte.

    Returns the bytes and their bounds per document, and the bits of each block
    of ids and the bounds of those per document.
    """
    sizes = np.diff(bounds)
    bits = lengths[ids].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(bits)])
    taken = -(-np.diff(ends[bounds]) // 8)
    byte_bounds = np.concatenate([[0], np.cumsum(taken)])
    starts = ends[:-1] + np.repeat(8 * byte_bounds[:-1] - ends[bounds[:-1]], sizes)

    # Each code lies within two neighbouring words of 32 bits; no bits overlap, so sums join them.
    word, shift = starts >> 5, (64 - (starts & 31) - bits).astype(np.uint64)
    spread = codes[ids] << shift
    room = int(byte_bounds[-1]) // 4 + 3
    words = np.bincount(word, (spread >> np.uint64(32)).astype(np.float64), room)
    words += np.bincount(word + 1, (spread & np.uint64(0xFFFFFFFF)).astype(np.float64), room)
    data = words.astype(np.uint32).astype(">u4").view(np.uint8)[:byte_bounds[-1]]

    blocks = -(-sizes // BLOCK_IDS)
    block_bounds = np.concatenate([[0], np.cumsum(blocks)])
    nth = np.arange(block_bounds[-1]) - np.repeat(block_bounds[:-1], blocks)
    first = np.repeat(bounds[:-1], blocks) + nth * BLOCK_IDS
    last = np.minimum(first + BLOCK_IDS, np.repeat(bounds[1:], blocks))
    return data, byte_bounds, (ends[last] - ends[first]).astype(np.uint16), block_bounds


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """For every run of ``width`` bits, the id whose code begins it and the
    length of that code, as ``id << 8 | length``."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    width = int(lengths.max()) if len(order) else 1
    table = np.zeros(1 << width, np.uint32)
    entries = (order.astype(np.uint32) << 8) | lengths[order]
    filled = np.repeat(entries, 1 << (width - lengths[order].astype(np.int64)))
    table[:len(filled)] = filled
    return table, width


def decode(data: np.ndarray, byte_bounds: np.ndarray, marks: np.ndarray, mark_bounds: np.ndarray,
           sizes: np.ndarray, table: np.ndarray, width: int) -> np.ndarray:
    """The ids of many documents; all their blocks advance together."""
    blocks = np.diff(mark_bounds)
    ends = np.concatenate([[0], np.cumsum(marks.astype(np.int64))])
    at = ends[:-1] + np.repeat(8 * byte_bounds[:-1] - ends[mark_bounds[:-1]], blocks)
    nth = np.arange(len(marks)) - np.repeat(mark_bounds[:-1], blocks)
    left = np.minimum(np.repeat(sizes, blocks) - nth * BLOCK_IDS, BLOCK_IDS)
    out = np.zeros((len(marks), BLOCK_IDS), np.uint32)

    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint32)
    window = (padded[:-3] << 24) | (padded[1:-2] << 16) | (padded[2:-1] << 8) | padded[3:]
    order = np.argsort(-left, kind="stable")  # blocks that end early are the last ones
    at, alive = at[order], np.searchsorted(-left[order], -np.arange(1, BLOCK_IDS + 1), side="right")
    for step in range(BLOCK_IDS):
        now = at[:alive[step]]
        bits = (window[now >> 3] << (now & 7).astype(np.uint32)) >> np.uint32(32 - width)
        found = table[bits]
        out[order[:alive[step]], step] = found >> 8
        now += found & 0xFF
    return out[np.arange(BLOCK_IDS) < left[:, None]]


def counted_ids(documents: DataFrame, vocabulary: str, kind: np.dtype) -> DataFrame:
    """``(doc_id, ids, counts)``: a row with the ids of each document, stored as ``kind``, and
    for each task a last row with how often every id occurred in it."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counts = batch_encoder(vocabulary.value), np.zeros(1, np.int64)
        for batch in batches:
            if batch.num_rows:
                ids, bounds = encoder.encode(batch["text"])
                own = np.bincount(ids, minlength=len(counts))
                own[:len(counts)] += counts
                counts = own
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], byte_views(ids.astype(kind), bounds), pa.nulls(batch.num_rows, pa.binary())],
                    ["doc_id", "ids", "counts"])
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([counts.tobytes()], pa.binary())],
            ["doc_id", "ids", "counts"])

    return (documents.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(run, "doc_id bigint, ids binary, counts binary"))


def total_counts(counted: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; as long as the vocabulary."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch["counts"].to_pylist():
                own = np.frombuffer(counts, np.int64)
                seen = np.flatnonzero(own)
                yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(own[seen])], ["id", "n"])

    rows = (counted.where("counts IS NOT NULL").select("counts").mapInArrow(spread, "id bigint, n bigint")
            .groupBy("id").agg(F.sum("n").alias("n")).toArrow())
    ids, sums = np.asarray(rows["id"]).astype(np.int64), np.asarray(rows["n"])
    counts = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
    counts[ids] = sums
    return counts


def joined(values: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All binary values one after the other, and the bounds of each in items."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data.view(kind), (offsets - offsets[0]) // np.dtype(kind).itemsize


def write_ids(documents: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Writes the ids of all documents to ``folder``.

    Every row is one document, also when several share a ``doc_id``; a null
    ``doc_id`` sorts first.  A null or empty text has only its end id.  An empty
    table gives files without rows.
    """
    spark = documents.sparkSession
    # The ids are needed twice, for the counts and for the codes, and cost most to make.
    scratch = new_scratch_dir(spark, "ids")
    vocabulary = read_vocabulary(tokenizer)
    kind = id_type(vocabulary)
    counted_ids(documents, vocabulary, kind).write.option("compression", "zstd").parquet(scratch)
    counted = spark.read.parquet(scratch)
    ids = counted.where("ids IS NOT NULL").select("doc_id", "ids")
    lengths = code_lengths(total_counts(counted))
    spark.createDataFrame([(bytes(lengths),)], "lengths binary").coalesce(1).write.parquet(f"{folder}/lengths")
    shared = spark.sparkContext.broadcast((lengths, canonical_codes(lengths)))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                all_ids, bounds = joined(batch["ids"], kind)
                data, byte_bounds, marks, mark_bounds = encode(all_ids, bounds, *shared.value)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(np.diff(bounds)), byte_views(marks, mark_bounds),
                     byte_views(data, byte_bounds)], ["doc_id", "n_tokens", "block_bits", "code"])

    # Dealing rows out by ranges reads them twice, so the codes are stored first.
    schema = "doc_id bigint, n_tokens bigint, block_bits binary, code binary"
    ids.mapInArrow(code, schema).write.parquet(f"{scratch}-codes")
    (spark.read.schema(schema).parquet(f"{scratch}-codes").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .withColumn("part", F.spark_partition_id())
     .write.option("compression", "zstd").parquet(f"{folder}/codes"))


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, part, n_tokens, ids)`` of each document written to ``folder``."""
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/lengths").first()["lengths"], np.uint8)
    shared = spark.sparkContext.broadcast(decoding_table(lengths))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes = np.asarray(batch["n_tokens"])
                ids = decode(*joined(batch["code"], np.uint8), *joined(batch["block_bits"], np.uint16),
                             sizes, *shared.value)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["part"], batch["n_tokens"],
                     byte_views(ids, np.concatenate([[0], np.cumsum(sizes)]))],
                    ["doc_id", "part", "n_tokens", "ids"])

    return (spark.read.parquet(f"{folder}/codes").select("doc_id", "part", "n_tokens", "block_bits", "code")
            .mapInArrow(read, "doc_id bigint, part int, n_tokens bigint, ids binary"))


def document_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document written to ``folder`` starts among all ids, and a
    checksum of its own ids.

    Starts are summed within each part file; the totals of the parts before it,
    one row per part, are added.
    """
    totals = spark.read.parquet(f"{folder}/codes").groupBy("part").agg(F.sum("n_tokens").alias("own"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("part_start"))
    digests = read_ids(spark, folder).select("doc_id", "part", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    earlier = (Window.partitionBy("part").orderBy("doc_id", "ids_crc32", "n_tokens")
               .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("part_start") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))
    return (digests.join(F.broadcast(parts), "part")
            .select("doc_id", start.alias("start"), "n_tokens", "ids_crc32"))


def coded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the ids of all documents as Huffman codes and reads them back."""
    prepare(spark)
    folder = new_scratch_dir(spark, "codes")
    write_ids(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder)
    return document_positions(spark, folder)
