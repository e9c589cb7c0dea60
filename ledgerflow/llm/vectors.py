"""Exact nearest vectors by inner product, with a file of approximations.

Vectors are stored in blocks.  Beside its exact whole-number components, each
block holds a byte per component: the cell of the block's range that the
component falls into.  A search scans these bytes first.  They bound the score
of every vector from above and below, and the exact components are read only in
the order of the upper bounds, until no bound left can reach the best scores
already certain.

Queries are blocks too, and each of them visits every block of vectors; no task
holds more than one block of either, and a visit returns only its best rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.session import prepare

SCALE = 1024
BLOCK = 8192
QUERY_BLOCK = 512
BEST = 10
_CELLS = 255

_BLOCKS = "part int, dims int, vec_ids binary, exact binary, low binary, step binary, cells binary"
_FOUND = "query_row bigint, query_id bigint, vec_id bigint, score bigint"


def whole_numbers(vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Positions and components of the usable vectors, for each length that occurs."""
    flat = pc.fill_null(vectors.flatten().cast(pa.float64()), np.nan)
    sizes = np.asarray(pc.fill_null(pc.list_value_length(vectors), 0)).astype(np.int64)
    values = np.floor(np.asarray(flat) * SCALE)
    ends = np.cumsum(sizes)
    found = []
    for dims in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == dims)
        own = values[(ends[rows] - dims)[:, None] + np.arange(dims)]
        good = np.isfinite(own).all(axis=1)
        found.append((rows[good], own[good].astype(np.int64)))
    return found


def approximated(exact: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowest value, cell width and cell of each component."""
    low = exact.min(axis=0).astype(np.float64)
    step = np.maximum((exact.max(axis=0) - low) / _CELLS, 1e-300)
    return low, step, np.minimum((exact - low) / step, _CELLS).astype(np.uint8)


def vector_blocks(vectors: DataFrame, size: int, parts: int = 1) -> DataFrame:
    """The usable vectors in blocks of up to ``size`` with equal length, dealt to ``parts`` parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId() % parts, {}

        def block(dims: int) -> pa.RecordBatch:
            ids, exact = (np.concatenate(side) for side in zip(*held.pop(dims)))
            stored = [ids.astype(np.int64), exact, *approximated(exact)]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([dims], pa.int32()),
                 *(pa.array([x.tobytes()], pa.binary()) for x in stored)],
                ["part", "dims", "vec_ids", "exact", "low", "step", "cells"])

        for batch in batches:
            ids = np.asarray(batch["vec_id"])
            for rows, exact in whole_numbers(batch["embedding"]) if batch.num_rows else []:
                for at in range(0, len(rows), size):
                    own = held.setdefault(exact.shape[1], [])
                    own.append((ids[rows[at:at + size]], exact[at:at + size]))
                    if sum(len(x) for x, _ in own) >= size:
                        yield block(exact.shape[1])
        for dims in list(held):
            yield block(dims)

    return vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(run, _BLOCKS)


def best_of_block(query: np.ndarray, own_id: int, ids: np.ndarray, exact: np.ndarray, upper: np.ndarray,
                  lower: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` highest scores of one block; ties go to the smaller id."""
    usable = np.flatnonzero(ids != own_id)
    if len(usable) > best:
        certain = np.partition(lower[usable], -best)[-best]
        usable = usable[upper[usable] >= certain]
    usable = usable[np.argsort(-upper[usable], kind="stable")]
    scores, read, step = np.zeros(0, np.int64), 0, 4 * best
    while read < len(usable):
        if read >= best and np.partition(scores, -best)[-best] > upper[usable[read]]:
            break
        scores = np.concatenate([scores, exact[usable[read:read + step]] @ query])
        read += step
    seen = usable[:len(scores)]
    order = np.lexsort((ids[seen], -scores))[:best]
    return ids[seen[order]], scores[order]


def nearest(vectors: DataFrame, queries: DataFrame, best: int = BEST, block: int = BLOCK,
            query_block: int = QUERY_BLOCK) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``best`` vectors for each query.

    A component x counts as floor(1024 * x).  Both frames have ``vec_id`` and
    ``embedding``.  A query is not compared with vectors of its own id, nor with
    vectors of another length.  Vectors that are null or empty, hold a null or a
    number that is not finite, or have no id take no part.  A query row that
    occurs twice is answered twice.
    """
    parts = max(1, vectors.rdd.getNumPartitions())
    stored = vector_blocks(vectors, block, parts)
    asked = vector_blocks(queries, query_block).select(
        F.monotonically_increasing_id().alias("asked"), "dims", F.col("vec_ids").alias("query_ids"),
        F.col("exact").alias("queries"))
    visits = (asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
              .join(stored, ["part", "dims"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                query_ids, ids = (np.frombuffer(r[c], np.int64) for c in ("query_ids", "vec_ids"))
                rows, exact = (np.frombuffer(r[c], np.int64).reshape(-1, r["dims"]) for c in ("queries", "exact"))
                low, step = np.frombuffer(r["low"]), np.frombuffer(r["step"])
                middle = low + (np.frombuffer(r["cells"], np.uint8).reshape(-1, r["dims"]) + 0.5) * step
                about = rows.astype(np.float64) @ middle.T
                # Half a cell each way, and a little for rounding.
                slack = np.abs(rows) @ (step / 2 + 1e-9 * np.abs(middle).max(axis=0)) + 1e-6
                found = []
                for n, own_id in enumerate(query_ids):
                    near, scores = best_of_block(rows[n], own_id, ids, exact, about[n] + slack[n],
                                                 about[n] - slack[n], best)
                    found.append((np.full(len(near), (r["asked"] << 16) + n), np.full(len(near), own_id), near, scores))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)],
                    ["query_row", "query_id", "vec_id", "score"])

    place = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return (visits.select("asked", "dims", "query_ids", "queries", "vec_ids", "exact", "low", "step", "cells")
            .mapInArrow(search, _FOUND).withColumn("rank", place).where(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest of all vectors for every hundredth one."""
    prepare(spark)
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
