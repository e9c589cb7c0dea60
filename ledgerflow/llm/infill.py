"""Reordering documents so that a model learns to fill in a missing middle.

A text is cut at two places between its lines and its parts are written in another
order, each behind a marker: prefix, suffix, middle (``psm``) or suffix, prefix, middle
(``spm``).

All texts of a batch are moved at once.  Every byte of a part moves by the same
distance, so the distances of the whole batch are given by their changes at the cuts:
the running sum of these changes is the shift of every byte, and one scatter writes
all outputs.  The way back finds the markers in the outputs, builds the shifts of
the kept bytes likewise, and gathers the texts from where they went.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.session import prepare

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = 3  # bytes of a marker
#: Bytes of text that are moved together; a longer text is moved alone.
BATCH_BYTES = 1 << 23

TRANSFORMED = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class Choices(NamedTuple):
    """Which documents are cut, and how: shares in per cent, decided by a hash of seed and id."""

    seed: int = 7
    cut_share: int = 100
    suffix_first_share: int = 50


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and the bounds of each text."""
    data = texts.cast(pa.large_binary())
    bounds = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
    return np.frombuffer(data.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def texts_from(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The slices of the bytes between consecutive bounds as texts."""
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [
        None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.string())


def _running(changes: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """The running sum over ``size`` places of changes ``(place, amount)``."""
    steps = np.zeros(size + 1, np.int64)
    for places, amounts in changes:
        np.add.at(steps, places, amounts)
    return np.cumsum(steps)[:size]


def _moves(at: list[np.ndarray], shifts: list[np.ndarray], ends: np.ndarray, size: int) -> np.ndarray:
    """The shift of every byte when each part begins ``at`` a place and moves by its shift."""
    changes, before = [], 0
    for place, shift in zip(at, shifts):
        changes.append((place, shift - before))
        before = shift
    return _running([*changes, (ends, -before)], size)


def cut_places(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of lines of each text, and the places where its prefix and its middle end.

    ``draws`` has two numbers per text; each, modulo the number of lines and one, is a cut.
    """
    last = np.zeros(len(data), bool)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    line_ends = np.flatnonzero(last | (data == 10)) + 1
    before = np.searchsorted(line_ends, bounds, side="right")  # lines that end up to each bound
    lines = np.diff(before)
    cuts = np.sort(draws % (lines + 1)[:, None], axis=1)
    line_starts = np.concatenate([[0], line_ends])
    first, second = (np.where(c > 0, line_starts[before[:-1] + c], bounds[:-1]) for c in cuts.T)
    return lines, first, second


def scatter(data: np.ndarray, bounds: np.ndarray, first: np.ndarray, second: np.ndarray,
            cut: np.ndarray, suffix_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The outputs of all texts, and their bounds."""
    begins, ends = bounds[:-1], bounds[1:]
    out = bounds + np.concatenate([[0], np.cumsum(3 * _MARK * cut)])
    prefix, middle, suffix = first - begins, second - first, ends - second
    start = out[:-1]
    # Where each part starts in the output, behind its marker.
    to_prefix = np.where(suffix_first, start + 2 * _MARK + suffix, start + _MARK)
    to_suffix = np.where(suffix_first, start + _MARK, start + 2 * _MARK + prefix)
    to_middle = start + 3 * _MARK + prefix + suffix
    shifts = [np.where(cut, to - at, start - begins) for to, at in
              ((to_prefix, begins), (to_middle, first), (to_suffix, second))]
    moved = _moves([begins, first, second], shifts, ends, len(data))
    result = np.zeros(out[-1], np.uint8)
    result[np.arange(len(data)) + moved] = data
    for marker, to in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        for i, byte in enumerate(marker.encode()):
            result[to[cut] - _MARK + i] = byte
    return result, out


def gather(data: np.ndarray, bounds: np.ndarray, cut: np.ndarray, suffix_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts from their outputs: the inverse of ``scatter``."""
    def behind(marker: str) -> np.ndarray:
        """The place behind this marker in each output; the start of an output without one."""
        a, b, c = marker.encode()
        found = np.flatnonzero((data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c))
        owner = np.searchsorted(bounds, found, side="right") - 1
        found, owner = found[cut[owner]], owner[cut[owner]]
        places = bounds[:-1].copy()
        places[owner] = found + _MARK
        return places

    from_prefix, from_suffix, from_middle = behind(PREFIX), behind(SUFFIX), behind(MIDDLE)
    ends = bounds[1:]
    prefix = np.where(suffix_first, from_middle - _MARK, from_suffix - _MARK) - from_prefix
    suffix = np.where(suffix_first, from_prefix - _MARK, from_middle - _MARK) - from_suffix
    texts = bounds - np.concatenate([[0], np.cumsum(3 * _MARK * cut)])
    begins = texts[:-1]
    first, second = (np.where(cut, place, begins) for place in (begins + prefix, texts[1:] - suffix))
    shifts = [np.where(cut, source - at, bounds[:-1] - begins) for source, at in
              ((from_prefix, begins), (from_middle, first), (from_suffix, second))]
    moved = _moves([begins, first, second], shifts, texts[1:], int(texts[-1]))
    return data[np.arange(texts[-1]) + moved], texts


def _characters(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many code points lie between places of UTF-8 text."""
    seen = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return seen[ends] - seen[begins]


def _slices(batch: pa.RecordBatch, column: str, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of at most ``batch_bytes`` of text, or of one row."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0)).astype(np.int64)
    group = np.cumsum(sizes) // batch_bytes
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def reordered(documents: DataFrame, choices: Choices = Choices(), batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """One row per document: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` is the number of lines.  Null and empty texts, and texts that hold a marker
    already, stay as they are (form ``plain``, no character counts).  Rows that share a
    ``doc_id``, or have none, are cut by the same draws.  Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _slices(whole, "text", batch_bytes):
                texts = pc.fill_null(batch["text"], "")
                data, bounds = bytes_of(texts)
                hexes = b"".join(hashlib.sha256(f"{choices.seed}:{'' if i is None else i}".encode()).digest()[:16]
                                 for i in batch["doc_id"].to_pylist())
                draws = np.frombuffer(hexes, ">u4").astype(np.int64).reshape(-1, 4)
                marked = np.zeros(batch.num_rows, bool)
                for marker in (PREFIX, SUFFIX, MIDDLE):
                    marked |= np.asarray(pc.match_substring(texts, marker))
                cut = (np.diff(bounds) > 0) & ~marked & (draws[:, 2] % 100 < choices.cut_share)
                suffix_first = draws[:, 3] % 100 < choices.suffix_first_share
                lines, first, second = cut_places(data, bounds, draws[:, :2])
                result, out = scatter(data, bounds, first, second, cut, suffix_first)
                form = np.where(cut, np.where(suffix_first, "spm", "psm"), "plain")
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(lines), pa.array(form, pa.string()),
                     pa.array(_characters(data, bounds[:-1], first), mask=~cut),
                     pa.array(_characters(data, first, second), mask=~cut), texts_from(result, out)],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, TRANSFORMED)


def restored(outputs: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``outputs`` with the exact ``text`` that each was made from, by ``output`` and ``form`` alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _slices(whole, "output", batch_bytes):
                data, bounds = bytes_of(batch["output"])
                cut = np.asarray(pc.not_equal(batch["form"], "plain"))
                texts = texts_from(*gather(data, bounds, cut, np.asarray(pc.equal(batch["form"], "spm"))))
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    return outputs.mapInArrow(run, f"{TRANSFORMED}, text string")


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorders all documents and restores them, with checksums in place of both texts."""
    prepare(spark)
    found = restored(reordered(spark.read.parquet(f"{tables_dir}/documents.parquet")))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))
