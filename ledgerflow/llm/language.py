"""The languages of whole texts, also where a text changes between them.

Every word is scored for each language by its letter triples, counted over all
texts whose language is known.  The script of a word, told by ranges of
characters, first narrows the languages that can apply.  The best labelling of
all words of a text is then found with a penalty for each change of language
(Viterbi), so that short look-alike words stay with their neighbours and longer
passages form spans of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.quality import held_out
from ledgerflow.llm.session import prepare

UNKNOWN = "und"
TRIPLES = 1 << 16
#: Price of one change of language, in log likelihood.
SWITCH = 15.0
#: A script belongs to a language that writes at least this share of its words in it.
SCRIPT_SHARE = 0.01

#: First characters of ranges and the script each range belongs to.
SCRIPTS = ["other", "latin", "greek", "cyrillic", "hebrew", "arabic", "indic", "thai", "hangul", "kana", "han"]
_RANGES = [(0x0, "other"), (0x41, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "other"), (0x590, "hebrew"),
           (0x600, "arabic"), (0x780, "other"), (0x900, "indic"), (0xE00, "thai"), (0xE80, "other"), (0x1100, "hangul"),
           (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x2C60, "latin"),
           (0x2C80, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
           (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x32000, "other")]
_STARTS = np.array([start for start, _ in _RANGES])
_SCRIPT_OF = np.array([SCRIPTS.index(name) for _, name in _RANGES])


class Words(NamedTuple):
    """The words of several texts: ``which`` names a distinct word for each, and
    distinct word ``owner[i]`` has the letter triple ``triple[i]``."""

    bounds: np.ndarray
    which: np.ndarray
    distinct: int
    owner: np.ndarray
    triple: np.ndarray
    script: np.ndarray


def words_of(texts: pa.Array) -> Words:
    """Runs of letters and their marks, in lower case.  Marks alone, as in emoji, are no
    word.  A null text has none."""
    split = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{M}][^\p{L}]*|^\p{M}+")
    owner = np.repeat(np.arange(len(texts)), np.diff(np.asarray(split.offsets)))
    flat = split.flatten()
    real = pc.not_equal(flat, "")
    bounds = np.concatenate([[0], np.cumsum(np.bincount(owner[np.asarray(real)], minlength=len(texts)))])
    coded = flat.filter(real).dictionary_encode()
    count = len(coded.dictionary)
    line = " " + (pc.binary_join(pa.ListArray.from_arrays([0, count], coded.dictionary), " ")[0].as_py() if count else "") + " "
    letters = np.frombuffer(line.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    inside = np.flatnonzero(letters != 32)
    triple = ((letters[inside - 1] * 1009 + letters[inside]) * 2003 + letters[inside + 1]) % 2147483647 % TRIPLES
    owners = np.cumsum(letters == 32)[inside] - 1
    first = np.searchsorted(owners, np.arange(count))
    script = _SCRIPT_OF[np.searchsorted(_STARTS, letters[inside[first]], side="right") - 1]
    return Words(bounds, np.asarray(coded.indices).astype(np.int64), count, owners, triple, script)


class Model(NamedTuple):
    """Log likelihood of each triple and, for each script, the languages that apply."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray


def learn(documents: DataFrame) -> Model:
    """Counts the words of all documents whose ``lang`` is known, outside the
    held-out third.  What is counted has a fixed size per language."""
    known = documents.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select("text", "lang")
    width = TRIPLES + len(SCRIPTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"]
            for lang in pc.unique(langs).to_pylist():
                words = words_of(batch["text"].filter(pc.equal(langs, lang)))
                times = np.bincount(words.which, minlength=words.distinct)
                own = sums.setdefault(lang, np.zeros(width))
                own[:TRIPLES] += np.bincount(words.triple, times[words.owner], TRIPLES)
                own[TRIPLES:] += np.bincount(words.script, times, len(SCRIPTS))
        for lang, own in sums.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen)), pa.array(seen), pa.array(own[seen].astype(np.int64))], ["lang", "name", "n"])

    rows = (known.mapInArrow(count, "lang string, name bigint, n bigint").groupBy("lang", "name")
            .agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(pc.unique(rows["lang"]).to_pylist())
    counts = np.zeros((len(languages), width))
    place = np.array([languages.index(x) for x in rows["lang"].to_pylist()], np.int64)
    counts[place, np.asarray(rows["name"]).astype(np.int64)] = np.asarray(rows["n"])
    triples = counts[:, :TRIPLES] + 0.1
    triples = np.log(triples / triples.sum(axis=1, keepdims=True))
    scripts = counts[:, TRIPLES:] / np.maximum(counts[:, TRIPLES:].sum(axis=1, keepdims=True), 1)
    return Model(languages, triples, scripts >= SCRIPT_SHARE)


def word_scores(words: Words, model: Model) -> np.ndarray:
    """A row of scores per distinct word; languages of another script are ruled
    out unless no language has the word's script."""
    scores = np.stack([np.bincount(words.owner, own[words.triple], words.distinct) for own in model.triples], axis=1)
    fits = model.scripts[:, words.script].T
    return np.where(fits | ~fits.any(axis=1, keepdims=True), scores, scores - 1000.0)


def best_labels(bounds: np.ndarray, which: np.ndarray, scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The labels of all words that score highest in total, less ``switch`` per change.

    All texts advance together, one word of each per step.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    alive = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), side="right")
    starts = bounds[:-1][order]
    total = np.zeros((len(sizes), scores.shape[1]))
    came = []
    for step, count in enumerate(alive):
        now = total[:count]
        best = now.argmax(axis=1)
        top = now[np.arange(count), best][:, None] - switch
        moved = now < top
        came.append(np.where(moved, best[:, None], np.arange(scores.shape[1])).astype(np.int16))
        total[:count] = np.where(moved, top, now) + scores[which[starts[:count] + step]]
    labels = np.zeros(len(which), np.int64)
    state = total.argmax(axis=1)
    for step in range(len(alive) - 1, -1, -1):
        count = alive[step]
        labels[starts[:count] + step] = state[:count]
        state[:count] = came[step][np.arange(count), state[:count]]
    return labels


def languages(documents: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred, score, spans)`` of each row.

    ``spans`` lists the language, first word and number of words of each passage;
    ``lang_pred`` is the language with most words and ``score`` its share of them.
    A text without letters, or a null one, is ``und`` with score 0 and no spans.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = shared.value.languages
        for batch in batches:
            if not batch.num_rows:
                continue
            words = words_of(batch["text"])
            count, sizes = batch.num_rows, np.diff(words.bounds)
            if not names or not len(words.which):
                main, share, begins, bounds = np.full(count, -1), np.zeros(count), np.zeros(0, np.int64), np.zeros(count + 1)
                labels = begins
            else:
                labels = best_labels(words.bounds, words.which, word_scores(words, shared.value))
                owner = np.repeat(np.arange(count), sizes)
                sums = np.bincount(owner * len(names) + labels, minlength=count * len(names)).reshape(count, -1)
                main = np.where(sizes > 0, sums.argmax(axis=1), -1)
                share = sums.max(axis=1) / np.maximum(sizes, 1)
                change = np.ones(len(labels), bool)
                change[1:] = (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])
                begins = np.flatnonzero(change)
                bounds = np.searchsorted(begins, words.bounds)
            lengths = np.diff(np.append(begins, len(words.which))) if len(begins) else begins
            texts = np.searchsorted(words.bounds, begins, side="right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array([names[x] for x in labels[begins]], pa.string()),
                 pa.array((begins - words.bounds[texts]).astype(np.int64)), pa.array(lengths.astype(np.int64))], fields=list(span))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([names[x] if x >= 0 else UNKNOWN for x in main]), pa.array(share),
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), spans)],
                ["doc_id", "lang_pred", "score", "spans"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        label, "doc_id bigint, lang_pred string, score double, "
               "spans array<struct<lang: string, first_word: bigint, words: bigint>>")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of all documents, learned from those where it is known."""
    prepare(spark)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return languages(documents, learn(documents)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
