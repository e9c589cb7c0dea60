"""Mixing documents so that each domain gets its target share of all tokens.

A document rarely belongs to one domain alone.  A classifier fitted to labelled
documents gives each one its probabilities, and its tokens count towards every
domain in proportion.  What is sought is a rate for each document, not below zero,
so that the tokens expected of each domain meet their targets.  Documents of a
scarce domain are used more than once.

The rates start at 1 and follow from projected gradient steps of that
least-squares problem.  A gradient only needs the totals per domain, which are one
aggregation over a table of probabilities, and moves the rate of a document
by its probabilities times one number per domain.  The steps are added up before
rates are projected to zero or more, so these few sums, the pull of each domain, are
the whole solution: any task can work out the rates of its own documents, and
nothing the size of the corpus is kept between steps.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.quality import (FEATURES, TRAINING_TEXTS, Features, describe, held_out, in_order,
                                    training_features)
from ledgerflow.llm.session import prepare
from ledgerflow.llm.tokens import batch_encoder, read_vocabulary
from ledgerflow.session import new_scratch_dir

#: Tokens of each domain in the mix: a little rough and noisy text is wanted, so that a model knows it.
TARGET_WEIGHTS = {"clean": 0.98, "toxic": 0.01, "junk": 0.01}
STEPS = 60
TOLERANCE = 1e-4
#: Weight of keeping rates near 1, against meeting the targets.
_CLOSENESS = 1e-6
#: Standard deviations by which a feature must differ between domains to be used.
SIGNIFICANT = 4.5


class Classifier(NamedTuple):
    domains: list[str]
    constants: np.ndarray
    weights: np.ndarray

    def probabilities(self, x: Features) -> np.ndarray:
        """One row per text and one column per domain."""
        scores = self.constants + np.stack(
            [np.bincount(x.rows, x.values * w[x.names], x.texts) for w in self.weights], axis=1)
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def present(texts: pa.Array) -> Features:
    """Which features each whole text has.  One word can decide the domain of a
    long text, so counts and length do not weaken it."""
    x = describe(texts, r"[^\p{L}]+")
    return x._replace(values=np.full(len(x.rows), 0.3))


def telling(x: Features, domain: np.ndarray, domains: int) -> np.ndarray:
    """Whether each feature is in more or fewer texts of a domain than chance explains."""
    seen = np.bincount(x.names, minlength=FEATURES)
    found = np.zeros(FEATURES, bool)
    for d in range(domains):
        share = np.mean(domain == d) if len(domain) else 0.0
        own = np.bincount(x.names[domain[x.rows] == d], minlength=FEATURES)
        found |= np.abs(own - share * seen) > SIGNIFICANT * np.sqrt(share * (1 - share) * seen + 1)
    return found


def fit(x: Features, domain: np.ndarray, domains: list[str], epochs: int = 40, batch: int = 256,
        rate: float = 0.5) -> Classifier:
    """Softmax regression by adaptive gradient steps, on the features whose
    frequency in some domain is out of line with chance."""
    rng = np.random.default_rng(5)
    kept = telling(x, domain, len(domains))[x.names]
    x = Features(x.rows[kept], x.names[kept], x.values[kept], x.texts)
    x = in_order(x)
    names, begins = x.names, np.searchsorted(x.rows, np.arange(x.texts + 1, dtype=x.rows.dtype))
    share = np.bincount(domain, minlength=len(domains)) + 1.0
    constants, weights = np.log(share / share.sum()), np.zeros((len(domains), FEATURES))
    seen, constants_seen = np.full_like(weights, 1e-8), np.full(len(domains), 1e-8)
    for _ in range(epochs):
        shuffled = rng.permutation(x.texts)
        for at in range(0, x.texts, batch):
            chosen = shuffled[at:at + batch]
            counts = begins[chosen + 1] - begins[chosen]
            own = np.repeat(begins[chosen] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            used, name = np.unique(names[own], return_inverse=True)
            now = Features(np.repeat(np.arange(len(chosen)), counts), name, np.full(len(own), 0.3), len(chosen))
            error = Classifier(domains, constants, weights[:, used]).probabilities(now)
            error[np.arange(len(chosen)), domain[chosen]] -= 1
            slope = np.stack([np.bincount(name, 0.3 * e[now.rows], len(used)) for e in error.T]) / len(chosen)
            slope += 1e-6 * weights[:, used]
            seen[:, used] += slope ** 2
            weights[:, used] -= rate * slope / np.sqrt(seen[:, used])
            constants_seen += error.mean(axis=0) ** 2
            constants -= rate * error.mean(axis=0) / np.sqrt(constants_seen)
    return Classifier(domains, constants, weights)


def labelled_domains(labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)``: junk, toxic or clean, from the quality and toxicity labels."""
    domain = (F.when(F.col("quality") == 0, "junk").when(F.col("toxic") == 1, "toxic")
              .when((F.col("quality") == 1) & (F.col("toxic") == 0), "clean"))
    return labels.select("doc_id", domain.alias("domain"))


def train(documents: DataFrame, labelled: DataFrame, domains: list[str], texts: int = TRAINING_TEXTS) -> Classifier:
    """Learns the domains from up to ``texts`` labelled documents outside the held-out third."""
    own = (labelled.where(F.col("domain").isin(domains) & ~held_out(F.col("doc_id")))
           .groupBy("doc_id").agg(F.min("domain").alias("label")))
    x, names = training_features(documents.select("doc_id", "text").join(own, "doc_id"), present, texts)
    return fit(x, np.array([domains.index(d) for d in names.to_pylist()], np.int64), domains)


def rates_of(shares: np.ndarray, pull: np.ndarray) -> np.ndarray:
    """The rates of documents with these domain shares: 1 less the pull of their domains, not below zero."""
    return np.maximum(0, 1 - shares @ pull)


def fitted_pull(shares: DataFrame, targets: Mapping[str, float], domains: list[str],
                steps: int = STEPS, tolerance: float = TOLERANCE) -> np.ndarray:
    """One number per domain, from which ``rates_of`` gives rates that meet the target weights.

    ``shares`` has ``tokens`` and ``shares`` (one number per domain) of each document.
    The domain with the largest weight is used once on average and sets the size of the
    mix.  The rates minimise the squared distance of the domain totals from their targets
    plus, far behind, their own squared distance from 1.  So if no rates can meet
    the weights the closest mix comes out; a warning tells how far it is off.
    """
    weights = np.array([targets[d] for d in domains])
    weights = weights / weights.sum()
    count = len(domains)

    def totals(pull: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Expected tokens per domain, and per pair of domains over the documents in use, and
        half the sum of squared rates."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((count + 2, count))
            for batch in batches:
                if batch.num_rows:
                    own = np.asarray(batch["shares"].flatten()).reshape(-1, count)
                    tokens, rates = np.asarray(batch["tokens"]).astype(np.float64), rates_of(own, pull)
                    sums[0] += (tokens * rates) @ own
                    sums[1, 0] += tokens @ rates ** 2 / 2
                    sums[2:] += (own * (tokens * (rates > 0))[:, None]).T @ own
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

        rows = shares.select("tokens", "shares").mapInArrow(add, "place bigint, total double")
        sums = np.zeros((count + 2) * count)
        for r in rows.groupBy("place").agg(F.sum("total").alias("total")).collect():
            sums[r.place] = r.total
        sums = sums.reshape(-1, count)
        return sums[0], sums[2:], sums[1, 0]

    pull = np.zeros(count)
    now, pairs, squares = totals(pull)
    size = now.sum()
    if not size:
        return pull
    main = int(weights.argmax())
    target = weights * now[main] / weights[main] / size
    now, pairs, squares = now / size, pairs / size, squares / size

    def height(pull: np.ndarray, squares: float) -> float:
        return squares + pull @ target + _CLOSENESS * pull @ pull / 2

    for _ in range(steps):
        slope = target - now + _CLOSENESS * pull
        if np.abs(slope).max() <= tolerance * target.sum():
            break
        step = np.linalg.solve(pairs + _CLOSENESS * np.eye(count), -slope)
        length, level = 1.0, height(pull, squares)
        while True:
            new = pull + length * step
            now, pairs, squares = (each / size for each in totals(new))
            if height(new, squares) <= level + 1e-4 * length * slope @ step or length < 1e-3:
                break
            length /= 2
        pull = new
    if np.abs(now / now.sum() - weights).max() > 0.005:
        warnings.warn(f"the mix has {dict(zip(domains, (now / now.sum()).round(4).tolist()))}, not the weights asked for")
    return pull


def domain_shares(documents: DataFrame, classifier: Classifier, tokenizer: str | None = None) -> DataFrame:
    """``(doc_id, tokens, shares)`` of each whole text; a null text has no tokens."""
    shared = documents.sparkSession.sparkContext.broadcast((classifier, read_vocabulary(tokenizer)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier, vocabulary = shared.value
        for batch in batches:
            if batch.num_rows:
                shares = classifier.probabilities(present(batch["text"]))
                tokens = pa.array(batch_encoder(vocabulary).count(batch["text"]))
                bounds = np.arange(0, shares.size + 1, shares.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], tokens, pa.ListArray.from_arrays(pa.array(bounds), pa.array(shares.ravel()))],
                    ["doc_id", "tokens", "shares"])

    return (documents.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(run, "doc_id bigint, tokens bigint, shares array<double>"))


def place_of(doc_id: Column) -> Column:
    """A number from 0 to 1 for each id."""
    return F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) / (1 << 30)


def copies_of(rates: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whole numbers of copies that meet the rates on average.  ``places`` are
    numbers from 0 to 1 that stay the same for a document."""
    return np.floor(rates + places + 1e-9).astype(np.int64)


def rated(shares: DataFrame, pull: np.ndarray) -> DataFrame:
    """Adds ``rate`` and ``copies`` to documents with their domain shares.

    A part of a copy is decided by a hash of the ``doc_id``, so it is the same in
    every run; documents that share an id, or have none, share the decision.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = np.asarray(batch["shares"].flatten()).reshape(batch.num_rows, -1)
                rates = rates_of(own, pull)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in ("doc_id", "tokens", "shares")), pa.array(rates),
                     pa.array(copies_of(rates, np.asarray(batch["place"])))],
                    ["doc_id", "tokens", "shares", "rate", "copies"])

    return shares.select("doc_id", "tokens", "shares", place_of(F.col("doc_id")).alias("place")).mapInArrow(
        run, "doc_id bigint, tokens bigint, shares array<double>, rate double, copies bigint")


def solved(documents: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGET_WEIGHTS,
           labelled_documents: DataFrame | None = None) -> tuple[Classifier, DataFrame, np.ndarray]:
    """The classifier, the domain shares of all documents and the pull that sets their rates."""
    spark, domains = documents.sparkSession, list(targets)
    scratch = new_scratch_dir(spark, "domains")
    classifier = train(documents if labelled_documents is None else labelled_documents, labelled_domains(labels), domains)
    domain_shares(documents, classifier).write.parquet(scratch)
    shares = spark.read.parquet(scratch)
    return classifier, shares, fitted_pull(shares, targets, domains)


def mixed(documents: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGET_WEIGHTS,
          labelled_documents: DataFrame | None = None) -> DataFrame:
    """The documents of the mix, each as often as its rate says, with all their columns.

    The domains are learned from ``labelled_documents``, by default from ``documents``; give
    the unfiltered ones if a domain has been filtered out before.
    """
    classifier, _, pull = solved(documents, labels, targets, labelled_documents)
    shared = documents.sparkSession.sparkContext.broadcast((classifier, pull))
    place = "_place"
    while place in documents.columns:
        place += "_"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier, pull = shared.value
        for batch in batches:
            if batch.num_rows:
                rates = rates_of(classifier.probabilities(present(batch["text"])), pull)
                times = copies_of(rates, np.asarray(batch[place]))
                rows = pa.array(np.repeat(np.arange(batch.num_rows), times))
                yield batch.drop_columns([place]).take(rows)

    return documents.withColumn(place, place_of(F.col("doc_id"))).mapInArrow(run, documents.schema)


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often every document is used in the mix, and its share in each domain."""
    prepare(spark)
    classifier, shares, pull = solved(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                      spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return rated(shares, pull).select(
        "doc_id", "tokens", *(F.col("shares")[i].alias(f"{d}_share") for i, d in enumerate(classifier.domains)),
        "rate", "copies")
