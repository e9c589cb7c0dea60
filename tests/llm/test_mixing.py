from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import mixing
from ledgerflow.llm.tokens import tokenizer_path

DOMAINS = ["clean", "toxic", "junk"]


def test_rates_meet_the_targets(spark):
    rng = np.random.default_rng(3)
    own = rng.dirichlet([0.2, 0.1, 0.1], 3000)
    words = rng.integers(1, 900, 3000)
    frame = spark.createDataFrame([(i, int(w), s.tolist()) for i, (w, s) in enumerate(zip(words, own))],
                                  "doc_id bigint, tokens bigint, shares array<double>")
    pull = mixing.fitted_pull(frame, {"clean": 0.9, "toxic": 0.06, "junk": 0.04}, DOMAINS)
    found = mixing.rated(frame, pull).toPandas().sort_values("doc_id")
    totals = (found.rate.values * words) @ own
    assert found.rate.min() >= 0
    assert np.allclose(totals / totals.sum(), [0.9, 0.06, 0.04], atol=3e-3)
    assert abs(totals[0] / (words @ own)[0] - 1) < 0.01  # the main domain is used once
    assert abs((found["copies"] * words).sum() / (found.rate * words).sum() - 1) < 0.05


@pytest.mark.parametrize("weights", [[0.9, 0.05, 0.05], [0.6, 0.39, 0.01]])
def test_scarce_domains_meet_their_targets(spark, weights):
    rng = np.random.default_rng(8)
    own = rng.dirichlet([2, 0.02, 0.01], 4000)
    tokens = rng.integers(1, 900, 4000)
    frame = spark.createDataFrame([(i, int(n), s.tolist()) for i, (n, s) in enumerate(zip(tokens, own))],
                                  "doc_id bigint, tokens bigint, shares array<double>")
    rates = mixing.rates_of(own, mixing.fitted_pull(frame, dict(zip(DOMAINS, weights)), DOMAINS))
    totals = (rates * tokens) @ own
    assert rates.min() >= 0 and np.allclose(totals / totals.sum(), weights, atol=3e-3)


def best_rates(own, tokens, target):
    """Non-negative rates of least squares, from every choice of documents in use."""
    size, best = tokens.sum(), (np.inf, None)
    totals = (own * tokens[:, None]).T / size  # domain totals are totals @ rates
    keep = mixing._CLOSENESS * np.diag(tokens / size)
    for used in product([False, True], repeat=len(tokens)):
        used, rates = np.flatnonzero(used), np.zeros(len(tokens))
        part = totals[:, used]
        if len(used):
            rates[used] = np.linalg.solve(part.T @ part + keep[np.ix_(used, used)], part.T @ target + np.diag(keep)[used])
        cost = ((totals @ rates - target) ** 2).sum() + (np.diag(keep) * (rates - 1) ** 2).sum()
        if rates.min() >= 0 and cost < best[0]:
            best = cost, rates
    return best[1]


@pytest.mark.filterwarnings("ignore:the mix has")
@pytest.mark.parametrize("weights", [[0.5, 0.3, 0.2], [0.98, 0.01, 0.01], [0.2, 0.1, 0.7]])
def test_rates_equal_the_best_of_all_choices(spark, weights):
    """Also where no mix meets the weights: the closest one comes out."""
    rng = np.random.default_rng(int(100 * weights[0]))
    own, tokens = rng.dirichlet([1.5, 0.8, 0.5], 9), rng.integers(5, 90, 9)
    frame = spark.createDataFrame([(int(n), s.tolist()) for n, s in zip(tokens, own)], "tokens bigint, shares array<double>")
    main = int(np.argmax(weights))
    target = np.array(weights) * (tokens @ own)[main] / weights[main] / tokens.sum()
    pull = mixing.fitted_pull(frame, dict(zip(DOMAINS, weights)), DOMAINS, tolerance=1e-9)
    assert np.allclose(mixing.rates_of(own, pull), best_rates(own, tokens, target), atol=1e-3)


def test_tokens_are_those_of_the_tokenizer(spark):
    texts = ["don't  stop", "語" * 50, None, "", "x <|endoftext|>", "a very long text " * 100_000]
    classifier = mixing.Classifier(DOMAINS, np.zeros(3), np.zeros((3, mixing.FEATURES)))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    whole = Tokenizer.from_file(tokenizer_path())
    found = {r.doc_id: r.tokens for r in mixing.domain_shares(frame, classifier).collect()}
    assert found == {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def made_up(rng, domain):
    """Invented words; rough texts hold one of two invented insults, junk is in capitals with marks."""
    words = ["".join(rng.choice(list("aeioulnst"), rng.integers(2, 6))) for _ in range(rng.integers(5, 50))]
    if domain == "toxic":
        words.insert(len(words) // 2, str(rng.choice(["zwomp", "glurk"])))
    return "!! ".join(words).upper() if domain == "junk" else " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = np.random.default_rng(4)
    domain = rng.choice(DOMAINS, 900, p=[0.7, 0.15, 0.15])
    documents = [(i, made_up(rng, d), None if i % 5 else "clash") for i, d in enumerate(domain)]
    labels = [(i, 0 if d == "junk" else 1, int(d == "toxic")) for i, d in enumerate(domain)]
    return domain, documents, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def test_the_mix_keeps_clean_documents_and_few_others(spark, corpus):
    domain, documents, labels = corpus
    odd = [(2000, None, "x"), (2001, "", "x"), (None, documents[0][1], "x"), (0, documents[0][1], "x")]
    frame = spark.createDataFrame(documents + odd, "doc_id bigint, text string, _place string")
    found = mixing.mixed(frame, labels)
    assert found.columns == frame.columns
    kept = np.bincount([r.doc_id for r in found.collect() if r.doc_id is not None and 0 < r.doc_id < 900], minlength=900)
    assert kept[1:][domain[1:] == "clean"].mean() > 0.95
    assert kept[domain != "clean"].mean() < 0.3


def test_no_documents(spark, corpus):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert mixing.mixed(empty, corpus[2]).count() == 0
