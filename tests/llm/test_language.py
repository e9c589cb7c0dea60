from itertools import product

import numpy as np
import pyarrow as pa

from ledgerflow.llm import language

#: Syllables of invented languages.
SOUNDS = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "eit", "ver"], "cc": ["при", "вет", "ком", "ста"]}


def made_up(rng, lang, words):
    return " ".join("".join(rng.choice(SOUNDS[lang], rng.integers(1, 4))) for _ in range(words))


def test_best_labels_equal_all_labellings():
    rng = np.random.default_rng(0)
    for size in (1, 4, 6):
        scores, which = rng.normal(size=(5, 3)) * 2, rng.integers(0, 5, size)
        found = language.best_labels(np.array([0, size]), which, scores, 1.5)
        total = {p: sum(scores[w, x] for w, x in zip(which, p)) - 1.5 * sum(a != b for a, b in zip(p, p[1:]))
                 for p in product(range(3), repeat=size)}
        assert abs(total[tuple(found)] - max(total.values())) < 1e-9


def test_languages_spans_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, made_up(rng, lang, 40), lang) for i, lang in enumerate(list(SOUNDS) * 40)]
    model = language.learn(spark.createDataFrame(rows + [(900, None, "aa"), (901, "x", None)], "doc_id bigint, text string, lang string"))
    mixed = made_up(rng, "aa", 60) + ". " + made_up(rng, "bb", 25)
    asked = [(i, made_up(rng, lang, 8), lang) for i, lang in enumerate(list(SOUNDS) * 10)]
    asked += [(100, mixed, "aa"), (101, None, "und"), (102, "", "und"), (103, "12 !?", "und"),
              (104, made_up(rng, "bb", 30_000), "bb"), (None, "ка ста", "cc")]
    found = language.languages(spark.createDataFrame(asked, "doc_id bigint, text string, score string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, _, lang in asked}
    assert all(0 <= r.score <= 1 for r in found)
    spans = [(s.lang, s.first_word, s.words) for r in found if r.doc_id == 100 for s in r.spans]
    assert spans == [("aa", 0, 60), ("bb", 60, 25)]
    assert all(r.spans == [] for r in found if r.lang_pred == "und")


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    model = language.learn(empty)
    assert language.languages(empty, model).count() == 0
    one = spark.createDataFrame([(1, "word")], "doc_id bigint, text string")
    assert language.languages(one, model).first().lang_pred == "und"


def test_marks_alone_are_no_words():
    texts = ["\u2764\ufe0f 123", "1\ufe0f\u20e3 42", "\ufe0f", "\u0301 x", "e\u0301te\u0301", ""]
    assert np.diff(language.words_of(pa.array(texts)).bounds).tolist() == [0, 0, 0, 1, 1, 0]
