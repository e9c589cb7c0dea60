from itertools import product

import numpy as np
import pytest

from ledgerflow.llm import html_text
from ledgerflow.llm.labelled_pages import LAYOUTS, labelled_pages


@pytest.fixture(scope="module")
def model():
    return html_text.fit(labelled_pages())


def test_marginals_equal_the_sum_over_all_states():
    rng = np.random.default_rng(6)
    parents, depths = np.array([-1, 0, 0, 1, 1]), np.array([0, 1, 1, 2, 2])
    own, steps = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    total = np.zeros((5, 3))
    for states in product(range(3), repeat=5):
        weight = np.exp(sum(own[i, s] for i, s in enumerate(states))
                        + sum(steps[states[parents[i]], states[i]] for i in range(1, 5)))
        total[np.arange(5), states] += weight
    assert np.allclose(html_text.marginals(parents, depths, own, steps), total / total.sum(axis=1, keepdims=True))


def test_blocks_of_broken_markup():
    page = html_text.Page("<body>a<p>b <b>c<br>d<p>e&amp;&nbsp;f</i><ul><li>g<li>h</ul><script>var t='</p>';</script>i<!-- j --></div>k")
    assert [text for _, text in page.blocks] == ["a", "b c d", "e& f", "g", "h", "ik"]


@pytest.mark.parametrize("html, blocks", [
    ("<html><head><title>t</title><meta charset=utf-8><body><p>a</p></body>", ["a"]),
    ("<head><title>t</title><style>p {}</style><article><p>a</article>", ["a"]),
    ("<head><noscript><link rel=x></head><body><p>a", ["a"]),
    ("<div><button>x</div><p>a", ["a"]),
    ("<div><select><option>x<option>y</div><p>a", ["a"]),
    ("<div><button><div>x</div>y</button>a</div>b", ["a", "b"]),
    ("<div><noscript><div>x</div></div><p>a", ["a"]),
    ("<div><svg><g><path/><text>x</text></g></svg>a</div>", ["a"]),
    ("<div>a<hr>b</div>", ["a", "b"]),
    ("<p>for <math><mi>n</mi><mo>=</mo><mn>2</mn></math> only", ["for n=2 only"]),
])
def test_missing_end_tags_hide_nothing_else(html, blocks):
    assert [text for _, text in html_text.Page(html).blocks] == blocks


def test_blocks_of_pages_not_learned_from(model):
    right = []
    for html in labelled_pages(copies=4, seed=99):
        page = html_text.Page(html)
        tree = html_text.trees([page])
        own = html_text.own_potentials(tree, model.weights)
        main = html_text.marginals(tree.parents, tree.depths, own, model.steps)[:, html_text.MAIN] > 0.5
        right += [main[node] == (page.labels[node] == html_text.MAIN) for node, _ in page.blocks]
    assert len(right) > 10 * len(LAYOUTS) and np.mean(right) > 0.95


def test_odd_pages(spark, model):
    long = "<article>" + "<p>one two three four five</p>" * 20_000 + "</article>"
    pages = [(1, "u", None), (2, None, ""), (2, "u", "plain"), (None, "u", "<html><body><nav><li><a>x</a></nav>"), (5, "u", long),
             (6, "u", "<div>" * 3000 + "deep")]
    frame = spark.createDataFrame([(*p, "clash") for p in pages], "page_id bigint, url string, html string, text string")
    found = html_text.extracted(frame, model).collect()
    assert len(found) == len(pages) and all(r.text is not None for r in found)
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == "" and texts[None] == "" and len(texts[5].split("\n")) == 20_000
    assert html_text.extracted(frame.limit(0), model).count() == 0


def test_a_list_of_references_belongs_to_its_article(model):
    prose = "<p>the river rose over the old stone bridge in the night and nobody slept.</p>" * 6
    links = "".join(f"<li><a href='#{i}'>Source number {i}</a></li>" for i in range(5))
    html = (f"<html><body><nav><ul>{links}</ul></nav><article><h1>Flood</h1>{prose}<h2>References</h2><ul>{links}</ul></article>"
            f"<footer><p>Imprint</p></footer></body></html>")
    text = html_text.main_texts([html], model)[0].split("\n")
    assert text == ["Flood"] + [prose[3:prose.index("</p>")]] * 6 + ["References"] + [f"Source number {i}" for i in range(5)]
