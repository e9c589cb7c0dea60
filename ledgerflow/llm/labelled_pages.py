"""Web page layouts in which the main text is marked, to learn from.

The layouts are written for this purpose and hold no real pages.  ``data-is="main"``
marks an element whose text is the article, ``data-is="rest"`` one whose text is
not; both hold for what lies within.  ``PROSE``, ``PHRASE`` and ``LINKS`` stand for
paragraphs, a few words, and lists of links of varying length.
"""

from __future__ import annotations

import random

LAYOUTS = [
    """<body><nav data-is="rest"><ul>LINKS</ul></nav><div class="ad" data-is="rest">PHRASE</div>
    <article data-is="main"><h1>PHRASE</h1>PROSE</article><footer data-is="rest">PHRASE</footer></body>""",
    """<body><header data-is="rest"><a href="/">PHRASE</a><nav>LINKS</nav></header><main><article data-is="main">
    <h1>PHRASE</h1>PROSE<h2>PHRASE</h2>PROSE<ul><li>PHRASE</li><li>PHRASE</li></ul></article>
    <aside data-is="rest"><h3>PHRASE</h3>LINKS</aside></main><footer data-is="rest"><p>PHRASE</p>LINKS</footer></body>""",
    """<body><div id="header" data-is="rest"><div class="logo">PHRASE</div><div class="menu">LINKS</div></div>
    <div id="wrapper"><div id="content" data-is="main"><h1>PHRASE</h1>PROSE</div>
    <div id="sidebar" data-is="rest"><h4>PHRASE</h4>LINKS<p>PHRASE</p></div></div>
    <div id="footer" data-is="rest">PHRASE</div></body>""",
    """<body><div class="cookie-notice" data-is="rest"><p>PHRASE</p><button>PHRASE</button></div>
    <div class="container"><div class="post" data-is="main"><h2>PHRASE</h2><div class="entry-content">PROSE
    <blockquote>PROSE</blockquote>PROSE</div></div>
    <section class="comments" data-is="rest"><h3>PHRASE</h3><div class="comment">PROSE</div><div class="comment">PROSE</div>
    <form><label>PHRASE</label><textarea>PHRASE</textarea></form></section></div></body>""",
    """<body><div role="banner" data-is="rest">PHRASE LINKS</div><div role="main" data-is="main"><h1>PHRASE</h1>PROSE
    <div class="share" data-is="rest">LINKS</div>PROSE<figure><figcaption>PHRASE</figcaption></figure>PROSE</div>
    <div role="complementary" data-is="rest">PROSE LINKS</div><div role="contentinfo" data-is="rest">PHRASE</div></body>""",
    """<body><table><tr><td class="navigation" data-is="rest">LINKS</td><td class="text" data-is="main"><h1>PHRASE</h1>PROSE</td>
    <td class="right banner" data-is="rest">PHRASE</td></tr></table><div class="copyright" data-is="rest">PHRASE</div></body>""",
    """<body><div class="notice" data-is="rest"><p>PHRASE</p></div><section class="article-body" data-is="main"><h1>PHRASE</h1>
    PROSE<aside class="advert" data-is="rest"><p>PHRASE</p></aside>PROSE<pre>PHRASE</pre></section>
    <div class="related" data-is="rest"><h3>PHRASE</h3>LINKS</div><div class="newsletter" data-is="rest"><form><p>PHRASE</p>
    <input></form></div><footer data-is="rest"><div>PHRASE</div></footer></body>""",
    """<body><div class="page"><div class="top breadcrumb" data-is="rest">LINKS</div><div data-is="main"><h1>PHRASE</h1>PROSE</div>
    <div data-is="rest">LINKS</div></div></body>""",
    """<body><header class="site-header" data-is="rest"><p>PHRASE</p></header><div class="sponsored" data-is="rest"><p>PROSE</p></div>
    <article class="story" data-is="main">PROSE</article><div id="disqus" class="responses" data-is="rest"><ul><li>PROSE</li>
    <li>PROSE</li></ul></div><div class="popup modal" data-is="rest"><p>PHRASE</p></div></body>""",
    """<body><main data-is="main"><h1>PHRASE</h1>PROSE<dl><dt>PHRASE</dt><dd>PROSE</dd></dl></main>
    <aside class="sidebar widget" data-is="rest"><p>PROSE</p></aside><section id="comments" data-is="rest"><article class="comment">
    PROSE</article><article class="comment">PROSE</article></section></body>""",
    """<body><nav data-is="rest"><ul>LINKS</ul></nav><article data-is="main"><h1>PHRASE</h1>PROSE<h2>PHRASE</h2><ul>LINKS</ul></article>
    <aside data-is="rest"><h3>PHRASE</h3><ul>LINKS</ul></aside><footer data-is="rest"><p>PHRASE</p></footer></body>""",
    """<body><header data-is="rest"><nav><ul>LINKS</ul></nav></header><article data-is="main"><h1>PHRASE</h1>PROSE<table><caption>PHRASE</caption>
    <tr><th>PHRASE</th><th>PHRASE</th></tr><tr><td>PHRASE</td><td>PHRASE</td></tr></table>PROSE<section><h2>PHRASE</h2><ol>LINKS</ol></section>
    </article><div class="related" data-is="rest"><ul>LINKS</ul></div><footer data-is="rest">PHRASE</footer></body>""",
    """<article data-is="main">PROSE</article>""",
    """<body><nav data-is="rest">LINKS</nav><article data-is="main"><header><h1>PHRASE</h1></header>PHRASE</article>
    <footer data-is="rest">PHRASE LINKS</footer></body>""",
]


def labelled_pages(copies: int = 14, seed: int = 11) -> list[str]:
    """Every layout several times, with text of different lengths."""
    rng = random.Random(seed)

    def phrase(least: int = 2, most: int = 9) -> str:
        return " ".join("".join(rng.choice("aeioulnstr") for _ in range(rng.randint(2, 8)))
                        for _ in range(rng.randint(least, most)))

    def links() -> str:
        return "".join(f'<li><a href="#">{phrase(1, 3)}</a></li>' for _ in range(rng.randint(2, 9)))

    def prose() -> str:
        most = rng.choice([2, 8, 30, 90, 300])
        return "".join(f"<p>{phrase(1, most)}.</p>" for _ in range(rng.choice([1, 2, 4, 7, 12, 40])))

    pages = []
    for layout in LAYOUTS * copies:
        for name, made in (("PROSE", prose), ("PHRASE", phrase), ("LINKS", links)):
            while name in layout:
                layout = layout.replace(name, made(), 1)
        pages.append(f"<html>{layout}</html>")
    return pages
