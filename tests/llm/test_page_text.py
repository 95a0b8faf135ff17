"""Extraction of main texts from pages made up for the tests."""

from __future__ import annotations

import itertools
import random

from sitecast.llm.page_text import extract_text, main_text, minimum_cut

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var a = "<p>no</p>";</script></head>
<body class="has-sidebar"><header><a href="/">Site</a><p>Best news of all towns.</p></header>
<div class="cookie-notice"><p>We use cookies to make this site better for you, please agree.</p><button>OK</button></div>
<nav><ul><li><a href="/1">One</a><li><a href="/2">Two</a></ul></nav>
<div id="page"><div class="sidebar"><h3>Popular</h3><p>Some longer words about the author of this site, who lives by the sea.</p></div>
<div class="post-content"><h1>Main  title</h1><p>First paragraph &amp; more&nbsp;words,<br>on two lines.</p><p>Short.<p><b>Never closed.
<ul><li>Item one<li>Item two</ul><form action="x"><label>Mail</label><input name="m"><p>Get our letter every week.</p></form>
<!-- <p>hidden</p> --><p>Last <i>para</i>graph with a <a href="/3">link</a> in it.</div>
<div id="comments"><h2>1 comment</h2><article class="comment"><p>I think that this is very wrong, since my aunt told me so last week.</p></article></div></div>
<footer>&copy; Site</footer></body></html>"""


def test_article_without_boilerplate():
    expected = "Main title First paragraph & more words, on two lines. Short. Never closed. Item one Item two Last paragraph with a link in it."
    assert main_text(PAGE) == expected


def test_plain_page_keeps_its_long_texts():
    body = "This paragraph tells a long story about the town, its river and the people who live there. " * 3
    links = "".join(f"<div><a href='/{k}'>Link {k}</a></div>" for k in range(9))
    assert main_text(f"<div>{links}</div><div><h1>The town</h1><p>{body}</p><p>The end.</p></div>") == f"The town {body.strip()} The end."


def test_cut_is_the_cheapest_of_all_labellings():
    draw = random.Random(1)
    for _ in range(200):
        evidence = [draw.randint(-9, 9) for _ in range(draw.randint(1, 8))]
        edges = [(a, b, draw.randint(0, 6)) for a in range(len(evidence)) for b in range(a) if draw.random() < 0.4]

        def cost(labels):
            unary = sum(max(e, 0) if not kept else max(-e, 0) for e, kept in zip(evidence, labels))
            return unary + sum(strength for a, b, strength in edges if labels[a] != labels[b])

        assert cost(minimum_cut(evidence, edges)) == min(map(cost, itertools.product([False, True], repeat=len(evidence))))


def test_odd_pages(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "just text without any tag, but a whole sentence of it.", "x"), (4, "<p", "x"), (5, "</div></p>&#0;&bogus;", "x"), (6, PAGE, "x"), (6, PAGE, "x")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    texts = {row.page_id: row.text for row in got}
    assert len(got) == len(rows) and texts[1] == texts[2] == "" and texts[3].startswith("just text") and texts[6] == main_text(PAGE)
    assert all(row.n_chars == len(row.text) for row in got)
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_page_with_very_many_blocks():
    items = "".join(f"<p>Paragraph number {k} is a whole sentence.</p><div class='ad'>Buy</div>" for k in range(20_000))
    assert main_text(f"<article>{items}</article>").count("Paragraph") == 20_000
