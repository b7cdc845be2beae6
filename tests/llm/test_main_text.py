"""Main text of small pages made up for the tests, and cuts against every labelling."""

from __future__ import annotations

import itertools
import random
import time

from farelane.llm.main_text import extract_main_text, main_text, minimum_cut

LONG = "It was a long day and the rain did not stop until the evening came."
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="with sidebar">
<header><h1>Site</h1><p>{LONG}</p></header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav><!-- x > <p>no</p> -->
<div class="cookie-notice">{LONG}</div><div class=ad>{LONG}</div>
<article><header><h1>Title &amp; more</h1></header><p>Be.<p><b>{LONG}<br>Next&nbsp;line<p><a href="/c">All link</a></p>
<ul><li>One</li><li>a &lt; b</li></ul><div class="share">Share {LONG}</div><form><p>{LONG}</p></form>
<section id="comments"><article><p>{LONG}</p></article></section><p>Last  one</p></article>
<aside>{LONG}</aside><footer>&copy; {LONG}</footer></body></html>"""


def test_article_without_the_rest():
    assert main_text(PAGE).split("\n") == ["Title & more", "Be.", f"{LONG} Next line", "All link", "One", "a < b", "Last one"]


def test_main_text_inside_wrappers():
    comments = f"<section id=comments><article class=comment><p>No. {LONG}</p></article></section><aside>{LONG}</aside>"
    article = f"<article class='post comments-open'><h1>Title</h1><p>{LONG}</p></article>"
    for page in (
        f'<div class="content-sidebar-wrap"><main>{article}</main>{comments}</div>',
        f'<div class="content-sidebar-wrap">{article}{comments}</div>',
        f"<form action=/><div class=page-header-menu>{article}{comments}</div></form>",
        f"{comments}{article}",
        f"<div class=related><article><p>{LONG}</p></article></div><form>{LONG}</form><main>{article}</main>",
    ):
        assert main_text(page).split("\n") == ["Title", LONG], page


def test_page_without_landmarks():
    page = f"<div><a href=/>Home</a></div><div><a href=/x>More</a></div><div><h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div><div><a href=/y>Next</a></div>"
    assert main_text(page).split("\n") == ["Title", LONG, "Short.", LONG]


def test_titles_in_headers_of_the_main_text():
    for page in (
        f"<header class=site-header>{LONG}</header><article><header class=entry-header><h1>Title</h1></header><p>{LONG}</p></article>",
        f"<div class=site-header>{LONG}</div><main><div class=page-header><h1>Title</h1></div><p>{LONG}</p></main>",
        f"<article><div class='article-header'><h1>Title</h1></div><p>{LONG}</p><footer class=entry-footer>{LONG}</footer></article>",
        f"<div class=header>{LONG}</div><div class=post><div class=post-header><h1>Title</h1></div><p>{LONG}</p></div>",
    ):
        assert main_text(page).split("\n") == ["Title", LONG], page


def test_short_pages_without_landmarks():
    menu, notice = "<ul><li><a href=/>Home</a><li><a href=/x>More</a></ul>", "<div class=cookie-notice>We use cookies.</div>"
    for paragraph in (LONG, "The shop is shut today.", "Gone."):
        assert main_text(f"{menu}<h1>Title</h1><p>{paragraph}</p>{notice}").split("\n") == ["Title", paragraph]
    assert main_text(menu + notice) == ""


def test_unclosed_tags_are_read_once():
    for piece in ("<a ", "<a b='", '<a b="c" "', "<!x", "<a =", "</p "):
        start = time.process_time()
        assert main_text(f"<article><p>{LONG}</p>" + piece * (1_000_000 // len(piece))) == LONG
        assert time.process_time() - start < 5, piece
    assert main_text(f"""<article><p class="a"">{LONG}</p><p title='1 > 0' it's>"Yes"</p></article>""") == f'{LONG}\n"Yes"'


def test_cheapest_of_all_labellings():
    rng = random.Random(2)
    for _ in range(200):
        n = rng.randint(1, 8)
        scores = [rng.randint(-9, 9) for _ in range(n)]
        links = [(a, b, rng.randint(1, 6)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(side, scores=scores, links=links):
            return sum(abs(s) for s, x in zip(scores, side, strict=True) if s and (s > 0) != x) + sum(w for a, b, w in links if side[a] != side[b])

        assert cost(minimum_cut(scores, links)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_odd_pages(spark):
    rows = [(1, None, None), (None, "u", ""), (2, "u", "<p"), (2, "u", "<script>x"), (3, "u", PAGE), (4, "u", "<article>" + "<div>" * 3000 + "a <p>b")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS id", "2 AS text")).collect()
    assert [(r.id, r.text[:5]) for r in got] == [(1, ""), (None, ""), (2, ""), (2, ""), (3, "Title"), (4, "a\nb")]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
