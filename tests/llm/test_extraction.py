"""Main text of pages that are made up for the test."""

import pytest

from vitalstream.llm.extraction import extract_text, main_text

PROSE = "This is the first part of a story that was told to the people of the town by a man with a hat."


@pytest.mark.parametrize("html, text", [
    (None, ""),
    ("", ""),
    ("just words", "just words"),
    ("<p>a&nbsp;&amp;amp; b\n\n c<br>d<p>e<b>f</b>", "a &amp; b c d ef"),
    ("<nav>menu</nav><article><h1>Title</h1><p>x<p>y z<div class='ad'>buy</div></article><footer>f</footer>", "Title x y z"),
    ("<header>top</header><main><header>Head</header><p class=notice>n</p><p>body</p><section id='comments'><p>me too</p></section></main>", "Head body"),
    ("<article>a<script>if (x < y) {'</p>'}</script>b<!-- <p>no -->c<style>p{}</style><form>f</form>d", "abc d"),
    ("<article>1 < 2 and <a href=\"x>y\">link</a> <em>end", "1 < 2 and link end"),
    (f"<div><a href=1>Home</a> <a href=2>News</a></div><h2>Head</h2><p>{PROSE}</p><p>Short.</p><div class=footer-links>c</div>", f"Head {PROSE} Short."),
    # The story outside, a teaser inside an article; then a story that goes on outside its article.
    (f"<div><h1>Head</h1><p>{PROSE}</p><p>{PROSE}</p></div><article><h3><a href=1>Other story</a></h3><p>Read on.</p></article>", f"Head {PROSE} {PROSE}"),
    (f"<article><h1><a href=1>Head</a></h1><p>{PROSE}</p></article><div><p>{PROSE}</p></div><div>All rights reserved</div>", f"Head {PROSE} {PROSE}"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_one_row_per_page(spark):
    pages = spark.createDataFrame([("x", 3, None, "<p>a"), ("y", 3, "u", None), ("z", None, "u", "<p>b")], "text string, page_id int, url string, html string")
    rows = {(r.page_id, r.url, r.text) for r in extract_text(pages).collect()}
    assert rows == {(3, None, "a"), (3, "u", ""), (None, "u", "b")}
    assert extract_text(pages.limit(0)).count() == 0


def test_long_and_broken_markup():
    assert main_text("<article>" + "<div>" * 3000 + "x" + "<a b='" * 3000) .startswith("x")
