"""Main text of made-up pages in several layouts."""

from __future__ import annotations

import pytest

from hirelake.llm.main_text import extract_pages, main_text

LONG = "This paragraph is long enough to count, with commas, and it says something about the topic of the page."
BLOCKS = f"<p>{LONG}</p><p>Short &amp; plain.</p><ul><li>one<li>two</ul><p>Tom &#38; <b>An<i>na</i></b>&nbsp; went\n home<br>late<p>{LONG}"
WANT = f"{LONG}\nShort & plain.\none\ntwo\nTom & Anna went home late\n{LONG}"
AROUND = """<html><head><title>T</title><script>var a="<p>no</p>";</script><style>p{}</style></head><body class="has-sidebar">
<header><h2>Site</h2><p>Welcome, dear, reader, of, this, site.</p></header><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie-notice">We use cookies, as, everyone, does, these, days.</div>%s
<div id="sidebar"><p>Popular, now, here, are, many, words, to, read.</p></div><form><p>Your name, please.</p></form>
<div class="comments"><article><p>First, I, disagree, with, all, of, this, at, length.</p></article></div>
<footer><p>Imprint, address, phone.</p></footer></body></html>"""


@pytest.mark.parametrize("layout", ["<article>%s</article>", "<main><div>%s</div></main>", "<div class=post>%s</div>",
                                    "<div><div><section>%s</section></div></div>"])
def test_article_without_its_surroundings(layout):
    assert main_text(AROUND % (layout % BLOCKS)) == WANT


@pytest.mark.parametrize("wrapper", ["form id=page", "div class=content-sidebar-wrap", "div style='display: none'"])
@pytest.mark.parametrize("layout", ["<article>%s</article>", "<main>%s</main>", "<div class=post>%s</div>"])
def test_boilerplate_elements_around_the_article_do_not_take_it_along(wrapper, layout):
    inside = f"<{wrapper}>{layout % BLOCKS}<div class=sidebar><p>Popular, now.</p></div></{wrapper.split()[0]}>"
    assert main_text(f"<body><a href=#page>Skip to content</a>{inside}</body>") == WANT
    assert main_text(AROUND % inside) == WANT


def test_long_comments_and_notices_do_not_replace_a_short_article():
    for around in ("<div class=comments>%s</div>", "<div class=comments><article>%s</article></div>",
                   "<div class=cookie-consent>%s</div>", "<footer>%s</footer>", "<aside><article>%s</article></aside>"):
        other = around % (f"<p>{LONG}</p>" * 9)
        for article in (f"<div><p>{LONG}</p></div>", f"<form><div><p>{LONG}</p></div>{other}</form>"):
            assert main_text(f"<body>{article}{other}</body>") == LONG


def test_headings_and_sections_stay_with_the_article():
    page = AROUND % f"<div><h1>Title</h1><div><p>{LONG}</p><p>{LONG}</p></div><div><p>{LONG}</p></div></div>"
    assert main_text(page) == "\n".join(["Title", LONG, LONG, LONG])


@pytest.mark.parametrize("part", ["<section>%s</section>", "<div><div>%s</div></div>"])
def test_short_sections_beside_a_long_one_are_kept(part):
    parts = ("<h2>First</h2><p>Short.</p>", f"<p>{LONG}</p>" * 12, "<a href=/1>More of</a> <a href=/2>this site</a>",
             "<div><div><div><div><div><ul><li>Last</ul></div></div></div></div></div>")
    page = AROUND % f"<div>{''.join(part % p for p in parts)}loose end</div>"
    assert main_text(page) == "\n".join(["First", "Short.", *[LONG] * 12, "Last", "loose end"])


@pytest.mark.parametrize("part, text", [
    ('<h2 id="related-work">Related</h2><h3 id="navigation">Ways</h3>', "Related\nWays"),
    ('<section id="related-work"><h2>Others</h2><p>They, too, did this.</p></section>', "Others\nThey, too, did this."),
    ('<section id="search"><p>Look, here, for it.</p></section>', "Look, here, for it."),
    ('<pre>x = 1 <span class="hljs-comment"># set x</span></pre>', "x = 1 # set x"),
    ('<p>The <span class="search-term">whale</span> sings.</p>', "The whale sings."),
    ('<div class="ad">Buy, now.</div><div class="ad-slot">Buy.</div><div class="newsletter signup-box">Join.</div>', ""),
    ('<div class="related-posts"><a href=/1>One, more</a> <a href=/2>Another</a></div><nav>Up</nav>', ""),
    ('<div id="comments"><p>I, for one, disagree.</p></div><div class="comment-list"><p>So, do, I.</p></div>', ""),
])
def test_names_inside_the_article_prove_less(part, text):
    assert main_text(AROUND % f"<article><p>{LONG}</p>{part}<p>{LONG}</p></article>") == "\n".join(filter(None, [LONG, text, LONG]))


def test_articles_side_by_side_are_kept():
    page = f"<div><article><p>{LONG}</p><p>{LONG}</p></article><article><p>Second part.</p></article><article><a href=/3>More</a></article></div>"
    assert main_text(AROUND % page) == f"{LONG}\n{LONG}\nSecond part."


@pytest.mark.parametrize("html, text", [
    ("", ""), ("just text", "just text"), ("<p>open", "open"), ("<script>x", ""), ("</p></div>a", "a"),
    ("<div class=sidebar><p>all there is</p></div>", "all there is"), ("a &lt;b&gt; &unknown; c", "a <b> &unknown; c")])
def test_broken_and_tiny_pages(html, text):
    assert main_text(html) == text


def test_deep_and_long_pages_are_read_whole():
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"
    assert main_text(f"<article>{'<p>word</p>' * 20000}</article>").count("word") == 20000


def test_table_columns(spark):
    pages = spark.createDataFrame([(1, None, "old"), (1, None, "old"), (2, "<p>héé</p>", None)], "page_id long, html string, text string")
    rows = sorted(map(tuple, extract_pages(pages).collect()))
    assert rows == [(1, "", 0), (1, "", 0), (2, "héé", 3)]
    assert extract_pages(pages.limit(0)).columns == ["page_id", "text", "n_chars"]
