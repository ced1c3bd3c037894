"""Main text of small pages written for the tests."""

import time

import pytest

from cargolake.llm.main_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><a href="/">Site</a> motto of the site</header><nav><ul><li><a href="/a">One</a></li><li><a>Two</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for all of our readers.</div><!-- ad --><div class="ad">Buy this now.</div>
<article><header><h1>The&nbsp;title &amp; more</h1></header><p><b>First   paragraph
with <a href="x">a link</a> in it.<br><p>Second.</p><p>Fish &lt;b&gt; &copy; chips</p><ul><li>item one</li><li>item two</li></ul>
<aside>Something else to read while you are here and have the time for it.</aside>
<form><label>Name</label><input value="x"><button>Send</button></form></article>
<section id="comments"><p>I liked this article very much, it says what I always thought about it.</p></section>
<footer>&copy; example.org &middot; all the small print of the site</footer></body></html>"""


def test_article_without_the_rest():
    assert main_text(PAGE) == "\n".join(
        ["The title & more", "First paragraph with a link in it.", "Second.", "Fish <b> © chips", "item one", "item two"]
    )


def test_page_without_article_tag():
    long = "This is a paragraph of the text that goes on for quite a while and says something about the matter at hand."
    page = f"<div><a href=1>Home</a></div><div><a href=2>News</a></div><h1>Title here</h1><p>{long}</p><p>{long}</p><div><a href=3>Next page</a></div>"
    assert main_text(page) == f"Title here\n{long}\n{long}"


PARAGRAPH = "This is a paragraph of the text that goes on for quite a while and says something about the matter at hand."
REMARK = "I liked this article very much, it says what I always thought about it, and I will tell all of my friends."


@pytest.mark.parametrize(
    "wrapper",
    ["div class='content has-sidebar'", "div class='layout with-right-sidebar'", "div class='content sidebar-right'", "div id='share-page'", "div class='related'"],
)
def test_article_in_a_wrapper_named_like_an_aside(wrapper):
    article = f"<header class='entry-header'><h1>The title</h1></header><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p><div class='share'>Share this text with your friends</div>"
    wanted = f"The title\n{PARAGRAPH}\n{PARAGRAPH}"
    for tag in ("article", "main"):
        page = f"<body><nav><a>Home</a></nav><{wrapper}><{tag}>{article}</{tag}></div><footer>small print of the site</footer>"
        assert main_text(page) == wanted


def test_wrapper_without_article_tag():
    page = f"<div class='content has-sidebar'><div class='entry-header'><h1>The title</h1></div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div>"
    assert main_text(page) == f"The title\n{PARAGRAPH}\n{PARAGRAPH}"


def test_articles_in_real_asides_stay_out():
    text = f"<p>{PARAGRAPH}</p><p>{PARAGRAPH}</p>"
    for aside in ("<div class='sidebar'>", "<div class='related-posts'>", "<aside>"):
        page = f"<article>{text}</article>{aside}<article><p>{REMARK}</p></article>"
        assert main_text(page) == f"{PARAGRAPH}\n{PARAGRAPH}"
    comments = f"<article><p>{REMARK}</p></article>" * 9
    assert main_text(f"<div>{text}</div><div id='comments'>{comments}</div>") == f"{PARAGRAPH}\n{PARAGRAPH}"


def test_topics_of_an_article_are_not_asides():
    classes = "post-7 post category-social tag-newsletter related comments-open"
    comments = f"<ol class='comment-list'>{f'<li><article class=comment-body><p>{REMARK}</p></article>' * 30}</ol>"
    page = f"<article id='share' class='{classes}'><h1>The title</h1><p>Short news.</p><div class='sharing'>Share this text</div></article>{comments}"
    assert main_text(f"<body class='single sidebar'>{page}") == "The title\nShort news."
    assert main_text(f"<div class='content sidebar-right'>{page}</div>") == "The title\nShort news."
    assert main_text(f"<main class='widget related'><p>{PARAGRAPH}</p></main>") == PARAGRAPH


def test_time_grows_with_the_page_only():
    for tag in ("<div>", "<b>", "<li>", "<p><b>", "<b><li></li>", "</div>", "<article class='x'>", "<html><body>"):
        started = time.process_time()
        assert main_text(tag * 100_000 + f"<p>{PARAGRAPH}</p>").endswith(PARAGRAPH)
        assert time.process_time() - started < 20


def test_odd_rows(spark):
    schema = "page_id long, url string, html string, text string"
    rows = [(None, None, None, "x"), (1, "u", "", ""), (2, "u", "no tags &am", None), (3, "u", "<p" * 50, ""), (4, "u", "<article>cut &amp", "")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, schema)).collect()}
    assert found[None] == found[1] == "" and found[4] == "cut &" and len(found) == 5
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0
