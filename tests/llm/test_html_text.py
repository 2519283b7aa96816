"""Main text of invented pages."""

import time

import pytest

from mailsift.llm.html_text import extract_text, main_text

LONG = "This sentence is long enough to be part of an article. " * 3
BODY = f"<h1>Title &amp; more</h1><p>{LONG}</p>\n<p>Second\n\t part,&nbsp;with <b>bold</b> and <a href=x>a link</a>.<p>Last one."
TEXT = f"Title & more\n{LONG.strip()}\nSecond part, with bold and a link.\nLast one."


@pytest.mark.parametrize(
    "page",
    [
        f"<html><body><nav><ul><li><a href=/>Home</a></ul></nav><article>{BODY}</article><footer>&copy; Someone</footer></body></html>",
        f"<body><header><h1>Site</h1></header><div id='content'>{BODY}</div><aside><p>{LONG}</p></aside>",
        f"<div class='sidebar left'><p>{LONG}</p></div><main>{BODY}<div class=\"comments\"><p>{LONG}{LONG}</p></div></main>",
        f"<body><div class=ad>Buy!</div><div>{BODY}</div><ul><li><a href=1>One</a><li><a href=2>Two</a></ul><script>if (a</p>b) x('<p>')</script>",
        f"<article>{BODY}<form><input><p>{LONG}</p></form><style>p{{}}</style><!-- <p>no</p> --><div hidden>no</div></article><p class='cookie-notice'>We use cookies</p>",
        f"<article><div><h1>Title &amp; more</h1><p>{LONG}</div><div>{BODY.split('</p>', 1)[1]}</div></article><div class='related'><a href=x>{LONG}</a></div>",
    ],
)
def test_only_the_article_stays(page):
    assert main_text(page) == TEXT


def test_links_in_an_article_stay():
    page = "<{0}><h1><a href=/1>Linked title</a></h1><p>Some words.</p><ul><li><a href=/2>First source</a><li><a href=/3>Second source</a></ul></{0}>"
    for name in ("article", "main"):
        assert main_text(page.format(name)) == "Linked title\nSome words.\nFirst source\nSecond source"


@pytest.mark.parametrize(
    "page",
    [
        f"<div class='content has-sidebar'><article>{BODY}</article><div class=sidebar><p>{LONG}</p></div></div><p>Imprint</p>",
        f"<main><div class='no-sidebar'><article>{BODY}</article><div class=comments><article>{LONG}{LONG}{LONG}</article></div></div></main>",
        f"<body><form action=/ id=page><nav><a href=/>Home</a></nav><div class=has-menu><div>{BODY}</div></div><div class=ad>Buy!</div></form><p>Imprint</p>",
        f"<article>{BODY}<div class=comments><article>{LONG * 20}</article></div></article>",
        f"<div>{BODY}</div><div class=comments><p>{LONG * 40}</p></div>",
    ],
)
def test_wrappers_named_like_asides_stay(page):
    assert main_text(page) == TEXT


def test_odd_pages():
    texts = {None: "", "": "", "<p": "", "plain &lt;text&gt;": "plain <text>", "<p>a<br>b &am": "a b &am", "<table><tr><td>1<td>2<tr><td>3</table>": "1 2\n3", "</div></p>x": "x", "<p>cut <a hre": "cut"}
    assert {page: main_text(page) for page in texts} == texts


def test_hostile_pages_take_linear_time():
    began = time.process_time()
    for page in ("<" * 200_000, '<a "' * 50_000, "<div>" * 20_000 + "x", "</b>" * 50_000, "<p><b>" * 20_000, "<!--" * 50_000):
        main_text(page)
    assert time.process_time() - began < 60


def test_rows(spark):
    rows = [(1, "u", f"<p>{LONG}</p>", 3), (2, None, None, None), (None, "v", "", 1), (1, "u", f"<p>{LONG}</p>", 3)]
    got = extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, n_chars int")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, "u", LONG.strip(), len(LONG.strip()))] * 2 + [(2, None, "", 0), (None, "v", "", 0)], key=str)
    assert extract_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_linked_headings_and_sections_named_like_asides_stay():
    words = "Plain words of the story go on for a while, as they do in any article. " * 4
    page = f'<body><ul><li><a href="/">Home</a></ul><div><h1><a href="/s">The story</a></h1><p>{words}</p><p>{words}</p></div></body>'
    assert main_text(page).startswith("The story\nPlain words")
    for name in ("related-work", "search-tip", "share-prices"):
        assert "Kept." in main_text(f'<article><p>{words}</p><section class="{name}"><p>Kept.</p></section></article>')
    for name in ("related", "share-buttons", "x ad", "newsletter-signup", "related-posts"):
        assert "Left out." not in main_text(f'<article><p>{words}</p><div class="{name}"><p>Left out.</p></div></article>')
