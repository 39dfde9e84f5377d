"""What counts as part of an article on single made-up pages."""

from __future__ import annotations

import pytest

from tidings.llm import html_text

BODY = "<p>First.</p><p>Second.</p>"


@pytest.mark.parametrize("page", [
    f'<div style="overflow: hidden">{BODY}</div>',
    f'<div data-state="not hidden">{BODY}</div>',
    f'<form action="/page"><nav>Menu</nav><article>{BODY}</article></form>',
    f'<div class="share-price">{BODY}</div><div class="share-buttons">Share</div><div class="social">Follow</div>',
    f'<div class="job-search-tips">{BODY}</div><div id="search">Find</div><div class="site-search">Find</div>',
    f'<div>{BODY}<p hidden>no</p><p aria-hidden="TRUE">no</p><p style="color:red;display : none">no</p><p hidden="">no</p></div>',
    f'<div>{BODY}</div><form><p>Subscribe</p><input></form><div class="comment-list">Nice!</div><div class="cookie-notice">Cookies</div>',
    "<div>" * 150 + BODY + "<nav>Menu</nav><div class='ad'>Buy</div>" + "</div>" * 150,
])
def test_article_text_stays_alone(page):
    assert html_text.blocks(html_text.parse(f"<body>{page}</body>")) == ["First.", "Second."]


def test_title_in_the_header_of_an_article_stays():
    page = f"<header>Site</header><article><div><header><h1>Title</h1></header>{BODY}</div></article>"
    assert html_text.blocks(html_text.parse(page)) == ["Title", "First.", "Second."]


def _pages(texts: list[str]) -> list[str]:
    """Pages of one host with the same notice between the paragraphs of their articles."""
    return [f"<nav>Menu</nav><div id='story'><p>{text}</p><p>We value your privacy.</p><p>More on {text}</p><ol class='discussion'><li>Nice!</li></ol></div>"
            for text in texts]


def test_notice_that_all_articles_hold_is_left_out():
    pages = _pages([f"story number {i}, which is told at some length" for i in range(5)])
    text = "story number 3, which is told at some length"
    assert html_text.main_text(pages[3], html_text.induce_wrapper(pages)) == f"{text}\nMore on {text}"


def test_versions_of_one_article_stay_whole():
    pages = [page.replace("More", f"Version {i}: more") for i, page in enumerate(_pages(["one long story that all of the pages tell again"] * 5))]
    found = html_text.main_text(pages[3], html_text.induce_wrapper(pages)).split("\n")
    assert found[:2] == ["one long story that all of the pages tell again", "We value your privacy."] and len(found) == 3
