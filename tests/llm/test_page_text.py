"""Main text of pages as people write them, with tags left out and wrappers around the article."""

import time

import pytest

from aidlens.llm import page_text

STORY = "The river rose by two metres during the night, and the bridge was closed."


@pytest.mark.parametrize("html, text", [
    (f"<html><head><title>News</title><meta charset=utf-8><p>{STORY}</p>", STORY),
    (f"<title>News</title><p>{STORY}</p>", STORY),
    (f"<html><head><title>News</title>{STORY}", STORY),
    (f"<body><form action='/'><nav>Home</nav><article><p>{STORY}</p></article><input type=submit></form>", STORY),
    (f"<body><form action='/'><nav>Home</nav><div><p>{STORY}</p></div></form>", STORY),
    (f"<div role='dialog'><main><p>{STORY}</p></main></div><form>Your mail address</form>", STORY),
    (f"<main><p>{STORY}</p><div class='user-comments'><p>First!</p></div></main>", STORY),
    (f"<main><p>{STORY}</p><section id='responses'><p>I was there.</p></section></main>", STORY),
    (f"<nav>{'A long menu. ' * 30}</nav><div class='notice'>{STORY}</div>", STORY),
    (f"<article><header><h1>Flood</h1></header><p>{STORY}</p><footer>Tags</footer></article>", f"Flood\n{STORY}"),
    ("<p>a&nbsp;&amp;\n b<br>c<p>d", "a & b c\nd"),
    ("", ""),
])
def test_text_of_a_page(html, text):
    assert page_text.PageParser(html).text() == text


def test_deep_nesting_takes_time_in_proportion():
    def seconds(n):
        began = time.process_time()
        page = page_text.PageParser("<div>x" * n)
        page.template_candidates()
        assert page.text(frozenset([1])).count("x") == n
        return time.process_time() - began

    seconds(100)
    assert seconds(40_000) < 40 * seconds(4_000) + 0.5


def texts(spark, pages):
    rows = spark.createDataFrame([(i, "http://site/", p, "x", 1) for i, p in enumerate(pages)], "page_id long, url string, html string, text string, templates int")
    return [r.text for r in page_text.main_text(rows).orderBy("page_id").collect()]


def test_a_phrase_that_some_stories_share_stays(spark):
    pages = [f"<article><p>{STORY} Part {i}.</p>{'<p>More to follow.</p>' if i % 4 == 0 else ''}</article>" for i in range(40)]
    assert texts(spark, pages) == [f"{STORY} Part {i}." + ("\nMore to follow." if i % 4 == 0 else "") for i in range(40)]


def test_a_box_of_links_that_some_stories_share_goes(spark):
    pages = [f"<article><p>{STORY} Part {i}.</p>{'<div><a href=/x>Read on</a></div>' if i % 4 == 0 else ''}</article>" for i in range(40)]
    assert texts(spark, pages) == [f"{STORY} Part {i}." for i in range(40)]


def test_no_pages_have_no_text(spark):
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
