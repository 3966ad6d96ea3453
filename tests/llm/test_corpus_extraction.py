"""Main text of pages: markup, runs shared by the pages of a host, odd input."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm import extraction

PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/a">News</a></li></ul></nav><!-- x --><div class="ad-box">Buy</div>
<article><h1>Fish &amp; chips&nbsp;</h1><p><b>One<br>two
  three<p>4 &lt; 5</p><form>Send</form><div id="comments">First!</div></article><footer>&copy; me</footer>"""


def _text(html):
    return extraction.page_text(extraction.read_page(html))


def test_markup_names_furniture():
    assert _text(PAGE) == "Fish & chips One two three 4 < 5"
    assert _text("<p>plain</p>text") == "plain text"
    assert _text(None) == _text("") == _text("<nav>x") == ""


@pytest.mark.parametrize(("html", "text"), [
    ('<div class="page has-sidebar"><article>Story</article></div>', "Story"),
    ('<article class="post comments-open">Story</article>', "Story"),
    ('<div class="sidebar-right"><article>Story</article><p>Menu</div>', "Story"),
    ('<main><h1>Title</h1><div class="sidebar-right"><article>Story</article></div></main>', "Title Story"),
    ('<article>Story</article><div class="related-posts"><article>Teaser</article></div>', "Story"),
    ('<main>Story</main><div class="sidebar"><article>Teaser</article></div>', "Story"),
    ('<article>Story<div class="comments"><article>First!</article></div></article>', "Story"),
    ('<article><section id="related-work">Earlier</section><h2 id="share-prices">Shares</h2></article>', "Earlier Shares"),
    ('<article><section id="related">Earlier</section><h2 id="comments">Remarks</h2></article>', "Earlier Remarks"),
    ('<article><p class="ad">Buy<p>One<p>Two</article>', "One Two"),
    ('<article><ul><li class="ad">Buy<li>One<ul><li>Two</ul><li>Three</ul></article>', "One Two Three"),
])
def test_names_and_missing_end_tags_do_not_hide_text(html, text):
    assert _text(html) == text


def test_runs_shared_by_pages_of_a_host_go(spark):
    body = "<div>Welcome to the site of all things good</div><div>{}</div>"
    stories = ["a story about a cat", "another tale of two dogs", None]
    rows = [(i, "http://a.example/x", s and body.format(s), "") for i, s in enumerate(stories)]
    rows += [(9, "http://b.example/", body.format("alone"), ""), (10, None, "<article>no url</article>", ""),
             (0, "http://a.example/x", body.format(stories[0]), "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted((r.page_id, r.text) for r in extraction.extract_main_text(pages.coalesce(1)).collect())
    assert found == [(0, stories[0]), (0, stories[0]), (1, stories[1]), (2, ""),
                     (9, "Welcome to the site of all things good alone"), (10, "no url")]
    assert extraction.extract_main_text(pages.limit(0)).count() == 0


def test_articles_that_repeat_stay(spark):
    page = "<article><p>one two three four five six seven eight</p></article>"
    pages = spark.createDataFrame([(1, page), (2, page + "<p>x</p>")], "page_id long, html string").selectExpr("*", "'' AS url")
    assert sorted(r.text for r in extraction.extract_main_text(pages).collect()) == [
        "one two three four five six seven eight", "one two three four five six seven eight x"]


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_a_menu_that_only_repetition_reveals_goes_from_every_page(spark, partitions):
    menu = "<ul><li>Start here</ul><ul><li>Opening hours and ways to find us</ul>"
    rows = [(i, "http://shop.example/", f"<html>{menu}<p>Offer {i} of page{i}</p>") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(partitions)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        found = extraction.extract_main_text(pages, slice_chars=100 * partitions).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # "Offer" follows the menu on every page, so it belongs to the run that repeats.
    assert sorted(map(tuple, found)) == [(i, "http://shop.example/", f"{i} of page{i}") for i in range(40)]


@given(st.lists(st.lists(st.sampled_from("abc"), max_size=12), min_size=1, max_size=5))
def test_runs_against_brute_force(streams):
    runs = [{" ".join(s[i:i + 3]) for i in range(len(s) - 2)} for s in streams]
    expected = {r: min(2, sum(r in other for other in runs)) for r in set().union(*runs)}
    found = extraction.count_runs(streams, 3)
    assert dict(found) == expected and len(found) == len(expected)
