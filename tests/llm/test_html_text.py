"""Main text of pages written for the test, with and without an article element."""

import time

import pytest
from pyspark.sql import functions as F

from citysense.llm.html_text import extract_text, main_text

MENU = "<ul class='menu'><li><a href='/a'>A</a></li><li><a href='/b'>B</a></li></ul>"
LONG = "This paragraph is long enough to stand out from everything around it on the page."


def test_article_element_keeps_its_short_blocks():
    page = (f"<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header>{MENU}<article><h1>Title &amp; more</h1>"
            f"<p><b>Bold\n\n start<br>next<p>{LONG}</p><script>var x='</p>'</script><p>End.</p>"
            "<div class='comments'><p>A reader's comment that is quite long and says little.</p></div></article>"
            "<footer>&copy; site</footer></body></html>")
    assert main_text(page) == f"Title & more\nBold start next\n{LONG}\nEnd."


def test_surge_and_dive_without_an_article_element():
    page = (f"<div>Home</div><div>News</div><div>More</div><div>Log in</div><div>{LONG}</div><div>{LONG} Again.</div>"
            f"<div>{LONG}</div><div>x</div><div>y</div><div>z</div><div>w</div>"
            f"<form>{LONG}<input></form><aside>{LONG}</aside><div id=cookie-notice>{LONG}</div>")
    text = main_text(page)
    assert f"{LONG}\n{LONG} Again.\n{LONG}" in text
    assert "Home" not in text and "w" not in text.split("\n") and text.count(LONG) == 3


def test_all_sections_of_an_indented_page_and_the_lists_between_them():
    sections = [[f"{LONG} {n}.{k}" for k in range(3)] for n in range(4)]
    page = "<body>\n" + "\n".join("  <div>\n" + "\n".join(f"    <p>{x}</p>" for x in own) + "\n  </div>" for own in sections) + "\n</body>"
    assert main_text(page) == "\n".join(x for own in sections for x in own)
    lengths = [600, 700, 650, 500, 20, 25, 20, 25, 20, 600, 550, 500]
    lines = [chr(97 + n) * size for n, size in enumerate(lengths)]
    assert main_text("".join(f"<p>{x}</p>" for x in lines)) == "\n".join(lines)
    far = [LONG * 5] * 3 + ["x"] * 30 + [LONG * 4] * 3
    assert main_text("".join(f"<p>{x}</p>" for x in far)).count(LONG) == 27


def test_odd_pages(spark):
    pages = [None, "", "no markup at all, just text", "<p>unclosed <b>tags <a href='x", "<!-- only -->", "<article></article>",
             "<p>" + "long " * 50_000 + "</p>", "</p></div></article>"]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").withColumn("TEXT", F.lit("x"))
    got = extract_text(table).orderBy("page_id")
    assert got.columns == ["page_id", "text", "n_chars"]
    texts = [r["text"] for r in got.collect()]
    assert texts == ["", "", pages[2], texts[3], "", "", ("long " * 50_000).strip(), ""]
    assert texts[3].startswith("unclosed tags")
    assert extract_text(table.limit(0)).count() == 0


@pytest.mark.parametrize("page, text", [
    (f"<div class='content has-sidebar'><p>{LONG}</p><p>{LONG}</p></div>", f"{LONG}\n{LONG}"),
    (f"<article><p>{LONG}</p><section class='share-price'><p>{LONG} Two.</p></section></article>", f"{LONG}\n{LONG} Two."),
    ("<ul><li>Home</li><li>News</li><li>More</li><li>Log in</li></ul>"
     f"<div><h1>Title</h1><span>by x</span><p>May</p><p>{LONG}</p><p>{LONG}</p></div><div>Next</div>", f"Title\nby x\nMay\n{LONG}\n{LONG}"),
    (f"<article><p>Short.</p></article><article><p>{LONG}</p></article>", LONG),
    (f"<p>{LONG}</p><div class='main-nav'>{LONG}</div><div class='ad-slot-2'>{LONG}</div><div id='reader-comments'>{LONG}</div>", LONG),
    (f"<p title='a > b' data-x=\"<b>\">{LONG}</p>", LONG),
])
def test_common_layouts(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<script ", "<a href='x ", '<div class="a ', "<", "<!--", "<script>", "<p a='\">", "<div>", "</b x", "<p>a</p>"])
def test_a_megabyte_of_broken_markup_takes_no_time(part):
    start = time.process_time()
    main_text(part * (500_000 // len(part)) + "</q>" * 125_000)
    assert time.process_time() - start < 3
