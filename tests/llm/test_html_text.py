"""Main text of small pages."""

import time

import pytest
from pyspark.sql import functions as F

from mapweave.llm.html_text import Page, main_text

PAGES = "page_id long, url string, html string"


def texts(spark, rows, **options):
    return {row["page_id"]: row["text"] for row in main_text(spark.createDataFrame(rows, PAGES), **options).collect()}


def test_template_of_a_site_goes_and_its_articles_stay(spark):
    # The box has no telling name or class; only its recurrence gives it away.
    page = "<html><body><div class='x1'><p>All rights with Grove Press</p></div><div><h1>Story {0}</h1><p>Body of {0}.</p></div></body></html>"
    rows = [(i, f"https://grove.example/{i}", page.format(i)) for i in range(12)]
    rows += [(100, "https://other.example/", page.format(100))]
    found = texts(spark, rows)
    assert all(found[i] == f"Story {i} Body of {i}." for i in range(12))
    assert found[100] == "All rights with Grove Press Story 100 Body of 100."


def test_text_outside_articles_stays_and_notices_inside_them_go(spark):
    page = ("<title>Story {0}</title><header><h1>Story {0}</h1></header><p>Lead of {0}.</p><article><p>Body {0} is <b>not</b> short.</p>"
            "<p>Reprinted with leave of Grove Press</p></article><form><main>Rest of {0}.</main></form>")
    found = texts(spark, [(i, f"https://grove.example/{i}", page.format(i)) for i in range(12)])
    assert found == {i: f"Story {i} Lead of {i}. Body {i} is not short. Rest of {i}." for i in range(12)}


def test_large_hosts_lose_blocks_of_a_few_sections(spark):
    page = "<h1>Story {0}</h1><div><p>Body of {0}.</p></div>"
    notice = "<div><p>More from the garden section of Grove Press</p></div>"
    rows = [(i, f"https://grove.example/{i}", page.format(i) + notice * (i % 10 == 0) + "<p>Yes.</p>" * (i % 10 == 1)) for i in range(600)]
    # One article under many addresses is no template, even if each address shows another date.
    copy = "<h1>Copied</h1><p>This article has many addresses.</p><p>Seen on day {0}</p>"
    rows += [(1000 + i, f"https://grove.example/copy?{i}", copy.format(i)) for i in range(70)]
    found = texts(spark, rows)
    assert all(found[i] == f"Story {i} Body of {i}." + " Yes." * (i % 10 == 1) for i in range(600))
    assert all(found[1000 + i] == f"Copied This article has many addresses. Seen on day {i}" for i in range(70))


def test_recurring_menus_go_without_a_look_at_names(spark):
    page = ("<nav><ul><li><a href='/a'>Garden</a></li><li><a href='/b'>Kitchen</a></li></ul></nav><div class='content'><h1>Story {0}</h1>"
            "<p>Body of {0}.</p></div><div class='comments'><p>Reader {0} says hello.</p></div><footer>All rights with Grove Press</footer>")
    found = texts(spark, [(i, f"https://grove.example/{i}", page.format(i)) for i in range(12)], by_name=False)
    assert found == {i: f"Story {i} Body of {i}. Reader {i} says hello." for i in range(12)}


def test_names_that_only_contain_a_word_keep_their_text(spark):
    pages = ["<div class='content with-sidebar'><p>{}</p></div>", "<div class='content no-comments'><p>{}</p></div>",
             "<h1>Market</h1><p>Long text about all sorts of trade.</p><div class='share-price'>{}</div>", "<p class='notice'>{}</p>",
             "<div class='notice'><p>{}</p></div>"]
    found = texts(spark, [(i, f"https://{i}.example", page.format(f"Text {i}.")) for i, page in enumerate(pages)])
    assert all(f"Text {i}." in found[i] for i in range(len(pages)))
    named = "<h1>Title</h1><p>The article itself is a good deal longer than all that stands around it.</p><div class='{}'>Gone</div>"
    names = ["site-footer", "comment-list", "left sidebar", "ad", "cookie-notice", "newsletter-box"]
    found = texts(spark, [(i, f"https://{i}.example", named.format(name)) for i, name in enumerate(names)])
    assert not any("Gone" in text for text in found.values())


@pytest.mark.parametrize("html", ["<i>" * 50000 + "</b>" * 50000, "<b><div>" + "<i>" * 50000 + "</b>" * 50000, "<p>" + "<i>" * 50000 + "<hr>" * 50000,
                                  "<div>" * 50000 + "</section>" * 50000, "<nav>" * 50000 + "x" + "</nav>" * 50000])
def test_time_grows_with_the_page(html):
    start = time.process_time()
    assert Page(html + "end").text(frozenset([1])) in ("end", "xend", "x end")
    assert time.process_time() - start < 10


def test_markup_references_and_white_space(spark):
    html = ("<html><head><title>No</title><style>p{}</style></head><body><nav>Menu</nav><article><h1>A &amp; B</h1>\n"
            "<p>One\n  <b>bo</b>ld &eacute;&#8364;<br>line</p><aside>Ad</aside><ul><li>x<li>y</ul></article>"
            "<section class='comments'><p>First!</p></section><footer>Foot</footer><script>var a='<p>no</p>';</script></body></html>")
    assert texts(spark, [(1, "https://a.example/1", html)]) == {1: "A & B One bold é€ line x y"}


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "not a url", ""), (3, None, "<p>open <b>never closed"), (4, "https://a.example", "plain < text"),
            (None, None, "<p>no id</p>"), (5, "https://a.example", "<div>" * 3000 + "deep")]
    found = texts(spark, rows)
    assert found == {1: "", 2: "", 3: "open never closed", 4: "plain < text", None: "no id", 5: "deep"}
    clashing = spark.createDataFrame(rows[:3], PAGES).withColumn("host", F.lit(1)).withColumn("text", F.lit("x"))
    assert main_text(clashing).count() == 3
    assert texts(spark, []) == {}


def test_repeated_rows_are_repeated(spark):
    rows = [(1, "https://a.example/1", "<article><p>Same</p></article>")] * 3
    assert [row["text"] for row in main_text(spark.createDataFrame(rows, PAGES)).collect()] == ["Same"] * 3
