"""The HTML scanners on small made-up pages with the awkward cases of stored markup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pageprofile.functions import html_scan, page_udfs
from pageprofile.operators import pages
from tests.plain_pages import scan_article, scan_listing

def page(body: str, head: str = "") -> str:
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"


def content(inner: str, outside: str = "") -> str:
    return page(
        f'<div id="content"><div id="mw-content-text"><div class="mw-parser-output">{inner}</div></div>'
        f"{outside}</div>"
    )


def test_counts_only_inside_content_area():
    html = page(
        '<h2>nav</h2><img src="a.png"><div id="content"><div id="mw-content-text">'
        '<div class="mw-parser-output"><h2>A</h2><h3>B</h3><h4>C</h4><img><img>'
        "<!-- <h2>hidden</h2><img> --></div></div></div><img>"
    )
    f = scan_article(html)
    assert f["has_content"] is True
    assert f["num_sections"] == 2
    assert f["num_images"] == 2


def test_missing_lead_and_empty_lead_differ():
    missing = scan_article(content("<div>text outside a paragraph</div>"))
    empty = scan_article(content("<p></p><p>second</p>"))
    assert (missing["first_paragraph"], missing["empty_field"]) == ("", True)
    assert (empty["first_paragraph"], empty["empty_field"]) == ("", False)


def test_lead_is_first_child_paragraph_only():
    f = scan_article(content("<div><p>nested</p></div><p>Lead &amp; <b>bold</b>\n text</p>"))
    assert f["first_paragraph"] == "Lead & bold text"


def test_lead_keeps_500_code_points_outside_bmp():
    text = "\U0001F600" * 501
    f = scan_article(content(f"<p>{text}</p>"))
    assert f["first_paragraph"] == "\U0001F600" * 500


def test_unclosed_paragraphs_and_script_strings():
    html = content('<p>one<script>var s = "</p><p>x";</script> two<p>three')
    f = scan_article(html)
    assert f["first_paragraph"] == "one two"


def test_visible_text_rules():
    html = content("<p>a&nbsp;b</p><style>.x{}</style><p>c<br>d</p>")
    f = scan_article(html)
    # "a b", "c", "d" joined by element boundaries
    assert f["page_length_chars"] == len("a b c d")


def test_nested_reference_items_each_count_once():
    html = page(
        '<div id="content"><ol class="references"><li>r1<ul><li>n1</li><li>n2</li></ul></li>'
        '<li>r2<div class="references"><ul><li>x</li></ul></div></li></ol></div>'
    )
    assert scan_article(html)["num_references"] == 5


def test_first_infobox_rows_include_nested_tables():
    html = content(
        '<table class="infobox vcard"><tr><td><table><tr><td>a</td></tr><tr><td>b</td></tr></table>'
        '</td></tr><tr><td>c</td></tr></table><table class="infobox"><tr><td>z</td></tr></table>'
    )
    f = scan_article(html)
    assert f["has_infobox"] is True
    assert f["num_infobox_rows"] == 4


def test_hidden_categories_do_not_count():
    html = page(
        '<div id="content"><div id="catlinks"><div id="mw-normal-catlinks"><ul><li>a<li>b</ul></div>'
        '<div id="mw-hidden-catlinks"><ul><li>h</li></ul></div></div></div>'
    )
    assert scan_article(html)["num_categories"] == 2


def test_truncated_page_is_closed_at_the_end():
    f = scan_article(content("<p>kept text <h2>sec</h2><im"))
    assert f["first_paragraph"] == "kept text"
    assert f["num_sections"] == 1
    assert f["num_images"] == 0


def test_page_without_content_element():
    f = scan_article(page("<p>no content</p>"))
    assert f["has_content"] is False
    assert f["page_length_chars"] == 0


def test_listing_member_links_and_next_page():
    base = "https://en.example.test/wiki/Category:X"
    html = page(
        '<div id="mw-navigation"><a href="/wiki/Help">Next page</a></div>'
        '<div id="mw-pages">(<a href="/w/index.php?title=Category:X&amp;pagefrom=B">next page</a>)'
        '<div class="mw-category-group"><h3>A</h3><ul>'
        '<li><a href="/wiki/A_1" title="A">  A\n one </a></li>'
        '<li><a href="https://en.example.test/wiki/B">B</a>'
        '<li><a href="">Self</a><li><a>No href</a></ul></div></div>'
        '<div class="mw-category-group"><ul><li><a href="/wiki/Outside">outside mw-pages</a></li></ul></div>'
    )
    found = scan_listing(html, base)
    assert found["next_url"] == "https://en.example.test/w/index.php?title=Category:X&pagefrom=B"
    assert [(l["pos"], l["title"], l["url"]) for l in found["links"]] == [
        (0, "A one", "https://en.example.test/wiki/A_1"),
        (1, "B", "https://en.example.test/wiki/B"),
        (2, "Self", base),
        (3, "No href", None),
    ]


def test_capitalised_next_page_is_not_followed():
    html = page('<a href="/wiki/N">Next page</a><div id="mw-pages"></div>')
    assert scan_listing(html, "https://e.test/wiki/C")["next_url"] is None


def test_tag_cut_off_inside_a_long_attribute_is_linear():
    import time

    # made-up truncated pages: the input ends inside a tag with a very long attribute run
    for tail in ("data-" + "b" * 200_000, "b " * 100_000, 'b="c"' * 50_000, "/" * 200_000):
        started = time.perf_counter()
        f = scan_article(content("<p>lead</p>") + "<div " + tail)
        assert time.perf_counter() - started < 2.0
        assert f["first_paragraph"] == "lead"


def test_links_are_read_only_where_they_are_resolved():
    markup = "<p><a href='x'>one <b>two</b></a></p>"
    link = lambda base: html_scan.read_elements(markup, base)[0][1][-2:]
    assert link("http://a.test/") == ["http://a.test/x", "one two"]
    assert link(None) == [None, None]


def features_of(spark, pages):
    found = page_udfs.scan_article_pages(spark.createDataFrame(list(enumerate(pages)), "id INT, html STRING"), ["id"])
    return [{k: v for k, v in r.asDict().items() if k != "id"} for r in found.orderBy("id").collect()]


def test_selected_features_are_those_of_a_plain_pass(spark):
    box = '<table class="a infobox b"><tr><td>x<table><tr><td>y</table><tr><td>z</table>'
    refs = '<ol class="references"><li>a<ul><li>b</ul><li>c</ol><ul><li>d</ul>'
    links = '<div id="mw-normal-catlinks"><ul><li>k</li><li>l<ul><li>m</ul></ul></div><div id="mw-normal-catlinks"><ul><li>n</ul></div>'
    pages = [
        None, "", "<", "plain text", content("<p>one<p>two<h2>h</h2><h3>i</h3><h4>j</h4><img><img>"), content(f"<p></p>{box}{refs}", links), content(f"{box}<p>a&nbsp;b <b>c</b>d<script>'</p>'</script>e</p>", links),
        content("<div><p>not the lead</p></div>text<p>" + "long text " * 100), page("<p>no content</p><h2>out</h2>"), content("<p>cut <b off"), content("<svg><p>in</p><image/></svg><p>out &#128512;</p>"),
    ]
    assert features_of(spark, pages) == [scan_article(p) for p in pages]


def test_templates_and_misplaced_table_content(spark):
    inert, moved = features_of(spark, [
        content("<template><p>no</p><h2>no</h2><img></template><p>lead</p><h2>yes</h2>"),
        content("<table class='infobox'><p>x</p><tr><td><p>cell</p></td></tr></table><p>later</p>"),
    ])
    assert (inert["first_paragraph"], inert["page_length_chars"], inert["num_sections"], inert["num_images"]) == ("lead", 8, 1, 0)
    assert (moved["first_paragraph"], moved["num_infobox_rows"]) == ("x", 1)


def test_pages_are_parsed_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(page_udfs, "PAGES_PER_TASK", 2)
    rows = [(i, f"u{i}", dt.datetime(2026, 1, 1), 10, "<p>text</p>") for i in range(80)]
    stored = spark.createDataFrame(rows, "fetch_id long, url string, fetched_at timestamp_ntz, load_ms long, html string")
    parts = pages.current_page_features(stored).select(F.spark_partition_id().alias("part")).groupBy("part").count().collect()
    assert sum(r["count"] for r in parts) == 80
    assert len(parts) > 20 and max(r["count"] for r in parts) <= 10
