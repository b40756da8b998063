"""The page scanner's tokenizer against the standard library's HTML tokenizer on every stored page."""

from __future__ import annotations

import html
import re
from html.parser import HTMLParser

import duckdb
import pytest

from pageprofile.functions.html_scan import INVISIBLE, resolve_href
from tests.plain_pages import ArticleScanner, ListingScanner, scan_article, scan_listing

TAG_START = re.compile(r"<[A-Za-z/!?]")


class StdlibTokens(HTMLParser):
    """Feeds the standard library tokenizer's events to a scanner's tree builder."""

    def __init__(self, scanner):
        super().__init__(convert_charrefs=True)
        self.scanner = scanner

    def handle_starttag(self, tag, attrs):
        self.scanner.handle_starttag(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        self.scanner.handle_startendtag(tag, attrs)

    def handle_endtag(self, tag):
        self.scanner.handle_endtag(tag)

    def handle_data(self, data):
        self.scanner.text(data)


def stdlib_run(scanner, markup: str):
    p = StdlibTokens(scanner)
    p.feed(markup)
    rest = p.rawdata
    if rest:
        m = TAG_START.search(rest)
        tail = rest[: m.start()] if m else rest
        if tail and not (scanner.stack and scanner.stack[-1].tag in INVISIBLE):
            scanner.text(html.unescape(tail))
    while scanner.stack:
        scanner._pop()
    return scanner


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_same_features_as_stdlib_tokenizer(request, which):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    for (markup,) in con.execute(f"SELECT html FROM read_parquet('{folder}/article_pages.parquet')").fetchall():
        assert scan_article(markup) == stdlib_run(ArticleScanner(), markup).features()
    for url, markup in con.execute(f"SELECT url, html FROM read_parquet('{folder}/listing_pages.parquet')").fetchall():
        sc = stdlib_run(ListingScanner(), markup)
        links = [(t, resolve_href(url, h)) for t, h in sc.links]
        got = scan_listing(markup, url)
        assert [(l["title"], l["url"]) for l in got["links"]] == links
        assert got["next_url"] == (resolve_href(url, sc.next_href) if sc.next_found else None)
