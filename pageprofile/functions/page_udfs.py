"""Features and links of stored pages, selected from their elements by DataFrame functions.

A page's HTML is read once, by a small helper that lists its elements and pieces of text
(:mod:`pageprofile.functions.html_scan`).  An element knows the number of the last one inside it, so
"inside" is a comparison of numbers, and every feature is a filter of these lists.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageprofile.functions import html_scan
from pageprofile.functions.expressions import computed_once
from pageprofile.functions.html_scan import read_elements

# Ship the scanner inside the task closures, so executors need no install
# of this package for the HTML pass.
cloudpickle.register_pickle_by_value(html_scan)

ELEMENT = {"tag": pa.string(), "id": pa.string(), "class": pa.string(), "parent": pa.int32(), "last": pa.int32(), "href": pa.string(), "text": pa.string()}
PIECE = {"at": pa.int32(), "text": pa.string()}
ELEMENTS_DDL = (
    "els ARRAY<STRUCT<tag: STRING, id: STRING, class: STRING, parent: INT, last: INT, href: STRING, text: STRING>>, "
    "pieces ARRAY<STRUCT<at: INT, text: STRING>>"
)
PAGES_AT_ONCE = 32
PAGES_PER_TASK = 500
LEAD_CHARS = 500
NEXT_PAGE_TEXT = "next page"
ASCII_SPACE = " \t\n\r\f"
# All white space that text is collapsed at, no-break space included.
SPACE = r"[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"

ARTICLE_FEATURE_COLUMNS = [
    "has_content", "first_paragraph", "empty_field", "page_length_chars", "num_sections", "num_references", "has_infobox", "num_infobox_rows", "num_categories", "num_images",
]


def _columns(rows: list, fields: dict[str, pa.DataType]) -> list[tuple]:
    """The rows of one page as a tuple per field, which takes far less memory than a list per row."""
    return list(zip(*rows, strict=True)) or [()] * len(fields)


def _lists(pages: list[list[tuple]], fields: dict[str, pa.DataType]) -> pa.Array:
    """One list of structs per page, from the columns of each."""
    flat = [pa.array(list(chain.from_iterable(parts)), kind) for parts, kind in zip(zip(*pages, strict=True), fields.values(), strict=True)]
    return pa.ListArray.from_arrays(pa.array([0, *accumulate(len(page[0]) for page in pages)], pa.int32()), pa.StructArray.from_arrays(flat, list(fields)))


def dealt_evenly(pages: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` pages in parts small enough that a Python worker is never sent many megabytes of HTML at once."""
    return pages.repartition(max(pages.sparkSession.sparkContext.defaultParallelism, math.ceil(n / PAGES_PER_TASK)), key)


def page_elements(pages: DataFrame, keep: list[str], url_col: str | None = None) -> DataFrame:
    """The ``keep`` columns with each page's elements (``els``) and pieces of text; links are resolved against ``url_col``."""
    schema_in = pages.select(*keep).schema
    keep_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema_in.fields)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(start, PAGES_AT_ONCE)
                bases = part.column(url_col).to_pylist() if url_col else [None] * part.num_rows
                found = [
                    [_columns(rows, fields) for rows, fields in zip(read_elements(markup.as_py(), base), (ELEMENT, PIECE), strict=True)]
                    for markup, base in zip(part.column("html"), bases, strict=True)
                ]
                lists = [_lists([page[i] for page in found], fields) for i, fields in enumerate((ELEMENT, PIECE))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *lists], [*keep, "els", "pieces"])

    cols = list(dict.fromkeys([*keep, *([url_col] if url_col else []), "html"]))
    return pages.select(*cols).mapInArrow(read, f"{keep_ddl}, {ELEMENTS_DDL}")


# -- selecting elements ----------------------------------------------------------------


def has_class(e: Column, name: str) -> Column:
    return F.coalesce(F.contains(e["class"], F.lit(f" {name} ")), F.lit(False))


def spans(test: Callable[[Column, Column], Column]) -> Column:
    """Number (``at``) and end (``last``) of every element that passes ``test(element, number)``."""
    each = F.transform("els", lambda e, i: F.when(test(e, i), F.struct(i.alias("at"), e["last"].alias("last"))))
    return F.filter(each, lambda s: s.isNotNull())


def first(found: Column) -> Column:
    return F.try_element_at(found, F.lit(1))


def inside(i: Column, span: Column) -> Column:
    return (i > span["at"]) & (i <= span["last"])


def inside_any(i: Column, found: Column) -> Column:
    return F.exists(found, lambda s: inside(i, s))


def count_of(tags: list[str], within: Callable[[Column], Column]) -> Column:
    """Elements with one of the tags whose number passes ``within``."""
    return F.size(spans(lambda e, i: e["tag"].isin(tags) & within(i))).cast("bigint")


def text_in(span: Column) -> Column:
    """Visible text of an element; the borders of elements count as white space."""
    held = F.filter("pieces", lambda p: (p["at"] >= span["at"]) & (p["at"] <= span["last"]))
    return F.coalesce(F.array_join(F.transform(held, lambda p: p["text"]), " "), F.lit(""))


def bound(values: dict[str, Column], body: Callable[[Column], Column]) -> Column:
    """``body`` of a struct of these values, each of which is worked out once a page, however often a filter uses it."""
    return F.transform(F.array(F.struct(*[v.alias(name) for name, v in values.items()])), body)[0]


def article_features() -> Column:
    """The features of an article page as a struct, from its elements."""
    within = lambda i, span: (i >= span["at"]) & (i <= span["last"])
    roots = {
        "content": first(spans(lambda e, i: e["id"] == "mw-content-text")),
        "catlinks": first(spans(lambda e, i: e["id"] == "mw-normal-catlinks")),
        "infobox": first(spans(lambda e, i: (e["tag"] == "table") & has_class(e, "infobox"))),
        "references": spans(lambda e, i: has_class(e, "references")),
    }
    nested = lambda r: {
        "bodies": F.transform(spans(lambda e, i: has_class(e, "mw-parser-output") & within(i, r["content"])), lambda s: s["at"]),
        "lists": spans(lambda e, i: (e["tag"] == "ul") & inside(i, r["catlinks"])),
    }
    lead = lambda r, n: {"p": first(spans(lambda e, i: (e["tag"] == "p") & inside(i, r["content"]) & F.array_contains(n["bodies"], e["parent"])))}
    features = lambda r, n, p: F.struct(
        F.exists("els", lambda e: F.coalesce(e["id"] == "content", F.lit(False))).alias("has_content"),
        F.substring(text_in(p), 1, LEAD_CHARS).alias("first_paragraph"),
        p.isNull().alias("empty_field"),
        F.length(text_in(r["content"])).cast("bigint").alias("page_length_chars"),
        count_of(["h2", "h3"], lambda i: inside(i, r["content"])).alias("num_sections"),
        count_of(["li"], lambda i: inside_any(i, r["references"])).alias("num_references"),
        r["infobox"].isNotNull().alias("has_infobox"),
        count_of(["tr"], lambda i: inside(i, r["infobox"])).alias("num_infobox_rows"),
        count_of(["li"], lambda i: inside_any(i, n["lists"])).alias("num_categories"),
        count_of(["img"], lambda i: inside(i, r["content"])).alias("num_images"),
    )
    return bound(roots, lambda r: bound(nested(r), lambda n: bound(lead(r, n), lambda x: features(r, n, x["p"]))))


def scan_article_pages(pages: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of article pages with the features in ``ARTICLE_FEATURE_COLUMNS``."""
    return page_elements(pages, keep).select(*keep, computed_once(article_features()).alias("_features")).select(*keep, "_features.*")


def member_links() -> Column:
    """The links in the lists of a category's members, in document order."""
    pages = {"pages": first(spans(lambda e, i: e["id"] == "mw-pages"))}
    groups = lambda r: {"groups": spans(lambda e, i: has_class(e, "mw-category-group") & (i >= r["pages"]["at"]) & (i <= r["pages"]["last"]))}
    lists = lambda r: {"lists": spans(lambda e, i: (e["tag"] == "ul") & inside_any(i, r["groups"]))}
    items = lambda r: {"items": spans(lambda e, i: (e["tag"] == "li") & inside_any(i, r["lists"]))}
    links = lambda r: F.filter(F.transform("els", lambda e, i: F.when((e["tag"] == "a") & inside_any(i, r["items"]), e)), lambda e: e.isNotNull())
    return bound(pages, lambda a: bound(groups(a), lambda b: bound(lists(b), lambda c: bound(items(c), links))))


def scan_listing_pages(pages: DataFrame, keep: list[str], url_col: str = "url") -> DataFrame:
    """The ``keep`` columns of listing pages with their member links (pos, title, url) and the next-page URL."""
    title = lambda e: F.btrim(F.regexp_replace(e["text"], SPACE, " "))
    links = F.transform(member_links(), lambda e, i: F.struct(i.cast("bigint").alias("pos"), title(e).alias("title"), e["href"].alias("url")))
    onward = first(F.filter("els", lambda e: (e["tag"] == "a") & (F.btrim(e["text"], F.lit(ASCII_SPACE)) == NEXT_PAGE_TEXT)))
    return page_elements(pages, keep, url_col).select(*keep, links.alias("links"), onward["href"].alias("next_url"))
