"""Page features and links worked out in one plain pass over a page, as a second opinion for tests."""

from __future__ import annotations

from pageprofile.functions.html_scan import ASCII_WS, INVISIBLE, Node, TreeScanner, collapse_ws, resolve_href

# Flags carried by open elements of an article page.
_F_CONTENT_TEXT = 1
_F_LEAD = 2
_F_REFERENCES = 4
_F_CATLINKS = 8
_F_CAT_UL = 16
_F_INFOBOX = 32
_F_PARSER_OUTPUT = 64
_F_INVISIBLE = 128

LEAD_CHARS = 500


class ArticleScanner(TreeScanner):
    """Computes the page features of an encyclopedia article in one pass."""

    def __init__(self) -> None:
        super().__init__()
        self.has_content = False
        self.seen_content_text = False
        self.seen_catlinks = False
        self.lead_found = False
        self.has_infobox = False
        self.num_sections = 0
        self.num_references = 0
        self.num_infobox_rows = 0
        self.num_categories = 0
        self.num_images = 0
        self.open = {f: 0 for f in (1, 2, 4, 8, 16, 32, 64, 128)}
        self.body_text: list[str] = []
        self.lead_text: list[str] = []

    def _mark(self, node: Node, flag: int) -> None:
        node.flags |= flag
        self.open[flag] += 1

    def opened(self, node: Node) -> None:
        tag, open_ = node.tag, self.open
        if open_[_F_CONTENT_TEXT]:
            self.body_text.append(" ")
            if tag in ("h2", "h3"):
                self.num_sections += 1
            elif tag == "img":
                self.num_images += 1
        if open_[_F_LEAD]:
            self.lead_text.append(" ")
        if node.id == "content":
            self.has_content = True
        elif node.id == "mw-content-text" and not self.seen_content_text:
            self.seen_content_text = True
            self._mark(node, _F_CONTENT_TEXT)
        elif node.id == "mw-normal-catlinks" and not self.seen_catlinks:
            self.seen_catlinks = True
            self._mark(node, _F_CATLINKS)
        if tag == "li":
            if open_[_F_REFERENCES]:
                self.num_references += 1
            if open_[_F_CAT_UL]:
                self.num_categories += 1
        elif tag == "ul" and open_[_F_CATLINKS]:
            self._mark(node, _F_CAT_UL)
        elif tag == "tr" and open_[_F_INFOBOX]:
            self.num_infobox_rows += 1
        elif tag == "table" and "infobox" in node.classes and not self.has_infobox:
            self.has_infobox = True
            self._mark(node, _F_INFOBOX)
        elif tag == "p" and not self.lead_found and open_[_F_CONTENT_TEXT]:
            parent = self.stack[-2] if len(self.stack) > 1 else None
            if parent is not None and parent.flags & _F_PARSER_OUTPUT:
                self.lead_found = True
                self._mark(node, _F_LEAD)
        elif tag in INVISIBLE:
            self._mark(node, _F_INVISIBLE)
        if "references" in node.classes:
            self._mark(node, _F_REFERENCES)
        if "mw-parser-output" in node.classes and open_[_F_CONTENT_TEXT]:
            self._mark(node, _F_PARSER_OUTPUT)

    def closed(self, node: Node) -> None:
        flags = node.flags
        if flags:
            for flag in self.open:
                if flags & flag:
                    self.open[flag] -= 1
        if self.open[_F_CONTENT_TEXT]:
            self.body_text.append(" ")
        if self.open[_F_LEAD]:
            self.lead_text.append(" ")

    def text(self, data: str) -> None:
        if self.open[_F_INVISIBLE]:
            return
        if self.open[_F_CONTENT_TEXT]:
            self.body_text.append(data)
        if self.open[_F_LEAD]:
            self.lead_text.append(data)

    def features(self) -> dict:
        lead = collapse_ws("".join(self.lead_text))[:LEAD_CHARS] if self.lead_found else ""
        return {
            "has_content": self.has_content,
            "first_paragraph": lead,
            "empty_field": not self.lead_found,
            "page_length_chars": len(collapse_ws("".join(self.body_text))),
            "num_sections": self.num_sections,
            "num_references": self.num_references,
            "has_infobox": self.has_infobox,
            "num_infobox_rows": self.num_infobox_rows,
            "num_categories": self.num_categories,
            "num_images": self.num_images,
        }


def scan_article(markup: str | None) -> dict:
    """Features of one article page; an unreadable page gives zeros and no content."""
    scanner = ArticleScanner()
    try:
        scanner.scan(markup or "")
    except Exception:  # a broken page must not stop the batch
        return ArticleScanner().features()
    return scanner.features()


_L_PAGES = 1
_L_GROUP = 2
_L_UL = 4
_L_LI = 8
NEXT_PAGE_TEXT = "next page"


class ListingScanner(TreeScanner):
    """Finds member links and the first 'next page' link of a category listing page."""

    def __init__(self) -> None:
        super().__init__()
        self.open = {f: 0 for f in (1, 2, 4, 8)}
        self.seen_pages = False
        self.anchors: list[list] = []  # open anchors: [node, text parts, link slot or -1]
        self.links: list[list] = []  # [title, href] in document order
        self.next_href: str | None = None
        self.next_found = False

    def _mark(self, node: Node, flag: int) -> None:
        node.flags |= flag
        self.open[flag] += 1

    def opened(self, node: Node) -> None:
        open_ = self.open
        if node.id == "mw-pages" and not self.seen_pages:
            self.seen_pages = True
            self._mark(node, _L_PAGES)
        if "mw-category-group" in node.classes and open_[_L_PAGES]:
            self._mark(node, _L_GROUP)
        tag = node.tag
        if tag == "ul" and open_[_L_GROUP]:
            self._mark(node, _L_UL)
        elif tag == "li" and open_[_L_UL]:
            self._mark(node, _L_LI)
        elif tag == "a":
            slot = -1
            if open_[_L_LI]:
                slot = len(self.links)
                self.links.append(["", node.href])
            self.anchors.append([node, [], slot])

    def closed(self, node: Node) -> None:
        flags = node.flags
        if flags:
            for flag in self.open:
                if flags & flag:
                    self.open[flag] -= 1
        if node.tag == "a":
            for i in range(len(self.anchors) - 1, -1, -1):
                if self.anchors[i][0] is node:
                    _, parts, slot = self.anchors.pop(i)
                    text = "".join(parts)
                    if slot >= 0:
                        self.links[slot][0] = collapse_ws(text)
                    if not self.next_found and text.strip(ASCII_WS) == NEXT_PAGE_TEXT:
                        self.next_found = True
                        self.next_href = node.href
                    break

    def text(self, data: str) -> None:
        for anchor in self.anchors:
            anchor[1].append(data)


def scan_listing(markup: str | None, page_url: str) -> dict:
    """Member links (title, absolute url) in document order and the next-page URL."""
    scanner = ListingScanner()
    try:
        scanner.scan(markup or "")
    except Exception:
        return {"links": [], "next_url": None}
    links = [
        {"pos": i, "title": title, "url": resolve_href(page_url, href)}
        for i, (title, href) in enumerate(scanner.links)
    ]
    next_url = resolve_href(page_url, scanner.next_href) if scanner.next_found else None
    return {"links": links, "next_url": next_url}
