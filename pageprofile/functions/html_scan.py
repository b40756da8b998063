"""The elements of stored encyclopedia pages.

Pages are stored as raw, often messy HTML (unclosed paragraphs, truncated
input, comments holding tags, script strings holding end tags).  The scanner
here keeps the stack of open elements the way an HTML5 tree builder does
(void elements, implied end tags, scoped end tags, truncated input closed at
the end) and lists the elements with their place in the tree.  It knows nothing of what
a page means: features and links are selected from that list by DataFrame functions
(see :mod:`pageprofile.functions.page_udfs`).
"""

from __future__ import annotations

import html
import re
from html.entities import html5
from urllib.parse import urljoin

VOID = frozenset(
    "area base br col embed hr img image input keygen link meta param source track wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Start tags that close an open <p> in button scope.
CLOSES_P = frozenset(
    """address article aside blockquote center details dialog dir div dl fieldset figcaption
    figure footer header hgroup main menu nav ol p search section summary ul h1 h2 h3 h4 h5 h6
    pre listing form table hr xmp li dd dt plaintext""".split()
)
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template".split())
BUTTON_SCOPE = SCOPE_BOUNDARY | {"button"}
LIST_SCOPE = SCOPE_BOUNDARY | {"ol", "ul"}
TABLE_SCOPE = frozenset("html table template".split())
AROUND_TABLE = TABLE_SCOPE - {"table"}
BLOCK_END = frozenset(
    """address article aside blockquote button center details dialog dir div dl fieldset
    figcaption figure footer header hgroup listing main menu nav ol pre search section summary ul
    form""".split()
)
SPECIAL = frozenset(
    """address applet area article aside base basefont bgsound blockquote body br button caption
    center col colgroup dd details dir div dl dt embed fieldset figcaption figure footer form frame
    frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img input keygen li link listing
    main marquee menu meta nav noembed noframes noscript object ol p param plaintext pre script
    search section select source style summary table tbody td template textarea tfoot th thead
    title tr track ul wbr xmp""".split()
)
INVISIBLE = frozenset(("script", "style"))
TABLE_CONTEXT = frozenset("table tbody thead tfoot tr".split())
TABLE_STRUCTURE = frozenset("caption colgroup col tbody thead tfoot tr td th".split())
TABLE_PARTS = TABLE_STRUCTURE | {"style", "script", "template"}  # what may stand between the cells of a table
IGNORED_WRAPPERS = frozenset(("html", "head", "body"))
# Start tags that may close open elements or stand for something else; all others just open an element.
RULED = CLOSES_P | TABLE_STRUCTURE | IGNORED_WRAPPERS | frozenset("image a button option optgroup svg math".split())
NO_CLASSES: frozenset[str] = frozenset()
ASCII_WS = " \t\n\r\f"


# -- tokenizer -------------------------------------------------------------------
#
# One compiled pattern finds the next markup token, a tag with all that belongs
# to it; text between tokens is emitted with character references decoded.  Raw-text elements (script,
# style) run to their end tag.  A token cut off by the end of input is
# dropped, as an HTML5 tokenizer drops a tag or comment at end of file.

RAW_TEXT = frozenset(("script", "style"))
SHOWN_TEXT = frozenset(("textarea", "title"))  # hold text with references, but no elements
HIDDEN_TEXT = frozenset(("iframe", "noembed", "noframes"))  # hold text that is not shown
# Attribute names run until white space, "/", "=" or ">"; every quantifier is
# possessive, so a tag cut off before its ">" fails in linear time instead of
# trying every way to split a long name.  Such a tag is found without its "close".
_TOKEN = re.compile(
    r"""<(?:(?P<start>[A-Za-z][^\t\n\f\r />]*+)"""
    r"""(?:(?P<attrs>(?:[\t\n\f\r /]*+[^\t\n\f\r />][^\t\n\f\r /=>]*+"""
    r"""(?:[\t\n\f\r ]*+=[\t\n\f\r ]*+(?:"[^"]*+"|'[^']*+'|[^\t\n\f\r >]*+))?+)*+)[\t\n\f\r /]*+(?P<close>>))?+"""
    r"""|/(?P<end>[A-Za-z][^\t\n\f\r />]*+)[^>]*+(?P<end_close>>)?+"""
    r"""|(?P<comment>!--)"""
    r"""|[!?])"""
)
_ATTR = re.compile(
    r"""[\t\n\f\r /]*+(?P<name>[^\t\n\f\r />][^\t\n\f\r /=>]*+)"""
    r"""(?:[\t\n\f\r ]*+=[\t\n\f\r ]*+(?P<value>"[^"]*+"|'[^']*+'|[^\t\n\f\r >]*+))?+"""
)
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\t\n\f\r />])", re.IGNORECASE) for tag in RAW_TEXT | SHOWN_TEXT | HIDDEN_TEXT}


_REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|([A-Za-z][A-Za-z0-9]*);?)")


def _attr_reference(m: re.Match) -> str:
    """A character reference in an attribute; a name without ";" before "=", a letter or a digit is plain text."""
    name = m.group(1)
    if name is None:
        return html.unescape(m.group())
    if not m.group().endswith(";") and m.string[m.end() : m.end() + 1] == "=":
        return m.group()
    return html5.get(m.group()[1:], m.group())


def _attrs(text: str) -> list[tuple[str, str | None]]:
    out = []
    for m in _ATTR.finditer(text):
        name, value = m.groups()
        if value:
            if value[0] in "'\"":
                value = value[1:-1]
            if "&" in value:
                value = _REFERENCE.sub(_attr_reference, value)
        out.append((name.lower(), value))
    return out


def tokenize(markup: str):
    """Yield ("start", tag, attrs), ("end", tag) and ("text", data) tokens of ``markup``."""
    pos, n = 0, len(markup)
    unescape, find = html.unescape, _TOKEN.search
    while pos < n:
        m = find(markup, pos)
        if m is None:
            yield ("text", unescape(markup[pos:]))
            return
        start, after = m.span()
        if start > pos:
            yield ("text", unescape(markup[pos:start]))
        pos = after
        tag, attr_text, close, end_tag, end_close, comment = m.groups()
        if tag:
            if close is None:
                return
            tag = tag.lower()
            yield ("start", tag, _attrs(attr_text) if attr_text else [], markup[after - 2] == "/")
            if tag in _RAW_END:
                close = _RAW_END[tag].search(markup, pos)
                end = close.start() if close else n
                if end > pos and tag not in HIDDEN_TEXT:
                    yield ("text", unescape(markup[pos:end])) if tag in SHOWN_TEXT else ("raw", markup[pos:end])
                pos = end
        elif end_tag:
            if end_close is None:
                return
            yield ("end", end_tag.lower())
        elif comment:
            if markup.startswith((">", "->"), after):  # a complete, empty comment
                pos = markup.index(">", after) + 1
                continue
            end = markup.find("-->", after)
            if end < 0:
                return
            pos = end + 3
        else:
            end = markup.find(">", after)
            if end < 0:
                return
            pos = end + 1


class Node:
    __slots__ = ("tag", "id", "classes", "flags", "href")

    def __init__(self, tag: str, attrs: list[tuple[str, str | None]]):
        self.tag = tag
        self.flags = 0
        if not attrs:
            self.id = self.href = None
            self.classes = NO_CLASSES
            return
        seen: dict[str, str] = {}
        for name, value in attrs:
            if name not in seen:  # HTML keeps the first of repeated attributes
                seen[name] = value if value is not None else ""
        self.id = seen.get("id")
        cls = seen.get("class")
        self.classes = frozenset(cls.split()) if cls else NO_CLASSES
        self.href = seen.get("href") if tag == "a" else None


class TreeScanner:
    """Maintains the HTML5 stack of open elements and reports element events.

    Subclasses override :meth:`opened`, :meth:`closed` and :meth:`text`.
    """

    def __init__(self) -> None:
        self.stack: list[Node] = []
        self.foreign = 0
        self.open_tags: dict[str, int] = {}  # open elements per tag name

    # -- events for subclasses ------------------------------------------------
    def opened(self, node: Node) -> None:
        pass

    def closed(self, node: Node) -> None:
        pass

    def text(self, data: str) -> None:
        pass

    # -- stack helpers -------------------------------------------------------
    def _push(self, node: Node) -> None:
        self.stack.append(node)
        self.open_tags[node.tag] = self.open_tags.get(node.tag, 0) + 1
        self.opened(node)

    def _pop(self) -> None:
        node = self.stack.pop()
        self.open_tags[node.tag] -= 1
        if node.tag in ("svg", "math"):
            self.foreign -= 1
        self.closed(node)

    def _pop_until(self, tags) -> None:
        while self.stack:
            tag = self.stack[-1].tag
            self._pop()
            if tag in tags:
                return

    def _any_open(self, tags) -> bool:
        open_tags = self.open_tags
        for tag in tags:
            if open_tags.get(tag):
                return True
        return False

    def _in_scope(self, tags, boundary) -> bool:
        if not self._any_open(tags):
            return False  # nothing to find: no walk down a deep stack
        for node in reversed(self.stack):
            if node.tag in tags:
                return True
            if node.tag in boundary:
                return False
        return False

    def _close_p(self) -> None:
        self._pop_until(("p",))

    # -- tokenizer callbacks -------------------------------------------------
    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if self.foreign and tag not in VOID and self.stack and self.stack[-1].tag == tag:
            self._pop()  # self-closing is honoured only in SVG and MathML

    def handle_starttag(self, tag, attrs):
        if tag not in RULED:
            self._push(Node(tag, attrs))
            if tag in VOID:
                self._pop()
            return
        if tag in IGNORED_WRAPPERS:
            # html and body enclose the whole page whatever end tags follow; only their attributes matter
            if tag != "head" and attrs and all(node.tag in IGNORED_WRAPPERS for node in self.stack):
                self._push(Node(tag, attrs))
            return
        if tag == "image":
            tag = "img"
        if self.foreign:
            self._push(Node(tag, attrs))
            if tag in VOID:
                self._pop()
            return
        stack = self.stack
        if self.open_tags.get("p") and tag in CLOSES_P and self._in_scope(("p",), BUTTON_SCOPE):
            self._close_p()
        if tag in HEADINGS and stack and stack[-1].tag in HEADINGS:
            self._pop()
        if tag == "li":
            self._close_list_item(("li",))
        elif tag in ("dd", "dt"):
            self._close_list_item(("dd", "dt"))
        elif tag in ("td", "th"):
            self._close_nearest(("td", "th"), ("tr", "table", "tbody", "thead", "tfoot"))
        elif tag == "tr":
            self._close_nearest(("tr",), ("table", "tbody", "thead", "tfoot"))
        elif tag in ("tbody", "thead", "tfoot"):
            self._close_nearest(("tbody", "thead", "tfoot"), ("table",))
        if tag in TABLE_STRUCTURE and self._in_scope(("table",), AROUND_TABLE):
            while stack[-1].tag not in TABLE_CONTEXT:
                self._pop()
        elif tag == "a":
            self._drop_open_anchor()
        elif tag == "button" and self._in_scope(("button",), SCOPE_BOUNDARY):
            self._pop_until(("button",))
        elif tag in ("option", "optgroup") and stack and stack[-1].tag == "option":
            self._pop()
        node = Node(tag, attrs)
        if tag in ("svg", "math"):
            self.foreign += 1
        self._push(node)
        if tag in VOID:
            self._pop()

    def _close_list_item(self, tags) -> None:
        if not self._any_open(tags):
            return
        for node in reversed(self.stack):
            if node.tag in tags:
                self._pop_until((node.tag,))
                return
            if node.tag in SPECIAL and node.tag not in ("address", "div", "p"):
                return

    def _close_nearest(self, tags, stops) -> None:
        if not self._any_open(tags):
            return
        for node in reversed(self.stack):
            if node.tag in tags:
                self._pop_until((node.tag,))
                return
            if node.tag in stops or node.tag in TABLE_SCOPE:
                return

    def _drop_open_anchor(self) -> None:
        if not self.open_tags.get("a"):
            return
        for i in range(len(self.stack) - 1, -1, -1):
            node = self.stack[i]
            if node.tag == "a":
                del self.stack[i]
                self.open_tags["a"] -= 1
                self.closed(node)
                return
            if node.tag in SCOPE_BOUNDARY:
                return

    def handle_endtag(self, tag):
        if tag in IGNORED_WRAPPERS:
            return
        if tag == "image":
            tag = "img"
        stack = self.stack
        if stack and stack[-1].tag == tag and not self.foreign:  # the innermost element ends, as in most cases
            self._pop()
            return
        if self.foreign:
            for node in reversed(stack):
                if node.tag == tag:
                    self._pop_until((tag,))
                    return
                if node.tag in ("svg", "math"):
                    return
            return
        if tag == "p":
            if self._in_scope(("p",), BUTTON_SCOPE):
                self._close_p()
            else:  # a stray </p> makes an empty paragraph
                self._push(Node("p", []))
                self._pop()
        elif tag == "li":
            if self._in_scope(("li",), LIST_SCOPE):
                self._pop_until(("li",))
        elif tag in ("dd", "dt"):
            if self._in_scope((tag,), SCOPE_BOUNDARY):
                self._pop_until((tag,))
        elif tag in HEADINGS:
            if self._in_scope(HEADINGS, SCOPE_BOUNDARY):
                self._pop_until(HEADINGS)
        elif tag in BLOCK_END:
            if self._in_scope((tag,), SCOPE_BOUNDARY):
                self._pop_until((tag,))
        elif tag in ("table", "tbody", "thead", "tfoot", "tr", "td", "th", "caption"):
            if self._in_scope((tag,), TABLE_SCOPE):
                self._pop_until((tag,))
        elif tag in VOID:
            return
        else:
            for node in reversed(stack):
                if node.tag == tag:
                    self._pop_until((tag,))
                    return
                if node.tag in SPECIAL:
                    return

    def handle_data(self, data):
        self.text(data)

    # -- driving -------------------------------------------------------------
    def scan(self, markup: str) -> None:
        for token in tokenize(markup):
            kind = token[0]
            if kind == "text":
                self.text(token[1])
            elif kind == "start":
                if token[3]:
                    self.handle_startendtag(token[1], token[2])
                else:
                    self.handle_starttag(token[1], token[2])
            elif kind == "end":
                self.handle_endtag(token[1])
            else:
                self.text(token[1])
        while self.stack:
            self._pop()


def collapse_ws(text: str) -> str:
    """Collapse runs of white space (no-break space included) to one space and trim."""
    return " ".join(text.split())


def resolve_href(base: str, href: str | None) -> str | None:
    """Resolve an entity-decoded href against the page URL; a missing or malformed href gives None."""
    if href is None:
        return None
    ref = href.strip(ASCII_WS + "\x00").replace("\t", "").replace("\n", "").replace("\r", "")
    if not ref:
        return base.split("#", 1)[0]
    try:
        return urljoin(base, ref)
    except ValueError:  # such as an unclosed bracket in the host
        return None


class ElementScanner(TreeScanner):
    """Lists the elements of a page in document order, and its visible text in pieces.

    An element is (tag, id, class, parent, last, href, text): the number of its parent and that of the last
    element inside it, -1 for none; its classes with a space around each; the absolute target
    and the text of a link, if there is a ``base`` to resolve it against.  A piece of text is (at, text): the element that it stands in, and
    the text between two tags with its white space collapsed.  What a template holds is not part of the page.
    """

    def __init__(self, base: str | None = None) -> None:
        super().__init__()
        self.base = base
        self.elements: list[list] = []
        self.pieces: list[tuple[int, str]] = []
        self.run: list[str] = []
        self.templates = self.hidden = 0
        self.anchors: dict[int, list[str]] = {}  # text parts of open links by element

    def _end_piece(self) -> None:
        if text := collapse_ws("".join(self.run)):
            self.pieces.append((self.place, text))
        self.run = []

    def opened(self, node: Node) -> None:
        if self.run:
            self._end_piece()
        tag = node.tag
        if tag == "template":
            self.templates += 1
        if self.templates:
            node.flags = -1
            return
        if tag in INVISIBLE:
            self.hidden += 1
        at = node.flags = len(self.elements)
        href = None
        if tag == "a" and self.base is not None:
            href = resolve_href(self.base, node.href)
            self.anchors[at] = []
        names = f" {' '.join(node.classes)} " if node.classes else None
        self.elements.append([tag, node.id, names, self._parent(tag), at, href, None])

    def _parent(self, tag: str) -> int:
        """The element around a new one; what may not stand between the cells of a table goes before the table."""
        at = len(self.stack) - 2
        if at >= 0 and self.stack[at].tag in TABLE_CONTEXT and tag not in TABLE_PARTS:
            while at >= 0 and self.stack[at].tag != "table":
                at -= 1
            at -= 1
        return self.stack[at].flags if at >= 0 else -1

    def closed(self, node: Node) -> None:
        if self.run:
            self._end_piece()
        tag, at = node.tag, node.flags
        if tag == "template":
            self.templates -= 1
        if at < 0:
            return
        if tag in INVISIBLE:
            self.hidden -= 1
        self.elements[at][4] = len(self.elements) - 1
        if at in self.anchors:
            self.elements[at][6] = "".join(self.anchors.pop(at))

    def text(self, data: str) -> None:
        if self.templates:
            return
        for parts in self.anchors.values():
            parts.append(data)
        if not self.hidden:
            self.place = self.stack[-1].flags if self.stack else -1
            self.run.append(data)


def read_elements(markup: str | None, base: str | None = None) -> tuple[list, list]:
    """Elements and text pieces of a page, links resolved against ``base``; none for an unreadable page."""
    scanner = ElementScanner(base)
    try:
        scanner.scan(markup or "")
    except Exception:  # a broken page must not stop the batch
        return [], []
    return scanner.elements, scanner.pieces
