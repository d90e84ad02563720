"""Parse real-world HTML into an element tree, handling omitted start and end tags."""

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

# Content of more deeply nested elements is attached to their parent to bound rendering depth.
MAX_DEPTH = 128


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard and its default style sheet.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
SPACED_BLOCKS = HEADINGS | LISTS | _tag_set("blockquote dl figure hr p pre table")
BLOCKS = SPACED_BLOCKS | _tag_set(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer "
    "form header hgroup legend li main nav section summary"
)
_VOID = _tag_set("area base br col embed hr img input link meta param source track wbr")
_RAW_TEXT = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
_UNRENDERED = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video"
)
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption colgroup tr")
_SCOPES = CELLS | _tag_set("button caption object table template")

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_ITEM_SCOPES = _SCOPES | (BLOCKS - _tag_set("address div p"))
_IMPLIED_ENDS = {
    "li": (_tag_set("li"), _ITEM_SCOPES),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), _ITEM_SCOPES)),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), _tag_set("ruby"))),
    "option": (_tag_set("option"), _tag_set("select")),
    "optgroup": (_tag_set("optgroup option"), _tag_set("select")),
    **dict.fromkeys(CELLS, (_TABLE_PARTS - ROW_GROUPS - {"tr"}, _tag_set("table"))),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _tag_set("table")),
    **dict.fromkeys(ROW_GROUPS, (_TABLE_PARTS, _tag_set("table"))),
}

_DECLARATION = re.compile(r"(?:^|;)\s*([\w-]+)\s*:\s*([\w.-]+)")
# Truncates numeric character references: eight digits already exceed the Unicode range, and
# Python's int() rejects strings with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True)
class Element:
    """An HTML element with its attributes, inline style declarations and children."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    depth: int = 0

    @property
    def is_rendered(self) -> bool:
        """False if the element and all of its descendants are invisible."""
        return not (
            self.tag in _UNRENDERED
            or "hidden" in self.attributes
            or self.style.get("display") == "none"
            or self.style.get("opacity") in ("0", "0.0")
            or (self.tag == "dialog" and "open" not in self.attributes)
        )


def parse_html(html: str) -> tuple[Element, str | None]:
    """Parse a page and return its root element and title, if any. Accepts any string."""
    builder = _TreeBuilder()
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder.feed(_LONG_REFERENCE.sub(r"&#\1", html))
    builder.close()
    return builder.root, builder.title and " ".join(
        "".join(builder.title.children).split()
    )


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = _RAW_TEXT

    def __init__(self):
        super().__init__()
        self.root = Element("")
        self.title: Element | None = None
        self._open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # <head> can be skipped: its valid children never render, and any other tag would close it.
        if tag == "head" or (tag in _TABLE_PARTS and not self._find({"table"})):
            return
        if tag in _IMPLIED_ENDS:
            while self._end(*_IMPLIED_ENDS[tag]):
                continue
        if tag in BLOCKS:
            self._end({"p"}, _SCOPES)
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._open.pop()
        if tag in CELLS and not self._find({"tr"}, {"table"}):
            self._start(Element("tr"))
        attributes = dict(reversed(attrs))
        style = dict(_DECLARATION.findall((attributes.get("style") or "").lower()))
        element = Element(tag, attributes, style)
        if tag == "title" and self.title is None and not self._find({"svg"}):
            self.title = element
        self._start(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self._start(Element("br"))
        elif tag == "table" or tag in _TABLE_PARTS:
            self._end({tag}, {"table"})
        elif tag in BLOCKS or tag in _SCOPES or tag in _UNRENDERED:
            scopes = _SCOPES | LISTS if tag == "li" else _SCOPES
            if (
                not self._end(HEADINGS if tag in HEADINGS else {tag}, scopes)
                and tag == "p"
            ):
                self._open[-1].children.append(Element("p"))
        elif tag not in ("body", "html") and (index := self._find({tag}, _SCOPES)):
            # Block elements opened inside an inline element stay open after it closes.
            self._open[index:] = [
                inner for inner in self._open[index:] if inner.tag in BLOCKS
            ]

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        parent.children.append(
            unescape(data) if parent.tag in ("textarea", "title") else data
        )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding a truncated tag or comment so it is not emitted as text."""
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()

    def _start(self, element: Element) -> None:
        parent = self._open[-1]
        parent.children.append(element)
        element.depth = parent.depth + 1
        if element.tag in _VOID:
            return
        if element.depth <= MAX_DEPTH or (
            parent.is_rendered and not element.is_rendered
        ):
            self._open.append(element)

    def _find(self, tags: Collection[str], scopes: Collection[str] = ()) -> int:
        """Return the stack index of the innermost matching open element in scope, or 0 if none."""
        for index in range(len(self._open) - 1, 0, -1):
            if self._open[index].tag in tags:
                return index
            if self._open[index].tag in scopes:
                break
        return 0

    def _end(self, tags: Collection[str], scopes: Collection[str]) -> bool:
        if index := self._find(tags, scopes):
            del self._open[index:]
        return index > 0
