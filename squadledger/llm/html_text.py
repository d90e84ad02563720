"""Extract the visible text from HTML pages, preserving its layout.

Block elements start new lines, paragraphs are separated by a blank line, list items get markers and
indentation, and table columns are aligned. Visibility is determined by tags, attributes and inline
styles; stylesheets and scripts are not evaluated.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate, zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from squadledger.functions.columns import column
from squadledger.llm.documents import unpack_row_struct, row_struct
from squadledger.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    ROW_GROUPS,
    SPACED_BLOCKS,
    Element,
    parse_html,
)
from squadledger.llm.tasks import make_text_udf

# Wider tables are treated as page layout rather than data, and their cells are stacked vertically.
_MAX_TABLE_WIDTH = 240
_COLUMN_GAP = 2
_INDENTS = {"blockquote": "    ", "dd": "    "}
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
_PAGE_TYPE = pa.struct({"title": pa.string(), "text": pa.string()})


def extract_text(pages_df: DataFrame, html_column: str = "html") -> DataFrame:
    """Add each page's ``title`` (null if missing) and visible ``text`` as columns.

    Accepts HTML of any length, including malformed markup; null or empty HTML produces empty text.
    Rows are rendered independently, with no shuffle or deduplication. Existing columns with the
    same names are replaced, and empty input returns no rows.
    """

    def render_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [render_page(html) for html in html_batch.to_pylist()], _PAGE_TYPE
        )

    render_udf = make_text_udf(
        pages_df.sparkSession, render_batch, "title string, text string"
    )
    page = render_udf(column(html_column)).alias("page")
    rendered_df = pages_df.select(row_struct(pages_df).alias("row"), page)
    return unpack_row_struct(rendered_df.select("row", "page.*"), "title", "text")


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of an HTML page."""
    root, title = parse_html(html)
    return title, "\n".join(_render_lines(root, _Inherited()))


class _Inherited(NamedTuple):
    """Rendering state inherited by an element's children."""

    is_visible: bool = True
    keeps_spaces: bool = False
    in_list_item: bool = False

    def within(self, element: Element) -> "_Inherited":
        visibility = element.style.get("visibility")
        white_space = element.style.get("white-space")
        is_preformatted = self.keeps_spaces or element.tag in ("pre", "textarea")
        return _Inherited(
            {"visible": True, "hidden": False, "collapse": False}.get(
                visibility, self.is_visible
            ),
            white_space.startswith("pre") if white_space else is_preformatted,
            self.in_list_item or element.tag == "li",
        )


class _TextLayout:
    """Line buffer that lays out text from left to right and top to bottom."""

    def __init__(self):
        self.lines: list[str] = []
        self.next_number: int | None = None
        self._line: list[str] = []
        self._wants_blank = False

    def write(self, text: str, preserve_whitespace: bool) -> None:
        if preserve_whitespace:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._line.append(line)
                self.end_line()
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._line or self._line[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._line.append(text)

    def end_line(self) -> None:
        line, self._line = "".join(self._line).rstrip(" "), []
        if line or (self.lines and not self._wants_blank):
            self.add_lines([line])

    def end_block(self, spaced: bool) -> None:
        """End the current block, collapsing adjacent margins to at most one blank line."""
        if self._line:
            self.end_line()
        self._wants_blank |= spaced

    def add_lines(self, lines: list[str], marker: str = "") -> None:
        if not lines:
            return
        if self._wants_blank and self.lines and self.lines[-1]:
            self.lines.append("")
        self._wants_blank = False
        self.lines.append(marker + lines[0])
        self.lines.extend(line and " " * len(marker) + line for line in lines[1:])


def _render_lines(element: Element, inherited: _Inherited) -> list[str]:
    """Render an element's content in a new layout and return the lines."""
    layout = _TextLayout()
    _render_content(element, layout, inherited)
    layout.end_block(spaced=False)
    while layout.lines and not layout.lines[-1]:
        layout.lines.pop()
    return layout.lines


def _render_content(
    element: Element, layout: _TextLayout, inherited: _Inherited
) -> None:
    is_collapsed = element.tag == "details" and "open" not in element.attributes
    for child in element.children:
        if isinstance(child, str):
            if inherited.is_visible and not is_collapsed:
                layout.write(child, inherited.keeps_spaces)
        elif child.is_rendered and (child.tag == "summary" or not is_collapsed):
            _render(child, layout, inherited.within(child))


def _render(element: Element, layout: _TextLayout, inherited: _Inherited) -> None:
    tag = element.tag
    if tag == "br":
        layout.end_line()
        return
    if not _is_block(element):
        _render_content(element, layout, inherited)
        return
    spaced = tag in SPACED_BLOCKS and not (tag in LISTS and inherited.in_list_item)
    layout.end_block(spaced)
    if tag == "table":
        _render_table(element, layout, inherited)
    elif tag == "li":
        layout.add_lines(
            _render_lines(element, inherited), _next_list_marker(element, layout)
        )
    elif tag in _INDENTS:
        layout.add_lines(_render_lines(element, inherited), _INDENTS[tag])
    elif tag in LISTS:
        outer_number = layout.next_number
        layout.next_number = (
            _parse_int_attribute(element, "start", 1) if tag == "ol" else None
        )
        _render_content(element, layout, inherited)
        layout.next_number = outer_number
    else:
        _render_content(element, layout, inherited)
    layout.end_block(spaced)


def _is_block(element: Element) -> bool:
    if display := element.style.get("display"):
        return not display.startswith(("inline", "contents"))
    return element.tag in BLOCKS or element.tag in ("option", "td", "th", "tr")


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*-?[0-9]{1,9}", element.attributes.get(attribute) or "")
    return int(match[0].strip()) if match else default


def _next_list_marker(item: Element, layout: _TextLayout) -> str:
    if layout.next_number is None:
        return "- "
    number = _parse_int_attribute(item, "value", layout.next_number)
    layout.next_number = number + 1
    return f"{number}. "


class _Cell(NamedTuple):
    """A table cell's rendered lines and column span, from ``first`` to ``end`` (exclusive)."""

    lines: list[str]
    first: int
    end: int


def _render_table(table: Element, layout: _TextLayout, inherited: _Inherited) -> None:
    rows: list[list[_Cell]] = []
    rowspan_ends: dict[int, int] = {}
    for row_index, (row, row_state) in enumerate(
        _table_parts(table, {"tr"}, layout, inherited)
    ):
        rows.append([])
        start_col = 0
        for cell, cell_state in _table_parts(row, CELLS, layout, row_state):
            while rowspan_ends.get(start_col, 0) > row_index:
                start_col += 1
            end_col = start_col + max(_parse_int_attribute(cell, "colspan", 1), 1)
            for col_index in range(start_col, min(end_col, _MAX_TABLE_WIDTH)):
                rowspan_ends[col_index] = row_index + _parse_int_attribute(
                    cell, "rowspan", 1
                )
            if lines := _render_lines(cell, cell_state):
                rows[-1].append(_Cell(lines, start_col, end_col))
            start_col = end_col
    layout.end_block(spaced=False)
    layout.add_lines(_align_columns(rows))


def _table_parts(
    parent: Element,
    tags: set[str] | frozenset[str],
    layout: _TextLayout,
    inherited: _Inherited,
) -> Iterator[tuple[Element, _Inherited]]:
    """Yield an element's rows or cells, rendering captions and other content before the table."""
    for child in parent.children:
        if isinstance(child, str) or not (child.tag in tags or child.tag in ROW_GROUPS):
            _render_content(Element("", children=[child]), layout, inherited)
        elif child.is_rendered and child.tag in tags:
            yield child, inherited.within(child)
        elif child.is_rendered:
            yield from _table_parts(child, tags, layout, inherited.within(child))


def _align_columns(rows: list[list[_Cell]]) -> list[str]:
    """Pad cells so that each column starts to the right of all cells ending in earlier columns."""
    cells = [cell for row in rows for cell in row]
    stacked_lines = [line for cell in cells for line in cell.lines]
    column_count = max((cell.first + 1 for cell in cells), default=0)
    if column_count > _MAX_TABLE_WIDTH:
        return stacked_lines
    widths = [0] * column_count
    for cell in sorted(cells, key=lambda cell: cell.end - cell.first):
        required_width = max(map(_display_width, cell.lines)) + _COLUMN_GAP
        extra_width = required_width - sum(widths[cell.first : cell.end])
        widths[min(cell.end, column_count) - 1] += max(extra_width, 0)
    if sum(widths) > _MAX_TABLE_WIDTH:
        return stacked_lines
    column_offsets = [0, *accumulate(widths)]
    lines = []
    for row in rows:
        for texts in zip_longest(*(cell.lines for cell in row), fillvalue=""):
            line = ""
            for cell, text in zip(row, texts):
                line += " " * (column_offsets[cell.first] - _display_width(line)) + text
            lines.append(line.rstrip(" "))
    return lines


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in ("W", "F") else 1
        for char in base_chars
    )
