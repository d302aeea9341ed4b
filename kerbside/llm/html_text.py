"""Extract the visible text of web pages, laid out as in a text browser.

Paragraphs and headings are separated by a blank line and other blocks by a line break. List items
get markers and hanging indents, preformatted text preserves its whitespace, and table cells are
aligned in columns. Boilerplate is not removed: content is only omitted if a browser would hide it
because of its tag, ``hidden`` attribute or inline style. Style sheets and scripts are not evaluated.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    parse,
)

# Elements whose content a browser does not render.
_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist iframe noembed noframes noscript rp script style svg template title
    video""".split()
)
# Number of line breaks before and after each block element.
_MARGINS = dict.fromkeys(
    BLOCK_TAGS | CELL_TAGS | {"caption", "option", "textarea", "tr"}, 1
)
_MARGINS |= dict.fromkeys(
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "p", "pre", "table"}, 2
)
_INDENTS = {"blockquote": "  ", "dd": "  "}
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
_CSS_DECLARATION_PATTERN = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*:\s*([a-z-]+)"
)
_NUMBER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")

# These limits cap the padding a page can generate. They never truncate text.
MAX_INDENT = 40
MAX_COLUMN_WIDTH = 80
MAX_SPAN = 50
MAX_TABLE_DEPTH = 8
COLUMN_GAP = 2


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add each row's visible ``text`` in one pass without a shuffle. Null HTML yields ``''``."""

    @F.arrow_udf("string")
    def visible_text(markup: pa.Array) -> pa.Array:
        pages = (page.as_py() or b"" for page in markup.cast(pa.large_binary()))
        return pa.array(
            (render(page.decode(errors="replace")) for page in pages), pa.string()
        )

    return pages.withColumn("text", visible_text(html_column))


def render(html: str) -> str:
    """Render one page as text, using an explicit stack of generators to avoid the recursion limit."""
    flow = _TextFlow()
    stack = [_lay_out(parse(html), flow, _LayoutContext())]
    while stack:
        if child := next(stack[-1], None):
            stack.append(child)
        else:
            stack.pop()
    return "\n".join(flow.finish())


class _LayoutContext(NamedTuple):
    """Layout state that an element inherits from its parent."""

    is_visible: bool = True
    keeps_spacing: bool = False
    in_list: bool = False
    next_item: list[int] | None = None
    table_depth: int = 0


class _Cell(NamedTuple):
    first: int
    span: int
    align: str
    lines: list[str]


class _TextFlow:
    """Output line buffer. Spaces and line breaks are deferred until more text is written."""

    def __init__(self):
        self._lines: list[list[str]] = []
        self._breaks, self._space = 0, False
        self.indent = self.next_indent = ""

    def margin(self, breaks: int) -> None:
        self._breaks = max(self._breaks, breaks)

    def line_break(self) -> None:
        self._breaks += 1

    def write(self, text: str, keeps_spacing: bool) -> None:
        if keeps_spacing:
            for line_idx, line in enumerate(text.split("\n")):
                self._breaks += line_idx > 0
                self._put(line)
        else:
            text = _WHITESPACE_PATTERN.sub(" ", text)
            self._space |= text.startswith(" ")
            self._put(text.strip(" "))
            self._space |= text.endswith(" ")

    def finish(self) -> list[str]:
        return ["".join(line).replace("\xa0", " ").rstrip(" ") for line in self._lines]

    def _put(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self._lines:
            self._lines += [[]] * (self._breaks - 1 if self._lines else 0) + [
                [self.next_indent]
            ]
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._breaks, self._space, self.next_indent = 0, False, self.indent


def _lay_out(
    element: Element, flow: _TextFlow, parent_context: _LayoutContext
) -> Iterator[Iterator]:
    name, style = element.name, _parse_style(element)
    if _is_hidden(element, style):
        return
    if name == "br":
        flow.line_break()
        return
    context = _inherit_context(element, style, parent_context)
    margin = (
        1 if name in LIST_TAGS and parent_context.in_list else _MARGINS.get(name, 0)
    )
    if display := style.get("display"):
        margin = 0 if display.startswith(("inline", "contents")) else margin or 1
    flow.margin(margin)
    indent = flow.indent
    if marker := margin and (
        _item_marker(element, parent_context) if name == "li" else _INDENTS.get(name)
    ):
        flow.next_indent = flow.next_indent[:MAX_INDENT] + marker
        flow.indent = " " * len(flow.next_indent)
    if name == "table" and context.table_depth <= MAX_TABLE_DEPTH:
        yield from _lay_out_table(element, flow, context)
    else:
        for child in element.children:
            if isinstance(child, Element):
                yield _lay_out(child, flow, context)
            elif context.is_visible:
                flow.write(child, context.keeps_spacing)
    if marker:
        flow.indent = flow.next_indent = indent
    flow.margin(margin)


def _parse_style(element: Element) -> dict[str, str]:
    style = element.attributes.get("style")
    return dict(_CSS_DECLARATION_PATTERN.findall(style.lower())) if style else {}


def _is_hidden(element: Element, style: dict[str, str]) -> bool:
    if element.name in _NON_RENDERED_TAGS or style.get("display") == "none":
        return True
    is_closed = element.name == "dialog" and "open" not in element.attributes
    return (is_closed or "hidden" in element.attributes) and "display" not in style


def _inherit_context(
    element: Element, style: dict[str, str], context: _LayoutContext
) -> _LayoutContext:
    if element.name in ("pre", "textarea", "xmp"):
        context = context._replace(keeps_spacing=True)
    elif element.name in LIST_TAGS:
        item_counter = (
            [_parse_int_attribute(element, "start", 1)]
            if element.name == "ol"
            else None
        )
        context = context._replace(in_list=True, next_item=item_counter)
    elif element.name == "table":
        context = context._replace(table_depth=context.table_depth + 1)
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(is_visible=style["visibility"] == "visible")
    if "white-space" in style:
        context = context._replace(
            keeps_spacing=style["white-space"].startswith(("pre", "break"))
        )
    return context


def _item_marker(item: Element, context: _LayoutContext) -> str:
    if context.next_item is None:
        return "* "
    number = _parse_int_attribute(item, "value", context.next_item[0])
    context.next_item[0] = number + 1
    return f"{number}. "


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _lay_out_table(
    table: Element, flow: _TextFlow, parent_context: _LayoutContext
) -> Iterator[Iterator]:
    rows, next_free_row = [], {}
    for element, context in _rows_and_captions(table, parent_context):
        if element.name == "caption":
            yield _lay_out(element, flow, context)
            continue
        cells, column = [], 0
        for cell in element.children:
            if _is_hidden(cell, style := _parse_style(cell)):
                continue
            yield _lay_out(cell, cell_flow := _TextFlow(), context)
            column = next(
                col for col in count(column) if next_free_row.get(col, 0) <= len(rows)
            )
            spans = (
                _parse_int_attribute(cell, attribute, 1)
                for attribute in ("colspan", "rowspan")
            )
            colspan, rowspan = (min(max(span, 1), MAX_SPAN) for span in spans)
            next_free_row |= dict.fromkeys(
                range(column, column + colspan), len(rows) + rowspan
            )
            align = style.get("text-align") or cell.attributes.get("align", "").lower()
            cells.append(_Cell(column, colspan, align, cell_flow.finish()))
            column += colspan
        rows.append(cells)
    flow.write("\n".join(_format_table_rows(rows)), keeps_spacing=True)


def _rows_and_captions(
    parent: Element, parent_context: _LayoutContext
) -> Iterator[tuple[Element, _LayoutContext]]:
    for child in parent.children:
        if not _is_hidden(child, style := _parse_style(child)):
            context = _inherit_context(child, style, parent_context)
            if child.name in ("tr", "caption"):
                yield child, context
            else:
                yield from _rows_and_captions(child, context)


def _format_table_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the text lines of a table. A multi-column cell widens its last column if needed."""
    cells = sorted(
        (cell for row in rows for cell in row if cell.lines), key=lambda cell: cell.span
    )
    widths = [0] * max((cell.first + cell.span for cell in cells), default=0)
    for first_col, span, _, lines in cells:
        required_width = (
            min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
        )
        widths[first_col + span - 1] += max(
            required_width - sum(widths[first_col : first_col + span]), 0
        )
    offsets = [0, *accumulate(widths)]
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        line_parts = [[] for _ in range(height)]
        line_ends = [0] * height
        for first_col, span, align, lines in row:
            for line_idx, line in enumerate(lines):
                slack = max(
                    offsets[first_col + span]
                    - offsets[first_col]
                    - COLUMN_GAP
                    - _display_width(line),
                    0,
                )
                start = offsets[first_col] + {"right": slack, "center": slack // 2}.get(
                    align, 0
                )
                padding = max(
                    start - line_ends[line_idx],
                    COLUMN_GAP if line_parts[line_idx] else 0,
                )
                line_parts[line_idx] += " " * padding, line
                line_ends[line_idx] += padding + _display_width(line)
        yield from map("".join, line_parts)


def _display_width(line: str) -> int:
    """Return the width in terminal columns, counting wide characters as 2 and combining ones as 0."""
    if line.isascii():
        return len(line)
    base_characters = (
        character for character in line if not unicodedata.combining(character)
    )
    return sum(
        1 + (unicodedata.east_asian_width(character) in "WF")
        for character in base_characters
    )
