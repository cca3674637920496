"""Render an HTML tree as plain text, including blocks, lists, and column-aligned tables."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

from footfall.llm.html_styles import HIDDEN_VISIBILITY_VALUES, apply_styles
from footfall.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, LIST_TAGS, Element

# Wider cells are rendered in full but do not affect the column width.
MAX_COLUMN_WIDTH = 60
# Columns past this limit are not aligned, which bounds the padding a single cell can cause.
MAX_ALIGNED_COLUMNS = 64
CELL_SEPARATOR = " | "

# Elements that browsers do not display, or whose content is only a fallback.
_INVISIBLE_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video".split()
)
# Block elements whose vertical margin is rendered as a blank line.
_SPACED_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
_INDENTS = {"blockquote": "  ", "dd": "  "}
# ``display`` values that start a new line, and ``white-space`` values that preserve line breaks.
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-row".split()
)
_PRESERVE_WHITESPACE_VALUES = frozenset("break-spaces pre pre-line pre-wrap".split())
# Roman numeral symbols for the ones, tens and hundreds places.
_ROMAN_PLACES = ("ivx", "xlc", "cdm")

_WHITESPACE_PATTERN = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_ZERO_PATTERN = re.compile(r"[0.]+%?")
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")


def _is_displayed(element: Element) -> bool:
    attributes = element.attributes
    style = element.style
    if element.tag in _INVISIBLE_TAGS or (
        element.tag == "dialog" and "open" not in attributes
    ):
        return False
    if style and (
        style.get("display") == "none"
        or _ZERO_PATTERN.fullmatch(style.get("opacity", ""))
    ):
        return False
    return "hidden" not in attributes


def _is_visible(element: Element, inherited: bool) -> bool:
    """Resolve ``visibility``, which, unlike ``display``, a descendant can override."""
    visibility = element.style.get("visibility")
    return visibility == "visible" or (
        inherited and visibility not in HIDDEN_VISIBILITY_VALUES
    )


def _is_block(element: Element) -> bool:
    has_block_display = element.style.get("display") in _BLOCK_DISPLAYS
    return has_block_display or element.tag in BLOCK_TAGS or element.tag == "option"


def _is_preformatted(element: Element, inherited: bool) -> bool:
    white_space = element.style.get("white-space", "inherit")
    if white_space == "inherit":
        return inherited or element.tag in _PREFORMATTED_TAGS
    return white_space in _PRESERVE_WHITESPACE_VALUES


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospaced font."""
    if text.isascii():
        return len(text)
    n_wide = sum(unicodedata.east_asian_width(char) in "WF" for char in text)
    return len(text) + n_wide - sum(map(bool, map(unicodedata.combining, text)))


def _iter_displayed_children(
    parent: Element, visible: bool
) -> Iterator[tuple[Element, bool]]:
    for child in parent.children:
        if isinstance(child, Element) and _is_displayed(child):
            yield child, _is_visible(child, visible)


def _render_cell(cell: Element, visible: bool) -> str:
    builder = _TextBuilder()
    builder.flow(cell, visible, False)
    return " ".join(filter(None, map(str.strip, builder.text().split("\n"))))


def _iter_table_rows(row_group: Element, visible: bool) -> Iterator[dict[int, str]]:
    """Yield each row's cell text by column index. Spanning cells use their first row and column."""
    occupied_until: dict[int, int] = {}
    for row_index, (row, row_visible) in enumerate(
        _iter_displayed_children(row_group, visible)
    ):
        cell_texts, column = {}, 0
        for cell, cell_visible in _iter_displayed_children(row, row_visible):
            column = next(
                i for i in count(column) if occupied_until.get(i, 0) <= row_index
            )
            cell_texts[column] = _render_cell(cell, cell_visible)
            end_column = min(
                column + _get_int_attribute(cell, "colspan", 1), MAX_ALIGNED_COLUMNS
            )
            end_row = row_index + _get_int_attribute(cell, "rowspan", 1)
            occupied_until.update(dict.fromkeys(range(column, end_column), end_row))
            column = max(column + 1, end_column)
        if any(cell_texts.values()):
            yield cell_texts


def _render_table_lines(table: Element, visible: bool) -> Iterator[str]:
    order = {"caption": 0, "thead": 1, "tbody": 2, "tfoot": 3}
    rows, widths = [], {}
    for section, section_visible in sorted(
        _iter_displayed_children(table, visible), key=lambda x: order[x[0].tag]
    ):
        if section.tag == "caption":
            yield _render_cell(section, section_visible)
        else:
            rows.extend(_iter_table_rows(section, section_visible))
    for row in rows:
        for column, text in row.items():
            if (
                column < MAX_ALIGNED_COLUMNS
                and (width := _display_width(text)) <= MAX_COLUMN_WIDTH
            ):
                widths[column] = max(widths.get(column, 0), width)
    for row in rows:
        cell_texts = (row.get(column, "") for column in range(max(row) + 1))
        padded = (
            text + " " * (widths.get(i, 0) - _display_width(text))
            for i, text in enumerate(cell_texts)
        )
        yield CELL_SEPARATOR.join(padded).rstrip(" ")


def _to_letters(number: int) -> str:
    return (
        _to_letters((number - 1) // 26) + chr(ord("a") + (number - 1) % 26)
        if number
        else ""
    )


def _to_roman(number: int) -> str:
    numeral = ""
    for one, five, ten in _ROMAN_PLACES:
        number, digit = divmod(number, 10)
        additive_form = five * (digit // 5) + one * (digit % 5)
        numeral = {4: one + five, 9: one + ten}.get(digit, additive_form) + numeral
    return "m" * number + numeral


@dataclass
class _Numbering:
    """Counter that generates the item markers for an ordered list."""

    number: int
    step: int
    kind: str

    @classmethod
    def of(cls, list_element: Element) -> "_Numbering":
        start, step = 1, 1
        if "reversed" in list_element.attributes:
            start = sum(
                child.tag == "li"
                for child, _ in _iter_displayed_children(list_element, True)
            )
            step = -1
        return cls(
            _get_int_attribute(list_element, "start", start),
            step,
            list_element.attributes.get("type", "1"),
        )

    def next_marker(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self.number)
        self.number, label = number + self.step, str(number)
        if self.kind in ("a", "A") and number > 0:
            label = _to_letters(number)
        elif self.kind in ("i", "I") and 0 < number < 4000:
            label = _to_roman(number)
        return f"{label.upper() if self.kind.isupper() else label}. "


class _TextBuilder:
    """Buffer for rendered text. Line breaks and spaces are deferred until more text is written."""

    def __init__(self) -> None:
        self._pieces: list[str] = []
        self._breaks = 0
        self._blank = False
        self._indent = ""
        self._marker = ""
        self._lists: list[_Numbering | None] = []

    def text(self) -> str:
        return "".join(self._pieces).replace("\xa0", " ")

    def _separate(self, n_breaks: int) -> None:
        if not self._marker:
            self._breaks = max(self._breaks, n_breaks)

    def _put(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self._pieces:
            prefix = self._marker.ljust(len(self._indent))
            self._pieces.append("\n" * (self._breaks if self._pieces else 0) + prefix)
        elif self._blank:
            self._pieces.append(" ")
        self._pieces.append(text)
        self._breaks, self._blank, self._marker = 0, False, ""

    def _write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for line_index, line in enumerate(text.split("\n")):
                self._breaks += line_index > 0
                self._put(line)
        elif text:
            if "  " in text or not text.isprintable():
                text = _WHITESPACE_PATTERN.sub(" ", text)
            self._blank |= text[0] == " "
            self._put(text.strip(" "))
            self._blank |= text[-1] == " "

    def _start_item(self, item: Element) -> None:
        numbering = self._lists[-1] if self._lists else None
        marker = numbering.next_marker(item) if numbering else "- "
        self._marker = self._marker.ljust(len(self._indent)) + marker
        self._indent += " " * len(marker)

    def _block(self, block: Element, visible: bool, preformatted: bool) -> None:
        tag, outer_indent = block.tag, self._indent
        n_breaks = (
            2 if tag in _SPACED_TAGS and not (tag in LIST_TAGS and self._lists) else 1
        )
        self._separate(n_breaks)
        self._indent += _INDENTS.get(tag, "")
        if tag == "table":
            for line in _render_table_lines(block, visible):
                self._put(line)
                self._separate(1)
        elif tag in LIST_TAGS:
            self._lists.append(_Numbering.of(block) if tag == "ol" else None)
            self.flow(block, visible, preformatted)
            self._lists.pop()
        elif tag == "details" and "open" not in block.attributes:
            summaries = [
                child
                for child, _ in _iter_displayed_children(block, visible)
                if child.tag == "summary"
            ]
            self.flow(Element(tag, children=summaries[:1]), visible, preformatted)
        else:
            if tag == "li":
                self._start_item(block)
            self.flow(block, visible, preformatted)
        self._indent, self._marker = (
            outer_indent,
            self._marker[: len(outer_indent)].rstrip(),
        )
        self._separate(n_breaks)

    def flow(self, parent: Element, visible: bool, preformatted: bool) -> None:
        """Render an element's children into the buffer."""
        preformatted = _is_preformatted(parent, preformatted)
        for child in parent.children:
            if isinstance(child, str):
                if visible:
                    self._write(child, preformatted)
            elif not _is_displayed(child):
                continue
            elif child.tag == "br":
                self._breaks += 1
            elif _is_block(child):
                self._block(child, _is_visible(child, visible), preformatted)
            else:
                self.flow(child, _is_visible(child, visible), preformatted)


def render(root: Element) -> str:
    """Return the text a browser would display, based on tags, attributes and the page's styles."""
    apply_styles(root)
    builder = _TextBuilder()
    builder.flow(root, True, False)
    return builder.text()


def extract_title(root: Element) -> str | None:
    """Return the page title, or None if there is none."""
    titles = (
        child for child in root.children if getattr(child, "tag", None) == "title"
    )
    return next((" ".join("".join(title.children).split()) for title in titles), None)
