"""A lenient HTML tree builder that handles the HTML standard's implied tags where they affect layout."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Limit nesting depth, as browsers do. Deeper elements become siblings, so no text is lost.
MAX_DEPTH = 200


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
CELL_TAGS = _tag_set("td th")
LIST_TAGS = _tag_set("dir menu ol ul")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption"
        " figure footer form header hgroup hr legend li listing main nav p pre search section"
        " summary table xmp"
    )
)

_TABLE_CONTAINER_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | {"caption", "tr"}
_SCOPE_TAGS = CELL_TAGS | _tag_set("button caption object table template")
_TABLE_SCOPE_TAGS = _tag_set("table template")
# Only these elements' end tags also close nested blocks that are still open.
_STRUCTURAL_TAGS = BLOCK_TAGS | _TABLE_PART_TAGS | _SCOPE_TAGS
# These tags do not affect text layout, and the elements allowed in <head> are already invisible.
_IGNORED_TAGS = _tag_set("body col colgroup head html")

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "dd": ({"dd", "dt"}, _SCOPE_TAGS | {"dl"}),
    "dt": ({"dd", "dt"}, _SCOPE_TAGS | {"dl"}),
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "option": ({"option"}, _SCOPE_TAGS | {"select"}),
    "rp": ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"}),
    "rt": ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"}),
    **{heading: (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS) for heading in HEADING_TAGS},
}

# Every alternative also terminates at end of input, so unclosed markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+"? | =\s*+'[^']*+'? | = )*+) >?
          | !--(?: -?> | .*?(?:--!?>|\Z) )
          | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#\d{16,};?")


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_REFERENCE_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


@dataclass(slots=True)
class Element:
    """An HTML tree node whose children are elements or text strings."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    style: dict[str, str] = field(default_factory=dict)


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("body")]
        self.open_counts: Counter[str] = Counter()

    def _find(self, tags, scope_tags) -> int | None:
        """Return the depth of the innermost open element in ``tags``, or None if none is in scope."""
        if any(map(self.open_counts.get, tags)):
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in tags:
                    return depth
                if self.open[depth].tag in scope_tags:
                    break
        return None

    def _close_from(self, depth: int | None) -> None:
        while depth is not None and len(self.open) > depth:
            self.open_counts[self.open.pop().tag] -= 1

    def add(self, node: Element | str) -> None:
        """Append a node. Table content outside a cell is moved before the table (foster parenting)."""
        parent = self.open[-1]
        if (
            parent.tag not in _TABLE_CONTAINER_TAGS
            or getattr(node, "tag", None) in _TABLE_PART_TAGS
        ):
            parent.children.append(node)
        elif isinstance(node, Element) or not node.isspace():
            self.open[self._find({"table"}, ()) - 1].children.insert(-1, node)

    def _push(self, element: Element) -> None:
        self.add(element)
        self.open.append(element)
        self.open_counts[element.tag] += 1

    def _start_table_part(self, element: Element) -> None:
        table_depth = self._find({"table"}, _TABLE_SCOPE_TAGS)
        if table_depth is None:
            return
        ancestors = {"tr": ["tbody"], "td": ["tbody", "tr"], "th": ["tbody", "tr"]}
        depth = table_depth + 1
        for implied_tag in ancestors.get(element.tag, []):
            if (
                len(self.open) <= depth
                or self.open[depth].tag not in _TABLE_CONTAINER_TAGS
            ):
                self._close_from(depth)
                self._push(Element(implied_tag))
            depth += 1
        self._close_from(depth)
        self._push(element)

    def start(self, element: Element, self_closing: bool) -> None:
        tag = element.tag
        if tag in _TABLE_PART_TAGS:
            self._start_table_part(element)
            return
        if tag in _IMPLIED_END_TAGS:
            self._close_from(self._find(*_IMPLIED_END_TAGS[tag]))
        if tag in BLOCK_TAGS:
            self._close_from(self._find(("p",), _SCOPE_TAGS))
        if tag == "table":
            self._close_from(self._find(("table",), _SCOPE_TAGS))
        if len(self.open) > MAX_DEPTH:
            self._close_from(MAX_DEPTH)
            self._close_from(self._find(("table",), _SCOPE_TAGS))
        is_foreign = (
            tag in ("svg", "math")
            or self.open_counts["svg"]
            or self.open_counts["math"]
        )
        if tag in VOID_TAGS or (self_closing and is_foreign):
            self.add(element)
        else:
            self._push(element)

    def end(self, tag: str) -> None:
        if tag in _TABLE_PART_TAGS or tag == "table":
            depth = self._find((tag,), _TABLE_SCOPE_TAGS)
        else:
            depth = self._find(
                (tag,), _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS
            )
        if depth is None and tag in ("p", "br"):
            self.add(Element(tag))
        if depth is None or tag in _STRUCTURAL_TAGS:
            self._close_from(depth)
        elif any(element.tag in BLOCK_TAGS for element in self.open[depth:]):
            self.open_counts[self.open.pop(depth).tag] -= 1
        else:
            self._close_from(depth)


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE_PATTERN.findall(source))
    return {
        name.lower(): _decode_entities("".join(values)) for name, *values in matches
    }


def build_tree(html: str) -> Element:
    """Parse any input, including malformed HTML, into an element tree in linear time."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.add(_decode_entities(html[position : match.start()]))
        position = match.end()
        closing_slash, tag, attribute_text = match.groups()
        if tag is None or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if closing_slash:
            builder.end(tag)
            continue
        element = Element(
            tag, _parse_attributes(attribute_text) if attribute_text else {}
        )
        builder.start(element, attribute_text.endswith("/"))
        if tag in ("listing", "pre", "textarea") and html.startswith("\n", position):
            position += 1
        if tag in RAW_TEXT_TAGS and builder.open[-1] is element:
            stop = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            raw_text, position = html[position:stop], stop
            element.children.append(
                _decode_entities(raw_text) if tag in ("textarea", "title") else raw_text
            )
    if position < len(html):
        builder.add(_decode_entities(html[position:]))
    return builder.open[0]
