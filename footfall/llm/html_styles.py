"""Resolve the CSS cascade for the few properties that control text visibility and layout.

Tag, class and id selectors, as well as ``tag.class`` and ``tag#id``, are matched exactly. All other
rules, including conditional ones such as media queries, can show text but never hide it. No visible
text is lost, and resolving an element's style takes a few lookups regardless of the number of rules.
"""

import re
from collections import defaultdict
from collections.abc import Iterator

from footfall.llm.html_tree import Element

HIDDEN_VISIBILITY_VALUES = ("hidden", "collapse")

# Maps each property that can hide text to (values that hide it, a value that shows it).
_VISIBILITY_PROPERTIES = {
    "display": (("none",), "revert"),
    "visibility": (HIDDEN_VISIBILITY_VALUES, "visible"),
}
_SCREEN_MEDIA = ("", "all", "screen")

_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|opacity|white-space)\s*+:\s*+([\w.%-]++)[^;!]*+(!?)"
)
_SIMPLE_SELECTOR_PATTERN = re.compile(r"([\w-]*+|\*)([.#][\w-]++)?")
_PSEUDO_ELEMENT_PATTERN = re.compile(r"::|:(?:before|after|first-l)")
_SELECTOR_ARGS_PATTERN = re.compile(r"\[[^\]]*+\]?|\([^)]*+\)?")
_TYPE_SELECTOR_PATTERN = re.compile(r"(?:^|[\s>+~(])\w")

# A declaration's rank (important, inline, specificity, order) and value. The highest rank applies.
_RankedValue = tuple[tuple, str]


def _iter_elements(root: Element) -> Iterator[Element]:
    """Yield all elements in document order, skipping templates because their content is inert."""
    stack = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, Element) and node.tag != "template":
            yield node
            stack.extend(reversed(node.children))


def _iter_css_rules(stylesheet: Element) -> Iterator[tuple[str, str, bool]]:
    """Yield (selectors, declarations, is_unconditional) for each rule in a stylesheet."""
    is_screen_media = (
        stylesheet.attributes.get("media", "").strip().lower() in _SCREEN_MEDIA
    )
    tokens = re.split(
        r"([{}])", _COMMENT_PATTERN.sub("", "".join(stylesheet.children)) + "}"
    )
    preludes = []
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{":
            preludes.append(text.rpartition(";")[2])
        elif preludes:
            yield preludes.pop(), text, is_screen_media and not preludes


def _selector_key(match: re.Match) -> tuple[str, str]:
    return match[1].lower().strip("*"), match[2] or ""


class _Cascade:
    """Highest-ranked stylesheet declarations, keyed by (tag, class or id). '' is a wildcard."""

    def __init__(self, stylesheets: list[Element]) -> None:
        self._winners: dict[tuple[str, str], dict[str, _RankedValue]] = defaultdict(
            dict
        )
        rules = (
            rule for stylesheet in stylesheets for rule in _iter_css_rules(stylesheet)
        )
        for order, (selectors, body, is_unconditional) in enumerate(rules):
            matches = _DECLARATION_PATTERN.findall(body.lower())
            declarations = {
                (name, bool(important)): value for name, value, important in matches
            }
            for selector in selectors.split(",") if declarations else ():
                if selector.strip() and not _PSEUDO_ELEMENT_PATTERN.search(selector):
                    self._add(selector.strip(), declarations, is_unconditional, order)

    def _add(
        self, selector: str, declarations: dict, is_unconditional: bool, order: int
    ) -> None:
        n_classes = sum(map(selector.count, ".[:"))
        specificity = (
            selector.count("#"),
            n_classes,
            len(_TYPE_SELECTOR_PATTERN.findall(selector)),
        )
        exact_match = (
            _SIMPLE_SELECTOR_PATTERN.fullmatch(selector) if is_unconditional else None
        )
        subject = re.split(r"[\s>+~]", _SELECTOR_ARGS_PATTERN.sub(":", selector))[-1]
        cascaded = self._winners[
            _selector_key(exact_match or _SIMPLE_SELECTOR_PATTERN.match(subject))
        ]
        for (name, important), value in declarations.items():
            hidden_values, visible_value = _VISIBILITY_PROPERTIES.get(name, ((), None))
            # Ignore opacity in stylesheets, where it is mostly used for fade-in effects.
            if name != "opacity" and (
                exact_match or (visible_value and value not in hidden_values)
            ):
                ranked_value = (important, False, specificity, order), (
                    value if exact_match else visible_value
                )
                cascaded[name] = max(ranked_value, cascaded.get(name, ranked_value))

    def style_of(self, element: Element) -> dict[str, str]:
        attributes = element.attributes
        inline_declarations = _DECLARATION_PATTERN.findall(
            attributes.get("style", "").lower()
        )
        candidates = [
            (((bool(important), True, (), order), value), name)
            for order, (name, value, important) in enumerate(inline_declarations)
        ]
        if self._winners:
            class_selectors = (
                f".{name}" for name in attributes.get("class", "").split()
            )
            for selector in ("", f"#{attributes.get('id', '')}", *class_selectors):
                for tag in ("", element.tag):
                    cascaded = self._winners.get((tag, selector), {})
                    candidates += zip(cascaded.values(), cascaded)
        return {name: value for (_, value), name in sorted(candidates)}


def apply_styles(root: Element) -> None:
    """Set ``style`` on every element from the page's embedded stylesheets and inline styles."""
    elements = list(_iter_elements(root))
    cascade = _Cascade([element for element in elements if element.tag == "style"])
    for element in elements:
        element.style = cascade.style_of(element)
