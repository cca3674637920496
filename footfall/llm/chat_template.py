"""A chat template with a guaranteed lossless render/parse round trip.

    chat = turn*
    turn = "<<SYS>>" text "<</SYS>>" | "[INST]" text "[/INST]" | "<s>" text "</s>"
         | "[ROLE]" text "[/ROLE]" text "[/TURN]"

A control token inside a text is escaped with a backslash after its first character. Tokens that
already look escaped get an extra backslash, so escaping is reversible. All other text is unchanged.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

# Opening and closing markers for the standard roles. Other roles are written out by name.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
FALLBACK_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
TRAINED_ROLE = "assistant"
CONTROL_TOKENS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *FALLBACK_MARKERS,
)

_ROLE_BY_MARKERS = {pair: role for role, pair in ROLE_MARKERS.items()}
_CONTROL_TOKEN_PATTERN = re.compile(
    "({})".format("|".join(map(re.escape, CONTROL_TOKENS)))
)
_ESCAPABLE_PATTERN = re.compile(
    "|".join(
        rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
        for token in CONTROL_TOKENS
    )
)
_ESCAPED_PATTERN = re.compile(rf"({_ESCAPABLE_PATTERN.pattern})\\")


class Turn(NamedTuple):
    role: str
    text: str


class RenderedChat(NamedTuple):
    """Rendered chat text, with its loss mask character spans and the number of escaped turns."""

    text: str
    loss_spans: list[tuple[int, int]]
    n_escaped: int


def escape(text: str) -> str:
    return _ESCAPABLE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED_PATTERN.sub(r"\1", text) if "\\" in text else text


def parse(rendered: str) -> list[Turn] | None:
    """Parse a rendered chat into turns, or return None if it does not match the grammar."""
    unexpected_text, *rest = _CONTROL_TOKEN_PATTERN.split(rendered)
    tokens, texts = tuple(rest[::2]), rest[1::2]
    turns, pos = [], 0
    while pos < len(tokens) and not unexpected_text:
        if tokens[pos : pos + 3] == FALLBACK_MARKERS:
            role, pos = unescape(texts[pos]), pos + 1
        elif (role := _ROLE_BY_MARKERS.get(tokens[pos : pos + 2])) is None:
            return None
        turns.append(Turn(role, unescape(texts[pos])))
        unexpected_text, pos = texts[pos + 1], pos + 2
    return None if unexpected_text else turns


def _write(turns: Sequence[Turn], escaped_indices: set[int]) -> RenderedChat:
    parts, loss_spans, length = [], [], 0
    for index, turn in enumerate(turns):
        role, text = map(escape, turn) if index in escaped_indices else turn
        opening, closing = ROLE_MARKERS.get(role) or (
            role.join(FALLBACK_MARKERS[:2]),
            FALLBACK_MARKERS[2],
        )
        start = length + len(opening)
        if role == TRAINED_ROLE:
            loss_spans.append((start, start + len(text)))
        parts += [opening, text, closing]
        length = start + len(text) + len(closing)
    return RenderedChat("".join(parts), loss_spans, len(escaped_indices))


def render(turns: Sequence[Turn]) -> RenderedChat:
    """Render a chat, escaping conflicting turns until the output parses back to the input."""
    escaped_indices: set[int] = set()
    while parse((rendered := _write(turns, escaped_indices)).text) != list(turns):
        conflicts = {
            index
            for index, turn in enumerate(turns)
            if index not in escaped_indices
            and parse(_write([turn], set()).text) != [turn]
        }
        if not conflicts:
            raise ValueError("the template's control strings are ambiguous")
        escaped_indices |= conflicts
    return rendered
