"""A reversible chat template and the typed content parts of a turn.

A conversation is rendered as

    <s>[SYS]Be brief.[/SYS][INST]What is this?[IMAGE][/INST][REPLY]A cat.</s>

and a turn with any other role as ``[ROLE]name[SAYS]text[/ROLE]``. Text is escaped by doubling each
backslash and inserting a backslash after the first character of each control string. Escaped text
contains no control strings, so it cannot end its turn or inject an attachment placeholder.
"""

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple, Protocol

BEGIN = "<s>"
# Opening and closing markers for each built-in role, then the three markers for custom roles.
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE = "[ROLE]"
SAYS = "[SAYS]"
END_ROLE = "[/ROLE]"
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}
# The role whose text contributes to the training loss.
LOSS_ROLE = "assistant"

_STRUCTURAL_MARKERS = [
    BEGIN,
    *(marker for pair in TURN_MARKERS.values() for marker in pair),
    ROLE,
    SAYS,
    END_ROLE,
]
CONTROL_STRINGS = [*_STRUCTURAL_MARKERS, *PLACEHOLDERS.values()]
_TO_ESCAPE = re.compile("|".join(map(re.escape, ["\\", *CONTROL_STRINGS])))
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, _STRUCTURAL_MARKERS))})")


def escape(text: str) -> str:
    """Escape backslashes and control strings in the text."""
    return _TO_ESCAPE.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into (role, text) pairs, leaving attachment placeholders in place."""
    role_by_marker = {opening: role for role, (opening, _) in TURN_MARKERS.items()}
    turns = []
    chunks = _MARKER_PATTERN.split(formatted)
    for marker, content in zip(chunks[1::2], chunks[2::2]):
        if marker == ROLE:
            role_by_marker[SAYS] = unescape(content)
        elif marker in role_by_marker:
            turns.append((role_by_marker[marker], unescape(content)))
    return turns


class PartVisitor(Protocol):
    """Visitor interface with one method per content part type."""

    def visit_text(self, part: "Text") -> None: ...
    def visit_image(self, part: "Image") -> None: ...
    def visit_audio(self, part: "Audio") -> None: ...
    def visit_document(self, part: "Document") -> None: ...


class Text(NamedTuple):
    """A plain text part."""

    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


class Image(NamedTuple):
    """An image reference and its dimensions in pixels."""

    ref: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


class Audio(NamedTuple):
    """An audio reference and its duration in seconds."""

    ref: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


class Document(NamedTuple):
    """A document reference and its page count."""

    ref: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def part_of(fields: Mapping[str, Any]) -> Part:
    """Build a part from a struct. A missing type maps to text, an unknown type to a document."""
    part_classes = {"text": Text, "image": Image, "audio": Audio}
    part_cls = part_classes.get(fields.get("type") or "text", Document)
    return part_cls(*map(fields.get, part_cls._fields))


@dataclass(frozen=True)
class AttachmentTokenRates:
    """Parameters for estimating how many tokens a model's encoders produce per attachment."""

    # Images use one token per square patch, after downscaling to fit within longest_side.
    patch_pixels: int = 28
    longest_side: int = 1568
    tokens_per_second: int = 25
    tokens_per_page: int = 1500


class Attachment(NamedTuple):
    """Attachment metadata, with its turn index and placeholder offset in the formatted text."""

    turn: int
    start: int
    kind: str
    ref: str | None
    n_tokens: int | None


class ConversationFormatter:
    """A visitor that renders turns into one string and records loss spans and attachments."""

    def __init__(self, token_rates: AttachmentTokenRates):
        self._expansion = token_rates
        self._written, self._length = [BEGIN], len(BEGIN)
        self._unwritten: list[str] = []
        self._learning = False
        self.turns = 0
        self.loss: list[tuple[int, int]] = []
        self.attachments: list[Attachment] = []

    def text(self) -> str:
        """Return the formatted text of all turns added so far."""
        return "".join(self._written)

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        """Render a turn and append it to the conversation."""
        opening, closing = TURN_MARKERS.get(
            role, (f"{ROLE}{escape(role)}{SAYS}", END_ROLE)
        )
        self._mark(opening)
        self._learning = role == LOSS_ROLE
        for part in parts:
            part.accept(self)
        self._mark(closing)
        self.turns += 1

    def visit_text(self, part: Text) -> None:
        # Buffer adjacent text parts and escape them together, as a control string may span them.
        self._unwritten.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        n_tokens, sides = None, (part.width, part.height)
        if all(map(_is_valid_size, sides)):
            limit = self._expansion.longest_side
            patch_size = self._expansion.patch_pixels
            longest = max(*sides, limit)
            n_tokens = math.prod(
                math.ceil(side * limit / (longest * patch_size)) for side in sides
            )
        self._attach("image", part.ref, n_tokens)

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio",
            part.ref,
            _estimate_tokens(part.seconds, self._expansion.tokens_per_second),
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.ref,
            _estimate_tokens(part.pages, self._expansion.tokens_per_page),
        )

    def _attach(self, kind: str, ref: str | None, n_tokens: int | None) -> None:
        start = self._mark(PLACEHOLDERS[kind])
        self.attachments.append(Attachment(self.turns, start, kind, ref, n_tokens))

    def _mark(self, marker: str) -> int:
        """Flush buffered text, append a control string and return that string's start offset."""
        text = escape("".join(self._unwritten))
        start = self._length + len(text)
        if text and self._learning:
            self.loss.append((self._length, start))
        self._written += text, marker
        self._length, self._unwritten = start + len(marker), []
        return start


def _is_valid_size(size: float | None) -> bool:
    return size is not None and 0 <= size < 2**31


def _estimate_tokens(size: float | None, rate: int) -> int | None:
    return math.ceil(size * rate) if _is_valid_size(size) else None
