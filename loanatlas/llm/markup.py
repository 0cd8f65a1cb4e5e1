"""Parse HTML into a flat sequence of tags and text segments, each with its element context.

Like a browser, the parser tolerates malformed markup such as missing and unmatched end tags. It
runs in time linear in the length of the page.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import pairwise
from typing import NamedTuple

# Elements that do not interrupt a block of text.
INLINE_TAGS = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements used for prose rather than page layout.
PROSE_TAGS = set(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody td "
    "tfoot th thead tr ul".split()
)
# Elements without content, elements whose content is not markup, and other non-text elements.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set("iframe noscript script style textarea title".split())
NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
# The open elements that each start tag implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Boilerplate markers: tag names, and keywords in a role, class or id.
BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus foot footer masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# Keywords in a role, class, id or itemprop that mark the main content of a page.
CONTENT_KEYWORDS = set("article articlebody content entry main post story".split())
# Class names with these prefixes describe an element's features or topic, not its role.
MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

UNCLAIMED, IN_MAIN, IN_ARTICLE = range(3)

_MARKUP = re.compile(
    r"<!(?=--).*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# A numeric character reference too large for any code point, which may exceed int()'s digit limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}+;?")


class ElementContext(NamedTuple):
    """Inherited context: main-content confidence, boilerplate tag, and link and hidden flags."""

    claim: int = UNCLAIMED
    furniture: str | None = None
    link: bool = False
    hidden: bool = False


class PageSegment(NamedTuple):
    """A tag, or a text segment if ``tag`` is None. ``offset`` is its position in the source."""

    offset: int
    tag: str | None
    text: str
    setting: ElementContext


def parse_page(html: str) -> list[PageSegment]:
    """Return the visible segments of a page. A tag takes its ``claim`` from its parent element."""
    segments = []
    open_elements = _OpenElements()
    tokens = list(_tokenize(html))
    paragraph_offsets = _find_paragraph_divs(tokens)
    for offset, closing, tag, raw_text in tokens:
        if tag is None:
            text = unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw_text))
            segments.append(PageSegment(offset, None, text, open_elements.setting))
            continue
        outer, inner = (
            open_elements.end(tag) if closing else open_elements.start(tag, raw_text)
        )
        effective_tag = "p" if offset in paragraph_offsets else tag
        segments.append(
            PageSegment(offset, effective_tag, "", inner._replace(claim=outer.claim))
        )
    return [segment for segment in segments if not segment.setting.hidden]


class _Token(NamedTuple):
    offset: int
    closing: bool
    tag: str | None
    rest: str


def _find_paragraph_divs(tokens: list[_Token]) -> set[int]:
    """Return the tag offsets of three or more consecutive text-only divs with equal attributes."""
    blocks = [token for token in tokens if token.tag and token.tag not in INLINE_TAGS]
    leaf_divs = [
        (block_index, start, end)
        for block_index, (start, end) in enumerate(pairwise(blocks))
        if start.tag == end.tag == "div" and end.closing and not start.closing
    ]
    # Adjacent leaf divs are two tags apart, so this difference is constant within a run.
    runs = defaultdict(list)
    for leaf_index, (block_index, start, end) in enumerate(leaf_divs):
        runs[block_index - 2 * leaf_index, start.rest] += start.offset, end.offset
    return {offset for run in runs.values() if len(run) >= 6 for offset in run}


def _tokenize(html: str) -> Iterator[_Token]:
    """Yield text and tags with their attributes, skipping comments, scripts and the like."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield _Token(pos, False, None, html[pos : match.start()])
        pos = match.end()
        closing = bool(match[1])
        tag = (match[2] or "").lower()
        if tag not in RAW_TEXT_TAGS:
            if tag:
                yield _Token(match.start(), closing, tag, match[3])
        elif not closing:
            end_match = re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE).search(
                html, pos
            )
            pos = end_match.start() if end_match else len(html)
    if pos < len(html):
        yield _Token(pos, False, None, html[pos:])


class _OpenElements:
    """Stack of open elements. ``start`` and ``end`` return a tag's outer and inner contexts."""

    def __init__(self) -> None:
        self._stack = [("", ElementContext())]
        self._blocks = [0]
        self._open: Counter[tuple[str, int]] = Counter()

    @property
    def setting(self) -> ElementContext:
        return self._stack[-1][1]

    def start(self, tag: str, attributes: str) -> tuple[ElementContext, ElementContext]:
        if tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS:
            tags_to_close = {"p", *IMPLIED_END_TAGS.get(tag, ())}
            while (block_tag := self._stack[self._blocks[-1]][0]) in tags_to_close:
                self.end(block_tag)
        outer = self.setting
        inner = _derive_context(outer, tag, attributes)
        if tag not in VOID_TAGS and not (inner.hidden and attributes.endswith("/")):
            self._open[self._scoped(tag)] += 1
            if tag not in INLINE_TAGS:
                self._blocks.append(len(self._stack))
            self._stack.append((tag, inner))
        return outer, inner

    def end(self, tag: str) -> tuple[ElementContext, ElementContext]:
        inner = self.setting
        closed_tag = None if self._open[self._scoped(tag)] else tag
        while closed_tag != tag:
            closed_tag, inner = self._stack.pop()
            if closed_tag not in INLINE_TAGS:
                self._blocks.pop()
            self._open[self._scoped(closed_tag)] -= 1
        return self.setting, inner

    def _scoped(self, tag: str) -> tuple[str, int]:
        """Return the tag and its scope. An inline element can only be closed within its block."""
        return tag, self._blocks[-1] if tag in INLINE_TAGS else 0


def _derive_context(outer: ElementContext, tag: str, attributes: str) -> ElementContext:
    if tag in ("html", "body"):
        return outer
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(
        attrs.get(name, "") for name in ("role", "class", "id", "itemprop")
    ).split()
    keywords = {
        word
        for name in names
        if not name.startswith(MODIFIER_PREFIXES)
        for word in re.findall("[a-z]+", name)
    }
    content_level, boilerplate_tag, in_link, hidden = outer
    if (
        tag == "main"
        or "articlebody" in keywords
        or (tag == "article" and boilerplate_tag == "form")
    ):
        boilerplate_tag = None
    elif tag in BOILERPLATE_TAGS or keywords & BOILERPLATE_KEYWORDS:
        boilerplate_tag = tag if boilerplate_tag in (None, "form") else boilerplate_tag
    elif content_level == UNCLAIMED and "header" in {tag, *keywords}:
        boilerplate_tag = boilerplate_tag or tag
    if tag == "article":
        content_level = IN_ARTICLE
    elif tag == "main" or (tag not in INLINE_TAGS and keywords & CONTENT_KEYWORDS):
        content_level = max(content_level, IN_MAIN)
    hidden_by_attr = (
        "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")) is not None
    )
    return ElementContext(
        content_level,
        boilerplate_tag,
        in_link or tag == "a",
        hidden or hidden_by_attr or tag in NON_TEXT_TAGS,
    )
