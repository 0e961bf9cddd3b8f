"""Extract lines of text from a page using the standard library's HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TEXT_BLOCK_TAGS = HEADING_TAGS | set(
    "p pre blockquote address ul ol li dl dt dd figure figcaption caption hgroup header".split()
)
BOILERPLATE_TAGS = set("nav menu aside footer form dialog".split())
BLOCK_TAGS = (
    TEXT_BLOCK_TAGS
    | BOILERPLATE_TAGS
    | set(
        "main article section div center details summary fieldset table tr td th".split()
    )
)
IGNORED_TAGS = set(
    "title script style noscript template svg iframe object select textarea button".split()
)
# Ignored elements that the next block implicitly closes if some of their end tags are missing.
_CONTROL_TAGS = {"button", "select", "svg", "object"}
_INLINE_CONTAINER_TAGS = {"span", "ins", "small"}
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    "tr": {"tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

# Keywords in a class, id or role attribute that commonly mark adverts.
ADVERT_WORDS = r"ads?|adverts?|advertisements?|sponsor(?:ed)?|promos?"
_ADVERT_NAME = re.compile(rf"(?<![a-z])({ADVERT_WORDS})(?![a-z])")
# Names such as has-sidebar describe an element's state or topic rather than its type.
_STATE_NAME = re.compile(r"(?<![a-z])(has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Block:
    """A block element spanning the lines from ``start`` to ``stop`` (exclusive).

    ``box`` is the nearest container: this block or its closest ancestor that isn't a text block
    such as a paragraph, list or heading. ``article`` and ``main`` are likewise the nearest
    elements with those tags.
    """

    tag: str
    parent: Block | None
    start: int
    stop: int = 0
    names: str = ""
    is_hidden: bool = False
    box: Block = field(init=False, repr=False)
    article: Block | None = field(init=False, repr=False)
    main: Block | None = field(init=False, repr=False)

    def __post_init__(self) -> None:
        parent = self.parent
        self.box = parent.box if self.tag in TEXT_BLOCK_TAGS else self
        self.article = self if self.tag == "article" else parent and parent.article
        self.main = self if self.tag == "main" else parent and parent.main


class Line(NamedTuple):
    """The text between two block boundaries, and the number of tags since the previous line."""

    text: str
    link_chars: int
    tags: int
    block: Block

    @property
    def is_link(self) -> bool:
        """Whether links make up most of the text."""
        return 2 * self.link_chars > len(self.text)


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's non-empty lines and its blocks, in document order."""
    html_lower = html.lower()
    opened = (tag for tag in _CONTROL_TAGS if f"<{tag}" in html_lower)
    unclosed = {
        tag
        for tag in opened
        if html_lower.count(f"<{tag}") > html_lower.count(f"</{tag}")
    }
    parser = _LineParser(unclosed)
    parser.feed(html)
    parser.close()
    return parser.lines, parser.blocks


def _normalize_element_names(attributes: dict) -> str:
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    return _STATE_NAME.sub("", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower())


def _is_hidden(attributes: dict) -> bool:
    style_match = _HIDDEN_STYLE.search(attributes.get("style") or "")
    return (
        bool(style_match)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class _LineParser(HTMLParser):
    def __init__(self, unclosed_controls: set[str]):
        super().__init__(convert_charrefs=True)
        self._cut = unclosed_controls
        self.lines: list[Line] = []
        self.blocks = [Block("", None, 0)]
        self._block = self.blocks[0]
        self._open = Counter()
        self._text: list[str] = []
        self._link_chars = self._tags = 0
        self._in_link = False
        # The ignored tag currently being skipped, and counts of the open tags nested inside it.
        self._unseen, self._inner = None, Counter()
        # Nesting depth of inline containers, from the outermost one that is hidden or an advert.
        self._muted = 0

    def handle_starttag(self, tag, attrs):
        if (
            self._unseen
            and tag != "body"
            and (tag not in BLOCK_TAGS or self._unseen not in self._cut)
        ):
            self._inner[tag] += 1
            return
        self._unseen = tag if tag in IGNORED_TAGS else None
        if self._unseen:
            self._inner.clear()
        if tag in BLOCK_TAGS:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._block.tag, ()):
                self._leave_block()
            self._enter_block(tag, dict(attrs))
        elif tag in ("br", "hr"):
            self._text.append(" ")
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in _INLINE_CONTAINER_TAGS and (attrs or self._muted):
            attributes = dict(attrs)
            if (
                self._muted
                or _is_hidden(attributes)
                or _ADVERT_NAME.search(_normalize_element_names(attributes))
            ):
                self._muted += 1
        self._tags += 1

    def handle_endtag(self, tag):
        if self._unseen:
            closes_ancestor = not self._inner[tag] and self._open[tag]
            if closes_ancestor or tag == self._unseen and not self._inner[tag]:
                self._unseen = None
            self._inner[tag] -= bool(self._inner[tag])
            if not closes_ancestor:
                return
        self._tags += 1
        if tag == "a":
            self._in_link = False
        elif tag in _INLINE_CONTAINER_TAGS:
            self._muted = max(self._muted - 1, 0)
        elif self._open.get(tag):
            self._end_line()
            self._in_link = False
            while self._leave_block() != tag:
                pass

    def handle_data(self, data):
        if not (self._unseen or self._muted):
            self._text.append(data)
            if self._in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i, report=1):
        """Parse ``<![`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        # The remaining buffer is either text or truncated markup; discard the latter.
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        while self._block:
            self._leave_block()

    def _enter_block(self, tag: str, attributes: dict) -> None:
        block = Block(tag, self._block, len(self.lines))
        if attributes:
            block.names, block.is_hidden = _normalize_element_names(
                attributes
            ), _is_hidden(attributes)
        self._open[tag] += 1
        self.blocks.append(block)
        self._block = block

    def _leave_block(self) -> str:
        block, self._block = self._block, self._block.parent
        block.stop = len(self.lines)
        self._open[block.tag] -= 1
        return block.tag

    def _end_line(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self.lines.append(Line(text, self._link_chars, self._tags, self._block))
            self._tags = 0
        self._text, self._link_chars, self._muted = [], 0, 0
