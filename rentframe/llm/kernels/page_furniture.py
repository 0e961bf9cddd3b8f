"""Markup-based detection of the boilerplate around an article, such as menus and adverts.

Some blocks are identified as boilerplate by their tag or an unambiguous name. Names such as
"market-share" or "cookie-dough" could also describe a topic, so those blocks are only flagged as
suspected boilerplate and may still be kept on the strength of their text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from rentframe.llm.kernels.html_lines import (
    ADVERT_WORDS,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    Block,
    Line,
)

# Keywords in a class, id or role attribute, for user comments, other layout elements, ambiguous
# names (either boilerplate or a topic) and main content.
_COMMENT_NAME = re.compile(r"comments?|commentlist|disqus|reply|replies")
_LAYOUT_NAME = re.compile(
    rf"{ADVERT_WORDS}|nav|navbar|toolbar|topbar|pagination|breadcrumbs?|masthead|footer"
    r"|contentinfo|sidebar|complementary|signup|popup"
)
_AMBIGUOUS_NAME = re.compile(
    r"banner|navigation|menu\w*|copyright|related|recommended|share|social|newsletter|subscribe"
    r"|cookie\w*|consent|notice|alert|modal|dialog|discussion"
)
_CONTENT_NAME = re.compile(r"article|entry|post|story|content|body|main")

# Text patterns for comment section headings and cookie consent notices.
_COMMENTS_HEADING = re.compile(
    r"(\d[\d,]*|no|one) (comments?|responses?|repl(y|ies))( (on|to) .*)?"
    r"|comments ?\(\d+\)|leave a (comment|reply)",
    re.IGNORECASE,
)
_COOKIE_NOTICE = re.compile(
    r"\b(we|site|website) uses? cookies|accept (all )?cookies", re.IGNORECASE
)

_PLAIN, _DOUBTED, _SURE = range(3)


class Boilerplate(NamedTuple):
    """A mask of definite boilerplate lines (``sure``) and outermost suspect blocks (``doubted``)."""

    sure: np.ndarray
    doubted: list[Block]


def find_boilerplate(
    lines: list[Line], blocks: list[Block], prose_chars: np.ndarray
) -> Boilerplate:
    """Detect boilerplate from a page's markup, given each line's non-link character count."""
    candidates = {
        block: level
        for block in blocks
        if (level := _boilerplate_confidence(block, lines))
    }
    page = _PageOutline(lines, blocks, prose_chars)
    is_boilerplate = np.zeros(len(lines), bool)
    suspect_blocks = []
    for block in page.without_wrappers(list(candidates)):
        if is_boilerplate[block.start]:
            continue
        if candidates[block] == _SURE:
            is_boilerplate[block.start : block.stop] = True
        elif not suspect_blocks or block.start >= suspect_blocks[-1].stop:
            suspect_blocks.append(block)

    for idx in page.headings:
        if (
            _is_comments_heading(lines[idx], bool(page.articles))
            and page.prose_before[idx]
        ):
            is_boilerplate[idx : _find_section_end(lines, idx)] = True
        is_boilerplate[idx] |= _is_site_name(lines, idx)
    for idx, line in enumerate(lines):
        container = line.block.box
        is_outside_content = not (
            container.article or container.main or page.holds(container, page.headings)
        )
        if is_outside_content and _COOKIE_NOTICE.search(line.text):
            is_boilerplate[
                (
                    slice(container.start, container.stop)
                    if container.stop - container.start <= 3
                    else idx
                )
            ] = True
    return Boilerplate(is_boilerplate, suspect_blocks)


def _words(names: str) -> list[str]:
    return re.findall("[a-z]+", names)


def _is_boilerplate_word(word: str) -> bool:
    return any(
        pattern.fullmatch(word)
        for pattern in (_COMMENT_NAME, _LAYOUT_NAME, _AMBIGUOUS_NAME)
    )


def _has_boilerplate_name(block: Block) -> bool:
    """Return whether any of a block's names consists entirely of boilerplate keywords."""
    names = filter(None, map(_words, block.names.split()))
    return any(all(map(_is_boilerplate_word, words)) for words in names)


def _boilerplate_confidence(block: Block, lines: list[Line]) -> int:
    if block.start == block.stop:
        return _PLAIN
    if block.is_hidden or block.tag in BOILERPLATE_TAGS:
        return _SURE
    words = _words(block.names)
    if block.tag == "header" or block.tag == "div" and "header" in words:
        context_words = [*words, *_words(block.parent.names)]
        if not (
            block.article
            or block.main
            or any(map(_CONTENT_NAME.fullmatch, context_words))
        ):
            return _SURE
    if not (keywords := list(filter(_is_boilerplate_word, words))):
        return _PLAIN

    first_line = lines[block.start]
    has_boilerplate_name = _has_boilerplate_name(block)
    matches_heading = first_line.block.tag in HEADING_TAGS and set(keywords) <= set(
        _words(first_line.text.lower())
    )
    has_links = any(line.is_link for line in lines[block.start : block.start + 3])
    is_unambiguous = any(
        _COMMENT_NAME.fullmatch(word) or _LAYOUT_NAME.fullmatch(word)
        for word in keywords
    )
    if has_boilerplate_name and (is_unambiguous or not block.article):
        return _SURE
    is_heading_or_section = (
        block.tag in HEADING_TAGS or block.tag == "section" and block.article
    )
    if matches_heading and is_heading_or_section and not has_links:
        return _PLAIN
    names = filter(None, map(_words, block.names.split()))
    has_content_name = any(all(map(_CONTENT_NAME.fullmatch, words)) for words in names)
    return _SURE if is_unambiguous and not has_content_name else _DOUBTED


class _PageOutline:
    """The line positions of a page's headings, articles and body text."""

    def __init__(self, lines: list[Line], blocks: list[Block], prose_chars: np.ndarray):
        self.headings = [
            idx for idx, line in enumerate(lines) if line.block.tag in HEADING_TAGS
        ]
        body_chars = prose_chars.copy()
        body_chars[self.headings] = 0
        self.prose_before = [0, *body_chars.cumsum().tolist()]
        self.articles = [block.start for block in blocks if block.tag == "article"]
        self._tops = [block.start for block in blocks if block.tag in ("h1", "main")]
        self._titles = [
            idx for idx in self.headings if body_chars[idx + 1 : idx + 2].any()
        ]

    @staticmethod
    def holds(block: Block, line_indices: list[int]) -> int:
        """Count the line indices that fall within a block. Indices must be sorted ascending."""
        return bisect_left(line_indices, block.stop) - bisect_left(
            line_indices, block.start
        )

    def without_wrappers(self, candidates: list[Block]) -> list[Block]:
        """Filter out boilerplate candidates that wrap the main content, despite their names.

        A wrapper contains the top-level heading and most of the body text. A form, or a block
        whose name is not purely boilerplate keywords, also qualifies if it has a higher content
        score than everything outside the candidates.
        """
        baseline, covered_until = (
            np.array([len(self.articles), len(self._titles), self.prose_before[-1]]),
            0,
        )
        candidates = [block for block in candidates if not self._holds_top(block)]
        for block in candidates:
            if block.start >= covered_until:
                baseline, covered_until = baseline - self._content(block), block.stop

        def score_content(stats: np.ndarray) -> tuple:
            return stats[0] > 0, stats[1] > 0, stats[2]

        wrappers = filter(_may_wrap_content, candidates)
        best = max(
            wrappers,
            key=lambda block: score_content(self._content(block)),
            default=None,
        )
        if best is None or score_content(self._content(best)) <= score_content(
            baseline
        ):
            return candidates
        best_stats = self._content(best)
        return [
            block
            for block in candidates
            if not (best.start <= block.start < best.stop and _may_wrap_content(block))
            or score_content(self._content(block))
            <= score_content(baseline + best_stats - self._content(block))
        ]

    def _content(self, block: Block) -> np.ndarray:
        body_chars = self.prose_before[block.stop] - self.prose_before[block.start]
        return np.array(
            [
                self.holds(block, self.articles),
                self.holds(block, self._titles),
                body_chars,
            ]
        )

    def _holds_top(self, block: Block) -> bool:
        if not self.holds(block, self._tops):
            return False
        contains_most_text = 2 * self._content(block)[2] > self.prose_before[-1]
        return contains_most_text or block.tag in ("article", "main")


def _may_wrap_content(block: Block) -> bool:
    words = _words(block.names)
    if (
        block.is_hidden
        or _has_boilerplate_name(block)
        or any(map(_COMMENT_NAME.fullmatch, words))
    ):
        return False
    is_container = block.tag not in BOILERPLATE_TAGS and block.tag != "header"
    return (
        block.tag == "form"
        or is_container
        and (block.stop - block.start > 1 or bool(block.main))
    )


def _is_comments_heading(heading: Line, has_article: bool) -> bool:
    is_outside_article = has_article and not heading.block.article
    is_comments_label = is_outside_article and heading.text.lower() == "comments"
    return heading.block.tag != "h1" and (
        is_comments_label or bool(_COMMENTS_HEADING.fullmatch(heading.text))
    )


def _find_section_end(lines: list[Line], heading_idx: int) -> int:
    """Return the index of the container's next heading of equal or higher rank, or else its end."""
    block = lines[heading_idx].block
    container = block.box
    while container.stop == heading_idx + 1 and container.parent:
        container = container.parent
    for idx in range(heading_idx + 1, container.stop):
        other = lines[idx].block
        if (
            other.tag in HEADING_TAGS
            and other.tag <= block.tag
            and other.box is container
        ):
            return idx
    return container.stop


def _is_site_name(lines: list[Line], idx: int) -> bool:
    """Return whether a line is a link-only ``h1`` followed by a heading with a different parent."""
    line = lines[idx]
    next_line = lines[min(idx + 1, len(lines) - 1)]
    has_separate_heading = (
        next_line.block.tag in HEADING_TAGS
        and next_line.block.parent is not line.block.parent
    )
    return (
        line.block.tag == "h1"
        and line.link_chars >= len(line.text)
        and has_separate_heading
    )
