"""Select the regions of a page that make up its article, based on text density.

Only containers with dense lines are candidates. Containers are selected whole, which preserves
their headings and short lines. Those separate from the article, such as an unlabeled footer or a
comment section, are excluded.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np

from rentframe.llm.kernels.html_lines import HEADING_TAGS, Block, Line


class PageDensity:
    """A page with per-line dense text character counts and boilerplate and menu masks."""

    def __init__(
        self,
        lines: list[Line],
        blocks: list[Block],
        dense_chars: np.ndarray,
        is_boilerplate: np.ndarray,
        is_menu: np.ndarray,
    ):
        self._lines = lines
        self._blocks = blocks
        self._dense = dense_chars
        tags = [line.block.tag for line in lines]
        self._is_left_out = is_boilerplate | is_menu
        self._is_body = ~(self._is_left_out | [tag in HEADING_TAGS for tag in tags])
        self._body = dense_chars * self._is_body
        self._body_before = [0, *self._body.cumsum().tolist()]
        self._menus_before = [0, *(is_menu & ~is_boilerplate).cumsum().tolist()]
        self._titles = [
            i for i, tag in enumerate(tags) if tag == "h1" and not is_boilerplate[i]
        ]

    def regions(self) -> Iterator[tuple[int, int]]:
        """Yield the article's ``(start, stop)`` line ranges, which may overlap."""
        best = self._densest_box()
        scope = best.article or best
        while (
            scope.parent
            and scope.tag != "main"
            and not self._has_title(scope.start, scope.stop)
        ):
            scope = scope.parent
        # A scope that spans the whole page does not indicate where the article ends.
        is_bounded = scope.tag == "main" or scope.stop - scope.start < len(self._lines)
        core = scope.article or best.article or (scope if is_bounded else best)

        start, stop = (
            (core.start, core.stop) if core.article else self._trimmed(core, best)
        )
        if not scope.article:
            for span_start, span_stop in self._continuations(core):
                start = min(start, span_start)
                stop = max(stop, span_stop)
        title_idx = max((i for i in self._titles if i < core.stop), default=start)
        if (
            not self._has_menu(title_idx, start)
            or is_bounded
            and title_idx >= scope.start
        ):
            start = min(start, title_idx)
        yield start, stop
        if core.article:
            yield from self._fellow_articles(core)

    def _size(self, block: Block) -> int:
        return self._body_before[block.stop] - self._body_before[block.start]

    def _has_title(self, start: int, stop: int) -> bool:
        return bisect_left(self._titles, start) < bisect_left(self._titles, stop)

    def _has_menu(self, start: int, stop: int) -> bool:
        return self._menus_before[start] < self._menus_before[stop]

    def _densest_box(self) -> Block:
        """Return the container with the highest dense text score.

        The score doubles for each of: being in an article, having a title, directly following one.
        """
        title_boxes = {self._lines[i].block.box for i in self._titles}
        lead_boxes = {
            line.block.box for i in self._titles for line in self._lines[i + 1 : i + 2]
        }
        scores = Counter()
        for line_idx in np.flatnonzero(self._dense).tolist():
            box = self._lines[line_idx].block.box
            num_signals = bool(box.article) + (box in title_boxes) + (box in lead_boxes)
            scores[box] += int(self._dense[line_idx]) * 2**num_signals
        return max(scores, key=scores.get)

    def _trimmed(self, scope: Block, best: Block) -> tuple[int, int]:
        """Trim dangling headings and containers without dense text from the ends of ``scope``.

        Such a container is kept if it has paragraphs, unless ``scope`` is the whole page.
        """

        def is_trimmable(line_idx: int) -> bool:
            block = self._lines[line_idx].block
            if block.tag in HEADING_TAGS or block.box.tag != "div" or block.box is best:
                return False
            return not self._size(block.box) and (
                block is block.box or not scope.parent
            )

        start, stop = scope.start, scope.stop
        while start < stop and (is_trimmable(start) or self._is_left_out[start]):
            start += 1
        while (
            is_trimmable(stop - 1) or stop > best.stop and not self._is_body[stop - 1]
        ):
            stop -= 1
        return start, stop

    def _fellow_articles(self, core: Block) -> Iterator[tuple[int, int]]:
        """Yield ranges of dense sibling articles, except teasers, which start with a link."""
        for block in self._blocks:
            if block.tag == "article" and self._size(block) and block.main is core.main:
                is_sibling = core.main or block.parent is core.parent
                first_line = self._lines[block.start]
                has_heading = (
                    first_line.block.tag in HEADING_TAGS and not first_line.is_link
                )
                if (
                    is_sibling
                    and has_heading
                    or 2 * self._size(block) >= self._size(core)
                ):
                    yield block.start, block.stop

    def _continuations(self, core: Block) -> Iterator[tuple[int, int]]:
        """Yield the line ranges outside the core block that continue its text.

        Sibling sections always qualify. Other dense containers are visited from the core outwards,
        so that each can be checked for adjacency to the last one selected.
        """
        wrappers = {}
        for block in self._blocks:
            parent = block.parent
            is_wrapped = (
                parent
                and parent.tag != "main"
                and self._size(parent) == self._size(block)
            )
            wrappers[block] = wrappers[parent] if is_wrapped else block
            is_sibling = block.tag == core.tag == "section" and parent is core.parent
            if is_sibling and (
                self._size(block) or not self._has_menu(block.start, block.stop)
            ):
                yield block.start, block.stop

        scope = core.main or self._blocks[0]
        box_lines = defaultdict(list)
        indices = scope.start + np.flatnonzero(self._body[scope.start : scope.stop])
        for line_idx in indices.tolist():
            if not core.start <= line_idx < core.stop:
                box_lines[
                    self._lines[line_idx].block.box, line_idx >= core.stop
                ].append(line_idx)
        if not box_lines:
            return

        is_continuation = self._continuation_rule(core, wrappers)
        for is_after, edge in ((True, core.stop), (False, core.start)):
            boxes = [
                (box, idx)
                for (box, after), idx in box_lines.items()
                if after == is_after
            ]
            for box, indices in boxes if is_after else reversed(boxes):
                contains_core = box.start <= core.start and core.stop <= box.stop
                wrapper_range = wrappers[box].start, wrappers[box].stop
                start, stop = (
                    (indices[0], indices[-1] + 1) if contains_core else wrapper_range
                )
                low, high = (edge, start) if is_after else (stop, edge)
                gap_has_text = self._body_before[low] < self._body_before[high]
                if is_continuation(
                    box, indices, not (gap_has_text or self._has_menu(low, high))
                ):
                    edge = max(edge, stop) if is_after else min(edge, start)
                    yield start, stop

    def _continuation_rule(
        self, core: Block, wrappers: dict[Block, Block]
    ) -> Callable[[Block, list[int], bool], bool]:
        """Build a predicate that checks whether a container continues the core block.

        It takes the container, its dense line indices and whether it is adjacent to the selection.
        A container comparable in size to the core always qualifies. A smaller one must fall under
        the same title, or be a run of paragraphs at the same level as the core.
        """
        lines = self._lines
        core_size = self._size(core)
        parent = wrappers[core].parent
        avg_line_size = core_size / max(
            np.count_nonzero(self._body[core.start : core.stop]), 1
        )
        title_idx, shares_title = (
            max((i for i in self._titles if i < core.stop), default=-1),
            False,
        )
        if 0 <= title_idx < core.start and not self._has_menu(title_idx, core.start):
            title_box = lines[title_idx].block.box
            shares_title = title_box.stop >= core.stop or not self._size(title_box)
        line_counts = Counter(line.block.box for line in lines)

        def is_continuation(box: Block, indices: list[int], is_adjacent: bool) -> bool:
            size = self._body[indices].sum()
            is_same_level = parent in (box, wrappers[box].parent)
            if indices[-1] < title_idx:
                return is_same_level and self._has_title(
                    wrappers[box].start, indices[-1]
                )
            has_same_markup = box.names and (box.tag, box.names) == (
                core.tag,
                core.names,
            )
            if 2 * size >= core_size or (is_same_level and has_same_markup):
                return True
            is_paragraph_run = is_same_level and any(
                lines[i].block is not box for i in indices
            )
            is_long = line_counts[box] > 1 or size >= avg_line_size
            if shares_title and core.tag != "article":
                return is_adjacent or (is_paragraph_run and is_long)
            return is_paragraph_run and bool(core.main or (is_adjacent and is_long))

        return is_continuation
