"""Split a shard of documents into short spans that can be routed by content.

A window's anchor is its minimum n-gram hash (Schleimer et al., 2003), so identical windows have
the same anchor regardless of position. A span is a run of windows that are routed together.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rentframe.llm.kernels.ragged import (
    run_start_mask,
    factorize_keys,
    lengths_to_parent_indices,
    concat_ranges,
    stable_argsort,
)

# Reserved routes for anchors found in only one document, and hot anchors too frequent for one task.
UNIQUE, CROWDED = range(2)

PAGE_SYMBOLS = 256

_WINDOWS_PER_STEP = 1 << 15

# If an anchor occurs at most this many times in a shard, its spans are assumed to be distinct.
_FEW_OCCURRENCES = 16

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Symbols(NamedTuple):
    """Texts as a ragged array of symbols, with a function that serializes a range to bytes."""

    values: np.ndarray
    offsets: np.ndarray
    spell: Callable[[int, int], bytes]


class WindowConfig(NamedTuple):
    """The text-to-symbol encoder, and the window and n-gram sizes in symbols."""

    symbols: Callable[[pa.ChunkedArray], Symbols]
    window: int
    gram: int

    @property
    def reach(self) -> int:
        """The number of n-grams per window. An anchor covers about half as many windows."""
        return self.window - self.gram + 1


class HashedSpans(NamedTuple):
    """Spans as start and end offsets into a shard's symbols, document ids and routing hashes."""

    start: np.ndarray
    end: np.ndarray
    doc_id: np.ndarray
    route: np.ndarray

    def take(self, indexer: np.ndarray) -> HashedSpans:
        """Select spans by index or boolean mask."""
        return HashedSpans(*(column[indexer] for column in self))


class CandidateSpans(NamedTuple):
    """A shard's candidate duplicate spans, grouped by content.

    ``distinct`` has one span per group, from the first document that contains it. ``originals``
    are all occurrences in that document, with ``numbers`` giving their indices into ``distinct``.
    ``copies`` are the occurrences in later documents.
    """

    distinct: HashedSpans
    originals: HashedSpans
    numbers: np.ndarray
    copies: HashedSpans


class RoutingKeyStats(NamedTuple):
    """Document count, distinct span count and first page per routing key of a shard, by key."""

    keys: np.ndarray
    documents: np.ndarray
    spellings: np.ndarray
    pages: np.ndarray


class Shard:
    """A bounded group of documents, sorted by id with nulls last."""

    def __init__(self, rows: pa.Table, window_config: WindowConfig):
        tune_allocator()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.symbols = window_config.symbols(self.rows["text"])
        self.windowing = window_config

    def spell(self, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        """Serialize symbol ranges to bytes that are comparable across shards."""
        return list(map(self.symbols.spell, start.tolist(), end.tolist()))

    def anchors(self, num_buckets: int) -> RoutingKeyStats:
        """Compute statistics per anchor key, with keys hashed into ``num_buckets`` buckets."""
        return self._tally(self._stretches(), num_buckets)

    def crowded_windows(
        self, num_buckets: tuple[int, int], routes: np.ndarray
    ) -> RoutingKeyStats:
        """Compute statistics for hot-anchor windows, given a route for each key of ``anchors``."""
        spans, _ = _assign_routes(self._stretches(), num_buckets[0], routes)
        return self._tally(self._crowded(spans)[0], num_buckets[1])

    def candidates(
        self, num_buckets: tuple[int, ...], routes: np.ndarray
    ) -> CandidateSpans:
        """Select candidate duplicate spans, given a route for each key of ``anchors``.

        Spans with a hot anchor are split into windows, each routed by its own hash. If ``routes``
        continues with routes for the keys of ``crowded_windows``, unique windows are dropped too.
        """
        spans, routes = _assign_routes(self._stretches(), num_buckets[0], routes)
        is_run_start = run_start_mask(spans.route) | (
            spans.start >= np.roll(spans.end, 1)
        )
        runs = spans.take(is_run_start)._replace(
            end=spans.end[np.roll(is_run_start, -1)]
        )
        shared = self._split(runs.take(runs.route > CROWDED), 2 * PAGE_SYMBOLS)

        windows, duplicates = self._crowded(spans)
        if len(routes):
            windows = windows.take(
                _assign_routes(windows, num_buckets[1], routes)[0].route != UNIQUE
            )
        grouped = self._gather(_concat_spans(shared, windows))
        return grouped._replace(copies=_concat_spans(grouped.copies, duplicates))

    def _crowded(self, routed_spans: HashedSpans) -> tuple[HashedSpans, HashedSpans]:
        """Return the individual windows of hot-anchor spans, and the duplicates of those spans."""
        hot_spans = self._gather(routed_spans.take(routed_spans.route == CROWDED))
        windows = self._split(hot_spans.originals, 1)
        return (
            windows._replace(route=self._window_hashes(windows.start)),
            hot_spans.copies,
        )

    def _window_hashes(self, start: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(start), np.uint64)
        for low in range(0, len(start), _WINDOWS_PER_STEP):
            batch_starts, batch_hashes = (
                x[low : low + _WINDOWS_PER_STEP] for x in (start, hashes)
            )
            for offset in range(self.windowing.window):
                batch_hashes += self.symbols.values[offset:].take(batch_starts)
                batch_hashes *= np.uint64(_HASH_MULTIPLIER)
        return mix_hashes(hashes)

    def _tally(self, spans: HashedSpans, num_buckets: int) -> RoutingKeyStats:
        keys = _anchor_keys(spans.route, num_buckets)
        order = stable_argsort(keys)
        keys = keys[order]
        run_starts = np.flatnonzero(run_start_mask(keys))
        doc_counts = np.add.reduceat(
            run_start_mask(keys, spans.doc_id[order]), run_starts
        )

        # Unless periodic, a span is shorter than two windows, so its first and last identify it.
        span_counts = np.diff(run_starts, append=len(keys))
        frequent = np.flatnonzero(span_counts > _FEW_OCCURRENCES)
        frequent_spans = spans.take(
            order[concat_ranges(run_starts[frequent], span_counts[frequent])]
        )
        hashes = self._window_hashes(frequent_spans.start) * np.uint64(_HASH_MULTIPLIER)
        hashes += self._window_hashes(frequent_spans.end - self.windowing.window)
        key_idx = lengths_to_parent_indices(span_counts[frequent])[
            np.unique(hashes, return_index=True)[1]
        ]
        span_counts[frequent] = np.bincount(key_idx, minlength=len(frequent))
        first_pages = spans.start[order[run_starts]] // PAGE_SYMBOLS
        return RoutingKeyStats(keys[run_starts], doc_counts, span_counts, first_pages)

    def _stretches(self) -> HashedSpans:
        """Return the runs of windows that share an anchor, with that anchor as their route."""
        values, offsets, _ = self.symbols
        window_size = self.windowing.window
        num_windows = max(len(values) - window_size + 1, 0)
        is_start = np.zeros(len(values) + 1, bool)
        is_start[offsets] = is_start[
            np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
        ] = True
        anchors = [np.zeros(0, np.uint64)]
        for low in range(0, num_windows, _WINDOWS_PER_STEP):
            high = min(low + _WINDOWS_PER_STEP, num_windows)
            batch_anchors = self._smallest_grams(values[low : high + window_size])
            is_start[low + 1 : low + len(batch_anchors)] |= (
                batch_anchors[1:] != batch_anchors[:-1]
            )
            anchors.append(batch_anchors[np.flatnonzero(is_start[low:high])])
        start = np.flatnonzero(is_start[:num_windows])
        end = start + np.diff(start, append=num_windows) + window_size - 1
        doc_idx = lengths_to_parent_indices(np.diff(np.searchsorted(start, offsets)))
        runs = HashedSpans(
            start, end, self.doc_ids[doc_idx], mix_hashes(np.concatenate(anchors))
        )
        return runs.take(end <= offsets[doc_idx + 1])

    def _smallest_grams(self, values: np.ndarray) -> np.ndarray:
        hashes = values.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER)
        for level, shift in enumerate(_doubling_shifts(self.windowing.gram)):
            shifted = hashes[shift:]
            hashes = hashes[:-shift] * np.uint64(
                pow(_HASH_MULTIPLIER, 1 << level, 1 << 64)
            )
            hashes += shifted
        for shift in _doubling_shifts(self.windowing.reach):
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
        return hashes

    def _split(self, spans: HashedSpans, stride: int) -> HashedSpans:
        """Split spans into chunks of at most ``stride`` windows."""
        window = self.windowing.window
        chunk_counts = (spans.end - spans.start - window) // stride + 1
        parent = spans.take(lengths_to_parent_indices(chunk_counts))
        start = parent.start + concat_ranges(0, chunk_counts) * stride
        return parent._replace(
            start=start, end=np.minimum(start + stride + window - 1, parent.end)
        )

    def _gather(self, spans: HashedSpans) -> CandidateSpans:
        contents = pa.array(self.spell(spans.start, spans.end), pa.large_binary())
        codes = contents.dictionary_encode().indices.to_numpy()
        distinct = spans.take(np.unique(codes, return_index=True)[1])
        is_copy = spans.doc_id > distinct.doc_id[codes]
        return CandidateSpans(
            distinct, spans.take(~is_copy), codes[~is_copy], spans.take(is_copy)
        )


def tune_allocator() -> None:
    """Reduce page faults in tasks that repeatedly allocate and free arrays of a few megabytes.

    glibc malloc retains freed memory up to twice the size of the largest freed block under 32 MB,
    so this allocates one such block and frees it without touching it.
    """
    np.empty(31 << 20, np.uint8)


def _doubling_shifts(length: int) -> list[int]:
    """Return the shifts that grow a range from size 1 to ``length``, at most doubling each step."""
    return [
        min(1 << level, length - (1 << level))
        for level in range((length - 1).bit_length())
    ]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of uint64 values to distribute them uniformly."""
    hashes = (hashes ^ hashes >> 32) * np.uint64(_HASH_MULTIPLIER)
    return hashes ^ hashes >> 29


def _anchor_keys(anchors: np.ndarray, num_buckets: int) -> np.ndarray:
    """Reduce anchors to a bucket id packed above a 32-bit tag. Collisions only add candidates."""
    return (anchors >> 32) * num_buckets >> 32 << 32 | anchors & 0xFFFFFFFF


def _assign_routes(
    spans: HashedSpans, num_buckets: int, routes: np.ndarray
) -> tuple[HashedSpans, np.ndarray]:
    """Replace each hash with its key's route, returning the spans and the unconsumed routes."""
    codes, first_indices = factorize_keys(_anchor_keys(spans.route, num_buckets))
    return (
        spans._replace(route=routes[codes].astype(np.uint64)),
        routes[len(first_indices) :],
    )


def _concat_spans(*parts: HashedSpans) -> HashedSpans:
    return HashedSpans(*map(np.concatenate, zip(*parts)))
