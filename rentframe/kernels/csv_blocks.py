"""Track quote state across the lines of CSV blocks to reassemble multiline records.

A task can't tell whether its block starts inside quotes, so it tracks both cases: case 0 starts
outside and case 1 inside. A fragment is a run of lines with no internal record boundary in either
case. The cases usually converge at the first quoted field, so most fragments are whole records.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentframe.kernels.arrays import to_list_array, matrix_to_list_array, vector

BLOCK_KEY = ("file_id", "file", "block")
FRAGMENT_SCHEMA = """file_id bigint, file bigint, block bigint, first_text bigint, offset bigint,
    end_offset bigint, record_start array<bigint>, ends_inside array<boolean>, text binary"""

EARLIER_BLOCK = -1


def cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group the lines of complete blocks, given in read order, into ``FRAGMENT_SCHEMA`` rows.

    Offsets are in bytes from the block's first line; ``first_text`` is the first non-blank line's.
    For each case, a fragment stores its record's start offset and whether it ends inside quotes.
    """
    state = current_key = None
    for batch in batches:
        keys = np.column_stack([vector(batch[name]) for name in BLOCK_KEY])
        block_starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        fragments = []
        for start, stop in pairwise([0, *block_starts, len(batch)]):
            if (key := keys[start].tolist()) != current_key:
                state, current_key = _ScanState(), key
            fragments.append(state.advance(batch[start:stop]))
        yield pa.concat_batches(fragments)


class _ScanState:
    """Parser state for one block, carried across batches of lines."""

    def __init__(self):
        self.size, self.first_text = 0, None
        self.inside = np.array([[False], [True]])
        self.record_start = EARLIER_BLOCK

    def advance(self, lines: pa.RecordBatch) -> pa.RecordBatch:
        """Consume the next batch of lines and return its fragments."""
        sizes = vector(pc.binary_length(lines["line"])) + 1
        offsets = np.cumsum(np.append(self.size, sizes))
        if (
            self.first_text is None
            and not (is_blank := vector(lines["is_blank"])).all()
        ):
            self.first_text = offsets[is_blank.argmin()]

        in_quotes = _in_quotes_after_lines(
            vector(lines["opens"]), vector(lines["stays_open"]), self.inside
        )
        is_start = ~np.hstack([self.inside, in_quotes[:, :-1]])
        starts = np.maximum.accumulate(
            np.where(is_start, offsets[:-1], self.record_start), axis=1
        )
        self.size, self.inside, self.record_start = (
            offsets[-1],
            in_quotes[:, -1:],
            starts[:, -1:],
        )

        boundaries = np.union1d([0, len(lines)], np.flatnonzero(is_start.any(axis=0)))
        first, last = boundaries[:-1], boundaries[1:] - 1
        return pa.record_batch(
            {name: lines[name][: len(first)] for name in BLOCK_KEY}
            | {
                "first_text": pa.repeat(
                    pa.scalar(self.first_text, pa.int64()), len(first)
                ),
                "offset": offsets[first],
                "end_offset": offsets[last + 1],
                "record_start": matrix_to_list_array(starts[:, first].T),
                "ends_inside": matrix_to_list_array(in_quotes[:, last].T),
                "text": pc.binary_join(
                    to_list_array(lines["line"], np.diff(boundaries)), b"\n"
                ),
            }
        )


def _in_quotes_after_lines(
    opens: np.ndarray, stays_open: np.ndarray, initial_state: np.ndarray
) -> np.ndarray:
    """Return the quote state after each line, counting toggles since the last line to reset it."""
    toggles = np.cumsum(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), -1)
    )
    base_state = np.where(
        last_reset >= 0, opens[last_reset] - toggles[last_reset], initial_state
    )
    return (base_state + toggles) % 2 == 1
