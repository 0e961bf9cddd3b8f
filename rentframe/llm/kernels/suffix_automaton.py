"""Suffix automata (Blumer et al. 1985) and greedy longest-match parsing.

An automaton is a transition table packed into one array, with the rows of all states interleaved.
A state is the offset of its row, and the cell at ``state + byte`` is ``next_state << 8 | byte`` if
that transition exists. This uses about ten bytes per byte of text, for any writing system. The null
byte is reserved as the text terminator.
"""

from __future__ import annotations

import numpy as np

from rentframe.llm.kernels.ragged import run_start_mask

LANE_BYTES = 1024

_ROOT = 0


def build_automaton(text: bytes) -> np.ndarray:
    """Build an automaton that accepts exactly the substrings of ``text`` with no null byte."""
    transitions = _build_transitions(text)
    for row in transitions:
        row.pop(0, None)
    offsets = _assign_row_offsets(transitions)
    if max(offsets) >= 1 << 23:
        raise ValueError("the text is too long for cells of 32 bits")
    cells = np.zeros(max(offsets) + 256, np.int32)
    view = memoryview(cells)
    for offset, row in zip(offsets, transitions):
        for byte, target in row.items():
            view[offset + byte] = offsets[target] << 8 | byte
    return cells


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    """Build transitions byte by byte. ``max_len`` is the length of each state's longest string."""
    transitions = [{}]
    suffix_link = [-1]
    max_len = [0]
    last = _ROOT
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(_ROOT)
        max_len.append(max_len[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][byte]
        if max_len[target] > max_len[state] + 1:
            transitions.append(transitions[target].copy())
            suffix_link.append(suffix_link[target])
            max_len.append(max_len[state] + 1)
            suffix_link[target] = suffix_link[last] = len(transitions) - 1
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = suffix_link[last]
                state = suffix_link[state]
    return transitions


def _assign_row_offsets(transitions: list[dict[int, int]]) -> list[int]:
    """Assign each state a unique offset (0 for the root) so that no two rows share a cell.

    Rows of similar size are placed from left to right, and smaller rows then fill the gaps.
    """
    offsets = [_ROOT] * len(transitions)
    used_offsets = {_ROOT}
    used_cells = set(transitions[_ROOT])
    size_class = offset = None
    for state in sorted(
        range(1, len(transitions)), key=lambda state: -len(transitions[state])
    ):
        row = transitions[state]
        if len(row).bit_length() != size_class:
            size_class, offset = len(row).bit_length(), 0
        while offset in used_offsets or any(
            offset + byte in used_cells for byte in row
        ):
            offset += 1
        offsets[state] = offset
        used_offsets.add(offset)
        used_cells.update(offset + byte for byte in row)
    return offsets


def flag_phrase_starts(cells: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Flag the first byte of each phrase in a greedy longest-match parse of ``text``.

    A byte not in the automaton is its own phrase. The text is split into lanes that are scanned in
    one vectorized pass, assuming each starts a phrase. Each lane is then rescanned from its true
    start state until the two scans converge, which usually takes a phrase or two.
    """
    all_bytes = np.arange(256)
    is_known = (cells[:256] & 255 == all_bytes) & (all_bytes > 0)
    root_targets = np.where(is_known, cells[:256] >> 8, _ROOT)
    # The trace records the state after each byte, bitwise complemented where a phrase starts.
    restart = ~root_targets.astype(np.int32)
    lanes = np.pad(text, (0, -len(text) % LANE_BYTES)).reshape(-1, LANE_BYTES).T.copy()
    trace = np.empty(lanes.shape, np.int32)
    state = np.full(lanes.shape[1], _ROOT, np.int32)
    for step, row in enumerate(lanes):
        cell = cells.take(state + row)
        matches = (cell.astype(np.uint8) == row) & (state != _ROOT) & (row != 0)
        trace[step] = encoded_state = np.where(matches, cell >> 8, restart.take(row))
        state = encoded_state ^ (encoded_state >> 31)
    _fix_lane_boundaries(memoryview(cells), restart.tolist(), memoryview(text), trace)
    return (trace < 0).T.ravel()[: len(text)]


def _fix_lane_boundaries(
    cells: memoryview, restart: list[int], text: memoryview, trace: np.ndarray
) -> None:
    lanes = [memoryview(lane) for lane in trace.T]
    for lane_idx in range(1, len(lanes)):
        encoded_state, lane = lanes[lane_idx - 1][-1], lanes[lane_idx]
        for step, byte in enumerate(
            text[lane_idx * LANE_BYTES : (lane_idx + 1) * LANE_BYTES]
        ):
            state = ~encoded_state if encoded_state < 0 else encoded_state
            cell = cells[state + byte]
            encoded_state = (
                cell >> 8 if state and byte and cell & 255 == byte else restart[byte]
            )
            if encoded_state == lane[step]:
                break
            lane[step] = encoded_state


def normalize_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Null-terminate and join ragged UTF-8 texts, collapsing ASCII non-letters to one space."""
    letters = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    joined = np.insert(letters, offsets[1:], 0)
    return joined[(joined != ord(" ")) | run_start_mask(joined)]


_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
