"""Extract terms (words and their stems) from texts for a bag-of-words classifier."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentframe.llm.kernels.ragged import run_start_mask, lengths_to_parent_indices
from rentframe.llm.kernels.words import ALPHANUMERIC, TokenizedTexts, split_words

# A stem is a word prefix followed by "*". Stems also match unseen inflections.
STEM_LENGTHS = (4, 5, 6, 7)

_SHORT_TEXT_WORDS = 100
_LENGTH_DAMPING = 0.4
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]+"


def document_frequencies(
    texts: pa.Array, is_toxic: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count the ``toxic`` and ``clean`` texts that contain each ``term``."""
    words = _words(texts)
    doc_idx = lengths_to_parent_indices(np.diff(words.offsets))
    for terms in _extract_terms(words):
        terms = terms.dictionary_encode()
        term_ids = terms.indices.fill_null(-1).to_numpy()[words.ids]
        pairs = np.sort((doc_idx << 32 | term_ids)[term_ids >= 0])
        pairs = pairs[run_start_mask(pairs)]
        bins = (pairs & 0xFFFFFFFF) * 2 + is_toxic[pairs >> 32]
        counts = np.bincount(bins, minlength=2 * len(terms.dictionary))
        num_clean, num_toxic = counts.reshape(-1, 2).T
        yield pa.record_batch(
            {"term": terms.dictionary, "toxic": num_toxic, "clean": num_clean}
        )


class CueOccurrences:
    """The positions of the classifier's feature terms (cues) in a batch of texts."""

    def __init__(self, texts: pa.Array, feature_terms: pa.Array):
        words = _words(texts)
        positions = []
        matched_ids = []
        for terms in _extract_terms(words):
            feature_ids = (
                pc.index_in(terms, feature_terms).fill_null(-1).to_numpy()[words.ids]
            )
            positions.append(np.flatnonzero(feature_ids >= 0))
            matched_ids.append(feature_ids[positions[-1]])
        self._offsets = words.offsets
        self._lengths = np.diff(words.offsets)
        self._place = np.concatenate(positions)
        self._cue = np.concatenate(matched_ids)
        self._doc = self._doc_at(self._place)

    def strengths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse document-term matrix as COO rows, columns and values, sorted by row."""
        pairs, counts = np.unique_counts(self._doc << 32 | self._cue)
        return (
            pairs >> 32,
            pairs & 0xFFFFFFFF,
            _term_frequency_weight(counts, self._lengths[pairs >> 32]),
        )

    def highest_sums(self, weights: np.ndarray, window_words: int) -> np.ndarray:
        """Return each text's maximum weighted feature sum over the full text and its windows.

        Window sizes start at ``window_words`` and double each round. Windows overlap by half.
        """
        rows, cols, values = self.strengths()
        max_scores = np.bincount(
            rows, weights[cols] * values, len(self._lengths)
        ).astype(float)
        active = np.arange(len(self._doc))
        size = window_words
        while len(active := active[self._lengths[self._doc[active]] > size]):
            positions = self._place[active]
            doc_starts = self._offsets[self._doc[active]]
            for shift in (0, size // 2):
                starts = np.maximum(
                    positions - (positions - doc_starts + shift) % size, doc_starts
                )
                pairs, counts = np.unique_counts(starts << 32 | self._cue[active])
                run_starts = np.flatnonzero(run_start_mask(pairs >> 32))
                term_scores = weights[pairs & 0xFFFFFFFF] * _term_frequency_weight(
                    counts, size
                )
                window_scores = np.add.reduceat(term_scores, run_starts)
                np.maximum.at(
                    max_scores, self._doc_at(pairs[run_starts] >> 32), window_scores
                )
            size *= 2
        return max_scores

    def _doc_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, "right") - 1


def _term_frequency_weight(
    counts: np.ndarray, num_words: np.ndarray | int
) -> np.ndarray:
    """Scale counts sublinearly and normalize by length, as long texts have more chance matches."""
    return np.sqrt(counts) / (1 + num_words / _SHORT_TEXT_WORDS) ** _LENGTH_DAMPING


def _words(texts: pa.Array) -> TokenizedTexts:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
    )
    return split_words(normalized, ALPHANUMERIC)


def _extract_terms(words: TokenizedTexts) -> Iterator[pa.Array]:
    """Yield the vocabulary, then its stems for each stem length (null if a word is too short)."""
    vocabulary = words.vocabulary.cast(pa.string())
    yield vocabulary
    lengths = pc.utf8_length(vocabulary).to_numpy()
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "", "*"
        )
        yield pc.if_else(lengths >= length, stems, None)
