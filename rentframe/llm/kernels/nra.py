"""Top-k retrieval with the No Random Access (NRA) algorithm of Fagin, Lotem and Naor (2003)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rentframe.llm.kernels.ragged import lengths_to_parent_indices, concat_ranges

FIRST_READ = 64


class Postings(NamedTuple):
    """Concatenated posting lists of document IDs and impacts, each sorted by descending impact."""

    doc: np.ndarray
    impact: np.ndarray
    offsets: np.ndarray
    n_docs: int


class Ranking(NamedTuple):
    """The top documents, their exact scores and the number of postings read."""

    doc: np.ndarray
    score: np.ndarray
    reads: int


def top_k(
    postings: Postings,
    list_ids: np.ndarray,
    weights: np.ndarray,
    k: int,
    least: int = 1,
) -> Ranking:
    """Return the top k documents by weighted impact in the given lists; ties go to the lower ID.

    Lists are read sequentially, doubling the batch size each round. The impacts read so far give
    a lower bound on a document's score. Adding the next impact of every list in which it has not
    yet appeared gives an upper bound. A document is pruned once its upper bound cannot reach the
    minimum score ``least`` or beat the k-th lower bound. Reading stops when the bounds are equal
    for all remaining candidates.
    """
    cursor = postings.offsets[list_ids]
    end = postings.offsets[list_ids + 1]
    lower = np.zeros(postings.n_docs, np.int64)
    is_candidate = np.ones(postings.n_docs, bool)
    seen_doc = seen_list = np.zeros(0, np.int64)
    is_needed = np.ones(len(list_ids), bool)
    batch_size = FIRST_READ
    reads = 0
    while True:
        lengths = np.minimum(end - cursor, batch_size) * is_needed
        positions = concat_ranges(cursor, lengths)
        cursor = cursor + lengths
        batch_size = 2 * batch_size
        reads = reads + len(positions)
        candidate_mask = is_candidate[postings.doc[positions]]
        positions = positions[candidate_mask]
        list_idx = lengths_to_parent_indices(lengths)[candidate_mask]
        np.add.at(
            lower,
            postings.doc[positions],
            weights[list_idx] * postings.impact[positions],
        )
        seen_doc = np.append(seen_doc, postings.doc[positions])
        seen_list = np.append(seen_list, list_idx)

        next_impact = (
            weights * postings.impact.take(cursor, mode="clip") * (cursor < end)
        )
        upper = lower + next_impact.sum()
        np.subtract.at(upper, seen_doc, next_impact[seen_list])

        candidates = np.flatnonzero(is_candidate & (upper >= least))
        top_docs = _top_k_by_lower_bound(candidates, lower, k)
        if len(top_docs) == k:
            candidates = candidates[
                upper[candidates] + (candidates <= top_docs[-1]) > lower[top_docs[-1]]
            ]
        if np.array_equal(upper[candidates], lower[candidates]):
            return Ranking(top_docs, lower[top_docs], reads)

        is_candidate[:] = False
        is_candidate[candidates] = True
        seen_list = seen_list[is_candidate[seen_doc]]
        seen_doc = seen_doc[is_candidate[seen_doc]]
        is_needed = np.bincount(seen_list, minlength=len(list_ids)) < len(candidates)


def _top_k_by_lower_bound(
    docs: np.ndarray, lower_bounds: np.ndarray, k: int
) -> np.ndarray:
    """Return the top k documents by lower bound, best first. ``docs`` must be sorted ascending."""
    if len(docs) > k:
        docs = docs[lower_bounds[docs] >= np.partition(lower_bounds[docs], -k)[-k]]
    return docs[np.argsort(-lower_bounds[docs], kind="stable")[:k]]
