"""Exact nearest-neighbour search within a ``NeighbourIndex`` cell, and query routing to cells."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

from rentframe.kernels.arrays import (
    coalesce_batches,
    to_list_array,
    matrix_to_binary_array,
    matrix_to_list_array,
    vector,
    combine_chunks,
)
from rentframe.kernels.points import points_of

# Squared distances equal to this many decimals are ties, which are broken by ascending id.
TIE_DECIMALS = 10

_LEAF_POINTS = 384

# Limits on the rows, distances and unranked candidates a task holds in addition to its members.
_ROWS_PER_BATCH = 10_000
_PAIRS_PER_BATCH = 1 << 16
_CANDIDATES_PER_BATCH = 1 << 18

# Parallel arrays of query index, member index and squared distance (or its lower bound).
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _add_tie_tolerance(sq_dist: np.ndarray) -> np.ndarray:
    return sq_dist * (1 + 1e-12) + 2 * 10.0**-TIE_DECIMALS


@dataclass
class KDNode:
    """A k-d tree node with a tight bounding box and either two children or a leaf id."""

    low: np.ndarray
    high: np.ndarray
    leaf_no: int = -1
    axis: int = -1
    cut: float = 0.0
    halves: tuple[KDNode, ...] = ()

    def squared_gap(self, coordinates: np.ndarray, axes: np.ndarray) -> np.ndarray:
        """Return squared distances to the bounding box along ``axes``, given one row per axis."""
        clipped = np.minimum(
            np.maximum(coordinates, self.low[axes, None]), self.high[axes, None]
        )
        offsets = coordinates - clipped
        return np.einsum("ij,ij->j", offsets, offsets)


class KDTree:
    """A k-d tree that splits on the widest axis until each leaf is small or all duplicates."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.leaves: list[KDNode] = []
        self.members: list[np.ndarray] = []
        columns = np.ascontiguousarray(points.T)
        self.root = KDNode(columns.min(axis=1), columns.max(axis=1))
        stack = [(self.root, np.arange(len(points)), np.arange(len(columns)), columns)]
        while stack:
            node, rows, axes, columns = stack.pop()
            varying = node.low[axes] < node.high[axes]
            if len(rows) <= leaf_size or not varying.any():
                node.leaf_no = len(self.leaves)
                self.leaves.append(node)
                self.members.append(rows)
                continue
            if not varying.all():
                axes, columns = axes[varying], columns[varying]
            split_col, node.cut = _choose_split(
                columns, node.low[axes], node.high[axes]
            )
            node.axis, is_left = axes[split_col], columns[split_col] <= node.cut
            for indices in (np.flatnonzero(is_left), np.flatnonzero(~is_left)):
                child = KDNode(node.low.copy(), node.high.copy())
                child_cols = columns.take(indices, axis=1)
                child.low[axes], child.high[axes] = child_cols.min(
                    axis=1
                ), child_cols.max(axis=1)
                node.halves += (child,)
                stack.append((child, rows[indices], axes, child_cols))

    def homes(self, points: np.ndarray) -> Iterator[tuple[KDNode, np.ndarray]]:
        """Yield each leaf with the indices of the points assigned to it."""
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if len(indices) and node.halves:
                is_left = points[indices, node.axis] <= node.cut
                stack.extend(zip(node.halves, (indices[is_left], indices[~is_left])))
            elif len(indices):
                yield node, indices

    def home_numbers(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf that each point is assigned to."""
        leaf_ids = np.empty(len(points), np.int32)
        for leaf, indices in self.homes(points):
            leaf_ids[indices] = leaf.leaf_no
        return leaf_ids

    def others_in_reach(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[KDNode, np.ndarray]]:
        """Yield each leaf with the points from other leaves whose search radius intersects it.

        The caller may shrink ``sq_radii`` in place between iterations.
        """
        leaf_ids = self.home_numbers(points)
        columns = np.ascontiguousarray(points.T)
        node_sq_dist = self.root.squared_gap(columns, np.arange(len(columns)))
        stack = [(self.root, np.arange(len(points)), node_sq_dist)]
        while stack:
            node, candidates, node_sq_dist = stack.pop()
            if not node.halves and len(
                external := candidates[leaf_ids[candidates] != node.leaf_no]
            ):
                yield node, external
            for child in node.halves:
                # Distance grows only along axes whose bounds narrowed, mainly the split axis.
                narrowed = np.flatnonzero(
                    (child.low != node.low) | (child.high != node.high)
                )
                indices, sq_dist = candidates, node_sq_dist
                for axes in (
                    narrowed[narrowed == node.axis],
                    narrowed[narrowed != node.axis],
                ):
                    if not (len(axes) and len(indices)):
                        continue
                    values = columns.take(axes[:, None] * len(points) + indices)
                    sq_dist = sq_dist + (
                        child.squared_gap(values, axes) - node.squared_gap(values, axes)
                    )
                    in_range = sq_dist <= sq_radii[indices]
                    indices = indices[in_range]
                    sq_dist = sq_dist[in_range]
                if len(indices):
                    stack.append((child, indices, sq_dist))

    def widen(self, leaf_ids: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> None:
        """Expand leaf and ancestor bounds to cover points that the tree wasn't built on."""
        for leaf_id, low, high in zip(leaf_ids, lows, highs):
            self.leaves[leaf_id].low, self.leaves[leaf_id].high = low, high
        level_order = [self.root]
        for node in level_order:
            level_order.extend(node.halves)
        for node in reversed(level_order):
            if node.halves:
                node.low = np.minimum(*(child.low for child in node.halves))
                node.high = np.maximum(*(child.high for child in node.halves))


def _choose_split(
    columns: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[int, float]:
    """Split the widest column at its median. Prefer indicators, whose children are far apart."""
    sample = columns[:, :: columns.shape[1] // 256 + 1]
    is_max = sample == high[:, None]
    is_binary = (is_max | (sample == low[:, None])).all(axis=1)
    frac_at_max = is_max.mean(axis=1)
    split_col = int(
        np.argmax(
            (high - low) * (1 + is_binary * (1 + frac_at_max * (1 - frac_at_max)))
        )
    )
    values = columns[split_col]
    median = np.sort(sample[split_col])[(sample.shape[1] - 1) // 2]
    return split_col, min(median, values[values < high[split_col]].max())


@dataclass(frozen=True)
class SearchParams:
    """Parameters for a ``k``-nearest-neighbour search, or a radius search if ``k`` is None.

    A positive ``slack`` prunes nodes that can't contain a member closer by more than that fraction.
    If ``other_folds`` is set, members in the query's own fold are excluded.
    """

    k: int | None
    slack: float = 0.0
    other_folds: bool = False

    def reach(self, sq_limit: np.ndarray) -> np.ndarray:
        """Return the squared radius within which nodes must be searched."""
        return sq_limit / (1 + self.slack) ** 2


class Cell:
    """One task's search index over members (``id``, ``features``, ``label``, optional ``fold``).

    Axes that are constant across members collapse into one, holding a point's distance along them.
    """

    def __init__(self, members: pa.Table, k: int):
        chunks = [chunk["features"] for chunk in _iter_slices(members)]
        bounds = np.vstack(
            [
                (coords.min(axis=0), coords.max(axis=0))
                for coords in map(points_of, chunks)
            ]
        )
        self._corner = bounds[0]
        self._varies = (bounds != bounds[0]).any(axis=0)
        points = np.vstack([self._narrowed(points_of(chunk)) for chunk in chunks])
        ids = vector(members["id"])
        has_folds = "fold" in members.column_names
        folds = vector(members["fold"]) if has_folds else np.zeros(len(ids), int)
        keep_idx = _prune_duplicate_points(_factorize_rows(points), ids, folds, k)
        keep_idx = keep_idx[np.argsort(ids[keep_idx], kind="stable")]
        self.points = points[keep_idx]
        self.ids = ids[keep_idx]
        self.folds = folds[keep_idx]
        self.labels = combine_chunks(members["label"]).take(keep_idx)
        self.tree = KDTree(self.points, _LEAF_POINTS)

    def _narrowed(self, points: np.ndarray) -> np.ndarray:
        offsets = points[:, ~self._varies].astype(float) - self._corner[~self._varies]
        return np.column_stack(
            [points[:, self._varies], np.linalg.norm(offsets, axis=1)]
        )

    def answers(
        self, queries: Iterable[pa.RecordBatch], request: SearchParams
    ) -> Iterator[pa.Table]:
        """Yield search results for a stream of queries, one block at a time."""
        for block in coalesce_batches(queries, _ROWS_PER_BATCH):
            yield from (
                self.answer(chunk.combine_chunks(), request)
                for chunk in _iter_slices(block)
            )

    def answer(self, queries: pa.Table, request: SearchParams) -> pa.Table:
        """Append a ``neighbours`` column, nearest first. Duplicate queries are searched only once.

        An optional ``radius`` column sets the maximum neighbour distance.
        """
        points = self._narrowed(points_of(queries["features"]))
        limit = _squared_search_radii(queries)
        folds = (
            vector(queries["fold"]) if request.other_folds else np.zeros(len(points))
        )
        codes = _factorize_rows(np.column_stack([points, folds, limit]))
        unique_idx = np.unique(codes, return_index=True)[1]
        query_idx, member_idx, sq_dist = self._search(
            points[unique_idx], folds[unique_idx], limit[unique_idx], request
        )
        matches = pa.StructArray.from_arrays(
            [
                sq_dist.round(TIE_DECIMALS),
                self.ids[member_idx],
                np.sqrt(sq_dist),
                self.labels.take(member_idx),
            ],
            ["order", "id", "distance", "label"],
        )
        neighbours = to_list_array(
            matches, np.bincount(query_idx, minlength=len(unique_idx))
        )
        return queries.append_column("neighbours", neighbours.take(codes))

    def _search(
        self,
        points: np.ndarray,
        folds: np.ndarray,
        limit: np.ndarray,
        request: SearchParams,
    ) -> _Pairs:
        """Return each query's neighbours in order, tightening its squared ``limit`` in place."""
        k, sq_radii = request.k, request.reach(limit)
        top_k = np.full((len(points), k or 0), np.inf)
        candidates, n_unranked = [], 0
        for leaf, query_idx, member_idx in self._meetings(points, sq_radii):
            upper, error = _squared_distance_bounds(
                points[query_idx] - leaf.low, self.points[member_idx] - leaf.low
            )
            in_range = ~(upper.min(axis=1) > limit[query_idx] + error)
            query_idx = query_idx[in_range]
            upper = upper[in_range]
            error = error[in_range]
            if request.other_folds:
                np.putmask(
                    upper, folds[query_idx, None] == self.folds[member_idx], np.inf
                )
            if k:
                nearest = np.hstack([top_k[query_idx], upper])
                nearest.partition(k - 1)
                top_k[query_idx] = nearest[:, :k]
                limit[query_idx] = np.fmin(
                    limit[query_idx], _add_tie_tolerance(nearest[:, k - 1])
                )
                sq_radii[query_idx] = request.reach(limit[query_idx])
            pair_idx = np.flatnonzero(~(upper > (limit[query_idx] + error)[:, None]))
            row = pair_idx // len(member_idx)
            lower = upper.ravel()[pair_idx] - error[row]
            candidates.append(
                (query_idx[row], member_idx[pair_idx - row * len(member_idx)], lower)
            )
            n_unranked += len(pair_idx)
            if k and n_unranked > _CANDIDATES_PER_BATCH:
                candidates = [self._ranked(candidates, points, folds, limit, request)]
                n_unranked = 0
        return self._ranked(candidates, points, folds, limit, request)

    def _meetings(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[KDNode, np.ndarray, np.ndarray]]:
        """Yield (leaf, query indices, member indices) batches, each query's own leaf first."""
        for leaf, query_idx in chain(
            self.tree.homes(points), self.tree.others_in_reach(points, sq_radii)
        ):
            member_idx = self.tree.members[leaf.leaf_no]
            batch_size = max(_PAIRS_PER_BATCH // len(member_idx), 1)
            for start in range(0, len(query_idx), batch_size):
                yield leaf, query_idx[start : start + batch_size], member_idx

    def _ranked(
        self,
        candidates: list[_Pairs],
        points: np.ndarray,
        folds: np.ndarray,
        limit: np.ndarray,
        request: SearchParams,
    ) -> _Pairs:
        """Compute exact distances for the remaining candidates and return the matches in order.

        Coordinates are subtracted directly because dot products wouldn't preserve exact zeros.
        """
        query_idx, member_idx, lower = (
            np.concatenate(part) for part in zip(*candidates)
        )
        is_eligible = ~(lower > limit[query_idx])
        if request.other_folds:
            is_eligible &= folds[query_idx] != self.folds[member_idx]
        query_idx, member_idx = query_idx[is_eligible], member_idx[is_eligible]
        sq_dist = sum(
            np.square(a[query_idx] - b[member_idx])
            for a, b in zip(points.T, self.points.T)
        )
        # Members are stored in id order, so a single key sorts by distance and then id.
        unique_dists, dist_rank = np.unique_inverse(sq_dist.round(TIE_DECIMALS))
        order = np.argsort(dist_rank * len(self.ids) + member_idx)
        order = order[sq_dist[order] <= limit[query_idx[order]]]
        query_key = query_idx[order].astype(np.min_scalar_type(len(points)))
        order = order[np.argsort(query_key, kind="stable")]
        if request.k:
            order = order[_rank_within_runs(query_idx[order]) < request.k]
        return query_idx[order], member_idx[order], sq_dist[order]


def _iter_slices(table: pa.Table) -> Iterator[pa.Table]:
    return (
        table.slice(start, _ROWS_PER_BATCH)
        for start in range(0, len(table), _ROWS_PER_BATCH)
    )


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Encode matrix rows as zero-based integer codes, with identical rows sharing a code."""
    return vector(matrix_to_binary_array(rows).dictionary_encode().indices)


def _rank_within_runs(*keys: np.ndarray) -> np.ndarray:
    """Return the zero-based row number within each run of equal keys."""
    positions = np.arange(len(keys[0]))
    is_run_start = np.zeros(len(keys[0]), bool)
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return positions - np.maximum.accumulate(positions * is_run_start)


def _prune_duplicate_points(
    point_codes: np.ndarray, ids: np.ndarray, folds: np.ndarray, k: int
) -> np.ndarray:
    """Return rows that can be among their point's ``k`` lowest ids with any one fold excluded."""
    order = np.lexsort((ids, point_codes))
    rank_in_fold = np.empty(len(ids), np.int64)
    point_codes = point_codes[order]
    folds = folds[order]
    fold_order = np.argsort(folds, kind="stable")
    rank_in_fold[fold_order] = _rank_within_runs(
        point_codes[fold_order], folds[fold_order]
    )
    rank_at_point = _rank_within_runs(point_codes)
    run_start = np.arange(len(order)) - rank_at_point
    running_max_fold_size = (
        np.maximum.accumulate(run_start + rank_in_fold) - run_start + 1
    )
    return order[(rank_in_fold < k) & (rank_at_point - running_max_fold_size < k)]


def _squared_search_radii(queries: pa.Table) -> np.ndarray:
    if "radius" not in queries.column_names:
        return np.full(queries.num_rows, np.inf)
    return _add_tie_tolerance(vector(queries["radius"]) ** 2)


def _squared_distance_bounds(
    queries: np.ndarray, members: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute upper bounds on all pairwise squared distances with one matrix product.

    Also return each query's maximum overestimate due to rounding error.
    """
    query_sq_norms, member_sq_norms = (
        np.einsum("ij,ij->i", x, x) for x in (queries, members)
    )
    error = (
        8
        * (queries.shape[1] + 4)
        * np.finfo(float).eps
        * (query_sq_norms + member_sq_norms.max())
    )
    left = np.column_stack(
        [queries, query_sq_norms + error, np.ones(len(query_sq_norms))]
    )
    right = np.vstack([-2 * members.T, np.ones(len(member_sq_norms)), member_sq_norms])
    return left @ right, 2 * error


def find_neighbour_cells(
    router: KDTree, queries: pa.Table, request: SearchParams
) -> pa.ListArray:
    """Return the cells that intersect each query's ``radius``, excluding its own cell."""
    sq_radii = request.reach(_squared_search_radii(queries))
    query_chunks = [np.empty(0, np.int64)]
    cell_chunks = [np.empty(0, np.int32)]
    for leaf, indices in router.others_in_reach(
        points_of(queries["features"]), sq_radii
    ):
        query_chunks.append(indices)
        cell_chunks.append(np.full(len(indices), leaf.leaf_no, np.int32))
    query_idx = np.concatenate(query_chunks)
    cells_by_query = np.concatenate(cell_chunks)[np.argsort(query_idx, kind="stable")]
    return to_list_array(
        cells_by_query, np.bincount(query_idx, minlength=queries.num_rows)
    )


def cell_bounds(
    batches: Iterator[pa.RecordBatch], router: KDTree
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition of members into a count and bounding box per ``_cell``."""
    sizes = np.zeros(len(router.leaves), np.int64)
    low, high = (
        np.full((len(sizes), len(router.root.low)), fill) for fill in (np.inf, -np.inf)
    )
    for block in coalesce_batches(batches, _ROWS_PER_BATCH):
        block = block.sort_by("_cell")
        points = points_of(block["features"])
        cells, starts, _, counts = np.unique_all(vector(block["_cell"]))
        sizes[cells] += counts
        low[cells] = np.minimum(low[cells], np.minimum.reduceat(points, starts))
        high[cells] = np.maximum(high[cells], np.maximum.reduceat(points, starts))
    cells = np.flatnonzero(sizes)
    stats = [
        cells,
        sizes[cells],
        matrix_to_list_array(low[cells]),
        matrix_to_list_array(high[cells]),
    ]
    yield pa.record_batch(stats, ["_cell", "size", "low", "high"])


def answer_visits(
    batches: Iterator[pa.RecordBatch],
    k: int,
    request: SearchParams,
    router: KDTree | None,
) -> Iterator[pa.RecordBatch]:
    """Index the ``member`` rows, which must come first, then run the query in each ``visit`` row.

    If ``router`` is given, append the neighbours' ``_radius`` and the other ``_cells`` within it.
    """
    members, first_query_batches = [], []
    for batch in batches:
        n_members = batch["visit"].null_count
        members.append(pa.RecordBatch.from_struct_array(batch["member"][:n_members]))
        if n_members < len(batch):
            first_query_batches.append(batch[n_members:])
            break
    if not first_query_batches:
        return
    cell = Cell(pa.Table.from_batches(members), k)
    members.clear()
    queries = (
        pa.RecordBatch.from_struct_array(b["visit"])
        for b in chain(first_query_batches, batches)
    )
    for results in cell.answers(queries, request):
        if router:
            radius = _kth_neighbour_distances(results, k)
            radius_queries = pa.table(
                {"features": results["features"], "radius": radius}
            )
            cells = find_neighbour_cells(router, radius_queries, request)
            results = results.append_column("_radius", radius).append_column(
                "_cells", cells
            )
        yield from results.to_batches()


def _kth_neighbour_distances(results: pa.Table, k: int) -> pa.Array:
    """Return each query's k-th neighbour distance, or its search radius if it has fewer than k."""
    neighbours = combine_chunks(results["neighbours"])
    counts = vector(neighbours.value_lengths())
    radius = np.full(len(neighbours), np.inf)
    if "radius" in results.column_names:
        radius[:] = vector(results["radius"])
    kth_idx = np.cumsum(counts)[counts == k] - 1
    radius[counts == k] = vector(neighbours.flatten().field("distance"))[kth_idx]
    return pa.array(radius)
