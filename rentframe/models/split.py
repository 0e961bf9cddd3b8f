"""Deterministic, exact-size train/test splits and cross-validation folds based on lease ids.

Rows are ordered by a seeded hash of their id, without sorting or shuffling the full table. Only
the hashes at the split and fold boundaries are looked up. Each row is then assigned by comparing
its hash with those constants.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TEST_FRACTION = 0.2
FOLD_COUNTS = (10, 5)
TRAIN, TEST = "train", "test"

# Hash prefixes grow by three hex digits at a time until each has at most ROWS_PER_SORT rows.
PREFIX_STEP = 3
ROWS_PER_SORT = 1_000_000

_DIGEST_UPPER_BOUND = "g"


def draw_key(seed: int = SEED) -> Column:
    """Return the seeded hash of ``lease_id`` used as the sort key for splitting."""
    return F.expr(f"md5(concat('{int(seed)}:', string(lease_id)))")


@dataclass(frozen=True)
class Split:
    """Train and test row counts, and the first ``draw_key`` of the training set and each fold."""

    test_rows: int
    train_rows: int
    train_start: str
    fold_starts: Mapping[int, Sequence[str]]

    @classmethod
    def learn(
        cls,
        rows: DataFrame,
        test_fraction: float = TEST_FRACTION,
        fold_counts: Sequence[int] = FOLD_COUNTS,
    ) -> Split:
        """Hold out the first ``test_fraction`` by hash (rounded up); split the rest into folds."""
        keys = rows.select("draw_key")
        counts = _count_by_prefix(keys, [""])
        total = sum(counts.values())
        test_rows = math.ceil(total * Fraction(str(test_fraction)))
        train_rows = total - test_rows
        fold_offsets = {
            k: _chunk_offsets(test_rows, train_rows, k) for k in fold_counts
        }
        boundaries = {test_rows}.union(*fold_offsets.values())
        boundary_keys = _select_keys_by_rank(
            keys, counts, (rank for rank in boundaries if rank < total)
        )
        key_by_rank = {
            rank: boundary_keys.get(rank, _DIGEST_UPPER_BOUND) for rank in boundaries
        }
        fold_starts = {
            k: [key_by_rank[rank] for rank in ranks]
            for k, ranks in fold_offsets.items()
        }
        return cls(test_rows, train_rows, key_by_rank[test_rows], fold_starts)

    def part(self) -> Column:
        """Label each row as 'train' or 'test'."""
        return F.expr(f"if(draw_key < '{self.train_start}', '{TEST}', '{TRAIN}')")

    def fold(self, count: int) -> Column:
        """Return each row's zero-based fold index out of ``count`` folds, or null for test rows."""
        descending = reversed(list(enumerate(self.fold_starts[count])))
        cases = " ".join(
            f"WHEN draw_key >= '{start}' THEN {fold}" for fold, start in descending
        )
        return F.expr(f"CASE {cases} END")


def _chunk_offsets(start: int, rows: int, n_chunks: int) -> list[int]:
    """Return the start offsets of chunks whose sizes differ by at most one, larger ones first."""
    size, remainder = divmod(rows, n_chunks)
    return [start + i * size + min(i, remainder) for i in range(n_chunks)]


def _filter_by_prefixes(keys: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    in_list = ", ".join(f"'{prefix}'" for prefix in prefixes)
    return (
        keys.filter(f"left(draw_key, {len(prefixes[0])}) IN ({in_list})")
        if prefixes[0]
        else keys
    )


def _count_by_prefix(keys: DataFrame, prefixes: Sequence[str]) -> dict[str, int]:
    """Count the hashes per child prefix. Each given prefix has at most 4,096 children."""
    child_prefix = F.expr(f"left(draw_key, {len(prefixes[0]) + PREFIX_STEP})")
    return dict(
        sorted(
            _filter_by_prefixes(keys, prefixes).groupBy(child_prefix).count().collect()
        )
    )


def _refine_prefix(
    counts: Mapping[str, int], prefix: str, offset: int
) -> tuple[str, int]:
    """Map an offset within ``prefix`` to the child prefix containing it and the offset there."""
    for child_prefix, count in counts.items():
        if child_prefix.startswith(prefix):
            if offset < count:
                return child_prefix, offset
            offset -= count
    raise RuntimeError("the table changed while it was being split")


def _select_keys_by_rank(
    keys: DataFrame, counts: Mapping[str, int], ranks: Iterable[int]
) -> dict[int, str]:
    """Find the hashes at the given zero-based ranks using radix selection."""
    locations = {rank: _refine_prefix(counts, "", rank) for rank in ranks}
    if not locations:
        return {}
    while True:
        prefixes = sorted({prefix for prefix, _ in locations.values()})
        if (
            max(counts[prefix] for prefix in prefixes) <= ROWS_PER_SORT
            or len(prefixes[0]) >= 32
        ):
            break
        counts = _count_by_prefix(keys, prefixes)
        locations = {
            rank: _refine_prefix(counts, *loc) for rank, loc in locations.items()
        }

    prefix_sql = f"left(draw_key, {len(prefixes[0])})"
    offset_sql = f"row_number() OVER (PARTITION BY {prefix_sql} ORDER BY draw_key) - 1"
    labels = {
        rank: f"{prefix}:{offset}" for rank, (prefix, offset) in locations.items()
    }
    key_by_label = dict(
        _filter_by_prefixes(keys, prefixes)
        .selectExpr(f"concat({prefix_sql}, ':', {offset_sql}) AS place", "draw_key")
        .filter(f"place IN ({', '.join(map(repr, labels.values()))})")
        .collect()
    )
    return {rank: key_by_label[label] for rank, label in labels.items()}
