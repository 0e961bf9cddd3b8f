"""Deduplicate redelivered rows within a partition before the shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rentframe.kernels.arrays import vector


def first_per_id(
    batches: Iterator[pa.RecordBatch], id_column: str
) -> Iterator[pa.RecordBatch]:
    """Keep only the first row for each id in the partition."""
    seen_ids = np.empty(0, np.int64)
    for batch in batches:
        ids, first_indices = np.unique(vector(batch[id_column]), return_index=True)
        yield batch.take(first_indices[~np.isin(ids, seen_ids, assume_unique=True)])
        seen_ids = np.union1d(seen_ids, ids)
