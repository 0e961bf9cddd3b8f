"""Reduce a tall matrix to the triangular R factor of its QR decomposition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rentframe.kernels.arrays import matrix, matrix_to_list_array, vector


def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's ``row`` vectors to one R factor per ``key``.

    Each factor has at most as many rows as columns. The output preserves the input's Gram matrix
    and the sum of ``n_rows``, so it can be compressed again.
    """
    r_factors, n_rows = {}, Counter()
    for batch in batches:
        keys = vector(batch["key"])
        for key in np.unique(keys).tolist():
            group = batch.filter(keys == key)
            rows = matrix(group["row"])
            r_factors[key] = np.linalg.qr(
                np.vstack([r_factors.get(key, rows[:0]), rows]), "r"
            )
            n_rows[key] += vector(group["n_rows"]).sum()
    for key, r_factor in r_factors.items():
        counts = np.zeros(len(r_factor), np.int64)
        counts[0] = n_rows[key]
        columns = [np.full(len(r_factor), key), matrix_to_list_array(r_factor), counts]
        yield pa.record_batch(columns, ["key", "row", "n_rows"])
