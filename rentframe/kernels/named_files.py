"""Write rows to explicitly named files, which Spark's built-in writers don't support."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa


def write_missing(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write each row's ``content`` to the file ``name`` in a mounted folder, unless it exists.

    Yields the number of files ``written`` per batch. Files are hidden from Spark's readers until
    complete, so tasks can safely fail, retry or run speculatively, and duplicate rows don't need to
    be in the same partition.
    """
    for batch in batches:
        n_written = 0
        for name, content in zip(batch["name"].to_pylist(), batch["content"]):
            if not (target_path := Path(folder, name)).exists():
                temp_path = target_path.with_name(f".{name}.{uuid.uuid4().hex}")
                temp_path.write_bytes(content.as_py())
                temp_path.rename(target_path)
                n_written += 1
        yield pa.record_batch({"written": [n_written]})
