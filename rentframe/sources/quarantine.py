"""Quarantine invalid input for inspection instead of failing the job or silently dropping it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from rentframe.runtime import run_concurrently


def quarantine(folder: str, batch: int | None = None, **rejected: DataFrame) -> None:
    """Write each DataFrame of rejected rows as Parquet to ``<folder>/<name>``.

    Jobs that run in batches pass the ``batch`` id, which becomes a partition. Writes are idempotent:
    retrying a run or batch overwrites its previously rejected rows rather than duplicating them.
    """
    suffix = "" if batch is None else f"/batch={batch}"
    writes = [
        partial(df.write.parquet, f"{folder}/{name}{suffix}", mode="overwrite")
        for name, df in rejected.items()
    ]
    run_concurrently(next(iter(rejected.values())).sparkSession, *writes)
