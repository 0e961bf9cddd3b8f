"""Replay an archived table in arrival order to backfill an incremental or streaming job."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentframe.streaming.setup import StreamConfig

NUM_BATCHES = 3


def split_into_batches(
    rows: DataFrame, id_column: str, num_batches: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split the rows into consecutive, equal-width ranges of the id assigned at ingestion."""
    min_id, max_id = rows.agg(F.min(id_column), F.max(id_column)).collect()[0]
    if min_id is None:
        return [rows] * num_batches
    upper_bounds = [
        min_id + (max_id - min_id) * i // num_batches for i in range(1, num_batches + 1)
    ]
    ids = F.col(id_column)
    later_batches = (
        rows.filter((ids > lower) & (ids <= upper))
        for lower, upper in zip(upper_bounds, upper_bounds[1:])
    )
    return [rows.filter(ids <= upper_bounds[0]), *later_batches]


def land_parquet(rows: DataFrame, folder: str) -> None:
    """Append rows to a Parquet landing folder."""
    rows.write.parquet(folder, mode="append")


def replay(
    batches: list[DataFrame],
    land_batch: Callable[[DataFrame, str], None],
    start_query: Callable[[StreamConfig], StreamingQuery],
    setup: StreamConfig,
) -> None:
    """Replay batches through a streaming job, restarting it before the final batch."""
    *initial_batches, final_batch = batches
    for batch in initial_batches:
        land_batch(batch, setup.inbox)
    if initial_batches:
        reader = final_batch.sparkSession.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        num_files = len(reader.load(setup.inbox).inputFiles())
        start_query(
            replace(setup, files_per_batch=math.ceil(num_files / len(initial_batches)))
        ).awaitTermination()
    land_batch(final_batch, setup.inbox)
    start_query(setup).awaitTermination()
