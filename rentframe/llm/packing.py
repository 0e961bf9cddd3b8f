"""Bin packing of pieces into training sequences, with a lower bound on the sequence count."""

from __future__ import annotations

import logging
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe.llm.kernels.bins import best_fit_decreasing, bin_count_lower_bound
from rentframe.llm.kernels.ragged import lengths_to_offsets, run_offsets
from rentframe.llm.pieces import SEQUENCE_TOKENS
from rentframe.runtime import materialise_as_table, unique_name

log = logging.getLogger(__name__)

PIECES_PER_GROUP = 1 << 15
EXCHANGE_ROUNDS = 3

_RESULT_COLUMNS = [
    "sequence_id",
    "offset",
    "pack_group",
    "group_sequences",
    "group_bound",
]
_PLAN_SCHEMA = (
    "item bigint, length bigint, sequence_id bigint, `offset` bigint, pack_group string, "
    "group_sequences bigint, group_bound bigint, full_sequences bigint, is_loose boolean"
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
    exchange_rounds: int = EXCHANGE_ROUNDS,
) -> DataFrame:
    """Pack pieces by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    Pieces are hash-partitioned into groups of about ``pieces_per_group`` and packed by best-fit
    decreasing. A group whose sequence count meets its lower bound is final. Other groups keep
    their full sequences, and the rest are shuffled into new groups and repacked, for up to
    ``exchange_rounds`` rounds or until the count stops falling. Repacking never adds a sequence.

    ``pack_group``, ``group_sequences`` and ``group_bound`` certify the packing quality: no packing
    of that group's pieces uses fewer sequences than the bound. These five output columns replace
    input columns of the same name; all others pass through. Duplicate pieces are packed
    separately, and empty input produces an empty result. Pieces whose length is null or outside
    1 to ``capacity`` get null in all five columns.
    """
    id_col = unique_name("item")
    pieces = materialise_as_table(
        pieces.drop(*_RESULT_COLUMNS).withColumn(
            id_col, F.monotonically_increasing_id()
        )
    )
    pending = pieces.selectExpr(
        f"{id_col} AS item", "bigint(length)", f"{id_col} AS sequence_id"
    )
    pending = pending.filter(F.col("length").between(1, capacity))
    n_pending = prev_n_sequences = pending.count()

    final_plans = []
    for round_idx in range(exchange_rounds + 1):
        n_groups = n_pending // pieces_per_group + 1
        group_key = F.expr(
            f"concat('{round_idx}-', pmod(xxhash64(sequence_id, {round_idx}), {n_groups}))"
        )
        grouped = pending.withColumn("pack_group", group_key).groupBy("pack_group")
        plan = materialise_as_table(
            grouped.applyInArrow(
                lambda group: _pack_group(group, capacity), _PLAN_SCHEMA
            )
        )
        n_sequences, n_pending_sequences, n_pending = plan.selectExpr(
            "count_if(`offset` = 0)",
            "count_if(is_loose AND `offset` = 0)",
            "count_if(is_loose)",
        ).first()
        log.info(
            "packed %d groups into %d sequences; %d loose",
            n_groups,
            n_sequences,
            n_pending_sequences,
        )
        if (
            not n_pending
            or n_sequences == prev_n_sequences
            or round_idx == exchange_rounds
        ):
            final_plans.append(plan)
            break
        # Full sequences are optimally packed, so their count is also their lower bound.
        n_finalized = F.expr(
            "IF(group_sequences > group_bound, full_sequences, group_bound)"
        )
        final_plans.append(
            plan.filter("NOT is_loose").withColumns(
                dict.fromkeys(_RESULT_COLUMNS[-2:], n_finalized)
            )
        )
        pending = plan.filter("is_loose").select("item", "length", "sequence_id")
        prev_n_sequences = n_pending_sequences

    assignments = reduce(DataFrame.union, final_plans).select(
        F.col("item").alias(id_col), *_RESULT_COLUMNS
    )
    return pieces.join(assignments, id_col, "left").drop(id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_pieces`` output into one training row per ``sequence_id``.

    Each row has its ``length``, its unpadded token ``ids`` and its ordered ``pieces``, whose
    ``offset``, ``doc_id`` and ``piece`` can be used to build attention masks. A sequence holds at
    most ``capacity`` tokens, so groups stay small. Pieces with a null ``sequence_id`` are dropped.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "ids"))
    )
    return (
        packed_pieces.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.expr("aggregate(parts.ids, X'', (joined, ids) -> joined || ids) AS ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Repack a group, keeping the existing assignment unless repacking uses fewer sequences."""
    group = group.sort_by("item")
    item_ids, lengths, sequence_ids = (
        group[name].to_numpy() for name in ("item", "length", "sequence_id")
    )
    new_sequence_ids = item_ids[best_fit_decreasing(lengths, capacity)]
    if len(np.unique(new_sequence_ids)) < len(np.unique(sequence_ids)):
        sequence_ids = new_sequence_ids

    order = np.lexsort((-lengths, sequence_ids))
    item_ids = item_ids[order]
    lengths = lengths[order]
    sequence_ids = sequence_ids[order]
    sequence_offsets = run_offsets(sequence_ids)
    token_offsets = lengths_to_offsets(lengths)
    is_full = np.diff(token_offsets[sequence_offsets]) == capacity
    lower_bound = bin_count_lower_bound(lengths, capacity)
    columns = {
        "item": item_ids,
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": token_offsets[:-1]
        - np.repeat(token_offsets[sequence_offsets[:-1]], np.diff(sequence_offsets)),
        "pack_group": group["pack_group"],
        "group_sequences": np.full(len(group), len(is_full)),
        "group_bound": np.full(len(group), lower_bound),
        "full_sequences": np.full(len(group), is_full.sum()),
        "is_loose": np.repeat(~is_full, np.diff(sequence_offsets))
        & (len(is_full) > lower_bound),
    }
    return pa.table(columns)
