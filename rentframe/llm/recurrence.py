"""Co-locate identical text windows without shuffling a row, or even a byte, per window.

1. Write the documents once as size-bounded shards, bucketed so they never need to be shuffled.
2. Aggregate the shards' anchors and assign a route to those that occur in multiple documents. The
   route identifies the text page where the anchor was first seen. All occurrences of an anchor get
   the same route, and the anchors of a repeated passage usually share one, keeping it together.
3. Shuffle only the spans that have a route, so identical windows always reach the same bucket.
4. In each bucket, find windows that also occur in an earlier document and report them by shard.

Hashes only select and route candidates; windows are compared by content. To avoid skew from large
duplicate groups or very common passages, each shard emits each distinct text once, and hot anchors
(those with very many documents or text variants) are split by window. Templated text, such as logs,
produces many such windows with few duplicates. In that case, step 2 also runs on those windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentframe.functions.expressions import name_sql
from rentframe.llm.kernels.ragged import (
    ragged_to_arrow,
    bounded_slices,
    arrow_to_ragged,
    factorize_keys,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_offsets,
    stable_argsort,
)
from rentframe.llm.kernels.stretches import (
    CROWDED,
    UNIQUE,
    CandidateSpans,
    Shard,
    RoutingKeyStats,
    WindowConfig,
    tune_allocator,
    mix_hashes,
)
from rentframe.llm.kernels.words import bounded_batches, from_bytes, to_bytes
from rentframe.runtime import (
    passing_folder,
    estimate_source_bytes,
    materialise_as_table,
    unique_name,
)

SHARD_BYTES = 6 << 20
SHARDS_PER_SECTION = 2
BUCKET_SYMBOLS = 1 << 18
BLOCK_SYMBOLS = 1 << 16
MERGE_BYTES = 1 << 20
CROWDED_DOCUMENTS = 4096
CROWDED_SPELLINGS = 4096
STORED_BYTES_PER_TASK = 64 << 20

# Pre-aggregate hot anchors' windows if their shuffle size would exceed this fraction of the corpus.
PREAGGREGATION_THRESHOLD = 0.25

_ROW_BYTES = 64
_WINDOWS_PER_SECTION = 1 << 20
_KEY_COUNTS_SCHEMA = """section bigint, shard bigint, tags array<int>, documents array<int>,
    spellings array<int>, pages array<short>"""
_ROUTES_SCHEMA = "shard bigint, section bigint, routes binary, windows array<double>"
_BLOCKS_SCHEMA = "bucket bigint, shard bigint, numbers array<int>, doc_ids array<bigint>, content binary"
_REPEATS_SCHEMA = "shard bigint, numbers array<int>, starts array<int>, ends array<int>"


class WindowMatches(NamedTuple):
    """Window occurrences in a bucket's blocks, as a ragged array grouped by distinct window.

    ``stretch`` is an occurrence's span index across all blocks; ``start`` is its offset within it.
    ``byte_owner`` maps each byte of the blocks' content to its span index.
    """

    stretch: np.ndarray
    start: np.ndarray
    offsets: np.ndarray
    byte_owner: np.ndarray


class DuplicateSpans(NamedTuple):
    """Ranges within a shard's distinct spans where every window occurs in an earlier document."""

    number: np.ndarray
    start: np.ndarray
    end: np.ndarray


Encoder = Callable[[list[bytes], np.ndarray], pa.Array]
Matcher = Callable[[pa.Array, int], WindowMatches]
Finisher = Callable[[Shard, CandidateSpans, DuplicateSpans], dict[str, pa.Array]]


class ShardedCorpus:
    """Persisted document shards and the routing table for their anchors."""

    def __init__(self, docs: DataFrame, window_config: WindowConfig):
        self._windowing = window_config
        self._shards = _store_shards(docs)
        corpus_bytes = self._shards.agg(F.sum("size")).first()[0] or 0
        self._sections = (corpus_bytes // (SHARD_BYTES * SHARDS_PER_SECTION) + 1,)
        self._routes = self._route_anchors()
        n_windows, n_shared, n_hot, n_hot_variants = (
            _summarise_routes(self._routes) * window_config.reach / 2
        )
        if n_hot_variants * window_config.window > PREAGGREGATION_THRESHOLD * n_windows:
            self._sections += (int(n_hot) // _WINDOWS_PER_SECTION + 1,)
            window_routes = self._route_crowded_windows()
            self._routes = self._routes.union(window_routes)
            n_hot = _summarise_routes(window_routes)[1:3].sum()
        self._buckets = (
            int(n_shared + n_hot * window_config.window) // BUCKET_SYMBOLS + 1
        )

    def deal(self, encode: Encoder) -> DataFrame:
        """Partition candidate spans into blocks, each with one source shard and one target bucket.

        ``encode(span_texts, offsets)`` encodes each group of span texts as the content of a block.
        """
        window_config = self._windowing
        section_counts = self._sections
        n_buckets = self._buckets

        def build_blocks(rows: pa.Table, routes: pa.Table) -> pa.Table:
            shard = Shard(rows, window_config)
            distinct_spans = shard.candidates(
                section_counts, _routes_in_key_order(routes)
            ).distinct
            span_ids = stable_argsort(distinct_spans.route % n_buckets).astype(np.int32)
            sizes = (distinct_spans.end - distinct_spans.start)[span_ids]
            tables = []
            for chunk in list(bounded_slices(sizes, BLOCK_SYMBOLS)) or [slice(0)]:
                spans = distinct_spans.take(span_ids[chunk])
                bucket_ids = (spans.route % n_buckets).astype(np.int64)
                offsets = run_offsets(bucket_ids)
                columns = {
                    "bucket": bucket_ids[offsets[:-1]],
                    "shard": pa.repeat(rows["shard"][0], len(offsets) - 1),
                    "numbers": ragged_to_arrow(span_ids[chunk], offsets),
                    "doc_ids": ragged_to_arrow(spans.doc_id, offsets),
                    "content": encode(shard.spell(spans.start, spans.end), offsets),
                }
                tables.append(pa.table(columns))
            return pa.concat_tables(tables)

        return (
            self._texts()
            .cogroup(self._routes.groupBy("shard"))
            .applyInArrow(build_blocks, _BLOCKS_SCHEMA)
        )

    def compare(self, blocks: DataFrame, match: Matcher) -> DataFrame:
        """Find duplicate spans per bucket, using ``match(content, window)`` to group equal windows.

        Each bucket is read in size-bounded batches. Only spans that contain the first occurrence
        of a window are carried over for comparison with the next batch.
        """
        window_size = self._windowing.window

        def find_duplicates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tune_allocator()
            carryover = []
            for batch in bounded_batches(batches, MERGE_BYTES, "content"):
                batch = pa.concat_batches([*carryover, batch])
                matches = match(batch["content"], window_size)
                doc_ids = arrow_to_ragged(batch["doc_ids"])[0][matches.stretch]
                min_doc_ids = np.minimum.reduceat(doc_ids, matches.offsets[:-1])
                is_duplicate = doc_ids > np.repeat(
                    min_doc_ids, np.diff(matches.offsets)
                )
                yield _build_duplicate_spans(
                    batch,
                    matches.stretch[is_duplicate],
                    matches.start[is_duplicate],
                    window_size,
                )
                carryover = [
                    _filter_blocks(
                        batch, matches.stretch[~is_duplicate], matches.byte_owner
                    )
                ]

        return blocks.groupBy("bucket").applyInArrow(find_duplicates, _REPEATS_SCHEMA)

    def finish(
        self, duplicates: DataFrame, finalize: Finisher, columns: str
    ) -> DataFrame:
        """Return each document's ``doc_id``, ``rest`` and the columns computed by ``finalize``."""
        window_config = self._windowing
        section_counts = self._sections

        def finalize_shard(rows: pa.Table, shard_metadata: pa.Table) -> pa.Table:
            shard = Shard(rows, window_config)
            candidates = shard.candidates(
                section_counts, _routes_in_key_order(shard_metadata)
            )
            shard_metadata = shard_metadata.filter(shard_metadata["numbers"].is_valid())
            span_fields = (
                arrow_to_ragged(shard_metadata[name])[0]
                for name in ("numbers", "starts", "ends")
            )
            results = finalize(shard, candidates, DuplicateSpans(*span_fields))
            return pa.table(
                {"doc_id": shard.rows["doc_id"], "rest": shard.rows["rest"], **results}
            )

        passthrough_schema = self._shards.select("doc_id", "rest").schema
        schema = StructType([*passthrough_schema, *StructType.fromDDL(columns)])
        shard_metadata = self._routes.unionByName(
            duplicates, allowMissingColumns=True
        ).groupBy("shard")
        return (
            self._shards.groupBy("shard")
            .cogroup(shard_metadata)
            .applyInArrow(finalize_shard, schema)
        )

    def _texts(self) -> GroupedData:
        return self._shards.select("shard", "doc_id", "text").groupBy("shard")

    def _route_anchors(self) -> DataFrame:
        window_config, [n_sections] = self._windowing, self._sections

        def count_anchors(rows: pa.Table) -> pa.Table:
            return _split_counts_by_section(
                Shard(rows, window_config).anchors(n_sections), rows["shard"][0], 0
            )

        return _build_routes(
            self._texts().applyInArrow(count_anchors, _KEY_COUNTS_SCHEMA)
        )

    def _route_crowded_windows(self) -> DataFrame:
        """Route hot anchors' windows, numbering their sections to sort after the anchor routes."""
        window_config = self._windowing
        section_counts = self._sections

        def count_windows(rows: pa.Table, routes: pa.Table) -> pa.Table:
            key_stats = Shard(rows, window_config).crowded_windows(
                section_counts, _routes_in_key_order(routes)
            )
            return _split_counts_by_section(
                key_stats, rows["shard"][0], section_counts[0]
            )

        shards = self._texts().cogroup(self._routes.groupBy("shard"))
        return _build_routes(shards.applyInArrow(count_windows, _KEY_COUNTS_SCHEMA))


def _split_counts_by_section(
    key_stats: RoutingKeyStats, shard: pa.Scalar, first_section: int
) -> pa.Table:
    section_ids = (key_stats.keys >> 32).astype(np.int64)
    offsets = run_offsets(section_ids)
    columns = {
        "section": first_section + section_ids[offsets[:-1]],
        "shard": pa.repeat(shard, len(offsets) - 1),
        "tags": ragged_to_arrow(key_stats.keys.astype(np.int32), offsets),
        "documents": ragged_to_arrow(key_stats.documents.astype(np.int32), offsets),
        "spellings": ragged_to_arrow(key_stats.spellings.astype(np.int32), offsets),
        "pages": ragged_to_arrow(key_stats.pages.astype(np.int16), offsets),
    }
    return pa.table(columns)


def _build_routes(key_counts: DataFrame) -> DataFrame:
    """Aggregate each key's counts and assign its route, grouping by section (hash range)."""

    def assign_routes(section: pa.Table) -> pa.Table:
        section = section.sort_by("shard")
        tags, offsets = arrow_to_ragged(section["tags"])
        key_codes, first_idx = factorize_keys(tags.view(np.uint32))
        doc_counts, variant_counts = (
            np.bincount(key_codes, arrow_to_ragged(section[name])[0])
            for name in ("documents", "spellings")
        )
        first_shard = np.repeat(
            section["shard"].to_numpy().view(np.uint64), np.diff(offsets)
        )[first_idx]
        first_page = arrow_to_ragged(section["pages"])[0].view(np.uint16)[first_idx]
        page_hash = (
            mix_hashes(mix_hashes(first_shard) + first_page)
            .astype(np.uint32)
            .clip(CROWDED + 1)
        )
        exceeds_limit = (doc_counts > CROWDED_DOCUMENTS) | (
            variant_counts > CROWDED_SPELLINGS
        )
        routes = np.select(
            [doc_counts == 1, exceeds_limit], np.uint32([UNIQUE, CROWDED]), page_hash
        )
        occurrences = np.maximum(doc_counts, variant_counts)
        is_hot = routes == CROWDED
        metrics = (
            occurrences,
            occurrences[routes > CROWDED],
            occurrences[is_hot],
            variant_counts[is_hot],
        )
        sums = [metric.sum() for metric in metrics]
        columns = {
            "shard": section["shard"],
            "section": section["section"],
            "routes": from_bytes(routes[key_codes], offsets * routes.itemsize),
            "windows": pa.repeat(np.divide(sums, len(section)).tolist(), len(section)),
        }
        return pa.table(columns)

    return materialise_as_table(
        key_counts.groupBy("section").applyInArrow(assign_routes, _ROUTES_SCHEMA)
    )


def _summarise_routes(routes: DataFrame) -> np.ndarray:
    """Return occurrence counts for all, shared and hot keys, and the hot keys' variant count."""
    sum_exprs = (f"coalesce(sum(windows[{idx}]), 0)" for idx in range(4))
    return np.array(routes.selectExpr(*sum_exprs).first())


def restore_document_columns(docs: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Restore the original document columns on deduplicated rows, keeping the updated ``text``."""
    source_columns = [
        "text" if name == "text" else f"rest.c{idx}"
        for idx, name in enumerate(docs.columns)
    ]
    return deduplicated.select(source_columns).toDF(*docs.columns)


def _store_shards(docs: DataFrame) -> DataFrame:
    """Split input partitions into shards and write them to a bucketed table without a shuffle."""
    spark = docs.sparkSession
    passthrough_columns = [
        F.expr(f"{name_sql(name)} AS c{idx}")
        for idx, name in enumerate(docs.columns)
        if name != "text"
    ]
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8("text").alias("text"),
        F.struct(*passthrough_columns).alias("rest"),
        F.expr(f"coalesce(octet_length(text), 0) + {_ROW_BYTES}L AS size"),
    )

    def assign_shard_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        byte_offset = 0
        for batch in batches:
            offsets = byte_offset + lengths_to_offsets(batch["size"].to_numpy())
            byte_offset = offsets[-1]
            yield batch.append_column(
                "shard", partition_id << 32 | offsets[:-1] // SHARD_BYTES
            )

    name = unique_name("shards")
    (
        rows.mapInArrow(
            assign_shard_ids, StructType([*rows.schema]).add("shard", "long")
        )
        .write.bucketBy(_estimate_task_count(docs), "shard")
        .saveAsTable(
            name, "parquet", path=passing_folder(spark, "shards"), compression="zstd"
        )
    )
    shards = spark.table(name)
    # The DataFrame retains the file list and bucket spec, so the catalog entry can be dropped now.
    spark.sql(f"DROP TABLE {name}")
    return shards


def _estimate_task_count(docs: DataFrame) -> int:
    """Estimate tasks from input size, clamped between the shuffle partitions and ``maxBuckets``."""
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    min_tasks, max_tasks = (int(docs.sparkSession.conf.get(key)) for key in conf_keys)
    return min(
        max(estimate_source_bytes(docs) // STORED_BYTES_PER_TASK, min_tasks), max_tasks
    )


def _routes_in_key_order(shard_metadata: pa.Table) -> np.ndarray:
    routes = shard_metadata.select(["section", "routes"]).sort_by("section")["routes"]
    return to_bytes(routes)[0].view(np.uint32)


def _build_duplicate_spans(
    blocks: pa.RecordBatch, span_idx: np.ndarray, start: np.ndarray, window_size: int
) -> pa.RecordBatch:
    """Merge consecutive duplicate windows into spans, keyed by their source shard."""
    positions = np.sort(span_idx.astype(np.int64) << 32 | start)
    runs = run_offsets(positions - np.arange(len(positions)))
    first = positions[runs[:-1]]
    last = positions[runs[1:] - 1]
    span_ids, span_offsets = arrow_to_ragged(blocks["numbers"])
    block_idx = lengths_to_parent_indices(np.diff(span_offsets))[first >> 32]
    offsets = run_offsets(block_idx)
    columns = {
        "shard": blocks["shard"].take(block_idx[offsets[:-1]]),
        "numbers": ragged_to_arrow(span_ids[first >> 32], offsets),
        "starts": ragged_to_arrow(first.astype(np.int32), offsets),
        "ends": ragged_to_arrow(last.astype(np.int32) + window_size, offsets),
    }
    return pa.record_batch(columns)


def _filter_blocks(
    blocks: pa.RecordBatch, span_idx: np.ndarray, byte_to_span: np.ndarray
) -> pa.RecordBatch:
    """Keep only the given spans in each block and drop empty blocks."""
    span_ids, span_offsets = arrow_to_ragged(blocks["numbers"])
    content, byte_offsets = to_bytes(blocks["content"])
    keep_mask = np.zeros(len(span_ids), bool)
    keep_mask[span_idx] = True
    span_offsets = lengths_to_offsets(keep_mask)[span_offsets]
    byte_idx = np.flatnonzero(keep_mask[byte_to_span])
    columns = [
        blocks["bucket"],
        blocks["shard"],
        ragged_to_arrow(span_ids[keep_mask], span_offsets),
        ragged_to_arrow(arrow_to_ragged(blocks["doc_ids"])[0][keep_mask], span_offsets),
        from_bytes(content[byte_idx], np.searchsorted(byte_idx, byte_offsets)),
    ]
    return pa.record_batch(columns, blocks.schema).filter(np.diff(span_offsets) > 0)
