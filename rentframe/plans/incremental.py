"""Merge batches of responses into tables, rewriting only the quarters in each batch.

The latest fetch takes precedence regardless of arrival time, so merges are idempotent and
independent of batch boundaries and order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe import schemas
from rentframe.functions.quarters import quarter_partition
from rentframe.operators.quartiles import PROJECT_QUARTER
from rentframe.operators.rows import (
    prepend_literal_columns,
    last_per_key,
    union_batches,
)
from rentframe.plans.extract import (
    ExtractResult,
    parse_all_documents,
    extract_leases,
    extract_quartiles,
    parse_latest_documents,
)
from rentframe.runtime import materialise, run_concurrently
from rentframe.sources.json_feeds import FETCH_ORDER, LEASE_FEED, MEDIAN_FEED
from rentframe.sources.quarantine import quarantine
from rentframe.sources.tables import Resolver, merge_into, read_merged

MERGED_LEASES = f"{schemas.FEED_POSITION}, slice_id bigint, {schemas.CLEAN_LEASE}"
LEASE_TOTALS = "ref_period string, slice_id bigint, doc_id bigint, leases bigint, total_rent double"
QUARTILE_HISTORY = (
    "project string, street string, district string, x double, y double, ref_period string, "
    f"{schemas.QUARTILE_FIELDS}, doc_id bigint"
)

# Each quarter's leases are partitioned into buckets of consecutive slices, so refetching one slice
# doesn't rewrite a large market's whole quarter. Changing these requires a table rebuild.
SLICES_PER_BUCKET = 1024
NUM_BUCKETS = 256


def _quarter_partition_key() -> Column:
    return quarter_partition(F.col("ref_period"))


def _quarter_bucket_partition_key() -> Column:
    bucket = F.expr(f"pmod(slice_id div {SLICES_PER_BUCKET}, {NUM_BUCKETS})")
    return F.concat_ws("_", _quarter_partition_key(), bucket.cast("string"))


def _merge_updates(
    updates: ExtractResult,
    partition_key: Column,
    resolver: Resolver,
    table_folder: str,
    quarantine_folder: str,
    batch: int,
) -> None:
    run_concurrently(
        updates.rows.sparkSession,
        lambda: quarantine(quarantine_folder, batch, **updates.rejected),
        lambda: merge_into(
            table_folder, materialise(updates.rows), partition_key, resolver
        ),
    )


def merge_lease_batch(
    responses: DataFrame, table_folder: str, quarantine_folder: str, batch: int
) -> None:
    """Replace the stored leases of each quarter and slice for which the batch has a newer fetch.

    The table also stores one marker row per document, with a null ``lease_pos``. This lets a
    document with no leases supersede an older one that arrives late or is replayed.
    """
    documents = parse_latest_documents(responses, LEASE_FEED)
    leases, rejected = extract_leases(documents, carry=["slice_id", "fetched_at"])
    markers = documents.accepted.select(*LEASE_FEED.snapshot_key, *FETCH_ORDER)
    updates = ExtractResult(union_batches([leases, markers]), rejected)
    partition_key = _quarter_bucket_partition_key()
    _merge_updates(
        updates,
        partition_key,
        _keep_latest_fetches,
        table_folder,
        quarantine_folder,
        batch,
    )


def _keep_latest_fetches(stored: DataFrame, updates: DataFrame) -> DataFrame:
    combined = union_batches(
        [
            prepend_literal_columns(stored, is_stored=True),
            prepend_literal_columns(updates, is_stored=False),
        ]
    )
    order_by = [*FETCH_ORDER, "is_stored"]
    markers = combined.filter("lease_pos IS NULL").select(
        *LEASE_FEED.snapshot_key, *order_by
    )
    latest_markers = last_per_key(markers, LEASE_FEED.snapshot_key, order_by)
    return combined.join(latest_markers, ["doc_id", "is_stored"], "left_semi").drop(
        "is_stored"
    )


def read_merged_leases(spark: SparkSession, table_folder: str) -> DataFrame:
    """Read leases from a table maintained by ``merge_lease_batch``, excluding marker rows."""
    return read_merged(spark, table_folder, MERGED_LEASES).filter(
        "lease_pos IS NOT NULL"
    )


def merge_lease_totals(
    responses: DataFrame, table_folder: str, quarantine_folder: str, batch: int
) -> None:
    """Upsert the count and total rent of valid leases in the latest fetch per quarter and slice."""
    documents = parse_latest_documents(responses, LEASE_FEED)
    leases, rejected = extract_leases(documents)
    document_totals = leases.groupBy("doc_id").agg(
        F.count("*").alias("leases"), F.sum("rent").alias("total_rent")
    )
    fetches = documents.accepted.select(*LEASE_FEED.snapshot_key, *FETCH_ORDER)
    totals = fetches.join(document_totals, "doc_id", "left").fillna(
        0, ["leases", "total_rent"]
    )

    def keep_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
        return last_per_key(
            union_batches([stored, updates]), LEASE_FEED.snapshot_key, FETCH_ORDER
        )

    _merge_updates(
        ExtractResult(totals, rejected),
        _quarter_partition_key(),
        keep_latest,
        table_folder,
        quarantine_folder,
        batch,
    )


def upsert_quartile_batch(
    responses: DataFrame, table_folder: str, quarantine_folder: str, batch: int
) -> None:
    """Upsert new and revised entries into the quartile history by project and quarter.

    The feed covers only twelve quarters; the history retains those that have aged out.
    """
    entries = extract_quartiles(
        parse_all_documents(responses, MEDIAN_FEED), carry=["fetched_at"]
    )

    def keep_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
        order_by = [*FETCH_ORDER, "project_pos", "entry_pos"]
        return last_per_key(union_batches([stored, updates]), PROJECT_QUARTER, order_by)

    _merge_updates(
        entries,
        _quarter_partition_key(),
        keep_latest,
        table_folder,
        quarantine_folder,
        batch,
    )
