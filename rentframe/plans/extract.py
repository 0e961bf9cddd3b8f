"""Extraction steps shared by batch and streaming jobs to parse responses into typed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rentframe.operators.cleaning import screen_leases
from rentframe.operators.rows import ValidationResult
from rentframe.runtime import materialise
from rentframe.sources import json_feeds, stop_list
from rentframe.sources.json_feeds import (
    LEASE_FEED,
    MEDIAN_FEED,
    Feed,
    validate_documents,
)


class ExtractResult(NamedTuple):
    """Valid rows for downstream processing, and rejected rows to quarantine, keyed by name."""

    rows: DataFrame
    rejected: dict[str, DataFrame]


def parse_all_documents(responses: DataFrame, feed: Feed) -> ValidationResult:
    """Parse each distinct document once and split the results into valid and invalid."""
    return validate_documents(
        materialise(json_feeds.classify_documents(responses, feed))
    )


def parse_latest_documents(responses: DataFrame, feed: Feed) -> ValidationResult:
    """Like ``parse_all_documents``, but accept only the latest valid fetch of each snapshot."""
    return validate_documents(
        materialise(json_feeds.classify_latest_documents(responses, feed))
    )


def extract_leases(
    documents: ValidationResult,
    validator: Callable[[DataFrame], ValidationResult] = screen_leases,
    carry: Sequence[str] = (),
) -> ExtractResult:
    """Flatten lease documents, then cast and validate the leases with ``validator``."""
    valid, invalid = validator(json_feeds.flatten_leases(documents.accepted, carry))
    return ExtractResult(
        valid, {"lease_documents": documents.rejected, "leases": invalid}
    )


def extract_quartiles(
    documents: ValidationResult, carry: Sequence[str] = ()
) -> ExtractResult:
    """Flatten quartile documents, then cast and validate their entries."""
    records = json_feeds.flatten_quartiles(documents.accepted, carry)
    valid, invalid = json_feeds.validate_quartiles(records)
    return ExtractResult(
        valid, {"median_documents": documents.rejected, "quartiles": invalid}
    )


def current_leases(
    responses: DataFrame,
    validator: Callable[[DataFrame], ValidationResult] = screen_leases,
) -> ExtractResult:
    """Return the valid leases from the latest valid fetch of each quarter and slice."""
    return extract_leases(parse_latest_documents(responses, LEASE_FEED), validator)


def current_quartiles(responses: DataFrame) -> ExtractResult:
    """Return the valid quartile entries from the latest valid fetch of each slice."""
    entries, rejected = extract_quartiles(
        parse_latest_documents(responses, MEDIAN_FEED)
    )
    return ExtractResult(entries.drop("doc_id", "project_pos", "entry_pos"), rejected)


def listed_stops(files: DataFrame) -> ExtractResult:
    """Return all stop records from the valid XML files, with fields as strings."""
    valid, invalid = validate_documents(
        materialise(stop_list.classify_stop_documents(files)), "stops"
    )
    return ExtractResult(stop_list.stop_records(valid), {"stop_documents": invalid})


def current_stops(files: DataFrame) -> ExtractResult:
    """Return stop locations from the valid XML files, deduplicated by stop name."""
    raw_stops, rejected = listed_stops(files)
    return ExtractResult(stop_list.distinct_stops(raw_stops), rejected)
