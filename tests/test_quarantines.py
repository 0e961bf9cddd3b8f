"""Each job quarantines exactly the documents and records that fail validation."""

import csv
import io
from datetime import date

import pytest

from rentframe.queries import leases, publishing, streams, transit
from tests import plain_feeds as plain
from tests.support import (
    assert_same_rows,
    group_rows,
    select_columns,
    read_sample_table,
)

POSITION_COLUMNS = ("doc_id", "project_pos", "lease_pos")
AUGUST_RUN_DATE = date(2024, 8, 20)


def expected_invalid_documents(data_dir, feed, row_filter=lambda row: True):
    if feed == "stop_feed":
        rows = [
            row
            for row in read_sample_table(data_dir, feed)
            if plain.parse_stops(row["body"]) is None
        ]
        verdicts = {
            row["doc_id"]: "malformed" if row["body"] else "empty" for row in rows
        }
    else:
        rows = filter(row_filter, read_sample_table(data_dir, feed))
        verdicts = {row["doc_id"]: plain.classify_response(row)[0] for row in rows}
    return [
        {"doc_id": doc_id, "verdict": verdict}
        for doc_id, verdict in verdicts.items()
        if verdict != "sound"
    ]


def filter_invalid_rows(rows, clean=plain.cleaned):
    return [row for row in rows if not clean(row)]


def count_invalid_quartiles(documents):
    projects = (project for document in documents for project in document["projects"])
    entry_count = sum(len(project.get("rentalMedian") or []) for project in projects)
    return entry_count - len(plain.flatten_valid_quartiles(documents))


def assert_quarantine_matches(quarantined, expected):
    assert_same_rows(
        select_columns(quarantined, *expected[0]) if expected else quarantined, expected
    )


@pytest.mark.parametrize(
    ("query", "folder", "feed"),
    [
        (publishing.export_bus_stops, "quarantine/stop_documents", "stop_feed"),
        (transit.bus_stop_table, "quarantine/stop_documents", "stop_feed"),
        (publishing.export_merged_leases, "quarantine/median_documents", "median_feed"),
        (publishing.build_bi_table, "quarantine/median_documents", "median_feed"),
        (publishing.merge_refetched_leases, "quarantine/lease_documents", "lease_feed"),
        (
            publishing.upsert_quartile_history,
            "quarantine/median_documents",
            "median_feed",
        ),
        (
            publishing.publish_warehouse,
            f"runs/{AUGUST_RUN_DATE}/quarantine/stop_documents",
            "stop_feed",
        ),
        (
            streams.stream_lease_ingest,
            "stream/quarantine/lease_documents",
            "lease_feed",
        ),
        (
            streams.stream_current_leases,
            "stream/quarantine/lease_documents",
            "lease_feed",
        ),
    ],
)
def test_quarantines_invalid_documents(written, data_dir, query, folder, feed):
    assert_quarantine_matches(
        written(query, folder), expected_invalid_documents(data_dir, feed)
    )


@pytest.mark.parametrize(
    ("query", "folder"),
    [
        (leases.clean_leases, "quarantine/leases"),
        (leases.rejected_lease_fields, "quarantine/leases"),
        (streams.stream_enrich_leases, "stream/quarantine/leases"),
    ],
)
def test_quarantines_unparseable_raw_leases(written, data_dir, query, folder):
    assert_quarantine_matches(
        written(query, folder),
        filter_invalid_rows(read_sample_table(data_dir, "raw_leases")),
    )


@pytest.mark.parametrize(
    ("query", "clean"),
    [
        (publishing.export_merged_leases, plain.with_numbers),
        (publishing.build_bi_table, plain.cleaned),
    ],
)
def test_exports_quarantine_invalid_input_for_exported_quarters(
    written, data_dir, query, clean
):
    median_documents = plain.get_latest_documents(
        plain.read_valid_documents(data_dir, "median_feed")
    )
    periods = {
        entry["ref_period"] for entry in plain.flatten_valid_quartiles(median_documents)
    }

    def in_exported_period(document):
        return document["ref_period"] in periods

    documents = filter(
        in_exported_period,
        plain.get_latest_documents(plain.read_valid_documents(data_dir, "lease_feed")),
    )
    assert_quarantine_matches(
        written(query, "quarantine/leases"),
        filter_invalid_rows(plain.flatten_leases(documents), clean),
    )
    expected = expected_invalid_documents(data_dir, "lease_feed", in_exported_period)
    assert_quarantine_matches(written(query, "quarantine/lease_documents"), expected)
    assert len(written(query, "quarantine/quartiles")) == count_invalid_quartiles(
        median_documents
    )


@pytest.mark.parametrize(
    ("query", "folder", "day"),
    [
        (publishing.refresh_median_rentals, "quarantine", date(2024, 5, 1)),
        (
            publishing.publish_warehouse,
            f"runs/{AUGUST_RUN_DATE}/quarantine",
            AUGUST_RUN_DATE,
        ),
    ],
)
def test_quartile_refresh_quarantines_invalid_input(
    written, data_dir, query, folder, day
):
    expected = expected_invalid_documents(
        data_dir, "median_feed", lambda row: row["fetched_at"].date() <= day
    )
    assert_quarantine_matches(written(query, f"{folder}/median_documents"), expected)
    documents = plain.get_latest_documents(
        plain.read_valid_documents(data_dir, "median_feed"), day
    )
    assert len(written(query, f"{folder}/quartiles")) == count_invalid_quartiles(
        documents
    )


def test_merges_and_streams_quarantine_invalid_records(written, data_dir):
    documents = plain.read_valid_documents(data_dir, "lease_feed")
    all_invalid = filter_invalid_rows(plain.flatten_leases(documents))
    latest_invalid = filter_invalid_rows(
        plain.flatten_leases(plain.get_latest_documents(documents))
    )
    assert_quarantine_matches(
        written(streams.stream_lease_ingest, "stream/quarantine/leases"), all_invalid
    )
    for quarantined in (
        written(publishing.merge_refetched_leases, "quarantine/leases"),
        written(streams.stream_current_leases, "stream/quarantine/leases"),
    ):
        required_keys, actual_keys, allowed_keys = (
            set(group_rows(rows, *POSITION_COLUMNS))
            for rows in (latest_invalid, quarantined, all_invalid)
        )
        assert required_keys <= actual_keys <= allowed_keys
    entries = written(publishing.upsert_quartile_history, "quarantine/quartiles")
    assert len(entries) == count_invalid_quartiles(
        plain.read_valid_documents(data_dir, "median_feed")
    )
