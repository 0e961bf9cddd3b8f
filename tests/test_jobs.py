"""Tests for refreshes, merges and streaming jobs with reruns, failures and out-of-order input."""

import json
from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from rentframe import schemas
from rentframe.plans import incremental, refresh
from rentframe.sources.landing import land_responses
from rentframe.sources.tables import read_folder, read_merged, create_scratch_database
from rentframe.streaming import jobs
from rentframe.streaming import setup as sinks
from rentframe.streaming.replay import split_into_batches, land_parquet, replay
from rentframe.streaming.setup import StreamConfig
from tests.support import make_lease_response, make_raw_lease, table

STOP_AT_ORIGIN = "<a><busstop><coordinates><lat>1.3667</lat><long>103.8333</long></coordinates></busstop></a>"


def collect_rents(leases_df):
    return sorted(row.rent for row in leases_df.collect())


def test_refresh_resumes_from_completed_stages_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    # The truncated body is synthetic test data.
    responses = [
        make_lease_response(1, [1, 2]),
        make_lease_response(2, [3, 3, "bad"], 2),
        make_lease_response(3, day=3, body="{"),
    ]
    land_responses(
        table(spark, schemas.LEASE_RESPONSES, responses), str(tmp_path / "leases")
    )
    (tmp_path / "stops.xml").write_text(STOP_AT_ORIGIN)
    table_name = f"{create_scratch_database(spark, 'test')}.rental_contracts"
    inputs = str(tmp_path / "leases"), str(tmp_path / "stops.xml")
    run = partial(
        refresh.refresh_rental_contracts, spark, date(2024, 5, 20), *inputs, table_name
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "replace_table", lambda *_: 1 / 0)
        run(str(tmp_path / "run"))
    assert not spark.catalog.tableExists(table_name)
    with monkeypatch.context() as guard:
        guard.setattr(
            refresh, "read_responses", lambda *_: pytest.fail("the stage was redone")
        )
        assert (
            run(str(tmp_path / "run")).select("rent", "num_bus_stops").collect()
            == [(3, 1)] * 2
        )
    assert collect_rents(run(str(tmp_path / "second_run"))) == [3, 3]

    quarantine_dir = tmp_path / "run" / "2024-05-20" / "quarantine"
    assert collect_rents(spark.read.parquet(str(quarantine_dir / "leases"))) == ["bad"]
    rejected_df = spark.read.parquet(str(quarantine_dir / "lease_documents"))
    assert rejected_df.select("body", "verdict").collect() == [("{", "malformed")]


def test_only_newer_valid_response_replaces_stored_leases(spark, tmp_path):
    def merge(*responses):
        responses_df = table(spark, schemas.LEASE_RESPONSES, responses)
        incremental.merge_lease_batch(
            responses_df, str(tmp_path / "table"), str(tmp_path / "rejects"), 0
        )
        return collect_rents(
            incremental.read_merged_leases(spark, str(tmp_path / "table"))
        )

    first_batch = make_lease_response(1, [1, 1], day=5), make_lease_response(
        2, [7], slice_id=1
    )
    assert merge(make_lease_response(0, [9], http_status=500)) == []
    assert merge(*first_batch) == merge(*first_batch) == [1, 1, 7]
    assert merge(make_lease_response(3, [], day=9)) == [7]
    assert merge(
        make_lease_response(4, [4], day=8), make_lease_response(5, [8], slice_id=1)
    ) == [8]


def test_merge_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    def merge(*responses):
        responses_df = table(spark, schemas.LEASE_RESPONSES, responses)
        incremental.merge_lease_batch(
            responses_df, f"{tmp_path}/table", f"{tmp_path}/rejects", 0
        )
        return set(
            incremental.read_merged_leases(spark, f"{tmp_path}/table").inputFiles()
        )

    files_before = merge(
        make_lease_response(1, [1]), make_lease_response(2, [2], slice_id=5000)
    )
    files_after = merge(make_lease_response(3, [3], day=2))
    assert len(files_before & files_after) == 1
    assert collect_rents(
        incremental.read_merged_leases(spark, f"{tmp_path}/table")
    ) == [2, 3]


def test_quartile_upsert_retains_missing_keys_and_applies_null_updates(spark, tmp_path):
    def make_batch(day, *entries):
        body = json.dumps({"Result": [{"x": 1, "y": "2.0", "rentalMedian": entries}]})
        return table(
            spark,
            schemas.MEDIAN_RESPONSES,
            [make_lease_response(day, day=day, body=body)],
        )

    old_df = make_batch(
        1,
        {"refPeriod": "2021Q1", "median": 1},
        {"median": 2},
        {"refPeriod": "", "median": 3},
    )
    new_df = make_batch(
        2, {}, {"refPeriod": "", "median": 4}, {"refPeriod": "", "median": 5}
    )
    for batch_id, batch_df in enumerate([new_df, old_df, new_df]):
        incremental.upsert_quartile_batch(
            batch_df, str(tmp_path / "table"), str(tmp_path / "rejects"), batch_id
        )
    history_df = read_merged(
        spark, str(tmp_path / "table"), "ref_period string, median_psf double"
    )
    assert sorted(history_df.collect(), key=str) == [
        ("", 5),
        ("2021Q1", 1),
        (None, None),
    ]


@pytest.fixture
def setup(tmp_path):
    return StreamConfig(*(str(tmp_path / name) for name in ("inbox", "table", "work")))


def test_batches_cover_every_row_once_in_order(spark):
    ids = [-(2**63), -1, 0, 5, 5, 2**63 - 1]
    batches = split_into_batches(table(spark, "id bigint", zip(ids)), "id")
    assert [row.id for batch_df in batches for row in sorted(batch_df.collect())] == ids


def test_redelivered_document_is_deduplicated_after_restart(spark, setup):
    first = make_lease_response(1, [1, 1])
    second = make_lease_response(2, [2])
    batches = [
        table(spark, schemas.LEASE_RESPONSES, rows)
        for rows in ([first], [second, first])
    ]
    replay(batches, land_responses, partial(jobs.ingest_leases, spark), setup)
    assert collect_rents(
        read_folder(spark, setup.table_folder, jobs.INGESTED_LEASES)
    ) == [1, 1, 2]


def test_most_duplicates_are_dropped_before_stateful_operator(spark, setup):
    duplicates_df = table(
        spark, schemas.LEASE_RESPONSES, [make_lease_response(1, [1])] * 25_000
    )
    land_responses(duplicates_df.coalesce(1), setup.inbox)
    query = jobs.ingest_leases(spark, setup)
    query.awaitTermination()
    assert collect_rents(
        read_folder(spark, setup.table_folder, jobs.INGESTED_LEASES)
    ) == [1]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 100
    )


def test_keeps_earliest_stop_listing_when_it_arrives_late(spark, setup):
    batch_rows = [(5, None, 1.0, 2.0), (6, "", 1.0, 2.0)], [(2, None, None, None)]
    batches = [table(spark, schemas.RAW_STOPS, rows) for rows in batch_rows]
    replay(batches, land_parquet, partial(jobs.track_first_stops, spark), setup)
    actual = jobs.read_first_stops(spark, setup.table_folder).collect()
    assert sorted(actual) == [(2, None, None, None, 2), (6, "", 1, 2, 1)]
    assert spark.read.parquet(f"{setup.table_folder}/versions/2_*/rows").count() == 1


def test_stream_sets_state_partitions_without_changing_caller_conf(
    spark, setup, monkeypatch
):
    caller_session = spark.newSession()
    caller_session.conf.set("spark.sql.shuffle.partitions", "3")
    monkeypatch.setattr(
        caller_session.conf, "set", lambda *_: pytest.fail("a setting was changed")
    )
    land_parquet(table(spark, schemas.RAW_STOPS, [(1, "a", 1.0, 2.0)]), setup.inbox)
    query = jobs.track_first_stops(caller_session, replace(setup, state_partitions=2))
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert (
        setup.stateful_session(caller_session).conf.get("spark.sql.shuffle.partitions")
        == "3"
    )


def test_refresh_and_stream_handle_25_million_character_body(spark, setup, tmp_path):
    response = make_lease_response(1, [1, 2])
    response["body"] = response["body"][:-1] + f', "Remark": "{"x" * 25_000_000}"}}'
    land_responses(table(spark, schemas.LEASE_RESPONSES, [response]), setup.inbox)
    (tmp_path / "stops.xml").write_text(STOP_AT_ORIGIN)
    args = (
        f"{tmp_path}/stops.xml",
        f"{create_scratch_database(spark, 'test')}.leases",
        f"{tmp_path}/run",
    )
    published_df = refresh.refresh_rental_contracts(
        spark, date(2024, 5, 20), setup.inbox, *args
    )
    jobs.ingest_leases(spark, setup).awaitTermination()
    ingested_df = read_folder(spark, setup.table_folder, jobs.INGESTED_LEASES)
    assert collect_rents(published_df) == collect_rents(ingested_df) == [1, 2]


def test_batch_that_fails_after_write_is_not_double_counted(spark, setup, monkeypatch):
    def merge_then_fail(*args, merge=sinks.merge_into):
        merge(*args)
        raise OSError("lost before the batch was committed")

    land_parquet(
        table(spark, schemas.RAW_LEASES, [make_raw_lease(1, rent="10", district=None)]),
        setup.inbox,
    )
    jobs.track_district_rents(spark, setup).awaitTermination()
    land_parquet(
        table(spark, schemas.RAW_LEASES, [make_raw_lease(2, rent="30", district=None)]),
        setup.inbox,
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks, "merge_into", merge_then_fail)
        jobs.track_district_rents(spark, setup).awaitTermination()
    jobs.track_district_rents(spark, setup).awaitTermination()
    actual = read_merged(spark, setup.table_folder, jobs.DISTRICT_MONTHS).collect()
    assert actual == [(None, date(2023, 2, 1), 2, 20, 10, 30)]
