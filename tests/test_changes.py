"""Test that change table compaction limits folder count and loses no data, even if interrupted."""

import random
from dataclasses import replace
from functools import partial

import pytest

from rentframe import schemas
from rentframe.sources import changes
from rentframe.sources.changes import ChangeTable
from rentframe.sources.tables import read_latest_manifest, read_merged
from rentframe.sources.versions import expire_merged
from rentframe.streaming import jobs
from rentframe.streaming.replay import land_parquet, replay
from rentframe.streaming.setup import StreamConfig
from tests.support import make_raw_lease, table

SCHEMA = "name string, revision int"


@pytest.fixture
def names(spark, tmp_path):
    return ChangeTable(spark, str(tmp_path), SCHEMA, ["name"], ["revision"], fan_in=2)


def count_runs(change_table):
    return len(read_latest_manifest(change_table.spark, change_table.folder).parts)


def test_compaction_leaves_one_run_per_set_bit_of_batch_count(spark, names, tmp_path):
    rng, latest = random.Random(1), {}
    for batch_count in range(1, 8):
        changed_keys = rng.sample([None, "", *"abc"], batch_count % 4)
        rows = [(name, rng.randrange(99)) for name in changed_keys]
        names.append(table(spark, SCHEMA, rows * 2))
        latest |= {name: max(revision, latest.get(name, 0)) for name, revision in rows}
        assert count_runs(names) == batch_count.bit_count()
    expire_merged(spark, names.folder, keep=1)
    assert len(list(tmp_path.glob("versions/*"))) == 3
    assert sorted(map(tuple, names.read().collect()), key=str) == sorted(
        latest.items(), key=str
    )


def test_interrupted_compaction_preserves_data_and_recovers_on_retry(
    spark, names, monkeypatch
):
    original_publish = changes.publish_manifest

    def interrupt_compaction(session, folder, manifest):
        if manifest.number == 3:
            raise KeyboardInterrupt
        original_publish(session, folder, manifest)

    names.append(table(spark, SCHEMA, [("a", 1), ("b", 1)]))
    batch_df = table(spark, SCHEMA, [("a", 2)])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(changes, "publish_manifest", interrupt_compaction)
        names.append(batch_df)
    assert (sorted(names.read().collect()), count_runs(names)) == (
        [("a", 2), ("b", 1)],
        2,
    )
    names.append(batch_df)
    assert (sorted(names.read().collect()), count_runs(names)) == (
        [("a", 2), ("b", 1)],
        1,
    )


def test_append_includes_existing_batch_partitions(spark, names):
    assert names.read().collect() == []
    table(spark, SCHEMA, [("a", 3), ("b", 1)]).write.parquet(f"{names.folder}/batch=0")
    names.append(table(spark, SCHEMA, [("a", 2), ("b", 2)]))
    assert sorted(names.read().collect()) == [("a", 3), ("b", 2)]
    with pytest.raises(ValueError, match="at least two"):
        replace(names, fan_in=1)


def make_expiring_config(tmp_path):
    folders = (str(tmp_path / name) for name in ("inbox", "table", "work"))
    return StreamConfig(*folders, state_partitions=2, keep_versions=1)


def test_bus_stop_stream_expires_compacted_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "ChangeTable", partial(ChangeTable, fan_in=2))
    stop_rows = [
        (9, "a", 1.0, 2.0),
        (8, "b", 3.0, 4.0),
        (2, "a", None, None),
        (5, "a", 5.0, 6.0),
    ]
    batches = [table(spark, schemas.RAW_STOPS, [row]).coalesce(1) for row in stop_rows]
    config = make_expiring_config(tmp_path)
    replay(batches, land_parquet, partial(jobs.track_first_stops, spark), config)
    actual = jobs.read_first_stops(spark, config.table_folder).collect()
    assert sorted(actual) == [(2, "a", None, None, 3), (8, "b", 3, 4, 1)]
    assert len(list(tmp_path.glob("table/versions/*"))) == 1


def test_streaming_merge_expires_superseded_versions(spark, tmp_path):
    batches = [
        table(spark, schemas.RAW_LEASES, [make_raw_lease(n)]).coalesce(1)
        for n in (1, 2)
    ]
    config = make_expiring_config(tmp_path)
    replay(batches, land_parquet, partial(jobs.track_district_rents, spark), config)
    [month] = read_merged(spark, config.table_folder, jobs.DISTRICT_MONTHS).collect()
    assert month.leases == 2 and len(list(tmp_path.glob("table/versions/*"))) == 1
