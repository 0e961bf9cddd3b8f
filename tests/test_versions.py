"""Old versions of replaced and merged tables expire, and the tables stay readable throughout."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from rentframe import runtime
from rentframe.queries import publishing
from rentframe.sources import tables, versions
from rentframe.sources.versions import expire_merged, expire_versions, stored_versions
from tests.support import assert_same_rows, group_rows, select_columns, table


@pytest.fixture
def name(spark):
    database = tables.create_scratch_database(spark, "test")
    yield f"{database}.numbers"
    spark.sql(f"DROP DATABASE {database} CASCADE")


def publish_versions(spark, name, *row_counts):
    for row_count in row_counts:
        tables.replace_table(
            spark.range(0, row_count, 1, 1), name, label=f"of_{row_count}"
        )
    return stored_versions(spark, name)


def labels(spark, name):
    return [version.label for version in stored_versions(spark, name)]


def get_version_path(version) -> Path:
    return Path(urlparse(version.folder).path)


def test_expiry_retains_latest_versions_and_unrelated_data(spark, name):
    other_table_versions = publish_versions(spark, f"{name}_v1", 7, 8)
    published = publish_versions(spark, name, 1, 2, 0, 3)
    (notes_dir := get_version_path(published[0]).with_name("notes")).mkdir()
    results = expire_versions(spark, name, keep=2).collect()
    assert [row.outcome for row in results] == ["dropped", "deleted"] * 2
    assert labels(spark, name) == ["of_0", "of_3"]
    assert [spark.table(version.table).count() for version in published[2:]] == [0, 3]
    assert not any(
        get_version_path(v).exists() or spark.catalog.tableExists(v.table)
        for v in published[:2]
    )
    assert (
        notes_dir.exists()
        and stored_versions(spark, f"{name}_v1") == other_table_versions
    )
    assert expire_versions(spark, name, keep=2).isEmpty()
    assert versions.list_versions(spark, name).collect() == published[2:]
    with pytest.raises(ValueError, match="at least one"):
        expire_versions(spark, name, keep=0)


def test_expiry_resumes_after_any_step_or_partial_deletion(spark, name):
    oldest, *_ = publish_versions(spark, name, 1, 2, 3)
    for remaining_steps in range(4, 0, -1):
        steps = versions.plan_expiry(spark, name, keep=1)
        assert len(steps) == remaining_steps
        steps[0].take()
        assert spark.table(name).count() == 3
        if remaining_steps == 4:
            next(get_version_path(oldest).glob("*.parquet")).unlink()
    assert [path.name for path in get_version_path(oldest).parent.iterdir()] == [
        get_version_path(version).name
        for version in stored_versions(spark, name)
        if version.is_current
    ]


def test_failed_load_is_cleaned_up_and_excluded_from_retention_count(spark, name):
    publish_versions(spark, name, 1)
    with pytest.raises(Exception, match="broken"):
        tables.replace_table(
            spark.range(1).filter("assert_true(id < 0, 'broken') IS NULL"), name
        )
    assert expire_versions(spark, name, keep=1).isEmpty()
    publish_versions(spark, name, 2)
    expire_versions(spark, name, keep=2)
    assert labels(spark, name) == ["of_1", "of_2"]


def test_expiry_retains_view_referenced_and_rolled_back_versions(spark, name):
    pinned, _, current, _ = publish_versions(spark, name, 1, 2, 3, 4)
    spark.sql(f"CREATE VIEW {name}_audit AS SELECT id FROM {pinned.table.upper()}")
    spark.sql(f"ALTER VIEW {name} AS SELECT * FROM {current.table}")
    expire_versions(spark, name, keep=1)
    assert labels(spark, name) == ["of_1", "of_3", "of_4"]
    assert expire_versions(spark, f"{name}_never_published", keep=1).isEmpty()


def test_files_from_earlier_run_are_marked_expired_but_not_deleted(
    spark, name, monkeypatch
):
    [earlier] = publish_versions(spark, name, 1)
    monkeypatch.setattr(runtime, "_own_folders", set())
    publish_versions(spark, name, 2)
    results = expire_versions(spark, name, keep=1).collect()
    assert results == [(earlier.table, "dropped"), (earlier.folder, "released")]
    assert (get_version_path(earlier) / "_EXPIRED").exists() and any(
        get_version_path(earlier).glob("*.parquet")
    )
    assert (
        labels(spark, name) == ["of_2"]
        and expire_versions(spark, name, keep=1).isEmpty()
    )


def test_merged_table_retains_versions_referenced_by_latest_manifests(spark, tmp_path):
    for key, value in zip("abbbb", range(5)):
        updates_df = table(spark, "key string, value int", [(key, value)])
        tables.merge_into(str(tmp_path), updates_df, F.col("key"), lambda old, new: new)
    (tmp_path / "versions" / "6_under_way").mkdir()
    for keep, expected_versions in ((2, "1456"), (1, "156"), (1, "156")):
        expire_merged(spark, str(tmp_path), keep)
        assert (
            "".join(sorted(path.name[0] for path in (tmp_path / "versions").iterdir()))
            == expected_versions
        )
    assert sorted(tables.read_merged(spark, str(tmp_path), "value int").collect()) == [
        (0,),
        (4,),
    ]


def test_retained_versions_match_baseline_runs(run):
    columns = "ref_period", "leases", "total_rent", "total_bus_stops"
    baseline_runs = group_rows(run(publishing.refresh_resume_after_stop), "phase")
    april = (publishing.APRIL_RUN, False)
    may = (publishing.MAY_RUN, True)
    actual = group_rows(
        run(publishing.expire_table_versions), "phase", "run_date", "is_current"
    )
    phases = ("keep_two", "stopped", "keep_one")
    assert set(actual) == {("keep_two", *april), *((phase, *may) for phase in phases)}
    for (_, _, is_current), rows in actual.items():
        expected = baseline_runs["resumed" if is_current else "stopped"]
        assert_same_rows(
            select_columns(rows, *columns), select_columns(expected, *columns)
        )
