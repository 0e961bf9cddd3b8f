"""List and expire versions of tables written by ``replace_table`` and ``merge_into``.

Expiry runs as a series of small steps, each of which leaves the table consistent. Steps are planned
from the current state, so a rerun completes an interrupted expiry and further runs are no-ops.

A version is dropped from the catalog before its files are removed. Only folders written by this
application are deleted. Folders from earlier runs get an empty ``_EXPIRED`` marker file and are
reported as 'released', leaving deletion to their owner or the storage retention policy.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rentframe.runtime import (
    discard_scratch,
    is_own,
    list_folder,
    path_exists,
    create_small_dataframe,
    touch,
)
from rentframe.sources.tables import VersionedTable, read_manifests, get_view_definition

log = logging.getLogger(__name__)

EXPIRED_MARKER = "_EXPIRED"
DROPPED = "dropped"
DELETED = "deleted"
RELEASED = "released"


class Version(NamedTuple):
    """A stored table version. Unreadable versions are orphans of an interrupted load or expiry."""

    table: str
    label: str
    folder: str
    is_readable: bool
    is_current: bool


class ExpiryStep(NamedTuple):
    """A catalog entry or folder to expire, the outcome to report, and the callable to execute."""

    target: str
    outcome: str
    take: Callable[[], object]


def stored_versions(spark: SparkSession, table: str) -> list[Version]:
    """List the unexpired versions of a table written by ``replace_table``, oldest first."""
    versioned_table = VersionedTable.named(spark, table)
    view_sql = get_view_definition(spark, versioned_table.view)
    return [
        Version(
            full_name,
            versioned_table.label_of(name),
            folder,
            spark.catalog.tableExists(full_name),
            name in view_sql,
        )
        for name in versioned_table.version_names(spark)
        for full_name, folder in [
            (f"{versioned_table.database}.{name}", f"{versioned_table.folder}/{name}")
        ]
        if not path_exists(spark, f"{folder}/{EXPIRED_MARKER}")
    ]


def list_versions(spark: SparkSession, table: str) -> DataFrame:
    """Return a DataFrame of a published table's stored versions, with the name to query each by."""
    schema = "table string, label string, folder string, is_readable boolean, is_current boolean"
    return create_small_dataframe(spark, stored_versions(spark, table), schema)


def plan_expiry(spark: SparkSession, table: str, keep: int) -> list[ExpiryStep]:
    """Return the steps that ``expire_versions`` would execute (a dry run)."""
    _validate_retention(keep)
    versions = stored_versions(spark, table)
    current_index = next(
        (index for index, version in enumerate(versions) if version.is_current), 0
    )
    retained = [
        version for version in versions[: current_index + 1] if version.is_readable
    ][-keep:]
    expired = [
        version for version in versions[:current_index] if version not in retained
    ]
    view_definitions = (
        _collect_view_definitions(spark, VersionedTable.named(spark, table).database)
        if expired
        else ""
    )
    steps = []
    for version in expired:
        if version.table.rpartition(".")[2] not in view_definitions:
            if version.is_readable:
                drop_table = partial(spark.sql, f"DROP TABLE IF EXISTS {version.table}")
                steps.append(ExpiryStep(version.table, DROPPED, drop_table))
            steps.append(_build_release_step(spark, version.folder))
    return steps


def expire_versions(spark: SparkSession, table: str, keep: int) -> DataFrame:
    """Expire all but the latest ``keep`` versions of a published table and return the actions taken.

    Retention counts back from the current version. Newer versions, such as an in-progress load,
    are retained, as are versions referenced by another view in the same database.
    """
    return _execute_steps(spark, plan_expiry(spark, table, keep))


def expire_merged(spark: SparkSession, table_folder: str, keep: int) -> DataFrame:
    """Expire a merged table's version folders that its latest ``keep`` manifests don't reference."""
    _validate_retention(keep)
    manifests = read_manifests(spark, table_folder, keep)
    referenced_folders = {
        path.rpartition("/")[0]
        for manifest in manifests
        for path in manifest.parts.values()
    }
    current_version = manifests[-1].number if manifests else 0
    unreferenced_folders = (
        f"{table_folder}/versions/{name}"
        for name in list_folder(spark, f"{table_folder}/versions")
        if f"versions/{name}" not in referenced_folders
        and int(name.partition("_")[0]) <= current_version
    )
    to_expire = [
        folder
        for folder in unreferenced_folders
        if not path_exists(spark, f"{folder}/{EXPIRED_MARKER}")
    ]
    return _execute_steps(
        spark, (_build_release_step(spark, folder) for folder in to_expire)
    )


def _validate_retention(keep: int) -> None:
    if keep < 1:
        raise ValueError("at least one version must be kept")


def _collect_view_definitions(spark: SparkSession, database: str) -> str:
    views = spark.sql(f"SHOW VIEWS IN {database}").collect()
    view_names = (
        f"{database}.{view.viewName}" for view in views if not view.isTemporary
    )
    return " ".join(get_view_definition(spark, name) for name in view_names)


def _build_release_step(spark: SparkSession, folder: str) -> ExpiryStep:
    if is_own(folder):
        return ExpiryStep(folder, DELETED, partial(discard_scratch, spark, folder))
    return ExpiryStep(
        folder, RELEASED, partial(touch, spark, f"{folder}/{EXPIRED_MARKER}")
    )


def _execute_steps(spark: SparkSession, steps: Iterable[ExpiryStep]) -> DataFrame:
    results = []
    for target, outcome, action in steps:
        action()
        log.info("%s %s", outcome, target)
        results.append((target, outcome))
    return create_small_dataframe(spark, results, "target string, outcome string")
