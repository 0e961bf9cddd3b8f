"""Read and write Parquet folders and Spark catalog tables."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentframe import schemas
from rentframe.runtime import (
    glob_last_paths,
    list_folder,
    allocate_folder,
    path_exists,
    publish_text,
    read_text,
    allocate_scratch_folder,
    unique_name,
)

log = logging.getLogger(__name__)

PARTITION_COLUMN = "part"
SESSION_CATALOG = "spark_catalog"

Resolver = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class StorageFormat:
    """Storage format (any Spark data source) and writer options for catalog tables."""

    storage_format: str = "parquet"
    storage_options: Mapping[str, str] | None = None


PARQUET = StorageFormat()


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with the schema declared for that table."""
    return spark.read.schema(schemas.INPUT_TABLES[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_folder(
    spark: SparkSession, folder: str, schema: str | StructType
) -> DataFrame:
    """Read the schema's columns from a Parquet folder; return an empty DataFrame if it is missing."""
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not path_exists(spark, folder):
        return spark.createDataFrame([], parsed_schema).limit(0)
    return (
        spark.read.schema(parsed_schema)
        .parquet(folder)
        .selectExpr(*parsed_schema.names)
    )


def create_scratch_database(spark: SparkSession, purpose: str) -> str:
    """Create a database unique to this run under the shared folder, and return its name."""
    name = unique_name(purpose)
    location = allocate_scratch_folder(spark, purpose).replace("'", r"\'")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


class VersionedTable(NamedTuple):
    """Database and folder of a table's versions, named ``<name>_v<number>_<label>_<suffix>`` in both."""

    database: str
    name: str
    folder: str

    @classmethod
    def named(cls, spark: SparkSession, table: str) -> VersionedTable:
        """Resolve ``[[catalog.]database.]name`` by looking up its database in the catalog."""
        database, _, name = table.rpartition(".")
        db_info = spark.catalog.getDatabase(database or spark.catalog.currentDatabase())
        name = name.lower()
        return cls(
            f"{db_info.catalog}.{db_info.name}",
            name,
            f"{db_info.locationUri}/{name}.versions",
        )

    @property
    def view(self) -> str:
        """Fully qualified name of the view that points to the current version."""
        return f"{self.database}.{self.name}"

    def version_names(self, spark: SparkSession) -> list[str]:
        """List the versions that have a folder, oldest first."""
        return sorted(
            filter(self._parts, list_folder(spark, self.folder)), key=self._number_of
        )

    def next_folder(self, spark: SparkSession, label: str) -> str:
        """Allocate a folder for the next version."""
        next_version = (
            max(map(self._number_of, self.version_names(spark)), default=0) + 1
        )
        return allocate_folder(self.folder, f"{self.name}_v{next_version}_{label}")

    def label_of(self, version_name: str) -> str:
        """Return the label that a version was published with."""
        return self._parts(version_name)[2] or ""

    def _number_of(self, version_name: str) -> int:
        return int(self._parts(version_name)[1] or 0)

    def _parts(self, version_name: str) -> re.Match | None:
        return re.fullmatch(
            rf"{re.escape(self.name)}(?:_v(\d+)_(\w*))?_[0-9a-f]{{12}}", version_name
        )


def replace_table(
    rows: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    storage: StorageFormat = PARQUET,
    label: str = "",
) -> None:
    """Create the table ``[[catalog.]database.]name``, or replace its data and schema.

    Readers see either the old or the new version, even if the job fails midway. The rows are written
    to a new versioned table with ``label`` in its name, and ``table`` is a view that is atomically
    repointed to it. Superseded versions are retained for active readers and rollback until
    ``versions.expire_versions`` runs. Outside the session catalog the table is overwritten directly,
    so atomicity depends on that catalog.
    """
    if not re.fullmatch("[0-9a-z_]*", label):
        raise ValueError("a label may hold only digits, small letters and underscores")
    spark = rows.sparkSession
    versioned_table = VersionedTable.named(spark, table)
    options = dict(storage.storage_options or {})
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    writer = (
        rows.write.format(storage.storage_format)
        .options(**options)
        .partitionBy(*partition_by)
    )
    if not versioned_table.database.startswith(f"{SESSION_CATALOG}."):
        writer.saveAsTable(table, mode="overwrite")
        return

    folder = versioned_table.next_folder(spark, label)
    version_name = f"{versioned_table.database}.{folder.rpartition('/')[2]}"
    writer.saveAsTable(version_name, path=folder)
    _create_or_alter_view(spark, versioned_table.view, version_name)
    log.info("table %s now reads from %s", table, version_name)


def _create_or_alter_view(spark: SparkSession, view: str, table: str) -> None:
    table_type = (
        spark.catalog.tableExists(view) and spark.catalog.getTable(view).tableType
    )
    if table_type and table_type != "VIEW":
        # A regular table created by another tool can't be converted to a view, so rename it once.
        spark.sql(f"ALTER TABLE {view} RENAME TO {unique_name(view).partition('.')[2]}")
    spark.sql(
        f"{'ALTER' if table_type == 'VIEW' else 'CREATE'} VIEW {view} AS SELECT * FROM {table}"
    )


def _describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    return {
        row[0]: row[1]
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    }


def get_view_definition(spark: SparkSession, view: str) -> str:
    """Return a view's SQL in lowercase, or an empty string if the view doesn't exist."""
    exists = spark.catalog.tableExists(view)
    return _describe_table(spark, view).get("View Text", "").lower() if exists else ""


def get_table_format(spark: SparkSession, table: str) -> str:
    """Look up the storage format of a table written by ``replace_table``."""
    source_table = (get_view_definition(spark, table) or table).split()[-1]
    return _describe_table(spark, source_table)["Provider"].lower()


class Manifest(NamedTuple):
    """Snapshot of a merged table: its version number and partition paths relative to the table root."""

    number: int
    parts: dict[str, str]


def merge_into(
    folder: str, updates: DataFrame, partition: Column, resolve: Resolver
) -> None:
    """Write new versions of the partitions affected by ``updates`` and commit them atomically.

    ``partition`` must produce low-cardinality, path-safe values. ``resolve(existing, updates)``
    returns the new contents of the affected partitions, with at least one row in each. The commit
    publishes a manifest of partition paths; see ``read_merged``. The merge is copy-on-write, so
    a failure leaves the table unchanged. ``updates`` is evaluated more than once, so it should
    be persisted or materialised.
    """
    spark = updates.sparkSession
    updates = updates.withColumn(PARTITION_COLUMN, partition.cast("string"))
    affected_partitions = [
        row[0] for row in updates.select(PARTITION_COLUMN).distinct().collect()
    ]
    if not affected_partitions:
        return
    current_version, partition_paths = read_latest_manifest(spark, folder)
    superseded_paths = [
        partition_paths[name] for name in affected_partitions if name in partition_paths
    ]
    existing = read_partitions(spark, folder, superseded_paths, updates.schema)
    merged = resolve(
        existing.withColumn(PARTITION_COLUMN, partition.cast("string")), updates
    )
    version_path = allocate_version_folder(folder, current_version)
    merged.hint("rebalance", PARTITION_COLUMN).write.parquet(
        f"{folder}/{version_path}", partitionBy=PARTITION_COLUMN
    )

    partition_paths |= {
        name: f"{version_path}/{PARTITION_COLUMN}={name}"
        for name in affected_partitions
    }
    publish_manifest(spark, folder, Manifest(current_version + 1, partition_paths))
    log.info("rewrote %d partitions of %s", len(affected_partitions), folder)


def read_merged(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the schema's columns from the latest snapshot committed by ``merge_into``."""
    partition_paths = read_latest_manifest(spark, folder).parts
    return read_partitions(
        spark, folder, list(partition_paths.values()), StructType.fromDDL(schema)
    )


def read_manifests(spark: SparkSession, folder: str, count: int) -> list[Manifest]:
    """Read the latest ``count`` committed manifests, oldest first."""
    paths = glob_last_paths(spark, f"{folder}/manifests/*.json", count)
    return [Manifest(**json.loads(read_text(spark, path))) for path in paths]


def read_latest_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Return a merged table's current manifest, or an empty one before the first merge."""
    return next(iter(read_manifests(spark, folder, 1)), Manifest(0, {}))


def allocate_version_folder(folder: str, current_version: int) -> str:
    """Allocate a unique folder for the next version and return its path relative to the table root."""
    return allocate_folder(f"{folder}/versions", str(current_version + 1)).removeprefix(
        f"{folder}/"
    )


def publish_manifest(spark: SparkSession, folder: str, manifest: Manifest) -> None:
    """Atomically commit a new manifest for a merged table."""
    path = f"{folder}/manifests/{manifest.number:012}.json"
    publish_text(spark, path, json.dumps(manifest._asdict()))


def read_partitions(
    spark: SparkSession, folder: str, parts: list[str], schema: StructType
) -> DataFrame:
    """Read the given partition paths, as listed in a manifest."""
    if not parts:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*(f"{folder}/{path}" for path in parts))
