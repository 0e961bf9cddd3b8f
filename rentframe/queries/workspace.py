"""Input tables and scratch storage for a single query run."""

from __future__ import annotations

from contextlib import ExitStack
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from rentframe.functions.fields import LANDED, NONLANDED
from rentframe.operators.cleaning import clean_leases
from rentframe.operators.proximity import deduplicate_stops_by_name, with_stop_count
from rentframe.plans.enrichment import clean_with_stop_count
from rentframe.runtime import (
    discard_scratch,
    run_concurrently,
    allocate_scratch_folder,
    detach_scratch_folder,
    materialise_as_table,
    unique_name,
)
from rentframe.sources.landing import land_files, land_responses
from rentframe.sources.tables import read_folder, read_input, create_scratch_database
from rentframe.sources.versions import stored_versions

_FILE_ID_COLUMNS = {"stop_feed": "doc_id", "merged_csv": "file_id"}


class Workspace:
    """Reads from ``data_dir`` and writes only to its own scratch folders and database.

    Exiting the context manager removes its temporary views, database and copies of the input. Only
    data written to ``folder`` persists, so a result must not depend on anything else.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self._releases = ExitStack()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._releases.close()

    def read(self, table: str) -> DataFrame:
        """Read an input table."""
        return read_input(self.spark, self.data_dir, table)

    def leases(self) -> DataFrame:
        """Return the cleaned, valid leases from the extract."""
        return clean_leases(self.read("raw_leases"))

    def stops(self) -> DataFrame:
        """Return the bus stops, deduplicated by name."""
        return deduplicate_stops_by_name(self.read("raw_stops"))

    def leases_with_stops(self) -> DataFrame:
        """Return the cleaned leases with their nearby stop counts."""
        return clean_with_stop_count(self.read("raw_leases"), self.stops())

    def model_leases(self) -> DataFrame:
        """Like ``leases_with_stops``, but materialise the cleaned leases to avoid recomputation."""
        return with_stop_count(materialise_as_table(self.leases()), self.stops())

    def model_tables(self) -> dict[str, DataFrame]:
        """Return the model tables, keyed by segment."""
        return {
            segment: self.read(f"{segment}_data") for segment in (LANDED, NONLANDED)
        }

    def model_table_names(self) -> list[str]:
        """Register the landed and non-landed model tables as temp views and return their names."""
        view_names = []
        for segment, df in self.model_tables().items():
            view_names.append(unique_name(f"{segment}_data"))
            df.createTempView(view_names[-1])
            self._releases.callback(self.spark.catalog.dropTempView, view_names[-1])
        return view_names

    def folder(self, name: str) -> str:
        """Return the path of a scratch folder."""
        return f"{self._root}/{name}"

    def passing_folder(self, name: str) -> str:
        """Return the path of a temporary folder that is deleted when the workspace exits."""
        folder = allocate_scratch_folder(self.spark, name)
        self._releases.callback(discard_scratch, self.spark, folder)
        return folder

    def table(self, name: str) -> str:
        """Return the qualified name of a scratch table."""
        return f"{self.database}.{name}"

    def take_published(self, table: str) -> DataFrame:
        """Detach and read a scratch table's current version so its files outlive the workspace.

        The table can't be read by name afterwards.
        """
        schema = self.spark.table(table).schema
        versions = stored_versions(self.spark, table)
        [folder] = (version.folder for version in versions if version.is_current)
        return read_folder(
            self.spark, detach_scratch_folder(self.spark, folder), schema
        )

    def landed(self, *archives: str) -> list[str]:
        """Restore archive tables to their original landing files and return the landing folders."""

        def restore_archive(archive: str, folder: str) -> str:
            if archive in _FILE_ID_COLUMNS:
                land_files(self.read(archive), _FILE_ID_COLUMNS[archive], folder)
            else:
                land_responses(self.read(archive), folder)
            return folder

        steps = [
            partial(restore_archive, archive, self.passing_folder(archive))
            for archive in archives
        ]
        return run_concurrently(self.spark, *steps)

    @cached_property
    def _root(self) -> str:
        return allocate_scratch_folder(self.spark, "query")

    @cached_property
    def database(self) -> str:
        """The name of the scratch database."""
        name = create_scratch_database(self.spark, "query")
        self._releases.callback(self.spark.sql, f"DROP DATABASE {name} CASCADE")
        return name
