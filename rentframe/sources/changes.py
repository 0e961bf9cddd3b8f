"""Keyed tables for frequent small upsert batches whose keys don't align with any partitioning.

Merging each batch would rewrite the whole table, while append-only writes would leave readers one
folder per batch. Tiered compaction avoids both: each batch is appended as a tier-0 run, and
``fan_in`` runs in a tier are compacted into one run in the next. Read and write amplification then
grow logarithmically with the number of batches.

Runs are published like the partitions of a merged table, so ``versions.expire_merged`` cleans up
those that have been compacted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentframe.operators.rows import last_per_key
from rentframe.runtime import list_folder
from rentframe.sources.tables import (
    Manifest,
    read_latest_manifest,
    allocate_version_folder,
    publish_manifest,
    read_partitions,
)

FAN_IN = 8


@dataclass(frozen=True)
class ChangeTable:
    """A table in ``folder`` that keeps the latest row per ``keys``, as ordered by ``order``.

    Null is a valid key. Rows are ordered by column values rather than arrival time, so late and
    duplicate batches are safe. Assumes a single writer.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    order: Sequence[str]
    fan_in: int = FAN_IN

    def __post_init__(self):
        if self.fan_in < 2:
            raise ValueError("at least two runs must be folded at a time")

    def read(self) -> DataFrame:
        """Return the latest row for each key, or an empty DataFrame if there are no batches."""
        return self._folded(list(self._manifest().parts.values()))

    def append(self, changes_df: DataFrame) -> None:
        """Append a batch, then compact every full tier.

        Each step is committed separately, so an interruption never leaves a partial batch, and the
        next call completes any pending compaction.
        """
        self._publish(changes_df, tier=0)
        while full_tiers := self._full_tiers():
            tier, runs = min(full_tiers.items())
            self._publish(self._folded(runs), tier + 1, replaced=runs)

    def _manifest(self) -> Manifest:
        """Return the latest manifest. If there is none, treat ``batch=`` partitions as tier 0."""
        manifest = read_latest_manifest(self.spark, self.folder)
        if manifest.number:
            return manifest
        batches = (
            name
            for name in list_folder(self.spark, self.folder)
            if name.startswith("batch=")
        )
        return Manifest(0, {f"0_{name}": name for name in batches})

    def _full_tiers(self) -> dict[int, list[str]]:
        runs_by_tier = defaultdict(list)
        for name, run in self._manifest().parts.items():
            runs_by_tier[int(name.partition("_")[0])].append(run)
        return {
            tier: runs
            for tier, runs in runs_by_tier.items()
            if len(runs) >= self.fan_in
        }

    def _folded(self, runs: list[str]) -> DataFrame:
        df = read_partitions(
            self.spark, self.folder, runs, StructType.fromDDL(self.schema)
        )
        return last_per_key(df, self.keys, self.order)

    def _publish(
        self, rows: DataFrame, tier: int, replaced: Sequence[str] = ()
    ) -> None:
        version, parts = self._manifest()
        run_path = f"{allocate_version_folder(self.folder, version)}/rows"
        rows.write.parquet(f"{self.folder}/{run_path}")
        parts = {name: part for name, part in parts.items() if part not in replaced}
        parts[f"{tier}_{version + 1}"] = run_path
        publish_manifest(self.spark, self.folder, Manifest(version + 1, parts))
