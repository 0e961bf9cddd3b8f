"""Streaming job configuration and idempotent sinks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rentframe.operators.joins import null_safe_join
from rentframe.plans.extract import ExtractResult
from rentframe.runtime import run_concurrently
from rentframe.sources.quarantine import quarantine
from rentframe.sources.tables import merge_into, read_folder
from rentframe.sources.versions import expire_merged

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamConfig:
    """Paths and trigger settings for a streaming job.

    A job restarted with the same ``work_folder`` resumes from its checkpoint. With an ``interval``
    such as '5 minutes' it keeps running; without one it processes all available input and stops.
    ``state_partitions`` cannot be changed after the first run. It defaults to the session's
    shuffle partition count, which is independent of the number of available executors.
    Jobs that rewrite rows retain only the latest ``keep_versions`` table versions after each batch;
    set it high enough to cover the longest-running reader.
    """

    inbox: str
    table_folder: str
    work_folder: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None
    keep_versions: int | None = None

    @property
    def quarantine_folder(self) -> str:
        """Output folder for each batch's rejected rows."""
        return f"{self.work_folder}/quarantine"

    @property
    def source_options(self) -> dict[str, int]:
        """Options for the file source."""
        return (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )

    def read_parquet(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the Parquet files in ``inbox`` as a stream."""
        return (
            spark.readStream.schema(schema)
            .options(**self.source_options)
            .parquet(self.inbox)
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with the configured trigger, resuming from its checkpoint."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpointed_writer = writer.option(
            "checkpointLocation", f"{self.work_folder}/progress"
        )
        return checkpointed_writer.trigger(**trigger_options).start()

    def stateful_session(
        self, spark: SparkSession, enough: int | None = None
    ) -> SparkSession:
        """Clone the caller's session for one stream, since state partitioning is a session setting.

        Jobs with inherently small state can pass ``enough`` as the default partition count.
        """
        session = spark.newSession()
        for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
            session.conf.set(key, value)
        if num_partitions := self.state_partitions or enough:
            session.conf.set(_SHUFFLE_PARTITIONS_KEY, num_partitions)
        return session

    def append(self, result: ExtractResult, batch: int) -> None:
        """Write a batch to its own partition and quarantine its rejected rows; retries overwrite both."""
        folder = f"{self.table_folder}/batch={batch}"
        run_concurrently(
            result.rows.sparkSession,
            lambda: quarantine(self.quarantine_folder, batch, **result.rejected),
            lambda: result.rows.write.parquet(folder, mode="overwrite"),
        )

    def expire_versions(self, spark: SparkSession) -> None:
        """Expire data not referenced by the latest ``keep_versions`` versions; no-op if unset."""
        if self.keep_versions is not None:
            expire_merged(spark, self.table_folder, self.keep_versions)

    def start_upserts(
        self,
        spark: SparkSession,
        aggregate: DataFrame,
        keys: Sequence[str],
        partition: Column,
    ) -> StreamingQuery:
        """Start a query that upserts a streaming aggregate into a table readable by ``read_merged``.

        Updates are staged as files and merged in the caller's session, because stateful streams
        run without adaptive query execution and would write many small files.
        """
        staging_folder = f"{self.work_folder}/changes"

        def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            unchanged = null_safe_join(
                existing, updates.select(*keys), keys, "left_anti"
            )
            return unchanged.unionByName(updates)

        def write_batch(updates: DataFrame, batch: int) -> None:
            updates.write.parquet(staging_folder, mode="overwrite")
            staged = read_folder(spark, staging_folder, updates.schema)
            merge_into(self.table_folder, staged, partition, upsert)
            self.expire_versions(spark)

        return self.start(
            aggregate.writeStream.outputMode("update").foreachBatch(write_batch)
        )
