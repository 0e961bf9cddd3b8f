"""Queries that replay a full input table through a streaming job, restarting it partway through."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rentframe.functions.fields import NONLANDED
from rentframe.plans.incremental import LEASE_TOTALS
from rentframe.plans.scoring import LOG_LINEAR, save_models
from rentframe.queries.workspace import Workspace
from rentframe.sources.landing import land_responses
from rentframe.sources.tables import read_folder, read_merged
from rentframe.streaming import jobs
from rentframe.streaming.replay import split_into_batches, land_parquet, replay
from rentframe.streaming.setup import StreamConfig


def _replay_table(
    workspace: Workspace,
    source: str,
    job: Callable[[SparkSession, StreamConfig], StreamingQuery],
) -> str:
    """Replay a table in arrival order (its first column) and return the job's output folder."""
    df = workspace.read(source)
    config = StreamConfig(
        workspace.passing_folder("inbox"),
        workspace.folder("table"),
        workspace.folder("stream"),
    )
    write_batch = land_responses if source == "lease_feed" else land_parquet
    with workspace:
        replay(
            split_into_batches(df, df.columns[0]),
            write_batch,
            partial(job, workspace.spark),
            config,
        )
    return config.table_folder


def stream_lease_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest lease documents as they arrive, appending their cleaned leases exactly once."""
    workspace = Workspace(spark, data_dir)
    output_folder = _replay_table(workspace, "lease_feed", jobs.ingest_leases)
    return read_folder(spark, output_folder, jobs.INGESTED_LEASES)


def stream_current_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update lease counts and rent totals as quarters are refetched."""
    workspace = Workspace(spark, data_dir)
    return read_merged(
        spark,
        _replay_table(workspace, "lease_feed", jobs.track_lease_totals),
        LEASE_TOTALS,
    )


def stream_enrich_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming leases and enrich them with quartiles and nearby stop counts."""
    workspace = Workspace(spark, data_dir)
    job = partial(
        jobs.enrich_leases,
        stops=workspace.stops(),
        quartiles=workspace.read("rent_quartiles"),
    )
    return read_folder(
        spark, _replay_table(workspace, "raw_leases", job), jobs.ENRICHED_LEASES
    )


def stream_district_month_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly lease counts and rents per district, including arbitrarily late data."""
    workspace = Workspace(spark, data_dir)
    output_folder = _replay_table(workspace, "raw_leases", jobs.track_district_rents)
    return read_merged(spark, output_folder, jobs.DISTRICT_MONTHS)


def stream_first_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a deduplicated table of bus stops as stop records arrive."""
    workspace = Workspace(spark, data_dir)
    return jobs.read_first_stops(
        spark, _replay_table(workspace, "raw_stops", jobs.track_first_stops)
    )


def stream_rent_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming non-landed leases with a saved model and return its error per quarter."""
    workspace = Workspace(spark, data_dir)
    save_models(
        {NONLANDED: workspace.read("nonlanded_data")},
        workspace.folder("models"),
        LOG_LINEAR,
    )
    job = partial(jobs.score_rents, model_folder=workspace.folder("models"))
    scored_df = read_folder(
        spark, _replay_table(workspace, "nonlanded_data", job), jobs.SCORED_LEASES
    )
    return jobs.error_by_quarter(scored_df)
