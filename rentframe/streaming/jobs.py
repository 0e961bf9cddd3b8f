"""Streaming jobs. Each returns its running query and can be safely restarted at any point.

No job sets a watermark: leases can be reported years late and documents can be redelivered at any
time, so late data must never be dropped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentframe import schemas
from rentframe.functions.fields import NONLANDED
from rentframe.kernels.copies import first_per_id
from rentframe.models.dataset import filter_valid_rows
from rentframe.models.presets import NUMERIC_FEATURES
from rentframe.operators.cleaning import clean_leases, property_positions, screen_leases
from rentframe.operators.joins import Lookup
from rentframe.operators.proximity import StopCounter
from rentframe.operators.quartiles import PROJECT_QUARTER
from rentframe.plans.extract import ExtractResult, extract_leases
from rentframe.plans.incremental import merge_lease_totals
from rentframe.plans.scoring import LOG_LINEAR, add_saved_model_predictions
from rentframe.runtime import materialise
from rentframe.sources import json_feeds
from rentframe.sources.changes import ChangeTable
from rentframe.sources.json_feeds import LEASE_FEED
from rentframe.streaming.setup import StreamConfig

INGESTED_LEASES = f"{schemas.FEED_POSITION}, {schemas.CLEAN_LEASE}"
ENRICHED_LEASES = f"lease_id bigint, {schemas.REPORTING_CSV}, num_bus_stops bigint"
DISTRICT_MONTHS = (
    "district string, lease_date date, leases bigint, "
    "mean_rent double, min_rent double, max_rent double"
)
FIRST_STOPS = f"{schemas.RAW_STOPS}, listings bigint"
SCORED_LEASES = "lease_id bigint, ref_period string, rent double, predicted double"

# There are only a few thousand (district, month) groups, regardless of the number of leases.
DISTRICT_MONTH_PARTITIONS = 4


def _stream_lease_responses(spark: SparkSession, setup: StreamConfig) -> DataFrame:
    return json_feeds.stream_responses(
        spark, LEASE_FEED, setup.inbox, **setup.source_options
    )


def ingest_leases(spark: SparkSession, setup: StreamConfig) -> StreamingQuery:
    """Append the cleaned leases of every landed document exactly once.

    The state store holds one id per document, not per lease. Streaming deduplication only happens
    after the shuffle, so each task deduplicates locally first to avoid skew from repeated documents.
    """

    def write_batch(responses: DataFrame, batch_id: int) -> None:
        classified = json_feeds.drop_valid_bodies(
            json_feeds.classify_responses(responses, LEASE_FEED)
        )
        setup.append(
            extract_leases(json_feeds.validate_documents(materialise(classified))),
            batch_id,
        )

    input_stream = _stream_lease_responses(setup.stateful_session(spark), setup)
    locally_deduplicated = input_stream.mapInArrow(
        partial(first_per_id, id_column="doc_id"), input_stream.schema
    )
    deduplicated = locally_deduplicated.dropDuplicates(["doc_id"])
    return setup.start(deduplicated.writeStream.foreachBatch(write_batch))


def track_lease_totals(spark: SparkSession, setup: StreamConfig) -> StreamingQuery:
    """Upsert lease counts and rent totals from the latest fetch of each quarter and slice."""

    def write_batch(responses: DataFrame, batch_id: int) -> None:
        merge_lease_totals(
            responses, setup.table_folder, setup.quarantine_folder, batch_id
        )
        setup.expire_versions(spark)

    return setup.start(
        _stream_lease_responses(spark, setup).writeStream.foreachBatch(write_batch)
    )


def enrich_leases(
    spark: SparkSession, setup: StreamConfig, stops: DataFrame, quartiles: DataFrame
) -> StreamingQuery:
    """Clean incoming leases, enrich them with quartiles and nearby stop counts, and append them.

    Every row of ``stops`` is counted, so it should already be deduplicated by name.
    """
    stop_counter = StopCounter(stops)
    quartile_lookup = Lookup(quartiles, PROJECT_QUARTER)

    def write_batch(raw_leases: DataFrame, batch_id: int) -> None:
        valid, invalid = screen_leases(raw_leases)
        enriched = quartile_lookup.join(
            stop_counter.add_to(valid, property_positions(raw_leases))
        )
        setup.append(ExtractResult(enriched, {"leases": invalid}), batch_id)

    input_stream = setup.read_parquet(spark, schemas.RAW_LEASES)
    return setup.start(input_stream.writeStream.foreachBatch(write_batch))


def track_district_rents(spark: SparkSession, setup: StreamConfig) -> StreamingQuery:
    """Maintain the lease count and the mean, minimum and maximum rent per district and month."""
    keys = ["district", "lease_date"]
    session = setup.stateful_session(spark, DISTRICT_MONTH_PARTITIONS)
    monthly_stats = (
        clean_leases(setup.read_parquet(session, schemas.RAW_LEASES))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("leases"),
            F.avg("rent").alias("mean_rent"),
            F.min("rent").alias("min_rent"),
            F.max("rent").alias("max_rent"),
        )
    )
    return setup.start_upserts(spark, monthly_stats, keys, F.year("lease_date"))


def track_first_stops(spark: SparkSession, setup: StreamConfig) -> StreamingQuery:
    """Maintain the first listing and the listing count per stop name, regardless of arrival order.

    Names arrive unordered, so each batch would rewrite every partition of a merged table.
    Instead, only the changed rows are appended to a ``ChangeTable``; see ``read_first_stops``.
    """
    stops_table = _first_stops_table(spark, setup.table_folder)

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        stops_table.append(updates)
        setup.expire_versions(spark)

    first_listing = F.min_by(F.struct("stop_seq", "latitude", "longitude"), "stop_seq")
    first_stops = (
        setup.read_parquet(setup.stateful_session(spark), schemas.RAW_STOPS)
        .groupBy("details")
        .agg(first_listing.alias("first"), F.count("*").alias("listings"))
        .select("details", "first.*", "listings")
    )
    return setup.start(
        first_stops.writeStream.outputMode("update").foreachBatch(write_batch)
    )


def read_first_stops(spark: SparkSession, table_folder: str) -> DataFrame:
    """Read the output of ``track_first_stops`` as of its last committed batch."""
    return _first_stops_table(spark, table_folder).read()


def _first_stops_table(spark: SparkSession, table_folder: str) -> ChangeTable:
    """Return the change table keyed by stop name; the highest listing count marks the latest row."""
    return ChangeTable(
        spark, table_folder, FIRST_STOPS, keys=["details"], order=["listings"]
    )


def score_rents(
    spark: SparkSession, setup: StreamConfig, model_folder: str, kind: str = LOG_LINEAR
) -> StreamingQuery:
    """Score valid non-landed leases with the saved model and append the rent predictions."""
    input_stream = setup.read_parquet(spark, schemas.NONLANDED_DATA)
    leases = filter_valid_rows(input_stream, NUMERIC_FEATURES[NONLANDED])
    scored = add_saved_model_predictions(leases, model_folder, kind, NONLANDED)
    writer = scored.select(schemas.column_names(SCORED_LEASES)).writeStream
    return setup.start(writer.format("parquet").option("path", setup.table_folder))


def error_by_quarter(scored: DataFrame) -> DataFrame:
    """Summarise the prediction error of ``score_rents`` by quarter to monitor model drift."""
    return scored.groupBy("ref_period").agg(
        F.count("*").alias("n_rows"),
        F.avg("rent").alias("mean_rent"),
        F.avg("predicted").alias("mean_predicted"),
        F.expr("avg(abs(rent - predicted)) AS mae"),
    )
