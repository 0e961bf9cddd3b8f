"""Plan feed requests and track revisions between successive fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe import schemas
from rentframe.functions import quarters
from rentframe.operators.ranking import with_rank
from rentframe.runtime import materialise
from rentframe.sources.json_feeds import FETCH_ORDER, LEASE_FEED, flatten_leases


def build_request_plan(
    run_dates: DataFrame, num_quarters: int = quarters.PUBLISHED_QUARTERS
) -> DataFrame:
    """List the quarters to request on each ``run_date``, oldest first, with their feed codes."""
    run_date = F.col("run_date")
    ref_period = quarters.published_quarter(
        run_date, num_quarters - F.col("quarter_no")
    )
    return run_dates.selectExpr(
        "run_date", f"explode(sequence(1, {num_quarters})) AS quarter_no"
    ).select(
        "*",
        quarters.release_date(run_date).alias("release_date"),
        ref_period.alias("ref_period"),
        quarters.period_code(ref_period).alias("period_code"),
    )


def lease_revisions(documents: DataFrame) -> DataFrame:
    """Count the leases kept, added and removed in each valid document since the previous fetch.

    Leases have no unique key, so documents are compared as multisets. Each lease is counted
    towards its own document and the next one, which avoids joining identical leases pairwise.
    """
    documents = materialise(documents)
    snapshot_key = list(LEASE_FEED.snapshot_key)
    ranked = with_rank(
        documents.select(*snapshot_key, *FETCH_ORDER), snapshot_key, FETCH_ORDER
    )
    previous = ranked.selectExpr(
        *snapshot_key, "rank_no + 1 AS rank_no", "doc_id AS previous_doc_id"
    )
    doc_pairs = materialise(
        ranked.join(previous, [*snapshot_key, "rank_no"]).select(
            "doc_id", "previous_doc_id", *snapshot_key
        )
    )

    revision_doc_ids = doc_pairs.selectExpr(
        "doc_id AS revision", "explode(array(doc_id, previous_doc_id)) AS doc_id"
    )
    # Force a sort-merge join: compression makes the bodies look small enough to broadcast.
    revision_docs = documents.hint("merge").join(revision_doc_ids, "doc_id")
    changes = (
        flatten_leases(revision_docs, carry=["revision"])
        .groupBy("revision", *schemas.column_names(schemas.RAW_LEASE_FIELDS))
        .agg(
            F.expr("count_if(doc_id != revision) AS before"),
            F.expr("count_if(doc_id = revision) AS after"),
        )
        .groupBy(F.col("revision").alias("doc_id"))
        .agg(
            F.expr("sum(least(before, after)) AS kept"),
            F.expr("sum(greatest(after - before, 0)) AS added"),
            F.expr("sum(greatest(before - after, 0)) AS removed"),
        )
    )
    return doc_pairs.join(changes, "doc_id", "left").fillna(
        0, ["kept", "added", "removed"]
    )
