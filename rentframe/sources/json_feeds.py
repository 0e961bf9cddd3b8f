"""Read, classify and flatten the two JSON feeds: leases, and quartiles of rent per square foot.

Both use response bodies of the form ``{"Result": [project, ...]}``, where each project contains an
array of records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe import schemas
from rentframe.functions.expressions import with_pushdown_barrier, is_finite_sql
from rentframe.functions.fields import DECIMAL
from rentframe.functions.quarters import is_published
from rentframe.operators.rows import ValidationResult, last_per_key
from rentframe.sources.landing import (
    UNLIMITED_JSON_OPTIONS,
    QUARTER_FOLDER,
    RESPONSE_OPTIONS,
)

VALID_STATUS = "sound"
FETCH_ORDER = ("fetched_at", "doc_id")


@dataclass(frozen=True)
class Feed:
    """A feed's schema and column mapping. Each response is a full snapshot per ``snapshot_key``."""

    response_schema: str
    snapshot_key: tuple[str, ...]
    record_array: str
    record_columns: Mapping[str, str]
    numeric_keys: tuple[str, ...] = ()

    @property
    def leaf_keys(self) -> tuple[str, ...]:
        """The JSON keys whose values are read."""
        return (*PROJECT_KEYS, *self.record_columns)


# The feeds' JSON keys and the mappings from record keys to column names.
PROJECT_KEYS = ("street", "x", "y", "project")
LEASE_FEED = Feed(
    response_schema=schemas.LEASE_RESPONSES,
    snapshot_key=("ref_period", "slice_id"),
    record_array="rental",
    record_columns={
        "areaSqm": "area_sqm",
        "leaseDate": "lease_date",
        "propertyType": "property_type",
        "district": "district",
        "areaSqft": "area_sqft",
        "noOfBedRoom": "no_of_bedroom",
        "rent": "rent",
    },
)
MEDIAN_FEED = Feed(
    response_schema=schemas.MEDIAN_RESPONSES,
    snapshot_key=("slice_id",),
    record_array="rentalMedian",
    record_columns={
        "refPeriod": "ref_period",
        "psf75": "psf75",
        "median": "median_psf",
        "psf25": "psf25",
        "district": "district",
    },
    numeric_keys=("x", "y", "psf75", "median", "psf25"),
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    **UNLIMITED_JSON_OPTIONS,
}
_BODY_HASH = "string(xxhash64(body))"
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_JSON_CHARACTER = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})'

# Spark's parser rejects longer keys, and the limit is not configurable.
_MAX_KEY_BYTES = 50_000


def read_responses(
    spark: SparkSession, feed: Feed, folder: str, run_date: date | None = None
) -> DataFrame:
    """Read a feed's landing folder.

    If ``run_date`` is set, later fetches are excluded and partitions for quarters not published as
    of that date are pruned. Unlike a malformed body, a malformed line means that ingestion itself
    failed, so it fails the job.
    """
    reader = spark.read.schema(f"{feed.response_schema}, {QUARTER_FOLDER} string")
    responses_df = reader.options(**RESPONSE_OPTIONS).json(folder, mode="FAILFAST")
    if run_date is not None:
        responses_df = responses_df.filter(
            f"date(fetched_at) <= date'{run_date.isoformat()}'"
        )
        if "ref_period" in feed.snapshot_key:
            responses_df = responses_df.filter(
                is_published(F.col(QUARTER_FOLDER), run_date)
            )
    return responses_df.drop(QUARTER_FOLDER)


def stream_responses(
    spark: SparkSession, feed: Feed, folder: str, **options: object
) -> DataFrame:
    """Read a feed's landing folder as a stream, passing ``options`` to Spark's file source."""
    reader = spark.readStream.schema(feed.response_schema).options(
        **RESPONSE_OPTIONS, **options
    )
    return reader.json(folder, mode="FAILFAST", recursiveFileLookup=True)


def _build_sentinel() -> Column:
    """Build a sentinel document containing the hash of ``body``, so the body can't spoof it."""
    return F.concat(F.lit('{"Result":[{"project":"'), F.expr(_BODY_HASH), F.lit('"}]}'))


def _parse_with_sentinels(body: Column, value_type: str) -> Column:
    """Parse a body as the middle element of an ``items`` array, between two sentinels.

    Spark ignores anything after the first JSON value, so the sentinels are needed to verify that
    the body contains exactly one.
    """
    items = F.concat_ws(",", _build_sentinel(), body, _build_sentinel())
    wrapped = F.concat(F.lit('{"items":['), items, F.lit("]}"))
    return F.from_json(
        wrapped, f"items array<{value_type}>, error string", _STRICT_JSON_OPTIONS
    )


def _build_body_schema(feed: Feed, variant_keys: Sequence[str]) -> str:
    def build_fields_ddl(keys: Sequence[str]) -> str:
        return ", ".join(
            f"{key}: {'variant' if key in variant_keys else 'string'}" for key in keys
        )

    records_ddl = (
        f"{feed.record_array}: array<struct<{build_fields_ddl(feed.record_columns)}>>"
    )
    return f"struct<Result: array<struct<{build_fields_ddl(PROJECT_KEYS)}, {records_ddl}>>>"


def _is_well_formed(body: Column) -> Column:
    items = _parse_with_sentinels(body, "string")["items"]
    sentinel_flags = F.transform(items, lambda item: item.eqNullSafe(_build_sentinel()))
    return sentinel_flags.eqNullSafe(F.lit([True, False, True]))


def _blank_oversized_keys(body: Column) -> Column:
    """Replace keys far longer than any known key with empty strings, unless they are malformed."""
    long_key_pattern = rf'("){_JSON_CHARACTER}{{{_MAX_KEY_BYTES // 8},}}+(")(?=\s*:)'
    string_pattern = r'("(?:[^"\\]++|\\.)*+"?)'
    sanitised_body = F.regexp_replace(
        body, f"{long_key_pattern}|{string_pattern}", "$1$2$3"
    )
    return F.when(F.octet_length(body) > _MAX_KEY_BYTES, sanitised_body).otherwise(body)


def _quote_numbers(body: Column, feed: Feed) -> Column:
    """Quote numbers in string fields so that Spark doesn't reformat them (e.g. 3.10 as 3.1)."""
    exclude_numeric_keys = "".join(f'(?<!"{key}")' for key in feed.numeric_keys)
    return F.regexp_replace(
        body, rf'("(?<=\w"){exclude_numeric_keys}\s*:\s*)({_JSON_NUMBER})', '$1"$2"'
    )


def _has_invalid_field_type(body: Column, feed: Feed) -> Column:
    """Check whether a known key holds a boolean, object or array.

    Only bodies that match a regex prefilter are parsed.
    """

    def has_invalid_leaf(parent: Column, keys: Sequence[str]) -> Column:
        leaves = F.array(*(parent[key] for key in keys))
        return F.exists(
            leaves, lambda leaf: F.schema_of_variant(leaf).rlike("^(BOOL|OBJ|ARR)")
        )

    def is_invalid_project(project: Column) -> Column:
        records = project[feed.record_array]
        has_invalid_record = F.exists(
            records, lambda record: has_invalid_leaf(record, feed.record_columns)
        )
        return has_invalid_leaf(project, PROJECT_KEYS) | has_invalid_record

    matches_prefilter = body.rlike(rf'"(?:{"|".join(feed.leaf_keys)})"\s*:\s*[\[{{tf]')
    projects = F.get(
        _parse_with_sentinels(body, _build_body_schema(feed, feed.leaf_keys))["items"],
        1,
    )["Result"]
    return F.when(matches_prefilter, F.exists(projects, is_invalid_project)).eqNullSafe(
        True
    )


def classify_responses(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Add each response's validation status (``verdict``) and, if valid, its parsed ``projects``.

    The status is the first match among 'http_error', 'empty', 'malformed' (invalid JSON),
    'no_result' (JSON with an unexpected schema) and 'sound' (valid). A valid body is parsed only
    once.
    """
    body = F.col("_body")
    parsed = _parse_with_sentinels(
        _quote_numbers(body, feed), _build_body_schema(feed, feed.numeric_keys)
    )
    projects = "get(_parsed.items, 1).Result"
    first_hash, last_hash = (
        f"get(get(_parsed.items, {i}).Result, 0).project" for i in (0, 2)
    )
    is_single_value = f"array_size(_parsed.items) = 3 AND {first_hash} = {last_hash} AND {last_hash} = {_BODY_HASH}"
    matches_schema = F.expr(
        f"""_parsed.error IS NULL AND {is_single_value} AND NOT exists(
            {projects},
            p -> p IS NULL OR exists(p.{feed.record_array}, record -> record IS NULL) IS TRUE)"""
    )
    status = (
        F.when(F.expr("http_status IS DISTINCT FROM 200"), "http_error")
        .when(F.expr("coalesce(body, '') = ''"), "empty")
        .when(matches_schema & ~_has_invalid_field_type(body, feed), VALID_STATUS)
        .when(_is_well_formed(body), "no_result")
        .otherwise("malformed")
    )
    return (
        responses_df.withColumn("_body", _blank_oversized_keys(F.col("body")))
        .withColumn("_parsed", with_pushdown_barrier(parsed))
        .withColumn("verdict", with_pushdown_barrier(status))
        .withColumn(
            "projects", F.expr(f"if(verdict = '{VALID_STATUS}', {projects}, NULL)")
        )
        .drop("_body", "_parsed")
    )


def classify_documents(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate by ``doc_id`` and classify, keeping the raw body only for invalid documents."""
    return drop_valid_bodies(
        classify_responses(responses_df.dropDuplicates(["doc_id"]), feed)
    )


def classify_latest_documents(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Like ``classify_documents``, but keep only the latest valid document per snapshot key.

    The latest fetch supersedes the others even if it is empty. Each invalid document forms its own
    group, so a single shuffle removes both superseded documents and duplicates.
    """
    classified_df = drop_valid_bodies(classify_responses(responses_df, feed))
    invalid_doc_id = F.expr(f"if(verdict = '{VALID_STATUS}', NULL, doc_id)")
    return last_per_key(
        classified_df, [*feed.snapshot_key, invalid_doc_id], FETCH_ORDER
    )


def drop_valid_bodies(classified_df: DataFrame) -> DataFrame:
    """Set ``body`` to null for valid documents. Invalid ones keep it for quarantine."""
    return classified_df.withColumn(
        "body", F.expr(f"if(verdict = '{VALID_STATUS}', NULL, body)")
    )


def validate_documents(
    df: DataFrame, content_column: str = "projects"
) -> ValidationResult:
    """Split classified documents into valid ones, with ``content_column``, and invalid ones."""
    is_valid = F.col("verdict") == VALID_STATUS
    return ValidationResult(
        df.filter(is_valid).drop("body", "verdict"),
        df.filter(~is_valid).drop(content_column),
    )


def record_count(feed: Feed) -> Column:
    """Count the records in a classified document's ``projects``."""
    size_sql = f"coalesce(array_size(project.{feed.record_array}), 0)"
    return F.expr(f"aggregate(projects, 0L, (total, project) -> total + {size_sql})")


def _explode_records(
    documents_df: DataFrame, feed: Feed, position_column: str, carry: Sequence[str]
) -> DataFrame:
    document_columns = ["doc_id", *carry]
    return (
        documents_df.selectExpr(
            *document_columns, "posexplode(projects) AS (project_pos, parent)"
        )
        .selectExpr(
            *document_columns,
            "project_pos",
            *(f"parent.{key}" for key in PROJECT_KEYS),
            f"posexplode(parent.{feed.record_array}) AS ({position_column}, record)",
        )
        .selectExpr(
            "doc_id",
            "project_pos",
            position_column,
            *(
                f"record.{key} AS {column}"
                for key, column in feed.record_columns.items()
            ),
            *PROJECT_KEYS,
            *carry,
        )
    )


def flatten_leases(documents_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Flatten valid lease documents to one row per lease, with string fields and array positions.

    ``carry`` lists additional document columns to pass through to each row.
    """
    return _explode_records(
        documents_df, LEASE_FEED, "lease_pos", ["ref_period", *carry]
    )


def _parse_json_number(name: str) -> Column:
    """Parse a variant column as a number. Exponents are allowed in JSON numbers but not strings."""
    cast_sql = f"try_cast({name} AS double)"
    is_finite_double = (
        f"schema_of_variant({name}) = 'DOUBLE' AND {is_finite_sql(cast_sql)}"
    )
    exponent_fallback = f"if({is_finite_double}, {cast_sql}, NULL)"
    return F.expr(
        f"coalesce({DECIMAL.parse_sql(f'string({name})')}, {exponent_fallback})"
    )


def flatten_quartiles(documents_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Flatten valid quartile documents to one typed row per entry, with an ``is_valid`` flag.

    An entry is invalid if it lacks a coordinate or has an unparseable quartile value. Missing
    quartile values are expected and stay null.
    """
    quartile_columns = schemas.column_names(schemas.QUARTILE_FIELDS)
    numeric_columns = ["x", "y", *quartile_columns]
    entries_df = _explode_records(documents_df, MEDIAN_FEED, "entry_pos", carry)
    checks = [f"_numbers.{name} IS NOT NULL" for name in ("x", "y")]
    checks += [
        f"(_numbers.{name} IS NOT NULL OR string({name}) IS NULL)"
        for name in quartile_columns
    ]
    parsed_numbers = F.struct(
        *(_parse_json_number(name).alias(name) for name in numeric_columns)
    )
    return entries_df.withColumn(
        "_numbers", with_pushdown_barrier(parsed_numbers)
    ).selectExpr(
        *(
            f"_numbers.{name}" if name in numeric_columns else name
            for name in entries_df.columns
        ),
        f"{' AND '.join(checks)} AS is_valid",
    )


def validate_quartiles(entries_df: DataFrame) -> ValidationResult:
    """Split quartile entries into valid and invalid ones."""
    valid_df = entries_df.filter("is_valid")
    invalid_df = entries_df.filter("NOT is_valid")
    return ValidationResult(valid_df.drop("is_valid"), invalid_df.drop("is_valid"))
