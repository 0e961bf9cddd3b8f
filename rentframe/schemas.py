"""Explicit schemas. Schema inference is avoided because it turns district '04' into 4."""

from __future__ import annotations


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema."""
    return [field.split()[0] for field in schema.split(",")]


RAW_LEASE_FIELDS = (
    "area_sqm string, lease_date string, property_type string, district string, "
    "area_sqft string, no_of_bedroom string, rent string, street string, x string, y string, "
    "project string, ref_period string"
)
CLEAN_LEASE = (
    "lease_date date, property_type string, district string, no_of_bedroom int, rent double, "
    "street string, x double, y double, project string, ref_period string, "
    "area_sqft_formatted double, lease_year int, lease_quarter int, lease_month int"
)
QUARTILE_FIELDS = "psf75 double, median_psf double, psf25 double"
FEED_POSITION = "doc_id bigint, project_pos int, lease_pos int"

RAW_LEASES = f"lease_id bigint, {RAW_LEASE_FIELDS}"
RAW_STOPS = "stop_seq bigint, details string, latitude double, longitude double"
RENT_QUARTILES = (
    f"ref_period string, {QUARTILE_FIELDS}, district string, street string, "
    "x double, y double, project string"
)

LEASE_RESPONSES = (
    "doc_id bigint, ref_period string, slice_id bigint, fetched_at timestamp_ntz, "
    "http_status int, body string"
)
MEDIAN_RESPONSES = "doc_id bigint, slice_id bigint, fetched_at timestamp_ntz, http_status int, body string"

RAW_MERGED_FIELDS = f"{RAW_LEASE_FIELDS}, psf75 string, median_psf string, psf25 string"
MERGED_CSV = (
    "area_sqm string, lease_date string, property_type string, district string, "
    "area_sqft string, no_of_bedroom int, rent double, street string, x double, y double, "
    f"project string, ref_period string, {QUARTILE_FIELDS}"
)
REPORTING_CSV = f"{CLEAN_LEASE}, {QUARTILE_FIELDS}"
STOP_CSV = "bus_stop_id string, latitude double, longitude double"

LANDED_DATA = (
    "lease_id bigint, lease_date date, property_type string, district string, rent double, "
    "street string, x double, y double, project string, ref_period string, "
    "area_sqft_formatted double, lease_year int, lease_quarter int, lease_month int, "
    "num_bus_stops bigint"
)
NONLANDED_DATA = f"{LANDED_DATA}, no_of_bedroom int, median_psf double"

INPUT_TABLES = {
    "raw_leases": RAW_LEASES,
    "rent_quartiles": RENT_QUARTILES,
    "raw_stops": RAW_STOPS,
    "lease_feed": LEASE_RESPONSES,
    "median_feed": MEDIAN_RESPONSES,
    "stop_feed": "doc_id bigint, body string",
    "merged_csv": "file_id bigint, body string",
    "landed_data": LANDED_DATA,
    "nonlanded_data": NONLANDED_DATA,
}
