"""Test queries on landed feeds against a row-by-row reference implementation."""

from datetime import date

import pytest

from rentframe import schemas
from rentframe.queries import profiles, publishing, streams, transit
from tests import plain_feeds as plain
from tests import plain_geodesy
from tests.support import (
    assert_same_rows,
    group_rows,
    select_columns,
    read_sample_table,
)

WINDOWS = {
    date(2024, 4, 20): ("2021Q1", "2023Q4"),
    date(2024, 5, 20): ("2021Q2", "2024Q1"),
    date(2024, 8, 20): ("2021Q3", "2024Q2"),
}
APRIL, MAY, AUGUST = WINDOWS


@pytest.fixture(scope="module")
def documents(data_dir):
    return plain.read_valid_documents(data_dir, "lease_feed")


@pytest.fixture(scope="module")
def published(data_dir):
    leases = [
        lease | {"run_date": run_date}
        for run_date, window in WINDOWS.items()
        for lease in plain.published_leases(data_dir, run_date, *window)
    ]
    leases_by_run_date = {run_date: [] for run_date in WINDOWS}
    for lease in plain.with_stop_counts(leases, plain.distinct_stops(data_dir)):
        leases_by_run_date[lease.pop("run_date")].append(lease)
    return leases_by_run_date


def totals(leases, **labels):
    return [
        labels
        | {"ref_period": quarter, "leases": len(rows)}
        | {"total_rent": sum(row["rent"] for row in rows)}
        | {"total_bus_stops": sum(row["num_bus_stops"] for row in rows)}
        for quarter, rows in group_rows(leases, "ref_period").items()
    ]


def expected_profile(table_name, rows, schema):
    return [
        {
            "table_name": table_name,
            "column_name": column,
            "data_type": data_type,
            "row_count": len(rows),
            "non_null_count": sum(
                row[column] is not None and row[column] == row[column] for row in rows
            ),
        }
        for column, data_type in map(str.split, schema.split(","))
    ]


def test_monthly_refresh(run, published):
    assert_same_rows(run(publishing.refresh_rental_contracts), published[MAY])


def test_second_refresh_rolls_the_window_forward(run, published):
    expected = totals(published[APRIL], run_date=APRIL) + totals(
        published[AUGUST], run_date=AUGUST
    )
    assert_same_rows(run(publishing.refresh_window_rollover), expected)


def test_interrupted_refresh_preserves_existing_table_and_resumes(run, published):
    expected = totals(published[APRIL], phase="stopped") + totals(
        published[MAY], phase="resumed"
    )
    assert_same_rows(run(publishing.refresh_resume_after_stop), expected)


def test_dry_run_profiles_both_tables(run, data_dir, published):
    medians = plain.get_latest_documents(
        plain.read_valid_documents(data_dir, "median_feed"), AUGUST
    )
    expected = expected_profile(
        "rental_contracts", published[AUGUST], schemas.CLEAN_LEASE
    )
    expected += expected_profile(
        "median_rentals", plain.flatten_valid_quartiles(medians), schemas.RENT_QUARTILES
    )
    assert_same_rows(run(publishing.extract_and_profile_feeds), expected)


def test_published_warehouse(run, data_dir, published):
    medians = plain.get_latest_documents(
        plain.read_valid_documents(data_dir, "median_feed"), AUGUST
    )
    quartiles = plain.flatten_valid_quartiles(medians)
    nonlanded_types = ("Non-landed Properties", "Executive Condominium")
    quartiles_by_key = group_rows(
        (row for row in quartiles if row["median_psf"] is not None), *plain.JOIN_KEY
    )
    tables = {
        "rental_contracts": published[AUGUST],
        "median_rentals": quartiles,
        "bus_stops": [{"ref_period": None}] * len(plain.distinct_stops(data_dir)),
        "landed_data": [
            row
            for row in published[AUGUST]
            if row["property_type"] not in nonlanded_types
        ],
        "nonlanded_data": [
            row | quartile_row
            for row in published[AUGUST]
            if row["property_type"] in nonlanded_types
            for quartile_row in quartiles_by_key.get(
                tuple(map(row.get, plain.JOIN_KEY)), []
            )
        ],
    }

    def sum_non_null(rows, column):
        values = [row[column] for row in rows if row.get(column) is not None]
        return sum(values) if values else None

    expected = [
        {
            "table_name": name,
            "ref_period": quarter,
            "storage_format": "orc",
            "row_count": len(rows),
        }
        | {
            "total_rent": sum_non_null(rows, "rent"),
            "total_bus_stops": sum_non_null(rows, "num_bus_stops"),
        }
        | {"total_median_psf": sum_non_null(rows, "median_psf")}
        for name, table_rows in tables.items()
        for quarter, rows in group_rows(table_rows, "ref_period").items()
    ]
    assert_same_rows(run(publishing.publish_warehouse), expected)


def test_flat_table_profile(run, data_dir):
    expected = [
        row
        for name in profiles.FLAT_TABLES
        for row in expected_profile(
            name, read_sample_table(data_dir, name), schemas.INPUT_TABLES[name]
        )
    ]
    assert_same_rows(run(profiles.lease_table_profile), expected)


def test_approx_distinct_counts_are_within_five_percent(run, data_dir):
    leases_by_quarter = group_rows(
        read_sample_table(data_dir, "raw_leases"), "ref_period"
    )
    estimates = run(profiles.approx_distinct_projects)
    assert len(estimates) == len(leases_by_quarter)
    for row in estimates:
        leases = leases_by_quarter[row["ref_period"]]
        assert row["leases"] == len(leases)
        for column in ("project", "street"):
            exact_count = len({lease[column] for lease in leases} - {None})
            assert row[f"{column}s"] == pytest.approx(exact_count, rel=0.05)


def test_merged_export(run, data_dir):
    merged = plain.leases_with_quartiles(data_dir, plain.with_numbers)
    expected = plain.simulate_csv_round_trip(merged, schemas.MERGED_CSV)
    assert_same_rows(run(publishing.export_merged_leases), expected)


def test_reporting_table_from_feeds(run, data_dir):
    merged = plain.leases_with_quartiles(data_dir, plain.cleaned)
    assert_same_rows(
        run(publishing.build_bi_table),
        plain.simulate_csv_round_trip(merged, schemas.REPORTING_CSV),
    )


def test_reporting_table_from_csv_files(run, data_dir):
    typed_rows = [
        lease
        | {name: plain.number(lease[name]) for name in plain.QUARTILE_COLUMNS.values()}
        for lease in plain.clean_valid_leases(plain.csv_records(data_dir))
    ]
    expected = plain.simulate_csv_round_trip(typed_rows, schemas.REPORTING_CSV)
    assert_same_rows(run(publishing.transform_merged_csv), expected)


def test_stop_export(run, data_dir):
    assert_same_rows(run(publishing.export_bus_stops), plain.distinct_stops(data_dir))


def test_stop_table_geographic_and_projected_coordinates_match(run, data_dir):
    stops = run(transit.bus_stop_table)
    expected = plain.distinct_stops(data_dir)
    assert_same_rows(select_columns(stops, *expected[0]), expected)
    for stop in plain_geodesy.filter_valid_stops(stops)[2]:
        if abs(stop["longitude"] - 103.8) < 9:
            lon_lat = plain_geodesy.svy21_to_degrees(stop["x"], stop["y"])
            assert lon_lat == pytest.approx(
                (stop["longitude"], stop["latitude"]), abs=1e-9
            )


def test_merging_batches_keeps_latest_fetches(run, documents):
    expected = [
        lease | {"slice_id": document["slice_id"]}
        for document in plain.get_latest_documents(documents)
        for lease in plain.clean_valid_leases(plain.flatten_leases([document]))
    ]
    assert_same_rows(run(publishing.merge_refetched_leases), expected)


def test_streaming_ingest(run, documents):
    assert_same_rows(
        run(streams.stream_lease_ingest),
        plain.clean_valid_leases(plain.flatten_leases(documents)),
    )


def test_streaming_totals(run, documents):
    expected = []
    for document in plain.get_latest_documents(documents):
        rents = [
            lease["rent"]
            for lease in plain.clean_valid_leases(plain.flatten_leases([document]))
        ]
        [key] = select_columns([document], "ref_period", "slice_id", "doc_id")
        expected.append(key | {"leases": len(rents), "total_rent": sum(rents, 0.0)})
    assert_same_rows(run(streams.stream_current_leases), expected)


def test_nearest_stop_has_minimum_distance(run):
    sorted_stops = sorted(
        run(transit.first_stop_per_name), key=lambda stop: stop["stop_seq"]
    )
    longitudes, latitudes, stops = plain_geodesy.filter_valid_stops(sorted_stops)
    expected = []
    for location in select_columns(run(transit.locations_to_lonlat), "x", "y"):
        distances = plain_geodesy.geodesic_distances(
            *plain_geodesy.svy21_to_degrees(**location), longitudes, latitudes
        )
        [stop] = select_columns([stops[distances.argmin()]], "stop_seq", "details")
        nearest = stop | {"distance_m": float(distances.min())}
        expected.append(
            location | (nearest if distances.min() >= 0 else dict.fromkeys(nearest))
        )
    assert_same_rows(run(transit.nearest_stop), expected, abs_tol=5e-4)
