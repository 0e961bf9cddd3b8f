"""Row-by-row Python reference implementations used to verify the Spark feed jobs."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from datetime import date
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

from rentframe import schemas
from tests import plain_geodesy
from tests.support import group_rows, read_sample_table

PROJECT_KEYS = ["street", "x", "y", "project"]
LEASE_KEYS = [
    "areaSqm",
    "leaseDate",
    "propertyType",
    "district",
    "areaSqft",
    "noOfBedRoom",
    "rent",
]
QUARTILE_COLUMNS = {"psf75": "psf75", "median": "median_psf", "psf25": "psf25"}
JOIN_KEY = ["project", "street", "district", "x", "y", "ref_period"]


def number(text, whole=False):
    pattern = r" *-?[0-9]+ *" if whole else r" *-?[0-9]+(\.[0-9]+)? *"
    if text is None or not re.fullmatch(pattern, text):
        return None
    if whole:
        return int(text) if -(2**31) <= int(text) < 2**31 else None
    return float(text) if math.isfinite(float(text)) else None


def area(text):
    if match := re.fullmatch(r" *([0-9]+) *- *([0-9]+) *", text or ""):
        return (float(match[1]) + float(match[2])) / 2
    match = re.match(r"[<>]=?([0-9]+)", text or "")
    return float(match[1]) if match else None


def with_numbers(lease):
    bedrooms = lease["no_of_bedroom"]
    parsed = {
        "rent": number(lease["rent"]),
        "x": 0.0 if lease["x"] is None else number(lease["x"]),
        "y": 0.0 if lease["y"] is None else number(lease["y"]),
        "no_of_bedroom": (
            -1 if bedrooms in (None, "", "NA") else number(bedrooms, whole=True)
        ),
    }
    return None if None in parsed.values() else lease | parsed


def cleaned(lease):
    parsed = with_numbers(lease)
    sqft = area(lease["area_sqft"])
    month = (number(lease["lease_date"], whole=True) or 0) // 100
    period = re.fullmatch(r"([1-9][0-9]{3})Q[1-4]", lease["ref_period"] or "")
    if not (
        parsed
        and sqft is not None
        and math.isfinite(sqft)
        and 1 <= month <= 12
        and period
    ):
        return None
    del parsed["area_sqm"], parsed["area_sqft"]
    return parsed | {
        "lease_date": date(int(period[1]), month, 1),
        "area_sqft_formatted": sqft,
        "lease_year": int(period[1]),
        "lease_quarter": (month + 2) // 3,
        "lease_month": month,
    }


def clean_valid_leases(leases, clean_fn=cleaned):
    return [lease for lease in map(clean_fn, leases) if lease]


def classify_response(response):
    """Return a response's validation status and its projects (None if it is invalid)."""
    if response["http_status"] != 200:
        return "http_error", None
    if not response["body"]:
        return "empty", None
    try:
        body = json.loads(response["body"], parse_float=str, parse_int=str)
    except ValueError:
        return "malformed", None
    if isinstance(body, dict) and isinstance(body.get("Result"), list):
        return "sound", body["Result"]
    return "no_result", None


def read_valid_documents(data_dir, feed):
    deduplicated = {
        row["doc_id"]: row for row in read_sample_table(data_dir, feed)
    }.values()
    return [
        row | {"projects": classify_response(row)[1]}
        for row in deduplicated
        if classify_response(row)[0] == "sound"
    ]


def get_latest_documents(documents, run_date=date.max):
    eligible = (doc for doc in documents if doc["fetched_at"].date() <= run_date)
    ordered = sorted(eligible, key=lambda doc: (doc["fetched_at"], doc["doc_id"]))
    return list(
        {(doc.get("ref_period"), doc["slice_id"]): doc for doc in ordered}.values()
    )


def flatten_leases(documents):
    columns = schemas.column_names(schemas.RAW_LEASE_FIELDS)
    return [
        {"doc_id": doc["doc_id"], "project_pos": project_pos, "lease_pos": lease_pos}
        | dict(
            zip(columns, [*map(lease.get, LEASE_KEYS), *map(project.get, PROJECT_KEYS)])
        )
        | {"ref_period": doc["ref_period"]}
        for doc in documents
        for project_pos, project in enumerate(doc["projects"])
        for lease_pos, lease in enumerate(project.get("rental") or [])
    ]


def flatten_valid_quartiles(documents):
    return [
        {"ref_period": entry.get("refPeriod"), "district": entry.get("district")}
        | {column: number(entry.get(key)) for key, column in QUARTILE_COLUMNS.items()}
        | {"street": project.get("street"), "project": project.get("project")}
        | {axis: number(project[axis]) for axis in "xy"}
        for doc in documents
        for project in doc["projects"]
        if all(number(project.get(axis)) is not None for axis in "xy")
        for entry in project.get("rentalMedian") or []
        if all(
            entry.get(key) is None or number(entry[key]) is not None
            for key in QUARTILE_COLUMNS
        )
    ]


def parse_stops(body):
    """Parse bus stops from an XML body, returning None if it is malformed."""

    def find_child(node, tag):
        return node and next(
            (child for child in node.childNodes if child.nodeName == tag), None
        )

    def get_text(node):
        text_nodes = (
            [child for child in node.childNodes if isinstance(child, minidom.Text)]
            if node
            else []
        )
        return "".join(child.data for child in text_nodes) or None

    try:
        root = minidom.parseString(body or "").documentElement
    except ExpatError:
        return None
    return [
        {
            "details": get_text(find_child(stop, "details")),
            "latitude": get_text(find_child(find_child(stop, "coordinates"), "lat")),
            "longitude": get_text(find_child(find_child(stop, "coordinates"), "long")),
        }
        for stop in root.getElementsByTagName("busstop")
    ]


def read_stops(data_dir):
    bodies = {
        row["doc_id"]: row["body"] for row in read_sample_table(data_dir, "stop_feed")
    }
    return [
        {"doc_id": doc_id, "stop_pos": position} | stop
        for doc_id in sorted(bodies)
        for position, stop in enumerate(parse_stops(bodies[doc_id]) or [])
    ]


def distinct_stops(data_dir):
    return [
        {"bus_stop_id": name}
        | {axis: number(first[axis]) for axis in ("latitude", "longitude")}
        for name, (first, *_) in group_rows(read_stops(data_dir), "details").items()
    ]


def csv_records(data_dir):
    columns = schemas.column_names(schemas.RAW_MERGED_FIELDS)
    return [
        {"file_id": file["file_id"]}
        | {name: field or None for name, field in zip(columns, fields)}
        for file in read_sample_table(data_dir, "merged_csv")
        for fields in list(csv.reader(io.StringIO(file["body"], newline="")))[1:]
        if len(fields) == len(columns)
    ]


def simulate_csv_round_trip(rows, schema):
    columns = schemas.column_names(schema)
    return [
        {name: None if row[name] == "" else row[name] for name in columns}
        for row in rows
    ]


def published_leases(data_dir, run_date, first_quarter, last_quarter):
    documents = get_latest_documents(
        read_valid_documents(data_dir, "lease_feed"), run_date
    )
    return clean_valid_leases(
        flatten_leases(
            d for d in documents if first_quarter <= d["ref_period"] <= last_quarter
        )
    )


def with_stop_counts(leases, stops):
    longitudes, latitudes, _ = plain_geodesy.filter_valid_stops(stops)
    counts = {}
    for x, y in {(lease["x"], lease["y"]) for lease in leases}:
        distances = plain_geodesy.geodesic_distances(
            *plain_geodesy.svy21_to_degrees(x, y), longitudes, latitudes
        )
        counts[x, y] = int(np.sum(distances < 300))
    return [
        lease | {"num_bus_stops": counts[lease["x"], lease["y"]]} for lease in leases
    ]


def leases_with_quartiles(data_dir, clean_fn):
    quartiles = flatten_valid_quartiles(
        get_latest_documents(read_valid_documents(data_dir, "median_feed"))
    )
    by_key = group_rows(quartiles, *JOIN_KEY)
    periods = {entry["ref_period"] for entry in quartiles}
    return [
        lease | entry
        for lease in clean_valid_leases(
            flatten_leases(
                get_latest_documents(read_valid_documents(data_dir, "lease_feed"))
            ),
            clean_fn,
        )
        if lease["ref_period"] in periods
        for entry in by_key.get(
            tuple(map(lease.get, JOIN_KEY)), [dict.fromkeys(QUARTILE_COLUMNS.values())]
        )
    ]
