"""Tests for field parsing, lease cleaning and the publication calendar."""

import calendar
import random
from datetime import date, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from rentframe import schemas
from rentframe.functions import fields, quarters
from rentframe.operators import cleaning, quality
from rentframe.plans import revisions
from rentframe.plans.refresh import load_leases_strictly
from rentframe.sources.tables import create_scratch_database
from tests import plain_feeds
from tests.support import (
    assert_same_rows,
    group_rows,
    select_columns,
    get_physical_plan,
    make_raw_lease,
    to_records,
    table,
)

OVERSIZED_NUMBER = "9" * 400
PARSING_CASES = {
    "rent": {
        "4500": 4500.0,
        " -12.50 ": -12.5,
        "0": 0.0,
        "-0": 0.0,
        "007": 7.0,
        "0" * 400 + "1": 1.0,
        "NaN": None,
        "4,500": None,
        "1e3": None,
        "+5": None,
        "5.": None,
        ".5": None,
        "5d": None,
        "5\n": None,
        "\t5": None,
        "٥": None,
        "1;2": None,
        "": None,
        None: None,
        OVERSIZED_NUMBER: None,
    },
    "x": {"12.5": 12.5, None: 0.0, "": None, "n/a": None},
    "y": {"-3": -3.0, None: 0.0, "Infinity": None},
    "no_of_bedroom": {
        "3": 3,
        " 02 ": 2,
        "-1": -1,
        "NA": -1,
        "": -1,
        None: -1,
        "2147483647": 2147483647,
        "na": None,
        " ": None,
        "NA ": None,
        "3+1": None,
        "2.5": None,
        "2147483648": None,
    },
    "area_sqft": {
        "1000-1100": 1050.0,
        " 900 - 1001 ": 950.5,
        "0-0": 0.0,
        "<=1000": 1000.0,
        "<500": 500.0,
        ">=8000": 8000.0,
        ">3000 sqft; 2-storey\n": 3000.0,
        "1200": None,
        "1-2-3": None,
        "900–1000": None,
        "> 5": None,
        " >5": None,
        "-5-6": None,
        "": None,
        None: None,
        f">{OVERSIZED_NUMBER}": None,
    },
    "lease_date": {
        "0223": 2,
        "223": 2,
        "0299": 2,
        " 001299 ": 12,
        "100": 1,
        "1000": 10,
        "99": None,
        "0023": None,
        "1300": None,
        "-223": None,
        "02/23": None,
        "": None,
        None: None,
    },
    "ref_period": {
        "2023Q1": 2023,
        "1000Q4": 1000,
        "0999Q1": None,
        "2023Q5": None,
        "2023q1": None,
        "2023Q1 ": None,
        "2023Q1\n": None,
    },
}


@pytest.mark.parametrize("name", PARSING_CASES)
def test_parses_field_formats(spark, name):
    raw_df = table(spark, "text string", [(text,) for text in PARSING_CASES[name]])
    parsed_df = raw_df.select("text", cleaning.ALL_FIELDS[name].parse("text"))
    assert dict(parsed_df.collect()) == PARSING_CASES[name]


def test_every_lease_is_cleaned_or_rejected_with_failed_fields(spark):
    rng = random.Random(1)
    raw_rows = [
        make_raw_lease(
            lease_id,
            **{
                name: rng.choice(list(PARSING_CASES[name]))
                for name in rng.sample(list(PARSING_CASES), 2)
            },
        )
        for lease_id in range(1500)
    ]
    valid_df, invalid_df = cleaning.screen_leases(
        table(spark, schemas.RAW_LEASES, raw_rows)
    )
    expected_failures = [
        {"lease_id": lease["lease_id"], "field_name": name, "raw_value": lease[name]}
        for lease in raw_rows
        for name in PARSING_CASES
        if PARSING_CASES[name].get(lease[name], "readable") is None
    ]
    assert_same_rows(valid_df, plain_feeds.clean_valid_leases(raw_rows))
    assert_same_rows(cleaning.rejected_fields(invalid_df), expected_failures)
    assert_same_rows(
        invalid_df.drop("failed_fields"),
        [row for row in raw_rows if not plain_feeds.cleaned(row)],
    )


def test_embedded_delimiter_does_not_shift_fields(spark):
    malformed_lease = make_raw_lease(1, lease_date="0223;2023Q1", ref_period="")
    assert cleaning.clean_leases(
        table(spark, schemas.RAW_LEASES, [malformed_lease])
    ).isEmpty()


def test_error_modes(spark):
    raw_df = table(
        spark,
        schemas.RAW_LEASES,
        [make_raw_lease(1), make_raw_lease(2, lease_date="1323")],
    )
    cleaned_rows = select_columns(
        cleaning.clean_leases(raw_df, on_error="null"), "lease_date", "rent"
    )
    assert cleaned_rows == [
        {"lease_date": date(2023, 2, 1), "rent": 4500},
        {"lease_date": None, "rent": 4500},
    ]
    with pytest.raises(SparkRuntimeException, match="unreadable: lease_date"):
        cleaning.clean_leases(raw_df, on_error="raise").collect()
    with pytest.raises(ValueError, match="on_error"):
        cleaning.clean_leases(raw_df, on_error="ignore")


def test_downstream_filter_does_not_evaluate_invalid_dates(spark, tmp_path):
    rows = [
        make_raw_lease(1),
        make_raw_lease(2, lease_date="1323"),
        make_raw_lease(3, lease_date="9999999"),
    ]
    table(spark, schemas.RAW_LEASES, rows).write.parquet(str(tmp_path / "raw"))
    leases_df = cleaning.clean_leases(spark.read.parquet(str(tmp_path / "raw")))
    assert (
        leases_df.filter("lease_date IS NOT NULL")
        .filter("lease_date > '2020-01-01'")
        .count()
        == 1
    )


def test_strict_load_is_all_or_nothing(spark):
    table_name = f"{create_scratch_database(spark, 'test')}.leases"
    valid_df = table(spark, schemas.RAW_LEASES, [make_raw_lease(1), make_raw_lease(2)])
    invalid_df = table(
        spark,
        schemas.RAW_LEASES,
        [make_raw_lease(3), make_raw_lease(5, x=""), make_raw_lease(4, x="", rent="")],
    )
    report_df = load_leases_strictly(valid_df, table_name)
    assert set(group_rows(report_df, "bad_rows", "published", "table_rows")) == {
        (0, True, 2)
    }
    failures = (
        load_leases_strictly(invalid_df, table_name).filter("bad_rows > 0").collect()
    )
    assert failures == [("rent", 1, 4, False, 2), ("x", 2, 4, False, 2)]
    assert set(group_rows(spark.table(table_name), "lease_id")) == {1, 2}


def test_imputes_bedrooms_with_exact_median_per_property_type(spark):
    rows = [
        make_raw_lease(n, no_of_bedroom=text) for n, text in enumerate(["2", "3", "NA"])
    ]
    rows += [make_raw_lease(3, no_of_bedroom="", property_type="Executive Condominium")]
    rows += [make_raw_lease(4, property_type=None)]
    imputed_df = quality.impute_bedrooms(
        cleaning.clean_leases(table(spark, schemas.RAW_LEASES, rows))
    )
    assert dict(imputed_df.select("lease_id", "bedrooms").collect()) == {
        0: 2,
        1: 3,
        2: 2.5,
        3: None,
    }


def test_null_and_misspelt_property_types_default_to_landed(spark):
    types_df = table(
        spark,
        "kind string",
        [(None,), ("Executive Condominium ",), ("Executive Condominium",)],
    )
    segments = types_df.select(fields.classify_market_segment(F.col("kind"))).collect()
    assert segments == [("landed",), ("landed",), ("nonlanded",)]


def test_request_plan_matches_publication_calendar_for_every_run_date(spark):
    days = [date(2021, 1, 1) + timedelta(n) for n in range(1461)]
    plan = group_rows(
        revisions.build_request_plan(table(spark, "run_date date", zip(days))),
        "run_date",
    )
    for day in days:
        weeks = calendar.monthcalendar(day.year, month := (day.month - 1) // 3 * 3 + 1)
        release_date = date(day.year, month, [week[4] for week in weeks if week[4]][3])
        last_quarter = day.year * 4 + month // 3 - (1 if day > release_date else 2)
        labels = [
            f"{n // 4}Q{n % 4 + 1}" for n in range(last_quarter - 11, last_quarter + 1)
        ]
        assert [row["ref_period"] for row in plan[day]] == labels
        assert (plan[day][0]["release_date"], plan[day][0]["period_code"]) == (
            release_date,
            labels[0][2:].lower(),
        )


def test_retention_filter_is_pushed_down_and_requires_exact_labels(spark, tmp_path):
    labels = ["2020Q4", "2021Q1", "2022Q5", "2022Q1 ", "2023Q4", "2024Q1"]
    table(spark, "ref_period string", zip(labels)).write.parquet(str(tmp_path / "raw"))
    raw_df = spark.read.parquet(str(tmp_path / "raw"))
    retained_df = raw_df.filter(
        quarters.is_published(F.col("ref_period"), date(2024, 4, 26))
    )
    assert sorted(row["ref_period"] for row in to_records(retained_df)) == [
        "2021Q1",
        "2023Q4",
    ]
    assert "GreaterThanOrEqual(ref_period,2021Q1)" in get_physical_plan(retained_df)
