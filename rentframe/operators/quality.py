"""Data quality checks and imputation for valid leases with missing or inconsistent values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe.functions import fields
from rentframe.operators.cleaning import clean_leases
from rentframe.operators.ranking import exact_quantiles


def date_conflicts(raw_leases: DataFrame) -> DataFrame:
    """Return leases whose month code conflicts with their reported year or quarter."""
    return (
        clean_leases(raw_leases.withColumn("lease_code", F.col("lease_date")))
        .selectExpr(
            "lease_id",
            "ref_period",
            "lease_code",
            "lease_date",
            "try_cast(lease_code AS int) % 100 != lease_year % 100 AS year_differs",
            "string(lease_quarter) != right(ref_period, 1) AS quarter_differs",
        )
        .filter("year_differs OR quarter_differs")
    )


def missing_value_flags(leases: DataFrame) -> DataFrame:
    """Return leases with missing or unexpected bedrooms, coordinates or district."""
    bedrooms_unknown = f"no_of_bedroom = {fields.UNKNOWN_BEDROOMS}"
    flags = {
        "bedrooms_missing": f"segment = '{fields.NONLANDED}' AND {bedrooms_unknown}",
        "bedrooms_unexpected": f"segment = '{fields.LANDED}' AND NOT {bedrooms_unknown}",
        "unlocated": "x = 0 OR y = 0",
        "district_missing": "district IS NULL",
    }
    return (
        leases.withColumn(
            "segment", fields.classify_market_segment(F.col("property_type"))
        )
        .selectExpr(
            "lease_id",
            "segment",
            *(f"{expr} AS {name}" for name, expr in flags.items()),
        )
        .filter(" OR ".join(flags))
    )


def impute_bedrooms(leases: DataFrame) -> DataFrame:
    """Return non-landed leases with ``bedrooms``, imputed with the exact median per property type.

    ``was_missing`` flags the imputed rows. The broadcast table has one row per non-landed type.
    """
    nonlanded = leases.filter(
        F.col("property_type").isin(*fields.NONLANDED_TYPES)
    ).withColumn("was_missing", F.col("no_of_bedroom") == fields.UNKNOWN_BEDROOMS)
    medians = exact_quantiles(
        nonlanded.filter("NOT was_missing"),
        ["property_type"],
        F.col("no_of_bedroom"),
        {"typical": 0.5},
    )
    return (
        nonlanded.join(F.broadcast(medians), "property_type", "left")
        .withColumn(
            "bedrooms", F.expr("if(was_missing, typical, double(no_of_bedroom))")
        )
        .drop("typical", "n_values")
    )
