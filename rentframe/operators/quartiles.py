"""Compute and reconcile quartiles of rent per square foot, and join them to leases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentframe.functions.expressions import is_finite_sql
from rentframe.functions.fields import NONLANDED_TYPES, UNKNOWN_BEDROOMS
from rentframe.operators.joins import lookup_join
from rentframe.operators.ranking import exact_quantiles
from rentframe.operators.rows import union_batches

# Composite join key: a project can span districts, and project names are not unique.
PROJECT_QUARTER = ("project", "street", "district", "x", "y", "ref_period")
QUARTILE_LEVELS = {"psf25": 0.25, "median_psf": 0.5, "psf75": 0.75}

# Quartiles are published only for projects with at least this many leases in a quarter.
MIN_LEASES_FOR_QUARTILES = 10


def with_rent_psf(leases: DataFrame) -> DataFrame:
    """Filter to leases with a positive area and add ``rent_psf``, the rent per square foot."""
    valid_leases = leases.filter("area_sqft_formatted > 0")
    return valid_leases.withColumn(
        "rent_psf", F.try_divide("rent", "area_sqft_formatted")
    )


def with_quartiles(leases: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Left join leases to the published quartiles by project and quarter."""
    return lookup_join(leases, quartiles, PROJECT_QUARTER)


def filter_to_quartile_periods(df: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Filter to rows in quarters that have published quartiles."""
    periods = quartiles.select("ref_period").dropna().distinct()
    return lookup_join(df, periods, ["ref_period"], "left_semi")


def computed_quartiles(
    leases: DataFrame, min_leases: int = MIN_LEASES_FOR_QUARTILES
) -> DataFrame:
    """Compute exact quartiles for the non-landed projects with enough leases in a quarter."""
    nonlanded = with_rent_psf(
        leases.filter(F.col("property_type").isin(*NONLANDED_TYPES))
    )
    quartiles = exact_quantiles(
        nonlanded, PROJECT_QUARTER, F.col("rent_psf"), QUARTILE_LEVELS
    )
    return quartiles.withColumnRenamed("n_values", "leases").filter(
        F.col("leases") >= min_leases
    )


def reconcile(computed: DataFrame, published: DataFrame) -> DataFrame:
    """Compare computed and published medians, returning one row per key in either input."""
    finite_median = f"if({is_finite_sql('median_psf')}, median_psf, NULL)"
    combined = union_batches(
        [
            computed.selectExpr(
                *PROJECT_QUARTER, "false AS is_published", "median_psf AS ours"
            ),
            published.selectExpr(
                *PROJECT_QUARTER, "true AS is_published", f"{finite_median} AS theirs"
            ),
        ]
    )
    found_in = """CASE WHEN every(is_published) THEN 'published'
                       WHEN some(is_published) THEN 'both' ELSE 'computed' END"""
    return combined.groupBy(*PROJECT_QUARTER).agg(
        F.expr(found_in).alias("found_in"),
        F.max("ours").alias("computed_median"),
        F.count_if("is_published").alias("published_rows"),
        F.min("theirs").alias("published_low"),
        F.max("theirs").alias("published_high"),
        F.try_divide(F.max("ours"), F.max("theirs")).alias("ratio"),
    )


def _with_counted_quartiles(
    leases: DataFrame, quartiles: DataFrame, *exprs: str
) -> DataFrame:
    """Like ``with_quartiles``, but deduplicate quartile rows and keep their count in ``copies``."""
    selected = quartiles.selectExpr(*PROJECT_QUARTER, *exprs)
    deduplicated = selected.groupBy(*selected.columns).agg(F.count("*").alias("copies"))
    return lookup_join(leases, deduplicated, PROJECT_QUARTER).fillna({"copies": 1})


def _conditional_counts(**conditions: str) -> list[Column]:
    return [
        F.expr(f"sum(if({expr}, copies, 0)) AS {name}")
        for name, expr in conditions.items()
    ]


def quartile_positions(leases: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Count leases below, within and above their project's IQR, per district and quarter."""
    is_comparable = f"{is_finite_sql('psf25', 'psf75')} AND area_sqft_formatted != 0"
    position = f"""CASE
        WHEN ({is_comparable}) IS NOT TRUE THEN 'unrated'
        WHEN rent / area_sqft_formatted < psf25 THEN 'below'
        WHEN rent / area_sqft_formatted > psf75 THEN 'above'
        ELSE 'within' END"""
    names = ("below", "within", "above", "unrated")
    conditions = {f"n_{name}": f"position = '{name}'" for name in names}
    return (
        _with_counted_quartiles(leases, quartiles, "psf25", "psf75")
        .withColumn("position", F.expr(position))
        .groupBy("district", "ref_period")
        .agg(*_conditional_counts(**conditions))
    )


def missing_after_join(leases: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Compute ``missing_counts`` for leases joined to quartiles, avoiding duplicate-key fan-out."""
    return _aggregate_missing_counts(
        _with_counted_quartiles(
            leases, quartiles, "median_psf IS NOT NULL AS has_median"
        )
    )


def missing_counts(joined: DataFrame) -> DataFrame:
    """Count rows with missing quartiles or bedrooms per property type."""
    return _aggregate_missing_counts(
        joined.selectExpr("*", "median_psf IS NOT NULL AS has_median", "1L AS copies")
    )


def _aggregate_missing_counts(weighted_rows: DataFrame) -> DataFrame:
    return weighted_rows.groupBy("property_type").agg(
        *_conditional_counts(
            total="true",
            quartiles_missing="has_median IS NOT TRUE",
            bedrooms_missing=f"no_of_bedroom = {UNKNOWN_BEDROOMS}",
            bedrooms_present=f"no_of_bedroom != {UNKNOWN_BEDROOMS}",
        )
    )
