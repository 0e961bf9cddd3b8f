"""Market reports over cleaned leases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentframe.functions.fields import classify_market_segment
from rentframe.functions.quarters import quarter_index
from rentframe.operators.proximity import POSITION, with_stop_count
from rentframe.operators.quartiles import QUARTILE_LEVELS, with_rent_psf
from rentframe.operators.ranking import exact_quantiles
from rentframe.runtime import materialise

# At this accuracy, the quantile sketch's rank error is at most 0.1% of the group size.
SKETCH_ACCURACY = 1000

TREND_LEVELS = {
    "segment": ("segment",),
    "district": ("segment", "district"),
    "project": ("segment", "district", "project", "street"),
}


def district_quarter_summary(leases: DataFrame, stops: DataFrame) -> DataFrame:
    """Return lease count, mean rent per square foot and mean nearby stops by district and quarter.

    Leases are scanned once and pre-aggregated by position before being joined to the stops, so
    large projects don't skew the joins.
    """
    rent_psf = F.try_divide("rent", "area_sqft_formatted")
    totals = leases.groupBy("district", "ref_period", *POSITION).agg(
        F.count("*").alias("leases"),
        F.sum(rent_psf).alias("psf_total"),
        F.count(rent_psf).alias("psf_leases"),
    )
    return (
        with_stop_count(materialise(totals), stops)
        .groupBy("district", "ref_period")
        .agg(
            F.expr("sum(leases) AS leases"),
            F.expr("try_divide(sum(psf_total), sum(psf_leases)) AS mean_rent_psf"),
            F.expr(
                "sum(double(num_bus_stops) * leases) / sum(leases) AS mean_bus_stops"
            ),
        )
    )


def rent_by_stop_count(leases: DataFrame, stops: DataFrame) -> DataFrame:
    """Return mean rent and exact median rent per square foot by segment and nearby stop count."""
    keys = ["segment", "num_bus_stops"]
    totals = (
        with_rent_psf(leases)
        .groupBy(
            classify_market_segment(F.col("property_type")).alias("segment"),
            *POSITION,
            "rent_psf",
        )
        .agg(F.count("*").alias("leases"), F.sum("rent").alias("total_rent"))
    )
    totals = with_stop_count(materialise(totals), stops)
    means = totals.groupBy(*keys).agg(
        F.expr("sum(leases) AS leases"),
        F.count_distinct(*POSITION).alias("locations"),
        F.expr("sum(total_rent) / sum(leases) AS mean_rent"),
    )
    medians = exact_quantiles(
        totals,
        keys,
        F.col("rent_psf"),
        {"median_rent_psf": 0.5},
        weight=F.col("leases"),
    )
    return means.join(medians.drop("n_values"), keys)


def rent_trends(leases: DataFrame) -> DataFrame:
    """Return median rent per square foot by group and quarter, with QoQ and YoY ratios.

    Leases are scanned once and pre-aggregated to counts per value before being replicated for each
    grouping level. A ratio is null if the group had no leases in the exact comparison quarter.
    """
    dimensions = TREND_LEVELS["project"]
    rent_counts = (
        with_rent_psf(leases.filter("rent > 0"))
        .withColumn("segment", classify_market_segment(F.col("property_type")))
        .groupBy(*dimensions, "ref_period", "rent_psf")
        .count()
    )
    group_keys = ["group_level", *dimensions]
    stack_args = ", ".join(
        ", ".join(
            [
                f"'{level}'",
                *(name if name in level_keys else "NULL" for name in dimensions),
            ]
        )
        for level, level_keys in TREND_LEVELS.items()
    )
    stack_sql = f"stack({len(TREND_LEVELS)}, {stack_args}) AS ({', '.join(group_keys)})"
    medians = exact_quantiles(
        rent_counts.selectExpr(stack_sql, "ref_period", "rent_psf", "count"),
        [*group_keys, "ref_period"],
        F.col("rent_psf"),
        {"median_rent_psf": 0.5},
        weight=F.col("count"),
    )
    window = Window.partitionBy(*group_keys).orderBy(quarter_index(F.col("ref_period")))

    def ratio_to_prior(n_quarters: int) -> Column:
        prior_median = F.max("median_rent_psf").over(
            window.rangeBetween(-n_quarters, -n_quarters)
        )
        return F.try_divide("median_rent_psf", prior_median)

    ratios = {"quarter_ratio": ratio_to_prior(1), "year_ratio": ratio_to_prior(4)}
    return medians.withColumnRenamed("n_values", "leases").withColumns(ratios)


def approximate_district_quartiles(leases: DataFrame) -> DataFrame:
    """Estimate quartiles of rent per square foot per district and quarter in one pass."""
    quartiles = F.percentile_approx(
        "rent_psf", list(QUARTILE_LEVELS.values()), SKETCH_ACCURACY
    )
    return (
        with_rent_psf(leases)
        .groupBy("district", "ref_period")
        .agg(
            F.count("*").alias("leases"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(QUARTILE_LEVELS)
            ),
        )
    )
