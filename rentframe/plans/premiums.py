"""Estimate each property's rent premium or discount, controlling for floor area and lease date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe.functions.expressions import double_sql
from rentframe.models.dataset import Dataset, filter_valid_rows
from rentframe.models.features import Encoder, Feature
from rentframe.models.level_effects import fit_level_effects
from rentframe.models.presets import NUMERIC_FEATURES
from rentframe.plans.segments import read_model_tables, apply_per_segment

PROPERTY_KEYS = ("project", "street")

# Features whose slopes are shared by all properties, keyed by output column name.
SLOPES = {
    "area_slope": "area_sqft_formatted",
    "year_slope": "lease_year",
    "month_slope": "lease_month",
}

# An MAE below this is numerical noise and is reported as 0.
_NOISE_THRESHOLD = 1e-4


def rent_premiums(
    spark: SparkSession,
    landed_table: str,
    nonlanded_table: str,
    columns: Sequence[str] = PROPERTY_KEYS,
    controls: Sequence[str] = (),
) -> DataFrame:
    """Estimate the rent premium of each group defined by ``columns``, at any cardinality.

    Regresses each segment's log rent on area, year and month, with a fixed effect per group and
    per level of each column in ``controls``. A ``premium`` of 1.1 means 10% above the typical
    training lease; groups with no training rows get 1. ``test_mae`` is the mean absolute error
    in rent on the group's holdout leases, or null if it has none.
    """
    encoder = Encoder(tuple(map(Feature, SLOPES.values())))

    def prepare(segment: str, table: DataFrame) -> Dataset:
        valid_df = filter_valid_rows(table, NUMERIC_FEATURES[segment])
        return Dataset.prepare(valid_df, encoder.names, [*columns, *controls])

    def estimate_premiums(segment: str, data: Dataset) -> DataFrame:
        categories = [columns, *([name] for name in controls)]
        model = fit_level_effects(data.train, encoder, categories).model
        metrics = (
            model.predict(data.test)
            .groupBy(model.design.level(0).alias("level"))
            .agg(
                F.count("*").alias("test_rows"),
                F.expr("avg(abs(rent - predicted)) AS mae"),
            )
        )
        slopes = zip(SLOPES, model.typical.coefficients[1:])
        return metrics.join(
            model.effects.filter("level.category = 0"), "level", "full"
        ).selectExpr(
            *(f"level.values[{index}] AS {name}" for index, name in enumerate(columns)),
            "coalesce(n_rows, 0) AS train_rows",
            "coalesce(test_rows, 0) AS test_rows",
            "exp(coalesce(effect, 0)) AS premium",
            *(f"{double_sql(slope)} AS {name}" for name, slope in slopes),
            f"if(mae < {double_sql(_NOISE_THRESHOLD)}, 0D, mae) AS test_mae",
        )

    fields = [f"{name} string" for name in columns] + [
        "train_rows bigint",
        "test_rows bigint",
    ]
    fields += [f"{name} double" for name in ("premium", *SLOPES, "test_mae")]
    tables = read_model_tables(spark, landed_table, nonlanded_table)
    return apply_per_segment(
        tables, estimate_premiums, ", ".join(fields), prepare=prepare
    )
