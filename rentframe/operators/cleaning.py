"""Parse the string fields of raw leases into typed columns and separate out invalid records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe import schemas
from rentframe.functions import fields
from rentframe.functions.expressions import name_sql
from rentframe.functions.fields import FieldFormat, is_parsable_sql
from rentframe.operators.rows import ValidationResult

NUMBER_FIELDS = {
    "rent": fields.DECIMAL,
    "x": fields.COORDINATE,
    "y": fields.COORDINATE,
    "no_of_bedroom": fields.BEDROOMS,
}
ALL_FIELDS = {
    **NUMBER_FIELDS,
    "area_sqft": fields.AREA_BAND,
    "lease_date": fields.MONTH_CODE,
    "ref_period": fields.QUARTER_LABEL,
}


def _values_sql(formats: Mapping[str, FieldFormat]) -> dict[str, str]:
    return {name: fmt.value.format(name) for name, fmt in formats.items()}


def _failed_fields_sql(formats: Mapping[str, FieldFormat]) -> str:
    failure_exprs = (
        f"if({is_parsable_sql({name: fmt})}, NULL, '{name}')"
        for name, fmt in formats.items()
    )
    return f"array_compact(array({', '.join(failure_exprs)}))"


def _validate_fields(
    raw: DataFrame, formats: Mapping[str, FieldFormat]
) -> ValidationResult:
    is_parsable = is_parsable_sql(formats)
    failed_fields = F.expr(_failed_fields_sql(formats))
    rejected_df = raw.filter(f"NOT {is_parsable}").withColumn(
        "failed_fields", failed_fields
    )
    return ValidationResult(raw.filter(is_parsable), rejected_df)


def _to_clean_lease(raw: DataFrame, value_exprs: Mapping[str, str]) -> DataFrame:
    """Project to the clean lease schema. The year comes from ``ref_period``, not ``lease_date``."""
    year = value_exprs["ref_period"]
    month = value_exprs["lease_date"]
    column_exprs = {name: value_exprs[name] for name in NUMBER_FIELDS} | {
        "area_sqft_formatted": value_exprs["area_sqft"],
        "lease_year": year,
        "lease_month": month,
    }
    derived_exprs = {
        "lease_date": "make_date(lease_year, lease_month, 1)",
        "lease_quarter": "int((lease_month + 2) div 3)",
    }
    clean_columns = schemas.column_names(schemas.CLEAN_LEASE)
    replaced_columns = {*schemas.column_names(schemas.RAW_LEASE_FIELDS), *clean_columns}
    return raw.withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    ).selectExpr(
        *(name_sql(name) for name in raw.columns if name not in replaced_columns),
        *(f"{derived_exprs.get(name, name)} AS {name}" for name in clean_columns),
    )


def clean_leases(raw: DataFrame, on_error: str = "drop") -> DataFrame:
    """Parse the string columns of raw leases into the ``schemas.CLEAN_LEASE`` columns.

    Other columns, such as ids, are preserved and come first. ``on_error`` controls how an
    unparsable field is handled: drop the lease (``'drop'``), set the field to null (``'null'``) or
    fail the job (``'raise'``).
    """
    is_parsable = is_parsable_sql(ALL_FIELDS)
    if on_error == "drop":
        return _to_clean_lease(raw.filter(is_parsable), _values_sql(ALL_FIELDS))
    if on_error == "null":
        return _to_clean_lease(
            raw, {name: fmt.parse_sql(name) for name, fmt in ALL_FIELDS.items()}
        )
    if on_error == "raise":
        error_sql = f"raise_error(concat_ws(' ', 'unreadable:', {_failed_fields_sql(ALL_FIELDS)}))"
        return _to_clean_lease(
            raw.filter(f"if({is_parsable}, true, {error_sql})"), _values_sql(ALL_FIELDS)
        )
    raise ValueError(f"on_error must be 'drop', 'null' or 'raise', not {on_error!r}")


def screen_leases(raw: DataFrame) -> ValidationResult:
    """Split leases into cleaned valid rows and raw invalid rows with ``failed_fields`` added."""
    valid_df, invalid_df = _validate_fields(raw, ALL_FIELDS)
    return ValidationResult(
        _to_clean_lease(valid_df, _values_sql(ALL_FIELDS)), invalid_df
    )


def screen_lease_numbers(raw: DataFrame) -> ValidationResult:
    """Validate and parse rent, coordinates and bedrooms; area bands and month codes stay strings."""
    valid_df, invalid_df = _validate_fields(raw, NUMBER_FIELDS)
    numeric_columns = {
        name: F.expr(sql) for name, sql in _values_sql(NUMBER_FIELDS).items()
    }
    return ValidationResult(valid_df.withColumns(numeric_columns), invalid_df)


def property_positions(raw: DataFrame) -> DataFrame:
    """Return the parsable ``x`` and ``y`` coordinates, even for leases with other invalid fields.

    This reads two columns and parses each distinct pair once, whereas full cleaning reads seven.
    """
    position_sql = ", ".join(
        f"{fields.COORDINATE.parse_sql(axis)} AS {axis}" for axis in "xy"
    )
    return (
        raw.select("x", "y")
        .distinct()
        .selectExpr(f"inline(array(struct({position_sql})))")
        .dropna()
    )


def rejected_fields(
    rejected_df: DataFrame, keys: Sequence[str] = ("lease_id",)
) -> DataFrame:
    """Return one row per failed field of each rejected lease, with the field's raw value."""
    map_entries = ", ".join(f"'{name}', {name}" for name in ALL_FIELDS)
    return rejected_df.withColumn(
        "field_name", F.explode_outer("failed_fields")
    ).selectExpr(*keys, "field_name", f"map({map_entries})[field_name] AS raw_value")
