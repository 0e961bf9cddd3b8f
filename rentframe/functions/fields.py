"""Parsers for the feeds' string fields: numbers, bedroom counts, floor areas and dates."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentframe.functions.expressions import is_finite_sql

UNKNOWN_BEDROOMS = -1
LANDED, NONLANDED = "landed", "nonlanded"

# The publisher's names for apartments; every other type counts as landed.
NONLANDED_TYPES = ("Non-landed Properties", "Executive Condominium")


@dataclass(frozen=True)
class FieldFormat:
    """Rules for validating a string field and parsing it as a number.

    ``text`` is matched against ``pattern``, and ``value`` computes the parsed number. Both are SQL
    templates with ``{0}`` as the column placeholder. Patterns must not match a semicolon. Strings
    longer than ``safe_length`` are also checked for numeric overflow.
    """

    pattern: str
    value: str
    text: str = "{0}"
    safe_length: int | None = None

    def parse_sql(self, column: str) -> str:
        """Return SQL that parses the column, yielding null for invalid values."""
        return (
            f"if({is_parsable_sql({column: self})}, {self.value.format(column)}, NULL)"
        )

    def parse(self, column: str) -> Column:
        """Parse a string column, returning null for invalid values."""
        return F.expr(self.parse_sql(column))


def is_parsable_sql(formats: Mapping[str, FieldFormat]) -> str:
    """Return a SQL predicate that is true if every column parses, and false (never null) otherwise.

    The columns are concatenated and matched with one regex, at half the cost of matching each.
    """
    concat_args = ", ';', ".join(
        fmt.text.format(column) for column, fmt in formats.items()
    )
    pattern = ";".join(f"(?:{fmt.pattern})" for fmt in formats.values())
    checks = [rf"concat({concat_args}) RLIKE r'\A{pattern}\z'"]
    checks += [
        f"(octet_length({fmt.text.format(column)}) <= {fmt.safe_length}"
        f" OR {is_finite_sql(fmt.value.format(column))})"
        for column, fmt in formats.items()
        if fmt.safe_length
    ]
    return f"(({' AND '.join(checks)}) IS TRUE)"


# ASCII digits with optional minus sign, fraction and surrounding spaces; rejects 'NaN', '1e3' and
# '4,500'. Adding 0 normalizes negative zero.
DECIMAL = FieldFormat(
    r" *-?\d+(?:\.\d+)? *", "try_cast({0} AS double) + 0", safe_length=300
)

# An easting or northing; null defaults to 0.
COORDINATE = FieldFormat(
    DECIMAL.pattern,
    "coalesce(try_cast({0} AS double), 0) + 0",
    "coalesce({0}, '0')",
    safe_length=300,
)

# An integer; null, empty strings and 'NA' map to -1.
BEDROOMS = FieldFormat(
    r" *-?\d+ *|NA|",
    f"if({{0}} NOT IN ('', 'NA'), try_cast({{0}} AS int), {UNKNOWN_BEDROOMS})",
    "coalesce({0}, '')",
    safe_length=9,
)

# 'a-b' parses to its midpoint. An open band such as '<=400' or '>3000 sqft' parses to its bound.
AREA_BAND = FieldFormat(
    r" *\d+ *- *\d+ *|[<>]=?\d[^;]*",
    """if(left({0}, 1) IN ('<', '>'),
          try_cast(regexp_extract({0}, '[0-9]+', 0) AS double),
          (try_cast(substring_index({0}, '-', 1) AS double)
              + try_cast(substring_index({0}, '-', -1) AS double)) / 2)""",
    "replace({0}, ';', ',')",
    safe_length=300,
)

# Extracts the month from MMYY; the leading zero is optional.
MONTH_CODE = FieldFormat(
    r" *0*(?:[1-9]|1[0-2])\d\d *", "int(try_cast({0} AS int) div 100)"
)

# Extracts the year from a label such as '2023Q1'.
QUARTER_LABEL = FieldFormat(r"[1-9]\d{3}Q[1-4]", "try_cast(left({0}, 4) AS int)")


def classify_area_band(column: str) -> Column:
    """Classify a floor area band as 'range', 'open' or 'invalid'."""
    return F.expr(
        f"""CASE WHEN NOT {is_parsable_sql({column: AREA_BAND})} THEN 'invalid'
                 WHEN left({column}, 1) IN ('<', '>') THEN 'open' ELSE 'range' END"""
    )


def classify_market_segment(property_type: Column) -> Column:
    """Map a property type to its market segment. Null and unknown types default to landed."""
    return F.when(property_type.isin(*NONLANDED_TYPES), NONLANDED).otherwise(LANDED)
