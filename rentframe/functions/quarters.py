"""Expressions for quarter labels such as '2023Q1' and the quarterly release calendar."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentframe.functions.fields import QUARTER_LABEL

PUBLISHED_QUARTERS = 12


def is_quarter_label(text: Column) -> Column:
    """Check whether the entire string is a quarter label such as '2023Q1'."""
    return text.rlike(rf"\A{QUARTER_LABEL.pattern}\z")


def quarter_label(date_col: Column) -> Column:
    """Return the quarter label for a date."""
    return F.concat_ws(
        "Q", F.year(date_col).cast("string"), F.quarter(date_col).cast("string")
    )


def quarter_index(label: Column) -> Column:
    """Convert a quarter label to an integer index; consecutive quarters differ by one."""
    year = F.substring(label, 1, 4)
    quarter = F.substring(label, -1, 1)
    return 4 * year.try_cast("int") + quarter.try_cast("int")


def period_code(label: Column) -> Column:
    """Convert a quarter label to the feed's period code, e.g. '2014Q1' to '14q1'."""
    return F.translate(F.substring(label, -4, 4), "Q", "q")


def quarter_partition(label: Column) -> Column:
    """Return the partition value for a quarter label; invalid labels map to 'other'."""
    return F.when(is_quarter_label(label), label).otherwise("other")


def release_date(date_col: Column) -> Column:
    """Return the fourth Friday of a date's quarter, when the previous quarter is released."""
    first_friday = F.next_day(F.date_sub(F.trunc(date_col, "quarter"), 1), "Fri")
    return F.date_add(first_friday, 21)


def published_quarter(as_of_date: Column, quarters_back: Column | int = 0) -> Column:
    """Return the label of the latest quarter published as of a date, minus ``quarters_back``."""
    lag_quarters = F.when(as_of_date > release_date(as_of_date), 1).otherwise(2)
    return quarter_label(F.add_months(as_of_date, (lag_quarters + quarters_back) * -3))


def is_published(
    label: Column, run_date: date, num_quarters: int = PUBLISHED_QUARTERS
) -> Column:
    """Check whether a quarter label is within the publication window on the run date.

    The bounds are constant-folded, so the predicate can prune partitions and row groups.
    """
    as_of = F.lit(run_date.isoformat()).cast("date")
    in_window = label.between(
        published_quarter(as_of, num_quarters - 1), published_quarter(as_of)
    )
    return in_window & is_quarter_label(label)
