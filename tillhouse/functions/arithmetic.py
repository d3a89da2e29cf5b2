"""Exactly rounded ratios and monetary aggregates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count, lit, nullif

from tillhouse.schema import MONEY_TOTAL

# Enough precision for the product of two row counts, plus two decimal places for cents.
EXACT_DECIMAL = "decimal(30,2)"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Return the quotient as a decimal, rounded half away from zero, or null if the denominator is 0.

    Double or decimal division followed by ``round`` rounds twice, which can give the wrong result near a tie.
    Integer division with one extra digit avoids this.
    """
    scale_factor = 10 ** (scale + 1)
    scaled_numerator = as_column(numerator).cast(EXACT_DECIMAL) * scale_factor
    scaled_quotient = call_function(
        "div", scaled_numerator, nullif(as_column(denominator), lit(0))
    )
    return F.round(scaled_quotient * lit(Decimal(1) / scale_factor), scale)


def percent(part: Column | str, total: Column | str, scale: int = 2) -> Column:
    """Return ``part`` as a rounded percentage of ``total``."""
    return rounded_ratio(as_column(part).cast(EXACT_DECIMAL) * 100, total, scale).cast(
        "double"
    )


def percent_of_total(column: str, scale: int = 2) -> Column:
    """Return each row's percentage of the column total. For small summaries only: the window is unpartitioned."""
    return percent(column, F.sum(column).over(Window.partitionBy()), scale)


def rounded_mean(column: Column | str, scale: int) -> Column:
    """Return an aggregate expression for the rounded mean of the non-null values."""
    return rounded_ratio(F.sum(column), count(column), scale).cast("double")


def money_sum(amount: Column | str) -> Column:
    """Return an aggregate expression for the sum of the non-null amounts."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_mean(amount: Column | str) -> Column:
    """Return an aggregate expression for the mean of the non-null amounts, rounded to the cent."""
    return rounded_ratio(F.sum(amount), count(amount), 2).cast(MONEY_TOTAL)


def coalesce_zero(column: Column | str) -> Column:
    return coalesce(column, lit(0))
