"""Arithmetic on monetary amounts that avoids 32-bit overflow and unintended rounding."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

from riskflow.sql_text import quoted


def row_sum(columns: Sequence[str]) -> Column:
    """Return the row-wise sum of ``columns`` as a bigint, or null if any value is null."""
    return expr(" + ".join(f"CAST({quoted(name)} AS bigint)" for name in columns))


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of ``columns``, or null if any value is null."""
    return row_sum(columns) / len(columns)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a percentage, rounded half away from zero to two decimal places.

    Uses decimal division because a double stores a value like 1.005 just below the rounding midpoint.
    """
    return F.round(
        try_divide(numerator.cast("decimal(19,0)") * 100, denominator), 2
    ).cast("double")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def scale_amount(column: str, factor: Decimal) -> Column:
    """Multiply an integer amount by an exact decimal factor and round half away from zero to a bigint."""
    return F.round(col(column) * lit(factor)).cast("bigint")
