"""Bucketing of numeric columns into labeled categories and histogram bins."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, least, lit, when

from riskflow.schema import LIMIT_COL

# Credit limit categories and their inclusive upper bounds. The last category is unbounded.
LIMIT_CATEGORIES = ("Low", "Medium", "High")
LIMIT_EDGES = (50_000, 200_000)


def bucketize(column: str, edges: Sequence[int], labels: Sequence[str]) -> Column:
    """Label values using ``edges`` as inclusive upper bounds. Larger values and nulls get the last label."""
    if not edges or len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError("bands need ascending edges and one label more than edges")
    value = col(column)
    case_expr = when(value <= edges[0], labels[0])
    for edge, label in zip(edges[1:], labels[1:]):
        case_expr = case_expr.when(value <= edge, label)
    return case_expr.otherwise(labels[-1])


def limit_category(column: str = LIMIT_COL) -> Column:
    """Categorize credit limits as Low, Medium or High. Null limits map to High."""
    return bucketize(column, LIMIT_EDGES, LIMIT_CATEGORIES)


def strict_limit_category(column: str = LIMIT_COL) -> Column:
    """Categorize positive credit limits as Low, Medium or High. All other values map to null."""
    return when(col(column) > 0, limit_category(column))


def equal_width_bin(column: str, low: int, high: int, bins: int) -> Column:
    """Return an integer's zero-based bin index among ``bins`` equal-width bins from ``low`` to ``high``.

    Each bin includes its lower edge, and the last also includes ``high``. Values below the range map to -1
    and values above it map to ``bins``. Integer division avoids rounding errors at bin edges.
    """
    if bins < 1 or high < low:
        raise ValueError("a histogram needs at least one bin and low <= high")
    value = col(column).cast("bigint")
    bin_index = call_function("div", (value - low) * bins, lit(max(high - low, 1)))
    return (
        when(value < low, -1)
        .when(value > high, bins)
        .when(value.isNotNull(), least(bin_index, lit(bins - 1)))
    ).cast("int")
