"""String parsing, null handling and deduplication."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskflow.functions.text import parse_integer
from riskflow.operators.profiling import compute_column_totals
from riskflow.schema import ACCOUNT_TYPES, FEATURE_COLUMNS
from riskflow.sql_text import quoted


def parse_integer_columns(
    df: DataFrame, column_types: Mapping[str, str] = ACCOUNT_TYPES
) -> DataFrame:
    """Parse the given string columns as integers, with null for invalid values. Other columns pass through."""
    return df.withColumns(
        {name: parse_integer(name, sql_type) for name, sql_type in column_types.items()}
    )


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op step that blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions. If those
    expressions parse strings, the parsing would be repeated for every column reference.
    """
    return df.selectExpr("inline(array(struct(*)))")


def fill_nulls(df: DataFrame, fill_values: Mapping[str, int]) -> DataFrame:
    """Replace nulls in the given columns with constants. Supports streaming DataFrames."""
    return df.fillna(dict(fill_values)) if fill_values else df


def fill_with_means(
    df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Impute nulls with the column mean, truncated toward zero. All-null columns stay null."""
    return fill_nulls(df, compute_column_totals(df, columns).truncated_means)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all columns).

    Unlike ``dropna``, plain ``IS NOT NULL`` predicates are pushed down into a Parquet scan.
    """
    return df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns or df.columns)
    )


def deduplicate(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the distinct combinations of ``columns`` (default: all columns), treating nulls as equal.

    Each task deduplicates locally before the shuffle, so even a heavily duplicated row causes no skew.
    """
    return df.select(*(columns or df.columns)).distinct()
