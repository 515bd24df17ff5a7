"""Data profiling: previews, missing values, means and ranges. Each report takes a single pass."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count_if,
    expr,
    inline,
    isnull,
)

from riskflow.functions.text import is_blank_sql, parse_integer_sql
from riskflow.literals import create_literal_df
from riskflow.schema import ACCOUNT_TYPES
from riskflow.sql_text import string_literal, quoted


@dataclass(frozen=True)
class ColumnTotals:
    """Exact non-null counts and sums for a set of integer columns."""

    rows: int
    counts: Mapping[str, int]
    sums: Mapping[str, int]

    @property
    def missing(self) -> dict[str, int]:
        return {name: self.rows - count for name, count in self.counts.items()}

    @property
    def truncated_means(self) -> dict[str, int]:
        """The means truncated toward zero, for columns with at least one non-null value."""
        return {
            name: int(Fraction(self.sums[name], count))
            for name, count in self.counts.items()
            if count
        }


def compute_column_totals(df: DataFrame, columns: Sequence[str]) -> ColumnTotals:
    """Count and sum the columns. Sums use decimal, since no other type holds a sum of 64-bit ids exactly."""
    counts = ", ".join(f"count({quoted(name)})" for name in columns)
    sums = ", ".join(
        f"coalesce(sum(CAST({quoted(name)} AS decimal(28,0))), 0)" for name in columns
    )
    row_count, counts, sums = df.selectExpr(
        "count(*)", f"array({counts})", f"array({sums})"
    ).first()
    return ColumnTotals(
        row_count, dict(zip(columns, counts)), dict(zip(columns, map(int, sums)))
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate many columns at once into one row per group and ``column_name``.

    ``build_aggregates`` returns a column's SQL aggregate expressions, keyed by output name. The table
    is aggregated in wide format and only the result is unpivoted, so input rows are never exploded.
    """
    struct_exprs = (
        f"struct({string_literal(name)} AS column_name, "
        + ", ".join(
            f"{aggregate} AS {quoted(alias)}"
            for alias, aggregate in build_aggregates(name).items()
        )
        + ")"
        for name in columns
    )
    wide_df = df.groupBy(*by).agg(
        expr(f"array({', '.join(struct_exprs)})").alias("_records")
    )
    return wide_df.select(*by, inline("_records"))


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the value count, null count, mean, minimum and maximum of each integer column.

    Four aggregation buffers for each of 25 columns exceed Spark's codegen limit for one aggregate. Exploding
    the values and grouping by column position is twice as fast, and still aggregates before the shuffle.
    """
    names = list(columns or df.columns)
    values_sql = f"CAST(array({', '.join(map(quoted, names))}) AS array<bigint>)"
    exploded = df.selectExpr(f"posexplode({values_sql}) AS (place, value)").withColumn(
        "is_gap", isnull("value")
    )
    placeholder_rows = create_literal_df(
        df.sparkSession, zip(range(len(names))), "place int"
    )
    return (
        exploded.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            expr(f"array({', '.join(map(string_literal, names))})[place]").alias(
                "column_name"
            ),
            F.count("value").alias("value_count"),
            count_if("is_gap").alias("null_count"),
            avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .drop("place")
    )


def count_missing_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Return ``missing_count`` and ``total_records`` per group and column, optionally weighted by ``weight_col``."""
    weight_sql = quoted(weight_col) if weight_col else "1L"

    def build_aggregates(name: str) -> dict[str, str]:
        return {
            "missing_count": f"coalesce(sum(if({quoted(name)} IS NULL, {weight_sql}, 0L)), 0L)",
            "total_records": f"coalesce(sum({weight_sql}), 0L)",
        }

    return aggregate_per_column(df, columns, build_aggregates, by)


def count_unparseable_fields(
    raw_df: DataFrame, types: Mapping[str, str] = ACCOUNT_TYPES
) -> DataFrame:
    """Count the strings in each column that do not parse as integers, and how many of those are blank."""

    def build_aggregates(name: str) -> dict[str, str]:
        return {
            "missing_count": f"count(*) - count({parse_integer_sql(quoted(name), types[name])})",
            "empty_count": f"count_if({is_blank_sql(quoted(name))})",
        }

    return aggregate_per_column(raw_df, list(types), build_aggregates).selectExpr(
        "*",
        "missing_count - empty_count AS unreadable_count",
        "missing_count > 0 AS has_missing",
    )


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows sorted by all columns, nulls last, so the result is independent of storage layout.

    An initial pass over only the first column finds an upper bound, which lets the full scan skip other rows.
    """
    first_col = col(quoted(df.columns[0]))
    lowest_keys = df.select(first_col).dropna().orderBy(first_col).take(num_rows)
    if lowest_keys and len(lowest_keys) == num_rows:
        df = df.filter(first_col <= lowest_keys[-1][0])
    return df.orderBy(*(asc_nulls_last(quoted(name)) for name in df.columns)).limit(
        num_rows
    )
