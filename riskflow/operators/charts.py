"""Aggregations for the dashboard's cards and charts.

All support streaming DataFrames except :func:`histogram`, which must first collect the data's min and max.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from riskflow.functions.bands import equal_width_bin
from riskflow.operators.cleaning import drop_incomplete
from riskflow.operators.profiling import aggregate_per_column
from riskflow.schema import LABEL_COL, LIMIT_COL, STATUS_COLUMNS
from riskflow.sql_text import quoted

HISTOGRAM_BINS = 50
SCATTER_COLUMNS = ("age", LIMIT_COL, LABEL_COL)


def summary_card_aggregates(
    limit: str = LIMIT_COL, label: str = LABEL_COL
) -> list[Column]:
    """Return aggregates for the row count, mean credit limit and percentage of labelled accounts that default."""
    return [
        count("*").alias("total_customers"),
        avg(limit).alias("avg_credit_limit"),
        (avg(label) * 100).alias("default_rate"),
    ]


def summary_cards(
    accounts: DataFrame, limit: str = LIMIT_COL, label: str = LABEL_COL
) -> DataFrame:
    """Compute :func:`summary_card_aggregates` over all accounts."""
    return accounts.agg(*summary_card_aggregates(limit, label))


def count_by_bin(
    rows: DataFrame,
    column: str,
    low: int,
    high: int,
    bins: int = HISTOGRAM_BINS,
    weight: str | None = None,
) -> DataFrame:
    """Count the values in each non-empty bin. Bins -1 and ``bins`` hold out-of-range values."""
    non_null_df = rows.filter(col(column).isNotNull())
    return non_null_df.groupBy(
        equal_width_bin(column, low, high, bins).alias("bin_no")
    ).agg((F.sum(weight) if weight else count("*")).alias("account_count"))


def histogram(
    rows: DataFrame,
    column: str = LIMIT_COL,
    bins: int = HISTOGRAM_BINS,
    weight: str | None = None,
) -> DataFrame:
    """Return edges and counts for equal-width bins from the column's min to its max, including empty bins.

    A constant column yields one bin; an empty or all-null column yields none. ``weight`` names an optional weight column.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    num_output_bins = 0 if low is None else 1 if low == high else bins
    low, high = low or 0, high or 0
    zero_counts_df = rows.sparkSession.range(0, num_output_bins, 1, 1).selectExpr(
        "CAST(id AS int) AS bin_no", "0L AS account_count"
    )
    counts_df = count_by_bin(rows, column, low, high, bins, weight).unionByName(
        zero_counts_df
    )
    bin_index = col("bin_no").cast("bigint")
    return counts_df.groupBy("bin_no").agg(
        (low + bin_index * (high - low) / bins).alias("bin_low"),
        (low + (bin_index + 1) * (high - low) / bins).alias("bin_high"),
        F.sum("account_count").alias("account_count"),
    )


def count_scatter_points(
    rows: DataFrame, columns: Sequence[str] = SCATTER_COLUMNS
) -> DataFrame:
    """Count the rows at each distinct scatter plot point, excluding points with a null in ``columns``."""
    return (
        drop_incomplete(rows, columns)
        .groupBy(*columns)
        .agg(count("*").alias("point_count"))
    )


def default_share_by(
    accounts: DataFrame, key: str = "education", label: str = LABEL_COL
) -> DataFrame:
    """Compute the fraction of labelled accounts that default, for each non-null value of ``key``."""
    non_null_df = accounts.filter(col(key).isNotNull())
    return non_null_df.groupBy(key).agg(
        count(label).alias("labelled_records"), avg(label).alias("default_share")
    )


def average_status_by_month(
    accounts: DataFrame, statuses: Sequence[str] = STATUS_COLUMNS
) -> DataFrame:
    """Compute the mean payment status per month, where month 1 is the most recent."""

    def build_aggregates(col_name: str) -> dict[str, str]:
        return {
            "month_no": str(statuses.index(col_name) + 1),
            "value_count": f"count({quoted(col_name)})",
            "avg_status": f"avg({quoted(col_name)})",
        }

    return aggregate_per_column(accounts, statuses, build_aggregates).withColumnRenamed(
        "column_name", "status_column"
    )
