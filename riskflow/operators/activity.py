"""Monitoring metrics for incoming reports: volume, bills, defaults and high payments.

Metrics are stored as additive totals so they can be merged across batches or files.
Means are derived after the final aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide

from riskflow.operators.ordering import with_running_sums, bucket_by_sampled_range
from riskflow.schema import ID_COL, LABEL_COL, LIMIT_COL, NEWEST_BILL, NEWEST_PAYMENT

HIGH_PAYMENT_THRESHOLD = 50_000
ANOMALY_COLUMNS = (ID_COL, NEWEST_PAYMENT, LIMIT_COL)
TOTAL_COLUMNS = (
    "total_records",
    "bill_sum",
    "bill_count",
    "default_count",
    "anomaly_count",
)


def is_high_payment(threshold: int = HIGH_PAYMENT_THRESHOLD) -> Column:
    """Return the anomaly predicate: the latest payment is strictly above the threshold."""
    return col(NEWEST_PAYMENT) > threshold


def compute_row_totals(
    reports_df: DataFrame,
    passthrough_cols: Sequence[str | Column],
    threshold: int = HIGH_PAYMENT_THRESHOLD,
) -> DataFrame:
    """Select ``passthrough_cols`` and each report's contribution to the ``TOTAL_COLUMNS``."""
    metric_exprs = (
        lit(1),
        col(NEWEST_BILL),
        col(NEWEST_BILL).isNotNull(),
        col(LABEL_COL) == 1,
        is_high_payment(threshold),
    )
    return reports_df.select(
        *passthrough_cols,
        *(
            expr.cast("bigint").alias(name)
            for name, expr in zip(TOTAL_COLUMNS, metric_exprs)
        ),
    )


def aggregate_totals(totals: DataFrame, key: str, *others: Column) -> DataFrame:
    """Sum row-level or pre-aggregated totals by ``key``. ``others`` are additional aggregate expressions."""
    return totals.groupBy(key).agg(
        *others,
        *(F.expr(f"coalesce(sum({name}), 0L) AS {name}") for name in TOTAL_COLUMNS),
    )


def mean_bill() -> Column:
    """Derive the mean latest bill from the totals, or null if no report had a bill."""
    return try_divide("bill_sum", "bill_count")


def output_columns() -> list[str | Column]:
    """Return the reported metrics, with the mean bill replacing ``bill_sum`` and ``bill_count``."""
    return [
        "total_records",
        mean_bill().alias("avg_bill_amt1"),
        "default_count",
        "anomaly_count",
    ]


def statistics(totals: DataFrame, key: str) -> DataFrame:
    return totals.select(key, *output_columns())


def with_running_bill_average(file_totals_df: DataFrame) -> DataFrame:
    """Add the cumulative record count and mean bill in file arrival order. Null arrival times sort first."""
    sort_key = struct("arrived_at", "file_path")
    cumulative_df = with_running_sums(
        bucket_by_sampled_range(file_totals_df, sort_key),
        [],
        sort_key,
        ["total_records", "bill_sum", "bill_count"],
    )
    return cumulative_df.select(
        *file_totals_df.columns,
        col("total_records_so_far").alias("records_so_far"),
        try_divide("bill_sum_so_far", "bill_count_so_far").alias(
            "running_avg_bill_amt1"
        ),
    )
