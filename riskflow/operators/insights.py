"""Portfolio analytics: bills, payments and default rates.

Each query is a single aggregation over only the columns it needs. Partial aggregation reduces each
task's rows to one per group before the shuffle, so skewed group sizes do not matter.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    grouping,
    inline,
    lit,
    when,
)

from riskflow.functions.arithmetic import rounded_percent, row_sum
from riskflow.schema import (
    BILL_COLUMNS,
    CATEGORY_COL,
    LABEL_COL,
    PAYMENT_COLUMNS,
    STATUS_COLUMNS,
)

TREND_MONTHS = {
    "avg_bill_sept": BILL_COLUMNS[0],
    "avg_bill_aug": BILL_COLUMNS[1],
    "avg_bill_july": BILL_COLUMNS[2],
}


def compute_bill_trend(
    accounts: DataFrame, month_columns: Mapping[str, str] = TREND_MONTHS
) -> DataFrame:
    """Return a single row with the mean of each month's bill column."""
    return accounts.agg(
        *(avg(column).alias(name) for name, column in month_columns.items())
    )


def default_rate_by(
    accounts: DataFrame, key: str, label_col: str = LABEL_COL
) -> DataFrame:
    """Compute the account count, default count and default percentage per ``key``, highest rate first.

    Unlabeled accounts count in the denominator, and null keys form their own group.
    """
    counts = accounts.groupBy(key).agg(*_default_count_aggregates(label_col))
    return _with_default_rate(counts).orderBy(desc_nulls_last("default_rate"), key)


def default_rate_by_dimensions(
    accounts: DataFrame, dimensions: Sequence[str], label_col: str = LABEL_COL
) -> DataFrame:
    """Compute :func:`default_rate_by` for several columns in one scan, keyed by ``dimension_name`` and ``segment``."""
    counts = accounts.groupingSets([[name] for name in dimensions], *dimensions).agg(
        coalesce(*(when(grouping(name) == 0, name) for name in dimensions)).alias(
            "dimension_name"
        ),
        *_default_count_aggregates(label_col),
    )
    segment = coalesce(
        *(col(name).cast("string") for name in dimensions), lit("null")
    ).alias("segment")
    return _with_default_rate(
        counts.select("dimension_name", segment, "total_clients", "default_count")
    )


def compute_payment_totals(
    accounts: DataFrame, label_col: str = LABEL_COL
) -> DataFrame:
    """Sum defaults over all accounts, and payments over the accounts with values for all six months."""
    return accounts.agg(
        F.sum(row_sum(PAYMENT_COLUMNS)).alias("total_payments"),
        F.sum(label_col).alias("total_defaults"),
    )


def average_bill_by(accounts: DataFrame, key: str = CATEGORY_COL) -> DataFrame:
    """Compute the mean six-month bill total per ``key``, highest first."""
    means = accounts.groupBy(key).agg(
        avg(row_sum(BILL_COLUMNS)).alias("avg_total_bill")
    )
    return means.orderBy(desc_nulls_last("avg_total_bill"), key)


def summarize_by_category(accounts: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """Compute the account count, default count and mean six-month bill total per credit-limit category."""
    return accounts.groupBy(CATEGORY_COL).agg(
        count("*").alias("account_count"),
        count_if(col(label_col) == 1).alias("default_count"),
        avg(row_sum(BILL_COLUMNS)).alias("avg_total_bill"),
    )


def monthly_profile_by_outcome(accounts: DataFrame) -> DataFrame:
    """Compute the mean status, bill and payment per month for defaulters and non-defaulters."""
    monthly_aggregates = [
        expr(
            f"struct({month} AS month_no, count(*) AS account_count, avg({status}) AS avg_status, "
            f"avg({bill}) AS avg_bill, avg({payment}) AS avg_payment)"
        )
        for month, (status, bill, payment) in enumerate(
            zip(STATUS_COLUMNS, BILL_COLUMNS, PAYMENT_COLUMNS), start=1
        )
    ]
    by_outcome = accounts.filter(col(LABEL_COL).isin(0, 1)).groupBy(
        col(LABEL_COL).alias("default_next_month")
    )
    return by_outcome.agg(array(*monthly_aggregates).alias("months")).select(
        "default_next_month", inline("months")
    )


def compute_roll_rates(
    accounts: DataFrame, status_columns: Sequence[str] = STATUS_COLUMNS
) -> DataFrame:
    """Count month-to-month payment status transitions and compute each one's share of its ``from_status``.

    The window runs over the aggregated transition counts, not over accounts.
    """
    pairs = (
        expr(f"struct({older} AS from_status, {newer} AS to_status)")
        for newer, older in pairwise(status_columns)
    )
    transitions = accounts.select(inline(array(*pairs))).dropna()
    counts = transitions.groupBy("from_status", "to_status").agg(
        count("*").alias("move_count")
    )
    from_status_total = F.sum("move_count").over(Window.partitionBy("from_status"))
    return counts.withColumn("roll_rate", col("move_count") / from_status_total)


def _default_count_aggregates(label_col: str) -> list[Column]:
    return [count("*").alias("total_clients"), F.sum(label_col).alias("default_count")]


def _with_default_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "default_rate", rounded_percent(col("default_count"), col("total_clients"))
    )
