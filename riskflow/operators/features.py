"""Row-level derived features for accounts. All transformations also support streaming DataFrames."""

from pyspark.sql import DataFrame

from riskflow.functions.arithmetic import row_mean, row_sum
from riskflow.functions.bands import limit_category, strict_limit_category
from riskflow.schema import (
    BILL_COLUMNS,
    CATEGORY_COL,
    ID_COL,
    LIMIT_COL,
    PAYMENT_COLUMNS,
    CLEAN_COLUMN_NAMES,
    STATUS_COLUMNS,
)


def to_clean_schema(accounts: DataFrame) -> DataFrame:
    """Add the credit-limit category and rename columns to match the warehouse's clean schema."""
    return accounts.withColumn(CATEGORY_COL, limit_category()).withColumnsRenamed(
        CLEAN_COLUMN_NAMES
    )


def to_preprocessed_schema(accounts: DataFrame) -> DataFrame:
    """Convert to the clean schema and add the six-month bill total and average payment status."""
    derived_columns = {
        CATEGORY_COL: limit_category(),
        "total_bill_amount": row_sum(BILL_COLUMNS),
        "avg_payment_status": row_mean(STATUS_COLUMNS),
    }
    return accounts.withColumns(derived_columns).withColumnsRenamed(CLEAN_COLUMN_NAMES)


def to_strict_schema(accounts: DataFrame) -> DataFrame:
    """Add the category (positive limits only) and six-month bill total, keeping the original column names."""
    return accounts.withColumns(
        {
            CATEGORY_COL: strict_limit_category(),
            "total_bill_amount": row_sum(BILL_COLUMNS),
        }
    )


def select_derived_features(accounts: DataFrame) -> DataFrame:
    """Select the account id, credit limit and all derived features."""
    return accounts.select(
        ID_COL,
        LIMIT_COL,
        limit_category().alias(CATEGORY_COL),
        strict_limit_category().alias("strict_category"),
        row_sum(BILL_COLUMNS).alias("total_bill_amount"),
        row_sum(PAYMENT_COLUMNS).alias("total_payment_amount"),
        row_mean(STATUS_COLUMNS).alias("avg_payment_status"),
    )
