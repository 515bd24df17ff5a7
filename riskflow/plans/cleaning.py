"""Queries that profile and clean the export and the account table."""

from pyspark.sql import DataFrame, SparkSession

from riskflow.jobs import preprocess
from riskflow.operators import cleaning, features, profiling
from riskflow.plans import shared_sql as sql
from riskflow.plans.inputs import temporary_csv_export
from riskflow.reporting import log_schema
from riskflow.schema import ACCOUNT_COLUMNS, ACCOUNT_TYPES, FEATURE_COLUMNS
from riskflow.sources.tables import read_table
from riskflow.storage.scratch import create_scratch_folder

_CLEANING_PROFILE_CTES = f"""
typed AS MATERIALIZED ({sql.TYPED_EXPORT}),
fill_profile AS (SELECT DISTINCT * FROM ({sql.filled("typed", "typed", ACCOUNT_COLUMNS)})),
strict_profile AS (SELECT DISTINCT {sql.ACCOUNT_PROJECTION} FROM typed WHERE {sql.NOT_NULL_PREDICATE})
"""


def preprocess_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess and store the export: cast types, impute nulls with means, deduplicate and add features."""
    with temporary_csv_export(spark, data_dir) as source:
        return preprocess.preprocess(
            spark, source, create_scratch_folder(spark, "clean").path, multiline=True
        )


PREPROCESS_ACCOUNTS_SQL = f"WITH {_CLEANING_PROFILE_CTES} SELECT {sql.PREPROCESSED_PROJECTION} FROM fill_profile"


def preprocess_accounts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete and duplicate rows from the export, and add the limit category and bill total."""
    with temporary_csv_export(spark, data_dir) as source:
        return preprocess.preprocess_strict(
            spark, source, create_scratch_folder(spark, "clean").path, multiline=True
        )


PREPROCESS_ACCOUNTS_STRICT_SQL = f"""
WITH {_CLEANING_PROFILE_CTES}
SELECT *, {sql.STRICT_CATEGORY} AS credit_limit_category, {sql.BILL_TOTAL} AS total_bill_amount FROM strict_profile
"""


def cleaning_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accounts, defaults and bills per limit category when imputing nulls versus dropping incomplete rows."""
    return preprocess.compare_profiles(read_table(spark, data_dir, "card_export"))


CLEANING_COMPARISON_SQL = f"""
WITH {_CLEANING_PROFILE_CTES}
SELECT profile, credit_limit_category, count(*) AS account_count,
       count(*) FILTER (default_payment_next_month = 1) AS default_count, avg({sql.BILL_TOTAL}) AS avg_total_bill
FROM (SELECT 'fill' AS profile, {sql.LIMIT_CATEGORY} AS credit_limit_category, * FROM fill_profile
      UNION ALL SELECT 'strict', {sql.STRICT_CATEGORY}, * FROM strict_profile)
GROUP BY ALL
"""


def cast_to_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the export's fields to integers, keeping every row. Unparseable values become null."""
    return cleaning.parse_integer_columns(read_table(spark, data_dir, "card_export"))


CAST_TO_INTEGERS_SQL = sql.TYPED_EXPORT


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's missing values per column, separating empty fields from unparseable ones."""
    return profiling.count_unparseable_fields(
        read_table(spark, data_dir, "card_export")
    )


_MISSING_PER_COLUMN_SQL = sql.render_per_column(
    lambda name: f"""
    SELECT '{name}' AS column_name,
           count(*) FILTER ({sql.as_integer(name, ACCOUNT_TYPES[name])} IS NULL) AS missing_count,
           count(*) FILTER (regexp_full_match(coalesce({name}, ''), '[[:space:]]*')) AS empty_count
    FROM card_export""",
    joined_by=" UNION ALL ",
)
MISSING_VALUE_REPORT_SQL = f"""
SELECT *, missing_count - empty_count AS unreadable_count, missing_count > 0 AS has_missing FROM ({_MISSING_PER_COLUMN_SQL})
"""


def preview_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five accounts with the lowest ids, for spot-checking a load."""
    accounts = read_table(spark, data_dir, "card_accounts")
    log_schema("Accounts", accounts)
    return profiling.preview(accounts)


PREVIEW_ACCOUNTS_SQL = "SELECT * FROM card_accounts ORDER BY ALL NULLS LAST LIMIT 5"


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and range of every account column, to assess the values mean imputation would use."""
    return profiling.profile_columns(read_table(spark, data_dir, "card_accounts"))


COLUMN_MEANS_SQL = sql.render_per_column(
    lambda name: f"""
    SELECT '{name}' AS column_name, count({name}) AS value_count, count(*) - count({name}) AS null_count,
           avg({name}) AS mean_value, CAST(min({name}) AS BIGINT) AS min_value, CAST(max({name}) AS BIGINT) AS max_value
    FROM card_accounts""",
    joined_by=" UNION ALL ",
)


def fill_missing_with_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing account features with column means. Ids and labels are never imputed."""
    return cleaning.fill_with_means(read_table(spark, data_dir, "card_accounts"))


FILL_MISSING_WITH_MEANS_SQL = sql.filled(
    "card_accounts", "card_accounts", FEATURE_COLUMNS
)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop accounts with a null in any column."""
    return cleaning.drop_incomplete(read_table(spark, data_dir, "card_accounts"))


DROP_INCOMPLETE_ROWS_SQL = f"SELECT * FROM card_accounts WHERE {sql.NOT_NULL_PREDICATE}"


def remove_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's reports across all source files."""
    return cleaning.deduplicate(
        read_table(spark, data_dir, "card_feed"), ACCOUNT_COLUMNS
    )


REMOVE_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT {sql.ACCOUNT_PROJECTION} FROM card_feed"


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's limit categories, six-month totals and average payment status."""
    return features.select_derived_features(
        read_table(spark, data_dir, "card_accounts")
    )


ACCOUNT_FEATURES_SQL = f"""
SELECT id, limit_bal, {sql.LIMIT_CATEGORY} AS credit_limit_category, {sql.STRICT_CATEGORY} AS strict_category,
       {sql.BILL_TOTAL} AS total_bill_amount, {sql.PAYMENT_TOTAL} AS total_payment_amount,
       {sql.MEAN_STATUS} AS avg_payment_status
FROM card_accounts
"""
