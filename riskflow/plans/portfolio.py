"""Queries on the bills, payments and defaults of the stored accounts."""

from pyspark.sql import DataFrame, SparkSession

from riskflow.functions.bands import limit_category
from riskflow.operators import insights
from riskflow.plans import shared_sql as sql
from riskflow.schema import CATEGORY_COL, NEWEST_STATUS, STATUS_COLUMNS
from riskflow.sources.tables import read_table

SEGMENT_COLUMNS = ("sex", "marriage", "age", NEWEST_STATUS, CATEGORY_COL)

_DEFAULT_AGGREGATES_SQL = f"""count(*) AS total_clients, CAST(sum(default_payment_next_month) AS BIGINT) AS default_count,
    {sql.DEFAULT_RATE} AS default_rate"""
_CATEGORIZED_ACCOUNTS_SQL = (
    f"(SELECT *, {sql.LIMIT_CATEGORY} AS credit_limit_category FROM card_accounts)"
)


def bill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average bill for each of the latest three months."""
    return insights.compute_bill_trend(_read_categorized_accounts(spark, data_dir))


BILL_TREND_SQL = """
SELECT avg(bill_amt1) AS avg_bill_sept, avg(bill_amt2) AS avg_bill_aug, avg(bill_amt3) AS avg_bill_july
FROM card_accounts
"""


def default_rate_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account count, default count and default rate (%) per education level, highest rate first."""
    return insights.default_rate_by(
        _read_categorized_accounts(spark, data_dir), "education"
    )


DEFAULT_RATE_BY_EDUCATION_SQL = f"""
SELECT education, {_DEFAULT_AGGREGATES_SQL} FROM card_accounts GROUP BY education ORDER BY default_rate DESC, education NULLS FIRST
"""


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates separately by sex, marital status, age, latest payment status and credit-limit category."""
    return insights.default_rate_by_dimensions(
        _read_categorized_accounts(spark, data_dir), SEGMENT_COLUMNS
    )


DEFAULT_RATE_BY_SEGMENT_SQL = sql.render_per_column(
    lambda name: f"""
    SELECT '{name}' AS dimension_name, coalesce(CAST({name} AS VARCHAR), 'null') AS segment, {_DEFAULT_AGGREGATES_SQL}
    FROM {_CATEGORIZED_ACCOUNTS_SQL} GROUP BY {name}""",
    SEGMENT_COLUMNS,
    " UNION ALL ",
)


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio's six-month payment total and default count."""
    return insights.compute_payment_totals(_read_categorized_accounts(spark, data_dir))


PAYMENT_TOTALS_SQL = f"""
SELECT CAST(sum({sql.PAYMENT_TOTAL}) AS BIGINT) AS total_payments,
       CAST(sum(default_payment_next_month) AS BIGINT) AS total_defaults
FROM card_accounts
"""


def avg_bill_by_limit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average six-month bill total per credit-limit category, highest first."""
    return insights.average_bill_by(
        _read_categorized_accounts(spark, data_dir), CATEGORY_COL
    )


AVG_BILL_BY_LIMIT_BAND_SQL = f"""
SELECT credit_limit_category, avg({sql.BILL_TOTAL}) AS avg_total_bill
FROM {_CATEGORIZED_ACCOUNTS_SQL} GROUP BY ALL ORDER BY avg_total_bill DESC, credit_limit_category
"""


def monthly_profile_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average status, bill and payment for each of the six months, grouped by default outcome."""
    return insights.monthly_profile_by_outcome(
        _read_categorized_accounts(spark, data_dir)
    )


MONTHLY_PROFILE_BY_OUTCOME_SQL = " UNION ALL ".join(
    f"""
    SELECT default_payment_next_month AS default_next_month, {month} AS month_no, count(*) AS account_count,
           avg({status_col}) AS avg_status, avg(bill_amt{month}) AS avg_bill, avg(pay_amt{month}) AS avg_payment
    FROM card_accounts WHERE default_payment_next_month IN (0, 1) GROUP BY default_payment_next_month"""
    for month, status_col in enumerate(STATUS_COLUMNS, start=1)
)


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute roll rates: the month-to-month transition rates between payment statuses."""
    return insights.compute_roll_rates(_read_categorized_accounts(spark, data_dir))


STATUS_ROLL_RATES_SQL = """
SELECT from_status, to_status, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS roll_rate
FROM (SELECT unnest([pay_6, pay_5, pay_4, pay_3, pay_2]) AS from_status,
             unnest([pay_5, pay_4, pay_3, pay_2, pay_0]) AS to_status
      FROM card_accounts)
WHERE from_status IS NOT NULL AND to_status IS NOT NULL GROUP BY from_status, to_status
"""


def _read_categorized_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_accounts").withColumn(
        CATEGORY_COL, limit_category()
    )
