"""DuckDB SQL fragments shared across queries."""

from collections.abc import Callable, Iterable

from riskflow.schema import (
    ACCOUNT_COLUMNS,
    ACCOUNT_TYPES,
    BILL_COLUMNS,
    PAYMENT_COLUMNS,
    STATUS_COLUMNS,
)


def render_per_column(
    render: Callable[[str], str],
    columns: Iterable[str] = ACCOUNT_COLUMNS,
    joined_by: str = ", ",
) -> str:
    return joined_by.join(map(render, columns))


def as_integer(expr: str, sql_type: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[[:space:]]*')
        THEN TRY_CAST(regexp_extract({expr}, '-') || '0' || regexp_extract({expr}, '^[^0-9.]*([0-9]*)', 1)
                      AS {sql_type}) END"""


def filled(source_table: str, reference_table: str, columns: Iterable[str]) -> str:
    """Build a query that selects the account columns from ``source_table`` with mean imputation.

    Nulls in ``columns`` are replaced with the truncated column means of ``reference_table``.
    """

    def render_column(name: str) -> str:
        mean_sql = f"(SELECT CAST(sum({name}) // count({name}) AS {ACCOUNT_TYPES[name]}) FROM {reference_table})"
        return f"coalesce({name}, {mean_sql}) AS {name}" if name in columns else name

    return f"SELECT {render_per_column(render_column)} FROM {source_table}"


ACCOUNT_PROJECTION = ", ".join(ACCOUNT_COLUMNS)
NOT_NULL_PREDICATE = render_per_column(
    lambda name: f"{name} IS NOT NULL", joined_by=" AND "
)
BILL_TOTAL = render_per_column(
    lambda name: f"CAST({name} AS BIGINT)", BILL_COLUMNS, " + "
)
PAYMENT_TOTAL = render_per_column(
    lambda name: f"CAST({name} AS BIGINT)", PAYMENT_COLUMNS, " + "
)
MEAN_STATUS = f"({render_per_column(lambda name: f'CAST({name} AS DOUBLE)', STATUS_COLUMNS, ' + ')}) / 6"
LIMIT_CATEGORY = "CASE WHEN limit_bal <= 50000 THEN 'Low' WHEN limit_bal <= 200000 THEN 'Medium' ELSE 'High' END"
STRICT_CATEGORY = f"CASE WHEN limit_bal > 0 THEN {LIMIT_CATEGORY} END"
RAISED_PAYMENT = (
    "CAST(sign(pay_amt1) * ((abs(CAST(pay_amt1 AS BIGINT)) * 11 + 5) // 10) AS BIGINT)"
)
DEFAULT_RATE = """CAST(sign(sum(default_payment_next_month))
    * ((abs(sum(default_payment_next_month)) * 20000 + count(*)) // (2 * count(*))) AS DOUBLE) / 100"""

CLEAN_PROJECTION = f"""id, limit_bal AS credit_limit, sex, education, marriage, age,
    pay_0 AS pay_status_sept, pay_2 AS pay_status_aug, pay_3 AS pay_status_july, pay_4, pay_5, pay_6,
    {", ".join(BILL_COLUMNS + PAYMENT_COLUMNS)}, default_payment_next_month AS default_next_month,
    {LIMIT_CATEGORY} AS credit_limit_category"""
PREPROCESSED_PROJECTION = f"{CLEAN_PROJECTION}, {BILL_TOTAL} AS total_bill_amount, {MEAN_STATUS} AS avg_payment_status"

TYPED_EXPORT = f"""SELECT row_no, {render_per_column(lambda name: f"{as_integer(name, ACCOUNT_TYPES[name])} AS {name}")}
    FROM card_export"""
CHUNK_REPORTS = r"SELECT * FROM card_feed WHERE regexp_matches(file_path, '(^|/)credit_chunk_[^/]*\.csv$')"
ACTIVITY_AGGREGATES = """avg(bill_amt1) AS avg_bill_amt1,
    count(*) FILTER (default_payment_next_month = 1) AS default_count,
    count(*) FILTER (pay_amt1 > 50000) AS anomaly_count"""
